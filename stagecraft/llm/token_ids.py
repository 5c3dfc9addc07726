"""Token ids of whole texts by the ``tokenizers`` library, each distinct word encoded once.

The library spends most of its time on normalising and splitting. No token of a vocabulary
that drops white space crosses it, so the ids of a text are the ids of its words in a row.
Arrow splits a batch of texts and numbers its distinct words; only words not seen before by
this Python worker go to the library.
"""

from __future__ import annotations

import functools
import os
import re
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words remembered per Python worker; at the bound the memory starts afresh.
MAX_REMEMBERED_WORDS = 600_000
#: Characters of text split at a time, which bounds the memory of a batch.
BATCH_CHARS = 1_000_000
#: Words joined into one text for the library.
_WORDS_PER_CALL = 200
#: Marks that are split from the letters before them.
_MARKS = (".", ",")
#: Characters whose lower case depends on their neighbours or takes more than one character.
_CASE_EXCEPTIONS = re.compile("[Σİ]")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the tokenizer folder or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def _letters(word: str) -> bool:
    """Whether the lower-cased word has nothing but letters."""
    return word.lower().isalpha()


class WordEncoder:
    """Encodes texts with a vocabulary that drops white space and marks the ends of words."""

    def __init__(self, path: str, max_words: int = MAX_REMEMBERED_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        # Texts that hold one of the vocabulary's own signs are encoded as a whole.
        self._whole = Tokenizer.from_file(path)
        signs = [re.escape(t.content) for t in self._whole.get_added_tokens_decoder().values()]
        self._sign = re.compile("|".join(signs) or "(?!)", re.I)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._max = max_words
        self._forget()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers; a null text has none."""
        out: list[np.ndarray] = []
        start = chars = 0
        for i, text in enumerate(texts):
            chars += len(text or "")
            if chars >= BATCH_CHARS or i == len(texts) - 1:
                out += self._encode(texts[start:i + 1])
                start, chars = i + 1, 0
        return out

    def _encode(self, texts: list[str | None]) -> list[np.ndarray]:
        whole = {i: t for i, t in enumerate(texts) if t and self._sign.search(t)}
        texts = [None if i in whole else t for i, t in enumerate(texts)]
        lowered = [t if t is None or _CASE_EXCEPTIONS.search(t) else t.lower() for t in texts]
        words = pc.ascii_split_whitespace(pa.array(lowered, pa.large_string()).fill_null(""))
        numbered = words.flatten().dictionary_encode()
        lists = self._look_up(numbered.dictionary.to_numpy(zero_copy_only=False).tolist())
        flat = lists.take(numbered.indices).flatten().to_numpy()
        lengths = np.diff(lists.offsets.to_numpy())[numbered.indices.to_numpy()]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.asarray(words.offsets) - words.offsets[0].as_py()]
        out = [flat[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        for i, text in whole.items():
            out[i] = np.array(self._whole.encode(text, add_special_tokens=False).ids, "<u4")
        return out

    def _forget(self) -> None:
        """Start the memory afresh: the number of each word, and the ids of all words in a row with their ends."""
        self._numbers: dict[str, int] = {}
        self._ids, self._ends = np.zeros(0, "<u4"), np.zeros(1, np.int64)
        self._learn(["", *_MARKS])

    def _look_up(self, words: list[str]) -> pa.LargeListArray:
        """The ids of each word."""
        if len(self._numbers) + len(words) > self._max:
            self._forget()
        known = self._numbers
        # Each word is a remembered one and a mark or nothing, which has number 0.
        parts = np.zeros((len(words), 2), np.int64)
        parts[:, 0] = np.fromiter(map(known.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(parts[:, 0] < 0)
        unknown = [words[i] for i in missing.tolist()]
        # A full stop or comma after a letter is a token of its own, so only what is before it is remembered.
        marks = [w[-1] if w[-1] in _MARKS and _letters(w[-2:-1]) else "" for w in unknown]
        stems = [w[:-1] if mark else w for w, mark in zip(unknown, marks, strict=True)]
        new = {w for w in stems if w not in known}
        plain = [w for w in new if _letters(w)]
        self._learn_plain([plain[i:i + _WORDS_PER_CALL] for i in range(0, len(plain), _WORDS_PER_CALL)])
        self._learn(list(new.difference(plain)))
        parts[missing, 0] = np.fromiter(map(known.__getitem__, stems), np.int64, len(stems))
        parts[missing, 1] = np.fromiter(map(known.__getitem__, marks), np.int64, len(marks))
        found = pa.LargeListArray.from_arrays(self._ends, self._ids).take(pa.array(parts.ravel()))
        return pa.LargeListArray.from_arrays(found.offsets[::2], found.values)

    def _learn_plain(self, groups: list[list[str]]) -> None:
        """Learn words of letters alone, which all end in exactly one end-of-word token."""
        encoded = self._tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)
        learned: list[str] = []
        ids, lengths = [], []
        for words, e in zip(groups, encoded, strict=True):
            own = np.array(e.ids, dtype="<u4")
            ends = np.flatnonzero(self._ends_word[own]) + 1
            if len(ends) != len(words):
                self._learn(words)
                continue
            learned += words
            ids.append(own)
            lengths.append(np.diff(ends, prepend=0))
        self._remember(learned, ids, lengths)

    def _learn(self, words: list[str]) -> None:
        encoded = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        ids = [np.array(e.ids, dtype="<u4") for e in encoded]
        self._remember(words, ids, [np.array([len(x) for x in ids], np.int64)])

    def _remember(self, words: list[str], ids: list[np.ndarray], lengths: list[np.ndarray]) -> None:
        """Add new words with the ids of all of them in a row and the number of ids of each."""
        if words:
            self._numbers.update(zip(words, range(len(self._numbers), len(self._numbers) + len(words)), strict=True))
            self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(np.concatenate(lengths))])
            self._ids = np.concatenate([self._ids, *ids])


@functools.cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder per Python worker and vocabulary, kept between tasks."""
    return WordEncoder(path)
