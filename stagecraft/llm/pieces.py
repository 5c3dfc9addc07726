"""SentencePiece vocabularies applied by Viterbi search over a moving window.

The best segmentation of a text is searched from left to right. Only the states that a piece
can still reach are kept. As soon as all paths that survive pass through one boundary, the ids
before it are final and leave the window, so memory does not grow with the text.

Unigram vocabularies take the path with the highest sum of scores. Byte-pair vocabularies, whose
scores are ranks of merges, take the path on which merging any two neighbours' letters gives
just these two pieces again. Exactly one path to each boundary does, and it is the one that
merging the whole text would give.
"""

from __future__ import annotations

import functools
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Words remembered per Python worker; at the bound the memory starts afresh.
MAX_REMEMBERED_WORDS = 600_000
#: Characters of text handled at a time.
BATCH_CHARS = 4_000_000
#: Pairs of neighbours remembered per Python worker; at the bound the memory starts afresh.
MAX_REMEMBERED_PAIRS = 2_000_000
#: How much worse than the worst piece an unknown character is.
_UNKNOWN_PENALTY = 10.0
_CUT = "\0"
#: Room for a piece id in the number that stands for a pair.
_PAIR_BITS = 32
_NO_PIECE = ({}, -1)


def _tree(pieces: dict[str, int]) -> dict:
    """Pieces by their letters: each letter leads to what follows it and to the id that ends there, or -1."""
    root: dict = {}
    for piece, i in pieces.items():
        node = root
        for letter in piece[:-1]:
            node = node.setdefault(letter, ({}, -1))[0]
        node[piece[-1]] = (node[piece[-1]][0] if piece[-1] in node else {}, i)
    return root


class PieceCodec:
    """Encodes text to piece ids and back."""

    def __init__(self, path: str, max_words: int = MAX_REMEMBERED_WORDS):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        scores: dict[str, tuple[float, int]] = {}
        self._bytes, self._spelled = [0] * 256, []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self._bytes[int(piece[3:5], 16)] = i
                self._spelled.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self._spelled.append(b"")
            else:
                scores[piece] = (model.get_score(i), i)
                self._spelled.append(piece.replace(SPACE, " ").encode())
        self._tree = _tree({p: i for p, (_, i) in scores.items()})
        self._endings = _tree({p[::-1]: i for p, (_, i) in scores.items()})
        self._names = {i: p for p, (_, i) in scores.items()}
        self._scores = {i: s for s, i in scores.values()}
        self._ranks = {p: s for p, (s, _) in scores.items()} if all(s.is_integer() for s, _ in scores.values()) else None
        self._pairs: dict[int, bool] = {}
        self._longest = max(map(len, scores))
        self._unknown = min(s for s, _ in scores.values()) - _UNKNOWN_PENALTY
        # Paths meet before every space after a word if no piece spans such a place.
        self._meets = not any(SPACE in p.lstrip(SPACE) for p in scores)
        self._meets_at_lines = not any("\n" in p for p in scores)
        self._known: dict[str, bytes] = {}
        self._max = max_words

    def stream(self, text: str) -> Iterator[list[int]]:
        """Ids of ``text`` (spaces already replaced) in runs, each as soon as it is final."""
        # For each boundary of the window: score, boundary before it, id (-1: unknown character).
        window: dict[int, tuple[float, int, int]] = {0: (0.0, 0, -1)}
        done = reach = 0
        for i in range(len(text)):
            if i - done >= self._longest:
                if i == reach:
                    yield self._path(window, text, done, i)
                    window, done = {i: window[i]}, i
                elif i - done >= 4 * self._longest and (i - done) % self._longest == 0:
                    meet = self._meeting(window, i, done)
                    if meet > done:
                        yield self._path(window, text, done, meet)
                        window = {at: s for at, s in window.items() if at >= meet}
                        done = meet
            if i not in window:
                continue
            base, _, last = window[i]
            single, node = False, self._tree
            for end in range(i + 1, min(i + self._longest, len(text)) + 1):
                found = node.get(text[end - 1])
                if found is None:
                    break
                node, piece = found
                if piece < 0:
                    continue
                if end == i + 1:
                    single = True
                score = base + self._scores[piece]
                if end not in window:
                    better = self._ranks is None or self._stay_apart(last, piece)
                else:
                    better = self._ranks is None and score > window[end][0]
                if better:
                    window[end] = (score, i, piece)
                    if end > reach:
                        reach = end
            if not single and (i + 1 not in window or base + self._unknown > window[i + 1][0]):
                window[i + 1] = (base + self._unknown, i, -1)
                reach = max(reach, i + 1)
        if len(text) > done:
            yield self._path(window, text, done, len(text))

    def _merged_words(self, words: list[str]) -> Iterator[list[int]]:
        """Ids of words that each fit the window as a whole, by merges.

        The same search, told by the piece that ends at a boundary. As that depends only on the letters
        before, a word takes over the boundaries of the beginning it shares with the one before it.
        """
        pairs, tree = self._pairs, self._endings
        # For each boundary: the piece before it, as the left half of a pair (None: out of reach), and where it starts.
        lefts, starts, earlier = [0], [0], ""
        for word in words:
            same = 0
            for a, b in zip(earlier, word, strict=False):
                if a != b:
                    break
                same += 1
            del lefts[same + 1:], starts[same + 1:]
            for end in range(same, len(word)):
                node, start, reached = tree, end + 1, None
                for letter in word[end::-1]:
                    found = node.get(letter)
                    if found is None:
                        break
                    node, piece = found
                    start -= 1
                    if piece >= 0:
                        left = lefts[start]
                        if left is not None:
                            apart = pairs.get(left | piece)
                            if apart or apart is None and self._stay_apart((left >> _PAIR_BITS) - 1, piece):
                                reached = (piece + 1) << _PAIR_BITS
                                break
                if reached is None and lefts[end] is not None and tree.get(word[end], _NO_PIECE)[1] < 0:
                    reached, start = 0, end
                lefts.append(reached)
                starts.append(start)
            ids, end = [], len(word)
            while end:
                start = starts[end]
                if lefts[end]:
                    ids.append((lefts[end] >> _PAIR_BITS) - 1)
                else:
                    ids += [self._bytes[b] for b in reversed(word[start:end].encode("utf-8", "replace"))]
                end = start
            ids.reverse()
            yield ids
            earlier = word

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the letters of both pieces gives just these two.

        ``left`` is -1 at the start and after an unknown character, which merges with nothing.
        """
        pair = (left + 1) << _PAIR_BITS | right
        known = self._pairs.get(pair)
        if known is None:
            if len(self._pairs) >= MAX_REMEMBERED_PAIRS:
                self._pairs.clear()
            names = [self._names[i] for i in (left, right) if i >= 0]
            known = self._pairs[pair] = self._merged("".join(names)) == names
        return known

    def _merged(self, letters: str) -> list[str]:
        """The pieces left when the best-ranked neighbours, leftmost first, are merged until none can be."""
        parts = list(letters)
        while True:
            ranked = [(self._ranks[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))
                      if a + b in self._ranks]
            if not ranked:
                return parts
            i = -max(ranked)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _path(self, window: dict, text: str, start: int, end: int) -> list[int]:
        ids: list[int] = []
        while end > start:
            _, before, piece = window[end]
            ids += [piece] if piece >= 0 else [self._bytes[b] for b in reversed(text[before:end].encode("utf-8", "replace"))]
            end = before
        return ids[::-1]

    @staticmethod
    def _meeting(window: dict, now: int, done: int) -> int:
        """The last boundary that the best paths to all open states share."""
        heads = {at for at in window if at >= now}
        while len(heads) > 1:
            last = max(heads)
            heads.remove(last)
            heads.add(max(window[last][1], done))
        return heads.pop()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text; null and empty texts have none."""
        out: list[np.ndarray] = []
        start = chars = 0
        for i, text in enumerate(texts):
            chars += len(text or "")
            if chars >= BATCH_CHARS or i == len(texts) - 1:
                out += self._encode(texts[start:i + 1])
                start, chars = i + 1, 0
        return out

    def _encode(self, texts: list[str | None]) -> list[np.ndarray]:
        cut = pc.split_pattern(pa.array([self._prepared(t) for t in texts], pa.large_string()), _CUT)
        numbered = cut.flatten().dictionary_encode()
        words = numbered.dictionary.to_pylist()
        if len(self._known) + len(words) > self._max:
            self._known = {}
        new = sorted(w for w in words if w not in self._known)
        if self._ranks is not None:
            short = [w for w in new if len(w) <= 4 * self._longest]
            for w, ids in zip(short, self._merged_words(short), strict=True):
                self._known[w] = array("I", ids).tobytes()
        for w in new:
            if w not in self._known:
                self._known[w] = array("I", [i for run in self.stream(w) for i in run]).tobytes()
        known = [self._known[w] for w in words]
        lengths = np.fromiter(map(len, known), np.int64, len(known)) // 4
        lists = pa.LargeListArray.from_arrays(
            np.concatenate([[0], np.cumsum(lengths)]), pa.array(np.frombuffer(b"".join(known), "<u4")))
        flat = lists.take(numbered.indices).flatten().to_numpy()
        ends = np.concatenate([[0], np.cumsum(lengths[numbered.indices.to_numpy()])])
        ends = ends[np.asarray(cut.offsets) - cut.offsets[0].as_py()]
        return [flat[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]

    def _prepared(self, text: str | None) -> str:
        """Text with visible spaces, one in front, cut where all paths are known to meet."""
        if not text:
            return ""
        text = SPACE + text.replace(" ", SPACE)
        if not self._meets or _CUT in text:
            return text.replace(_CUT, "�")
        text = text[0] + text[1:].replace(SPACE, _CUT + SPACE)
        while SPACE + _CUT + SPACE in text:
            text = text.replace(SPACE + _CUT + SPACE, SPACE + SPACE)
        return text.replace("\n", f"{_CUT}\n{_CUT}") if self._meets_at_lines else text

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` spell, without the space put in front."""
        return b"".join(map(self._spelled.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


@functools.cache
def piece_codec(path: str) -> PieceCodec:
    """One codec per Python worker and vocabulary, kept between tasks."""
    return PieceCodec(path)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Add ``ids`` (little-endian unsigned 32-bit), ``n_tokens`` and ``same`` to ``docs`` (text), in place of such columns.

    ``same`` tells whether decoding gives the text back; only texts that hold the visible space
    sign or a zero character do not. A null text has no ids.
    """
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = piece_codec(model)
        for batch in batches:
            found = codec.encode(batch.tolist())
            yield pd.DataFrame({
                "ids": [x.astype("<u4").tobytes() for x in found], "n_tokens": list(map(len, found)),
                "same": [codec.decode(x) == (t or "") for x, t in zip(found, batch, strict=True)]})

    done = F.pandas_udf(encode, "ids binary, n_tokens bigint, same boolean")
    return docs.withColumn("_pieces", done(F.col("text"))).drop("ids", "n_tokens", "same").select(
        "*", "_pieces.*").drop("_pieces")
