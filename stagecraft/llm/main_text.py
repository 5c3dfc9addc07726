"""Main text of web pages by a linear-chain conditional random field over leaf blocks.

A page is cut into blocks: runs of text between block-level tags. Each block is described by the
tags, classes and ids above it and by its text. The field weighs these features and which labels
follow each other; Viterbi decoding then labels all blocks of a page together.
"""

from __future__ import annotations

import functools
import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .labelled_pages import MARK, labelled_pages

#: Elements whose content is never text of the page.
_HIDDEN = "script|style|template|noscript|svg|iframe|object|textarea|title"
#: Elements that stand within a line of text.
_INLINE = frozenset("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: An opening tag of the first kind ends an open element of the second.
_ENDS = {"p": {"p"}, "li": {"li", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "tr": {"tr", "td", "th", "p"},
         "option": {"option"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}}
#: Elements across which such an end does not reach.
_HOLDS = frozenset("table ul ol dl select div section article main aside nav header footer form blockquote".split())
_ATTRIBUTES = r"""(?:"[^"]*"|'[^']*'|[^>"'])*"""
_TOKEN = re.compile(
    rf"<!--(?:-?>|.*?(?:-->|\Z))|<svg(?=[\s/>]){_ATTRIBUTES}(?<=/)>|<({_HIDDEN})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>|</?[a-zA-Z][^>]*>|<[!?/][^>]*>""", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")


def blocks(page: str) -> list[tuple[frozenset[str], str, int]]:
    """Leaf blocks of a page: features of the elements above, text, characters in links.

    Open elements carry the features of all above them and are counted by tag, so that deep pages
    need no walk over them at every tag.
    """
    found, text, linked, at = [], [], 0, 0
    path: frozenset[str] = frozenset()
    stack: list[tuple[str, frozenset[str]]] = []
    opened: Counter[str] = Counter()

    def close() -> None:
        nonlocal linked
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            found.append((path, joined, linked))
        text.clear()
        linked = 0

    def say(part: str) -> None:
        nonlocal linked
        text.append(part)
        if opened["a"]:
            linked += len(part)

    def leave(depth: int) -> None:
        opened.subtract(t for t, _ in stack[depth:])
        del stack[depth:]

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            say(page[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        inline = tag in _INLINE
        if not inline:
            close()
        if tag == "br":
            text.append(" ")
        if token[2]:
            for i in range(len(stack) - 1 if opened[tag] else -1, -1, -1):
                if stack[i][0] == tag:
                    leave(i)
                    break
                if inline and stack[i][0] not in _INLINE:
                    break
        elif tag not in _VOID:
            ended = [t for t in _ENDS.get(tag, ()) if opened[t]]
            for i in range(len(stack) - 1 if ended else -1, -1, -1):
                if stack[i][0] in ended:
                    leave(i)
                elif stack[i][0] in _HOLDS:
                    break
            if not inline:
                while stack and stack[-1][0] in _INLINE:
                    leave(len(stack) - 1)
            names = "" if inline else " ".join("".join(m) for m in _NAMES.findall(token[4] or "")).lower()
            own = {tag, *(f".{w}" for w in _WORD.findall(names))}
            above = stack[-1][1] if stack else frozenset()
            stack.append((tag, above if own <= above else above | own))
            opened[tag] += 1
        if not inline:
            path = stack[-1][1] if stack else frozenset()
    if at < len(page):
        say(page[at:])
    close()
    return found


def _text_features(text: str, linked: int) -> tuple[str, ...]:
    share = min(3, 4 * linked // max(len(text), 1))
    return (f"length {min(len(text).bit_length(), 9)}", f"links {share}", f"stop {text[-1] in '.!?:'}",
            f"copyright {'©' in text[:40]}")


@dataclass(frozen=True)
class BlockLabeller:
    """Weights of features for the article label, and scores of label pairs."""

    weights: dict[str, float]
    pairs: np.ndarray

    def main_blocks(self, page: str) -> list[str]:
        """Texts of the blocks that the likeliest labelling gives to the article."""
        found = blocks(page)
        if not found:
            return []
        above = functools.cache(lambda path: sum(self.weights.get(f, 0.0) for f in sorted(path)))
        (same_0, to_1), (to_0, same_1) = self.pairs.tolist()
        best_0, best_1, back = 0.0, 0.0, []
        for path, text, linked in found:
            score = above(path) + sum(self.weights.get(f, 0.0) for f in _text_features(text, linked)) + self.weights[""]
            back.append((best_1 + to_0 > best_0 + same_0, best_1 + same_1 >= best_0 + to_1))
            best_0, best_1 = (max(best_0 + same_0, best_1 + to_0), max(best_0 + to_1, best_1 + same_1) + score)
        label, chosen = best_1 > best_0, []
        for (_, text, _), pointers in zip(reversed(found), reversed(back), strict=True):
            if label:
                chosen.append(text)
            label = pointers[label]
        return chosen[::-1]


@functools.cache
def train(copies: int = 25, steps: int = 300) -> BlockLabeller:
    """Fit the field to the labelled pages by gradient ascent on their likelihood."""
    pages = [blocks(p) for p in labelled_pages(copies)]
    longest = max(map(len, pages))
    names: dict[str, int] = {"": 0}
    rows, columns = [], []
    gold, real = np.zeros((len(pages), longest), int), np.zeros((len(pages), longest), bool)
    for i, page in enumerate(pages):
        for j, (path, text, linked) in enumerate(page):
            gold[i, j], real[i, j] = text.startswith(MARK), True
            for f in {"", *path, *_text_features(text.lstrip(MARK), linked)}:
                rows.append(i * longest + j)
                columns.append(names.setdefault(f, len(names)))
    rows, columns = np.array(rows), np.array(columns)
    both = real[:, 1:]
    seen = np.zeros((2, 2))
    np.add.at(seen, (gold[:, :-1][both], gold[:, 1:][both]), 1)
    w, pairs = np.zeros(len(names)), np.zeros((2, 2))
    moments = np.zeros((2, len(w) + 4))
    for step in range(1, steps + 1):
        unary = np.zeros((len(pages), longest, 2))
        unary[..., 1] = np.bincount(rows, w[columns], real.size).reshape(real.shape)
        ahead, behind = unary.copy(), np.zeros_like(unary)
        for j in range(1, longest):
            onward = np.logaddexp.reduce(ahead[:, j - 1, :, None] + pairs, axis=1)
            ahead[:, j] += np.where(real[:, j, None], onward, 0)
        for j in range(longest - 2, -1, -1):
            later = np.logaddexp.reduce(pairs + (unary[:, j + 1] + behind[:, j + 1])[:, None], axis=2)
            behind[:, j] = np.where(real[:, j + 1, None], later, 0)
        total = np.logaddexp.reduce(ahead[:, 0] + behind[:, 0], axis=1)[:, None, None]
        share = np.exp(ahead + behind - total)[..., 1]
        joint = np.exp(ahead[:, :-1, :, None] + pairs + (unary + behind)[:, 1:, None] - total[..., None])
        slope = np.where(real, gold - share, 0).ravel()
        gradient = np.concatenate([np.bincount(columns, slope[rows], len(w)) - 0.5 * w,
                                   (seen - joint[both].sum(axis=0) - 0.5 * pairs).ravel()])
        moments = np.array([0.9, 0.99])[:, None] * moments + np.array([0.1, 0.01])[:, None] * [gradient, gradient ** 2]
        change = 0.05 * moments[0] / (1 - 0.9 ** step) / (np.sqrt(moments[1] / (1 - 0.99 ** step)) + 1e-8)
        w, pairs = w + change[:-4], pairs + change[-4:].reshape(2, 2)
    return BlockLabeller({f: float(w[i]) for f, i in names.items()}, pairs)


def extract(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Add ``text`` and ``n_chars`` to ``pages`` (html): the article's blocks, one to a line.

    Character references are decoded and white space in a block becomes one space. A null or
    empty page, and one without an article, has an empty text.
    """
    def main(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = ["\n".join(labeller.main_blocks(p)) if p else "" for p in batch]
            yield pd.DataFrame({"text": texts, "n_chars": list(map(len, texts))})

    found = F.pandas_udf(main, "text string, n_chars bigint")
    kept = [c for c in pages.columns if c not in ("text", "n_chars")]
    return pages.withColumn("_main", found(F.col("html"))).select(*kept, "_main.*")
