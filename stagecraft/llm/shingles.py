"""Sets of word shingles and their MinHash signatures, computed a batch of texts at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from .batches import runs

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, without collisions."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """For each text, the sorted distinct 64-bit hashes of its runs of ``width`` words.

    Words are what ASCII white space separates, with A-Z in lower case. A text of fewer words
    has one shingle, all its words; a text without words, or null, has none.
    """
    return [found for run in runs(texts) for found in _sets(texts[run], width)]


def _sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    lowered = pc.ascii_lower(pa.array(texts, pa.large_string()).fill_null(""))
    words = pc.ascii_split_whitespace(lowered)
    numbered = words.flatten().dictionary_encode()
    distinct = numbered.dictionary.to_pylist()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))
    which = numbered.indices.to_numpy()
    real = np.fromiter(map(bool, distinct), bool, len(distinct))[which]
    offsets = np.asarray(words.offsets) - words.offsets[0].as_py()
    offsets = np.concatenate([[0], np.cumsum(real)])[offsets]
    h = hashes[which[real]]
    runs = h[:max(0, len(h) - width + 1)].copy()
    for j in range(1, width):
        runs = runs * _STEP + h[j:j + len(runs)]
    runs = _mixed(runs)
    out = []
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        if b - a >= width:
            out.append(np.unique(runs[a:b - width + 1]))
        elif b > a:
            whole = np.uint64(b - a)
            with np.errstate(over="ignore"):
                for x in h[a:b]:
                    whole = whole * _STEP + x
            out.append(_mixed(np.array([whole], np.uint64)))
        else:
            out.append(np.empty(0, np.uint64))
    return out


def minima(shingles: np.ndarray, multipliers: np.ndarray, addends: np.ndarray) -> np.ndarray:
    """Low 16 bits of the least value of each universal hash ``a * x + b`` over the set."""
    least = np.full(len(multipliers), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 4096):
        hashed = multipliers[:, None] * shingles[None, i:i + 4096] + addends[:, None]
        np.minimum(least, hashed.min(axis=1), out=least)
    return (least & np.uint64(0xFFFF)).astype("<u2")


def hash_family(n: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Odd multipliers and addends of ``n`` universal hash functions."""
    rng = np.random.default_rng(seed)
    a, b = rng.integers(0, 1 << 64, (2, n), dtype=np.uint64)
    return a | np.uint64(1), b
