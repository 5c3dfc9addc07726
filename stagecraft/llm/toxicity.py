"""Toxic sentences learned from document labels alone (multiple-instance learning).

A document is toxic if any of its sentences is. The model scores sentences by their words and
the words' beginnings (offensive stems take many endings), joins the scores by noisy-or, ``1 - prod(1 - p)``, and is fitted so that the joined score
explains the documents' labels. Its sentence scores then say where the offence is.
"""

from __future__ import annotations

import re
from collections.abc import Container, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import BATCH_CHARS, runs, text_runs
from .tables import saved

#: Labelled documents used for fitting, at most.
SAMPLE_DOCS = 20_000
#: Words and beginnings that tell the labels apart best, at most; all others count as neutral.
VOCABULARY = 1_000
#: Letters of the beginnings that are looked at beside whole words.
_STEMS = (4, 5, 6, 7)
#: Documents of the sample that must hold a word or beginning before it is considered.
MIN_DOCS = 5
#: Standard errors by which a word's share of toxic documents must exceed the rest's.
_MIN_Z = 4.0
#: Pull of the weights towards zero, in documents.
_PRIOR = 0.3

_SENTENCE = re.compile(r"[.!?\n]+")
_WORD = re.compile(r"[^\W\d_]+")


def _features(word: str) -> set[str]:
    """The word, closed by a space, and its beginnings."""
    return {f"{word} ", *(word[:n] for n in _STEMS if len(word) >= n)}


def _openings(known: Iterable[str]) -> set[str]:
    """The first letters of known words and beginnings. A word that opens otherwise holds none of them."""
    return {f[:_STEMS[0]] for f in known}


def _sentence_features(sentence: str, known: Container[str], openings: set[str]) -> set[str]:
    return {f for w in _WORD.findall(sentence.lower()) if f"{w} "[:_STEMS[0]] in openings
            for f in _features(w) if f in known}


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of words and beginnings, and the bias, of the sentence score."""

    weights: dict[str, float]
    bias: float

    @cached_property
    def openings(self) -> set[str]:
        return _openings(self.weights)

    def mentions(self, texts: list[str | None]) -> np.ndarray:
        """Whether each text holds any word with a weight; each distinct word is tried once."""
        numbered, ends = [], []
        for run in runs(texts):
            words = pc.ascii_split_whitespace(pc.utf8_lower(pa.array(texts[run], pa.large_string()).fill_null("")))
            numbered.append(words.flatten().dictionary_encode())
            ends.append(np.asarray(words.offsets) - words.offsets[0].as_py())
        if not numbered:
            return np.empty(0, bool)
        numbered = pa.chunked_array(numbered).unify_dictionaries().chunks
        hit = np.array([bool(_sentence_features(w, self.weights, self.openings)) for w in numbered[0].dictionary.to_pylist()], bool)
        found = []
        for part, at in zip(numbered, ends, strict=True):
            hits = np.concatenate([[0], np.cumsum(hit[part.indices.to_numpy()])])
            found.append(np.diff(hits[at]) > 0)
        return np.concatenate(found)

    def sentences(self, text: str | None) -> list[tuple[int, int, float]]:
        """Start, end and score of each sentence that holds a word with a weight."""
        found, start = [], 0
        text = text or ""
        for end in [m.end() for m in _SENTENCE.finditer(text)] + [len(text)]:
            held = _sentence_features(text[start:end], self.weights, self.openings)
            if held:
                total = self.bias + sum(self.weights[f] for f in sorted(held))
                found.append((start, end, float(1 / (1 + np.exp(-total)))))
            start = end
        return found


def _noisy_or(scores: list[float]) -> float:
    return float(1 - np.prod([1 - s for s in scores])) if scores else 0.0


def _word_counts(labels: list[int], texts: list[str | None]) -> Iterator[pd.DataFrame]:
    """Clean and toxic texts that hold each word or beginning, counted for each run of texts; '' stands for all texts."""
    for run in runs(texts):
        counts: dict[str, list[int]] = {}
        for label, text in zip(labels[run], texts[run], strict=True):
            seen = set(_WORD.findall((text or "").lower()))
            for w in {"", *(f for x in seen for f in _features(x))}:
                counts.setdefault(w, [0, 0])[int(label == 1)] += 1
        clean, toxic = zip(*counts.values(), strict=True)
        yield pd.DataFrame({"word": list(counts), "clean": clean, "toxic": toxic})


def learn(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the model on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic 0 or 1).

    At most SAMPLE_DOCS labelled documents are used, chosen by a hash of their id. Null labels
    teach nothing. Without both kinds of label the model has no words and every score is 0.
    """
    known = labels.where("toxic IS NOT NULL").select("doc_id", "toxic").orderBy(
        F.xxhash64("doc_id"), "doc_id", "toxic").limit(SAMPLE_DOCS)
    sample = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("toxic", "text")

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in text_runs(batches, BATCH_CHARS):
            for counts in _word_counts(run["toxic"].to_pylist(), run["text"].to_pylist()):
                yield pa.RecordBatch.from_pandas(counts, preserve_index=False)

    n = F.col("toxic") + F.col("clean")
    counts = saved(sample.mapInArrow(words, "word string, clean bigint, toxic bigint").groupBy("word").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where((F.col("word") == "") | (n >= MIN_DOCS)), "words")
    totals = counts.where("word = ''").first()
    if totals is None or not totals.clean or not totals.toxic:
        return ToxicityModel({}, 0.0)
    share = totals.toxic / (totals.toxic + totals.clean)
    z = (F.col("toxic") - n * share) / F.sqrt(n * share * (1 - share))
    chosen = counts.where("word <> ''").select("word", z.alias("z")).where(F.col("z") >= _MIN_Z)
    vocabulary = sorted(r.word for r in chosen.orderBy(F.desc("z"), "word").limit(VOCABULARY).collect())
    place = {w: i for i, w in enumerate(vocabulary)}
    openings = _openings(place)

    def sentences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in text_runs(batches):
            found = [[sorted(place[f] for f in _sentence_features(s, place, openings)) for s in _SENTENCE.split(text or "")]
                     for text in run["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "toxic": pa.array([int(label == 1) for label in run["toxic"].to_pylist()], pa.int32()),
                "sentences": pa.array([[f for f in text if f] for text in found], pa.list_(pa.list_(pa.int32())))})

    bags = sample.mapInArrow(sentences, "toxic int, sentences array<array<int>>").collect()
    return _fit(vocabulary, [(r.toxic, r.sentences) for r in bags])


def _fit(vocabulary: list[str], bags: list[tuple[int, list[list[int]]]], steps: int = 400) -> ToxicityModel:
    """Gradient ascent on the labels' likelihood under noisy-or.

    Labels may be wrong: a document is labelled toxic with probability ``floor`` if nothing in it
    is, and with probability ``ceiling`` if something is. Both are fitted with the weights.
    """
    bags = sorted(bags)
    toxic = np.array([b[0] for b in bags], float)
    owner = np.repeat(np.arange(len(bags)), [len(b[1]) for b in bags])
    flat = [s for b in bags for s in b[1]]
    if not flat:
        return ToxicityModel({}, 0.0)
    row = np.repeat(np.arange(len(flat)), [len(s) for s in flat])
    word = np.concatenate([np.array(s, int) for s in flat])
    floor = min(max(toxic[np.setdiff1d(np.arange(len(bags)), owner)].mean() if len(set(owner)) < len(bags) else 0.01,
                    0.001), 0.4)
    ceiling, w, bias = 0.95, np.full(len(vocabulary), 1.0), 0.0
    moments = np.zeros((2, len(vocabulary) + 1))
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-(bias + np.bincount(row, w[word], len(flat)))))
        clean = np.exp(np.bincount(owner, np.log1p(-np.minimum(p, 1 - 1e-9)), len(bags)))
        seen = floor + (ceiling - floor) * (1 - clean)
        slope = (toxic / seen - (1 - toxic) / (1 - seen)) * (ceiling - floor)
        by_sentence = slope[owner] * clean[owner] * p
        gradient = np.append(np.bincount(word, by_sentence[row], len(w)) - _PRIOR * w, by_sentence.sum() - _PRIOR * bias)
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.99 * moments[1] + 0.01 * gradient ** 2
        change = 0.1 * moments[0] / (1 - 0.9 ** step) / (np.sqrt(moments[1] / (1 - 0.99 ** step)) + 1e-8)
        w, bias = w + change[:-1], bias + change[-1]
        weight = 1 - clean
        if weight.sum() > 1:
            ceiling = float(np.clip((weight * toxic).sum() / weight.sum(), floor + 0.3, 0.99))
    return ToxicityModel(dict(zip(vocabulary, w.tolist(), strict=True)), float(bias))


def score(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """Add ``score``, ``predicted`` (1 from ``threshold`` on) and ``offences`` to ``docs``, in place of columns of these names.

    ``offences`` holds start, end and score of the sentences that score 0.5 or more, as offsets in
    code points. A null or empty text scores 0.
    """
    offence = pa.struct({"start": pa.int32(), "end": pa.int32(), "score": pa.float64()})

    def rate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (batch[run].to_pylist() for batch in batches for run in runs(batch)):
            found = [model.sentences(t) if any_ else [] for t, any_ in zip(texts, model.mentions(texts), strict=True)]
            scores = [_noisy_or([s for *_, s in f]) for f in found]
            offences = [[{"start": a, "end": b, "score": s} for a, b, s in f if s >= 0.5] for f in found]
            yield pa.StructArray.from_arrays(
                [pa.array(scores, pa.float64()), pa.array(offences, pa.list_(offence))], names=["score", "offences"])

    rated = F.arrow_udf(rate, "score double, offences array<struct<start: int, end: int, score: double>>")
    return docs.withColumn("_rated", rated(F.col("text"))).drop("score", "predicted", "offences").select(
        "*", "_rated.score", (F.col("_rated.score") >= threshold).cast("int").alias("predicted"),
        "_rated.offences").drop("_rated")
