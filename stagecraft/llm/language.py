"""Language of a text by compression: the language whose dictionary makes it smallest.

For each language a zstandard dictionary of raw text is laid before the compressor. Text of
that language repeats its letter sequences, so it compresses best with the right one.

A text is rejected if the chosen language leads by too little. The lead is taken in each half of the
text, and the smaller one counts, so a text in two languages has none. How much is too little
is learned from labelled texts of about the same length.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of raw text in each language's dictionary.
DICTIONARY_BYTES = 250_000
#: Labelled texts taken for each language, at most, to fill its dictionary.
SAMPLE_TEXTS = 600
#: Texts up to this many characters are preferred for the sample, so that it holds many.
_SHORT = 4000
#: Bytes compressed at a time, so that a long text cannot serve as its own dictionary.
_PIECE_BYTES = 2048
#: Bytes saved that make a language e times likelier than the next.
_BYTES_PER_E = 3.0
#: Characters of a labelled text that are learned from, at most.
LEARNED_CHARS = 20_000
#: Every so many sampled texts, one is kept out of the dictionaries to measure leads on.
_MEASURED = 3
#: Texts of similar length whose leads are looked at together, and the share of them that may be rejected.
_GROUP, TOLERATED = 100, 0.01
#: Shorter texts have too few words to look at their halves.
_HALVED_BYTES = 200

_NO_LETTERS = bytes(c for c in range(33, 127) if not chr(c).isalpha())


@dataclass(frozen=True)
class Languages:
    """A dictionary for each language, and the least lead a text needs, by length.

    ``leads`` holds (length in bytes, least lead) in ascending order; each goes for texts up to that
    length, the last for all longer ones too.
    """

    dictionaries: dict[str, bytes]
    leads: list[tuple[int, float]]

    def least_lead(self, length: int) -> float:
        place = bisect_left(self.leads, (length,))
        return self.leads[min(place, len(self.leads) - 1)][1] if self.leads else 0.0


def _plain(text: str) -> bytes:
    """Lower-case text without ASCII digits, punctuation and signs."""
    return text.lower().encode("utf-8", "replace").translate(None, _NO_LETTERS)


def _compressor(raw: bytes) -> zstandard.ZstdCompressor:
    """A compressor that has seen ``raw`` and also uses matches of three bytes."""
    settings = zstandard.ZstdCompressionParameters.from_level(
        5, source_size=_PIECE_BYTES, dict_size=len(raw), min_match=3,
        write_content_size=False, write_checksum=False, write_dict_id=False)
    ready = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    ready.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=ready, compression_params=settings)


def _sizes(raw: bytes, compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
    """Compressed size of each half of ``raw`` (or of all, if short) with each compressor."""
    half = -(-len(raw) // 2) if len(raw) >= _HALVED_BYTES else max(len(raw), 1)
    return np.array([[sum(len(c.compress(part[i:i + _PIECE_BYTES])) for i in range(0, max(len(part), 1), _PIECE_BYTES))
                      for c in compressors] for part in (raw[at:at + half] for at in range(0, max(len(raw), 1), half))], float)


def _lead(sizes: np.ndarray, best: int) -> float:
    """Bytes that language ``best`` saves over the best other one, in the half where it saves less."""
    others = np.delete(sizes, best, axis=1)
    return float((others.min(axis=1) - sizes[:, best]).min()) if others.size else np.inf


def learn(docs: DataFrame, text: Column, lang: Column) -> Languages:
    """Learn every value of ``lang`` from at most SAMPLE_TEXTS texts each.

    Rows with a null text or language teach nothing, and copies of a text count once. The choice
    of texts depends on their content alone. The result is bounded by the number of languages.
    """
    known = docs.select(text.alias("text"), lang.alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    known = known.withColumn("_key", F.xxhash64("text"))
    chosen = _sample(known.select("lang", (F.length("text") > _SHORT).alias("_long"), "_key").distinct())
    texts = known.join(F.broadcast(chosen), ["lang", "_key"]).groupBy("lang", "_place").agg(
        F.min(F.substring("text", 1, LEARNED_CHARS)).alias("text"))

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        plain = [_plain(t) for t in rows.sort_values("_place").text]
        taught = b" ".join(t for i, t in enumerate(plain) if i % _MEASURED)
        return pd.DataFrame({"lang": rows.lang.iloc[:1], "raw": [taught[:DICTIONARY_BYTES]], "kept_out": [plain[::_MEASURED]]})

    found = texts.groupBy("lang").applyInPandas(gather, "lang string, raw binary, kept_out array<binary>").collect()
    found.sort(key=lambda r: r.lang)
    dictionaries = {r.lang: bytes(r.raw) for r in found}
    return Languages(dictionaries, _least_leads(list(dictionaries.values()), [[*map(bytes, r.kept_out)] for r in found]))


def _least_leads(dictionaries: list[bytes], texts: list[list[bytes]]) -> list[tuple[int, float]]:
    """By length, the lead that all but a tolerated share of rightly recognised ``texts`` (by language) have.

    No length asks for more than the median one does. Too few texts to tell ask for no lead.
    """
    compressors = [_compressor(raw) for raw in dictionaries]
    leads = []
    for language, own in enumerate(texts):
        for raw in own:
            sizes = _sizes(raw, compressors)
            if sizes.sum(axis=0).argmin() == language:
                leads.append((len(raw), _lead(sizes, language)))
    leads.sort()
    n = len(leads) // _GROUP
    groups = [leads[i * len(leads) // n:(i + 1) * len(leads) // n] for i in range(n)]
    least = [sorted(lead for _, lead in group)[int(TOLERATED * len(group))] for group in groups]
    return [(group[-1][0], min(lead, float(np.median(least)))) for group, lead in zip(groups, least, strict=True)]


def _sample(keys: DataFrame) -> DataFrame:
    """The first SAMPLE_TEXTS distinct ``keys`` (lang, _long, _key) of each language, short texts first.

    Hashes are spread evenly, so a key's place can be foretold from the counts. Only keys
    foretold within twice the sample are sorted, however many there are.
    """
    counts = keys.groupBy("lang").agg(F.count_if(~F.col("_long")).alias("_shorts"), F.count_if("_long").alias("_longs"))
    share = F.col("_key") / F.lit(2.0 ** 64) + 0.5
    foretold = F.when(F.col("_long"), F.col("_shorts") + share * F.col("_longs")).otherwise(share * F.col("_shorts"))
    near = keys.join(F.broadcast(counts), "lang").where(foretold <= 2 * SAMPLE_TEXTS)
    order = Window.partitionBy("lang").orderBy("_long", "_key")
    return near.select("lang", "_key", F.row_number().over(order).alias("_place")).where(
        F.col("_place") <= SAMPLE_TEXTS)


def classify(docs: DataFrame, learned: Languages, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to ``docs``, in place of columns of these names.

    ``score`` is the share of the chosen language in weights that fall with the compressed
    size. A null text, or one without a letter, is ``und`` with score 0 and rejected; so is every
    text if nothing was learned. Otherwise a text is rejected if its language leads by less than
    labelled texts of its length do. Equal sizes go to the first language in order of name.
    """
    names = list(learned.dictionaries)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = [_compressor(raw) for raw in learned.dictionaries.values()]
        for texts in batches:
            rows = []
            for t in texts:
                if t is None or not names or not any(map(str.isalpha, t)):
                    rows.append(("und", 0.0, True))
                    continue
                raw = _plain(t)
                halves = _sizes(raw, compressors)
                sizes = halves.sum(axis=0)
                best = int(sizes.argmin())
                weights = np.exp((sizes[best] - sizes) / _BYTES_PER_E)
                narrow = _lead(halves, best) < learned.least_lead(len(raw))
                rows.append((names[best], float(weights[best] / weights.sum()), narrow))
            yield pd.DataFrame(rows, columns=["lang_pred", "score", "rejected"])

    guess = F.pandas_udf(predict, "lang_pred string, score double, rejected boolean")
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score", "rejected")]
    return docs.withColumn("_guess", guess(F.col(text))).select(*kept, "_guess.*")
