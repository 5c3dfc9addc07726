"""From raw documents to training sequences, one written stage after the other.

Every stage takes ``(spark, docs, sf_dir)`` and works on what the one before it kept; all but
the last return the columns of ``docs``. ``run`` starts from the ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecraft.llm import language, near_copies, packing, toxicity
from stagecraft.llm.tables import saved
from stagecraft.llm.token_ids import tokenizer_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: no letters, or no language fits better."""
    learned = language.learn(docs, F.col("text"), F.col("lang"))
    return _pick(docs, language.classify(docs.select(F.struct("*").alias("doc"), "text"), learned), "NOT rejected")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which any sentence is toxic, by a model learned from ``labels``."""
    model = toxicity.learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _pick(docs, toxicity.score(docs.select(F.struct("*").alias("doc"), "text"), model), "predicted = 0")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles.

    Every row counts as a document, so rows that repeat an id, or have none, are compared too.
    """
    rows = saved(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered")
    kept = near_copies.near_copies(rows.select(F.col("row").alias("doc_id"), "doc.text")).where("kept")
    return rows.join(kept, rows["row"] == kept["doc_id"], "left_semi").select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the remaining documents into sequences of a power-of-two length."""
    return packing.pack(docs, tokenizer_path(TOKENIZER), END_ID)


STAGES = [
    ("language", keep_known_language),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)


def _pick(docs: DataFrame, judged: DataFrame, condition: str) -> DataFrame:
    """The documents that pass, with their own columns, whatever those are called."""
    return judged.where(condition).select("doc.*").select(*docs.columns)
