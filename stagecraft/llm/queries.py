"""The corpus operations applied to a folder of Parquet tables, with production settings."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..workspace import new_folder
from . import (centroids, filter_audit, fingerprints, id_store, language, main_text, mixture, near_copies, neighbours,
               packing, pieces, sharding, toxicity)
from .tables import saved
from .token_ids import tokenizer_path

WORD_TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id files and report what the files hold for each."""
    path = new_folder(spark, "token_ids")
    id_store.write_ids(_table(spark, folder, "documents"), path, tokenizer_path(WORD_TOKENIZER), end_id=1)
    return id_store.read_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into power-of-two sequences and report each piece."""
    packed = packing.pack(_table(spark, folder, "documents"), tokenizer_path(WORD_TOKENIZER), end_id=2)
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents that share at least 80 per cent of their word pairs."""
    return near_copies.near_copies(_table(spark, folder, "documents"), shingle_words=2)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents").withColumn("held_out", _fold("doc_id", 4) == 2)
    learned = language.learn(docs.where(~F.col("held_out")), F.col("text"), F.col("lang"))
    return language.classify(docs.select("doc_id", "held_out", "text"), learned).drop("text")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labels."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(_fold("doc_id", 3) != 1)
    model = toxicity.learn(docs, labels)
    scored = toxicity.score(docs, model).drop("text")
    return scored.withColumn("held_out", _fold("doc_id", 3) == 1)


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Deal all documents out to shards whose row counts differ by one at most."""
    text = F.col("text").cast("binary")
    rows = _table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("bigint").alias("size"),
        F.crc32(F.coalesce(text, F.lit("").cast("binary"))).alias("text_crc32"), F.lit("rows").alias("law"))
    return sharding.assign_shards(rows, "doc_id", shards).withColumn("grown_shard", F.lit(None).cast("int"))


def _fold(column: str, folds: int) -> Column:
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return main_text.extract(pages, main_text.train()).select("page_id", "url", "text", "n_chars")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, and how alike they are.

    The edited copy of a document ends in the beginning of the document before it.
    """
    docs = fingerprints.with_next(_table(spark, folder, "documents"))
    n, third = F.length("text"), F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - third), F.substring("next_text", F.lit(1), third))
    docs = docs.withColumn("edited", edited)
    found = docs.select(
        "doc_id", n.cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.prints(F.col("marks")).alias("own"), fingerprints.prints(F.col("next_marks")).alias("next"),
        fingerprints.prints(fingerprints.marks(F.col("edited"))).alias("changed"))
    return found.select(
        "doc_id", "n_chars", "edited_sha256", fingerprints.as_text(F.col("own")).alias("fingerprint"),
        fingerprints.as_text(F.col("changed")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        fingerprints.likeness(F.col("own"), F.col("next")).alias("near_next"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with a SentencePiece vocabulary, decode them again and compare."""
    encoded = pieces.encode_pieces(
        _table(spark, folder, "documents").select("doc_id", "text"), tokenizer_path("piece_bpe_32k.model"))
    return encoded.select("doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32"), F.col("same").alias("round_trip"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove for each language, in each of their 120 orders."""
    return filter_audit.audit(filter_audit.count_by_faults(
        _table(spark, folder, "documents"), _table(spark, folder, "labels")))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents so that sources weigh 1, 2, 3 in turn, none at more than three times its size."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
    docs = saved(_table(spark, folder, "documents").select("doc_id", "source", words.alias("size")), "sizes")
    return mixture.mix(docs, mixture.source_targets(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Put all vectors in 16 clusters, with the sums of squared distances and each centroid's checksum."""
    found, means = centroids.cluster(_table(spark, folder, "embeddings"))
    sums = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())  # a row for each cluster
    clusters = spark.createDataFrame(
        [(c, n, sum(sums.values()), hashlib.sha256(",".join(map(str, means[c].tolist())).encode()).hexdigest())
         for c, n in sums.items()], "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
