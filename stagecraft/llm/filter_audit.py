"""What each of several document filters removes, in every order they could run in.

A filter that runs late removes only what earlier ones left, so its own count says little about
its worth. Documents are first counted by the set of filters they fail. Each such cell is then
folded over all orders, as an expression: for every order and step it says how many of its
documents are kept or removed there. Adding the cells up place by place gives the report, so
the work on documents does not grow with the number of orders.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: White space between words; other characters form words.
_WORD = r"[^\x20\x09-\x0D]+"
#: What the report counts at each step of an order.
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
_STEPS = f"array<struct<{', '.join(f'{c}: bigint' for c in COUNTS)}>>"


def text_faults(text: Column) -> list[Column]:
    """Whether a text is short, repetitive, rich in capitals, or holds a symbol of mark-up."""
    words = F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))
    n = F.size(words)
    return [n < 200, F.size(F.array_distinct(words)) * 100 < n * 50,
            F.length(F.regexp_replace(text, "[^A-Z]+", "")) * 100 > F.length(text) * 3,
            text.rlike("[#$%&*|]")]


def count_by_faults(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Count ``docs`` (doc_id, text, lang) by language and by the set of filters they fail.

    Filters are those of ``text_faults`` and, last, being a copy: of all rows with one text, in
    any language, only the first by doc_id passes; null ids come after all others. A null text
    is empty, a null lang the empty string. ``labels`` (doc_id, quality, toxic) may lack
    documents, hold nulls or repeat an id: one row that says 1 is enough.

    Returns ``part``, ``fails`` (bit i is set if filter i fails), and the numbers of documents
    ``n``, of good ones ``good`` and of toxic ones ``toxic``.
    """
    text = F.coalesce("text", F.lit(""))
    faults = text_faults(text)
    mask = sum((F.when(fault, 1 << i).otherwise(0) for i, fault in enumerate(faults)), F.lit(0))
    rows = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
        mask.alias("mask"))
    judged = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        *(F.max(F.coalesce(F.col(column) == 1, F.lit(False))).cast("int").alias(name)
          for column, name in (("quality", "good"), ("toxic", "toxic"))))
    rows = rows.join(judged, "doc_id", "left").fillna(0, ["good", "toxic"])

    # Copies are summed before they meet, so a text with many copies is a few rows from here on.
    cell = ["part", "mask", "good", "toxic"]
    texts = rows.groupBy("digest", *cell).agg(
        F.count("*").alias("n"), F.min(F.struct(F.isnull("doc_id"), "doc_id")).alias("first"))
    leads = F.row_number().over(Window.partitionBy("digest").orderBy("first", *cell)) == 1
    counted = texts.withColumn("lead", leads.cast("bigint")).groupBy(cell).agg(
        F.sum("lead").alias("lead"), F.sum("n").alias("n"))
    split = counted.select("part", "good", "toxic", F.inline(F.array(
        F.struct(F.col("mask").alias("fails"), F.col("lead").alias("n")),
        F.struct((F.col("mask") + (1 << len(faults))).alias("fails"), (F.col("n") - F.col("lead")).alias("n")))))
    return split.where("n > 0").groupBy("part", "fails").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"),
        F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def _steps(order: Column, filters: str) -> Column:
    """Fold one cell over one order of filters: its counts at each step."""

    def step(state: Column, place: Column) -> Column:
        bit = F.position(F.substring(order, place, F.lit(1)), F.lit(filters)) - 1
        gone, fails = state["gone"], F.getbit("fails", bit) == 1
        only = F.bit_count("fails") == 1
        here = {"kept": (~gone & ~fails, "n"), "removed": (~gone & fails, "n"), "redundant": (gone & fails, "n"),
                "unique_fails": (fails & only, "n"), "good_lost": (~gone & fails, "good"),
                "toxic_lost": (~gone & fails, "toxic")}
        counts = F.struct(*(F.when(here[c][0], F.col(here[c][1])).otherwise(0).alias(c) for c in COUNTS))
        return F.struct((gone | fails).alias("gone"), F.concat(state["steps"], F.array(counts)).alias("steps"))

    start = F.struct(F.lit(False).alias("gone"), F.array().cast(_STEPS).alias("steps"))
    return F.aggregate(F.sequence(F.lit(1), F.length(order)), start, step, lambda state: state["steps"])


def _added(a: Column, b: Column) -> Column:
    """Two arrays of counts, added up place by place."""
    return F.zip_with(a, b, lambda x, y: F.struct(*((x[c] + y[c]).alias(c) for c in COUNTS)))


def audit(cells: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """Report what every filter does at every step of every order, for each part.

    ``cells`` is what ``count_by_faults`` returns; ``filters`` names its filters by a letter
    each. There are n! orders, so this is for a handful of filters. Returns ``part``,
    ``filter_order``, ``step`` (from 1; the filter is that letter of the order) and numbers of documents:

    * ``kept`` after this step, ``removed`` here, and ``redundant``: failing, but removed earlier;
    * ``unique_fails``: failing this filter only;
    * ``good_lost`` and ``toxic_lost``: removed here and labelled so;
    * ``shapley``: what this filter removes, at any step, summed over all orders.

    No cells give no rows.
    """
    # One constant, which reaches every task with the plan.
    orders = F.split(F.lit(" ".join(map("".join, permutations(filters)))), " ")
    folded = cells.select("part", F.flatten(F.transform(orders, lambda order: _steps(order, filters))).alias("steps"))
    # A part has one cell for each set of filters at most.
    merged = folded.groupBy("part").agg(F.collect_list("steps").alias("all")).select("part", F.aggregate(
        F.slice("all", 2, 1 << len(filters)), F.get("all", F.lit(0)), _added).alias("steps"))
    rows = merged.select("part", F.posexplode("steps").alias("place", "counts"))
    order = F.get(orders, F.floor(F.col("place") / len(filters)).cast("int"))
    rows = rows.select("part", order.alias("filter_order"), (F.col("place") % len(filters) + 1).alias("step"), "counts.*")
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    return rows.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", letter)))
