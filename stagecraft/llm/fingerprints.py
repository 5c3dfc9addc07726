"""Document fingerprints that tell which passages differ: invertible Bloom lookup sketches.

A text is cut into short paragraphs where its own words say so, so an edit changes only passages near it.
Each passage's digest goes to one cell in each of three tables; a cell keeps the signed number
of its digests and their exclusive or. Subtracting two sketches leaves only digests that
one text has and the other lacks. Peeling takes them out: a cell with one digest shows it, and
removing it from its other cells lays more of them bare. The tables grow with the number of
passages. If cells remain after peeling, larger tables are tried.

Everything is built from Spark's own functions and stays within the row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Passages have about ``2 ** _PARAGRAPH`` words, however long the text is.
_PARAGRAPH = 5
#: Texts too short for so many paragraphs are cut finer.
_LEAST_PASSAGES = 8
_WORD_CHARS = 6
#: Longer words are taken letter by letter, as in scripts without spaces.
_LONGEST_WORD = 30
#: Passages of more than so many times the usual length are cut again.
_TOO_LONG = 4
#: Growth of the tables for the retries.
_GROWTH = (1, 4, 16)
_LEAST_CELLS = 16
_KEY_BITS = 40
_KEY = (1 << _KEY_BITS) - 1
#: Rounds of peeling; each takes out all digests that lie bare.
_ROUNDS = 30
#: Rows of a run of neighbouring documents, and runs at most.
_RUN_ROWS, _RUNS = 2000, 4096


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Use ``value`` in an expression while computing it once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _digest(value: Column) -> Column:
    """40 bits of a hash, below 23 bits that confirm them."""
    return _let(F.xxhash64(value).bitwiseAND(F.lit(_KEY)), _confirmed)


def _confirmed(key: Column) -> Column:
    return F.shiftleft(F.xxhash64(key).bitwiseAND(F.lit((1 << 23) - 1)), _KEY_BITS).bitwiseOR(key)


def _words(text: Column) -> Column:
    """The words of a text; very long ones letter by letter."""
    return _let(F.split(text, r"\s+"), lambda words: F.when(
        F.exists(words, lambda w: F.length(w) > _LONGEST_WORD), F.flatten(F.transform(words, lambda w: F.when(
            F.length(w) > _LONGEST_WORD, F.split(w, "")).otherwise(F.array(w))))).otherwise(words))


def _stretches(ends: Column, use: Callable[[Column, Column], Column]) -> Column:
    """``use`` of the place before each stretch and of its last place, from the sorted last places."""
    return F.transform(ends, lambda end, j: use(F.coalesce(F.get(ends, j - 1), F.lit(0)), end))


def _passages(words: Column, pairs: Column, level: Column) -> Column:
    """Distinct digests of the passages of about ``2 ** level`` words each.

    A passage ends at a pair of neighbouring words whose hash ends in ``level`` zero bits. One
    that gets too long, as in repeated text, also ends at pairs with the least hash around.
    """
    def least(size: Column, i: Column) -> Column:
        half = F.floor(size / 2).cast("int")
        return F.get(pairs, i - 1) == F.array_min(F.slice(pairs, F.greatest(F.lit(1), i - half), size + 1))

    def cut(size: Column) -> Column:
        last = F.size(words)
        ends = F.filter(F.sequence(F.lit(1), last), lambda i: (i == last) | (
            F.get(pairs, i - 1).bitwiseAND((size - 1).cast("bigint")) == 0))
        return _let(ends, lambda e: F.flatten(_stretches(e, lambda start, end: F.when(
            end - start <= _TOO_LONG * size, F.array(end)).otherwise(F.filter(
                F.sequence(start + 1, end), lambda i: (i == end) | least(size, i))))))

    return _let(_let(F.pow(F.lit(2.0), level).cast("int"), cut), lambda e: F.array_distinct(_stretches(
        e, lambda start, end: _digest(F.slice(words, start + 1, end - start)))))


def _level(text: Column) -> Column:
    """Doublings of the passage length for a text's length."""
    return F.least(F.lit(_PARAGRAPH), F.greatest(F.lit(0), F.floor(F.log2(
        F.greatest(F.length(text), F.lit(1)) / (_WORD_CHARS * _LEAST_PASSAGES))).cast("int")))


def marks(text: Column) -> Column:
    """Passage digests of a text at the level of its length and at all above, up to paragraphs.

    So any two texts have a level in common.
    """
    def at_levels(words: Column, pairs: Column) -> Column:
        return F.transform(F.sequence(_level(text), F.lit(_PARAGRAPH)), lambda level: F.when(
            F.length(text) == 0, F.array().cast("array<bigint>")).otherwise(_passages(words, pairs, level)))

    return F.struct(_level(text).alias("level"), _let(_words(text), lambda words: _let(
        F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1))),
        lambda pairs: at_levels(words, pairs))).alias("parts"))


def _entries(digests: Column, cells: Column) -> Column:
    """What signed digests (n, x) add to their cells of three tables, numbered one after the other."""
    return F.flatten(F.transform(digests, lambda d: F.array(*(F.struct(
        (F.xxhash64(d["x"], F.lit(t)).bitwiseAND((cells - 1).cast("bigint")) + t * cells).alias("c"),
        d["n"].alias("n"), d["x"].alias("x")) for t in range(3)))))


def _summed(entries: Column) -> Column:
    """One entry for each cell that is not empty, in order."""
    def add(one: Column, other: Column) -> Column:
        return F.struct(one["c"].alias("c"), (one["n"] + other["n"]).alias("n"), one["x"].bitwiseXOR(other["x"]).alias("x"))

    def by_cell(entries: Column) -> Column:
        ends = F.filter(F.transform(entries, lambda _, i: i + 1), lambda i: ~F.get(entries, i)["c"].eqNullSafe(
            F.get(entries, i - 1)["c"]))
        return _let(ends, lambda e: _stretches(e, lambda start, end: F.when(
            end - start == 1, F.get(entries, start)).otherwise(F.aggregate(
                F.slice(entries, start + 2, end - start - 1), F.get(entries, start), add))))

    return F.filter(_let(F.sort_array(entries), by_cell), lambda c: (c["n"] != 0) | (c["x"] != 0))


def _signed(digests: Column) -> Column:
    return F.transform(digests, lambda d: F.struct(F.lit(1).alias("n"), d.alias("x")))


def sketch(digests: Column, cells: Column) -> Column:
    """The filled cells of three tables of ``cells`` cells: place ``c``, number ``n`` and exclusive or ``x``."""
    return _summed(_entries(_signed(digests), cells))


def _minus(entries: Column) -> Column:
    return F.transform(entries, lambda e: e.withField("n", -e["n"]))


def differing(one: Column, other: Column, cells: Column) -> Column:
    """Digests that only one of two sketches holds; null if peeling leaves cells over."""
    def bare(sketched: Column) -> Column:
        return F.array_distinct(F.transform(F.filter(sketched, lambda c: (F.abs(c["n"]) == 1) & (
            c["x"] == _confirmed(c["x"].bitwiseAND(F.lit(_KEY))))), lambda c: F.struct(c["n"].alias("n"), c["x"].alias("x"))))

    start = F.struct(_summed(F.concat(one, _minus(other))).alias("cells"), F.array().cast("array<bigint>").alias("found"))

    def step(state: Column, _: Column) -> Column:
        return F.when(F.size(state["cells"]) == 0, state).otherwise(_let(bare(state["cells"]), lambda taken: F.when(
            F.size(taken) == 0, state).otherwise(F.struct(
            _summed(F.concat(state["cells"], _minus(_entries(taken, cells)))).alias("cells"),
            F.concat(state["found"], F.transform(taken, lambda d: d["x"])).alias("found")))))

    peeled = F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), start, step)
    return _let(peeled, lambda p: F.when(F.size(p["cells"]) == 0, p["found"]))


def _table_cells(digests: Column) -> Column:
    """Cells of a table: a power of two, no less than the digests."""
    return F.greatest(F.lit(_LEAST_CELLS), F.pow(F.lit(2.0), F.ceil(F.log2(
        F.greatest(F.size(digests), F.lit(1)).cast("double")))).cast("int"))


def prints(marked: Column) -> Column:
    """The fingerprint of a text from its ``marks``: the digests and a sketch of them at each level."""
    def at(digests: Column) -> Column:
        return _let(_table_cells(digests), lambda n: F.struct(
            digests.alias("digests"), n.alias("size"), sketch(digests, n).alias("cells")))
    return _let(marked, lambda m: F.struct(m["level"].alias("level"), F.transform(m["parts"], at).alias("parts")))


def as_text(found: Column) -> Column:
    """A fingerprint in letters: level, then for each sketch the passages, the table size and the filled cells."""
    def cells(part: Column) -> Column:
        filled = F.transform(part["cells"], lambda c: F.concat_ws(
            ".", c["c"].cast("string"), c["n"].cast("string"), F.lower(F.hex(c["x"]))))
        return F.concat_ws(":", F.size(part["digests"]).cast("string"), part["size"].cast("string"), F.array_join(filled, ","))
    return F.concat_ws("/", found["level"].cast("string"), F.transform(found["parts"], cells))


def likeness(one: Column, other: Column) -> Column:
    """Share of passages that two fingerprints have in common, 0 to 1, at the coarser of their levels.

    The sketches are subtracted and peeled; if that fails, larger ones are made, and at last the
    digests themselves are compared. Two empty texts are alike.
    """
    def sized(part: Column, size: Column) -> Column:
        return F.when(part["size"] == size, part["cells"]).otherwise(sketch(part["digests"], size))

    def compare(a: Column, b: Column) -> Column:
        total = F.size(a["digests"]) + F.size(b["digests"])
        tries = [_let(F.greatest(a["size"], b["size"]) * n, lambda size: differing(
            sized(a, size), sized(b, size), size)) for n in _GROWTH]
        lost = F.size(F.coalesce(*tries, F.concat(
            F.array_except(a["digests"], b["digests"]), F.array_except(b["digests"], a["digests"]))))
        return F.when(total == 0, F.lit(1.0)).otherwise(1 - lost / total)

    def part(found: Column, level: Column) -> Column:
        return F.get(found["parts"], level - found["level"])

    level = F.greatest(one["level"], other["level"])
    return _let(F.struct(part(one, level).alias("a"), part(other, level).alias("b")), lambda p: compare(p["a"], p["b"]))


def _bounds_below(value: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are less than ``value``, by halving."""
    known = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")

    def look(below: Column, width: int) -> Column:
        return _let(below, lambda n: F.when(F.get(known, n + width - 1) < value, n + width).otherwise(n))

    below = F.lit(0)
    for bit in reversed(range(len(bounds).bit_length())):
        below = look(below, 1 << bit)
    return below


def with_next(docs: DataFrame) -> DataFrame:
    """Each text with its ``marks``, and ``next_text`` and ``next_marks`` of the document before it.

    Documents are in order of ``doc_id``; a null text is empty.

    The first document gets the text of the last. Documents are dealt out in runs of neighbouring
    ids; each run also gets the last document of the run before it.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    total = rows.where("doc_id IS NOT NULL").count()
    runs = max(1, min(_RUNS, total // _RUN_ROWS))
    shares = [i / runs for i in range(1, runs)]
    run = F.lit(0)
    if shares:
        bounds = sorted(set(rows.agg(F.percentile_approx("doc_id", shares, 10 * runs)).first()[0]))
        run = _bounds_below(F.col("doc_id"), bounds)
    rows = rows.withColumn("_run", run)
    last = rows.groupBy("_run").agg(F.max("doc_id").alias("doc_id")).where("doc_id IS NOT NULL")
    # A row for each run: at most _RUNS.
    every = Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    joints = last.select("doc_id", F.coalesce(F.lead("_run").over(Window.orderBy("_run")), F.first("_run").over(every))
                         .alias("_to"))
    brought = rows.join(F.broadcast(joints), "doc_id").select(
        "doc_id", "text", F.col("_to").alias("_run"), F.lit(0).alias("_own"))
    order = Window.partitionBy("_run").orderBy("_own", "doc_id")
    both = rows.withColumn("_own", F.lit(1)).unionByName(brought).withColumn("marks", marks(F.col("text")))
    return both.withColumn("next_text", F.lag("text").over(order)).withColumn(
        "next_marks", F.lag("marks").over(order)).where("_own = 1").select(
        "doc_id", "text", "marks", F.coalesce("next_text", "text").alias("next_text"),
        F.coalesce("next_marks", "marks").alias("next_marks"))
