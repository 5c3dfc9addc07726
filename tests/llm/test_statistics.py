"""Filter audit, source mixing and centroid clustering against plain Python."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from stagecraft.llm import centroids, filter_audit, mixture, queries

# Texts made up for the tests, odd ones included.
WORDS = " ".join(f"w{i}" for i in range(250))
TEXTS = [None, "", "LOUD", WORDS, WORDS + " $", "a b " * 150, "A B " * 150 + "|", WORDS, "é x\n" * 300, WORDS.upper()]


def _faults(text: str) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {name for name, fails in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": re.search(r"[#$%&*|]", text)}.items() if fails}


def _audited(docs, labels):
    """Every count of the report by (part, order, step), one document after the other."""
    seen, counts, shapley = set(), defaultdict(Counter), Counter()
    rows = []
    for _, text, lang, quality, toxic in sorted((i, t or "", g or "", *labels.get(i, (0, 0))) for i, t, g in docs):
        rows.append((lang, _faults(text) | ({"E"} if text in seen else set()), quality, toxic))
        seen.add(text)
    for order in map("".join, permutations("ABCDE")):
        for lang, faults, quality, toxic in rows:
            gone = False
            for step, name in enumerate(order, 1):
                here, fails = counts[lang, order, step], name in faults
                here["unique_fails"] += faults == {name}
                here["redundant"] += gone and fails
                if fails and not gone:
                    here.update(removed=1, good_lost=quality == 1, toxic_lost=toxic == 1)
                    shapley[lang, name] += 1
                gone |= fails
                here["kept"] += not gone
    return counts, shapley


def test_filter_audit_equals_a_walk_over_documents(spark):
    docs = [(i, TEXTS[i % len(TEXTS)], [None, "en", "", "de"][i % 4]) for i in range(43)]
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, 43, 3)}
    cells = filter_audit.count_by_faults(
        spark.createDataFrame(docs, "doc_id bigint, text string, lang string").selectExpr("*", "lang AS part", "1 AS n"),
        spark.createDataFrame([(i, *x) for i, x in labels.items()] + [(None, 1, 1), (0, None, None)],
                              "doc_id bigint, quality int, toxic int"))
    counts, shapley = _audited(docs, labels)
    found = filter_audit.audit(cells).collect()
    assert len(found) == len(counts) == 3 * 600
    for r in found:
        assert {c: r[c] for c in filter_audit.COUNTS} == {c: counts[r.part, r.filter_order, r.step][c] for c in filter_audit.COUNTS}
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]


def test_filter_audit_of_rows_without_ids_and_of_nothing(spark):
    docs = spark.createDataFrame([(None, WORDS, "en"), (7, WORDS, "en"), (7, WORDS, "en")], "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert {r.fails: r.n for r in filter_audit.count_by_faults(docs, labels).collect()} == {0: 1, 16: 2}
    assert filter_audit.audit(filter_audit.count_by_faults(docs.limit(0), labels)).count() == 0


def test_pivot_keeps_the_sum_and_each_expectation():
    sizes, wanted, rng = np.array([9, 5, 5, 3, 1, 1]), np.array([.3, .5, .9, .2, .7, .4]), np.random.default_rng(3)
    runs = np.array([mixture.pivot(sizes, wanted, rng.random(6)) for _ in range(20_000)])
    assert np.allclose(runs @ sizes, wanted @ sizes)
    assert (((runs > 0) & (runs < 1)).sum(axis=1) <= 1).all()
    assert np.allclose(runs.mean(axis=0), wanted, atol=0.015)


def test_targets_share_the_excess_by_weight(spark):
    rows = [("a", 10), ("b", 1000), (None, 50), ("Z", 300), ("é", 0), ("b", 40)]
    found = {r.source: (r.source_size, r.weight, r.target) for r in mixture.source_targets(
        spark.createDataFrame(rows, "source string, size bigint")).collect()}
    # In order: Z, a, b, é, null. a, é and null stop at three times their size; Z and b share the rest 1 : 3.
    left = 1400 - 30 - 0 - 150
    assert found == {"Z": (300, 1, pytest.approx(left / 4)), "a": (10, 2, 30), "b": (1040, 3, pytest.approx(left * 3 / 4)),
                     "é": (0, 1, 0), None: (50, 2, 150)}


def test_mix_meets_its_targets_over_many_blocks_and_repeats_itself(spark, monkeypatch):
    monkeypatch.setattr(mixture, "BLOCK", 40)
    docs = spark.createDataFrame(
        [(i, "hot" if i % 3 else ["x", "y", None][i % 9 // 3], i * 7919 % 400) for i in range(6000)] + [(None, "x", 5), (1, "x", 5)],
        "doc_id bigint, source string, size bigint")
    targets = mixture.source_targets(docs)
    found = mixture.mix(docs, targets).collect()
    assert len(found) == 6002 and sorted(map(repr, found)) == sorted(map(repr, mixture.mix(docs.repartition(5), targets).collect()))
    taken = Counter()
    for r in found:
        taken[r.source] += r.copies * r.size
        assert r.size == 0 or abs(r.copies - r.target / r.source_size) < 1
    assert all(taken[r.source] == pytest.approx(r.target, rel=0.002) for r in targets.collect())


def test_mix_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id bigint, source string, size bigint")
    assert mixture.mix(docs, mixture.source_targets(docs)).count() == 0


def _clustered(vectors, dimensions):
    """Plain Lloyd on whole numbers: (cluster, distance) by id, and the centroids."""
    kept = {i: [math.floor(64 * x) for x in v] for i, v in vectors
            if i is not None and v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    means = [kept[i] for i in order[:16]]
    for last in (False, False, False, True):
        found = {}
        for i, v in kept.items():
            distance, cluster = min((sum((a - b) ** 2 for a, b in zip(v, m, strict=True)), c) for c, m in enumerate(means))
            found[i] = (cluster, distance)
        for c in range(0 if last else len(means)):
            own = [kept[i] for i, f in found.items() if f[0] == c]
            means[c] = [sum(column) // len(own) for column in zip(*own, strict=True)] if own else means[c]
    return found, means


def test_clusters_equal_plain_lloyd(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, (rng.normal(size=20) + i % 5).tolist()) for i in range(300)]
    vectors += [(300 + i, vectors[0][1]) for i in range(40)]  # copies
    vectors += [(400, None), (401, []), (402, [0.0] * 19), (403, [float("nan")] * 20), (404, [None] * 20),
                (405, [float("inf")] * 20), (406, [0.0] * 20), (None, [1.0] * 20)]
    table = spark.createDataFrame([(*v, "clash") for v in vectors], "vec_id bigint, embedding array<double>, cluster string")
    got, means = centroids.cluster(table.repartition(5), dimensions=20)
    found, expected = _clustered(vectors, 20)
    assert {r.vec_id: (r.cluster, r.distance) for r in got.collect()} == found
    assert means.tolist() == expected


def test_clusters_of_few_vectors_and_of_none(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0]), (2, [3.0, 1.0])], "vec_id bigint, embedding array<float>")
    got, means = centroids.cluster(table, dimensions=2)
    assert len(means) == 2 and {r.distance for r in got.collect()} == {0}
    assert centroids.cluster(table.limit(0), dimensions=2)[0].count() == 0


def test_reports_over_the_tables(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    mixed = queries.mixed_sources(spark, small_dir).collect()
    assert len(mixed) == documents.count() and all(r.taken <= 3 * r.size and r.taken % max(r.size, 1) == 0 for r in mixed)
    parts = documents.selectExpr("coalesce(lang, '')").distinct().count()
    assert queries.filter_interactions(spark, small_dir).count() == 600 * parts

    vectors = [tuple(r) for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").select("vec_id", "embedding").collect()]
    found, means = _clustered(vectors, 64)
    sums = Counter()
    for cluster, distance in found.values():
        sums[cluster] += distance
    want = {(i, c, d, sums[c], sum(sums.values()), hashlib.sha256(",".join(map(str, means[c])).encode()).hexdigest())
            for i, (c, d) in found.items()}
    assert set(map(tuple, queries.vector_clusters(spark, small_dir).collect())) == want
