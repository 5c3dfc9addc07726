"""Corpus operations against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stagecraft.llm import (fingerprints, id_store, language, main_text, near_copies, neighbours, packing, pieces,
                            sharding, toxicity)
from stagecraft.llm.components import connected_components
from stagecraft.llm.labelled_pages import MARK, labelled_pages
from stagecraft.llm.token_ids import tokenizer_path
from stagecraft.workspace import new_folder

# Texts made up for the tests, odd ones included.
TEXTS = [None, "", " ", "one", "one two", "ONE\ttwo", "It's 3, 4. été É\n\nend.", "x" * 3000, "a.. b ., c",
         "the same words again and again " * 200, "日本語 🙂 text"]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id bigint, text string, part string")


@pytest.fixture(scope="module")
def library_ids():
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    return [t.encode(x or "", add_special_tokens=False).ids for x in TEXTS]


def test_elias_fano_selects_every_value():
    for values in ([0], [5], [0, 0, 7, 7, 900], sorted(random.Random(1).choices(range(100_000), k=2000))):
        coded = id_store.EliasFano.from_bytes(id_store.EliasFano.of(np.array(values)).to_bytes())
        assert coded.values().tolist() == values == [coded.select(i) for i in range(len(values))]


def test_id_files_hold_the_library_ids_in_order(spark, library_ids):
    path = new_folder(spark, "t_ids")
    id_store.write_ids(_docs(spark, TEXTS).repartition(3), path, tokenizer_path("word_bpe_49k.json"), 1, segment_ids=50)
    start = 0
    for r, ids in zip(id_store.read_ids(spark, path).orderBy("doc_id").collect(), library_ids, strict=True):
        assert np.frombuffer(r.ids, "<u4").tolist() == [*ids, 1] and (r.start, r.n_tokens) == (start, len(ids) + 1)
        start += len(ids) + 1


def test_packed_pieces_are_powers_of_two_and_join_to_the_ids(spark, library_ids):
    rows = packing.pack(_docs(spark, TEXTS), tokenizer_path("word_bpe_49k.json"), 2, longest=64).collect()
    assert sorted(r.sequence_id for r in rows) == list(range(len(rows)))
    assert all(r.length & (r.length - 1) == 0 and r.length <= 64 for r in rows)
    for i, ids in enumerate(library_ids):
        own = sorted((r.start, r.ids) for r in rows if r.doc_id == i)
        assert np.frombuffer(b"".join(x for _, x in own), "<u4").tolist() == [*ids, 2]


def test_pieces_decode_to_the_text_and_match_a_whole_search(spark):
    codec = pieces.PieceCodec(tokenizer_path("piece_bpe_32k.model"))
    for text in [t for t in TEXTS if t] + ["a  b   c", "x" * 300 + " y"]:
        ids = codec.encode([text])[0]
        assert codec.decode(ids) == text
        runs = list(codec.stream(pieces.SPACE + text.replace(" ", pieces.SPACE)))
        assert [i for run in runs for i in run] == ids.tolist()
    assert pieces.encode_pieces(_docs(spark, TEXTS), tokenizer_path("piece_bpe_32k.model")).where("same").count() == len(TEXTS)


def test_byte_pair_pieces_equal_the_library_ids():
    from sentencepiece import SentencePieceProcessor

    path, rng = tokenizer_path("piece_bpe_32k.model"), random.Random(11)
    texts = [t for t in TEXTS if t] + ["".join(rng.choices("aexthn  0=-\n\té日🙂", k=rng.randint(1, 60))) for _ in range(2000)]
    found = pieces.PieceCodec(path).encode(texts)
    assert [ids.tolist() for ids in found] == SentencePieceProcessor(model_file=path).encode(texts)


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    found = dict(connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect())
    assert {found[i] for i in range(1, 41)} == {1} and {found[i] for i in range(100, 120)} == {100}


@pytest.mark.parametrize(("block", "shingles"), [(400, 2_000_000), (3, 100)])
def test_near_copies_equal_all_pairs(spark, monkeypatch, block, shingles):
    monkeypatch.setattr(near_copies, "BLOCK", block)
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", shingles)
    rng = random.Random(3)
    base = [[f"w{rng.randrange(300)}" for _ in range(60)] for _ in range(6)]
    texts = [" ".join(w if rng.random() > rate else f"v{rng.randrange(300)}" for w in words)
             for words in base for rate in (0, 0, 0.02, 0.04, 0.3)] + TEXTS
    found = near_copies.near_copies(_docs(spark, texts), shingle_words=2).orderBy("doc_id").collect()

    def pairs(text):
        words = (text or "").lower().replace("É", "é").split()
        return {tuple(words[i:i + 2]) for i in range(max(1, len(words) - 1))} if words else set()

    sets, group = [pairs(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert [(r.n_shingles, r.component_id, r.kept) for r in found] == [
        (len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group, strict=True))]


def test_language_on_held_out_texts(spark):
    rng = random.Random(5)
    words = {"aa": ["kato", "mira", "lopu", "senta"], "bb": ["thrig", "wexol", "yarn", "qued"]}
    rows = [(i, " ".join(rng.choices(words[k], k=20)), k) for i in range(80) for k in words]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    learned = language.learn(docs.where("doc_id < 40"), F.col("text"), F.col("lang"))
    held = language.classify(docs.where("doc_id >= 40"), learned)
    assert held.where("lang_pred <> lang OR rejected").count() == 0
    odd = language.classify(_docs(spark, [None, "", "12 !?", "½ ²"]), learned).collect()
    assert {(r.lang_pred, r.score, r.rejected) for r in odd} == {("und", 0.0, True)}


def test_texts_of_an_unknown_or_of_two_languages_are_rejected(spark):
    rng = random.Random(6)
    sounds = {"aa": "ka to mi ra lo pu sen ta", "bb": "thr ig wex ol yar qu ed nd", "cc": "zsu gyo cse ny ott fa le ve"}

    def words(kind, n):  # made-up languages that share no syllables
        return " ".join("".join(rng.choices(sounds[kind].split(), k=rng.randint(1, 4))) for _ in range(n))

    known = [(words(k, rng.choice([8, 40, 150, 400])), k) for _ in range(500) for k in ("aa", "bb")]
    learned = language.learn(spark.createDataFrame(known, "text string, lang string"), F.col("text"), F.col("lang"))
    texts = ([(words(k, n), "clean") for _ in range(50) for k in ("aa", "bb") for n in (8, 60, 300)]
             + [(words("cc", n), "unknown") for _ in range(50) for n in (60, 300)]
             + [(words("aa", n) + " " + words("bb", n), "two") for _ in range(50) for n in (60, 300)])
    found = language.classify(spark.createDataFrame(texts, "text string, kind string"), learned)
    share = {r.kind: r.share for r in found.groupBy("kind").agg(F.avg(F.col("rejected").cast("int")).alias("share")).collect()}
    assert share["clean"] <= 0.02 and share["unknown"] >= 0.8 and share["two"] >= 0.95


def test_toxic_sentences_are_found_from_document_labels(spark):
    rng = random.Random(7)
    rows, labels = [], []
    for i in range(300):
        said = [" ".join(rng.choices(["sun", "tree", "house", "walk", "green"], k=6)) for _ in range(5)]
        if i % 4 == 0:
            said[2] += " vilewordish"  # a made-up insult
        rows.append((i, ". ".join(said)))
        labels.append((i, int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    model = toxicity.learn(docs.where("doc_id < 200"), spark.createDataFrame(labels, "doc_id bigint, toxic int"))
    for r in toxicity.score(docs.where("doc_id >= 200"), model).collect():
        assert r.predicted == int(r.doc_id % 4 == 0)
        assert all("vilewordish" in r.text[o.start:o.end] for o in r.offences)
    assert toxicity.score(_docs(spark, TEXTS), model).where("score > 0").count() == 0


def test_main_text_on_held_out_pages():
    labeller, right = main_text.train(), 0
    pages = labelled_pages(5, seed=9)
    for page in pages:
        wanted = [text[1:] for _, text, _ in main_text.blocks(page) if text.startswith(MARK)]
        right += labeller.main_blocks(page.replace(MARK, "")) == wanted
    assert right >= 0.85 * len(pages)


def test_open_head_and_self_closed_drawing_hide_no_text():
    page = ('<html><head><meta charset="utf-8"><title>Name</title><style>p {}</style>'
            '<body><p>One <svg viewBox="0 0 1 1"/> two.</p><svg><text>drawn</text></svg><p>Three.</p></body></html>')
    assert [text for _, text, _ in main_text.blocks(page)] == ["One two.", "Three."]
    labeller = main_text.train()
    for full in (p.replace(MARK, "") for p in labelled_pages(2, seed=9)):
        assert labeller.main_blocks(full.replace("</head>", "")) == labeller.main_blocks(full) != []


def test_blocks_of_deep_pages():
    """Unclosed elements and stray ends cost no walk over all that is open."""
    deep = "<div>" * 50_000 + "<a href=x>link</a></section>" * 1000 + "<p>one<p>two" * 1000
    found = main_text.blocks(deep)
    assert found[-1] == (frozenset({"div", "p"}), "two", 0) and found[0] == (frozenset({"div"}), "link", 4)


@pytest.mark.parametrize("part_vectors", [5000, 20])
def test_neighbours_reach_the_wanted_recall(spark, part_vectors):
    points = np.random.default_rng(1).normal(size=(3000, 8))
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(3000, None), (3001, [0.0] * 8), (3002, [float("nan")] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=5, part_vectors=part_vectors).toPandas()
    hits = 0
    for i in range(0, 3000, 100):
        distance = np.sqrt(((points - points[i]) ** 2).sum(axis=1))
        distance[i] = np.inf
        own = found[found.query_id == i]
        assert np.allclose(own.score, distance[own.vec_id])
        hits += len(set(own.vec_id) & set(np.argsort(distance)[:5]))
    assert hits >= 0.9 * 150


def test_neighbours_among_repeated_vectors(spark):
    """One vector fills most of the table, others come in threes; exact ties go to the smaller id."""
    points = np.random.default_rng(2).normal(size=(400, 4))
    rows = [(i, points[0 if i < 4000 else i % 400].tolist()) for i in range(5200)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 50"), k=3, part_vectors=50).toPandas()
    table, hits = np.array([p for _, p in rows]), 0
    for query, own in found.groupby("query_id"):
        distance = np.sqrt(((table - table[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        assert own["rank"].tolist() == [1, 2, 3] and np.allclose(own.score, distance[own.vec_id])
        hits += len(set(own.vec_id) & set(np.argsort(distance, kind="stable")[:3]))
    assert found.query_id.nunique() == 52 and hits >= 0.9 * 156


def test_neighbours_of_few_vectors(spark):
    schema = "vec_id bigint, embedding array<double>"
    none = spark.createDataFrame([], schema)
    assert neighbours.nearest_neighbours(none, none).count() == 0
    two = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0]), (4, [0.0, 0.0])], schema)
    assert [r.vec_id for r in neighbours.nearest_neighbours(two, two).orderBy("query_id").collect()] == [2, 1]


def test_fingerprints_tell_edits_from_other_texts(spark):
    rng = random.Random(2)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(rng.randint(20, 800))) for _ in range(40)] + TEXTS
    rows = fingerprints.with_next(_docs(spark, texts)).withColumn("edited", F.concat("text", F.lit(" and one more")))
    own = fingerprints.prints(F.col("marks"))
    found = rows.select("doc_id", "text", "next_text", fingerprints.as_text(own).alias("print"), fingerprints.likeness(
        own, fingerprints.prints(fingerprints.marks(F.col("edited")))).alias("edited"), fingerprints.likeness(
        own, fingerprints.prints(F.col("next_marks"))).alias("next")).orderBy("doc_id").collect()
    assert [r.next_text for r in found] == [texts[i - 1] or "" for i in range(len(texts))]
    assert all(r.edited > 0.5 and r.next < 0.3 for r in found[1:40])


def test_small_edits_leave_most_of_a_text_alike(spark):
    rng = random.Random(4)
    long = [f"w{rng.randrange(5000)}" for _ in range(8000)]
    letters = "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(3000))
    periodic = "the same words again and again " * 200
    pairs = [(" ".join(long), " ".join("edited" if i % 500 == 250 else w for i, w in enumerate(long)), 0.85),
             (letters, letters[:1500] + "x" + letters[1500:], 0.9),
             ("again " * 3000, "again " * 2000 + "and now for something else", 0.2),
             (periodic, "but " + periodic, 0.3),
             (" ".join(long[:60]), " ".join(long[:1000]), 0.01)]
    rows = spark.createDataFrame([(i, a, b) for i, (a, b, _) in enumerate(pairs)], "i int, a string, b string")
    found = rows.select("i", fingerprints.likeness(*(
        fingerprints.prints(fingerprints.marks(F.col(c))) for c in "ab")).alias("alike")).orderBy("i").collect()
    assert all(r.alike >= least for r, (_, _, least) in zip(found, pairs, strict=True)), found


def test_shards_are_even_and_slots_gapless(spark):
    rows = sharding.assign_shards(spark.range(1003), "id", 7, points=16).toPandas()
    counts = rows.groupby("shard").slot.agg(["count", "max", "nunique"])
    assert counts["count"].max() - counts["count"].min() <= 1 and len(rows) == 1003
    assert (counts["max"] + 1 == counts["count"]).all() and (counts["nunique"] == counts["count"]).all()
    more = sharding.assign_shards(spark.range(1003), "id", 8, points=16).toPandas().set_index("id").shard
    assert (more != rows.set_index("id").shard.reindex(more.index)).mean() < 0.4
    assert sharding.assign_shards(spark.range(0), "id", 7).count() == 0


def test_empty_tables(spark):
    docs = _docs(spark, TEXTS).where("false")
    assert near_copies.near_copies(docs).count() == 0
    assert packing.pack(docs, tokenizer_path("word_bpe_49k.json"), 2).count() == 0
    assert fingerprints.with_next(docs).count() == 0
    learned = language.learn(docs, F.col("text"), F.col("part"))
    assert learned == language.Languages({}, []) and language.classify(docs, learned).count() == 0


def test_pages_with_odd_marks_keep_their_paragraphs():
    after = "<p>One two three.</p><p>Four five six.</p>"
    for odd in ("<title-card>", "<style-guide>", "<template-x>", "<object-view>", "<!-->", "<!--->", "<svg-box/>",
                "<style>p {}</style>", "<!-- a -->"):
        assert [text for _, text, _ in main_text.blocks(f"<body>{odd}{after}</body>")][-2:] == ["One two three.", "Four five six."]


def test_ids_equal_the_library_on_signs_and_odd_capitals():
    from tokenizers import Tokenizer

    from stagecraft.llm.token_ids import word_encoder

    path, rng = tokenizer_path("word_bpe_49k.json"), random.Random(4)
    library = Tokenizer.from_file(path)
    parts = ["<|endoftext|>", "<|startoftext|>", "<|EndOfText|>", "İ", "Bİ,", "KAPALİ.", "Σ", "ΟΔΟΣ.", "word", "Two,", " ", "\n", "3.5"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 8))) for _ in range(1500)]
    found = word_encoder(path).encode(texts)
    assert [ids.tolist() for ids in found] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_known_words_before_a_mark_are_not_encoded_again(monkeypatch):
    from tokenizers import Tokenizer

    from stagecraft.llm.token_ids import WordEncoder

    path, rng = tokenizer_path("word_bpe_49k.json"), random.Random(8)
    encoder, library = WordEncoder(path, max_words=60), Tokenizer.from_file(path)
    parts = ["don't", "it's", "'re", "a1b", "e\u0301", "\u0301", "\u00a0", "word", "Ünit", "٣", "½", "-", "!", ".", ",", " ", " ", "\n"]
    for _ in range(200):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(8)]
        assert [ids.tolist() for ids in encoder.encode(texts)] == [
            library.encode(t, add_special_tokens=False).ids for t in texts]
    encoder, learned = WordEncoder(path), []
    encoder.encode(["we don't know"])
    monkeypatch.setattr(encoder, "_learn", learned.extend)
    want = library.encode("know, we don't, don't.", add_special_tokens=False).ids
    assert encoder.encode(["know, we don't, don't."])[0].tolist() == want and learned == []


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    import corpus_pipeline

    text = " ".join(f"word{i}" for i in range(60))
    rows = [(1, text, "a"), (1, text, "a"), (None, text, "b"), (None, text + " end", "b"), (2, "other words here", None),
            (1, "a third text under a known id", "a"), (None, None, "c"), (None, "", "c")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, row string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns and kept.count() == 5
    assert kept.where("text LIKE 'word0%'").count() == 1


def test_only_words_that_open_like_known_ones_are_looked_at(monkeypatch):
    looked_at, features = [], toxicity._features
    monkeypatch.setattr(toxicity, "_features", lambda word: looked_at.append(word) or features(word))
    # Made-up insults: two short whole words and two beginnings.
    model = toxicity.ToxicityModel({"ab ": 3.0, "bah ": 3.0, "vile": 3.0, "ärger": 3.0}, 0.0)
    text = "Ab abc sun. BAH! Bahn, vil 4vilest_one\nÄrgert ärge tree? A."
    assert [text[start:end].strip(" .!?,\n") for start, end, _ in model.sentences(text)] == [
        "Ab abc sun", "BAH", "Bahn, vil 4vilest_one", "Ärgert ärge tree"]
    assert looked_at == ["ab", "bah", "vilest", "ärgert", "ärge"]
    assert model.mentions([text, "abc bahn vil ärge", "", None]).tolist() == [True, False, False, False]
    assert toxicity.ToxicityModel({}, 0.0).sentences(text) == []


def test_words_are_counted_once_to_learn_toxicity(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(text):
        read.add(1)
        return text

    # Made-up texts; every fourth holds an insult.
    rows = [(i, "sun tree vileword" if i % 4 == 0 else "sun tree", int(i % 4 == 0)) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    texts = docs.select("doc_id", F.udf(seen)("text").alias("text"))
    model = toxicity.learn(texts, docs.select("doc_id", "toxic"))
    assert "vileword " in model.weights and "sun " not in model.weights
    assert read.value == 200  # once to count words, once to find them in sentences


def test_new_columns_replace_those_of_the_same_name(spark):
    docs = spark.createDataFrame([(1, "some words", 0, 0, 0)], "doc_id bigint, text string, score int, shard int, ids int")
    model = toxicity.ToxicityModel({"words": -1.0}, -3.0)
    for found, added in ((toxicity.score(docs, model), ["score", "predicted", "offences"]),
                         (sharding.assign_shards(docs, "doc_id", 2), ["shard", "slot"]),
                         (pieces.encode_pieces(docs, tokenizer_path("piece_bpe_32k.model")), ["ids", "n_tokens", "same"]),
                         (language.classify(docs, language.Languages({}, [])), ["lang_pred", "score", "rejected"])):
        assert found.columns == [c for c in docs.columns if c not in added] + added
        assert found.count() == 1 and found.first()[added[0]] is not None


def test_memory_does_not_grow_with_the_batch():
    texts = [" ".join(f"word{i % 997}" for i in range(50_000))] * 60  # 24 million characters
    usual = pa.default_memory_pool()
    pool = pa.proxy_memory_pool(usual)
    pa.set_memory_pool(pool)
    try:
        found = toxicity.ToxicityModel({"other": 1.0}, 0.0).mentions(texts + ["none", None])
    finally:
        pa.set_memory_pool(usual)
    assert pool.max_memory() < 60_000_000, pool.max_memory()
    assert found.tolist() == [False] * 62


def test_blocks_of_one_large_batch_are_compared_in_turn():
    rows = pd.DataFrame({"block": np.repeat(np.arange(100), 3), "text": ["made-up text " * 20_000] * 300})
    parts = list(near_copies._whole_blocks(iter([rows])))
    assert max(part.text.str.len().sum() for part in parts) < 16_000_000
    assert pd.concat(parts).block.tolist() == rows.block.tolist()
    assert sum(part.block.nunique() for part in parts) == 100


def test_words_of_one_large_batch_are_counted_in_turn():
    texts = [" ".join(["Made", "up", *(f"{chr(97 + i)}word" for i in range(20))]) * 10_000 for _ in range(8)]
    parts = list(toxicity._word_counts([0, 1] * 4, texts))
    assert len(parts) > 1
    counts = pd.concat(parts).groupby("word").sum()
    assert counts.loc[["", "made", "up ", "aword "]].to_numpy().tolist() == [[4, 4]] * 4


def test_large_batches_are_packed_in_turn():
    texts = ["made-up text " * 100_000] * 9 + [None]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(10)), "text": texts})
    parts = list(packing._in_runs(iter([batch])))
    assert max(sum(len(t or "") for t in part) for _, part in parts) < 6_000_000
    assert [k for keys, _ in parts for k in keys] == list(range(10))
    assert [t for _, part in parts for t in part] == texts


def test_only_a_run_of_texts_leaves_arrow_at_a_time():
    texts = ["made-up text " * 40_000] * 24 + [None]  # 12 million characters
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(25)), "text": texts})
    tracemalloc.start()
    try:
        chars = sum(len(t or "") for _, part in packing._in_runs(iter([batch])) for t in part)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert chars == 24 * 520_000
    assert peak < 6_000_000, peak
