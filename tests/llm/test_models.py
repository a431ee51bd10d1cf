"""Tokens, shards, benchmark leaks and quality against the library, arithmetic and held-out labels."""

import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tariffwise.llm import bpe, decontaminate, quality, sharding
from tests.llm.rows import odd_documents, sentences

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_tokens_equal_the_library(spark):
    texts = [*sentences(20, 30), None, "", "It's ΟΔΟΣ, 12½ <|endoftext|>xḿ́", "漢字 Ա֐ İ\x1c_", "ab" * 20_000]
    documents, library = odd_documents(spark, texts), Tokenizer.from_file(VOCABULARY)
    for words in (5, 1000):
        codec = bpe.BpeCodec.fit(documents, "text", VOCABULARY, words)
        encoded = documents.select("doc_id", codec.encode(F.col("text")).alias("ids"))
        for row in encoded.withColumn("decoded", codec.decode(F.col("ids"))).collect():
            ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
            assert np.frombuffer(row["ids"], dtype="<u4").tolist() == ids
            assert row["decoded"] == library.decode(ids, skip_special_tokens=False)
    coded = documents.select(codec.round_trip(F.col("text")).alias("both"), codec.encode(F.col("text")).alias("ids"))
    assert coded.filter((F.col("both.ids") != F.col("ids")) | (F.col("both.decoded") != codec.decode(F.col("ids")))).count() == 0
    assert bpe.frequent_words(documents.limit(0), "text", codec.definition, 5) == []


def test_lexicon_shares_endings(tmp_path):
    entries = {w: [i, i + 1][: i % 3] for i, w in enumerate(["walking", "talking", "talk", "walk", "é", "king"])}
    (tmp_path / "lexicon").write_bytes(bpe.compile_lexicon(entries))
    lexicon = bpe.Lexicon(str(tmp_path / "lexicon"))
    assert {w: list(lexicon.ids(w)) for w in entries} == entries
    assert [lexicon.ids(w) for w in ("", "tal", "walkings", "è")] == [None] * 4


def test_shards_are_even_and_reproducible(spark):
    for n in (0, 1, 2, 17, 1000):
        rows = spark.range(n).withColumnRenamed("id", "doc_id")
        place = lambda parts: {r[0]: r[1:] for r in sharding.shuffled_shards(rows.repartition(parts), ["doc_id"], 8, seed=3).collect()}
        first = place(3)
        assert first == place(5) and len(first) == n
        assert sorted(first.values()) == sorted((i % 8, i // 8) for i in range(n))


def test_leaks_and_paraphrases(spark):
    items, fill = sentences(12, 30, seed=1), sentences(12, 200, seed=2)
    benchmark = spark.createDataFrame([*enumerate(items), (None, "x"), (99, None), (98, "")], "item_id long, text string")
    words = items[1].split()
    paraphrase = " ".join(w if i % 4 or i > 20 else "other" for i, w in enumerate(words))
    texts = [fill[0] + " " + items[0].replace("b", "B") + " " + fill[1], f"{fill[2]} {paraphrase} {fill[3]}", fill[4], None, "", items[5]]
    documents = odd_documents(spark, texts)
    rows = decontaminate.with_leaked_items(documents, benchmark).select("doc_id", F.col("leaked_items").alias("found")).collect()
    assert {r["doc_id"]: [f["item_id"] for f in r["found"]] for r in rows} == {0: [0], 1: [1], 2: [], 3: [], 4: [], 5: [5]}
    assert decontaminate.with_leaked_items(documents, benchmark.limit(0)).filter(F.size("leaked_items") > 0).count() == 0


def test_every_item_of_a_large_benchmark_is_found(spark):
    items = [" ".join(f"w{i}x{j}" for j in range(20)) for i in range(300)]
    documents = odd_documents(spark, [*items, "other " * 5000 + items[7]])
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = decontaminate.with_leaked_items(documents, benchmark).select("doc_id", F.col("leaked_items").alias("found")).collect()
    assert {r["doc_id"]: [f["item_id"] for f in r["found"]] for r in rows} == {i: [i] for i in range(300)} | {300: [7]}


def test_copies_in_upper_case_are_found(spark):
    items = ["über die größte Brücke führt eine schöne Straße", "η οδός του λόφου είναι μακρύς δρόμος", "здесь течёт очень широкая река"]
    documents = odd_documents(spark, [t.upper() for t in items])
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = decontaminate.with_leaked_items(documents, benchmark).select("doc_id", F.col("leaked_items").alias("found")).collect()
    assert {r["doc_id"]: [(f["item_id"], f["shared"]) for f in r["found"]] for r in rows} == {i: [(i, 1.0)] for i in range(3)}


def test_copies_among_rare_words_are_found(spark):
    common = "the cat sat on a mat and saw the dog run"
    rare = " ".join(f"x{i}" for i in range(40))
    documents = odd_documents(spark, [f"{rare} {common} {rare}", *common.split() * 9])
    benchmark = spark.createDataFrame([(0, common)], "item_id long, text string")
    found = decontaminate.with_leaked_items(documents, benchmark).filter(F.size("leaked_items") > 0)
    assert [r["doc_id"] for r in found.collect()] == [0]


def test_long_items_are_found_and_their_last_words_are_not(spark):
    items = [text.rsplit(" ", 1)[0] + " the" for text in (*sentences(1, 65, seed=5), *sentences(1, 130, seed=6))]
    benchmark = spark.createDataFrame([*enumerate(items), (7, "the"), (8, "on a mat"), (9, None)], "item_id long, text string")
    texts = ["the cat sat on a mat and saw the dog run to the other side of the street", *items, items[1].rsplit(" ", 60)[0]]
    documents = odd_documents(spark, texts)
    rows = decontaminate.with_leaked_items(documents.union(documents), benchmark).collect()
    assert sorted((r["doc_id"], [f["item_id"] for f in r["leaked_items"]]) for r in rows) == sorted([(0, []), (1, [0]), (2, [1]), (3, [1])] * 2)
    assert {r["item_id"] for r in decontaminate.items_too_short(benchmark).collect()} == {7, 8, 9}
    assert decontaminate.with_leaked_items(documents.limit(0), benchmark).count() == 0


def test_paraphrases_in_other_words_are_found_by_the_latent_space(spark):
    draw = random.Random(4)
    # Ten topics of 30 notions; each notion has two words, which occur in the same company.
    notion = lambda topic: f"t{topic}n{draw.randrange(30)}"
    told = lambda notions: " ".join(n + draw.choice("ab") for n in notions)
    corpus = [told(notion(i % 10) for _ in range(64)) for i in range(400)]
    items = [[notion(i % 10) + "a" for _ in range(30)] for i in range(60)]
    # Every third word is another, so no run of three words is left.
    reworded = [" ".join(w[:-1] + "b" if k % 3 == 2 else w for k, w in enumerate(item)) for item in items]
    around = lambda i: told(notion((i + 5) % 10) for _ in range(40))
    documents = odd_documents(spark, [f"{around(i)} {text} {around(i)}" for i, text in enumerate(reworded)] + corpus)
    benchmark = spark.createDataFrame([(i, " ".join(w), w[0]) for i, w in enumerate(items)], "item_id long, text string, answer string")
    found = decontaminate.with_leaked_items(documents, benchmark, answer_column="answer").filter(F.size("leaked_items") > 0).collect()
    leaks = {r["doc_id"]: [f["item_id"] for f in r["leaked_items"]] for r in found}
    assert sum(i in leaks.get(i, []) for i in range(60)) >= 54 and all(i < 60 for i in leaks)


def test_every_stretch_of_the_corpus_shapes_the_latent_space(spark):
    texts = [*sentences(1100, 70, seed=9), None, ""]
    columns = decontaminate.Columns([decontaminate.Passage(0, text.encode().split(), []) for text in texts[:2]])
    documents = odd_documents(spark, texts)
    frequency, count = decontaminate.column_frequencies(documents, "text", columns)
    terms = [columns.of(decontaminate.caseless_words_of(t)) for t in texts]
    assert count == len(texts) and (frequency == np.bincount(np.concatenate([np.unique(t) for t in terms]), minlength=columns.count)).all()
    rarity, matrix = np.log((2 + count) / (1 + frequency)), np.random.default_rng(0).standard_normal((columns.count, 3))
    expected = np.zeros_like(matrix)
    for stretch in (part for t in terms if len(t) for part in (t[:64], t[64:])):
        weight = np.bincount(stretch, minlength=columns.count) * rarity
        expected += np.outer(weight, weight @ matrix) / (weight @ weight)
    product, stretches = decontaminate.corpus_product(documents, "text", columns, rarity, matrix)
    assert stretches == 2200 and np.allclose(product, expected, atol=1e-3)


def test_encoded_texts_count_and_fit_like_plain_ones(spark):
    texts = [*sentences(30, 150, seed=3), "ÉTÉ été", None, ""]
    passage = decontaminate.Passage(0, "été abc".encode().split(), [b"answer"])
    columns = decontaminate.Columns([passage])
    assert columns.own == 3 and columns.of([*passage.words, b"answer", b"other"]).argmax() == 3
    documents = odd_documents(spark, texts)
    encoded = documents.select(columns.encoded(F.col("text")).alias("words"))
    (frequency, count), (expected, _) = (decontaminate.column_frequencies(d, c, columns) for d, c in ((encoded, "words"), (documents, "text")))
    assert count == len(texts) and (frequency == expected).all() and frequency[columns.of(["été".encode()])[0]] >= 1
    rarity, matrix = np.log((2 + count) / (1 + frequency)), np.random.default_rng(0).standard_normal((columns.count, 3))
    (product, n), (other, m) = (decontaminate.corpus_product(d, c, columns, rarity, matrix) for d, c in ((encoded, "words"), (documents, "text")))
    assert n == m == 91 and np.allclose(product, other, atol=1e-3)


def test_a_benchmark_of_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_PASSAGES", 3)
    items = sentences(7, 150, seed=8)
    documents = odd_documents(spark, [*items, items[0] + " " + items[6], None]).withColumn("leaked_items", F.lit("x"))
    rows = decontaminate.with_leaked_items(documents, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {r["doc_id"]: [f["item_id"] for f in r["leaked_items"]] for r in rows} == {i: [i] for i in range(7)} | {7: [0, 6], 8: []}


def test_common_subsequence():
    a, b = [b"a", b"b", b"c", b"a"], [b"b", b"x", b"a", b"c", b"a"]
    assert decontaminate.shared_subsequence(a, b) == 3 and decontaminate.shared_subsequence(a, []) == 0


def test_quality_on_held_out_documents(spark):
    good, bad = sentences(80, 60), [" ".join(f"{w}$$$" for w in t.split()) for t in sentences(80, 60, seed=5)]
    documents = odd_documents(spark, [t for pair in zip(good, bad) for t in pair] + [None, ""])
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(100)] + [(100, None)], "doc_id long, quality int")
    model = quality.fit_quality_model(documents, labels)
    scored = documents.select("doc_id", quality.quality_score(F.col("text"), model, 0.3).alias("score")).collect()
    assert all((r["score"] >= 0.3) == (r["doc_id"] % 2 == 0) for r in scored if 100 <= r["doc_id"] < 160)
    assert all(0 <= r["score"] <= 1 for r in scored)
    assert quality.fit_quality_model(documents, labels.filter("quality = 1")) is None
    assert quality.fit_quality_model(documents.limit(0), labels) is None
