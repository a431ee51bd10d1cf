"""Components of documents with similar n-grams against a comparison of all pairs."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tariffwise.llm import jaccard
from tests.llm.rows import odd_documents, sentences


def _grams(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set())


def _components(texts, percent):
    grams = [_grams(t) for t in texts]
    component = list(range(len(texts)))
    linked = [(i, j) for i, j in combinations(range(len(texts)), 2) if grams[i] and 100 * len(grams[i] & grams[j]) >= percent * len(grams[i] | grams[j])]
    for _ in texts:
        for i, j in linked:
            component[i] = component[j] = min(component[i], component[j])
    return component


def _edited(text, draw, edits):
    words = text.split()
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"w{draw.random()}"
    return " ".join(words)


def test_components_equal_those_of_all_pairs(spark):
    draw = random.Random(3)
    texts = []
    for length in (3, 12, 40, 200, 900):
        for text in sentences(3, length, seed=length):
            texts += [text, text.upper().replace("É", "é"), *(_edited(text, draw, n) for n in (1, 1, 2, 3, 5) if length > 3)]
    # A chain: each differs from the next by few words, the ends by many.
    chain = [sentences(1, 150, seed=9)[0]]
    for _ in range(8):
        chain.append(_edited(chain[-1], draw, 2))
    texts += [*reversed(chain), None, "", " \n", "one", "One", "one two", "x" * 50_000]
    documents = odd_documents(spark, texts)
    for percent, block in ((90, jaccard.BLOCK), (90, 3), (60, jaccard.BLOCK)):  # small blocks split every posting
        found = {r["doc_id"]: r for r in jaccard.similar_documents(documents, percent=percent, block=block).collect()}
        assert [found[i]["component_id"] for i in range(len(texts))] == _components(texts, percent)
        assert [found[i]["n_ngrams"] for i in range(len(texts))] == [len(_grams(t)) for t in texts]


def test_linked_sets_share_a_sketch_word():
    draw = np.random.default_rng(4)
    for percent in (60, 90, 99):
        bands = jaccard.SizeBands(percent)
        for size in (1, 5, 19, 20, 100, 3000):
            own = np.unique(draw.integers(0, 2**63, size, dtype=np.uint64))
            for gone in range(0, size * (100 - percent) // 100 + 1, max(1, size // 20)):
                other = own[gone:]
                assert gone == 0 or np.intersect1d(bands.sketch_keys(own), bands.sketch_keys(other)).size


def test_repeated_rows_null_ids_and_empty_tables(spark):
    documents = odd_documents(spark, ["one two three four", "One two three four", "else"])
    twice = documents.union(documents.withColumn("doc_id", F.lit(None).cast("long")))
    rows = [(r["doc_id"], r["component_id"]) for r in jaccard.similar_documents(twice).collect()]
    assert sorted(rows, key=str) == sorted([(0, 0), (1, 0), (2, 2), (None, 0), (None, 0), (None, 2)], key=str)
    assert jaccard.similar_documents(documents.limit(0)).count() == 0
    with pytest.raises(ValueError):
        jaccard.similar_documents(documents, percent=0)


def test_sets_are_made_once_when_pairs_are_verified(spark, monkeypatch):
    plans, stored = [], jaccard.stored
    monkeypatch.setattr(jaccard, "stored", lambda df, purpose: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or stored(df, purpose))
    texts = ["one two three four five six", "one two three four five seven", "eight nine ten eleven"]
    digests = [bytearray(jaccard.xxhash.xxh3_128_digest(jaccard.ngram_hashes(t).tobytes())) for t in texts]
    nodes = spark.createDataFrame([(i, i, d) for i, d in enumerate(digests)], "node long, place long, digest binary")
    rows = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "id long, text string, place long")
    pairs = spark.createDataFrame([(1, 0), (2, 0)], "node long, other long")
    assert [tuple(r) for r in jaccard._verified(pairs, nodes, rows, 3, 60).collect()] == [(1, 0)]
    assert max(len(re.findall("ArrowEvalPython|MapInPandas", plan)) for plan in plans) == 1


def test_sketch_words_and_texts_are_dealt_out_once_at_size(spark, monkeypatch):
    plans, stored = {}, jaccard.stored
    monkeypatch.setattr(jaccard, "stored", lambda df, purpose: plans.setdefault(purpose, df._jdf.queryExecution().executedPlan().toString()) and stored(df, purpose))
    text = sentences(1, 100, seed=5)[0]
    documents = odd_documents(spark, [text, text.upper().replace("É", "é"), f"{text} more", *sentences(3, 100, seed=6)])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for tables too large to broadcast
    try:
        found = {r["doc_id"]: r["component_id"] for r in jaccard.similar_documents(documents).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert found == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5}
    assert plans["jaccard-shared"].count("Exchange hashpartitioning") == 1
    assert not re.search("ExistingRDD|LocalTableScan", plans["jaccard-texts"])  # no scan of all documents
