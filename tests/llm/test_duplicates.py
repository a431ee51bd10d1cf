"""Exact, near and line duplicates against plain comparisons of all pairs."""

from itertools import combinations

from pyspark.sql import functions as F

from tariffwise.llm import exact, lines, simhash
from tests.llm.rows import odd_documents, sentences


def _near_copies():
    base = sentences(6, 120)
    edited = [" ".join([*t.split()[:k], "changed", *t.split()[k + 1 :]]) for t in base for k in (3, 60)]
    return [*base, *edited, base[0], None, "", " \t\n", "one", "One", "x" * 50_000]


def test_positions_cover_every_guaranteed_match():
    for shared in range(1, 9):
        sets = simhash.posting_positions(shared)
        assert all(any(set(s) <= set(found) for s in sets) for found in combinations(range(8), shared))


def test_near_duplicate_components(spark):
    texts = _near_copies()
    prints = [simhash.text_fingerprint(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for i, j in combinations(range(len(texts)), 2):
            if ((prints[i] ^ prints[j]) & (1 << 64) - 1).bit_count() <= 4:
                component[i] = component[j] = min(component[i], component[j])
    documents = odd_documents(spark, texts)
    for block in (simhash.BLOCK, 2):  # with small blocks every posting is split
        found = {r["doc_id"]: r for r in simhash.near_duplicate_groups(documents, block=block).collect()}
        assert [found[i]["fingerprint"] for i in range(len(texts))] == prints
        assert [found[i]["component_id"] for i in range(len(texts))] == component
    assert len(set(component)) < len(texts)
    kept = simhash.one_of_each_group(documents)
    assert kept.columns == documents.columns
    assert {r["doc_id"] for r in kept.collect()} == set(component)
    assert simhash.near_duplicate_groups(documents.limit(0)).count() == 0


def test_exact_groups_check_full_texts(spark):
    texts = ["a  b", "a\tb", "a b ", None, "", "c", "c", " ", "a b"]
    documents = odd_documents(spark, texts)
    expected = {0: (0, 3), 1: (0, 3), 8: (0, 3), 2: (2, 1), 3: (3, 2), 4: (3, 2), 5: (5, 2), 6: (5, 2), 7: (7, 1)}
    same = lambda text: F.unhex(F.lit("00"))  # every text collides, so only the full comparison tells them apart
    for digest in (exact.sha256, same):
        rows = exact.duplicate_groups(documents, digest=digest).collect()
        assert {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in rows} == expected
        assert sorted(r["doc_id"] for r in rows if r["kept"]) == [0, 2, 3, 5, 7]
    twice = documents.union(documents)
    kept = exact.distinct_documents(twice)
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3, 5, 7] and kept.columns == documents.columns
    assert exact.duplicate_groups(documents.limit(0)).count() == 0


def test_repeated_lines(spark):
    a, b = "one two three four five six seven eight nine", "ten eleven twelve thirteen fourteen fifteen sixteen seventeen"
    texts = [
        f"{a}\nshort\n{b}",
        f"{a.replace('four', '4')}\nshort\n  {b} ",  # one word replaced; equal but for spaces
        a.replace(" three", ""),  # one word less
        a.replace("one two", "two one"),  # two edits
        f"{b} more\n{b} more still",  # one word more than b; one more than that line
        None,
        "",
    ]
    documents = odd_documents(spark, texts)
    rows = {r["doc_id"]: (r["n_lines"], r["dropped"]) for r in lines.repeated_lines(documents).collect()}
    assert rows == {0: (3, []), 1: (3, [0, 1, 2]), 2: (1, [0]), 3: (1, []), 4: (2, [0, 1]), 5: (0, []), 6: (1, [])}
    left = documents.filter("doc_id = 1").select(lines.without_lines(F.col("text"), F.array(F.lit(0), F.lit(2))))
    assert left.first()[0] == "short"
    assert lines.repeated_lines(documents.limit(0)).count() == 0


def test_repeated_short_and_unspaced_lines(spark):
    chinese, thai = "今天的天气很好我们去公园散步", "วันนี้อากาศดีมาก"
    texts = [f"Contents\n\n{chinese}\n{thai}", f"Contents \n\n \n{chinese.replace('好', '冷')}\n{thai}", "Content\n散步\n公园"]
    rows = {r["doc_id"]: r["dropped"] for r in lines.repeated_lines(odd_documents(spark, texts)).collect()}
    assert rows == {0: [], 1: [0, 3, 4], 2: []}
