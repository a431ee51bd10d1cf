"""Aligned tokens against a plain walk over both token lists."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tariffwise.llm import alignment
from tests.llm.rows import odd_documents, sentences


def _paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.mark.parametrize("piece", [1, 2, 7, 1000])
def test_pieces_of_a_merge_give_all_overlaps(piece):
    draw = random.Random(piece)
    for _ in range(20):
        a, b = (np.array(sorted({*draw.sample(range(1, 60), draw.randint(0, 40)), 60})) for _ in range(2))
        expected = [(int((a < e).sum()), int((b < e).sum()), e in a and e in b) for e in sorted({*a.tolist(), *b.tolist()})]
        assert list(zip(*(part.tolist() for part in alignment.overlaps(a, b, piece)))) == expected
        cuts = list(alignment.merge_path(a, b, piece))
        assert cuts[0] == (0, 0) and cuts[-1] == (len(a), len(b))
        assert all(0 < k - i + m - j <= piece for (i, j), (k, m) in zip(cuts, cuts[1:]))


def _walked(text, tokens):
    """Ids of both tokenizers for the whole text, groups and links, one token after another."""
    a_model = Tokenizer.from_file(tokens.paths[0])
    a_model.encode_special_tokens = True
    a, b = a_model.encode(" " + text, add_special_tokens=False).ids, tokens.models[1].encode(text)
    groups, links, i, j, a_end, b_end = [[[], []]], [], 0, 0, 0, 0
    while i < len(a) and j < len(b):
        links.append((a[i], b[j]))
        a_next, b_next = a_end + int(tokens.a_lengths[a[i]]), b_end + len(tokens.b_bytes[b[j]])
        if a_next <= b_next:
            groups[-1][0].append(a[i])
            i, a_end = i + 1, a_next
        if b_next <= a_next:
            groups[-1][1].append(b[j])
            j, b_end = j + 1, b_next
        if a_next == b_next:
            groups.append([[], []])
    written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups[:-1])
    return len(a), len(b), len(groups) - 1, links, written


def test_aligned_texts_and_support_of_links(spark):
    texts = [
        *sentences(5, 40),
        "Two  spaces,\n new lines \t and <|endoftext|> or <s> as text; <0x41> too ",
        " leading and trailing  ",
        "ünïcode 天气很好 👩‍👩‍👧 naïve space",
        "a a a a",
        "a a a a",
        "x" * 30_000,
        "▁ doesn't come back",  # its tokens spell a space
        None,
        "",
    ]
    tokens = alignment.TokenPair(*_paths())
    expected = [_walked(t, tokens) if t and "▁" not in t else (0, 0, 0, [], "") for t in texts]
    aligned = alignment.aligned_texts(odd_documents(spark, texts), "doc_id", "text", *_paths())
    rows = {r["doc_id"]: r for r in aligned.collect()}
    for i, (n_a, n_b, n_groups, links, groups) in enumerate(expected):
        assert (rows[i]["n_a"], rows[i]["n_b"], rows[i]["n_groups"], rows[i]["n_links"], rows[i]["groups"]) == (n_a, n_b, n_groups, len(links), groups)
    count = Counter(pair for e in expected for pair in set(e[3]))
    highest = Counter()
    for (a, _), n in count.items():
        highest[a] = max(highest[a], n)
    for frequent in (0, 3, alignment.FREQUENT_PAIRS):  # no pair, some pairs and all pairs looked up in tasks
        support = {r["doc_id"]: (r["n_best"], r["count_sum"]) for r in alignment.link_support(aligned, frequent).collect()}
        for i, (*_, links, _) in enumerate(expected):
            assert support[i] == (sum(count[p] == highest[p[0]] for p in links), sum(count[p] for p in links))


def test_empty_and_repeated_rows(spark):
    documents = odd_documents(spark, ["one two", "three"]).withColumn("doc_id", F.lit(None).cast("long"))
    aligned = alignment.aligned_texts(documents.union(documents), "doc_id", "text", *_paths())
    assert [r["n_best"] for r in alignment.link_support(aligned).orderBy("n_best").collect()] == [1, 1, 2, 2]
    assert alignment.link_support(aligned.limit(0)).count() == 0
