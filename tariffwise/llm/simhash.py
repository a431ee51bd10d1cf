"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; two documents are linked when theirs differ in few. Links are found
through an inverted index of positional bytes: fingerprints that differ in at most d bits share
at least 8 - d of their 8 bytes. Postings of single bytes would hold a large part of all
documents, so a posting here stands for several bytes with their positions, chosen so that every
pair with the guaranteed number of shared bytes meets in one posting at least. Within a posting
the shared bytes of each pair are tallied, pairs under the guaranteed number are dropped, and
the bit distance of the others is verified.

Copies of a text share a fingerprint and are handled as one. A posting of near copies yields a
link to the first reachable member for each member rather than all pairs, and a long posting is
cut into blocks that meet pair by pair, so no task receives an unbounded group.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffwise.llm.storage import bound_batches, stored
from tariffwise.operators.graph import components_by_shared_value

SEED = 42
BLOCK = 1024
BYTES = 8
SALTS = 16

#: For each byte value its 8 bits, highest first, as counters of 8 bits in one 64-bit word.
_SPREAD = np.array([sum((b >> (7 - i) & 1) << 8 * i for i in range(8)) for b in range(256)], dtype=np.uint64)


def text_fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of the text's word shingles as a signed 64-bit number; 0 for a text without words.

    A-Z count as a-z, ASCII white space parts words, repeated shingles count each time, and a text
    with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    digests = b"".join([xxhash.xxh64_digest(b" ".join(run), SEED) for run in runs])
    hashes = np.frombuffer(digests, dtype=np.uint8).reshape(-1, BYTES)
    # 255 hashes at a time, since a counter has 8 bits.
    counters = np.add.reduceat(_SPREAD[hashes], np.arange(0, len(hashes), 255), axis=0)
    ones = counters.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Column form of text_fingerprint."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def posting_positions(guaranteed: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that any ``guaranteed`` of the 8 positions include one of the sets."""
    if guaranteed >= 4:  # of four positions in three groups, two share a group and a third is in it or a neighbour
        groups = [(0, 1, 2), (3, 4, 5), (6, 7)]
        inside = [trio for group in groups for trio in combinations(group, 3)]
        across = [(*two, p) for i, group in enumerate(groups) for two in combinations(group, 2) for p in groups[(i + 1) % 3]]
        return inside + across
    if guaranteed == 3:  # of three positions in two halves, two share a half
        return [*combinations(range(4), 2), *combinations(range(4, 8), 2)]
    return [(p,) for p in range(BYTES + 1 - guaranteed)]


def first_reachable(members: np.ndarray, max_distance: int) -> np.ndarray:
    """For each fingerprint of a posting, the smallest one that links reach within the posting."""
    values = np.unique(members)
    bits = values.view(np.uint64)
    linked = np.empty((len(bits), len(bits)), dtype=bool)
    for start in range(0, len(bits), 64):
        differing = bits[start : start + 64, None] ^ bits[None, :]
        shared = (differing.view(np.uint8).reshape(*differing.shape, BYTES) == 0).sum(axis=2)
        linked[start : start + 64] = (shared >= BYTES - max_distance) & (np.bitwise_count(differing) <= max_distance)
    labels = np.arange(len(bits), dtype=np.int32)
    while True:
        nearer = np.where(linked, labels[None, :], len(bits)).min(axis=1)
        nearer = nearer[nearer]
        if (nearer == labels).all():
            return values[labels[np.searchsorted(values, members)]]
        labels = nearer.astype(np.int32)


def _links(fingerprints: DataFrame, max_distance: int, block: int) -> DataFrame:
    """(fp, root) rows that join every linked pair of the distinct fingerprints, directly or in steps."""
    byte = [F.shiftrightunsigned("fp", 8 * (BYTES - 1 - p)).bitwiseAND(F.lit(255)) for p in range(BYTES)]
    keys = []
    for k, positions in enumerate(posting_positions(BYTES - max_distance)):
        key = F.lit(k).cast("long")
        for p in positions:
            key = F.shiftleft(key, 8).bitwiseOR(byte[p])
        keys.append(key)
    postings = fingerprints.select("fp", F.explode(F.array(*keys)).alias("posting"))
    shared = postings.groupBy("posting").agg(F.count("*").alias("n")).filter("n > 1")
    own = F.pmod(F.xxhash64("fp"), F.col("blocks"))
    blocks = (
        postings.join(shared, "posting")
        .withColumn("blocks", F.ceil(F.col("n") / block))
        .select("posting", "fp", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
        .groupBy("posting", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(F.collect_list("fp").alias("members"))
        .filter(F.size("members") > 1)
    )

    @F.pandas_udf("array<long>")
    def roots(groups: pd.Series) -> pd.Series:
        return pd.Series([first_reachable(np.asarray(g, dtype=np.int64), max_distance) for g in groups], dtype=object)

    pairs = blocks.select(F.explode(F.arrays_zip("members", roots("members").alias("roots"))).alias("pair"))
    return pairs.select(F.col("pair.members").alias("fp"), F.col("pair.roots").alias("root")).filter("fp <> root").distinct()


def near_duplicate_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
    block: int = BLOCK,
) -> DataFrame:
    """One row per document: (id, fingerprint, component_id).

    component_id is the smallest id that links reach, the document's own included. A null or
    empty text has fingerprint 0 and is linked like any other; repeated rows stay repeated; a null
    id never names a component unless no member has another; other columns are ignored. An empty
    table gives an empty result.
    """
    if not 0 <= max_distance < BYTES:
        raise ValueError(f"max_distance must be 0 to {BYTES - 1}")
    bound_batches(documents.sparkSession)
    rows = stored(
        documents.select(F.col(id_column).alias("id"), fingerprint(F.col(text_column), shingle_words).alias("fp")),
        "simhash-fingerprints",
    )
    fingerprints = rows.groupBy("fp").agg(F.min("id").alias("first"))
    links = stored(_links(fingerprints, max_distance, block), "simhash-links")
    nodes = links.select("fp").union(links.select(F.col("root").alias("fp"))).distinct()
    pairs = links.union(links.select("root", "root")).distinct()
    components = components_by_shared_value(nodes, pairs, "fp", "root")
    # Salts spread the members of a large component over tasks.
    linked = fingerprints.join(components, "fp").withColumn("salt", F.pmod(F.xxhash64("fp"), F.lit(SALTS)).cast("int"))
    smallest = linked.groupBy("component").agg(F.min("first").alias("smallest"))
    smallest = smallest.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    joined = linked.join(smallest, ["component", "salt"]).select("fp", "smallest")
    classes = fingerprints.join(joined, "fp", "left").select("fp", F.coalesce("smallest", "first").alias("component_id"))
    # Stored, so that the join below deals out both sides itself and can split a frequent fingerprint.
    classes = stored(classes, "simhash-classes")
    return rows.join(classes, "fp").select(
        F.col("id").alias(id_column), F.col("fp").alias("fingerprint"), "component_id"
    )


def one_of_each_group(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", **settings: int) -> DataFrame:
    """The documents less those that near copies link to one with a smaller id; all their columns stay.

    Rows that share an id stay or go together, and rows without an id stay.
    """
    groups = near_duplicate_groups(documents, id_column, text_column, **settings)
    gone = groups.filter(F.col("component_id") < F.col(id_column)).select(F.col(id_column).alias("id")).distinct()
    rows = documents.select(F.struct("*").alias("document"), F.col(id_column).alias("id"))
    return rows.join(gone, "id", "left_anti").select("document.*")
