"""Documents whose sets of word n-grams are nearly equal, by a join of parity sketches.

Every n-gram flips one bit of a sketch, so the bits in which two sketches differ are never more
than the n-grams that only one of the two documents has. Two linked documents have few such
n-grams for their sizes, at most d say. A sketch of d + 1 words of 64 bits therefore has a word that
is equal in both, and equal words are found by a join. As d depends on the size, documents are
joined by bands of sizes: each has a sketch for its own band and one for the next.

Documents with the same set are one node of the search. Candidates that share a sketch word are
compared by a second, short sketch, which rules out nearly all false ones, and then by their sets.
Of a group of near copies not every pair is verified, since only the connected components are asked for:

1. each node is verified against the first node of a posting, if near enough by the short sketch;
2. each node still apart from others of its group is verified against the first that is near enough
   by the short sketch;
3. every pair that is near enough and still apart is verified.

The last step covers all pairs that the others left open, so no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffwise.llm.storage import bound_batches, stored
from tariffwise.operators.graph import components_by_shared_value

BLOCK = 1024
SHORT_SKETCH = 1024
SKETCHED = "n_ngrams long, digest binary, keys array<long>, short array<long>"


def ngram_hashes(text: str | None, words: int = 3) -> np.ndarray:
    """Hashes of the text's different word n-grams, in order; one for a text of fewer words, none without words.

    A-Z count as a-z, and ASCII white space parts words.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.zeros(0, dtype=np.uint64)
    runs = zip(*(found[i:] for i in range(words))) if len(found) > words else [found]
    return np.unique(np.frombuffer(b"".join([xxhash.xxh64_digest(b" ".join(run)) for run in runs]), dtype=np.uint64))


class SizeBands:
    """Sizes of sets, in bands such that linked sets lie in one band or in two neighbours."""

    def __init__(self, percent: int) -> None:
        self.percent = percent
        tops = [1]
        while tops[-1] < 1 << 40:
            tops.append(max(tops[-1] + 1, tops[-1] * 100 // percent))
        self.tops = np.array(tops)

    def most_differing(self, sizes: int | np.ndarray) -> int | np.ndarray:
        """N-grams that only one of two linked sets can have, given the sum of their sizes."""
        return sizes * (100 - self.percent) // (100 + self.percent)

    def sketch_keys(self, hashes: np.ndarray) -> np.ndarray:
        """The words of the set's sketches for its band and the next, each as a number that tells its place too.

        None for bands in which only equal sets are linked.
        """
        own = int(np.searchsorted(self.tops, len(hashes)))
        keys = [np.zeros(0, dtype=np.uint64)]
        for band in (own, own + 1):
            if most := int(self.most_differing(2 * self.tops[band])):
                place = np.arange(most + 1, dtype=np.uint64) + np.uint64(band << 40)
                keys.append(_mixed(parity(hashes, 64 * (most + 1)) ^ _mixed(place)))
        return np.concatenate(keys).view(np.int64)


def parity(hashes: np.ndarray, bits: int) -> np.ndarray:
    """A sketch of so many bits, as words of 64: each hash flips one bit."""
    flips = np.bincount((hashes % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit numbers, so that similar ones become unlike."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        values = (values ^ (values >> np.uint64(33))) * np.uint64(factor)
    return values ^ (values >> np.uint64(33))


def _sketched(text: Column, words: int, bands: SizeBands) -> Column:
    def sketch(text: str | None) -> dict:
        hashes = ngram_hashes(text, words)
        digest = xxhash.xxh3_128_digest(hashes.tobytes())
        return {"n_ngrams": len(hashes), "digest": digest, "keys": bands.sketch_keys(hashes), "short": parity(hashes, SHORT_SKETCH).view(np.int64)}

    @F.pandas_udf(SKETCHED)
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([sketch(t) for t in texts], columns=[c.split()[0] for c in SKETCHED.split(", ")])

    return of(text)


def similar_documents(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = 3,
    percent: int = 90,
    block: int = BLOCK,
) -> DataFrame:
    """One row per document: (id, n_ngrams, component_id).

    Documents are linked when they share at least ``percent`` percent of the n-grams that either has.
    component_id is the smallest id that links reach, the document's own included. A document without
    words is linked with nothing. Repeated rows stay; a null id never names a component unless no
    member has another; other columns are ignored.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be 1 to 100")
    bound_batches(documents.sparkSession)
    bands = SizeBands(percent)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("place"))
    rows = texts.select("id", "place", _sketched(F.col("text"), words, bands).alias("s")).select("id", "place", "s.*")
    # Nodes are named by their sets, so copies need no join that would deal out the long sketches of all documents.
    rows = stored(rows.withColumn("node", F.xxhash64("digest")), "jaccard-sketches")
    filled = rows.filter("n_ngrams > 0")
    of_any = [F.first(c).alias(c) for c in ("n_ngrams", "short", "place")]
    nodes = stored(filled.groupBy("node", "digest").agg(F.min("id").alias("first"), *of_any), "jaccard-nodes")
    near = _postings(filled.select("node", F.explode("keys").alias("posting")), nodes)
    # Only these texts can be asked for, so those of all documents are dealt out once at most.
    places = nodes.join(near.select("node").distinct(), "node", "left_semi").select("place").distinct()
    alike = stored(texts.join(places, "place", "left_semi").select("place", "text"), "jaccard-alike")
    components = _components(near, lambda pairs: _verified(pairs, nodes, alike, words, percent), bands, block)
    linked = nodes.select("node", "digest", "first").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    # Stored, so that the join below deals out both sides itself and can split a frequent set.
    classes = stored(linked.join(smallest, "component").select("digest", "component_id"), "jaccard-classes")
    own = F.when(F.col("n_ngrams") > 0, F.col("component_id")).otherwise(F.col("id"))
    return rows.join(classes, "digest", "left").select(F.col("id").alias(id_column), "n_ngrams", own.alias("component_id"))


def _postings(keys: DataFrame, nodes: DataFrame) -> DataFrame:
    """(posting, members, first, node, size, short): the nodes that share a sketch word with others.

    keys: (node, posting), repeated for copies. They are by far the most rows, so they are dealt out only once.
    Of sketch words that the same nodes share, one is kept.
    """
    alike = Window.partitionBy("posting")
    shared = keys.select("posting", "node", F.min("node").over(alike).alias("first"), F.max("node").over(alike).alias("last"))
    members = stored(shared.filter("first < last").distinct(), "jaccard-shared")
    same = members.groupBy("posting", "first", "last").agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("node")).alias("all"))
    kept = same.groupBy("members", "first", "last", "all").agg(F.min("posting").alias("posting")).select("posting", "members")
    sketches = nodes.select("node", F.col("n_ngrams").alias("size"), "short")
    return stored(members.drop("last").join(kept, "posting").join(sketches, "node"), "jaccard-postings")


def _verified(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (node, other) whose sets are linked.

    Sets aren't kept, since few documents have near copies: those asked for are made again from their texts.
    """
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [ngram_hashes(t, words) for t in batch["text"]]
            yield pd.DataFrame({"digest": [xxhash.xxh3_128_digest(h.tobytes()) for h in found], "hashes": [h.view(np.int64) for h in found]})

    pairs = stored(pairs, "jaccard-pairs")
    asked = pairs.select("node").union(pairs.select("other")).distinct()
    asked = stored(nodes.join(asked, "node", "left_semi").select("node", "place", "digest"), "jaccard-asked")
    # Stored first, as Spark would otherwise make the sets of all texts and then drop most of them.
    again = stored(texts.join(asked.select("place").distinct(), "place", "left_semi").select("text"), "jaccard-texts")
    # Not a column function: the join below filters by digest, for which Spark would make each set twice.
    again = again.mapInPandas(hashed, "digest binary, hashes array<long>")
    sets = stored(again.dropDuplicates(["digest"]).join(asked.select("node", "digest"), "digest").select("node", "hashes"), "jaccard-sets")
    others = sets.select(F.col("node").alias("other"), F.col("hashes").alias("theirs"))
    common = F.size(F.array_intersect("hashes", "theirs"))
    linked = 100 * common >= percent * (F.size("hashes") + F.size("theirs") - common)
    return stored(pairs.join(sets, "node").join(others, "other").filter(linked).select("node", "other"), "jaccard-links")


def _components(near: DataFrame, verified: Callable[[DataFrame], DataFrame], bands: SizeBands, block: int) -> DataFrame:
    """(node, component) of the nodes in postings."""
    nodes = near.select("node").distinct()
    firsts = near.filter("node = first").select("first", F.col("size").alias("their_size"), F.col("short").alias("theirs")).distinct()
    differing = F.aggregate(F.zip_with("short", "theirs", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda total, n: total + n)
    few = differing * (100 + bands.percent) <= (F.col("size") + F.col("their_size")) * (100 - bands.percent)
    pairs = near.filter("node <> first").join(firsts, "first").filter(few).groupBy("node").agg(F.min("first").alias("other"))
    links = verified(pairs)
    for every in (False, True):
        components = components_by_shared_value(nodes, links.union(links.select("other", "other")).distinct(), "node", "other")
        links = stored(links.union(verified(_near_and_apart(near.join(components, "node"), bands, block, every))), "jaccard-links")
    return components_by_shared_value(nodes, links.union(links.select("other", "other")).distinct(), "node", "other")


def _near_and_apart(members: DataFrame, bands: SizeBands, block: int, every: bool) -> DataFrame:
    """Pairs (node, other) of a posting that are near by their short sketches and in different components.

    All of them, or for each node the first one of its posting. Nodes that are in the component of the posting's
    first node aren't compared with one another. A long posting is cut into blocks that meet in pairs.
    """
    firsts = members.filter("node = first").select("posting", F.col("component").alias("main"))
    rows = members.join(firsts, "posting").withColumn("apart", F.col("component") != F.col("main"))
    apart = rows.filter("apart").groupBy("posting").agg(F.count("*").alias("n_apart"))
    rows = rows.join(apart, "posting").select(
        "posting", "node", "size", "short", "component", "apart",
        F.ceil(F.col("n_apart") / block).alias("left_blocks"), F.ceil(F.col("members") / block).alias("right_blocks"),
    )
    own, numbers = lambda blocks: F.pmod(F.xxhash64("node"), F.col(blocks)), lambda blocks: F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)
    left = rows.filter("apart").withColumn("left", own("left_blocks")).withColumn("right", F.explode(numbers("right_blocks")))
    right = rows.withColumn("right", own("right_blocks")).withColumn("left", F.explode(numbers("left_blocks"))).withColumn("apart", F.lit(False))
    member = F.struct("node", "size", "component", "apart", "short")
    groups = left.unionByName(right).groupBy("posting", "left", "right").agg(F.collect_list(member).alias("members"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group in batch["members"]:
                node, size, component = (np.array([m[c] for m in group], dtype=np.int64) for c in ("node", "size", "component"))
                short = np.stack([m["short"] for m in group]).view(np.uint64)
                is_left = np.array([m["apart"] for m in group], dtype=bool)
                order = np.flatnonzero(~is_left)
                order = order[np.argsort(node[order])]
                pairs = [np.zeros((2, 0), dtype=np.int64)]
                for i in np.flatnonzero(is_left):
                    differing = np.bitwise_count(short[order] ^ short[i]).sum(axis=1)
                    near = (differing <= bands.most_differing(size[order] + size[i])) & (component[order] != component[i])
                    found = node[order[near]][: None if every else 1]
                    pairs.append(np.stack([np.maximum(found, node[i]), np.minimum(found, node[i])]))
                larger, smaller = np.concatenate(pairs, axis=1)
                yield pd.DataFrame({"node": larger, "other": smaller})

    return groups.select("members").mapInPandas(compare, "node long, other long").distinct()
