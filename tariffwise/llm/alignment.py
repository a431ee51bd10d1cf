"""Alignment of the tokens that two tokenizers make of the same texts.

Both tokenizers cut the same bytes, so their tokens are aligned by where they end. Merging the two
sorted lists of ends gives the links, pairs of tokens that overlap, and the groups, the shortest
runs of tokens that cover the same bytes. The ends of all texts of a batch are one merge, which
merge-path partitioning cuts into pieces of equal work: a binary search along a diagonal of the
merge tells where each piece begins in both lists, so pieces don't depend on one another and a very
long text is many of them. A group that a piece leaves open is closed by the next.

Both tokenizers part texts at a space between two words, so words are encoded once and looked up
afterwards.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffwise.llm.storage import bound_batches, stored

PIECE = 1 << 16
#: Encoded words are forgotten when they have more characters than this together.
CHARACTERS_KEPT = 3_000_000
#: Pairs of ids that tasks hold with their counts; the others are joined.
FREQUENT_PAIRS = 1 << 18

BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
#: Where byte-level BPE parts texts: English endings, letters, digits, other signs, white space.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = re.compile(r"<\|.+\|>")
ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones for themselves, then those from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _Ids:
    """Lists of ids, one after another."""

    def __init__(self, lists: list[list[int]]) -> None:
        self.flat = np.fromiter(chain.from_iterable(lists), dtype=np.int32)
        self.ends = np.cumsum([0, *map(len, lists)])

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sum of the ids' values in each list."""
        return np.diff(np.append(0, np.cumsum(values[self.flat]))[self.ends])

    def parts(self) -> Iterator[bytes]:
        content, ends = self.flat.tobytes(), (4 * self.ends).tolist()
        return (content[i:k] for i, k in pairwise(ends))


class TokenPair(dict):
    """Token ids of words by a byte-level BPE vocabulary (A) and a SentencePiece model (B).

    Maps a word to the ids of a space and the word in both, as bytes of 32-bit numbers, or to None
    if the tokens' bytes aren't those of the word.
    """

    def __init__(self, a_path: str, b_path: str) -> None:
        self.paths = a_path, b_path

    def __reduce__(self) -> tuple:
        return TokenPair, self.paths

    @cached_property
    def models(self) -> tuple:
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        with open(self.paths[0], encoding="utf-8") as file:
            entries = json.load(file)["model"]["vocab"]
        own = byte_alphabet()
        # Entries with other characters are special tokens, whose strings are ordinary text here.
        ranks = {bytes(own[c] for c in entry): i for entry, i in entries.items() if own.keys() >= set(entry) and not SPECIAL.fullmatch(entry)}
        return tiktoken.Encoding("a", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={}), SentencePieceProcessor(model_file=self.paths[1])

    @cached_property
    def a_lengths(self) -> np.ndarray:
        """Bytes of each A token."""
        a = self.models[0]
        lengths = {i: len(token) for i, token in ((a.encode_single_token(token), token) for token in a.token_byte_values())}
        return np.array([lengths.get(i, 0) for i in range(max(lengths) + 1)])

    @cached_property
    def b_bytes(self) -> list[bytes]:
        b = self.models[1]
        piece = lambda i: bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
        return [piece(i) for i in range(b.get_piece_size())]

    @cached_property
    def b_lengths(self) -> np.ndarray:
        return np.array([len(b) for b in self.b_bytes])

    @cached_property
    def parted(self) -> bool:
        """Whether no token reaches over a space between words."""
        return not any(b" " in b.lstrip(b" ") for b in self.b_bytes)

    def learn(self, words: set[str]) -> None:
        """Encode those of the words that aren't known yet."""
        if sum(map(len, self)) > CHARACTERS_KEPT:
            self.clear()
        new = list(words - self.keys())
        contents = [(" " + w).encode() for w in new]
        length = np.array([len(c) for c in contents], dtype=np.int64)
        encode = self.models[0].encode_ordinary
        a = _Ids([encode(" " + w) for w in new])
        b = _Ids(self.models[1].encode(new, num_threads=1))
        same = (a.sums(self.a_lengths) == length) & (b.sums(self.b_lengths) == length)
        if not same.all() or b"".join(map(self.b_bytes.__getitem__, b.flat.tolist())) != b"".join(contents):
            same &= [b"".join([self.b_bytes[i] for i in np.frombuffer(ids, np.int32)]) == c for ids, c in zip(b.parts(), contents)]
        self.update(zip(new, zip(a.parts(), b.parts())))
        self.update((new[i], None) for i in np.flatnonzero(~same))

    def encoded(self, texts: list[str | None]) -> list[tuple[bytes, bytes]]:
        """Ids of a space and each text in A and in B; none for a text whose bytes differ from those of its tokens."""
        split = BETWEEN_WORDS.split if self.parted else lambda text: [text]
        parts = [split(text) if text else [] for text in texts]
        self.learn(set().union(*parts))
        found = [list(map(self.__getitem__, part)) for part in parts]
        return [(b"", b"") if None in ids else (b"".join([w[0] for w in ids]), b"".join([w[1] for w in ids])) for ids in found]


def merge_path(a: np.ndarray, b: np.ndarray, piece: int) -> Iterator[tuple[int, int]]:
    """Where the merge of two sorted lists stands in both after every ``piece`` elements, from start to end."""
    total = len(a) + len(b)
    diagonal = np.append(np.arange(0, total, piece), total)
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (searched := low < high).any():
        middle = (low + high) // 2
        first = a[np.where(searched, middle, 0)] <= b[np.where(searched, diagonal - middle - 1, 0)]
        low, high = np.where(searched & first, middle + 1, low), np.where(searched & ~first, middle, high)
    return zip(low.tolist(), (diagonal - low).tolist())


def overlaps(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping tokens, by number in A and in B, and where both end with the overlap.

    a and b are the ends of the tokens, rising and with the same last end. Each overlap ends where
    one of its tokens does, so there is one for every different end.
    """
    parts = []
    for (i, j), (next_i, next_j) in pairwise(merge_path(a, b, piece)):
        ends = np.sort(np.concatenate([a[i:next_i], b[j:next_j]]), kind="stable")  # merges the two
        # An end that both have can fall to two pieces; the first one has the overlap.
        ends = ends[np.diff(ends, prepend=max(a[i - 1] if i else 0, b[j - 1] if j else 0)) > 0]
        at_a, at_b = i + np.searchsorted(a[i:next_i], ends), j + np.searchsorted(b[j:next_j], ends)
        parts.append((at_a, at_b, a[at_a] == b[at_b]))
    if not parts:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=bool)
    return tuple(np.concatenate(part) for part in zip(*parts))


class Aligner:
    """Aligns batches of texts."""

    def __init__(self, tokens: TokenPair, piece: int = PIECE) -> None:
        self.tokens, self.piece = tokens, piece
        # Each id as it is written in groups: with more tokens of its list behind it, and as the last.
        a, b = range(len(tokens.a_lengths)), range(len(tokens.b_bytes))
        self.written = [f"{i}{mark}" for ids, marks in ((a, ",|"), (b, ",;")) for i in ids for mark in marks]

    def align(self, texts: list[str | None]) -> pa.RecordBatch:
        encoded = self.tokens.encoded(texts)
        (a, a_text), (b, b_text) = (self._joined([e[side] for e in encoded]) for side in (0, 1))
        a_ends, b_ends = np.cumsum(self.tokens.a_lengths[a]), np.cumsum(self.tokens.b_lengths[b])
        at_a, at_b, cut = overlaps(a_ends, b_ends, self.piece)
        link_text = np.searchsorted(a_text, at_a, side="right") - 1
        count = lambda at: np.bincount(at, minlength=len(texts))
        pairs, times, offsets = _counted(link_text, a[at_a].astype(np.int64) << 32 | b[at_b], len(texts))
        columns = [
            np.diff(a_text),
            np.diff(b_text),
            count(link_text[cut]),
            count(link_text),
            self._groups(a, b, a_ends, b_ends, a_ends[at_a[cut]], a_text + b_text),
            pa.ListArray.from_arrays(offsets, pairs),
            pa.ListArray.from_arrays(offsets, times),
        ]
        return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], [c.split()[0] for c in ALIGNED.split(", ")])

    @staticmethod
    def _joined(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where each text's ids begin."""
        return np.frombuffer(b"".join(parts), dtype=np.int32), np.cumsum([0, *(len(p) // 4 for p in parts)])

    def _groups(self, a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray, cuts: np.ndarray, starts: np.ndarray) -> list[str]:
        """The groups of each text: ids of A, a bar, ids of B; semicolons between groups."""
        groups = [np.searchsorted(cuts, ends) for ends in (a_ends, b_ends)]
        last = [np.append(g[1:] != g[:-1], True)[: len(g)] for g in groups]
        order = np.argsort(np.concatenate([2 * groups[0], 2 * groups[1] + 1]), kind="stable")
        b_written = 2 * len(self.tokens.a_lengths)
        marks = np.concatenate([2 * a + last[0], b_written + 2 * b + last[1]])[order].tolist()
        written = self.written.__getitem__
        return ["".join(map(written, marks[i:k])).removesuffix(";") for i, k in pairwise(starts.tolist())]


def _counted(text: np.ndarray, pair: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's different pairs, how often it has them, and where its pairs begin."""
    bounds = np.searchsorted(text, np.arange(texts + 1))
    found = [np.unique(pair[i:k], return_counts=True) for i, k in pairwise(bounds.tolist())]
    offsets = np.cumsum([0, *(len(p) for p, _ in found)]).astype(np.int32)
    return np.concatenate([p for p, _ in found]), np.concatenate([n for _, n in found]).astype(np.int32), offsets


def aligned_texts(documents: DataFrame, id_column: str, text_column: str, a_path: str, b_path: str) -> DataFrame:
    """One row per document: its id and the columns of ALIGNED.

    ``pairs`` holds each different link as id in A * 2**32 + id in B, ``times`` how often it occurs.
    Null and empty texts, and those that either tokenizer doesn't give back byte for byte, have no
    tokens. Repeated rows and null ids stay; other columns are ignored.
    """
    bound_batches(documents.sparkSession)
    tokens = TokenPair(a_path, b_path)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(tokens)
        for batch in batches:
            if batch.num_rows:
                found = aligner.align(batch.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column(0), *found.columns], [id_column, *found.schema.names])

    rows = documents.select(id_column, text_column)
    return rows.mapInArrow(align, f"`{id_column}` {rows.schema[0].dataType.simpleString()}, {ALIGNED}")


def link_support(aligned: DataFrame, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """Add n_best and count_sum to rows of aligned_texts, and drop pairs and times.

    A pair of ids counts once for each document that has it linked. count_sum adds up the counts of
    a document's links; n_best is how many links have the highest count of their id in A.

    Tasks look up the most frequent pairs, ``frequent`` at most, which are most of all links; the
    others are joined, so no count is left out however many pairs there are.
    """
    rows = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned-texts")
    counts = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    counts = counts.withColumn("a", F.shiftright("pair", 32))
    highest = F.broadcast(counts.groupBy("a").agg(F.max("n").alias("highest")))  # a row for each id of a vocabulary
    best = F.col("n") == F.col("highest")
    counts = stored(counts.join(highest, "a").select("pair", "n", best.alias("best"), F.floor(F.log2("n")).alias("band")), "link-counts")
    least, known = 64, 0
    for band in counts.groupBy("band").agg(F.count("*").alias("pairs")).orderBy(F.desc("band")).collect():
        known += band["pairs"]
        if known > frequent:
            break
        least = band["band"]
    looked_up = _looked_up(counts.filter(F.col("band") >= least).orderBy("pair").toArrow())
    found = stored(rows.withColumn("_known", looked_up("pairs", "times")).drop("pairs", "times"), "link-support")
    others = found.select("_row", F.explode(F.arrays_zip("_known.pairs", "_known.times")).alias("link"))
    others = others.select("_row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    others = others.join(counts.filter(F.col("band") < least), "pair").groupBy("_row")
    others = others.agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("_best"), F.sum(F.col("times") * F.col("n")).alias("_sum"))
    total = lambda known, other: F.col(known) + F.coalesce(other, F.lit(0))
    columns = [F.col(f"`{c}`") for c in found.columns if c not in ("_row", "_known")]
    return found.join(others, "_row", "left").select(
        *columns, total("_known.n_best", "_best").alias("n_best"), total("_known.count_sum", "_sum").alias("count_sum")
    )


def _looked_up(counts: pa.Table) -> Callable[..., Column]:
    """Column of (pairs, times): sums over the pairs in counts, and the other pairs."""
    # The last place stands for pairs that aren't known.
    pair, n, best = (np.append(counts.column(c).to_numpy(), last) for c, last in (("pair", np.iinfo(np.int64).max), ("n", 0), ("best", 0)))

    @F.arrow_udf("struct<n_best:long,count_sum:long,pairs:array<long>,times:array<int>>")
    def of(pairs: pa.Array, times: pa.Array) -> pa.Array:
        begin = pairs.offsets.to_numpy() - pairs.offsets[0].as_py()
        links, often = pairs.flatten().to_numpy(), times.flatten().to_numpy()
        at = np.searchsorted(pair, links)
        known = pair[at] == links
        until = lambda values: np.append(0, np.cumsum(values))[begin]
        sums = [known * often.astype(np.int64) * each[at] for each in (best, n)]
        others = pa.array(until(~known).astype(np.int32))
        lists = [pa.ListArray.from_arrays(others, values[~known]) for values in (links, often)]
        return pa.StructArray.from_arrays([*(pa.array(np.diff(until(s))) for s in sums), *lists], ["n_best", "count_sum", "pairs", "times"])

    return of
