"""Repeated lines: equal ones found by digest, near copies through deletion neighbourhoods.

Two lines are near copies if one word inserted, deleted or replaced turns one into the other. Each
line emits a key for each way to leave out one word. Lines of equal length that are equal without
the word at the same place differ in that word alone; a whole line that equals another without one
word is that line with a word less. So equal keys find every near copy, and the word edit distance
of what they find is verified. Of near copies, the earliest line stays.

Keys are only emitted for lines that can have a near copy: of two such lines, either the first or
the second half is the same.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffwise.llm.sharding import numbered
from tariffwise.llm.storage import bound_batches, stored

LEAST_WORDS = 8

#: Characters of scripts written without spaces: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = re.compile("([\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")

_FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse among 64-bit numbers
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def words_of_line(line: str) -> list[bytes]:
    """Words between white space; in scripts written without it, each character counts as a word."""
    return (line if line.isascii() else _UNSPACED.sub(r" \1 ", line)).encode().split()


def _prefix_sums(words: list[bytes]) -> np.ndarray:
    """Polynomial hashes of the first 0, 1, ... words, as 64-bit numbers that wrap around."""
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words], dtype=np.uint64)
    powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(len(words) - 1, _FACTOR, dtype=np.uint64)]), dtype=np.uint64)
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers, dtype=np.uint64)])


def half_keys(line: str) -> list[int]:
    """Keys of the line's halves, for partners of the same length and with one word more or less."""
    words = words_of_line(line)
    count, found = len(words), []
    for shorter in (count - 1, count):
        head, tail = words[: shorter // 2], words[count - (shorter - shorter // 2) :]
        for side, part in enumerate((head, tail)):
            found.append(xxhash.xxh3_64_intdigest(b" ".join(part), seed=2 * shorter + side))
    return np.array(found, dtype=np.uint64).view(np.int64).tolist()


def deletion_keys(line: str) -> tuple[int, list[int], list[int]]:
    """Key of the whole line; keys of it without each word; the same with the word's place."""
    words = words_of_line(line)
    sums = _prefix_sums(words)
    without = sums[:-1] + (sums[-1] - sums[1:]) * np.uint64(_INVERSE)
    places = np.arange(1, len(words) + 1, dtype=np.uint64) + np.uint64(len(words) << 32)
    placed = (without ^ (places * np.uint64(_FACTOR))) * np.uint64(_INVERSE)
    return int(sums[-1:].view(np.int64)[0]), without.view(np.int64).tolist(), placed.view(np.int64).tolist()


def one_word_apart(a: str, b: str) -> bool:
    """Whether the word edit distance of two lines is at most one."""
    shorter, longer = sorted((words_of_line(a), words_of_line(b)), key=len)
    same = next((i for i, (x, y) in enumerate(zip(shorter, longer)) if x != y), len(shorter))
    if len(shorter) == len(longer):
        return shorter[same + 1 :] == longer[same + 1 :]
    return len(longer) == len(shorter) + 1 and shorter[same:] == longer[same + 1 :]


def filled_lines(text: str | None, least_words: int) -> Iterator[tuple[int, str, bool]]:
    """(place, line, whether it has enough words) of the lines that aren't blank, white space at their ends left out."""
    for place, line in enumerate((text or "").split("\n")):
        if line := line.strip():
            yield place, line, len(words_of_line(line)) >= least_words


MARKS = "array<struct<place:int,digest:binary,halves:array<long>>>"


def _marks(text: Column, least_words: int) -> Column:
    """Place and digest of each line that isn't blank, and half keys of those with enough words."""

    @F.pandas_udf(MARKS)
    def of(texts: pd.Series) -> pd.Series:
        found = ([(i, xxhash.xxh3_128_digest(line), half_keys(line) if long else []) for i, line, long in filled_lines(t, least_words)] for t in texts)
        return pd.Series([[{"place": i, "digest": d, "halves": h} for i, d, h in marks] for marks in found], dtype=object)

    return of(text)


def _texts(text: Column, least_words: int) -> Column:
    @F.pandas_udf("array<struct<place:int,line:string>>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"place": i, "line": line} for i, line, long in filled_lines(t, least_words) if long] for t in texts], dtype=object)

    return of(text)


def _keys_of(lines: DataFrame) -> DataFrame:
    """(number, key, kind) rows: kind 0 for a whole line, 1 for it less a word, 2 with the word's place."""

    @F.pandas_udf("struct<whole:long,without:array<long>,placed:array<long>>")
    def keys(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([deletion_keys(t) for t in texts], columns=["whole", "without", "placed"])

    # Stored, since each kind reads it again.
    found = stored(lines.select("number", keys("line").alias("keys")), "deletion-keys")
    kinds = (F.array("keys.whole"), F.col("keys.without"), F.col("keys.placed"))
    parts = [found.select("number", F.explode(k).alias("key"), F.lit(i).alias("kind")) for i, k in enumerate(kinds)]
    return parts[0].union(parts[1]).union(parts[2])


def _near_copies(lines: DataFrame) -> DataFrame:
    """Digests of the distinct lines (number, digest, line) that have a near copy of a smaller number."""

    @F.pandas_udf("boolean")
    def verified(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([one_word_apart(x, y) for x, y in zip(a, b)], dtype=bool)

    keys = _keys_of(lines)
    # Whole lines (0) meet lines less a word (1), and lines less the word at one place (2) their like.
    earliest = keys.groupBy("key", "kind").agg(F.min("number").alias("earliest"))
    meets = earliest.withColumn("kind", F.when(F.col("kind") == 2, 2).otherwise(1 - F.col("kind")))
    pairs = keys.join(meets, ["key", "kind"]).filter("earliest < number").select("number", "earliest").distinct()
    other = lines.select(F.col("number").alias("earliest"), F.col("line").alias("other_line"))
    both = pairs.join(lines, "number").join(other, "earliest")
    return both.filter(verified("line", "other_line")).select("digest").distinct()


def repeated_lines(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_words: int = LEAST_WORDS
) -> DataFrame:
    """One row per document: (id, n_lines, dropped), dropped being the places of its repeated lines, from 0.

    A line is repeated if an equal one, white space at its ends aside, or a near copy occurs earlier,
    by document id and then by place; null ids come first. Blank lines never are. Lines of fewer than
    least_words words have no near copies, as one word is much of them; their equals are found. Rows that are equal in id and text are
    treated alike. A null text has no lines, an empty one has one. Other columns are ignored.
    """
    bound_batches(documents.sparkSession)
    ids = documents.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("version"), F.col(text_column).alias("text"))
    count = F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n")))
    marked = stored(ids.select("id", "version", count.alias("n_lines"), _marks(F.col("text"), least_words).alias("marks")), "line-marks")
    places = marked.select("id", "version", F.explode("marks").alias("mark"))
    first = F.min(F.struct("id", "version", "mark.place"))
    lines = stored(places.groupBy("mark.digest").agg(first.alias("first"), F.first("mark.halves").alias("halves")), "distinct-lines")

    halves = lines.select("digest", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).filter("n > 1").select("half")
    possible = halves.join(shared, "half").select("digest").distinct()
    wanted = lines.join(possible, "digest").select("digest", "first", F.xxhash64("first").alias("at"))
    texts = ids.select("id", "version", F.explode(_texts(F.col("text"), least_words)).alias("found"))
    texts = texts.select(F.struct("id", "version", "found.place").alias("here"), "found.line").withColumn("at", F.xxhash64("here"))
    near_lines = wanted.join(texts, "at").filter(F.col("here").eqNullSafe(F.col("first"))).dropDuplicates(["digest"])
    ordered = numbered(near_lines.select("first", "digest", "line"), ["first"], "number")
    near = stored(_near_copies(ordered.select("number", "digest", "line")), "near-copies")

    stays = lines.join(near, "digest", "left_anti").select("first.*")
    kept = stays.groupBy(F.xxhash64("id", "version").alias("row"), "id", "version").agg(F.collect_set("place").alias("kept"))
    rows = marked.withColumn("row", F.xxhash64("id", "version")).alias("m")
    same = (F.col("m.row") == F.col("k.row")) & F.col("m.id").eqNullSafe(F.col("k.id")) & (F.col("m.version") == F.col("k.version"))
    dropped = F.array_except("marks.place", F.coalesce("kept", F.array().cast("array<int>")))
    return rows.join(kept.alias("k"), same, "left").select(F.col("m.id").alias(id_column), "n_lines", F.array_sort(dropped).alias("dropped"))


def without_lines(text: Column, dropped: Column) -> Column:
    """The text without the lines at the given places; null stays null."""
    left = F.filter(F.split(text, "\n"), lambda line, place: ~F.array_contains(dropped, place))
    return F.when(text.isNotNull(), F.array_join(left, "\n"))
