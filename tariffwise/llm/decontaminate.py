"""Benchmark passages in documents, found by latent semantic retrieval.

Benchmark texts are cut into passages and weighted by TF-IDF, with word frequencies counted over all
documents. A singular value decomposition of the passages and of every stretch of the corpus, whose
product Spark sums over partitions of the documents, gives a latent space with fewer dimensions than
passages. Words of passages have a column each; all others share OTHER_COLUMNS by their hash. Words that occur with the same others lie close together there, so a stretch of a
document is near a passage, by cosine, also where it says the same in other words. As such a space
blurs single words, stretches that share a run of words with a passage are looked up as well: every
exact copy has one. Both are then verified: a longest common subsequence of words that covers most of
the passage is a leak, and a somewhat shorter one, as in a paraphrase, is a leak if the passage's
answer is there word for word.

The benchmark is a set of queries against all documents. It is taken in blocks of passages, so a task holds one
block's model at a time however large the benchmark is: at most 32,000 words of passages, those of their answers
and OTHER_COLUMNS, with RANK numbers each (25 MB). For each block the texts are split into words once and kept on
disk as column numbers, which three passes read: word counts, latent space and search.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffwise.llm.storage import bound_batches, stored
from tariffwise.llm.words import caseless_words_of

PASSAGE_WORDS = 64
LEAST_WORDS = 5
BLOCK_PASSAGES = 500
#: Columns of the latent space that words outside the passages share.
OTHER_COLUMNS = 1 << 14
#: All stretches of the corpus together shape the latent space as much as so many passages.
CORPUS_WEIGHT = 1000
#: Columns whose sums travel in one row.
SUMMED_COLUMNS = 64
PART_WORDS = 32 * PASSAGE_WORDS
RANK = 128
RUN = 3
STEP = 16
WINDOW_STEPS = 256
LEAST_LIKENESS = 0.6
COPY_SHARE = 0.8
PARAPHRASE_SHARE = 0.6

FOUND = "array<struct<item_id:long,cosine:double,shared:double>>"


@dataclass(frozen=True)
class Passage:
    """Words of (part of) a benchmark item, and those of its answer."""

    item: int
    words: list[bytes]
    answer: list[bytes]


def passages_of(benchmark: DataFrame, id_column: str, text_column: str, answer_column: str | None) -> Iterator[Passage]:
    """Passages of at most PASSAGE_WORDS words, those of an item nearly equal in length.

    Items under LEAST_WORDS words give none, as ordinary texts hold such words by chance. Without
    answers, a passage's last quarter is its answer.
    """
    answer = F.col(answer_column) if answer_column else F.lit(None).cast("string")
    rows = benchmark.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), answer.alias("answer"))
    for row in rows.filter("id IS NOT NULL").toLocalIterator():
        words = caseless_words_of(row["text"])
        parts = -(-len(words) // PASSAGE_WORDS) if len(words) >= LEAST_WORDS else 0
        for i in range(parts):
            part = words[i * len(words) // parts : (i + 1) * len(words) // parts]
            yield Passage(row["id"], part, caseless_words_of(row["answer"]) or part[-(len(part) // 4 or 1) :])


def items_too_short(benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """The benchmark's items that have too few words to be found."""
    return benchmark.filter(F.coalesce(F.regexp_count(text_column, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")), F.lit(0)) < LEAST_WORDS)


class Columns:
    """Columns of the word matrix: one for each word of the passages and answers, and OTHER_COLUMNS that all other words share."""

    def __init__(self, passages: list[Passage]) -> None:
        words = sorted({w for p in passages for w in (*p.words, *p.answer)})
        self.own = len(words)
        self.count = self.own + OTHER_COLUMNS
        # Negative, as hashes of other words aren't.
        self.places = {w: i - self.own for i, w in enumerate(words)}
        self.stored_as = np.min_scalar_type(self.count)

    def of(self, words: list[bytes]) -> np.ndarray:
        found = np.fromiter(map(self.places.get, words, map(crc32, words)), dtype=np.int64, count=len(words))
        return self.own + np.where(found < 0, found, found % OTHER_COLUMNS)

    def of_text(self, text: str | bytes | None) -> np.ndarray:
        """The columns of a text's words, also if the text is given as encoded by ``encoded``."""
        return np.frombuffer(text, dtype=self.stored_as) if isinstance(text, bytes) else self.of(caseless_words_of(text))

    def encoded(self, text: Column) -> Column:
        """The columns of each text's words as binary."""

        @F.pandas_udf("binary")
        def of(texts: pd.Series) -> pd.Series:
            return pd.Series([self.of_text(t).astype(self.stored_as).tobytes() for t in texts], dtype=object)

        return of(text)


def column_frequencies(documents: DataFrame, text_column: str, columns: Columns) -> tuple[np.ndarray, int]:
    """Number of documents that hold a word of each column, and of all documents. Texts may be encoded."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(columns.count + 1, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                seen[np.unique(columns.of_text(text))] += 1
            seen[-1] += len(batch)
        at = np.flatnonzero(seen)
        yield pd.DataFrame({"at": at, "documents": seen[at]})

    counts = documents.select(F.col(text_column).alias("text")).mapInPandas(count, "at long, documents long")
    total = np.zeros(columns.count + 1, dtype=np.int64)
    for row in counts.groupBy("at").agg(F.sum("documents").alias("n")).collect():
        total[row["at"]] = row["n"]
    return total[:-1], int(total[-1])


def parts_of(texts: Iterable[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts' words, about PART_WORDS at a time, and the number of each word's stretch in its part.

    Stretches have PASSAGE_WORDS words each, a text's last one what is left.
    """
    words, stretches, length, count = [], [], 0, 0
    for terms in texts:
        for i in range(0, len(terms), PART_WORDS):
            piece = terms[i : i + PART_WORDS]
            if length and length + len(piece) > PART_WORDS:
                yield np.concatenate(words), np.concatenate(stretches)
                words, stretches, length, count = [], [], 0, 0
            words.append(piece)
            stretches.append(count + np.arange(len(piece)) // PASSAGE_WORDS)
            length, count = length + len(piece), int(stretches[-1][-1]) + 1
    if words:
        yield np.concatenate(words), np.concatenate(stretches)


def gram_product(texts: Iterable[np.ndarray], rarity: np.ndarray, matrix: np.ndarray, total: np.ndarray) -> int:
    """Add to total the matrix multiplied by the TF-IDF rows of the texts' stretches, each of length 1, and by their transpose.

    Returns the number of stretches, which have PASSAGE_WORDS words each.
    """
    count, rarity, place = 0, rarity.astype(matrix.dtype), np.zeros(len(matrix), dtype=np.int64)
    for words, stretch in parts_of(texts):
        # The part's different columns, and where among them each word's is; quicker than sorting.
        numbers = np.arange(len(words))
        place[words] = numbers
        at = words[place[words] == numbers]
        place[at] = np.arange(len(at))
        shape = int(stretch[-1]) + 1, len(at)
        weight = np.bincount(stretch * len(at) + place[words], minlength=shape[0] * shape[1]).astype(matrix.dtype).reshape(shape)
        weight *= rarity[at]
        weight /= np.maximum(np.sqrt(np.einsum("ij,ij->i", weight, weight)), 1e-9)[:, None]
        product = weight.T @ (weight @ matrix.take(at, axis=0))
        total[at] = total.take(at, axis=0) + product
        count += shape[0]
    return count


def corpus_product(documents: DataFrame, text_column: str, columns: Columns, rarity: np.ndarray, matrix: np.ndarray) -> tuple[np.ndarray, int]:
    """The gram_product of all stretches of all documents, PASSAGE_WORDS words each, and their number.

    Each task adds up its documents; the sums are added up by groups of columns, so the driver receives each once.
    Texts may be encoded.
    """
    width = matrix.shape[1]

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, count = np.zeros(matrix.shape, dtype=np.float32), 0
        for batch in batches:
            count += gram_product(map(columns.of_text, batch["text"]), rarity, matrix, total)
        yield pd.DataFrame({"part": [-1], "total": [np.array([count], dtype=np.float64).tobytes()]})
        for i in range(0, len(total), SUMMED_COLUMNS):
            if (part := total[i : i + SUMMED_COLUMNS]).any():
                yield pd.DataFrame({"part": [i], "total": [part.tobytes()]})

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, total in zip(batch["part"], batch["total"]):
                sums[part] = sums.get(part, 0.0) + np.frombuffer(total, dtype=np.float64 if part < 0 else np.float32).astype(np.float64)
        yield pd.DataFrame({"part": list(sums), "total": [s.tobytes() for s in sums.values()]})

    parts = documents.select(F.col(text_column).alias("text")).mapInPandas(partial, "part long, total binary")
    product, count = np.zeros(matrix.shape), 0
    for row in parts.repartition("part").mapInPandas(summed, "part long, total binary").toLocalIterator():
        numbers = np.frombuffer(row["total"])
        if row["part"] < 0:
            count = int(numbers[0])
        else:
            product[row["part"] : row["part"] + SUMMED_COLUMNS] = numbers.reshape(-1, width)
    return product, count


def latent_basis(
    documents: DataFrame, text_column: str, columns: Columns, passages: list[np.ndarray], rarity: np.ndarray, rank: int, seed: int = 0
) -> np.ndarray:
    """Leading right singular vectors, (columns, rank), of the word matrix of passages and corpus.

    Subspace iteration that begins with the passages' own leading directions. Their product with the
    corpus, taken once, turns them towards the words that occur in the same company.
    """
    width = min(rank + 8, len(passages))
    basis = np.zeros((columns.count, width))
    basis[: columns.own] = np.random.default_rng(seed).standard_normal((columns.own, width))
    for _ in range(4):
        product = np.zeros_like(basis)
        gram_product(passages, rarity, basis, product)
        basis = np.linalg.qr(product)[0]
    product, count = corpus_product(documents, text_column, columns, rarity, basis.astype(np.float32))
    product *= min(1.0, CORPUS_WEIGHT / max(count, 1))
    gram_product(passages, rarity, basis, product)
    # The matrix of products is nearly product @ inverse(basis.T @ product) @ product.T, whose leading vectors are taken.
    core = basis.T @ product
    values, turn = np.linalg.eigh((core + core.T) / 2)
    kept = values > values[-1] * 1e-6
    factor = product @ (turn[:, kept] / np.sqrt(values[kept]))
    return np.linalg.svd(factor, full_matrices=False)[0][:, :rank]


def shared_subsequence(passage: Sequence[Hashable], stretch: Sequence[Hashable]) -> int:
    """Length of the longest common subsequence, one bit of a number for each word of the passage."""
    places: dict[Hashable, int] = {}
    for i, word in enumerate(passage):
        places[word] = places.get(word, 0) | 1 << i
    every = (1 << len(passage)) - 1
    open_places = every
    for word in stretch:
        if found := open_places & places.get(word, 0):
            open_places = ((open_places + found) | (open_places - found)) & every
    return len(passage) - open_places.bit_count()


def holds_run(words: list[int], run: list[int]) -> bool:
    return any(words[i : i + len(run)] == run for i, w in enumerate(words) if w == run[0])


class PassageIndex:
    """At most BLOCK_PASSAGES passages, by runs of words and by their places in a latent space.

    Texts are given as the columns of their words. Each word of a passage or answer has a column of its own, so
    equal columns there are equal words.
    """

    def __init__(self, documents: DataFrame, text_column: str, passages: list[Passage], columns: Columns) -> None:
        # Stretches have a passage's length, rounded up, and a step more on account of where they begin.
        # Passages are in order of it, so those of one length are side by side.
        span_of = lambda p: -(-len(p.words) // STEP) + 1
        self.passages = passages = sorted(passages, key=span_of)
        self.columns = columns
        frequency, count = column_frequencies(documents, text_column, self.columns)
        rarity = np.log((2 + count) / (1 + frequency))
        ids = [self.columns.of(p.words) for p in passages]
        self.words, self.answers = [at.tolist() for at in ids], [self.columns.of(p.answer).tolist() for p in passages]
        self.distinct_words = [frozenset(words) for words in self.words]
        rank = max(1, min(RANK, len(passages) * 2 // 3))
        basis = latent_basis(documents, text_column, self.columns, ids, rarity, rank) * rarity[:, None]
        # The last place stands for the room between texts, which leads nowhere.
        self.vectors = np.vstack([basis, np.zeros(basis.shape[1])]).astype(np.float32)
        folded = np.array([self.vectors[at].sum(axis=0) for at in ids])
        self.directions = folded / np.maximum(np.linalg.norm(folded, axis=1, keepdims=True), 1e-9)
        spans, starts, counts = np.unique([span_of(p) for p in passages], return_index=True, return_counts=True)
        self.by_span = {s: slice(i, i + n) for s, i, n in zip(spans.tolist(), starts.tolist(), counts.tolist())}

        runs = [self._runs_of(at) for at in ids]
        order = np.argsort(np.concatenate(runs), kind="stable")
        self.runs = np.concatenate(runs)[order]
        self.run_passage = np.repeat(np.arange(len(runs)), [len(r) for r in runs])[order]
        self.run_place = np.concatenate([np.arange(len(r)) for r in runs])[order]
        self.run_marks = np.zeros(1 << 20, dtype=bool)
        self.run_marks[self._mark_of(self.runs)] = True

    def _runs_of(self, terms: np.ndarray) -> np.ndarray:
        """A number for each run of RUN words."""
        own = np.zeros(max(0, len(terms) - RUN + 1), dtype=np.int64)
        for i in range(RUN):
            own = own * (self.columns.count + 1) + terms[i : i + len(own)]
        return own

    def _mark_of(self, runs: np.ndarray) -> np.ndarray:
        return (runs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)

    def overlapping(self, terms: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passages, and starts of the stretches that share a run of words with them, in texts that begin at begins."""
        runs = self._runs_of(terms)
        places = np.flatnonzero(self.run_marks[self._mark_of(runs)])
        first, last = (np.searchsorted(self.runs, runs[places], side) for side in ("left", "right"))
        count = last - first
        hit = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        places = np.repeat(places, count)
        start = np.maximum(begins[np.searchsorted(begins, places, "right") - 1], places - self.run_place[hit])
        return self.run_passage[hit], start // STEP * STEP

    def near(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passages, and starts of the stretches that lie near them in the latent space."""
        passages, starts = [], []
        longest = max(self.by_span)
        # Windows, which overlap by a stretch, bound memory.
        for offset in range(0, len(terms), WINDOW_STEPS * STEP):
            own = terms[offset : offset + (WINDOW_STEPS + longest - 1) * STEP]
            steps = self.vectors.take(own, axis=0).reshape(-1, STEP, self.vectors.shape[1]).sum(axis=1)
            sums = np.vstack([np.zeros_like(steps[:1]), np.cumsum(steps, axis=0)])
            for span, members in self.by_span.items():
                stretches = sums[span:] - sums[:-span]
                least = LEAST_LIKENESS * np.maximum(np.linalg.norm(stretches, axis=1), 1e-6)
                close = np.flatnonzero(stretches @ self.directions[members].T >= least[:, None])
                start, passage = np.divmod(close, members.stop - members.start)
                passages.append(passage + members.start)
                starts.append(start * STEP + offset)
        return np.concatenate(passages), np.concatenate(starts)

    def likeness(self, passage: int, stretch: list[int]) -> float:
        """Cosine of a stretch and a passage in the latent space."""
        folded = self.vectors[stretch].sum(axis=0)
        return float(folded @ self.directions[passage] / max(np.linalg.norm(folded), 1e-6))

    def find(self, texts: list[np.ndarray]) -> list[dict[int, tuple[float, float]]]:
        """The items that each text leaks, with their share of common words and cosine."""
        best: list[dict[int, tuple[float, float]]] = [{} for _ in texts]
        if not texts:
            return best
        # Texts are searched together, one after the other, each with room for the longest stretch.
        lengths = np.array([max(max(self.by_span), -(-len(words) // STEP)) * STEP for words in texts], dtype=np.int64)
        begins = np.cumsum(lengths) - lengths
        terms = np.full(lengths.sum(), self.columns.count)
        for begin, words in zip(begins.tolist(), texts):
            terms[begin : begin + len(words)] = words
        ways = self.overlapping(terms, begins), self.near(terms)
        found = np.unique(np.concatenate([start * len(self.passages) + passage for passage, start in ways]))
        start, passage = np.divmod(found, len(self.passages))
        text = np.searchsorted(begins, start, "right") - 1
        for i, number, at in zip(text.tolist(), passage.tolist(), (start - begins[text]).tolist()):
            self._verify(number, texts[i][max(0, at - STEP) : at + len(self.words[number]) + 2 * STEP].tolist(), best[i])
        return best

    def _verify(self, number: int, stretch: list[int], best: dict[int, tuple[float, float]]) -> None:
        item, words = self.passages[number].item, self.words[number]
        # Each missing word makes the common subsequence shorter by one at least.
        if len(self.distinct_words[number].difference(stretch)) > (1 - PARAPHRASE_SHARE) * len(words) + 1e-9:
            return
        shared = shared_subsequence(words, stretch) / len(words)
        if shared >= COPY_SHARE or shared >= PARAPHRASE_SHARE and holds_run(stretch, self.answers[number]):
            best[item] = max(best.get(item, (0.0, 0.0)), (shared, self.likeness(number, stretch)))


def with_leaked_items(
    documents: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    answer_column: str | None = None,
) -> DataFrame:
    """Documents with a column ``leaked_items``: the benchmark items found in each text, in order of id,
    with the share of the passage's words in common and the cosine there.

    Null and empty texts hold none, and equal texts hold the same, also in repeated rows; benchmark items
    without id or with fewer than LEAST_WORDS words are never found, and items_too_short lists them; an
    empty benchmark finds nothing. An item that is repeated in the benchmark counts once. A column named
    ``leaked_items`` is replaced.
    """
    bound_batches(documents.sparkSession)
    none = F.array().cast(FOUND)
    passages = passages_of(benchmark, item_id_column, item_text_column, answer_column)
    blocks = []
    while block := list(islice(passages, BLOCK_PASSAGES)):
        columns = Columns(block)
        encoded = documents.select(F.sha2(text_column, 256).alias("_leaking_text"), columns.encoded(F.col(text_column)).alias("words"))
        encoded = encoded.persist(StorageLevel.DISK_ONLY)
        blocks.append(stored(_hits(encoded, PassageIndex(encoded, "words", block, columns)).distinct(), "leaked-items"))
        encoded.unpersist()
    if not blocks:
        return documents.withColumn("leaked_items", none)
    # An item of several passages can be found in several blocks.
    items = reduce(DataFrame.union, blocks).groupBy("_leaking_text", "item_id").agg(F.max(F.struct("shared", "cosine")).alias("best"))
    leaks = items.groupBy("_leaking_text").agg(
        F.sort_array(F.collect_list(F.struct("item_id", "best.cosine", "best.shared"))).alias("_leaks")
    )
    joined = documents.withColumn("_leaking_text", F.sha2(text_column, 256)).join(leaks, "_leaking_text", "left")
    return joined.withColumn("leaked_items", F.coalesce("_leaks", none)).drop("_leaking_text", "_leaks")


def _hits(encoded: DataFrame, index: PassageIndex) -> DataFrame:
    """A row for each item that an encoded text leaks."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = index.find([index.columns.of_text(t) for t in batch["words"]])
            rows = [(text, item, *best) for text, items in zip(batch["_leaking_text"], found) for item, best in items.items()]
            yield pd.DataFrame(rows, columns=["_leaking_text", "item_id", "shared", "cosine"])

    return encoded.mapInPandas(find, "_leaking_text string, item_id long, shared double, cosine double")
