"""Byte-pair encoding of texts with word-end marks, and decoding.

The corpus's most frequent words are compiled with their token ids into a minimal acyclic
transducer: an automaton in which words share both beginnings and endings, and whose transitions
carry numbers that add up to the word's place in the table of ids. The compiled lexicon is one
file, which every Python worker maps into memory. Words that it lacks are merged by the
vocabulary's rules, so a text's ids don't depend on what the lexicon holds.

The vocabulary file is in the format of the tokenizers library, with lower-cased text, one
pre-tokenization pattern and special tokens that are recognised in the raw text.
"""

from __future__ import annotations

import json
import mmap
import re
import sys
import unicodedata
import uuid
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tariffwise.llm.storage import bound_batches, stored
from tariffwise.session import warehouse_dir

LEXICON_WORDS = 50_000
#: Words counted or remembered by one Python worker.
MOST_WORDS = 200_000
#: Latin, Greek and Cyrillic letters and common punctuation, which every Unicode version since 2020 treats alike.
SETTLED = [*range(0x530), *range(0x1E00, 0x1F00), *range(0x2000, 0x2070)]


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself, or the next one from 256 on."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Vocabulary:
    """Tokens, merges and word pattern of a vocabulary file."""

    def __init__(self, definition: str) -> None:
        read = json.loads(definition)
        self.ids: dict[str, int] = dict(read["model"]["vocab"])
        self.special = {t["content"]: t["id"] for t in read["added_tokens"]}
        self.ids.update(self.special)
        self.tokens = {i: t.encode() for t, i in self.ids.items()}
        self.symbols = byte_symbols()
        self._byte_of = {symbol: byte for byte, symbol in enumerate(self.symbols)}
        self._library = Tokenizer.from_str(definition)
        # The standard library's expressions are fast but know no Unicode classes, so these are written out.
        pattern = read["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        settled = "".join(map(chr, SETTLED))
        for name in (r"\p{L}", r"\p{N}", r"\s"):
            pattern = pattern.replace(name, re.escape("".join(regex.findall(name, settled))))
        self.word, self.settled = re.compile(pattern), re.compile("[" + re.escape(settled) + "]*")
        self.parts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def words(self, text: str | None) -> list[str]:
        """Lower-case words of the text in order; special tokens stand as they are."""
        text = text or ""
        if self.parts is None or not self.parts.search(text):
            return self._plain_words(text)
        found: list[str] = []
        for part in self.parts.split(text):
            found += [part] if part in self.special else self._plain_words(part)
        return found

    def _plain_words(self, text: str) -> list[str]:
        if text.isascii():
            return self.word.findall(text.lower())
        # Lower case is taken letter by letter, so a sigma that ends a word is like any other.
        lowered = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return self.word.findall(lowered) if self.settled.fullmatch(lowered) else self._words_by_library(text)

    def _words_by_library(self, text: str) -> list[str]:
        """Words as the tokenizers library parts them, whose character tables may be older than Python's."""
        pieces = self._library.pre_tokenizer.pre_tokenize_str(self._library.normalizer.normalize_str(text))
        return [bytes(map(self._byte_of.__getitem__, piece)).decode() for piece, _ in pieces]

    def merged(self, word: str) -> list[int]:
        """Token ids of one word, by the vocabulary's merges."""
        if word in self.special:
            return [self.special[word]]
        return [t.id for t in self._library.model.tokenize("".join([self.symbols[b] for b in word.encode()]))]


@lru_cache(maxsize=2)
def vocabulary_of(definition: str) -> Vocabulary:
    """The vocabulary, read once by each Python worker."""
    return Vocabulary(definition)


class _State:
    __slots__ = ("edges", "final", "number", "words")

    def __init__(self) -> None:
        self.edges: dict[int, _State] = {}
        self.final = False
        self.number = -1
        self.words = 0


def _minimal_automaton(words: list[bytes]) -> _State:
    """Minimal acyclic automaton of sorted distinct words, built word by word.

    A state is complete once the next word leaves it; it is then replaced by an equal earlier one.
    """
    root, known = _State(), {}
    path = [root]

    def complete(depth: int, word: bytes) -> None:
        for at in range(len(path) - 1, depth, -1):
            state = path.pop()
            like = (state.final, tuple((label, id(child)) for label, child in state.edges.items()))
            path[-1].edges[word[at - 1]] = known.setdefault(like, state)

    last = b""
    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        complete(shared, last)
        for label in word[shared:]:
            path.append(_State())
            path[-2].edges[label] = path[-1]
        path[-1].final = True
        last = word
    complete(0, last)
    return root


def compile_lexicon(entries: dict[str, list[int]]) -> bytes:
    """The lexicon file: automaton and id table as one run of 32-bit numbers, then the transitions' bytes."""
    words = sorted(w.encode() for w in entries)
    root = _minimal_automaton(words)
    states: list[_State] = []
    stack = [(root, False)]
    while stack:  # children come before their parents, which need their word counts
        state, ready = stack.pop()
        if state.number >= 0:
            continue
        if ready:
            state.number, state.words = len(states), state.final + sum(c.words for c in state.edges.values())
            states.append(state)
        else:
            stack += [(state, True), *((c, False) for c in state.edges.values())]
    first, final, target, skipped, labels = array("I", [0]), array("I"), array("I"), array("I"), bytearray()
    for state in states:
        passed = int(state.final)
        for label, child in state.edges.items():
            labels.append(label)
            target.append(child.number)
            skipped.append(passed)
            passed += child.words
        first.append(len(labels))
        final.append(state.final)
    starts, ids = array("I", [0]), array("I")
    for word in words:
        ids.extend(entries[word.decode()])
        starts.append(len(ids))
    tables = (first, final, target, skipped, starts, ids)
    return b"".join([array("I", [root.number, *map(len, tables)]).tobytes(), *(t.tobytes() for t in tables), bytes(labels)])


class Lexicon:
    """A compiled lexicon, mapped into memory."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            self._map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        numbers = memoryview(self._map)[: len(self._map) // 4 * 4].cast("I")
        self._root, at, tables = numbers[0], 7, []
        for size in numbers[1:7]:
            tables.append(numbers[at : at + size])
            at += size
        self._first, self._final, self._target, self._skipped, self._starts, self._ids = tables
        self._labels = 4 * at

    def ids(self, word: str) -> memoryview | None:
        """The word's token ids, or None if the lexicon lacks it."""
        state, place, labels = self._root, 0, self._labels
        for byte in word.encode():
            edge = self._map.find(byte.to_bytes(), labels + self._first[state], labels + self._first[state + 1]) - labels
            if edge < 0:
                return None
            place += self._skipped[edge]
            state = self._target[edge]
        return self._ids[self._starts[place] : self._starts[place + 1]] if self._final[state] else None


class _Encoded(dict):
    """Ids of the words met so far, as little-endian 32-bit numbers."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon) -> None:
        self._vocabulary, self._lexicon = vocabulary, lexicon

    def __missing__(self, word: str) -> bytes:
        ids = self._lexicon.ids(word)
        found = np.array(self._vocabulary.merged(word) if ids is None else ids, dtype="<u4").tobytes()
        if len(self) < MOST_WORDS:  # frequent words come early, so those are the ones that stay
            self[word] = found
        return found


@lru_cache(maxsize=1)
def _encoded(definition: str, lexicon_file: str) -> _Encoded:
    """One memory of words for all tasks of a Python worker."""
    return _Encoded(vocabulary_of(definition), Lexicon(SparkFiles.get(lexicon_file)))


def frequent_words(documents: DataFrame, text_column: str, definition: str, most: int) -> list[str]:
    """The most frequent words over all documents, at most ``most``; about equally frequent ones are taken together."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, seen = vocabulary_of(definition), Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(vocabulary.words(text))
                if len(seen) > MOST_WORDS:
                    yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
        if seen:
            yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    # Longer words would fill the lexicon with few entries.
    counts = documents.select(F.col(text_column).alias("text")).mapInPandas(count, "word string, n long").filter("length(word) <= 64")
    totals = counts.groupBy("word").agg(F.sum("n").alias("n")).withColumn("size", F.floor(8 * F.log2("n")))
    totals = stored(totals.filter("n > 1"), "word-counts")
    # Whole classes of frequency are taken, so no task sends the driver words that it won't use.
    taken, least = 0, None
    for row in totals.groupBy("size").count().orderBy(F.desc("size")).toLocalIterator():
        taken += row["count"]
        if taken > most:
            break
        least = row["size"]
    return [row["word"] for row in totals.filter(F.col("size") >= least).select("word").collect()] if least is not None else []


def publish(spark: SparkSession, content: bytes, purpose: str) -> str:
    """Store a file in the shared folder, have Spark hand it to every executor and return its name."""
    name = f"{purpose}-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{warehouse_dir(spark)}/{purpose}/{name}")
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    try:
        out.write(bytearray(content))
    finally:
        out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def _ids_of(texts: pd.Series, definition: str, lexicon_file: str) -> pd.Series:
    vocabulary, encoded = vocabulary_of(definition), _encoded(definition, lexicon_file)
    return pd.Series([b"".join(map(encoded.__getitem__, vocabulary.words(t))) for t in texts], dtype=object)


def _texts_of(ids: pd.Series, definition: str) -> pd.Series:
    tokens = vocabulary_of(definition).tokens
    each = (np.frombuffer(found or b"", dtype="<u4").tolist() for found in ids)
    return pd.Series([b" ".join(map(tokens.__getitem__, found)).decode() for found in each], dtype=object)


class BpeCodec:
    """Encoder and decoder for one vocabulary and one compiled lexicon."""

    def __init__(self, definition: str, lexicon_file: str) -> None:
        self.definition, self.lexicon_file = definition, lexicon_file

    @classmethod
    def fit(cls, documents: DataFrame, text_column: str, vocabulary_path: str, words: int = LEXICON_WORDS) -> BpeCodec:
        """Compile the corpus's most frequent words; vocabulary_path is read by the driver only."""
        if sys.byteorder != "little":
            raise RuntimeError("lexicon files are little-endian")
        with open(vocabulary_path, encoding="utf-8") as file:
            definition = file.read()
        bound_batches(documents.sparkSession)
        vocabulary = vocabulary_of(definition)
        entries = {w: vocabulary.merged(w) for w in frequent_words(documents, text_column, definition, words)}
        return cls(definition, publish(documents.sparkSession, compile_lexicon(entries), "bpe-lexicon"))

    def encode(self, text: Column) -> Column:
        """Token ids as binary, four little-endian bytes each; empty for a null or empty text."""
        definition, lexicon_file = self.definition, self.lexicon_file

        @F.pandas_udf("binary")
        def of(texts: pd.Series) -> pd.Series:
            return _ids_of(texts, definition, lexicon_file)

        return of(text)

    def decode(self, ids: Column) -> Column:
        """The text of encoded ids: their tokens, word ends marked, with a space between any two."""
        definition = self.definition

        @F.pandas_udf("string")
        def of(ids: pd.Series) -> pd.Series:
            return _texts_of(ids, definition)

        return of(ids)

    def round_trip(self, text: Column) -> Column:
        """Struct of the ids that encode gives and the text that decode makes of them.

        One Python worker does both; apart, each would hold its own vocabulary at the same time.
        """
        definition, lexicon_file = self.definition, self.lexicon_file

        @F.pandas_udf("ids binary, decoded string")
        def of(texts: pd.Series) -> pd.DataFrame:
            ids = _ids_of(texts, definition, lexicon_file)
            return pd.DataFrame({"ids": ids, "decoded": _texts_of(ids, definition)})

        return of(text)
