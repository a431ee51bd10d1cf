"""Words of texts and how many documents hold them."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words hold digits, letters and everything outside ASCII. Each byte is kept, A-Z as a-z, or becomes a space between words.
WORD_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The text's words in UTF-8, A-Z as a-z; none for null."""
    return (text or "").encode().translate(WORD_BYTES).split()


def caseless_words_of(text: str | None) -> list[bytes]:
    """The text's words in UTF-8, the same for upper and lower case of any alphabet; none for null."""
    return words_of((text or "").casefold())


def word_frequencies(
    documents: DataFrame, text_column: str, words: Collection[bytes], split: Callable[[str | None], list[bytes]] = words_of
) -> tuple[dict[bytes, int], int]:
    """Number of documents that hold each of the given words, as split finds them, and of all documents."""
    wanted = frozenset(words)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(wanted.intersection(split(text)))
                seen[b""] += 1
        if seen:
            yield pd.DataFrame({"word": [w.decode() for w in seen], "documents": list(seen.values())})

    counts = documents.select(F.col(text_column).alias("text")).mapInPandas(count, "word string, documents long")
    found = {row["word"].encode(): row["n"] for row in counts.groupBy("word").agg(F.sum("documents").alias("n")).collect()}
    return found, found.pop(b"", 0)
