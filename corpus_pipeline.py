"""From raw documents to token ids: keep good documents once each, without benchmark passages, and encode them.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is stored and read again
as the next stage's docs. All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffwise.llm import bpe, decontaminate, exact, quality, queries, simhash
from tariffwise.llm.storage import stored
from tariffwise.sources.tables import scan_table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = queries.quality_model(docs, scan_table(spark, tables_dir, "labels"))
    return docs.filter(quality.quality_score(F.col("text"), model, queries.ACCEPTED_QUALITY) >= queries.ACCEPTED_QUALITY)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact.distinct_documents(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.one_of_each_group(docs, shingle_words=4, max_distance=4)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    found = decontaminate.with_leaked_items(docs, scan_table(spark, tables_dir, "benchmark"))
    return found.filter(F.size("leaked_items") == 0).select(docs.columns)


def encoded_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, four little-endian bytes each, and the text that they decode to."""
    codec = bpe.BpeCodec.fit(docs, "text", queries.vocabulary_path())
    encoded = docs.select("doc_id", codec.round_trip(F.col("text")).alias("coded")).select("doc_id", "coded.*")
    return encoded.select("doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("simhash near-dedup", dissimilar_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("bpe encoding and decoding", encoded_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order over the documents table."""
    docs = scan_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
