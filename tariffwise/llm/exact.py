"""Exact duplicates by stateful streaming deduplication.

Documents arrive as a stream of digests. Keyed state on disk (RocksDB), which never expires,
holds for each digest the identifier of the row that stays, the locator of its content and the
number of copies. Digests that were hit more than once are then checked byte by byte: a group
passes when the smallest and the largest of its texts are the same. Texts that only share a
digest are grouped again by their full bytes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffwise.llm.storage import stored
from tariffwise.session import run_dir

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Space reserved ahead would outweigh the state itself where each of many partitions holds little.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # The partitions of one executor share this memory, and give it up soon after the stream ends.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "128",
    "spark.sql.streaming.stateStore.maintenanceInterval": "10s",
}
SALTS = 16


def normalized(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    # Single spaces, most of a text's white space, need no replacement.
    runs = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    return F.regexp_replace(F.coalesce(text, F.lit("")), runs, " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(F.encode(text, "UTF-8"), 256))


def digest_state(spark: SparkSession, landed: str, schema: str) -> DataFrame:
    """Stream the landed (digest, id, locator) rows into keyed state and return the state:
    (digest, keep, copies)."""
    state = run_dir(spark, "digest-state")
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        arriving = spark.readStream.schema(schema).parquet(landed)
        keyed = arriving.groupBy("digest").agg(
            F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "locator")).alias("keep"),
            F.count("*").alias("copies"),
        )
        query = (
            keyed.writeStream.format("noop")
            .outputMode("update")
            .option("checkpointLocation", state)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    held = spark.read.format("statestore").option("path", state).load()
    keep, copies = (f"value.`{name}`" for name in held.schema["value"].dataType.names)
    return held.select(F.col("key.digest").alias("digest"), F.col(keep).alias("keep"), F.col(copies).alias("copies"))


def duplicate_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """One row per document: (id, keep_id, group_size, kept, digest).

    Texts are equal when their normalized bytes are. Of equal texts the row with the smallest id
    stays; of rows that repeat an id, one. Null texts count as empty, a null id comes after all
    others, other columns are ignored, and an empty table gives an empty result.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).alias("id"), normalized(F.col(text_column)).alias("content"))
    keyed = texts.withColumn("digest", digest(F.col("content")))
    landed = run_dir(spark, "landed-digests")
    keyed.select("digest", "id", F.monotonically_increasing_id().alias("locator")).write.parquet(landed)
    rows = spark.read.schema(keyed.select("digest", "id").schema.add("locator", "long")).parquet(landed)
    state = stored(digest_state(spark, landed, rows.schema), "digest-groups")

    # Full bytes of the hits. Salts spread the copies of one text over tasks, each of which passes
    # on two texts per digest at most.
    hits = state.filter("copies > 1").select("digest", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    copies = keyed.withColumn("salt", F.pmod(F.hash("id"), F.lit(SALTS)))
    ends = copies.join(hits.hint("shuffle_hash"), ["digest", "salt"]).groupBy("digest").agg(
        F.min("content").alias("least"), F.max("content").alias("most")
    )
    mixed = stored(ends.filter("least <> most").select("digest"), "mixed-digests")
    result = _with_group(rows, state, ["digest"])
    if not mixed.isEmpty():
        shared = keyed.join(mixed, "digest").withColumn("locator", F.monotonically_increasing_id())
        shared = stored(shared, "mixed-texts")
        groups = shared.groupBy("digest", "content").agg(
            F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "locator")).alias("keep"), F.count("*").alias("copies")
        )
        result = result.join(mixed, "digest", "left_anti").unionByName(_with_group(shared, groups, ["digest", "content"]))
    return result.withColumnRenamed("id", id_column)


def _with_group(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    return rows.join(groups, keys).select(
        "id",
        F.col("keep.id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("locator") == F.col("keep.locator")).alias("kept"),
        "digest",
    )


def distinct_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents less those whose text equals that of one with a smaller id; all their columns stay.

    Of rows that are equal in id and text, one stays.
    """
    groups = duplicate_groups(documents, id_column, text_column).withColumnRenamed(id_column, "id")
    gone = groups.filter(~F.col("keep_id").eqNullSafe(F.col("id"))).select(F.col("id").alias("gone_id"), F.col("digest").alias("gone_digest"))
    rows = documents.select(
        F.struct("*").alias("document"), F.col(id_column).alias("id"), sha256(normalized(F.col(text_column))).alias("digest")
    )
    same = (F.col("digest") == F.col("gone_digest")) & F.col("id").eqNullSafe(F.col("gone_id"))
    return rows.join(gone, same, "left_anti").dropDuplicates(["id", "digest"]).select("document.*")
