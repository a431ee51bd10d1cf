"""Table writers. Every write either replaces a table of this library as a whole, or replaces
single partitions of it, so a rerun on the same input leaves the same contents. Tables that
others read by name are replaced through a Publication."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

#: Whether the catalog lists the partitions of the tables that are created.
LISTED_PARTITIONS = "spark.sql.hive.manageFilesourcePartitions"


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Write df as the whole content of the Parquet table at path; returns a scan of what was stored."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # With the declared schema an empty table, which has no files where it is partitioned, reads as empty.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in df, leaving every other partition as it was."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


class Publication:
    """Tables that are written first and become readable by name together, at the end.

    Every table goes to a new folder under ``root``, and publishing makes its name point there. So a
    run that stops before it publishes leaves the earlier tables as they were, and whoever began to
    read an earlier version can finish. Earlier versions stay on disk until their owner removes them.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root, self.version = spark, root.rstrip("/"), f"version-{uuid.uuid4().hex[:12]}"
        self.written: dict[str, DataFrame] = {}

        self.partitions: dict[str, list[str]] = {}

    def write(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
        """Store df as the coming version of the named table; returns a scan of what was stored."""
        self.partitions[name] = list(partition_by)
        self.written[name] = self.keep(df, name, partition_by)
        return self.written[name]

    def keep(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
        """Store an intermediate table of the run, which gets no name in the catalog."""
        df.write.partitionBy(*partition_by).parquet(self._path(name))
        return self.spark.read.schema(df.schema).parquet(self._path(name)).select(*df.columns)

    def publish(self) -> None:
        """Have every session of the catalog find the written versions by name.

        A name whose columns or partitions have changed is declared anew, and is missing for that
        moment. Only tables over files outside the catalog's own folder are replaced like that.
        """
        for name, stored in self.written.items():
            partitions = self.partitions[name]
            columns = [c for c in stored.schema if c.name not in partitions] + [stored.schema[c] for c in partitions]
            layout = [(c.name, c.dataType.simpleString(), c.name in partitions) for c in columns]
            if self.spark.catalog.tableExists(name):
                if layout == [(c.name, c.dataType, c.isPartition) for c in self.spark.catalog.listColumns(name)]:
                    self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{self._path(name)}'")
                    self.spark.catalog.refreshTable(name)
                    continue
                if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
                    raise ValueError(f"{name} is not a published table, so it is left as it is")
                self.spark.sql(f"DROP TABLE {name}")
            self._declare(name, layout)

    def _declare(self, name: str, layout: list[tuple[str, str, bool]]) -> None:
        """Create the name over its folder, whose partitions each reader finds for itself.

        If the catalog listed them, they would go on pointing to the version they were found in.
        """
        columns = ", ".join(f"`{column}` {kind}" for column, kind, _ in layout)
        parts = ", ".join(f"`{column}`" for column, _, is_partition in layout if is_partition)
        partitioned = f"PARTITIONED BY ({parts})" if parts else ""
        earlier = self.spark.conf.get(LISTED_PARTITIONS)
        self.spark.conf.set(LISTED_PARTITIONS, "false")
        try:
            self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {partitioned} LOCATION '{self._path(name)}'")
        finally:
            self.spark.conf.set(LISTED_PARTITIONS, earlier)

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}/{self.version}"


def publish_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Publish a query over named tables; every session can read it, and each read evaluates it anew."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return spark.table(name)


def export_json(df: DataFrame, path: str) -> None:
    """One JSON object per row (JSON Lines), every field present and nulls written as null."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_json_records(spark: SparkSession, path: str, schema: str, array_files: bool = False) -> DataFrame:
    """Read JSON records with a declared schema: JSON Lines (splittable), or files that each hold
    one JSON array of records (``array_files``; each file is then read by one task)."""
    return spark.read.schema(schema).option("multiLine", str(array_files).lower()).json(path)


def export_csv(df: DataFrame, path: str) -> None:
    """CSV with a header row; fields are quoted where needed and surrounding spaces kept."""
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
