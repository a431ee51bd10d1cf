"""Supplier entities: utility numbers that are one supplier under spelling variants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffwise.functions.text import normalize_name
from tariffwise.operators.graph import components_by_shared_value
from tariffwise.session import stored


def supplier_entity_clusters(sales: DataFrame) -> DataFrame:
    """Cluster utility numbers linked, transitively, by a shared normalized supplier name.

    Returns one row per utility number: its cluster (the smallest number in it) and how many
    distinct normalized names its rows carry.
    """
    # Each number's names once; stored, since nodes, links and counts all start from them.
    numbered = sales.filter(F.col("utility_number").isNotNull()).select("utility_number", "utility_name").distinct()
    named = stored(numbered.select("utility_number", normalize_name("utility_name").alias("name_key")).distinct(), "supplier-names")
    links = named.filter(F.col("name_key").isNotNull())
    nodes = named.select("utility_number").distinct()
    clusters = components_by_shared_value(nodes, links, "utility_number", "name_key")
    names = named.groupBy("utility_number").agg(F.countDistinct("name_key").alias("names"))
    # Merge joins here and below: suppliers grow with the sales, so the driver should not hold them for a broadcast.
    return clusters.join(names.hint("merge"), "utility_number").select(
        "utility_number", F.col("component").alias("cluster_id"), "names"
    )


def supplier_name_history(sales: DataFrame) -> DataFrame:
    """Each utility number's names as stored, with the years they were used in, to review spelling variants.

    numbers_with_name counts the utility numbers that carry the same normalized name; above 1, the
    name links them into one cluster. Rows without a number or a name are left out.
    """
    names = (
        sales.filter(F.col("utility_number").isNotNull() & F.col("utility_name").isNotNull())
        .groupBy("utility_number", "utility_name")
        .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.countDistinct("year").alias("years"))
        .withColumn("normalized_name", normalize_name("utility_name"))
    )
    carried = names.groupBy("normalized_name").agg(F.countDistinct("utility_number").alias("numbers_with_name"))
    clusters = supplier_entity_clusters(sales).select("utility_number", "cluster_id")
    return names.join(carried.hint("merge"), "normalized_name").join(clusters.hint("merge"), "utility_number").select(
        "utility_number", "utility_name", "normalized_name", "first_year", "last_year", "years", "numbers_with_name", "cluster_id"
    )
