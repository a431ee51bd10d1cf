"""Whole-table positions and top-k per group against Python sorting."""

import random

from pyspark.sql import functions as F

from tariffwise.operators.ranking import global_positions, top_k_per_group


def test_global_positions_match_a_sort_for_any_partitioning(spark):
    rng = random.Random(3)
    # Made-up names and values, with ties and missing values.
    rows = [(f"n{i:04d}", rng.choice([None, 1.0, 2.0, 3.5, -1.0])) for i in range(500)]
    expected = [name for name, _ in sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0.0), r[0]))]
    for parts in (1, 3, 17):
        df = spark.createDataFrame(rows, "name string, v double").repartition(parts)
        ranked = global_positions(df, [F.col("v").desc_nulls_last(), F.col("name").asc()])
        got = [r.name for r in ranked.orderBy("position").collect()]
        positions = sorted(r.position for r in ranked.collect())
        assert got == expected and positions == list(range(1, 501))


def test_top_k_per_group(spark):
    rows = [(g, f"s{i}", float(i % 7)) for g in ("a", "b") for i in range(30)] + [("c", "only", None)]
    df = spark.createDataFrame(rows, "g string, s string, v double")
    top = top_k_per_group(df.filter(F.col("v").isNotNull()), ["g"], [F.col("v").desc(), F.col("s").asc()], 3)
    got = sorted((r.g, r.rank, r.s) for r in top.collect())
    assert got == [("a", 1, "s13"), ("a", 2, "s20"), ("a", 3, "s27"), ("b", 1, "s13"), ("b", 2, "s20"), ("b", 3, "s27")]
