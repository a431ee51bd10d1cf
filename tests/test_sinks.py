"""Stored results: dated snapshots keep other dates, JSON exports keep null fields, reruns replace."""

import datetime as dt
import glob
import json
import os
import tempfile

import pytest

from tariffwise.plans import builds
from tariffwise.sinks.tables import Publication

SCHEMA = builds.COMPARISON_SCHEMA


def _comparison(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_snapshot_replaces_only_its_own_date(spark):
    folder = tempfile.mkdtemp()
    # Made-up comparison rows.
    first = _comparison(spark, [(2020, "A", "ISNE", 1.0, 1.0, 10.0, 0.1, 0.09, 0.1)])
    second = _comparison(spark, [(2021, "B", "NBSO", 2.0, None, 20.0, 0.1, None, None)])
    builds.snapshot_comparison(first, folder, dt.date(2025, 1, 31))
    builds.snapshot_comparison(second, folder, dt.date(2025, 6, 30))
    again = builds.snapshot_comparison(second, folder, dt.date(2025, 1, 31))
    assert [r.utility_name for r in again.collect()] == ["B"]
    stored = spark.read.parquet(folder)
    dates = sorted((str(r.snapshot_date), r.utility_name) for r in stored.collect())
    assert dates == [("2025-01-31", "B"), ("2025-06-30", "B")]


def test_json_export_keeps_nulls_and_replaces_earlier_export(spark):
    folder = os.path.join(tempfile.mkdtemp(), "export")
    rows = [(2021, "B", "NBSO", 2.0, None, 20.0, 0.1, None, None), (2020, "A", "ISNE", 1.0, 3.0, 10.0, 0.1, 0.09, 0.1)]
    builds.export_comparison_json(_comparison(spark, rows * 2), folder)
    back = builds.export_comparison_json(_comparison(spark, rows), folder)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    records = [json.loads(line) for p in glob.glob(os.path.join(folder, "*.json")) for line in open(p)]
    assert len(records) == 2 and all(len(r) == 9 for r in records)
    assert any(r["customers"] is None and r["res_cost_variance"] is None for r in records)


def test_build_models_rerun_replaces_tables_and_view_reads_comparison(spark, data_root):
    from tariffwise.plans import models
    from tests.helpers import assert_same_rows

    tables = os.path.join(data_root, "sf0.001")
    sales = spark.read.parquet(f"{tables}/retail_sales.parquet")
    changes = spark.read.parquet(f"{tables}/rate_changes.parquet")
    load = spark.read.parquet(f"{tables}/district_load.parquet")
    target = tempfile.mkdtemp()
    first = builds.build_models(sales, changes, load, target)
    second = builds.build_models(sales, changes, load, target)
    assert first.counts == second.counts
    assert [name for name, _ in second.counts] == [
        "maine_eia", "monthly_standard_offer", "monthly_load_and_rate_class", "weighted_standard_offer", "v_rate_comparison"
    ]
    expected = models.comparison_from_inputs(sales, changes, load)
    assert_same_rows(spark.table("v_rate_comparison").toPandas(), expected.toPandas())
    stored = spark.table("monthly_standard_offer").count()
    assert stored == dict(second.counts)["monthly_standard_offer"] == models.monthly_rates(changes).count()


def test_published_tables_are_replaced_together_and_stay_readable(spark, tmp_path):
    one = Publication(spark, str(tmp_path))
    for name in ("made_up_a", "made_up_b"):
        one.write(spark.range(3), name)
    assert not spark.catalog.tableExists("made_up_a")  # nothing can be read before all is written
    one.publish()
    reader = spark.table("made_up_a")  # begins to read before the next run
    reader.count()
    two = Publication(spark, str(tmp_path))
    two.write(spark.range(5), "made_up_a")  # this run stops halfway
    assert spark.newSession().table("made_up_a").count() == 3
    two.write(spark.range(5), "made_up_b")
    two.publish()
    assert [spark.newSession().table(name).count() for name in ("made_up_a", "made_up_b")] == [5, 5]
    assert reader.count() == 3


def test_partitioned_table_is_replaced_by_one_with_other_partitions(spark, tmp_path):
    def publish(rows, partition_by):
        run = Publication(spark, str(tmp_path))
        run.write(spark.createDataFrame(rows, "year int, name string"), "made_up_years", partition_by)
        run.publish()
        return sorted((r.year, r.name) for r in spark.newSession().table("made_up_years").collect())

    assert publish([(2020, "a"), (2021, None)], ["year"]) == [(2020, "a"), (2021, None)]
    assert publish([(2021, "b"), (2022, "c")], ["year"]) == [(2021, "b"), (2022, "c")]
    assert publish([], ["year"]) == []
    assert publish([(2023, "d")], []) == [(2023, "d")]


def test_publishing_leaves_tables_of_others_alone(spark, tmp_path):
    spark.range(2).write.saveAsTable("made_up_owned")
    run = Publication(spark, str(tmp_path))
    run.write(spark.createDataFrame([("x",)], "name string"), "made_up_owned")
    with pytest.raises(ValueError):
        run.publish()
    assert spark.table("made_up_owned").count() == 2
    spark.sql("DROP TABLE made_up_owned")
