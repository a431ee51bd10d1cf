"""Unions, unpivots and display orderings on rows built here."""

from tariffwise.operators.reshape import union_frames, union_labelled, unpivot_groups
from tariffwise.plans import reports


def test_unpivot_keeps_empty_groups_and_multiplies_rows(spark):
    # Made-up wide rows: one with an all-null group.
    df = spark.createDataFrame(
        [(1, 10.0, 20.0, None, None), (2, 1.0, None, 3.0, 4.0)],
        "id int, r_rev double, r_kwh double, c_rev double, c_kwh double",
    )
    long = unpivot_groups(df, ["id"], {"R": ["r_rev", "r_kwh"], "C": ["c_rev", "c_kwh"]}, ["revenue", "kwh"], "tier")
    got = sorted((tuple(r) for r in long.collect()), key=lambda t: (t[0], t[3]))
    assert got == [(1, None, None, "C"), (1, 10.0, 20.0, "R"), (2, 3.0, 4.0, "C"), (2, 1.0, None, "R")]


def test_unions_keep_duplicates_and_labels(spark):
    a = spark.createDataFrame([(1,), (1,)], "x int")
    b = spark.createDataFrame([(2,)], "x int")
    assert sorted(r.x for r in union_frames([a, b]).collect()) == [1, 1, 2]
    labelled = sorted(tuple(r) for r in union_labelled({"first": a, "second": b}).collect())
    assert labelled == [(1, "first"), (1, "first"), (2, "second")]


def test_display_orders(spark):
    ranking = spark.createDataFrame(
        [("b", None), ("a", 5.0), ("c", 5.0), ("d", -1.0)], "name string, cost_variance double"
    )
    assert [r.name for r in reports.order_by_variance(ranking).collect()] == ["a", "c", "d", "b"]
    trends = spark.createDataFrame(
        [(2021, "Standard offer"), (2020, "Standard offer"), (2020, "Retail supplier"), (None, "Retail supplier")],
        "year int, category string",
    )
    assert [tuple(r) for r in reports.order_by_year(trends).collect()] == [
        (2020, "Retail supplier"), (2020, "Standard offer"), (2021, "Standard offer"), (None, "Retail supplier")
    ]
    trend = spark.createDataFrame(
        [(2020, "Retail supplier average"), (2020, "Average standard offer")], "year int, measure string"
    )
    assert [r.measure for r in reports.order_by_measures(trend).collect()] == [
        "Average standard offer", "Retail supplier average"
    ]
