"""Validity intervals and month expansion against a brute-force version on random schedules."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tariffwise.operators.intervals import replicate
from tariffwise.plans import models

AS_OF = dt.date(2021, 3, 10)
dates = st.sampled_from([dt.date(2020, 1, 1), dt.date(2020, 1, 15), dt.date(2020, 3, 1), dt.date(2021, 3, 20), dt.date(2021, 5, 1)])
rates = st.sampled_from([None, 0.05, 0.08])
rows = st.lists(st.tuples(dates, st.sampled_from(["A", "B", None]), rates), min_size=0, max_size=10)


def brute_force(changes):
    out = []
    for utility in {u for _, u, _ in changes if u is not None}:
        mine = sorted(
            [c for c in changes if c[1] == utility and c[0] is not None],
            key=lambda c: (c[0], c[2] is None, c[2] or 0.0),
        )
        for i, (start, _, rate) in enumerate(mine):
            end = mine[i + 1][0] - dt.timedelta(days=1) if i + 1 < len(mine) else AS_OF
            out.append((utility, start, end, rate))
    return out


def months(start, end):
    m, last, out = start.replace(day=1), end.replace(day=1), []
    while m <= last:
        out.append(m)
        m = (m + dt.timedelta(days=32)).replace(day=1)
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_intervals_and_months_match_brute_force(spark, changes):
    df = spark.createDataFrame(changes, "start_date date, utility string, std_offer_rate double")
    expected = brute_force(changes)
    got = [tuple(r) for r in models.rate_validity_intervals(df, AS_OF).collect()]
    assert Counter(got) == Counter(expected)
    expected_months = Counter(
        (u, m, r) for u, s, e, r in expected for m in months(s, e)
    )
    got_months = Counter((r.utility, r.month, r.std_offer_rate) for r in models.monthly_rates(df, AS_OF).collect())
    assert got_months == expected_months


def test_replicate_splits_large_counts(spark):
    df = spark.createDataFrame([("a", 25001), ("b", 1), ("c", 10000)], "k string, _copies bigint")
    counts = Counter(r.k for r in replicate(df, chunk=10000).collect())
    assert counts == {"a": 25001, "b": 1, "c": 10000}
