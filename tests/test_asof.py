"""As-of lookup of the rate in effect on each load date, against a brute-force version."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tariffwise.plans import analytics

days = st.dates(min_value=dt.date(2020, 1, 1), max_value=dt.date(2020, 4, 30))
districts = st.sampled_from(["A", "B"])
change = st.tuples(st.one_of(st.none(), days), st.one_of(st.none(), districts), st.one_of(st.none(), st.sampled_from([0.1, 0.2, 0.3])))
load = st.tuples(st.one_of(st.none(), days), districts, st.just("SMALL"), st.floats(0, 10, allow_nan=False))


def brute_force(loads, changes):
    out = []
    for date, utility, cls, cep in loads:
        if date is None:
            continue
        starts = [s for s, u, _ in changes if u == utility and s is not None and s <= date]
        if not starts:
            out.append((date, utility, cls, cep, None, None))
            continue
        latest = max(starts)
        rates = [r for s, u, r in changes if u == utility and s == latest and r is not None]
        out.append((date, utility, cls, cep, max(rates) if rates else None, latest))
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(load, max_size=12), st.lists(change, max_size=8))
def test_asof_matches_brute_force(spark, loads, changes):
    load_df = spark.createDataFrame(loads, "date date, utility string, customer_class string, cep_load_mwh double")
    change_df = spark.createDataFrame(changes, "start_date date, utility string, std_offer_rate double")
    got = [tuple(r) for r in analytics.load_rate_asof(load_df, change_df).collect()]
    assert Counter(got) == Counter(brute_force(loads, changes))
