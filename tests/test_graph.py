"""Connected components against union-find, including a long chain of links."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tariffwise.operators.graph import components_by_shared_value


def union_find(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_value = {}
    for n, v in links:
        by_value.setdefault(v, []).append(n)
    for members in by_value.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def run(spark, nodes, links):
    node_df = spark.createDataFrame([(n,) for n in nodes], "n bigint")
    link_df = spark.createDataFrame(links, "n bigint, v string") if links else spark.createDataFrame([], "n bigint, v string")
    return {r.n: r.component for r in components_by_shared_value(node_df, link_df, "n", "v").collect()}


def test_long_chain_converges_to_the_smallest_node(spark):
    nodes = list(range(1, 61))
    random.Random(7).shuffle(nodes)
    # Node k shares value "k" with node k + 1: one chain through all sixty nodes.
    links = [(k, str(k)) for k in range(1, 61)] + [(k + 1, str(k)) for k in range(1, 60)]
    assert set(run(spark, nodes, links).values()) == {1}


def test_many_rounds_fit_the_driver(spark):
    # One chain in random order takes many rounds, and size estimates that multiply from round to round end the job.
    nodes = list(range(3000))
    random.Random(1).shuffle(nodes)
    links = [(n, str(k + side)) for k, n in enumerate(nodes) for side in (0, 1)]
    assert set(run(spark, nodes, links).values()) == {0}


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1, 30), st.sampled_from("abcdefghij")), max_size=40), st.sets(st.integers(1, 30), min_size=1))
def test_random_graphs_match_union_find(spark, links, extra):
    nodes = sorted(extra | {n for n, _ in links})
    links = sorted(set(links))
    assert run(spark, nodes, links) == union_find(nodes, links)
