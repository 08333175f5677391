"""Tests for hierarchy and grouping operators against pure-Python graph traversals."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starwright.operators.grouping import group_linked_records
from starwright.operators.hierarchy import (
    build_closure_table,
    find_roots,
    compute_subtree_totals,
)
from tests.support import assert_rows, frame


def tangle():
    """Return a parent map with a long chain, a long cycle with a long tail, short cycles and random edges."""
    rng = random.Random(8)
    parents = {0: None} | {node: node - 1 for node in range(1, 34)}
    parents |= {100 + i: 100 + (i + 5) % 37 for i in range(37)}
    parents |= {200: 117} | {node: node - 1 for node in range(201, 220)}
    parents |= {300: 301, 301: 300, 302: 302, 303: 302, 304: 999, 305: 304}
    return parents | {
        node: rng.choice([*parents, *range(400, 460)]) for node in range(400, 460)
    }


GRAPH_CASES = {
    "tangle": tangle(),
    "ring": {node: (node + 3) % 20 for node in range(20)},
    "flat": {1: None, 2: 2},
    "empty": {},
}


def get_ancestor_chain(node, parents):
    chain = []
    while node in parents and node not in chain:
        chain.append(node)
        node = parents[node]
    return chain


@pytest.fixture(params=GRAPH_CASES)
def parents(request):
    return GRAPH_CASES[request.param]


@pytest.fixture
def members(spark, parents):
    return frame(spark, "node bigint, parent bigint", parents.items())


def test_finds_roots_depths_and_cycles(members, parents, scratch):
    def build_expected_row(node):
        chain = get_ancestor_chain(node, parents)
        next_parent = parents[chain[-1]]
        if next_parent in chain[:-1]:
            return (
                node,
                None,
                None,
                "in_cycle" if next_parent == node else "under_cycle",
            )
        status = "rooted" if next_parent in (None, chain[-1]) else "broken"
        return node, chain[-1], len(chain) - 1, status

    assert_rows(find_roots(members, scratch), map(build_expected_row, parents))


def test_closure_table_lists_each_ancestor_once(members, parents, scratch):
    expected = [
        (node, ancestor, distance)
        for node in parents
        for distance, ancestor in enumerate(get_ancestor_chain(node, parents))
    ]
    assert_rows(build_closure_table(members, scratch), expected)


def test_subtree_totals_count_each_node_once_per_ancestor(members, parents, scratch):
    totals = Counter()
    for node in parents:
        totals.update(dict.fromkeys(get_ancestor_chain(node, parents), node + 1))
    weighted_df = members.selectExpr("*", "node + 1 AS weight")
    assert_rows(
        compute_subtree_totals(weighted_df, ["weight"], scratch), totals.items()
    )


def test_groups_transitively_linked_records(spark, scratch):
    rng = random.Random(9)
    keys = rng.sample(range(1000), 260)
    rows = [(key, i // 2, (i + 1) // 2) for i, key in enumerate(keys[:60])]
    rows += [(key, 500, None) for key in keys[60:160]]
    sparse_values = [None] * 60 + list(range(600, 680))
    rows += [
        (key, rng.choice(sparse_values), rng.choice(sparse_values))
        for key in keys[160:]
    ]

    groups = {key: {key} for key in keys}
    for key, *values in rows:
        for other_key, *other_values in rows:
            if any(a == b and a is not None for a, b in zip(values, other_values)):
                merged = groups[key] | groups[other_key]
                groups.update(dict.fromkeys(merged, merged))

    records_df = frame(spark, "key bigint, a int, b int", rows)
    result_df = group_linked_records(
        records_df, "key", [F.col("a"), F.col("b")], scratch
    )
    assert_rows(
        result_df, [(key, min(group), len(group)) for key, group in groups.items()]
    )
