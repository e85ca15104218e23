"""Tests for operators that avoid single-task windows and loops, against brute-force results."""

from collections import Counter, deque
from itertools import accumulate as running
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from offerlink.operators import chains, ledger, ordering
from tests.support import to_multiset, create_df, values

LINKS_SCHEMA = "node long, parent long, hops long, root long"


def test_batches_preserve_sort_order_with_skewed_duplicate_rows(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = Random(3)
    rows = [(7, "5")] * 900 + [(rng.choice([7, 7, 8]), str(n)) for n in range(600)]
    rng.shuffle(rows)
    df = create_df(spark, "campaign_id long, account_id string", rows).repartition(8)

    expected = Counter(
        (*row, position // 50)
        for campaign in (7, 8)
        for position, row in enumerate(
            sorted(row for row in rows if row[0] == campaign)
        )
    )
    assert to_multiset(ledger.assign_batches(df, batch_rows=50)) == expected
    slice_sizes = to_multiset(
        ordering.partition_into_sorted_slices(df, ["campaign_id"], ["account_id"]),
        "_slice",
    )
    assert max(slice_sizes.values()) < len(rows) / 4


@pytest.mark.parametrize(("aggregate", "combine"), [(F.sum, int.__add__), (F.min, min)])
def test_running_aggregates_accumulate_across_slices(
    spark, configure, aggregate, combine
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = Random(5)
    group_sizes = {"hot": 700, "a": 1, "z": 40}
    amounts = {
        name: [rng.randrange(-999, 999) for _ in range(n)]
        for name, n in group_sizes.items()
    }
    rows = [
        (name, -i, amount)
        for name in group_sizes
        for i, amount in enumerate(amounts[name])
    ]
    df = create_df(
        spark, "name string, at long, amount long", rng.sample(rows, len(rows))
    )

    result = ordering.with_running_aggregate(
        df, ["name"], [desc("at")], "amount", aggregate
    )

    assert to_multiset(result) == Counter(
        (name, -i, cumulative)
        for name in group_sizes
        for i, cumulative in enumerate(running(amounts[name], combine))
    )


@pytest.mark.parametrize("links_per_node", [1.0, 1.4, 3.0])
def test_hop_counts_match_bfs_on_graphs_with_branches_and_cycles(spark, links_per_node):
    rng = Random(11)
    nodes = range(600)
    roots = range(8)
    edges = [
        (rng.choice(nodes), rng.choice(nodes)) for _ in range(int(600 * links_per_node))
    ]
    expected = dict.fromkeys(roots, 0)
    queue = deque(roots)
    while queue:
        current = queue.popleft()
        for node, parent in edges:
            if parent == current and node not in expected:
                expected[node] = expected[current] + 1
                queue.append(node)
    rows = [(node, parent, 1) for node, parent in edges] + [
        (n, None, 0, n) for n in roots
    ]

    result = chains.trace_to_roots(create_df(spark, LINKS_SCHEMA, rows))

    assert sorted(values(result, "node", "hops")) == sorted(expected.items())


def test_long_chain_converges_in_logarithmic_iterations(spark, monkeypatch):
    writes = []
    original_materialize = chains.materialize

    def materialize_spy(df, label):
        writes.append(label)
        return original_materialize(df, label)

    monkeypatch.setattr(chains, "materialize", materialize_spy)
    chain = [(0, None, 0, 0)] + [(n, n - 1, 1) for n in range(1, 3000)]
    cycle = [(-1, -2, 1), (-2, -3, 1), (-3, -1, 1), (-4, -1, 1)]

    result = chains.trace_to_roots(create_df(spark, LINKS_SCHEMA, chain + cycle))

    assert sorted(values(result)) == [(n, 0, n) for n in range(3000)]
    assert len(writes) <= 14
