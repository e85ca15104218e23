"""Tests for sharding with best-fit-decreasing bin packing."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from offerlink.llm import queries, sharding
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    prose,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import to_multiset, values


def reference_shard_loads(sizes: list[int], capacity: int) -> list[int]:
    loads: list[int] = []
    for size in sorted(sizes, reverse=True):
        candidates = [
            shard for shard, load in enumerate(loads) if load + size <= capacity
        ]
        if candidates:
            loads[max(candidates, key=loads.__getitem__)] += size
        else:
            loads.append(size)
    return loads


def get_shard_loads(placements: list[sharding.Placement]) -> list[int]:
    loads = Counter()
    for size, start, stop, shard in placements:
        loads[shard] += size * (stop - start)
    return [loads[shard] for shard in range(len(loads))]


@given(st.lists(st.integers(1, 60), max_size=200), st.integers(1, 100))
def test_batched_packing_matches_sequential_best_fit(sizes, capacity):
    assert get_shard_loads(
        sharding.pack_best_fit(Counter(sizes), capacity)
    ) == reference_shard_loads(sizes, capacity)


@given(st.lists(st.integers(1, 30) | st.just(5_000), max_size=200), st.integers(1, 9))
def test_pack_evenly_balances_all_groups_within_shard_count(sizes, num_shards):
    loads = get_shard_loads(sharding.pack_evenly(Counter(sizes), num_shards))

    assert len(loads) <= num_shards and sum(loads) == sum(sizes)
    loads += [0] * (num_shards - len(loads))
    assert max(loads) <= sum(sizes) / num_shards + max(sizes, default=0)
    assert max(loads) - min(loads) <= max([*sizes, num_shards])


def test_search_tree_stays_balanced_on_sorted_inserts():
    sizes = dict.fromkeys([*range(1, 5_001), *range(15_000, 20_000)], 1)

    assert get_shard_loads(sharding.pack_best_fit(sizes, 20_000)) == [20_000] * 5_000


def test_large_duplicate_group_does_not_skew_other_shards(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(prose(n, 1 + n % 90) for n in range(600)),
        *[prose(-1, 70)] * 300,
    ]
    rows = [*enumerate(texts), (None, "no id"), (20, texts[20])]

    report = queries.balanced_shards(spark, write_corpus(tmp_path, documents=rows))

    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = Counter(
        (n, len(text) + 1, zlib.crc32(text), "bytes", None) for n, text in encoded
    )
    assert to_multiset(report.drop("shard", "slot")) == expected
    slots = defaultdict(list)
    loads = Counter()
    shards_by_checksum = defaultdict(set)
    for size, checksum, shard, slot in values(
        report, "size", "text_crc32", "shard", "slot"
    ):
        slots[shard].append(slot)
        loads[shard] += size
        shards_by_checksum[checksum].add(shard)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    assert all(
        len(shards) == 1 for checksum, shards in shards_by_checksum.items() if checksum
    )
    other_loads = [loads[shard] for shard in range(1, 8)]
    assert (
        len(loads) == 8
        and len(slots[0]) >= 300
        and max(other_loads) < 1.01 * min(other_loads)
    )


def test_fixed_capacity_with_custom_group_key_preserves_columns(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (n, "x" * rng.randrange(40), rng.choice([None, *"abcdefghij"]))
        for n in range(40)
    ]
    rows += [(99, "y" * 3_000_000, "long"), rows[0], (*rows[0][:2], "other")]
    docs = with_conflicting_columns(table(spark, "documents", rows))

    sharded_df = sharding.shard_documents(docs, capacity=150, group=col("source"))
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))

    written_df = spark.read.parquet(str(tmp_path / "shards"))
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text) + 1
    loads = [
        load for _, load in sorted(values(written_df.groupBy("shard").sum("size")))
    ]
    assert loads == reference_shard_loads(list(sizes.values()), 150)
    assert sorted(written_df.columns) == sorted(docs.columns)
    assert to_multiset(written_df, "doc_id", "text", "source") == Counter(rows)
    with pytest.raises(ValueError):
        sharding.assign_shards(docs, capacity=150, shards=2)
