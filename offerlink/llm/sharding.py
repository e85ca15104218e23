"""Pack indivisible groups of documents into shards using best-fit decreasing bin packing.

Groups of equal size are interchangeable, so packing only needs a histogram of group sizes. Spark
computes the histogram, the driver finds the best-fit shard for each size in descending order using
a balanced tree, and Spark joins the resulting placements back to the groups.
"""

import heapq
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    length,
    lit,
    md5,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from offerlink.llm.frames import store
from offerlink.operators.hot_keys import look_up
from offerlink.operators.ordering import with_row_number

# Group sizes are rounded up to this many significant bits. This is exact below 64 KiB, wastes at
# most 0.003% above that, and leaves fewer than a million distinct sizes for groups of up to 16 TiB.
_SIZE_BITS = 16


class Placement(NamedTuple):
    """Assignment to `shard` of the groups of one size with indices in `[first, stop)`."""

    size: int
    first: int
    stop: int
    shard: int


def text_size() -> Column:
    """Return the UTF-8 byte length of `text` (0 if null), plus one byte for a separator."""
    return zeroifnull(octet_length("text")).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    capacity: int | None = None,
    shards: int | None = None,
    group: Column | None = None,
    size: Column | None = None,
    keep: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns, `size`, and a zero-based `shard` and `slot` for each input row.

    Pass either `capacity`, to fill as few shards of that size as best-fit decreasing allows, or a
    number of `shards` to balance the load across (see `pack_evenly`). Rows with the same `group`,
    which defaults to the text, go to the same shard. A group that exceeds the capacity gets its own
    shard, and some shards may be empty if there are very few groups.

    `size` defaults to `text_size()`; sizes that are null or below 1 count as 1. Null is a valid
    group key. Slots are contiguous and ordered by `doc_id`, nulls first, and duplicate rows each
    get a slot. The three output columns replace `keep` columns of the same name. Empty input
    returns no rows.

    The `keep` columns are materialised several times. `shard_documents` retains texts more cheaply.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards"
        )
    rows = docs.select(
        struct(*keep).alias("kept"),
        "doc_id",
        xxhash64("text" if group is None else group).alias("group"),
        greatest(text_size() if size is None else size.cast("long"), lit(1)).alias(
            "row_size"
        ),
    )
    rows = store(rows, "sized")
    groups = rows.groupBy("group").agg(_round_up_size(F.sum("row_size")).alias("size"))
    groups = store(groups, "groups")
    histogram = groups.groupBy("size").count().toArrow()
    size_counts = dict(
        zip(histogram["size"].to_pylist(), histogram["count"].to_pylist(), strict=True)
    )
    placements = (
        pack_best_fit(size_counts, capacity)
        if capacity
        else pack_evenly(size_counts, shards)
    )

    assigned = store(
        look_up(rows, _apply_placements(groups, placements), ["group"]), "placed"
    )
    with_slots = with_row_number(assigned, ["shard"], ["doc_id", "group"], "slot")
    return _flatten_kept_columns(with_slots.withColumnRenamed("row_size", "size"))


def shard_documents(docs: DataFrame, **options: int | Column) -> DataFrame:
    """Run `assign_shards` and retain all input columns, shuffling them only once."""
    row = struct("*")
    digest = md5(to_json(row)).alias("digest")
    assignments = assign_shards(docs, keep=[digest], **options)
    distinct_rows = docs.select(row.alias("kept"), digest).dropDuplicates(["digest"])
    return _flatten_kept_columns(assignments.join(distinct_rows, "digest"))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard and sorted by slot. Large shards span multiple tasks."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def pack_best_fit(
    size_counts: dict[int, int], capacity: int, max_shards: int | None = None
) -> list[Placement]:
    """Pack groups by best-fit decreasing, given the number of groups of each size.

    The best-fit shard for a group remains the best fit for groups of that size while they fit, so
    they are placed in one batch. Groups that fit in none of `max_shards` shards are left unassigned.
    """
    placements, tree, num_shards = [], None, 0
    for size in sorted(size_counts, reverse=True):
        num_placed = 0
        while num_placed < size_counts[size]:
            best_fit, tree = _pop_ceiling(tree, (size, 0))
            if best_fit is None:
                if num_shards == max_shards:
                    break
                best_fit = (max(capacity, size), num_shards)
                num_shards = num_shards + 1
            free_space, shard = best_fit
            batch_size = min(size_counts[size] - num_placed, free_space // size)
            placements.append(
                Placement(size, num_placed, num_placed + batch_size, shard)
            )
            num_placed += batch_size
            if free_space > batch_size * size:
                tree = _insert(tree, (free_space - batch_size * size, shard))
    return placements


def pack_evenly(size_counts: dict[int, int], shards: int) -> list[Placement]:
    """Pack `shards` shards of equal capacity, then add leftover groups to the least loaded ones.

    A leftover group exceeds every shard's free space, so there are fewer leftovers than shards.
    """
    placements = pack_best_fit(
        size_counts, _target_shard_size(size_counts, shards), shards
    )
    loads, placed_counts = [0] * shards, Counter()
    for size, first, stop, shard in placements:
        loads[shard] += size * (stop - first)
        placed_counts[size] = stop
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for size in sorted(size_counts, reverse=True):
        for index in range(placed_counts[size], size_counts[size]):
            load, shard = load_heap[0]
            heapq.heapreplace(load_heap, (load + size, shard))
            placements.append(Placement(size, index, index + 1, shard))
    return placements


def _flatten_kept_columns(df: DataFrame) -> DataFrame:
    added_cols = ["size", "shard", "slot"]
    kept_cols = [
        name
        for name in df.schema["kept"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *[col("kept")[name].alias(name) for name in kept_cols], *added_cols
    )


def _target_shard_size(size_counts: dict[int, int], shards: int) -> int:
    """Return the mean shard load, excluding oversized groups and their dedicated shards."""
    total = sum(size * count for size, count in size_counts.items())
    for size in sorted(size_counts, reverse=True):
        if size * shards <= total:
            break
        total = total - size * size_counts[size]
        shards = shards - size_counts[size]
    return max(1, -(-total // shards))


def _round_up_size(size: Column) -> Column:
    excess_bits = greatest(length(F.bin(size)) - _SIZE_BITS, lit(0))
    return size + pmod(-size, F.pow(2, excess_bits).cast("long"))


def _apply_placements(groups: DataFrame, placements: list[Placement]) -> DataFrame:
    """Map each `group` to its `shard`.

    The range join is bucketed by `page` because groups of one size may span many shards.
    """
    schema = pa.schema([(name, pa.int64()) for name in Placement._fields])
    ranges = pa.Table.from_pylist(
        [placement._asdict() for placement in placements], schema
    )
    ranges = store(groups.sparkSession.createDataFrame(ranges), "placements")
    buckets = sequence(shiftright("first", 8), shiftright(col("stop") - 1, 8))
    numbered = with_row_number(
        groups.toDF("group", "load"), ["load"], ["group"], "number"
    )
    return (
        numbered.withColumns({"size": col("load"), "page": shiftright("number", 8)})
        .join(ranges.withColumn("page", explode(buckets)), ["size", "page"])
        .filter((col("first") <= col("number")) & (col("number") < col("stop")))
        .select("group", col("shard").cast("int"))
    )


class _Node(NamedTuple):
    """An AVL tree of open shards, keyed by (remaining capacity, shard). The empty tree is None."""

    left: "_Node | None"
    key: tuple[int, int]
    right: "_Node | None"
    height: int


def _height(tree: _Node | None) -> int:
    return tree.height if tree else 0


def _make_node(left: _Node | None, key: tuple[int, int], right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _rebalance(left: _Node | None, key: tuple[int, int], right: _Node | None) -> _Node:
    if _height(left) > _height(right) + 1:
        if _height(left.left) >= _height(inner := left.right):
            return _make_node(left.left, left.key, _make_node(inner, key, right))
        new_left = _make_node(left.left, left.key, inner.left)
        return _make_node(new_left, inner.key, _make_node(inner.right, key, right))
    if _height(right) > _height(left) + 1:
        if _height(right.right) >= _height(inner := right.left):
            return _make_node(_make_node(left, key, inner), right.key, right.right)
        new_right = _make_node(inner.right, right.key, right.right)
        return _make_node(_make_node(left, key, inner.left), inner.key, new_right)
    return _make_node(left, key, right)


def _insert(tree: _Node | None, key: tuple[int, int]) -> _Node:
    if tree is None:
        return _make_node(None, key, None)
    if key < tree.key:
        return _rebalance(_insert(tree.left, key), tree.key, tree.right)
    return _rebalance(tree.left, tree.key, _insert(tree.right, key))


def _pop_ceiling(
    tree: _Node | None, bound: tuple[int, int]
) -> tuple[tuple[int, int] | None, _Node | None]:
    """Return the smallest key >= `bound` (or None) and the tree with that key removed."""
    if tree is None:
        return None, None
    if tree.key < bound:
        found, right = _pop_ceiling(tree.right, bound)
        return found, _rebalance(tree.left, tree.key, right)
    found, left = _pop_ceiling(tree.left, bound)
    if found is not None:
        return found, _rebalance(left, tree.key, tree.right)
    successor, right = _pop_ceiling(tree.right, bound)
    return tree.key, left if successor is None else _rebalance(left, successor, right)
