"""Trace graph nodes to their roots, supporting chains of any length, branches and cycles."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_sum,
    when,
)

from offerlink.operators.hot_keys import look_up
from offerlink.sources.folders import materialize


def trace_to_roots(edges: DataFrame) -> DataFrame:
    """Return the nearest `root` of every `node` that has one, and its distance in `hops`.

    `edges` has the columns `node`, `parent`, `hops` and `root`. `hops` is the distance from the
    node to `parent`, or to `root` if `parent` is null.

    Uses pointer jumping: each iteration propagates known distances along one edge and shortcuts
    parents with a single incoming edge. Edges thus double in length, and a chain of n nodes takes
    about log2(n) iterations. The edge count never grows, no chain is collected into a single task,
    and each iteration is materialized before the next.
    """
    paths = _keep_shortest_paths(edges.withColumn("is_new", lit(True)))
    progress = _measure_progress(paths)
    # No shortest path exceeds the sum of all edge lengths. This bound stops cycles doubling forever.
    max_hops = progress.total_hops
    while progress.open_links and progress.improved:
        paths = _keep_shortest_paths(
            _extend_paths(paths).filter(col("hops") <= max_hops)
        )
        progress = _measure_progress(paths)
    return paths.filter(col("parent").isNull()).select("node", "root", "hops")


def _keep_shortest_paths(candidates: DataFrame) -> DataFrame:
    """Keep the shortest path per (node, parent), preferring the existing path on ties."""
    paths = (
        candidates.filter(~col("parent").eqNullSafe(col("node")))
        .groupBy("node", "parent")
        .agg(F.min(struct("hops", "is_new", "root")).alias("best"))
        .select("node", "parent", "best.*")
    )
    return materialize(paths, "paths")


def _measure_progress(paths: DataFrame) -> Row:
    """Compute convergence metrics. Once no distance improves, unresolved nodes are unreachable."""
    return paths.agg(
        count("parent").alias("open_links"),
        count_if(col("parent").isNull() & col("is_new")).alias("improved"),
        try_sum("hops").alias("total_hops"),
    ).first()


def _extend_paths(paths: DataFrame) -> DataFrame:
    """Extend each unresolved edge using its parent's root distance and incoming edges."""
    is_resolved = col("parent").isNull()
    parents = paths.groupBy(col("node").alias("parent")).agg(
        F.min(when(is_resolved, struct("hops", "root"))).alias("rooted"),
        F.min(when(~is_resolved, struct("hops", "parent"))).alias("way_in"),
        count("parent").alias("ways_in"),
    )
    hops = col("hops")
    in_degree = col("ways_in")
    null_col = lit(None)
    unchanged = _path(col("parent"), hops, col("root"), is_new=False)
    inherited = _path(
        null_col, hops + col("rooted.hops"), col("rooted.root"), is_new=True
    )
    shortcut = _path(
        col("way_in.parent"), hops + col("way_in.hops"), null_col, is_new=True
    )
    next_paths = array(
        when(col("rooted").isNotNull(), inherited),
        when(in_degree == 1, shortcut).when(in_degree > 1, unchanged),
    )
    extended = look_up(paths.filter(~is_resolved), parents, ["parent"]).select(
        "node", inline(array_compact(next_paths))
    )
    return extended.unionByName(
        paths.filter(is_resolved).withColumn("is_new", lit(False))
    )


def _path(parent: Column, hops: Column, root: Column, is_new: bool) -> Column:
    return struct(
        parent.alias("parent"),
        hops.alias("hops"),
        root.alias("root"),
        lit(is_new).alias("is_new"),
    )
