"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    max_by,
    posexplode,
    struct,
    when,
)

from offerlink.llm.frames import look_up_id, store

# Iterations never add edges, so the initial edge count bounds the number of files needed later.
_EDGES_PER_FILE = 100_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` to its `component`, the smallest reachable node. Root nodes are omitted.

    `input_edges` has two node columns. Every step is a distributed aggregation or join, so no task
    holds a node's full adjacency list, and long paths converge in logarithmically many iterations.
    """
    edges = store(_orient_edges(input_edges), "edges")
    num_files = edges.count() // _EDGES_PER_FILE + 1
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)).coalesce(num_files), "edges")
    return edges.toDF("node", "component")


def merge_components(components: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Incrementally merge the components connected by `new_edges`, iterating only on those edges."""
    merged = connected_components(new_edges)
    relabelled = with_component(components.toDF("member", "node"), merged)
    return merged.union(relabelled.select("member", "component"))


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `component` of each row's `node`, defaulting to the node itself if unmatched."""
    joined = look_up_id(df, components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def unsettled(members: DataFrame) -> DataFrame:
    """Return the members of each `bucket` that spans multiple components, with a sort key.

    The key is `standing`. Comparing each member to those with a lower key covers all
    cross-component pairs. The bucket's `largest` component sorts first, so its members initiate no
    comparisons, regardless of its size.
    """
    largest_components = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("component", "count").alias("largest"),
            count("*").alias("components"),
        )
        .filter(col("components") > 1)
        .drop("components")
    )
    sort_key = struct(
        (col("component") != col("largest")).alias("outsider"), "component"
    )
    return look_up_id(members, largest_components, "bucket").withColumn(
        "standing", sort_key
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.toDF("one", "other").filter(col("one") != col("other"))
    high = greatest("one", "other")
    low = least("one", "other")
    return non_loop_edges.select(high.alias("high"), low.alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        posexplode(array("low", "high")).alias("points_down", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points_down").alias("down"), count("*").alias("all")
    )
    return degrees.filter((col("down") == 1) & (col("all") > 1)).count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    joined = look_up_id(edges, min_neighbours, "low", "left")
    return joined.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    joined = look_up_id(edges, min_neighbours, "high")
    node = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return _orient_edges(joined.select(node, "smallest"))
