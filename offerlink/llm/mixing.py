"""Mix sources to target weights when a document may belong to several sources.

Spark sums document sizes per membership pattern (a distinct set of sources). A min-cost flow then
allocates each pattern's words to the source quotas. Each additional pass over a pattern costs more
than the last, which limits repetition. Each pattern's documents are assigned in one seeded order.
"""

import math
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    greatest,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from offerlink.llm.frames import map_texts, store
from offerlink.operators.ordering import with_running_aggregate

Source = str | None
SourceCombination = tuple[Source, ...]

# Number of cost increments per pass. Raising the cost in steps spreads repeats across patterns.
_STEPS_PER_PASS = 4


class CorpusMixer:
    """Computes corpus sizes once and reuses them to sample mixes.

    `sources` is an array column of the sources a document belongs to, and defaults to just
    `source`. `size` defaults to the word count, splitting on ASCII whitespace. More than
    `max_patterns` distinct sets of sources raises a ValueError; this limit bounds the flow problem
    and the data broadcast to the executors.

    Null is a valid source. A document with a null or empty array is never sampled, and a null or
    negative size is treated as 0. Rows with the same `doc_id` and `text` are all counted and are
    sampled together. The mix is deterministic for a given seed, regardless of partitioning.
    """

    def __init__(
        self,
        docs: DataFrame,
        sources: Column | None = None,
        size: Column | None = None,
        seed: int = 0,
        max_patterns: int = 100_000,
    ):
        sources = (array("source") if sources is None else sources).cast(
            "array<string>"
        )
        if size is None:
            size = map_texts(lambda texts: [texts.words().counts], "words long")[
                "words"
            ]
        self._docs = docs
        self._place = [
            array_sort(array_distinct(coalesce(sources, array()))).alias("pattern"),
            xxhash64(lit(seed), "doc_id", "text").alias("draw"),
        ]
        size = greatest(size.cast("long"), lit(0)).alias("size")
        self._sized = store(docs.select("doc_id", size, *self._place), "sized")
        totals = (
            self._sized.groupBy("pattern").sum("size").limit(max_patterns + 1).collect()
        )
        if len(totals) > max_patterns:
            raise ValueError(
                f"The documents have more than {max_patterns} sets of sources"
            )
        self.pattern_sizes: dict[SourceCombination, int] = {
            tuple(key): num_words for key, num_words in totals
        }

    def source_sizes(self) -> dict[Source, int]:
        """Return the word count per source, sorted by source in code point order with null last.

        A document in several sources counts toward each of them.
        """
        sizes: Counter[Source] = Counter()
        for pattern, num_words in self.pattern_sizes.items():
            sizes.update(dict.fromkeys(pattern, num_words))
        return {source: sizes[source] for source in sorted(sizes, key=_source_sort_key)}

    def plan(self, targets: Mapping[Source, float], max_passes: int = 2) -> DataFrame:
        """Return `doc_id`, `size`, `pattern` and `taken_for` for each input row.

        `taken_for` lists one source per copy of the whole document in the mix, up to `max_passes`
        copies. Each source meets its target to within one document per pattern, unless it runs out
        of documents. Sources without a target are not sampled. Empty input returns no rows.
        """
        assigned = self._deal(self._sized, targets, max_passes)
        return assigned.select("doc_id", "size", "pattern", "taken_for")

    def mix(self, targets: Mapping[Source, float], max_passes: int = 2) -> DataFrame:
        """Return the full input rows, each repeated as `plan` specifies, without shuffling them."""
        rows = self._docs.select(struct("*").alias("row"), *self._place)
        assigned = self._deal(rows, targets, max_passes)
        return assigned.select("row", explode("taken_for")).select("row.*")

    def _deal(
        self, df: DataFrame, targets: Mapping[Source, float], max_passes: int
    ) -> DataFrame:
        """Assign each source a contiguous range of a pattern's documents, cycled by `draw`."""

        def count_copies_before(boundary: Column) -> Column:
            in_partial_pass = coalesce(col("draw") <= boundary.last_draw, lit(False))
            return (zeroifnull(boundary.passes) + in_partial_pass.cast("int")).cast(
                "int"
            )

        def repeat_source(end: Column, index: Column) -> Column:
            start = get("ends", index - 1)
            return array_repeat(
                end.source, count_copies_before(end) - count_copies_before(start)
            )

        range_ends = self._stretch_ends(route(self.pattern_sizes, targets, max_passes))
        assigned_sources = flatten(transform("ends", repeat_source))
        joined = df.join(broadcast(range_ends), "pattern", "left")
        return joined.withColumn("taken_for", coalesce(assigned_sources, array()))

    def _stretch_ends(
        self, flows: Mapping[SourceCombination, Mapping[Source, int]]
    ) -> DataFrame:
        """Compute each pattern's range ends as a count of full `passes` and a `last_draw` cutoff."""
        range_ends = []
        for pattern, allocations in flows.items():
            cumulative_words = 0
            for index, (source, num_words) in enumerate(allocations.items()):
                cumulative_words += num_words
                passes, remainder = divmod(
                    cumulative_words, self.pattern_sizes[pattern]
                )
                range_ends.append((pattern, index, source, passes, remainder))
        fields = {
            "pattern": pa.list_(pa.string()),
            "number": pa.int32(),
            "source": pa.string(),
        }
        fields |= {"passes": pa.int64(), "rest": pa.int64()}
        table = pa.Table.from_struct_array(pa.array(range_ends, pa.struct(fields)))
        target_ends = self._docs.sparkSession.createDataFrame(table)

        draws = self._sized.groupBy("pattern", "draw").agg(F.sum("size").alias("size"))
        draws = with_running_aggregate(
            draws.withColumn("end", col("size")), ["pattern"], ["draw"], "end", F.sum
        )
        midpoint_in_range = 2 * col("end") - col("size") < 2 * col("rest")
        end_struct = struct("number", "source", "passes", "last_draw")
        return store(
            draws.join(broadcast(target_ends), "pattern")
            .groupBy("pattern", "number", "source", "passes")
            .agg(F.max(when(midpoint_in_range, col("draw"))).alias("last_draw"))
            .groupBy("pattern")
            .agg(sort_array(collect_list(end_struct)).alias("ends")),
            "stretches",
        )


def allocate_budget(
    budget: float, weights: Mapping[Source, float], limits: Mapping[Source, float]
) -> dict[Source, float]:
    """Split the budget by weight, redistributing any excess over a source's limit to the others."""
    targets = dict.fromkeys(weights, 0.0)
    active_sources = [source for source in weights if weights[source] > 0]
    total_weight = sum(weights[source] for source in active_sources)
    for source in sorted(
        active_sources, key=lambda source: limits.get(source, 0) / weights[source]
    ):
        targets[source] = float(
            min(limits.get(source, 0), budget * weights[source] / total_weight)
        )
        budget = budget - targets[source]
        total_weight = total_weight - weights[source]
    return targets


def route(
    sizes: Mapping[SourceCombination, int],
    targets: Mapping[Source, float],
    max_passes: int,
) -> dict[SourceCombination, dict[Source, int]]:
    """Allocate each pattern's words to its sources by solving a min-cost max-flow problem.

    Only a pattern's supply has a cost, so the cheapest augmenting path starts at the cheapest
    supply that can still reach an unfilled quota. Supply is therefore added in steps, and a path
    may reassign previously allocated words to another of their sources to free up quota.
    """
    remaining_quota = Counter(
        {source: max(0, round(target)) for source, target in targets.items()}
    )
    patterns = sorted(
        sizes, key=lambda pattern: [_source_sort_key(source) for source in pattern]
    )
    flows: dict[Source, Counter[SourceCombination]] = defaultdict(Counter)
    allocated: Counter[SourceCombination] = Counter()
    saturated: set[Source] = set()
    for step in range(1, max_passes * _STEPS_PER_PASS + 1):
        for pattern in patterns:
            supply = math.ceil(sizes[pattern] * step / _STEPS_PER_PASS)
            while allocated[pattern] < supply and (
                path := _path(pattern, flows, remaining_quota, saturated)
            ):
                reverse_edges = [
                    (source, rerouted) for (_, source), (rerouted, _) in pairwise(path)
                ]
                residuals = [
                    flows[source][rerouted] for source, rerouted in reverse_edges
                ]
                num_words = min(
                    supply - allocated[pattern],
                    remaining_quota[path[-1][1]],
                    *residuals,
                )
                for supplier, source in path:
                    flows[source][supplier] += num_words
                for source, rerouted in reverse_edges:
                    flows[source][rerouted] -= num_words
                allocated[pattern] += num_words
                remaining_quota[path[-1][1]] -= num_words
    return {
        pattern: {
            source: num_words
            for source in pattern
            if (num_words := flows[source][pattern])
        }
        for pattern in patterns
        if allocated[pattern]
    }


def _path(
    start: SourceCombination,
    flows: Mapping[Source, Counter[SourceCombination]],
    remaining_quota: Counter[Source],
    saturated: set[Source],
) -> list[tuple[SourceCombination, Source]]:
    """Find the shortest augmenting path of (pattern, source) edges to an unfilled quota by BFS.

    If there is none, add all visited sources to `saturated` and return an empty list.
    """
    visited: set[Source] = set()

    def extend_path(path: list, pattern: SourceCombination) -> Iterator[list]:
        for source in pattern:
            if source not in visited and source not in saturated:
                visited.add(source)
                yield [*path, (pattern, source)]

    queue = deque(extend_path([], start))
    while queue:
        path = queue.popleft()
        source = path[-1][1]
        if remaining_quota[source]:
            return path
        for pattern in +flows[source]:
            queue.extend(extend_path(path, pattern))
    saturated |= visited
    return []


def _source_sort_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""
