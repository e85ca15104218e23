"""Near-duplicate detection using MinHash LSH with tensored banding.

Each document gets several half-keys, each built from a few minhashes, and every pair of half-keys
forms the key of one hash table. By default, 96 minhashes fill 276 tables that would otherwise need
2,208. Documents that collide in a table are candidates and are verified on their full shingle sets.

Candidate pairs are never materialized. Documents with identical sets collapse into one node,
candidates are verified in blocks of bounded size, and a node probes another block only if an edge
might still be missing.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from hashlib import blake2b
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from offerlink.llm.components import (
    connected_components,
    merge_components,
    unsettled,
    with_component,
)
from offerlink.llm.frames import document_key, look_up_id, map_texts, store
from offerlink.llm.texts import (
    Texts,
    iter_text_chunks,
    combine,
    build_list_array,
    is_run_start,
    hash_ngrams,
)
from offerlink.operators.hot_keys import look_up

_BLOCK_NODES = 256
_BLOCK_SHINGLES = 1 << 20


@dataclass(frozen=True)
class MinHash:
    """Similarity and LSH parameters for near-duplicate detection.

    Texts are compared as sets of shingles of `shingle_words` consecutive words. Words are split on
    ASCII whitespace, and ASCII letters are lowercased. A shorter text forms a single shingle. Two
    texts match if the Jaccard similarity of their sets is at least `threshold`.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    half_keys: int = 24
    hashes_per_half: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.hashes_per_half, self.half_keys - 1) < 1:
            raise ValueError(
                "MinHash needs a word per shingle and two half-keys of a hash each"
            )
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with the given similarity becomes a candidate.

        With the default parameters, this is 0.99994 at a similarity of 0.8.
        """
        p_match = similarity**self.hashes_per_half
        num_keys = self.half_keys
        return (
            1
            - (1 - p_match) ** num_keys
            - num_keys * p_match * (1 - p_match) ** (num_keys - 1)
        )


def find_near_duplicates(
    docs: DataFrame, config: MinHash = MinHash(), bounded: bool = False
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest id in the document's connected component, and `kept` is true if
    that is the document's own id. Full texts are compared. Text that is null or has no words has no
    shingles and matches nothing. Duplicate rows get the same result. A null id is matched like any
    other, but becomes the component id only if there is no other id. Empty input returns no rows.

    Set `bounded` only if the input is small enough to broadcast one hash per row. Only the texts of
    candidates are then shuffled.
    """
    doc_id = col("document.doc_id")
    component_id = col("first.doc_id")
    return _assign_duplicate_groups(docs, config, bounded).select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, config: MinHash = MinHash()) -> DataFrame:
    """Keep exactly one row per duplicate group, with all its columns, choosing the smallest id.

    Ties between rows with the same `doc_id` and `text` are broken by their other columns.
    """
    canonical_keys = _assign_duplicate_groups(docs, config).filter(
        col("document") == col("first")
    )
    canonical_keys = store(canonical_keys.groupBy("document").count(), "winners")
    rows = docs.select(struct("*").alias("row"), document_key())
    deduplicated = rows.join(
        canonical_keys.filter(col("count") == 1), "document", "left_semi"
    )
    duplicate_keys = canonical_keys.filter(col("count") > 1)
    if not duplicate_keys.isEmpty():
        duplicates = rows.join(duplicate_keys, "document", "left_semi").groupBy(
            "document"
        )
        deduplicated = deduplicated.unionByName(
            duplicates.agg(min_by("row", to_json("row")).alias("row"))
        )
    return deduplicated.select("row.*")


def _assign_duplicate_groups(
    docs: DataFrame, config: MinHash, bounded: bool = False
) -> DataFrame:
    """Return each row's `document` key, `n_shingles` and its group's smallest key as `first`."""
    signature = map_texts(
        partial(_compute_signatures, config),
        "n_shingles long, digest binary, halves array<long>",
    )
    signatures = docs.select(document_key(), signature.alias("signature")).select(
        "document", "signature.*", monotonically_increasing_id().alias("row")
    )
    signatures = store(signatures, "signatures")
    non_empty_docs = signatures.filter(col("n_shingles") > 0)
    distinct_sets = store(
        non_empty_docs.groupBy("digest").agg(F.min("row").alias("node")), "sets"
    )
    nodes = non_empty_docs.withColumnRenamed("row", "node").join(
        distinct_sets, "node", "left_semi"
    )

    components = _cluster_documents(docs, nodes, config, bounded)
    rows = look_up(
        non_empty_docs, with_component(distinct_sets, components), ["digest"]
    )
    rows = store(rows.select("document", "n_shingles", "component"), "grouped")
    canonical_keys = rows.groupBy("component").agg(F.min("document").alias("first"))
    empty_docs = signatures.filter(col("n_shingles") == 0).withColumn(
        "first", col("document")
    )
    columns = ["document", "n_shingles", "first"]
    return (
        look_up_id(rows, canonical_keys, "component")
        .select(columns)
        .union(empty_docs.select(columns))
    )


def _cluster_documents(
    docs: DataFrame, nodes: DataFrame, config: MinHash, bounded: bool
) -> DataFrame:
    """Return the connected components of all verified candidate pairs.

    The first pass compares nodes within each block and probes the block with its buckets' pivots,
    which connects a duplicate group of any size in linear time. In the second pass, nodes probe the
    blocks with which they still share a bucket but not a component.
    """
    members = store(_find_shared_buckets(nodes), "buckets")
    node_blocks = store(_assign_blocks(members, nodes), "blocks")
    if bounded:
        candidate_hashes = broadcast(node_blocks.select("document.text_hash"))
        docs = docs.join(
            candidate_hashes,
            xxhash64("text") == candidate_hashes.text_hash,
            "left_semi",
        )
    texts = docs.select(document_key(), col("text").cast("binary")).join(
        node_blocks, "document"
    )
    candidates = texts.select("node", "block", "halves", "text").dropDuplicates(
        ["node"]
    )
    candidates = store(candidates, "suspects")
    members = members.join(node_blocks.select("node", "block"), "node")

    pivots = members.select(col("pivot").alias("node"), "block").distinct()
    singletons = candidates.withColumn("component", col("node"))
    components = connected_components(
        _verify_candidates(singletons, pivots, config, settled=False)
    )

    unresolved = store(unsettled(with_component(members, components)), "unsettled")
    probes = store(_find_candidate_blocks(unresolved), "visits")
    if probes.isEmpty():
        return components
    edges = _verify_candidates(
        with_component(candidates, components), probes, config, settled=True
    )
    return merge_components(components, edges)


def _find_candidate_blocks(members: DataFrame) -> DataFrame:
    """Pair each `node` with every other `block` that has a lower-`standing` member of its buckets.

    The many buckets of one large group map to the same blocks. To limit join fan-out, a node joins
    on the `largest` component instead, reaching all blocks that share a bucket with it, unless
    joining on its own buckets produces fewer rows.
    """
    blocks_by_key = (
        members.withColumn("route", col("bucket"))
        .union(members.withColumn("route", col("largest")))
        .groupBy("route", col("block").alias("host"))
        .agg(F.min("standing").alias("lowest"))
    )
    block_counts = blocks_by_key.groupBy("route").count()
    probe_nodes = (
        look_up_id(
            members.filter("standing.outsider"),
            block_counts.toDF("bucket", "length"),
            "bucket",
        )
        .groupBy("node", "block", "standing", "largest")
        .agg(collect_list("bucket").alias("buckets"), F.sum("length").alias("through"))
        .transform(look_up_id, block_counts.toDF("largest", "around"), "largest")
    )
    join_keys = when(col("through") < col("around"), col("buckets"))
    return (
        probe_nodes.withColumn("route", explode(join_keys.otherwise(array("largest"))))
        .join(blocks_by_key, "route")
        .filter((col("lowest") < col("standing")) & (col("host") != col("block")))
        .select("node", col("host").alias("block"))
        .distinct()
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return each `node` of every multi-node `bucket`, with the bucket's smallest node as `pivot`.

    A half-key unique to one node cannot be part of a shared key, so it is filtered out first.
    """
    half_keys = nodes.select("node", explode("halves").alias("half"))
    shared_keys = (
        half_keys.groupBy("half").count().filter(col("count") > 1).select("half")
    )
    members = (
        look_up_id(half_keys, shared_keys, "half", "left_semi")
        .groupBy("node")
        .agg(collect_list("half").alias("halves"))
        .select("node", "halves", explode("halves").alias("one"))
        .select("node", "one", explode("halves").alias("other"))
        .filter(col("one") < col("other"))
        .select("node", xxhash64("one", "other").alias("bucket"))
    )
    pivots = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("size")
    )
    return look_up_id(members, pivots.filter(col("size") > 1).drop("size"), "bucket")


def _assign_blocks(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Assign each node a `block` by its smallest pivot, salting groups that exceed a size limit."""
    min_pivots = (
        members.groupBy("node").agg(F.min("pivot").alias("home")).join(nodes, "node")
    )
    load_factor = greatest(
        count("*") / _BLOCK_NODES, F.sum("n_shingles") / _BLOCK_SHINGLES
    )
    block_counts = min_pivots.groupBy("home").agg(ceil(load_factor).alias("pieces"))
    block = xxhash64("home", pmod(xxhash64("node"), "pieces")).alias("block")
    return look_up_id(min_pivots, block_counts, "home").select(
        "node", block, "document", "halves"
    )


def _verify_candidates(
    candidates: DataFrame, probes: DataFrame, config: MinHash, settled: bool
) -> DataFrame:
    """Return edges between components by comparing each probe with its target block's members.

    If `settled` is false, the members of each block are also compared with each other.
    """
    block_members = (
        candidates.join(probes, "block", "left_semi") if settled else candidates
    )
    probe_rows = probes.join(candidates.withColumnRenamed("block", "home"), "node")
    probe_rows = probe_rows.filter(col("block") != col("home")).drop("home")
    return (
        block_members.withColumn("visitor", lit(False))
        .unionByName(probe_rows.withColumn("visitor", lit(True)))
        .repartition("block")
        .sortWithinPartitions("block", "visitor", "node")
        .mapInArrow(partial(_verify_blocks, config, settled), "one long, other long")
    )


class _Candidate(NamedTuple):
    block: int
    visitor: bool
    component: int
    halves: np.ndarray
    shingles: np.ndarray


def _compute_shingle_sets(texts: Texts, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = texts.lower().words()
    hashes = words.hashes()
    starts, shingles = hash_ngrams(hashes, words.owners(), shingle_size)
    text_shingles = np.split(shingles, np.searchsorted(starts, words.bounds[1:-1]))
    for short_idx in np.flatnonzero((words.counts > 0) & (words.counts < shingle_size)):
        text_shingles[short_idx] = combine(
            hashes[words.bounds[short_idx] : words.bounds[short_idx + 1], None]
        )
    return [
        sorted_hashes[is_run_start(sorted_hashes)]
        for sorted_hashes in map(np.sort, text_shingles)
    ]


def _compute_signatures(
    config: MinHash, texts: Texts
) -> tuple[np.ndarray, list[bytes], pa.Array]:
    shingle_sets = _compute_shingle_sets(texts, config.shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    non_empty = np.flatnonzero(sizes)
    starts = (np.cumsum(sizes) - sizes)[non_empty]
    hashes = np.concatenate(shingle_sets).astype(np.uint32)
    # Shingle hashes are already uniform, so multiplying by an odd number is a random permutation.
    num_hashes = config.hashes_per_half * config.half_keys
    factors = (
        np.random.default_rng(config.seed).integers(
            1 << 32, size=num_hashes, dtype=np.uint32
        )
        | 1
    )
    minhashes = np.array(
        [np.minimum.reduceat(hashes * factor, starts) for factor in factors]
    )
    half_keys = combine(
        minhashes.reshape(config.hashes_per_half, config.half_keys, len(non_empty))
    )
    half_keys = build_list_array(
        np.repeat(non_empty, config.half_keys),
        half_keys.T.ravel().view(np.int64),
        len(shingle_sets),
    )
    return (
        sizes,
        [blake2b(shingles, digest_size=16).digest() for shingles in shingle_sets],
        half_keys,
    )


def _verify_blocks(
    config: MinHash, settled: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_candidates(batch: pa.RecordBatch) -> Iterator[_Candidate]:
        metadata = [
            batch[name].to_pylist() for name in ("block", "visitor", "component")
        ]
        half_keys = np.array(batch["halves"].flatten()).reshape(-1, config.half_keys)
        chunks = (
            _compute_shingle_sets(texts, config.shingle_words)
            for texts in iter_text_chunks(batch["text"])
        )
        return map(
            _Candidate,
            *metadata,
            half_keys,
            (shingles for chunk in chunks for shingles in chunk),
        )

    def to_record_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"]
        )

    edges: list[tuple[int, int]] = []
    candidates = (
        candidate for batch in batches for candidate in iter_candidates(batch)
    )
    for _, block in groupby(candidates, key=lambda candidate: candidate.block):
        edges.extend(_find_spanning_edges(block, config, settled))
        if len(edges) >= 1 << 16:
            yield to_record_batch(edges)
            edges = []
    yield to_record_batch(edges)


def _find_spanning_edges(
    block: Iterable[_Candidate], config: MinHash, settled: bool
) -> Iterator[tuple[int, int]]:
    """Yield only the edges needed to connect all matching candidates.

    Only the block's members are held in memory; probe rows (`visitor`) are streamed.
    """
    threshold = Fraction(str(config.threshold)).limit_denominator(1 << 20)
    shingle_sets: list[np.ndarray] = []
    half_keys = np.empty((0, config.half_keys), np.int64)
    components = np.empty(0, np.int64)
    for candidate in block:
        root = candidate.component
        if shingle_sets and (candidate.visitor or not settled):
            pending = np.flatnonzero((half_keys == candidate.halves).sum(axis=1) >= 2)
            batch_size = 1
            # One match usually resolves most pending comparisons, so run them in growing batches.
            while len(pending := pending[components[pending] != root]):
                batch, pending, batch_size = (
                    pending[:batch_size],
                    pending[batch_size:],
                    4 * batch_size,
                )
                matched = _meets_jaccard_threshold(
                    candidate.shingles, [shingle_sets[i] for i in batch], threshold
                )
                root, *merged = sorted({root, *components[batch[matched]].tolist()})
                for component in merged:
                    components[components == component] = root
                    yield component, root
        if not candidate.visitor:
            shingle_sets.append(candidate.shingles)
            half_keys = np.vstack([half_keys, candidate.halves])
            components = np.append(components, root)


def _meets_jaccard_threshold(
    shingles: np.ndarray, others: list[np.ndarray], threshold: Fraction
) -> np.ndarray:
    """Return a mask of the `others` whose exact Jaccard similarity is at least `threshold`."""
    sizes = np.array([len(other) for other in others])
    other_shingles = np.concatenate(others)
    is_shared = (
        shingles.take(np.searchsorted(shingles, other_shingles), mode="clip")
        == other_shingles
    )
    overlap = np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64)
    return (
        overlap * threshold.denominator
        >= (sizes + len(shingles) - overlap) * threshold.numerator
    )
