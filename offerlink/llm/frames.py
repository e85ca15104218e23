"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bitwise_not,
    col,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from offerlink.llm.texts import (
    CHUNK_BYTES,
    Texts,
    iter_text_chunks,
    is_run_start,
    count_unique,
)
from offerlink.sources.folders import materialize

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_COUNTS_PER_TASK = 1 << 21


@contextmanager
def setting(spark: SparkSession, name: str, value: bool) -> Iterator[None]:
    """Temporarily override a Spark session config, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialize the rows to shared scratch storage and clean up the upstream shuffle files."""
    with setting(rows.sparkSession, _FREE_SHUFFLES, True):
        return materialize(rows, label)


def look_up_id(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join like `hot_keys.look_up` on one non-null integer key, which sorts faster than a struct."""
    # A non-nullable join key avoids inferred null filters, which would prevent exchange reuse.
    join_key = bitwise_not(zeroifnull(key)).alias("_key")
    lookup_df = table.select(join_key, *table.drop(key).columns)
    return rows.select("*", join_key).join(lookup_df, "_key", how).drop("_key")


def document_key(text_hash: Column | None = None) -> Column:
    """Build a key that identifies documents even with null or duplicate IDs. Null IDs sort last."""
    text_hash = xxhash64("text") if text_hash is None else text_hash
    is_null_id = col("doc_id").isNull().alias("unnamed")
    return struct(is_null_id, "doc_id", text_hash.alias("text_hash")).alias("document")


def map_texts(
    func: Callable[[Texts], Sequence], fields: str, chunk_bytes: int = CHUNK_BYTES
) -> Column:
    """Map `text` to a struct of `fields`. `func` returns one array per field for each text chunk."""
    schema = StructType.fromDDL(fields)
    arrow_fields = list(to_arrow_type(schema))

    def process_chunk(texts: Texts) -> pa.Array:
        arrays = [
            (
                values.cast(field.type)
                if isinstance(values, pa.Array)
                else pa.array(values, field.type)
            )
            for values, field in zip(func(texts), arrow_fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    def process_batch(column: pa.Array) -> pa.Array:
        chunks = [
            process_chunk(texts) for texts in iter_text_chunks(column, chunk_bytes)
        ]
        return pa.chunked_array(chunks, pa.struct(arrow_fields)).combine_chunks()

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each reference.
    return arrow_udf(process_batch, schema).asNondeterministic()(
        col("text").cast("binary")
    )


def count_keys(
    docs: DataFrame, extract_keys: Callable[[Texts], Iterable[np.ndarray]]
) -> DataFrame:
    """Return the exact `count` of every 64-bit `key` that `extract_keys` finds in the texts.

    Tasks pre-aggregate counts before the shuffle and flush them when the buffer grows too large.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[tuple[np.ndarray, np.ndarray]] = []
        for texts in (
            texts for batch in batches for texts in iter_text_chunks(batch.column(0))
        ):
            for keys in extract_keys(texts):
                buffer.append(count_unique(keys.view(np.int64)))
                if sum(len(counts) for _, counts in buffer) > _COUNTS_PER_TASK:
                    buffer = [_merge_counts(buffer)]
                    if len(buffer[0][0]) > _COUNTS_PER_TASK // 2:
                        yield pa.record_batch(list(buffer.pop()), ["key", "count"])
        if buffer:
            yield pa.record_batch(list(_merge_counts(buffer)), ["key", "count"])

    partial_counts = docs.select(col("text").cast("binary")).mapInArrow(
        count_partition, "key long, count long"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (
        np.concatenate(arrays) for arrays in zip(*partial_counts, strict=True)
    )
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    run_starts = np.flatnonzero(is_run_start(keys))
    return keys[run_starts], np.add.reduceat(counts[order], run_starts)
