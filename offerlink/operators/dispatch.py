"""Dispatch account files to the runner from the executors with bounded concurrency."""

import json
from collections.abc import Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass, field
from functools import partial
from itertools import islice
from random import Random

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    first,
    least,
    lit,
    octet_length,
    sequence,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from offerlink import handler as handler_module
from offerlink import journal as journal_module
from offerlink import schemas
from offerlink.functions.account_csv import count_records
from offerlink.functions.clock import micros_between
from offerlink.functions.status import SUCCEEDED, is_success, status_from_flag
from offerlink.handler import (
    MAX_ATTEMPTS,
    MAX_CONCURRENT,
    DeliveryWorkerPool,
    Clock,
    Delivery,
    Handler,
    RetryPolicy,
    HandlerAttempt,
)
from offerlink.journal import Journal
from offerlink.operators.audience import campaign_sizes
from offerlink.operators.hot_keys import look_up

# Pickle these modules by value so that executors do not need to import them.
cloudpickle.register_pickle_by_value(handler_module)
cloudpickle.register_pickle_by_value(journal_module)

_HANDLER_INPUT_COLUMNS = [name for name in Delivery._fields if name != "attempt_no"]
_PASSTHROUGH_COLUMNS = [
    "run_id",
    "campaign_id",
    "removal_id",
    "idempotency_key",
    "file_bytes",
    "records",
]
_ATTEMPTS_PER_BATCH = 1_000


@dataclass(frozen=True)
class Runner:
    """An external job's handler, retry policy and per-run concurrency limit.

    `options` is an optional lookup table whose `options` column is passed to the handler with each
    delivery. Its other columns form the join key: `campaign_id`, with or without `run_id`, or
    `removal_id`.
    """

    handler: Handler
    retry: RetryPolicy = field(default_factory=RetryPolicy)
    max_concurrent: int = MAX_CONCURRENT
    options: DataFrame | None = None
    clock: Clock = field(default_factory=Clock)

    def __post_init__(self) -> None:
        if self.max_concurrent < 1:
            raise ValueError("At least one delivery must be allowed at a time")


def join_delivery_files(
    delivery_keys: DataFrame, files: DataFrame, runner: Runner
) -> DataFrame:
    """Attach each delivery's file and options, dropping deliveries that have no file.

    The result is partitioned by the first key column, which puts each run in one task and so
    enforces its concurrency limit. A join would first shuffle the file bodies by the full key;
    a union and aggregation need only the one shuffle.
    """
    spark = delivery_keys.sparkSession
    key_cols = delivery_keys.columns
    requested = delivery_keys.withColumn("wanted", lit(True))
    if runner.options is not None:
        requested = look_up(
            requested, runner.options, runner.options.drop("options").columns, "left"
        )
    if "csv_text" in files.columns:
        body = col("csv_text")
        files = files.withColumns(
            {"file_bytes": octet_length(body), "records": count_records(body)}
        )
    combined = requested.unionByName(files, allowMissingColumns=True)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        combined.repartition(num_partitions, key_cols[0])
        .groupBy(key_cols)
        .agg(
            *[
                first(name, ignorenulls=True).alias(name)
                for name in combined.drop(*key_cols).columns
            ]
        )
        .where(col("wanted") & col("file_name").isNotNull())
    )


def call_handler(deliveries: DataFrame, runner: Runner, journal_uri: str) -> DataFrame:
    """Call the handler for each delivery and return one `schemas.TRIES` row per attempt.

    Each attempt is written to the journal when it ends. If Spark retries a task, the task recovers
    the existing journal entries and repeats only the deliveries that were in flight.
    """
    make_pool = partial(
        DeliveryWorkerPool, runner.handler, runner.retry, SUCCEEDED, runner.clock
    )
    max_concurrent = runner.max_concurrent
    schema = to_arrow_schema(schemas.TRIES)
    field_names = ["attempt_id", *_PASSTHROUGH_COLUMNS, *HandlerAttempt._fields]
    record_type = pa.struct([schema.field(name) for name in field_names])

    def to_work_item(row: dict) -> tuple[tuple, Delivery]:
        passthrough = {name: row.get(name) for name in _PASSTHROUGH_COLUMNS}
        return (passthrough.values(), json.dumps(passthrough)[1:-1]), Delivery(
            *map(row.get, _HANDLER_INPUT_COLUMNS)
        )

    def record_attempt(
        journal: Journal, rng: Random, metadata: tuple, attempt: HandlerAttempt
    ) -> tuple:
        (passthrough, passthrough_json), attempt_id = metadata, rng.getrandbits(63)
        journal.write(
            f'{{"attempt_id":{attempt_id},{passthrough_json},{attempt.json_fields()}}}'
        )
        return attempt_id, *passthrough, *attempt

    def deliver_rows(journal: Journal, rows: Iterable[dict]) -> Iterator[tuple]:
        completed_keys = set()
        for entry in journal.earlier_notes():
            if entry["is_last"]:
                completed_keys.add(entry["idempotency_key"])
            yield tuple(map(entry.get, field_names))
        pending_rows = (
            row for row in rows if row["idempotency_key"] not in completed_keys
        )
        on_attempt = partial(record_attempt, journal, Random())
        yield from make_pool(on_attempt).deliver(
            map(to_work_item, pending_rows), max_concurrent
        )

    def deliver_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with closing(
            Journal(f"{journal_uri}/{TaskContext.get().partitionId()}")
        ) as journal:
            attempts = deliver_rows(
                journal, (row for batch in batches for row in batch.to_pylist())
            )
            while chunk := list(islice(attempts, _ATTEMPTS_PER_BATCH)):
                output_batch = pa.RecordBatch.from_struct_array(
                    pa.array(chunk, record_type)
                )
                yield output_batch.select(schema.names)

    return deliveries.mapInArrow(deliver_partition, schemas.TRIES)


def unfinished(
    deliveries: DataFrame, attempts: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Return the deliveries that have no final attempt recorded."""
    return deliveries.join(
        attempts.where("is_last").select(key_cols), key_cols, "left_anti"
    )


def with_outcomes(
    deliveries: DataFrame, attempts: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Add `status`, `tries`, `log`, `file_bytes` and `records` from each delivery's final attempt.

    Deliveries that were never attempted count as failed.
    """
    succeeded = is_success(col("status")).alias("succeeded")
    outcome = struct(
        succeeded, "started_at", "attempt_no", "log", "file_bytes", "records"
    )
    final_attempts = (
        attempts.where("is_last").groupBy(key_cols).agg(F.max(outcome).alias("last"))
    )
    last = col("last")
    return deliveries.join(final_attempts, key_cols, "left").select(
        *deliveries.columns,
        status_from_flag(last.succeeded).alias("status"),
        zeroifnull(last.attempt_no).alias("tries"),
        coalesce(when(last.succeeded, last.log), lit("")).alias("log"),
        "last.file_bytes",
        "last.records",
    )


def summarize_wait_times(attempts: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return `status`, `tries`, `timeouts` and `waited_ms` (whole ms) per attempted delivery."""
    duration_ms = call_function(
        "div", micros_between(col("started_at"), col("ended_at")), lit(1000)
    )
    return attempts.groupBy(key_cols).agg(
        status_from_flag(bool_or(is_success(col("status")))).alias("status"),
        count("*").alias("tries"),
        count_if("timed_out").alias("timeouts"),
        F.sum(duration_ms).alias("waited_ms"),
    )


def retry_rounds(
    snapshots: DataFrame, responses: DataFrame, max_rounds: int = MAX_ATTEMPTS
) -> DataFrame:
    """Summarize outcomes per retry round, assuming one attempt per pending delivery per round.

    A campaign's responses determine the round in which its deliveries end, so the snapshots are
    read once rather than once per round.
    """
    campaigns = (
        campaign_sizes(snapshots, ["run_id"])
        .groupBy("campaign_id")
        .agg(count("*").alias("deliveries"), F.sum("snapshot_rows").alias("rows"))
    )
    campaign_responses = (
        responses.where(col("attempt_no").between(1, max_rounds))
        .groupBy("campaign_id")
        .agg(
            F.min(when(is_success(col("status")), col("attempt_no"))).alias("success"),
            collect_set(col("attempt_no").cast("int")).alias("answered"),
        )
    )
    all_rounds = sequence(lit(1), lit(max_rounds))
    first_missing_round = array_min(
        array_except(all_rounds, coalesce("answered", array()))
    )
    round_no = col("round_no")
    last_round = col("last_round")
    succeeds = col("success").eqNullSafe(last_round)
    raises = col("gap").eqNullSafe(last_round)

    def sum_if(condition: Column, value_col: str = "deliveries") -> Column:
        return F.sum(when(condition, col(value_col)).otherwise(0))

    return (
        campaigns.join(campaign_responses, "campaign_id", "left")
        .withColumn("gap", first_missing_round)
        .withColumn("last_round", least("success", "gap", lit(max_rounds)))
        .withColumn("round_no", explode(all_rounds))
        .groupBy("round_no")
        .agg(
            sum_if(round_no <= last_round).alias("tried"),
            sum_if((round_no == last_round) & succeeds).alias("succeeded"),
            sum_if((round_no == last_round) & raises).alias("raised"),
            sum_if((round_no < last_round) | ~(succeeds | raises)).alias("pending"),
            sum_if((round_no >= last_round) & succeeds, "rows").alias("linked_rows"),
        )
        .where(col("tried") > 0)
    )
