"""Build batched warehouse insert requests for the ledger and reconcile the responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    format_string,
    inline,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)

from offerlink import schemas
from offerlink.functions.clock import format_utc_timestamp
from offerlink.functions.json_text import parse_ok_response, parse_json_array
from offerlink.functions.text import to_long
from offerlink.operators.hot_keys import look_up, sift, spread
from offerlink.operators.ledger import (
    BATCH_ROWS,
    has_required_values,
    count_rows_per_run,
    split_invalid,
)
from offerlink.operators.ordering import with_row_number_by_id, with_row_number
from offerlink.sources.folders import materialize

BATCH_KEY = ["run_id", "batch_no"]
_ENTRY_KEY = ["run_id", "campaign_id", "account_id"]
_INSERT_ERROR_SCHEMA = "struct<errors: array<struct<reason: string, location: string>>>"


def assign_run_batches(outbox: DataFrame, settings: DataFrame) -> DataFrame:
    """Batch each run's rows in `row_id` order, adding zero-based `batch_no` and `position`.

    A run's `batch_size` is used if it is between 1 and 1,000; otherwise the size is 1,000.
    """
    is_valid_size = col("batch_size").between(1, BATCH_ROWS)
    batch_sizes = settings.filter(is_valid_size).select("run_id", "batch_size")
    numbered = with_row_number_by_id(outbox, ["run_id"], "row_id", "n", batch_sizes)
    batch_size = coalesce("batch_size", lit(BATCH_ROWS))
    batch_no = call_function("div", "n", batch_size)
    position = col("n") % batch_size
    batched = numbered.withColumns({"batch_no": batch_no, "position": position})
    return materialize(
        batched.select(*outbox.columns, "batch_no", "position"), "batched"
    )


def build_insert_requests(batched: DataFrame) -> DataFrame:
    """Build the JSON request `body` for each batch from `assign_run_batches`.

    Requests have the same key as the warehouse's responses. Each request tells the warehouse to
    skip invalid rows and insert the rest of the batch.
    """
    formatted = batched.withColumn(
        "collected_at", format_utc_timestamp(col("collected_at"))
    )
    row = struct(struct(*schemas.LEDGER.names).alias("json"))
    row_json = to_json(row, {"ignoreNullFields": "false"}).alias("text")
    sorted_rows = sort_array(collect_list(struct("position", row_json)))["text"]
    body = format_string(
        '{"skipInvalidRows":true,"rows":[%s]}', array_join(sorted_rows, ",")
    )
    return formatted.groupBy(BATCH_KEY).agg(
        count("*").alias("rows_sent"), body.alias("body")
    )


def count_batch_rows(batched: DataFrame) -> DataFrame:
    """Count the total `batch_rows` and the `invalid_rows` per batch from `assign_run_batches`."""
    return batched.groupBy(BATCH_KEY).agg(
        count("*").alias("batch_rows"),
        count_if(~has_required_values(batched)).alias("invalid_rows"),
    )


def repair_batches(
    batched: DataFrame, batch_counts: DataFrame, ledger: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Reconcile the ledger with the valid rows from `assign_run_batches`.

    Returns the repaired ledger, the changes and the invalid rows. `batch_counts` is the
    materialized output of `count_batch_rows`.

    In send order, each valid row is matched to one stored row with the same run, campaign and
    account, and is restored if none is left. Surplus stored rows with that key are dropped and
    attributed to the key's last batch. Only keys whose counts differ are joined and sorted. Each
    change has a batch and the `position` of the restored row, which is null for a dropped row.
    """
    ledger_cols = schemas.LEDGER.names
    mismatched = materialize(
        _find_mismatched_entries(batched, batch_counts, ledger), "uneven"
    )
    candidates, unchanged = _split_repair_candidates(
        batched, ledger.select(ledger_cols), mismatched
    )

    # Only rank rows whose key has matches on the other side; order is irrelevant for the rest.
    order_cols = [
        "batch_no",
        "position",
        *(name for name in ledger_cols if name not in _ENTRY_KEY),
    ]
    ranked = with_row_number(
        candidates.filter("partners > 0"), _ENTRY_KEY, order_cols, "n"
    )
    unranked = candidates.filter("partners IS NULL OR partners = 0")
    combined = ranked.unionByName(unranked, allowMissingColumns=True)
    is_unmatched = (zeroifnull("n") >= col("partners")).eqNullSafe(True)
    is_batch_row = col("batch_no").isNotNull()
    is_restored = is_batch_row & is_unmatched
    is_retained = ~is_batch_row & ~is_unmatched
    batch_no = coalesce("batch_no", "last_batch").alias("batch_no")
    return (
        unchanged.union(combined.filter(is_restored | is_retained).select(ledger_cols)),
        combined.filter(is_unmatched).select("run_id", batch_no, "position"),
        split_invalid(candidates.filter(is_batch_row).select(batched.columns))[1],
    )


def summarize_repair(
    batch_counts: DataFrame, changes: DataFrame, responses: DataFrame
) -> DataFrame:
    """Summarize `repair_batches` changes per batch, including losses the response did not report."""
    changes = changes.groupBy(BATCH_KEY).agg(
        collect_list("position").alias("restored"),
        count_if(col("position").isNull()).alias("dropped_rows"),
    )
    accepted = col("accepted")
    restored = coalesce("restored", array())
    rejected_indexes = parse_json_array(
        col("body"), "insertErrors", "struct<index: string>"
    )["index"]
    rejected_indexes = coalesce(transform(rejected_indexes, to_long), array()).alias(
        "refused"
    )
    parsed_responses = _with_accepted(responses).select(
        *BATCH_KEY, accepted, rejected_indexes
    )
    response_status = (
        when(accepted, "accepted").when(~accepted, "failed").otherwise("unsent")
    )
    silent_losses = when(accepted, size(array_except(restored, "refused"))).otherwise(0)
    return (
        batch_counts.join(changes, BATCH_KEY, "left")
        .join(parsed_responses, BATCH_KEY, "left")
        .select(
            *batch_counts.columns,
            size(restored).cast("long").alias("restored_rows"),
            zeroifnull("dropped_rows").alias("dropped_rows"),
            response_status.alias("reply"),
            silent_losses.cast("long").alias("silent_losses"),
        )
    )


def batch_accounting(responses: DataFrame) -> DataFrame:
    """Count sent, rejected and inserted rows per run.

    A failed batch inserts nothing, and its rows do not count as rejected.
    """
    accepted = col("accepted")
    rejected_count = zeroifnull(
        array_size(parse_json_array(col("body"), "insertErrors", _INSERT_ERROR_SCHEMA))
    )
    return (
        _with_accepted(responses)
        .withColumn("refused", when(accepted, rejected_count).otherwise(0))
        .groupBy("run_id")
        .agg(
            count("*").alias("batches"),
            count_if(~accepted).alias("failed_batches"),
            F.sum("rows_sent").alias("sent_rows"),
            F.sum("refused").alias("row_errors"),
            F.sum(when(accepted, col("rows_sent") - col("refused")).otherwise(0)).alias(
                "inserted_rows"
            ),
        )
    )


def count_error_reasons(responses: DataFrame) -> DataFrame:
    """Count rejected rows and the affected batches and runs per error reason and field."""
    rejected_rows = explode(
        parse_json_array(col("body"), "insertErrors", _INSERT_ERROR_SCHEMA)
    ).alias("row")
    errors = transform(
        "row.errors",
        lambda error: struct(
            coalesce(error.reason, lit("")).alias("reason"),
            coalesce(error.location, lit("")).alias("error_location"),
        ),
    )
    return (
        _with_accepted(responses)
        .filter("accepted")
        .select("run_id", "batch_no", rejected_rows)
        .select("run_id", "batch_no", inline(array_distinct(errors)))
        .groupBy("reason", "error_location", "run_id", "batch_no")
        .agg(count("*").alias("refused_rows"))
        .groupBy("reason", "error_location")
        .agg(
            F.sum("refused_rows").alias("refused_rows"),
            count("*").alias("batches"),
            count_distinct("run_id").alias("runs"),
        )
    )


def reconcile_row_counts(
    runs: DataFrame, responses: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Compare clean, sent, acknowledged and stored counts per run to detect loss and duplicates."""
    sent_counts = batch_accounting(responses).select(
        "run_id", "sent_rows", col("inserted_rows").alias("acknowledged_rows")
    )
    count_cols = ["sent_rows", "acknowledged_rows", "stored_rows"]
    verdict = (
        when(col("stored_rows") < col("acknowledged_rows"), "lost")
        .when(col("stored_rows") > col("acknowledged_rows"), "surplus")
        .when(col("sent_rows") < col("clean_rows"), "unsent")
        .otherwise("agrees")
    )
    return (
        runs.select("run_id", "clean_rows")
        .join(sent_counts, "run_id", "full")
        .join(count_rows_per_run(ledger, "stored_rows"), "run_id", "full")
        .filter(
            coalesce("sent_rows", "stored_rows").isNotNull() | (col("clean_rows") > 0)
        )
        .fillna(0, count_cols)
        .withColumn("verdict", verdict)
    )


def _find_mismatched_entries(
    batched: DataFrame, batch_counts: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return the batched entry keys whose expected (`claims`) and `stored` row counts differ.

    `last_batch` is the last batch with a valid row for the key.
    """
    total_batch_rows = batch_counts.agg(F.sum("batch_rows")).first()[0] or 0
    return (
        batched.filter(has_required_values(batched))
        .select(*_ENTRY_KEY, "batch_no")
        .unionByName(ledger.select(_ENTRY_KEY), allowMissingColumns=True)
        .transform(spread, _ENTRY_KEY, total_batch_rows + ledger.count())
        .groupBy(_ENTRY_KEY)
        .agg(
            count("batch_no").alias("claims"),
            count_if(col("batch_no").isNull()).alias("stored"),
            F.max("batch_no").alias("last_batch"),
        )
        .filter("claims > 0 AND claims != stored")
    )


def _split_repair_candidates(
    batched: DataFrame, ledger: DataFrame, mismatched: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized repair candidates from both tables, and the rest of the ledger.

    Selecting the candidates scans each table once and includes the invalid batch rows. Ledger rows
    have a null `batch_no`. For each mismatched key, rows on the side with the surplus get
    `partners`, the row count on the other side.
    """
    has_missing = col("stored") < col("claims")
    has_duplicates = col("stored") > col("claims")
    is_valid = has_required_values(batched)
    is_batch_row = col("batch_no").isNotNull()
    key_casts = {
        name: col(name).cast(mismatched.schema[name].dataType) for name in _ENTRY_KEY
    }
    batch_candidates, _ = sift(
        batched.withColumns(key_casts),
        mismatched.filter(has_missing),
        _ENTRY_KEY,
        also=~is_valid,
    )
    ledger_candidates, unchanged = sift(
        ledger.withColumns(key_casts), mismatched.filter(has_duplicates), _ENTRY_KEY
    )
    combined = batch_candidates.unionByName(ledger_candidates, allowMissingColumns=True)
    match_count = when(is_batch_row & is_valid & has_missing, col("stored")).when(
        ~is_batch_row & has_duplicates, col("claims")
    )
    candidates = look_up(combined, mismatched, _ENTRY_KEY, "left").select(
        *combined.columns, "last_batch", match_count.alias("partners")
    )
    return materialize(candidates, "aside"), unchanged


def _with_accepted(responses: DataFrame) -> DataFrame:
    parsed_body = parse_ok_response(col("http_status"), col("body"))
    return responses.withColumn("accepted", parsed_body.isNotNull())
