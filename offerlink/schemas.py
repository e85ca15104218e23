"""Declared schemas of every table the library reads or writes."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampType()


def columns(*base_schemas: StructType, **column_types: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by the named columns."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in column_types.items()]
    )


AUDIENCE = columns(
    due_date=DATE, account_id=TEXT, campaign_id_raw=TEXT, loaded_at=TIMESTAMP
)
CALENDAR = columns(seq=LONG, cutoff_date=DATE, due_date_raw=TEXT)
RUNNER_REPLIES = columns(campaign_id=LONG, attempt_no=LONG, status=TEXT, log_text=TEXT)
RESULT_PAGES = columns(
    page_id=LONG,
    query_id=LONG,
    request_token=TEXT,
    fetched_at=TIMESTAMP,
    http_status=INT,
    payload=TEXT,
)
RUNS = columns(
    run_id=TEXT,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    cutoff_text=TEXT,
    is_replay=BOOLEAN,
    source_run_id=TEXT,
    errored=BOOLEAN,
    calendar_rows=LONG,
    raw_rows=LONG,
    clean_rows=LONG,
    run_mode=TEXT,
    run_note=TEXT,
    run_user=TEXT,
)
SNAPSHOT = columns(
    run_id=TEXT, cutoff_date=DATE, due_date=DATE, account_id=TEXT, campaign_id=LONG
)
STAGED_FILES = columns(run_id=TEXT, file_name=TEXT, csv_text=TEXT)
REMOVAL_FILES = columns(
    removal_id=LONG, requested_at=TIMESTAMP, file_name=TEXT, csv_text=TEXT
)
ATTEMPTS = columns(
    attempt_id=LONG,
    run_id=TEXT,
    campaign_id=LONG,
    removal_id=LONG,
    attempt_no=LONG,
    file_bytes=LONG,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    status=TEXT,
    error_text=TEXT,
)
LOG_LINES = columns(attempt_id=LONG, line_no=INT, logged_at=TIMESTAMP, line_text=TEXT)
LEDGER = columns(
    cutoff_date=DATE,
    due_date=DATE,
    campaign_id=LONG,
    account_id=TEXT,
    collected_at=TIMESTAMP,
    job_status=TEXT,
    run_id=TEXT,
    script=TEXT,
)
INSERT_REPLIES = columns(
    run_id=TEXT, batch_no=LONG, rows_sent=LONG, http_status=INT, body=TEXT
)
OUTBOX = columns(columns(row_id=LONG), LEDGER)
RUN_SETTINGS = columns(
    run_id=TEXT, batch_size=LONG, success_recipients=TEXT, log_path=TEXT
)

INPUTS = {
    "audience_raw": AUDIENCE,
    "cutoff_calendar": CALENDAR,
    "runner_replies": RUNNER_REPLIES,
    "result_pages": RESULT_PAGES,
    "link_runs": RUNS,
    "staged_snapshots": SNAPSHOT,
    "staged_files": STAGED_FILES,
    "removal_files": REMOVAL_FILES,
    "job_attempts": ATTEMPTS,
    "job_log_lines": LOG_LINES,
    "link_ledger": LEDGER,
    "insert_replies": INSERT_REPLIES,
    "ledger_outbox": OUTBOX,
    "run_settings": RUN_SETTINGS,
}

PLANNED_RUNS = columns(
    run_id=TEXT,
    cutoff_text=TEXT,
    source_run_id=TEXT,
    cutoff_date=DATE,
    due_date=DATE,
    errored=BOOLEAN,
    calendar_rows=LONG,
    raw_rows=LONG,
    clean_rows=LONG,
)
RUN_STARTS = columns(PLANNED_RUNS, started_at=TIMESTAMP)
MANIFEST = columns(
    run_id=TEXT,
    cutoff_date=DATE,
    campaign_id=LONG,
    due_date=DATE,
    ordinal=LONG,
    file_name=TEXT,
    snapshot_rows=LONG,
    file_records=LONG,
    export=TEXT,
    calendar_rows=LONG,
    raw_rows=LONG,
)
TRIES = columns(
    attempt_id=LONG,
    run_id=TEXT,
    campaign_id=LONG,
    removal_id=LONG,
    idempotency_key=TEXT,
    attempt_no=LONG,
    file_bytes=LONG,
    records=LONG,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    status=TEXT,
    log=TEXT,
    error_text=TEXT,
    timed_out=BOOLEAN,
    is_last=BOOLEAN,
)
DELIVERIES = columns(
    run_id=TEXT,
    campaign_id=LONG,
    status=TEXT,
    tries=LONG,
    records=LONG,
    file_bytes=LONG,
    log=TEXT,
)
REMOVALS = columns(removal_id=LONG, outcome=TEXT, tries=LONG, records=LONG)
RESULTS = columns(run_id=TEXT, campaign_id=TEXT, status=TEXT, log=TEXT)
REJECTS = columns(LEDGER, reject_reason=TEXT)
SNAPSHOT_REJECTS = columns(SNAPSHOT, reject_reason=TEXT)
SUMMARY = columns(
    RUNS,
    cutoff_date=DATE,
    due_date=DATE,
    exit_code=INT,
    campaigns_total=LONG,
    campaigns_ok=LONG,
    campaigns_ko=LONG,
    inserted_rows=LONG,
    target_table=TEXT,
)
METRICS = columns(
    run_id=TEXT,
    automation=TEXT,
    script=TEXT,
    status=TEXT,
    elapsed=TEXT,
    run_date=TEXT,
    run_time=TEXT,
    run_user=TEXT,
    log_path=TEXT,
    tables=TEXT,
    note=TEXT,
    mode=TEXT,
)
CURRENT_LINKS = columns(
    due_date=DATE,
    campaign_id=LONG,
    account_id=TEXT,
    job_status=TEXT,
    run_id=TEXT,
    collected_at=TIMESTAMP,
)
NOTIFICATIONS = columns(
    run_id=TEXT, recipients=TEXT, subject=TEXT, body=TEXT, log_path=TEXT
)
REMOVAL_PLANS = columns(SNAPSHOT, withdrawn=BOOLEAN)
REMOVAL_OUTCOMES = columns(SNAPSHOT, outcome=TEXT, tries=LONG, removed_at=TIMESTAMP)
AUDIENCE_QUARANTINE = columns(
    due_date=DATE, account_id=TEXT, campaign_id_raw=TEXT, reason=TEXT, copies=LONG
)
QUERY_ROWS = columns(
    page_id=LONG, row_no=LONG, query_id=LONG, account_id=TEXT, campaign_id=LONG
)
QUERY_QUARANTINE = columns(query_id=LONG, reason=TEXT)
REACH_SKETCHES = columns(campaign_id=LONG, due_month=DATE, sketch=BINARY)
CAMPAIGN_VOLUMES = columns(
    due_date=DATE,
    campaign_id=LONG,
    raw_rows=LONG,
    null_accounts=LONG,
    last_loaded_at=TIMESTAMP,
)
DELIVERY_STATES = columns(
    run_id=TEXT,
    campaign_id=LONG,
    attempts=LONG,
    first_success_no=LONG,
    delivery_state=TEXT,
    last_started_at=TIMESTAMP,
)
HOURLY_FAILURES = columns(
    hour_start=TIMESTAMP, attempts=LONG, failures=LONG, raised=LONG, failure_rate=DOUBLE
)
LIVE_SNAPSHOT = columns(
    cutoff_date=DATE,
    account_id=TEXT,
    campaign_id_raw=TEXT,
    due_date=DATE,
    campaign_id=LONG,
)
ATTEMPT_STARTS = columns(
    attempt_id=LONG, run_id=TEXT, campaign_id=LONG, started_at=TIMESTAMP, week=DATE
)
PENDING_LOG_LINES = columns(LOG_LINES, week=DATE)
ENRICHED_LOG_LINES = columns(
    attempt_id=LONG,
    line_no=INT,
    run_id=TEXT,
    campaign_id=LONG,
    logged_at=TIMESTAMP,
    line_text=TEXT,
    week=DATE,
)
