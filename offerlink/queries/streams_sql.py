"""DuckDB reference SQL for the results of the `streams` queries once all input is processed."""

from offerlink.queries.shared_sql import (
    ATTEMPTS_CTE,
    CAMPAIGN_FILES_CTE,
    CLEANED_CTE,
    REQUIRED_FIELDS_NOT_NULL,
    FINAL_OUTCOMES_CTE,
    STATUSES_CTE,
    as_long,
    succeeded,
)

STREAM_CLEAN_AUDIENCE = f"""
WITH {CLEANED_CTE} SELECT cutoff_date, account_id, campaign_id_raw, due_date, campaign_id FROM cleaned
"""

STREAM_CAMPAIGN_SIZES = f"""
SELECT due_date, {as_long("campaign_id_raw")} AS campaign_id, count(*) AS raw_rows,
       count(*) - count(account_id) AS null_accounts, max(loaded_at) AS last_loaded_at
FROM audience_raw GROUP BY due_date, campaign_id
"""

STREAM_DISPATCH_FILES = f"""
WITH {CAMPAIGN_FILES_CTE}, {FINAL_OUTCOMES_CTE}
SELECT run_id, campaign_id,
       coalesce(CASE WHEN csv_text IS NOT NULL THEN status END, 'FALHA') AS status,
       CASE WHEN csv_text IS NULL THEN 0 ELSE coalesce(tries, 1) END AS tries,
       strlen(csv_text) AS file_bytes
FROM campaign_files LEFT JOIN endings USING (campaign_id)
"""

STREAM_LEDGER_APPEND = f"""
WITH {STATUSES_CTE}
SELECT run_id, campaign_id, coalesce(status, 'UNKNOWN') AS job_status,
       count(*) FILTER ({REQUIRED_FIELDS_NOT_NULL}) AS ledger_rows,
       count(*) FILTER (NOT ({REQUIRED_FIELDS_NOT_NULL})) AS rejected_rows
FROM staged_snapshots LEFT JOIN statuses USING (run_id, campaign_id) GROUP BY ALL
"""

STREAM_ATTEMPT_OUTCOMES = f"""
WITH {ATTEMPTS_CTE}
SELECT run_id, campaign_id, count(*) AS attempts, min(attempt_no) FILTER (ok) AS first_success_no,
       CASE WHEN bool_or(ok) THEN 'SUCCEEDED'
            WHEN count(error_text) > 0 OR count(ended_at) FILTER (attempt_no = 50) > 0 THEN 'FALHA'
            ELSE 'PENDING' END AS delivery_state,
       max(started_at) AS last_started_at
FROM attempts WHERE attempt_no <= 50 GROUP BY run_id, campaign_id
"""

STREAM_FAILURE_WINDOWS = f"""
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', started_at))) AS hour_start,
       count(*) AS attempts, count(*) FILTER (NOT {succeeded()}) AS failures,
       count(error_text) AS raised, failures / attempts AS failure_rate
FROM (SELECT DISTINCT * FROM job_attempts WHERE ended_at IS NOT NULL) GROUP BY hour_start
"""

STREAM_ATTEMPT_LOGS = """
SELECT DISTINCT attempt_id, line_no, run_id, campaign_id, logged_at, line_text
FROM job_log_lines JOIN job_attempts USING (attempt_id)
WHERE logged_at BETWEEN started_at AND started_at + INTERVAL 600 SECONDS
"""
