"""DuckDB reference SQL for the queries in `jobs`."""

from offerlink.queries.shared_sql import (
    CAMPAIGN_FILES_CTE,
    CLEANED_CTE,
    RUN_TIMESTAMP,
    REQUIRED_FIELDS_NOT_NULL,
    FINAL_OUTCOMES_CTE,
    ACTIVE_LINKS_CTE,
    STATUSES_CTE,
    build_csv_records_cte,
    succeeded,
)

LINK_CAMPAIGNS = f"""
WITH {CLEANED_CTE}, {FINAL_OUTCOMES_CTE}
SELECT cutoff_date, due_date, campaign_id, account_id, {RUN_TIMESTAMP} AS collected_at,
       coalesce(status, 'FALHA') AS job_status, '20190131_233000' AS run_id,
       'AUDIENCE_ENGINE' AS script
FROM cleaned LEFT JOIN endings USING (campaign_id)
WHERE cutoff_date = DATE '2019-01-31' AND account_id IS NOT NULL
"""

LINK_CAMPAIGNS_BACKFILL = f"""
WITH {CLEANED_CTE}, {FINAL_OUTCOMES_CTE},
counts AS (
    SELECT cutoff_date, count(*) AS clean_rows, count(account_id) AS inserted_rows,
           count(DISTINCT campaign_id) AS total,
           count(DISTINCT campaign_id) FILTER (status = 'SUCCEEDED') AS ok
    FROM cleaned LEFT JOIN endings USING (campaign_id) GROUP BY cutoff_date
), raw AS (SELECT due_date, count(*) AS raw_rows FROM audience_raw GROUP BY due_date)
SELECT cutoff_date, due_date,
       CASE WHEN due_date IS NULL THEN 1 WHEN total IS NULL THEN 2 ELSE 0 END AS exit_code,
       calendar_rows,
       CASE WHEN due_date IS NOT NULL THEN coalesce(raw_rows, 0) END AS raw_rows,
       CASE WHEN due_date IS NOT NULL THEN coalesce(clean_rows, 0) END AS clean_rows,
       coalesce(total, 0) AS campaigns_total, coalesce(ok, 0) AS campaigns_ok,
       coalesce(total - ok, 0) AS campaigns_ko, coalesce(inserted_rows, 0) AS inserted_rows
FROM cutoffs LEFT JOIN counts USING (cutoff_date) LEFT JOIN raw USING (due_date)
"""

REPLAY_CAMPAIGNS = f"""
WITH {CAMPAIGN_FILES_CTE}, {FINAL_OUTCOMES_CTE}
SELECT cutoff_date, due_date, campaign_id, account_id, {RUN_TIMESTAMP} AS collected_at,
       coalesce(CASE WHEN csv_text IS NOT NULL THEN status END, 'FALHA') AS job_status,
       run_id || '_replay' AS run_id, 'AUDIENCE_ENGINE' AS script
FROM staged_snapshots
LEFT JOIN campaign_files USING (run_id, campaign_id)
LEFT JOIN endings USING (campaign_id)
WHERE {REQUIRED_FIELDS_NOT_NULL}
"""

RESUME_STOPPED_RUNS = f"""
WITH {CAMPAIGN_FILES_CTE}, {FINAL_OUTCOMES_CTE},
campaigns AS (
    SELECT run_id, campaign_id, count(*) FILTER ({REQUIRED_FIELDS_NOT_NULL}) AS ledger_rows
    FROM staged_snapshots
    WHERE run_id IN (SELECT run_id FROM link_runs WHERE ended_at IS NULL)
    GROUP BY run_id, campaign_id
), done AS (
    SELECT DISTINCT run_id, campaign_id, true AS kept FROM job_attempts WHERE {succeeded()}
), actions AS (
    SELECT *, CASE WHEN kept THEN 'kept' WHEN csv_text IS NULL THEN 'no_file' ELSE 'sent' END
              AS action
    FROM campaigns
    LEFT JOIN done USING (run_id, campaign_id)
    LEFT JOIN campaign_files USING (run_id, campaign_id)
)
SELECT run_id, campaign_id, action,
       CASE action WHEN 'kept' THEN 'SUCCEEDED' WHEN 'no_file' THEN 'FALHA'
            ELSE coalesce(status, 'FALHA') END AS job_status,
       CASE WHEN action = 'sent' THEN coalesce(tries, 1) ELSE 0 END AS tries, ledger_rows
FROM actions LEFT JOIN endings USING (campaign_id)
"""

DISPATCH_CAMPAIGNS = f"""
WITH {CAMPAIGN_FILES_CTE}, {FINAL_OUTCOMES_CTE}, {build_csv_records_cte("campaign_files", "run_id, campaign_id")},
sent AS (
    SELECT run_id, campaign_id, status, coalesce(tries, 1) AS tries, coalesce(n, 0) AS records, log
    FROM campaign_files
    LEFT JOIN (SELECT run_id, campaign_id, count(*) AS n FROM records GROUP BY ALL)
        USING (run_id, campaign_id)
    LEFT JOIN endings USING (campaign_id)
    WHERE csv_text IS NOT NULL
)
SELECT run_id, campaign_id, coalesce(status, 'FALHA') AS status, coalesce(tries, 0) AS tries,
       records, coalesce(log, '') AS log
FROM (SELECT DISTINCT run_id, campaign_id FROM staged_snapshots)
LEFT JOIN sent USING (run_id, campaign_id)
"""

DISPATCH_REMOVAL = f"""
WITH sendable AS (SELECT * FROM removal_files WHERE file_name <> '' AND csv_text IS NOT NULL),
{build_csv_records_cte("sendable", "removal_id")},
answers AS (
    SELECT removal_id, attempt_no, bool_or({succeeded()}) AS ok,
           count(attempt_id) = 0 OR count(error_text) > 0 AS raised
    FROM (SELECT removal_id, unnest(range(1, 51)) AS attempt_no FROM sendable)
    LEFT JOIN job_attempts USING (removal_id, attempt_no)
    GROUP BY removal_id, attempt_no
), sent AS (
    SELECT removal_id, min(attempt_no) AS tries, arg_min(ok, attempt_no) AS ok
    FROM answers WHERE ok OR raised OR attempt_no = 50 GROUP BY removal_id
)
SELECT removal_id, CASE WHEN ok THEN 'SUCCEEDED' WHEN NOT ok THEN 'FALHA' ELSE 'SKIPPED' END
                   AS outcome,
       coalesce(tries, 0) AS tries, CASE WHEN ok IS NOT NULL THEN coalesce(n, 0) END AS records
FROM removal_files
LEFT JOIN sent USING (removal_id)
LEFT JOIN (SELECT removal_id, count(*) AS n FROM records GROUP BY ALL) USING (removal_id)
"""

RECORD_LEDGER = f"""
WITH {STATUSES_CTE}
SELECT cutoff_date, due_date, campaign_id, account_id, {RUN_TIMESTAMP} AS collected_at,
       coalesce(status, 'UNKNOWN') AS job_status, run_id, 'AUDIENCE_ENGINE' AS script
FROM staged_snapshots LEFT JOIN statuses USING (run_id, campaign_id)
WHERE {REQUIRED_FIELDS_NOT_NULL}
"""

ENFORCE_TRY_TIMEOUT = f"""
WITH {CAMPAIGN_FILES_CTE},
answers AS (
    SELECT *, greatest(coalesce(epoch_us(ended_at) - epoch_us(started_at), 600000001), 0) AS took
    FROM job_attempts
    QUALIFY row_number() OVER (
        PARTITION BY run_id, campaign_id, attempt_no ORDER BY attempt_id DESC
    ) = 1
), possible AS (
    SELECT run_id, campaign_id, attempt_no, coalesce(took > 600000000, false) AS timed_out,
           least(coalesce(took, 0), 600000000) // 1000 AS millis,
           NOT timed_out AND {succeeded()} AS ok,
           attempt_no = 50 OR ok OR attempt_id IS NULL
               OR (NOT timed_out AND error_text IS NOT NULL) AS ends
    FROM (
        SELECT run_id, campaign_id, unnest(range(1, 51)) AS attempt_no
        FROM campaign_files WHERE csv_text IS NOT NULL
    ) LEFT JOIN answers USING (run_id, campaign_id, attempt_no)
), made AS (
    FROM possible
    QUALIFY attempt_no <= min(attempt_no) FILTER (ends) OVER (PARTITION BY run_id, campaign_id)
)
SELECT run_id, campaign_id, if(bool_or(ok), 'SUCCEEDED', 'FALHA') AS status, count(*) AS tries,
       count(*) FILTER (timed_out) AS timeouts, sum(millis)::BIGINT AS waited_ms
FROM made GROUP BY run_id, campaign_id
"""

REMOVE_WITHDRAWN_LINKS = f"""
WITH {ACTIVE_LINKS_CTE}, {FINAL_OUTCOMES_CTE}
SELECT due_date, campaign_id, account_id,
       CASE WHEN withdrawn THEN 'removed' WHEN status = 'SUCCEEDED' THEN 'relinked'
            ELSE 'relink_failed' END AS outcome,
       if(withdrawn, 0, coalesce(tries, 1)) AS tries
FROM links LEFT JOIN endings USING (campaign_id)
WHERE account_id <> '' AND account_id IN (SELECT account_id FROM links WHERE withdrawn)
"""
