"""DuckDB reference SQL for the queries in `deliveries`."""

from offerlink.queries.shared_sql import (
    ATTEMPTS_CTE,
    FINAL_OUTCOMES_CTE,
    STATUSES_CTE,
    succeeded,
    trim_whitespace,
)

_LOGS_CTE = """
logs AS (
    SELECT attempt_id, string_agg(coalesce(line_text, ''), chr(10) ORDER BY line_no) AS log
    FROM (SELECT DISTINCT * FROM job_log_lines) GROUP BY attempt_id
)"""

_RESOLVED_CTE = f"""{ATTEMPTS_CTE},
resolved AS (
    SELECT run_id, campaign_id, max_attempts,
           CASE WHEN ok THEN 'SUCCEEDED' ELSE 'FALHA' END AS status,
           attempt_no AS attempts_used, attempt_id
    FROM (
        SELECT *, unnest([3, 50]) AS max_attempts
        FROM (SELECT *, row_number() OVER (ORDER BY attempt_no, attempt_id) AS turn FROM attempts)
    )
    WHERE attempt_no <= max_attempts
    QUALIFY row_number() OVER (
        PARTITION BY run_id, campaign_id, max_attempts
        ORDER BY ok DESC, CASE WHEN ok THEN turn ELSE -turn END
    ) = 1
)"""

RESOLVE_ATTEMPTS = f"WITH {_RESOLVED_CTE} SELECT * FROM resolved"

TALLY_OUTCOMES = f"""
WITH {STATUSES_CTE}
SELECT run_id, count(*) AS campaigns_total, count(*) FILTER (status = 'SUCCEEDED') AS campaigns_ok,
       count(*) FILTER (status = 'FALHA') AS campaigns_ko
FROM statuses GROUP BY run_id
"""

COLLECT_JOB_LOGS = f"WITH {_LOGS_CTE} SELECT * FROM logs"

EXPORT_RESULTS = f"""
WITH {_RESOLVED_CTE}, {_LOGS_CTE}
SELECT run_id, campaign_id::VARCHAR AS campaign_id, status,
       coalesce(CASE WHEN status = 'SUCCEEDED' THEN log END, '') AS log
FROM resolved LEFT JOIN logs USING (attempt_id) WHERE max_attempts = 50
"""

NORMALIZE_STATUS = f"""
SELECT DISTINCT attempt_id, upper({trim_whitespace("coalesce(status, '')")}) AS status_text,
       contains(status_text, 'SUCCEEDED') AS mentions_success,
       status_text = 'SUCCEEDED' AS equals_success, {succeeded()} AS counts_as_ok
FROM job_attempts
"""

CAMPAIGN_RELIABILITY = f"""
WITH {ATTEMPTS_CTE}
SELECT campaign_id, count(*) AS attempts, count(DISTINCT run_id) AS deliveries,
       count(DISTINCT run_id) FILTER (ok AND attempt_no = 1) AS first_try_ok,
       count(DISTINCT run_id) FILTER (ok AND attempt_no <= 50) AS delivered_ok,
       delivered_ok / deliveries AS success_rate,
       coalesce(sum(epoch_us(ended_at) - epoch_us(started_at))
                FILTER (NOT ok AND ended_at > started_at), 0) / 1e6 AS failed_seconds
FROM attempts GROUP BY campaign_id
"""

DISPATCH_CONCURRENCY_AUDIT = """
WITH ran AS (
    SELECT DISTINCT * FROM job_attempts WHERE run_id IS NOT NULL AND ended_at > started_at
), starts AS (
    SELECT a.run_id, a.attempt_id, a.started_at, count(*) AS running
    FROM ran AS a JOIN ran AS b
        ON a.run_id = b.run_id AND b.started_at <= a.started_at AND a.started_at < b.ended_at
    GROUP BY ALL
)
SELECT run_id, count(*) AS attempts, max(running) AS peak_running,
       first(started_at ORDER BY running DESC, started_at) AS peak_at,
       max(running) > 5 AS over_limit
FROM starts GROUP BY run_id
"""

RETRY_ROUNDS = f"""
WITH {FINAL_OUTCOMES_CTE},
tried AS (
    SELECT n, coalesce(tries, 1) AS last_try, status = 'SUCCEEDED' AS ok,
           coalesce(raised, true) AS gave_up, unnest(range(1, coalesce(tries, 1) + 1)) AS round_no
    FROM (SELECT run_id, campaign_id, count(*) AS n FROM staged_snapshots GROUP BY ALL)
    LEFT JOIN endings USING (campaign_id)
), counts AS (
    SELECT round_no, count(*) AS tried, count(*) FILTER (round_no = last_try AND ok) AS succeeded,
           count(*) FILTER (round_no = last_try AND gave_up) AS raised,
           coalesce(sum(n) FILTER (round_no = last_try AND ok), 0) AS gained
    FROM tried GROUP BY round_no
)
SELECT round_no::INT AS round_no, tried, succeeded, raised, tried - succeeded - raised AS pending,
       sum(gained) OVER (ORDER BY round_no)::BIGINT AS linked_rows
FROM counts
"""
