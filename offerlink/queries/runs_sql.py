"""DuckDB reference SQL for the queries in `runs`."""

from offerlink.queries.shared_sql import STATUSES_CTE, as_date, local, trim_whitespace

_RUNS_CTE = f"""
runs AS (
    SELECT *, {local("started_at")} AS local_start,
           CASE WHEN ended_at IS NULL THEN NULL WHEN errored THEN 1
                WHEN calendar_rows = 0 OR raw_rows = 0 OR clean_rows = 0 THEN 2 ELSE 0 END
               AS exit_code,
           ['SUCESSO', 'FALHA', 'SEM DADOS PARA PROCESSAR'][exit_code + 1] AS status,
           coalesce(cutoff_text, '') = '' AS is_default,
           CASE WHEN is_default THEN local_start::DATE ELSE {as_date("cutoff_text")} END
               AS cutoff_date,
           (epoch_us(ended_at) - epoch_us(started_at)) // 1000000 AS whole_seconds,
           CASE WHEN ended_at >= started_at THEN printf(
               '%02d:%02d:%02d', whole_seconds // 3600, whole_seconds // 60 % 60, whole_seconds % 60
           ) END AS elapsed
    FROM link_runs
)"""

_INSERTED_CTE = (
    "inserted AS (SELECT run_id, count(*) AS n FROM link_ledger GROUP BY run_id)"
)

CLASSIFY_RUNS = f"WITH {_RUNS_CTE} SELECT run_id, exit_code, status FROM runs"

PARSE_CUTOFF_DATE = f"""
WITH {_RUNS_CTE} SELECT run_id, cutoff_date, is_default, cutoff_date IS NOT NULL AS is_valid FROM runs
"""

FILTER_CALENDAR = f"""
WITH {_RUNS_CTE}
SELECT run_id, cutoff_date, seq, due_date_raw FROM runs JOIN cutoff_calendar USING (cutoff_date)
"""

NORMALIZE_DUE_DATE = f"""
SELECT run_id, cutoff_date, {trim_whitespace("due_date_raw")} AS due_text, {as_date("due_text")} AS due_date
FROM ({FILTER_CALENDAR}) QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY seq) = 1
"""

STAMP_RUNS = f"""
WITH {_RUNS_CTE}
SELECT run_id, strftime(local_start, '%Y%m%d_%H%M%S') AS run_stamp,
       strftime(timezone('UTC', ended_at), '%Y-%m-%dT%H:%M:%SZ') AS collected_text,
       count(*) OVER (PARTITION BY run_stamp) AS runs_with_stamp
FROM runs
"""

FORMAT_ELAPSED = f"WITH {_RUNS_CTE} SELECT run_id, elapsed FROM runs"

RUN_SUMMARY = f"""
WITH {_RUNS_CTE}, {STATUSES_CTE}, {_INSERTED_CTE},
tally AS (
    SELECT run_id, count(*) AS total, count(*) FILTER (status = 'SUCCEEDED') AS ok
    FROM statuses GROUP BY run_id
)
SELECT run_id, exit_code, calendar_rows, raw_rows, clean_rows,
       coalesce(total, 0) AS campaigns_total, coalesce(ok, 0) AS campaigns_ok,
       coalesce(total - ok, 0) AS campaigns_ko, coalesce(n, 0) AS inserted_rows
FROM runs LEFT JOIN tally USING (run_id) LEFT JOIN inserted USING (run_id)
"""

REPORT_COUNTS = f"""
WITH {_INSERTED_CTE}
SELECT run_id, coalesce(clean_rows, 0) AS processed_rows, coalesce(n, 0) AS inserted_rows,
       greatest(processed_rows - inserted_rows, 0) AS ignored_rows,
       coalesce(clean_rows::VARCHAR, '-') AS audience_text
FROM link_runs LEFT JOIN inserted USING (run_id) WHERE ended_at IS NOT NULL
"""

RUN_NOTIFICATIONS = f"""
WITH {_RUNS_CTE}
SELECT run_id,
       CASE WHEN exit_code = 0 AND len(named) > 0 THEN array_to_string(named, '; ')
            ELSE 'operators' END AS recipients,
       'campaign_links: ' || status AS subject,
       concat_ws(chr(10), 'Run: ' || run_id, 'Started: ' || strftime(local_start, '%H:%M:%S'),
                 'Ended: ' || strftime({local("ended_at")}, '%H:%M:%S'),
                 'Elapsed: ' || coalesce(elapsed, '-'), 'Audience: ' || audience_text,
                 'Processed: ' || processed_rows, 'Inserted: ' || inserted_rows,
                 'Ignored: ' || ignored_rows) AS body,
       log_path
FROM runs JOIN ({REPORT_COUNTS}) USING (run_id)
LEFT JOIN (
    SELECT run_id, log_path,
           [{trim_whitespace("part")} FOR part IN regexp_split_to_array(success_recipients, '[,;]')
            IF {trim_whitespace("part")} <> ''] AS named
    FROM run_settings
) USING (run_id)
"""

APPEND_RUN_METRICS = f"""
WITH {_RUNS_CTE}
SELECT run_id, 'campaign_links' AS automation, 'AUDIENCE_ENGINE' AS script, status, elapsed,
       strftime(local_start, '%Y-%m-%d') AS run_date, strftime(local_start, '%H:%M:%S') AS run_time,
       run_user, 'cutoff_calendar,audience_raw,link_ledger' AS tables,
       CASE WHEN mode = 'AUTO' THEN 'AUTO'
            ELSE coalesce(nullif({trim_whitespace("run_note")}, ''), 'SOLICITACAO') END AS note,
       mode
FROM (SELECT *, upper(coalesce(run_mode, 'AUTO')) AS mode FROM runs) WHERE ended_at IS NOT NULL
"""

MISSED_CUTOFFS = f"""
WITH {_RUNS_CTE},
counts AS (
    SELECT cutoff_date, count(run_id) AS runs, count(*) FILTER (exit_code = 0) AS good_runs,
           min(started_at) FILTER (exit_code = 0) AS first_good_at
    FROM (SELECT DISTINCT cutoff_date FROM cutoff_calendar WHERE cutoff_date IS NOT NULL)
    LEFT JOIN runs USING (cutoff_date)
    GROUP BY cutoff_date
)
SELECT *, CASE WHEN good_runs > 0 THEN 'done' WHEN runs > 0 THEN 'unsuccessful'
               WHEN cutoff_date < DATE '2019-01-31' THEN 'missed' ELSE 'upcoming' END AS verdict
FROM counts
"""

RUN_HEALTH_DAILY = f"""
WITH {_RUNS_CTE},
counts AS (
    SELECT local_start::DATE AS run_date, count(*) AS runs, count(*) - count(exit_code) AS stopped,
           count(*) FILTER (exit_code = 1) AS failed, count(*) FILTER (exit_code = 2) AS no_data,
           count(*) FILTER (exit_code = 0) AS succeeded
    FROM runs GROUP BY run_date
)
SELECT *, sum(stopped + failed) OVER seven_days / sum(runs) OVER seven_days AS failure_rate_7d
FROM counts
WINDOW seven_days AS (ORDER BY run_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

REPLAY_LINEAGE = """
WITH RECURSIVE descent AS (
    SELECT run_id, run_id AS root_run_id, 0::BIGINT AS depth,
           source_run_id IS NOT NULL AS source_missing
    FROM link_runs
    WHERE source_run_id IS NULL OR source_run_id NOT IN (SELECT run_id FROM link_runs)
    UNION ALL
    SELECT link_runs.run_id, root_run_id, depth + 1, source_missing
    FROM descent JOIN link_runs ON source_run_id = descent.run_id
)
SELECT run_id, root_run_id, depth, source_missing FROM link_runs LEFT JOIN descent USING (run_id)
"""
