"""DuckDB reference SQL for the expected results of the queries in `staging`."""

from offerlink.queries.shared_sql import (
    CAMPAIGN_FILES_CTE,
    CLEANED_CTE,
    build_csv_records_cte,
)

_FILE_RECORDS_CTE = f"{CAMPAIGN_FILES_CTE}, {build_csv_records_cte('campaign_files', 'run_id, campaign_id')}"

EXTRACT_AUDIENCE = f"""
WITH {CLEANED_CTE}
SELECT cutoff_date, campaign_id, due_date,
       row_number() OVER (PARTITION BY cutoff_date ORDER BY campaign_id) AS ordinal,
       campaign_id || '.csv' AS file_name, count(*) AS snapshot_rows, count(*) AS file_records
FROM cleaned GROUP BY cutoff_date, campaign_id, due_date
"""

AUDIENCE_SNAPSHOT = f"""
WITH {CLEANED_CTE} SELECT cutoff_date, due_date, account_id, campaign_id FROM cleaned
"""

SNAPSHOT_WRITE = f"""
SELECT '20190131_233000' AS run_id, * FROM ({AUDIENCE_SNAPSHOT})
WHERE cutoff_date = DATE '2019-01-31'
"""

SNAPSHOT_READ = """
SELECT replays.run_id, source_run_id, count(saved.run_id) AS snapshot_rows
FROM link_runs AS replays LEFT JOIN staged_snapshots AS saved ON saved.run_id = source_run_id
WHERE is_replay GROUP BY ALL
"""

VERSION_STAGING = f"""
WITH {CLEANED_CTE}
SELECT run_id, count(*) AS snapshot_rows
FROM (
    SELECT run_id FROM staged_snapshots WHERE run_id <> '20190131_233000'
    UNION ALL SELECT '20190131_233000' FROM cleaned
)
GROUP BY run_id
"""

EXPORT_CAMPAIGN_FILES = f"""
WITH {CLEANED_CTE} SELECT cutoff_date, campaign_id, nullif(account_id, '') AS account_id FROM cleaned
"""

DISTINCT_CAMPAIGNS = "SELECT DISTINCT run_id, campaign_id FROM staged_snapshots"

CAMPAIGN_SIZES = f"""
WITH {CLEANED_CTE} SELECT cutoff_date, campaign_id, count(*) AS snapshot_rows FROM cleaned GROUP BY ALL
"""

CAMPAIGN_MANIFEST = """
SELECT run_id, campaign_id, count(*) AS snapshot_rows,
       row_number() OVER (PARTITION BY run_id ORDER BY campaign_id) AS ordinal,
       campaign_id || '.csv' AS file_name
FROM staged_snapshots GROUP BY run_id, campaign_id
"""

READ_CAMPAIGN_FILES = f"""
WITH {_FILE_RECORDS_CTE} SELECT run_id, campaign_id, record_no, account_id FROM records
"""

RECONCILE_EXPORT = f"""
WITH {_FILE_RECORDS_CTE},
expected AS (SELECT run_id, campaign_id, count(*) AS n FROM staged_snapshots GROUP BY ALL),
found AS (
    SELECT run_id, campaign_id, true AS has_file,
           CASE WHEN count(csv_text) > 0 THEN count(record_no) END AS found_records
    FROM campaign_files LEFT JOIN records USING (run_id, campaign_id)
    GROUP BY run_id, campaign_id
)
SELECT run_id, campaign_id, coalesce(n, 0) AS expected_rows, found_records,
       CASE WHEN n IS NULL THEN 'stray' WHEN has_file IS NULL THEN 'missing'
            WHEN found_records IS NULL THEN 'unreadable' WHEN found_records < n THEN 'short'
            WHEN found_records > n THEN 'long' ELSE 'match' END AS verdict
FROM expected FULL JOIN found USING (run_id, campaign_id)
"""

REPAIR_CAMPAIGN_FILES = f"""
WITH {_FILE_RECORDS_CTE},
wanted AS (SELECT run_id, campaign_id, nullif(account_id, '') AS account_id FROM staged_snapshots),
found AS (SELECT run_id, campaign_id, account_id FROM records),
missing AS (
    SELECT run_id, campaign_id, count(*) AS n FROM (FROM wanted EXCEPT ALL FROM found) GROUP BY ALL
), extra AS (
    SELECT run_id, campaign_id, count(*) AS n FROM (FROM found EXCEPT ALL FROM wanted) GROUP BY ALL
)
SELECT run_id, campaign_id, coalesce(missing.n, 0) AS missing_records,
       coalesce(extra.n, 0) AS extra_records,
       CASE WHEN coalesce(missing.n, extra.n) IS NULL THEN 'kept' ELSE 'rebuilt' END AS action
FROM (SELECT DISTINCT run_id, campaign_id FROM wanted)
LEFT JOIN missing USING (run_id, campaign_id)
LEFT JOIN extra USING (run_id, campaign_id)
"""

SNAPSHOT_VERSION_DIFF = """
WITH counts AS (
    SELECT run_id, campaign_id, [account_id] AS account, count(*) AS n
    FROM staged_snapshots GROUP BY ALL
), reruns AS (
    SELECT run_id, source_run_id FROM link_runs
    WHERE run_id IN (SELECT run_id FROM counts) AND source_run_id IN (SELECT run_id FROM counts)
), earlier AS (
    SELECT reruns.run_id, campaign_id, account, n
    FROM reruns JOIN counts ON counts.run_id = source_run_id
), later AS (SELECT counts.* FROM reruns JOIN counts USING (run_id))
SELECT run_id, campaign_id, account[1] AS account_id, coalesce(earlier.n, 0) AS rows_before,
       coalesce(later.n, 0) AS rows_after,
       CASE WHEN earlier.n IS NULL THEN 'added' WHEN later.n IS NULL THEN 'removed'
            ELSE 'recounted' END AS change_kind
FROM earlier FULL JOIN later USING (run_id, campaign_id, account)
WHERE earlier.n IS DISTINCT FROM later.n
"""
