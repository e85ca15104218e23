"""DuckDB reference SQL for the queries in `ledger`."""

from offerlink.queries.shared_sql import (
    RUN_TIMESTAMP,
    REQUIRED_FIELDS_NOT_NULL,
    ACTIVE_LINKS_CTE,
    OFFERS_CTE,
    STATUSES_CTE,
    as_long,
    build_csv_records_cte,
    succeeded,
    parse_json_object,
)

_LINKED_CTE = f"linked AS (SELECT * FROM link_ledger WHERE {succeeded('job_status')})"

_REPLIES_CTE = (
    f"replies AS (SELECT *, {parse_json_object('body')} AS reply FROM insert_replies)"
)

_ACCOUNTING_CTE = f"""{_REPLIES_CTE},
accounting AS (
    SELECT run_id, count(*) AS batches, count(*) - count(reply) AS failed_batches,
           sum(rows_sent)::BIGINT AS sent_rows,
           coalesce(sum(json_array_length(reply, '$.insertErrors')), 0)::BIGINT AS row_errors,
           coalesce(sum(rows_sent) FILTER (reply IS NOT NULL), 0)::BIGINT - row_errors
               AS inserted_rows
    FROM replies GROUP BY run_id
)"""

ATTACH_STATUS = f"""
WITH {STATUSES_CTE}
SELECT staged_snapshots.*, coalesce(status, 'UNKNOWN') AS job_status
FROM staged_snapshots LEFT JOIN statuses USING (run_id, campaign_id)
"""

BUILD_LEDGER_ROWS = f"""
WITH {STATUSES_CTE}
SELECT cutoff_date, due_date, campaign_id, account_id, {RUN_TIMESTAMP} AS collected_at,
       coalesce(status, 'UNKNOWN') AS job_status, run_id, 'AUDIENCE_ENGINE' AS script
FROM staged_snapshots LEFT JOIN statuses USING (run_id, campaign_id)
"""

SPLIT_INVALID_ROWS = """
SELECT *, nullif(concat_ws(',', CASE WHEN cutoff_date IS NULL THEN 'cutoff_date' END,
                                CASE WHEN due_date IS NULL THEN 'due_date' END,
                                CASE WHEN account_id IS NULL THEN 'account_id' END), '')
          AS reject_reason
FROM staged_snapshots
"""

ENSURE_LEDGER = (
    "SELECT run_id, count(*) AS ledger_rows FROM link_ledger GROUP BY run_id"
)

APPEND_LEDGER = f"""
WITH held AS (
    SELECT run_id, count(*) AS n, count(*) FILTER (job_status = 'UNKNOWN') AS unknown_rows
    FROM link_ledger GROUP BY run_id
), incoming AS (SELECT run_id, count(*) AS n FROM staged_snapshots WHERE {REQUIRED_FIELDS_NOT_NULL} GROUP BY run_id)
SELECT run_id,
       CASE WHEN incoming.n IS NULL THEN 'kept' WHEN held.n IS NULL THEN 'added'
            ELSE 'replaced' END AS action,
       coalesce(held.n, 0) AS rows_before, coalesce(incoming.n, held.n) AS rows_after,
       coalesce(incoming.n, unknown_rows) AS unknown_rows
FROM held FULL JOIN incoming USING (run_id)
"""

ASSIGN_BATCHES = """
SELECT campaign_id, batch_no, count(*) AS batch_rows, min(account_id) AS first_account,
       max(account_id) AS last_account
FROM (
    SELECT *, (row_number() OVER (PARTITION BY campaign_id ORDER BY account_id) - 1) // 1000
              AS batch_no
    FROM link_ledger
)
GROUP BY campaign_id, batch_no
"""

BATCH_ACCOUNTING = f"WITH {_ACCOUNTING_CTE} SELECT * FROM accounting"

INSERT_ERROR_REASONS = f"""
WITH {_REPLIES_CTE},
entries AS (
    SELECT run_id, batch_no, unnest(refused) AS entry, generate_subscripts(refused, 1) AS entry_no
    FROM (SELECT *, json_extract(reply, '$.insertErrors[*]') AS refused FROM replies)
), errors AS (SELECT *, unnest(json_extract(entry, '$.errors[*]')) AS fault FROM entries)
SELECT coalesce(fault ->> 'reason', '') AS reason,
       coalesce(fault ->> 'location', '') AS error_location,
       count(DISTINCT (run_id, batch_no, entry_no)) AS refused_rows,
       count(DISTINCT (run_id, batch_no)) AS batches, count(DISTINCT run_id) AS runs
FROM errors GROUP BY ALL
"""

INSERT_LOSS_AUDIT = f"""
WITH {_ACCOUNTING_CTE},
counts AS (
    SELECT run_id, clean_rows, coalesce(sent_rows, 0) AS sent_rows,
           coalesce(inserted_rows, 0) AS acknowledged_rows, coalesce(n, 0) AS stored_rows
    FROM (
        SELECT run_id FROM insert_replies UNION SELECT run_id FROM link_ledger
        UNION SELECT run_id FROM link_runs WHERE clean_rows > 0
    )
    LEFT JOIN link_runs USING (run_id)
    LEFT JOIN accounting USING (run_id)
    LEFT JOIN (SELECT run_id, count(*) AS n FROM link_ledger GROUP BY run_id) USING (run_id)
)
SELECT *, CASE WHEN stored_rows < acknowledged_rows THEN 'lost'
               WHEN stored_rows > acknowledged_rows THEN 'surplus'
               WHEN sent_rows < clean_rows THEN 'unsent' ELSE 'agrees' END AS verdict
FROM counts
"""

MERGE_CURRENT_LINKS = """
SELECT due_date, campaign_id, account_id, job_status, run_id, collected_at FROM link_ledger
QUALIFY row_number() OVER (
    PARTITION BY due_date, campaign_id, account_id
    ORDER BY collected_at DESC, run_id DESC, job_status DESC NULLS LAST
) = 1
"""

REPAIR_LEDGER_STATUS = f"""
WITH {STATUSES_CTE}
SELECT run_id, campaign_id, count(*) AS open_rows, status AS new_status,
       count(*) - count(status) AS still_open
FROM link_ledger LEFT JOIN statuses USING (run_id, campaign_id)
WHERE coalesce(job_status, 'UNKNOWN') = 'UNKNOWN'
GROUP BY run_id, campaign_id, status
"""

PENDING_LINKS = f"""
WITH {OFFERS_CTE}
SELECT due_date, campaign_id, account_id, count(DISTINCT run_id) AS runs_tried,
       max(collected_at) AS last_tried_at
FROM offers LEFT JOIN link_ledger USING (due_date, campaign_id, account_id)
GROUP BY due_date, campaign_id, account_id
HAVING NOT bool_or({succeeded("job_status")})
"""

APPLY_REMOVALS = f"""
WITH {_LINKED_CTE},
carried_out AS (
    SELECT * FROM removal_files
    WHERE removal_id IN (SELECT removal_id FROM job_attempts WHERE {succeeded()})
), {build_csv_records_cte("carried_out", "removal_id, requested_at")},
links AS (SELECT account_id, campaign_id, max(collected_at) AS linked_at FROM linked GROUP BY ALL)
SELECT links.*, removal_id, requested_at AS removed_at
FROM links LEFT JOIN records ON records.account_id = links.account_id AND requested_at > linked_at
QUALIFY row_number() OVER (
    PARTITION BY links.account_id, campaign_id ORDER BY requested_at, removal_id
) = 1
"""

LEDGER_COVERAGE_AUDIT = f"""
WITH {OFFERS_CTE},
entries AS (SELECT DISTINCT due_date, campaign_id, account_id FROM link_ledger)
SELECT due_date, campaign_id, count(o.account_id) AS offers, count(e.account_id) AS entries,
       count(o.account_id || e.account_id) AS matched,
       count(*) FILTER (e.account_id IS NULL) AS not_recorded,
       count(*) FILTER (o.account_id IS NULL) AS not_in_source
FROM offers AS o FULL JOIN entries AS e USING (due_date, campaign_id, account_id)
GROUP BY ALL
"""

WITHDRAWN_LINKS = f"""
WITH {ACTIVE_LINKS_CTE}
SELECT due_date, campaign_id, account_id, linked_at,
       account_id IN (SELECT account_id FROM links WHERE NOT withdrawn) AS holds_valid_link
FROM links WHERE withdrawn
"""

PUBLISH_LEDGER = f"""
SELECT load_no, due_date, count(*) AS ledger_rows, count(DISTINCT run_id) AS runs,
       count(DISTINCT account_id) FILTER ({succeeded("job_status")}) AS linked_accounts
FROM (SELECT *, min(collected_at) OVER (PARTITION BY run_id) AS first_at FROM link_ledger)
JOIN (VALUES (1), (2)) AS loads (load_no)
    ON load_no = 2 OR first_at < TIMESTAMPTZ '2018-12-01 00:00:00+00'
GROUP BY load_no, due_date
"""

REPAIR_LEDGER_BATCHES = f"""
WITH {_REPLIES_CTE},
numbered AS (
    SELECT ledger_outbox.*, {REQUIRED_FIELDS_NOT_NULL} AS valid,
           row_number() OVER (PARTITION BY run_id ORDER BY row_id) - 1 AS n,
           CASE WHEN batch_size BETWEEN 1 AND 1000 THEN batch_size ELSE 1000 END AS size
    FROM ledger_outbox LEFT JOIN run_settings USING (run_id)
), claims AS (
    SELECT run_id, n // size AS batch_no, n % size AS place, valid, coalesce(found, 0) AS found,
           row_number() OVER (entry ORDER BY row_id) AS claim, count(*) OVER entry AS last_claim
    FROM numbered LEFT JOIN (
        SELECT run_id, campaign_id, account_id, count(*) AS found FROM link_ledger GROUP BY ALL
    ) USING (run_id, campaign_id, account_id)
    WINDOW entry AS (PARTITION BY run_id, campaign_id, account_id, valid)
), answers AS (
    SELECT run_id, batch_no, if(reply IS NULL, 'failed', 'accepted') AS answer,
           [{as_long("(item ->> 'index')")} FOR item IN json_extract(reply, '$.insertErrors[*]')]
               AS refused
    FROM replies
)
SELECT run_id, batch_no, count(*) AS batch_rows, count(*) FILTER (NOT valid) AS invalid_rows,
       count(*) FILTER (valid AND claim > found) AS restored_rows,
       sum(if(valid AND claim = last_claim, greatest(found - claim, 0), 0))::BIGINT AS dropped_rows,
       coalesce(any_value(answer), 'unsent') AS reply,
       count(*) FILTER (valid AND claim > found AND answer = 'accepted'
                        AND NOT coalesce(list_contains(refused, place), false)) AS silent_losses
FROM claims LEFT JOIN answers USING (run_id, batch_no) GROUP BY run_id, batch_no
"""

REPEATED_DELIVERIES = f"""
WITH {_LINKED_CTE}
SELECT due_date, campaign_id, account_id, count(DISTINCT run_id) AS runs,
       min(collected_at) AS first_linked_at, max(collected_at) AS last_linked_at
FROM linked GROUP BY due_date, campaign_id, account_id HAVING runs > 1
"""

LEDGER_STATUS_TOTALS = """
SELECT CASE WHEN due_month IS NULL THEN 'all' WHEN campaign_id IS NULL THEN 'month'
            ELSE 'campaign' END AS grain,
       due_month, campaign_id, count(*) AS ledger_rows,
       count(*) FILTER (status = 'SUCCEEDED') AS succeeded_rows,
       count(*) FILTER (status = 'FALHA') AS failed_rows,
       count(*) FILTER (status NOT IN ('SUCCEEDED', 'FALHA')) AS other_rows,
       count(DISTINCT account_id) FILTER (status = 'SUCCEEDED') AS linked_accounts
FROM (
    SELECT *, date_trunc('month', due_date)::DATE AS due_month,
           coalesce(upper(job_status), '') AS status
    FROM link_ledger
)
GROUP BY ROLLUP (due_month, campaign_id)
"""

ACCOUNT_LINK_HISTORY = f"""
WITH {_LINKED_CTE},
islands AS (
    SELECT account_id,
           month_no - row_number() OVER (PARTITION BY account_id ORDER BY month_no) AS island
    FROM (SELECT DISTINCT account_id, year(due_date) * 12 + month(due_date) AS month_no FROM linked)
), streaks AS (
    SELECT account_id, sum(n)::BIGINT AS linked_months, max(n) AS longest_streak
    FROM (SELECT account_id, count(*) AS n FROM islands GROUP BY account_id, island)
    GROUP BY account_id
)
SELECT account_id, min(due_date) AS first_due_date, max(due_date) AS last_due_date,
       count(DISTINCT campaign_id) AS campaigns, linked_months, longest_streak,
       first(campaign_id ORDER BY due_date DESC, campaign_id DESC) AS last_campaign_id
FROM linked JOIN streaks USING (account_id)
GROUP BY account_id, linked_months, longest_streak
"""
