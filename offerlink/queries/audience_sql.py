"""DuckDB reference SQL for the queries in `audience`."""

from offerlink.queries.shared_sql import (
    CLEANED_CTE,
    CUTOFFS_CTE,
    OFFERS_CTE,
    as_date,
    as_long,
    local,
    trim_whitespace,
)

SOURCE_QUERY = """
SELECT account_id, campaign_id_raw FROM audience_raw WHERE due_date = DATE '2019-02-10'
"""

FIRST_DUE_DATE = f"""
WITH dated AS (
    SELECT *, {as_date("due_text")} AS due_date
    FROM (SELECT *, {trim_whitespace("due_date_raw")} AS due_text FROM cutoff_calendar)
)
SELECT cutoff_date, first(due_text ORDER BY seq) AS due_text,
       first(due_date ORDER BY seq) AS due_date, count(*) AS calendar_rows,
       count(*) - count(dated.due_date) AS bad_rows,
       count(DISTINCT dated.due_date) > 1 AS has_conflict
FROM dated WHERE cutoff_date IS NOT NULL GROUP BY cutoff_date
"""

SELECT_AUDIENCE = f"""
WITH {CUTOFFS_CTE}
SELECT due_date, account_id, campaign_id_raw FROM audience_raw
WHERE due_date = (SELECT due_date FROM cutoffs WHERE cutoff_date = DATE '2019-01-31')
"""

AUDIENCE_FOR_CUTOFF = f"""
WITH {CUTOFFS_CTE}
SELECT cutoff_date, due_date, account_id, campaign_id_raw
FROM cutoffs JOIN audience_raw USING (due_date)
"""

DEDUP_AUDIENCE = (
    "SELECT DISTINCT due_date, account_id, campaign_id_raw FROM audience_raw"
)

CLEAN_CAMPAIGN_IDS = f"""
SELECT due_date, {as_long("campaign_id_raw")} AS campaign_id, account_id
FROM audience_raw WHERE campaign_id IS NOT NULL
"""

STAGE_COUNTS = f"""
WITH {CLEANED_CTE},
raw AS (
    SELECT due_date, count(*) AS raw_rows,
           count(DISTINCT [account_id, campaign_id_raw]) AS distinct_rows
    FROM audience_raw GROUP BY due_date
), clean AS (
    SELECT cutoff_date, count(*) AS clean_rows, count(*) - count(account_id) AS null_accounts,
           count(DISTINCT campaign_id) AS campaigns,
           count(DISTINCT [account_id, campaign_id::VARCHAR]) AS unique_pairs
    FROM cleaned GROUP BY cutoff_date
)
SELECT cutoff_date, due_date, calendar_rows, coalesce(raw_rows, 0) AS raw_rows,
       coalesce(distinct_rows, 0) AS distinct_rows, coalesce(clean_rows, 0) AS clean_rows,
       coalesce(null_accounts, 0) AS null_accounts, coalesce(campaigns, 0) AS campaigns,
       coalesce(unique_pairs, 0) AS unique_pairs
FROM cutoffs LEFT JOIN raw USING (due_date) LEFT JOIN clean USING (cutoff_date)
"""

QUARANTINE_AUDIENCE = f"""
SELECT due_date, account_id, campaign_id_raw,
       CASE WHEN due_date IS NULL THEN 'no_due_date'
            WHEN campaign_id_raw IS NULL THEN 'no_campaign'
            WHEN {as_long("campaign_id_raw")} IS NULL THEN 'bad_campaign'
            WHEN account_id IS NULL THEN 'no_account' END AS reason,
       count(*) AS copies
FROM audience_raw WHERE reason IS NOT NULL GROUP BY ALL
"""

DUE_DATE_COVERAGE = f"""
WITH {CUTOFFS_CTE},
counts AS (
    SELECT due_date, count(cutoff_date) AS cutoffs, count(*) - count(cutoff_date) AS raw_rows,
           count(DISTINCT account_id) AS accounts
    FROM (FROM cutoffs UNION ALL BY NAME FROM audience_raw)
    WHERE due_date IS NOT NULL GROUP BY due_date
)
SELECT *, CASE WHEN cutoffs = 0 THEN 'unreached' WHEN raw_rows = 0 THEN 'no_audience'
               WHEN cutoffs > 1 THEN 'repeated' ELSE 'ok' END AS verdict
FROM counts
"""

LATE_AUDIENCE_PAIRS = f"""
WITH {CUTOFFS_CTE}, {OFFERS_CTE},
timed AS (
    SELECT *, {local("loaded_at")}::DATE - cutoff_date AS days
    FROM cutoffs JOIN offers USING (due_date)
)
SELECT cutoff_date, campaign_id, count(*) AS offers, count(*) FILTER (days > 0) AS late_offers,
       count(*) FILTER (loaded_at IS NULL) AS undated_offers,
       coalesce(max(days) FILTER (days > 0), 0)::INT AS max_days_late
FROM timed GROUP BY cutoff_date, campaign_id
"""

MULTI_CAMPAIGN_ACCOUNTS = f"""
WITH {OFFERS_CTE}
SELECT due_date, account_id, count(*) AS campaigns,
       string_agg(campaign_id::VARCHAR, ',' ORDER BY campaign_id) AS campaign_ids
FROM offers GROUP BY due_date, account_id HAVING count(*) > 1
"""

CAMPAIGN_OVERLAP = f"""
WITH {OFFERS_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY campaign_id) AS invoices FROM offers)
SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, count(*) AS shared,
       a.invoices AS invoices_a, b.invoices AS invoices_b,
       count(*) / (a.invoices + b.invoices - count(*)) AS jaccard
FROM sized AS a JOIN sized AS b USING (due_date, account_id)
WHERE a.campaign_id < b.campaign_id
GROUP BY a.campaign_id, b.campaign_id, a.invoices, b.invoices
"""

AUDIENCE_MONTH_CHANGES = f"""
WITH {OFFERS_CTE},
present AS (
    SELECT DISTINCT campaign_id, account_id, date_trunc('month', due_date)::DATE AS due_month,
           true AS is_member
    FROM offers
), former AS (
    SELECT campaign_id, account_id, (due_month + INTERVAL 1 MONTH)::DATE AS due_month,
           true AS was_member
    FROM present
)
SELECT campaign_id, due_month, count(is_member) AS members,
       count(*) FILTER (is_member AND was_member) AS stayed,
       count(*) FILTER (was_member IS NULL) AS entered,
       count(*) FILTER (is_member IS NULL) AS departed
FROM present FULL JOIN former USING (campaign_id, account_id, due_month)
WHERE due_month <= (SELECT max(due_month) FROM present)
GROUP BY ALL
"""
