"""Shared DuckDB SQL expressions and CTEs."""

RUN_TIMESTAMP = "TIMESTAMPTZ '2019-02-01 01:30:00+00'"
REQUIRED_FIELDS_NOT_NULL = (
    "cutoff_date IS NOT NULL AND due_date IS NOT NULL AND account_id IS NOT NULL"
)


def as_long(text: str) -> str:
    """Return SQL that casts a string to a 64-bit integer, or null if invalid."""
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS BIGINT) END"


def as_date(text: str) -> str:
    """Return SQL that parses a year-month-day string as a date, or null if invalid."""
    matches_format = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9][0-9]?-[0-9][0-9]?')"
    return f"CASE WHEN {matches_format} AND {text} NOT LIKE '0000%' THEN try_cast({text} AS DATE) END"


def trim_whitespace(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return rf"regexp_replace({text}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def succeeded(status: str = "status") -> str:
    """Return a null-safe SQL predicate that checks for SUCCEEDED, ignoring case."""
    return f"coalesce(upper({status}) = 'SUCCEEDED', false)"


def local(timestamp: str) -> str:
    """Return SQL that converts a timestamp to local time in America/Sao_Paulo."""
    return f"timezone('America/Sao_Paulo', {timestamp})"


def parse_json_object(body: str) -> str:
    """Return SQL that parses a response body as a JSON object; null if invalid or not HTTP 200."""
    parsed = f"try_cast({body} AS JSON)"
    return f"CASE WHEN http_status = 200 AND json_type({parsed}) = 'OBJECT' THEN {parsed} END"


def build_csv_records_cte(files_table: str, key_columns: str) -> str:
    """Build the `records` CTE, which parses CSV text and rejoins multiline quoted fields."""
    return f"""
lines AS (
    SELECT {key_columns}, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no,
           len(parts) AS last_line
    FROM (SELECT {key_columns}, string_split(csv_text, chr(10)) AS parts FROM {files_table})
), opened AS (
    SELECT *, coalesce(sum(length(line) - length(replace(line, '"', ''))) OVER (
        PARTITION BY {key_columns} ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0) % 2 = 0 AS starts_record
    FROM lines
), joined AS (
    SELECT {key_columns}, record_no, string_agg(line, chr(10) ORDER BY line_no) AS record,
           max(line_no) = max(last_line) AS is_rest
    FROM (
        SELECT *, count(*) FILTER (starts_record) OVER (PARTITION BY {key_columns} ORDER BY line_no)
                  AS record_no
        FROM opened
    )
    GROUP BY {key_columns}, record_no
), records AS (
    SELECT {key_columns}, record_no,
           nullif(CASE WHEN bare LIKE '"%"' THEN replace(bare[2:-2], '""', '"') ELSE bare END, '')
               AS account_id
    FROM (
        SELECT *, CASE WHEN ends_with(record, chr(13)) THEN record[:-2] ELSE record END AS bare
        FROM joined WHERE NOT (is_rest AND record = '')
    )
)"""


CUTOFFS_CTE = f"""
cutoffs AS (
    SELECT cutoff_date, {as_date(trim_whitespace("due_date_raw"))} AS due_date,
           count(*) OVER (PARTITION BY cutoff_date) AS calendar_rows
    FROM cutoff_calendar
    WHERE cutoff_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cutoff_date ORDER BY seq) = 1
)"""

CLEANED_CTE = f"""{CUTOFFS_CTE},
pairs AS (
    SELECT DISTINCT due_date, account_id, campaign_id_raw,
           {as_long("campaign_id_raw")} AS campaign_id
    FROM audience_raw
), cleaned AS (
    SELECT cutoff_date, pairs.* FROM cutoffs JOIN pairs USING (due_date)
    WHERE campaign_id IS NOT NULL
)"""

OFFERS_CTE = f"""
offers AS (
    SELECT due_date, campaign_id, account_id, min(loaded_at) AS loaded_at
    FROM (SELECT *, {as_long("campaign_id_raw")} AS campaign_id FROM audience_raw)
    WHERE due_date IS NOT NULL AND campaign_id IS NOT NULL AND account_id IS NOT NULL
    GROUP BY ALL
)"""

CAMPAIGN_FILES_CTE = """
campaign_files AS (
    SELECT * FROM (SELECT *, try_cast(file_name[:-5] AS BIGINT) AS campaign_id FROM staged_files)
    WHERE file_name = campaign_id || '.csv'
)"""

# Final delivery outcome per campaign, based on the recorded runner responses.
# A campaign with no recorded response raises on the first attempt.
FINAL_OUTCOMES_CTE = f"""
endings AS (
    SELECT campaign_id, attempt_no AS tries,
           CASE WHEN {succeeded()} THEN 'SUCCEEDED' ELSE 'FALHA' END AS status,
           CASE WHEN {succeeded()} THEN coalesce(log_text, '') ELSE '' END AS log,
           answered IS NULL AS raised
    FROM (
        SELECT campaign_id, unnest(range(1, 51)) AS attempt_no
        FROM (SELECT DISTINCT campaign_id FROM runner_replies)
    )
    LEFT JOIN (SELECT *, true AS answered FROM runner_replies) AS reply
        USING (campaign_id, attempt_no)
    WHERE answered IS NULL OR {succeeded("reply.status")} OR attempt_no = 50
    QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY attempt_no) = 1
)"""

ATTEMPTS_CTE = f"""
attempts AS (
    SELECT DISTINCT *, {succeeded()} AS ok FROM job_attempts
    WHERE run_id IS NOT NULL AND campaign_id IS NOT NULL
)"""

STATUSES_CTE = f"""{ATTEMPTS_CTE},
statuses AS (
    SELECT run_id, campaign_id, CASE WHEN bool_or(ok) THEN 'SUCCEEDED' ELSE 'FALHA' END AS status
    FROM attempts WHERE attempt_no <= 50 GROUP BY run_id, campaign_id
)"""

ACTIVE_LINKS_CTE = f"""{OFFERS_CTE},
carried_out AS (
    SELECT * FROM removal_files
    WHERE removal_id IN (SELECT removal_id FROM job_attempts WHERE {succeeded()})
), {build_csv_records_cte("carried_out", "removal_id, requested_at")},
all_links AS (
    SELECT due_date, campaign_id, account_id, max(collected_at) AS linked_at
    FROM link_ledger WHERE {succeeded("job_status")} GROUP BY ALL
), links AS (
    SELECT all_links.*, coalesce(all_links.due_date IN (SELECT due_date FROM audience_raw), false)
                        AND offers.due_date IS NULL AS withdrawn
    FROM all_links LEFT JOIN offers USING (due_date, campaign_id, account_id)
    WHERE NOT EXISTS (
        FROM records WHERE records.account_id = all_links.account_id AND requested_at > linked_at
    )
)"""
