"""DuckDB reference SQL for the queries in `pages`."""

from offerlink.queries.shared_sql import as_long, parse_json_object


def _as_double(text: str) -> str:
    number_pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({text}, '{number_pattern}') THEN try_cast({text} AS DOUBLE) END"


def _as_boolean(text: str) -> str:
    return f"CASE lower({text}) WHEN 'true' THEN true WHEN 'false' THEN false END"


def _cell_by_name(field_name: str) -> str:
    return f"cells[list_position(names, '{field_name}')]"


_PAGES_CTE = f"""
stored AS (
    SELECT page_id, query_id, request_token, {parse_json_object("payload")} AS reply
    FROM (SELECT DISTINCT * FROM result_pages)
)"""

_ROWS_CTE = f"""{_PAGES_CTE},
queries AS (
    SELECT query_id, count(reply) < count(*) AS failed,
           first(declared ORDER BY page_id) FILTER (len(declared) > 0) AS fields
    FROM (SELECT *, json_extract(reply, '$.schema.fields[*]') AS declared FROM stored)
    GROUP BY query_id
), result_rows AS (
    SELECT page_id, row_no, query_id, failed, fields,
           [field ->> 'name' FOR field IN fields] AS names,
           CASE WHEN json_type(item, '$.f') = 'ARRAY'
                THEN [cell ->> 'v' FOR cell IN json_extract(item, '$.f[*]')] END AS cells
    FROM (
        SELECT page_id, query_id, unnest(items) AS item, generate_subscripts(items, 1) AS row_no
        FROM (SELECT *, json_extract(reply, '$.rows[*]') AS items FROM stored)
    )
    JOIN queries USING (query_id)
)"""

_CELLS_CTE = f"""{_ROWS_CTE},
decoded AS (
    SELECT page_id, row_no, field_no, query_id, field ->> 'name' AS field_name,
           coalesce(field ->> 'type', 'STRING') AS declared_type, cells[field_no] AS cell,
           CASE WHEN declared_type IN ('INT64', 'INTEGER') THEN 'long'
                WHEN declared_type IN ('FLOAT64', 'FLOAT', 'NUMERIC', 'BIGNUMERIC') THEN 'double'
                WHEN declared_type IN ('BOOL', 'BOOLEAN') THEN 'bool' ELSE 'text' END AS kind,
           CASE WHEN kind = 'long' THEN {as_long("cell")} END AS long_value,
           CASE WHEN kind = 'double' THEN {_as_double("cell")} END AS double_value,
           CASE WHEN kind = 'bool' THEN {_as_boolean("cell")} END AS bool_value,
           CASE WHEN kind = 'text' THEN cell END AS text_value
    FROM (
        SELECT *, unnest(fields) AS field, generate_subscripts(fields, 1) AS field_no
        FROM result_rows
    )
)"""

LOAD_QUERY_RESULTS = f"""
WITH {_ROWS_CTE}
SELECT page_id, row_no, query_id, {_cell_by_name("ACCOUNT_ID")} AS account_id,
       {as_long(_cell_by_name("CAMPAIGN_ID"))} AS campaign_id
FROM result_rows WHERE NOT failed AND list_has_all(names, ['ACCOUNT_ID', 'CAMPAIGN_ID'])
"""

UNION_RESULT_PAGES = f"""
WITH {_ROWS_CTE} SELECT page_id, row_no, query_id, to_json(cells)::VARCHAR AS cells FROM result_rows
"""

DECODE_RESULT_ROWS = f"""
WITH {_CELLS_CTE} SELECT * EXCLUDE (declared_type, cell, kind) FROM decoded
"""

CAST_LOSS_REPORT = f"""
WITH {_CELLS_CTE}
SELECT field_name, declared_type, count(*) AS cells, count(*) - count(cell) AS null_cells,
       count(cell) - count(long_value) - count(double_value) - count(bool_value)
           - count(text_value) AS lost_cells
FROM decoded GROUP BY field_name, declared_type
"""

RESULT_PAGE_AUDIT = f"""
WITH {_PAGES_CTE},
totals AS (
    SELECT *, reply ->> 'totalRows' AS total_text,
           CASE WHEN regexp_full_match(total_text, '[0-9]+')
                THEN try_cast(total_text AS BIGINT) END AS total
    FROM stored
), counts AS (
    SELECT query_id, count(*) AS pages, count(*) - count(reply) AS bad_pages,
           coalesce(sum(json_array_length(reply, '$.rows')), 0)::BIGINT AS received_rows,
           first(total ORDER BY page_id DESC) FILTER (total IS NOT NULL) AS declared_rows
    FROM totals GROUP BY query_id
)
SELECT *, CASE WHEN bad_pages > 0 THEN 'failed' WHEN declared_rows IS NULL THEN 'unfinished'
               WHEN received_rows < declared_rows THEN 'short'
               WHEN received_rows > declared_rows THEN 'long' ELSE 'complete' END AS verdict
FROM counts
"""

FOLLOW_PAGE_TOKENS = f"""
WITH RECURSIVE {_PAGES_CTE},
tokens AS (
    SELECT page_id, query_id, request_token, nullif(reply ->> 'pageToken', '') AS next_token,
           count(*) OVER (PARTITION BY query_id) AS query_pages
    FROM stored
), follows AS (
    SELECT a.page_id AS earlier, b.page_id AS later, a.query_pages
    FROM tokens AS a JOIN tokens AS b ON a.query_id = b.query_id AND a.next_token = b.request_token
), walk AS (
    SELECT page_id, 0::BIGINT AS hops FROM tokens WHERE request_token IS NULL
    UNION
    SELECT later, hops + 1 FROM walk JOIN follows ON page_id = earlier WHERE hops < query_pages
)
SELECT page_id, query_id, hops,
       next_token IS NOT NULL AND page_id NOT IN (SELECT earlier FROM follows) AS next_missing
FROM tokens LEFT JOIN (SELECT page_id, min(hops) AS hops FROM walk GROUP BY page_id) USING (page_id)
"""
