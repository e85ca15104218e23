"""Tests that each built-in query with an exact result matches its reference SQL in rows and schema."""

from importlib import import_module

import duckdb
import pytest

from offerlink import schemas
from offerlink.queries import discover_queries

# These queries have no unique correct result or cannot be expressed in SQL. Other tests cover them.
QUERIES_WITHOUT_SQL = {
    "approx_attempt_durations",
    "approx_campaign_reach",
    "approx_frequent_accounts",
    "attempt_failure_model",
    "audience_size_forecast",
    "cast_by_schema",
    "job_duration_model",
    "ledger_insert_requests",
    "log_message_templates",
}


@pytest.mark.parametrize(
    "name", sorted(discover_queries().keys() - QUERIES_WITHOUT_SQL)
)
def test_query_matches_sql(spark, data_dir, name):
    query = discover_queries()[name]
    reference_sql = getattr(import_module(f"{query.__module__}_sql"), name.upper())
    with duckdb.connect() as conn:
        for name in schemas.INPUTS:
            conn.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        conn.sql(f"CREATE TABLE expected AS {reference_sql}")
        conn.register("returned", query(spark, data_dir).toArrow())
        conn.sql("CREATE TABLE actual AS FROM returned")

        def fetch_rows(sql: str) -> list[tuple]:
            return conn.sql(sql).fetchall()

        schema_sql = "SELECT column_name, column_type FROM (DESCRIBE {})"
        assert fetch_rows(schema_sql.format("actual")) == fetch_rows(
            schema_sql.format("expected")
        )
        assert fetch_rows("FROM actual EXCEPT ALL FROM expected") == []
        assert fetch_rows("FROM expected EXCEPT ALL FROM actual") == []
