"""Queries that load, decode and audit stored warehouse result pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from offerlink.operators import pages
from offerlink.plans import loading
from offerlink.sources.inputs import Sources
from offerlink.sources.workspace import Workspace


def load_query_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return account and campaign rows from valid query results; quarantine the rest."""
    return loading.load_query_results(
        Workspace.scratch(spark), _read_pages(spark, data_dir)
    )


def union_result_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the rows of all parseable pages, serializing their cells in order as a JSON array."""
    rows = pages.union_pages(pages.parse_pages(_read_pages(spark, data_dir)))
    return rows.withColumn("cells", to_json("cells"))


def cast_by_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the rows of each valid query result to that query's declared schema."""
    return pages.cast_rows(_read_pages(spark, data_dir))


def decode_result_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per result cell, with its field name and value cast to the declared type."""
    return pages.cast_cells(_read_pages(spark, data_dir))


def cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that fail to cast and become null, per field and declared type."""
    return pages.count_cast_failures(_read_pages(spark, data_dir))


def result_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each query's received row count with the total reported by the warehouse."""
    return pages.audit_query_row_counts(_read_pages(spark, data_dir))


def follow_page_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's position in its query's page token chain, and flag missing next pages."""
    return pages.trace_page_tokens(_read_pages(spark, data_dir))


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sources(spark, data_dir).read("result_pages")
