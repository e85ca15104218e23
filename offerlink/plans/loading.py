"""Loading stored warehouse query responses into a typed table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from offerlink.operators.pages import parse_pages, validate_queries, build_typed_table
from offerlink.sources.folders import materialize
from offerlink.sources.workspace import Workspace

# Audience query fields and their target types, which override the types declared in a response.
AUDIENCE_FIELDS = {"ACCOUNT_ID": "STRING", "CAMPAIGN_ID": "INT64"}


def load_query_results(workspace: Workspace, pages: DataFrame) -> DataFrame:
    """Store and return the accounts and campaigns of every complete, valid query.

    To avoid loading a partial audience, the entire query is quarantined if any page is unparseable
    or either required field is missing.
    """
    parsed_pages = materialize(parse_pages(pages), "pages")
    queries = materialize(
        validate_queries(parsed_pages, list(AUDIENCE_FIELDS)), "queries"
    )
    workspace.query_quarantine.replace(
        queries.filter(col("reason").isNotNull()), queries
    )
    return workspace.query_rows.replace(
        build_typed_table(parsed_pages, queries, AUDIENCE_FIELDS), queries
    )
