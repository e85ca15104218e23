"""Selection, cleaning and reporting queries for the cutoff calendar and source audience."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from offerlink.operators import audience, audience_reports, calendar
from offerlink.queries.defaults import CONTEXT, DUE_DATE
from offerlink.sources.inputs import Sources
from offerlink.sources.workspace import Workspace


def source_query(
    spark: SparkSession, data_dir: str, due_date: date = DUE_DATE
) -> DataFrame:
    """Fetch the source rows for one due date using a parameterized SQL query."""
    return Sources(spark, data_dir).query(
        "SELECT account_id, campaign_id_raw FROM audience_raw WHERE due_date = :due_date",
        tables=["audience_raw"],
        parameters={"due_date": due_date},
    )


def first_due_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each cutoff's due date and report unparseable or conflicting calendar rows."""
    return calendar.resolve_cutoffs(Sources(spark, data_dir).read("cutoff_calendar"))


def select_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw audience rows for today's run."""
    sources = Sources(spark, data_dir)
    due_date = calendar.lookup_due_date(
        sources.read("cutoff_calendar"), CONTEXT.local_clock.date()
    )
    return audience.filter_by_due_date(sources.read("audience_raw"), due_date).select(
        audience.PAIR_KEY
    )


def audience_for_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw audience rows for all cutoffs."""
    sources = Sources(spark, data_dir)
    cutoff_audience = audience.join_cutoffs(
        sources.read("audience_raw"), _read_due_dates(sources)
    )
    return cutoff_audience.select("cutoff_date", *audience.PAIR_KEY)


def dedup_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the audience by due date, account id and raw campaign id."""
    return audience.deduplicate_pairs(Sources(spark, data_dir).read("audience_raw"))


def clean_campaign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw campaign ids as integers and drop the rows that fail to parse."""
    cleaned = audience.clean_campaign_ids(Sources(spark, data_dir).read("audience_raw"))
    return cleaned.select(audience.OFFER_KEY)


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the row count after each cleaning stage for every cutoff."""
    sources = Sources(spark, data_dir)
    cutoffs = calendar.resolve_cutoffs(sources.read("cutoff_calendar"))
    return audience.stage_counts(sources.read("audience_raw"), cutoffs)


def quarantine_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return invalid source rows, with the reason each cannot enter the ledger."""
    invalid_rows = audience.find_invalid_rows(
        Sources(spark, data_dir).read("audience_raw")
    )
    return Workspace.scratch(spark).quarantine.replace(invalid_rows)


def due_date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag due dates that have no cutoff, multiple cutoffs or an empty audience."""
    sources = Sources(spark, data_dir)
    return audience_reports.due_date_coverage(
        sources.read("audience_raw"), _read_due_dates(sources)
    )


def late_audience_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving offers that missed their cutoff's run."""
    sources = Sources(spark, data_dir)
    return audience_reports.late_offers(
        sources.read("audience_raw"), _read_due_dates(sources)
    )


def multi_campaign_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts that are offered multiple campaigns for the same invoice."""
    return audience_reports.multi_campaign_accounts(
        Sources(spark, data_dir).read("audience_raw")
    )


def campaign_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the invoice overlap and Jaccard similarity between pairs of campaigns."""
    return audience_reports.campaign_overlap(
        Sources(spark, data_dir).read("audience_raw")
    )


def audience_month_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts that enter, stay in and leave each campaign per month."""
    return audience_reports.monthly_membership_changes(
        Sources(spark, data_dir).read("audience_raw")
    )


def _read_due_dates(sources: Sources) -> DataFrame:
    return calendar.get_valid_due_dates(sources.read("cutoff_calendar"))
