"""Map cutoff dates to invoice due dates using the billing calendar."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, min_by

from offerlink.functions.text import to_date, trim_space


def filter_calendar(calendar: DataFrame, cutoff: date) -> DataFrame:
    """Return the calendar rows for the given cutoff."""
    return calendar.filter(col("cutoff_date") == lit(cutoff))


def normalize_due_dates(calendar: DataFrame) -> DataFrame:
    """Add the trimmed `due_text` and the parsed `due_date`, which is null for invalid dates."""
    due_text = trim_space(col("due_date_raw"))
    return calendar.withColumns({"due_text": due_text, "due_date": to_date(due_text)})


def resolve_cutoffs(calendar: DataFrame) -> DataFrame:
    """Return one row per cutoff, with the due date of its first row by `seq`.

    If that date cannot be parsed, there is no fallback to a later row: guessing would send offers
    to the wrong invoices. `bad_rows` and `has_conflict` show where the calendar needs fixing.
    """
    return (
        normalize_due_dates(calendar.filter(col("cutoff_date").isNotNull()))
        .groupBy("cutoff_date")
        .agg(
            min_by("due_text", "seq").alias("due_text"),
            min_by("due_date", "seq").alias("due_date"),
            count("*").alias("calendar_rows"),
            count_if(col("due_date").isNull()).alias("bad_rows"),
            (~F.min("due_date").eqNullSafe(F.max("due_date"))).alias("has_conflict"),
        )
    )


def get_valid_due_dates(calendar: DataFrame) -> DataFrame:
    """Return `cutoff_date` and `due_date` for every cutoff with a valid due date."""
    return resolve_cutoffs(calendar).select("cutoff_date", "due_date").dropna()


def lookup_due_date(calendar: DataFrame, cutoff: date) -> date | None:
    """Collect a cutoff's due date for use in a pushed-down filter; return None if it has none."""
    row = get_valid_due_dates(filter_calendar(calendar, cutoff)).first()
    return row and row.due_date
