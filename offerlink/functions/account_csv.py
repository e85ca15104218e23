"""The account CSV format: one account per record, no header, named `<campaign_id>.csv`.

Records are terminated by an unquoted line feed, which is optional after the last record. Blank
lines count as records. Commas are not delimiters, since the file has only one column.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    substring,
    when,
)

from offerlink.functions.text import is_blank, to_long

# Possessive quantifiers keep matching linear and avoid a JVM stack overflow on long records.
_RECORD_PATTERN = r'(?!\z)((?:[^"\n]++|"[^"]*+"?)*+)\n?'
_CAMPAIGN_FILE_PATTERN = r"\A(0|-?[1-9][0-9]*+)\.csv\z"


def split_records(csv_text: Column) -> Column:
    """Split CSV text into records, preserving order and quoting. An unclosed quote runs to EOF."""
    return regexp_extract_all(csv_text, lit(_RECORD_PATTERN), 1)


def count_records(csv_text: Column) -> Column:
    """Count the records in CSV text. Return null for null input."""
    return regexp_count(csv_text, lit(_RECORD_PATTERN)).cast("long")


def decode_account(record: Column) -> Column:
    """Strip a record's trailing carriage return and unquote the account. Return null if empty."""
    line = when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )
    is_quoted = line.startswith('"') & line.endswith('"') & (line != '"')
    unquoted = replace(substring(line, 2, length(line) - 2), lit('""'), lit('"'))
    return when(line.isin("", '""'), None).when(is_quoted, unquoted).otherwise(line)


def encode_account(account: Column) -> Column:
    """Encode an account as a CSV record with no line terminator. Null and empty become `""`."""
    quoted = concat(lit('"'), replace(account, lit('"'), lit('""')), lit('"'))
    return (
        when(is_blank(account), '""')
        .when(account.rlike(r'[",\r\n]'), quoted)
        .otherwise(account)
    )


def campaign_file_name(campaign_id: Column) -> Column:
    """Return the CSV file name for a campaign."""
    return concat(campaign_id.cast("string"), lit(".csv"))


def campaign_of_file(file_name: Column) -> Column:
    """Parse the campaign id from a file name. Return null if not canonical, e.g. `04107.csv`."""
    return to_long(regexp_extract(file_name, _CAMPAIGN_FILE_PATTERN, 1))
