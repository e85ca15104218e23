"""Job statuses and run outcomes."""

from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, upper, when

from offerlink.functions.text import trim_space

# Job statuses returned by the runner and stored in the ledger.
SUCCEEDED = "SUCCEEDED"
FAILED = "FALHA"
UNKNOWN = "UNKNOWN"


class ExitCode(IntEnum):
    """The exit code of a run. Failed campaigns and rejected rows do not fail the run."""

    SUCCESS = 0
    FAILURE = 1
    NO_DATA = 2


# Run outcome labels used in metrics and reports.
OUTCOME_LABELS = {
    ExitCode.SUCCESS: "SUCESSO",
    ExitCode.FAILURE: "FALHA",
    ExitCode.NO_DATA: "SEM DADOS PARA PROCESSAR",
}


def has_status(status: Column, expected: str) -> Column:
    """Check whether the upper-cased status equals `expected`. Null-safe; does not trim."""
    return upper(status).eqNullSafe(expected)


def is_success(status: Column) -> Column:
    """The one success test. It asks for equality, so `NOT SUCCEEDED` is a failure."""
    return has_status(status, SUCCEEDED)


def status_from_flag(succeeded: Column) -> Column:
    """Map a success flag to a job status, treating null as a failure."""
    return when(succeeded, SUCCEEDED).otherwise(FAILED)


def normalize_status(status: Column) -> Column:
    """Trim and upper-case the status, treating null as an empty string."""
    return upper(trim_space(coalesce(status, lit(""))))


def outcome_label(exit_code: Column) -> Column:
    """Map an exit code to its outcome label."""
    return get(lit([OUTCOME_LABELS[code] for code in ExitCode]), exit_code)
