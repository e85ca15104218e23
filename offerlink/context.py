"""Run metadata: the id, start time and user of a job run."""

from dataclasses import dataclass, field
from datetime import datetime, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import lit

from offerlink.functions.clock import LOCAL_ZONE


@dataclass(frozen=True)
class RunContext:
    """Metadata for a single run. The run id, run date and timestamps all derive from `clock`.

    `run_id` defaults to the local start time, e.g. `20190131_233000`. Runs that may start within
    the same second need explicit, unique ids. Passing an earlier run's id restarts that run.

    Success notifications go to `success_recipients`, a comma- or semicolon-separated list. All
    other outcomes go to `operators`, as do successes when no recipients are set.
    """

    clock: datetime = field(default_factory=lambda: datetime.now(timezone.utc))
    run_id: str = ""
    zone: str = LOCAL_ZONE
    automation: str = "campaign_links"
    script: str = "AUDIENCE_ENGINE"
    user: str | None = None
    mode: str | None = None
    note: str | None = None
    log_folder: str = "logs"
    success_recipients: str | None = None
    operators: str = "operators"

    def __post_init__(self) -> None:
        if self.clock.tzinfo is None:
            raise ValueError("The clock needs a time zone")
        if not self.run_id:
            object.__setattr__(self, "run_id", f"{self.local_clock:%Y%m%d_%H%M%S}")

    @property
    def local_clock(self) -> datetime:
        """The run timestamp in the run's time zone."""
        return self.clock.astimezone(ZoneInfo(self.zone))

    @property
    def log_path(self) -> str:
        """The path of this run's log file."""
        return f"{self.log_folder}/{self.local_clock:%Y-%m-%d}/{self.run_id}.log"

    @property
    def collected_at(self) -> Column:
        """The run timestamp as a literal column, truncated to seconds to match the ledger."""
        return lit(self.clock.replace(microsecond=0))
