"""Fixed dates and timestamps that make the built-in queries reproducible."""

from datetime import date, datetime, timezone

from offerlink.context import RunContext

# This UTC timestamp falls on 31 January in Sao Paulo local time.
CONTEXT = RunContext(clock=datetime(2019, 2, 1, 1, 30, tzinfo=timezone.utc))
DUE_DATE = date(2019, 2, 10)
SCORING_START = datetime(2018, 12, 1, tzinfo=timezone.utc)
FORECAST_START = date(2019, 5, 1)
FIRST_LOAD_BEFORE = datetime(2018, 12, 1, tzinfo=timezone.utc)
