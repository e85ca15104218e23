"""Test helpers for building small tables and collecting results."""

import json
import time
from collections import Counter
from datetime import date, datetime, timezone
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offerlink import RetryPolicy, Runner, schemas


def day(text: str) -> date:
    """Parse an ISO 8601 date."""
    return date.fromisoformat(text)


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 timestamp as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def create_arrow_table(schema: StructType, rows) -> pa.Table:
    """Create an Arrow table from dicts or tuples of the leading columns. Omitted columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark: SparkSession, schema: StructType | str, rows) -> DataFrame:
    """Create a DataFrame from rows and a StructType or DDL schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_tables(folder: Path, **rows) -> str:
    """Write every input table to the folder as Parquet and return the folder's path."""
    for name, schema in schemas.INPUTS.items():
        pq.write_table(
            create_arrow_table(schema, rows.pop(name, [])), folder / f"{name}.parquet"
        )
    assert not rows, f"no such input table: {list(rows)}"
    return str(folder)


def values(rows: DataFrame, *columns) -> list[tuple]:
    """Collect the rows as tuples, preserving order, with timestamps in UTC."""
    table = (rows.select(*columns) if columns else rows).toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def to_multiset(rows: DataFrame, *columns) -> Counter:
    """Collect the rows as a Counter of tuples for order-independent comparisons."""
    return Counter(values(rows, *columns))


def get_physical_plan(rows: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )


class CallLog:
    """Records handler calls on disk so tests can inspect calls made in Python workers."""

    def __init__(self, folder: Path):
        self.folder = folder
        folder.mkdir()

    def runner(
        self,
        response_fn=None,
        seconds: float = 0,
        max_attempts: int = 3,
        **runner_kwargs,
    ) -> Runner:
        """Create a runner whose calls take `seconds` and return `response_fn`'s result (default: success)."""
        folder = self.folder

        def handler(delivery):
            start_time = time.time()
            time.sleep(seconds)
            part_files = (
                sorted(Path(delivery.folder).iterdir()) if delivery.folder else []
            )
            content = delivery.csv_text or "".join(
                part_file.read_text() for part_file in part_files
            )
            call = delivery._asdict() | {
                "began": start_time,
                "ended": time.time(),
                "content": content,
            }
            (folder / uuid4().hex).write_text(json.dumps(call))
            return response_fn(delivery) if response_fn else ("SUCCEEDED", "done")

        return Runner(
            handler, RetryPolicy(max_attempts, pause_seconds=0), **runner_kwargs
        )

    @property
    def calls(self) -> list[dict]:
        """All recorded calls, sorted by start time."""
        calls = [json.loads(file.read_text()) for file in self.folder.iterdir()]
        return sorted(calls, key=lambda call: call["began"])

    def count(self, field: str) -> Counter:
        """Count the recorded calls by the value of `field`."""
        return Counter(call[field] for call in self.calls)
