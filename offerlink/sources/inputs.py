"""Batch, streaming and SQL readers for the input tables."""

from collections.abc import Iterable, Mapping
from contextlib import suppress
from dataclasses import dataclass, field
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from offerlink import schemas
from offerlink.sources.folders import to_streaming_path
from offerlink.sources.frames import conform_to_schema, require_columns


@dataclass(frozen=True)
class Sources:
    """Reader for the `schemas.INPUTS` tables, each a file or directory `<folder>/<name>.parquet`.

    `overrides` replaces individual tables with DataFrames from another source, such as a catalog
    or a warehouse connector.
    """

    spark: SparkSession
    folder: str
    overrides: Mapping[str, DataFrame] = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        schema = schemas.INPUTS[name]
        if name in self.overrides:
            return conform_to_schema(self.overrides[name], schema, name)
        # The Parquet reader would fill a missing column with nulls, which looks like an empty day.
        require_columns(self.spark.read.parquet(self._path(name)), schema, name)
        return (
            self.spark.read.schema(schema)
            .parquet(self._path(name))
            .selectExpr(schema.names)
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream with its declared schema."""
        schema = schemas.INPUTS[name]
        if name in self.overrides:
            return conform_to_schema(self.overrides[name], schema, name)
        # The schema cannot be validated until the first file has arrived.
        with suppress(AnalysisException):
            require_columns(self.spark.read.parquet(self._path(name)), schema, name)
        # The default maxFileAge silently skips files more than a week older than the newest one.
        reader = self.spark.readStream.schema(schema).option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        stream_df = reader.parquet(to_streaming_path(self.spark, self._path(name)))
        return stream_df.selectExpr(schema.names)

    def query(
        self,
        sql: str,
        tables: Iterable[str],
        parameters: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Run a SQL query over the named tables, binding each `:name` to a typed parameter.

        Parameters are never interpolated into the query, which prevents SQL injection.
        Table names are scoped to this query and do not affect the session's views.
        """
        table_dfs = {name: self.read(name) for name in tables}
        ctes = ", ".join(f"{name} AS (TABLE {{{name}}})" for name in table_dfs)
        escaped_sql = (
            sql.rstrip().removesuffix(";").replace("{", "{{").replace("}", "}}")
        )
        return self.spark.sql(
            f"WITH {ctes} (\n{escaped_sql}\n)", dict(parameters or {}), **table_dfs
        )

    def _path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"
