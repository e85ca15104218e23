"""Output tables with atomic commits that are safe to rewrite."""

from collections.abc import Callable, Collection, Sequence
from datetime import date
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, timestamp_micros
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from offerlink.sources import folders
from offerlink.sources.frames import conform_to_schema, create_empty_df


class _Load(NamedTuple):
    """Identifier of a single write. Load names sort in write order."""

    number: str
    kind: str
    nonce: str
    batch: str = ""

    @property
    def name(self) -> str:
        return "-".join(part for part in self if part)


class Table:
    """An append-only Parquet dataset in which a key's latest load supersedes its older rows.

    Each write goes to a new directory, `rows/load=<name>`, and becomes visible once its commit
    marker is in `commits/`. Unlike partition overwrites, an interrupted write leaves the table
    unchanged, a key can be replaced with zero rows, many small runs need not produce many small
    files, and no audit record is ever deleted. Concurrent writers are safe as long as they write
    disjoint keys.

    `day` names a non-null date column by which loads are partitioned. `days/` then indexes the
    loads for each day, so reads filtered by day or key skip unrelated data. `rows_per_file` caps
    the number of rows in each output file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = ("run_id",),
        day: str | None = None,
        rows_per_file: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.day = day
        self._options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
        self._locates_keys = day is not None and day not in key
        self._noted = [*key, day] if self._locates_keys else self.key

    def create(self) -> None:
        """Create the table if it does not exist. Existing rows are preserved."""
        folders.make_folder(self.spark, f"{self.path}/commits")

    def is_new(self) -> bool:
        """Return whether the table has no committed loads."""
        return not self._loads()

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the current rows, optionally filtered on key columns. A missing table is empty."""
        loads = self._live_loads()
        if predicate is None or not self._locates_keys:
            return self._current(loads, loads, predicate)
        keys = self._scan("keys", loads, predicate)
        load_names, days = keys.agg(collect_set("load"), collect_set(self.day)).first()
        matching_loads = [load for load in loads if load.name in load_names]
        return self._current(matching_loads, matching_loads, predicate).filter(
            col(self.day).isin(days)
        )

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the current rows of the given date partitions."""
        listings = (
            folders.list_names(self.spark, f"{self.path}/days/{day}") for day in days
        )
        load_names = {name for listing in listings for name in listing}
        loads = self._live_loads()
        matching_loads = [load for load in loads if load.name in load_names]
        return self._current(matching_loads, loads).filter(
            col(self.day).isin(list(days))
        )

    def replace(self, rows: DataFrame, keys: DataFrame | None = None) -> DataFrame:
        """Replace all existing rows for the keys in `rows`, and return the rows as stored.

        `keys` must include every key in `rows`. Pass it to also clear keys that have no new rows.
        """
        existing_loads = self._loads()
        return self._write(
            rows,
            self._next_load(existing_loads, "replace" if existing_loads else "append"),
            keys,
        )

    def append(self, rows: DataFrame, batch: str | None = None) -> DataFrame:
        """Append the rows atomically and return them as stored. Idempotent if `batch` is given."""
        existing_loads = self._loads()
        if batch_loads := [load for load in existing_loads if load.batch == batch]:
            return self._scan("rows", batch_loads).select(self.schema.names)
        return self._write(rows, self._next_load(existing_loads, "append", batch or ""))

    def compact(self) -> None:
        """Compact the current rows into one load that later reads start from. Stop writers first."""
        loads = self._live_loads()
        self._write(
            self._current(loads, loads).hint("rebalance"),
            self._next_load(loads, "copy"),
        )

    def publish(self, database: str, name: str) -> str:
        """Expose the current rows as a SQL view, creating the database if it does not exist.

        The view reads the table's directories directly, so it reflects later loads from any writer.
        An existing view with the same name is replaced. Returns the quoted, qualified view name.
        """
        self.create()
        # Write empty Parquet files so the view can infer its schema before the first load.
        placeholder_load = _Load("0", "outline", "")
        partition_suffix = f"/{self.day}=1970-01-01" if self.day else ""
        rows_folder = self._folder("rows", placeholder_load) + partition_suffix
        empty_df = create_empty_df(self.spark, self.schema)
        empty_df.drop(self.day or "").write.mode("ignore").parquet(rows_folder)
        empty_df.select(self._noted).write.mode("ignore").parquet(
            self._folder("keys", placeholder_load)
        )

        commits_path, keys_path, rows_path = (
            _quote_identifier(f"{self.path}/{subdir}")
            for subdir in ("commits", "keys", "rows")
        )
        select_exprs = [
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self.schema
        ]
        join_conditions = [
            f"stored.{column} <=> newest.{column}" for column in self.key
        ]
        view_name = f"{_quote_identifier(database)}.{_quote_identifier(name)}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
        self.spark.sql(f"""
            CREATE OR REPLACE VIEW {view_name} AS
            WITH live AS (
                SELECT value AS load, split_part(value, '-', 2) AS kind FROM text.{commits_path}
                WHERE value >= (
                    SELECT coalesce(max(value), '') FROM text.{commits_path}
                    WHERE split_part(value, '-', 2) = 'copy'
                )
            ), newest AS (
                SELECT {", ".join(self.key)}, max(load) AS since
                FROM parquet.{keys_path} JOIN live USING (load) WHERE kind = 'replace' GROUP BY ALL
            )
            SELECT {", ".join(select_exprs)}
            FROM parquet.{rows_path} AS stored
            LEFT SEMI JOIN live ON live.load = stored.load
            LEFT ANTI JOIN newest ON {" AND ".join(join_conditions)} AND stored.load < since
            """)
        return view_name

    def _loads(self) -> list[_Load]:
        load_names = folders.list_names(self.spark, f"{self.path}/commits")
        return [_Load(*name.split("-", 3)) for name in load_names]

    def _live_loads(self) -> list[_Load]:
        loads = self._loads()
        return loads[
            max((i for i, load in enumerate(loads) if load.kind == "copy"), default=0) :
        ]

    @staticmethod
    def _next_load(existing_loads: list[_Load], kind: str, batch: str = "") -> _Load:
        sequence_number = int(existing_loads[-1].number) + 1 if existing_loads else 1
        return _Load(f"{sequence_number:09d}", kind, uuid4().hex[:8], batch)

    def _current(
        self,
        loads_to_scan: list[_Load],
        loads: list[_Load],
        predicate: Column | None = None,
    ) -> DataFrame:
        """Return the rows in `loads_to_scan` that are not superseded by any of `loads`."""
        replace_loads = [load for load in loads if load.kind == "replace"]
        if not (replace_loads and loads_to_scan):
            return self._scan("rows", loads_to_scan, predicate).select(
                self.schema.names
            )

        latest_by_key = self._scan("keys", replace_loads, predicate).groupBy(self.key)
        latest_by_key = latest_by_key.agg(F.max("load").alias("since"))
        # This collects at most one name per load. Replace loads with no relevant rows are pruned.
        latest_load_names = {
            row.since for row in latest_by_key.select("since").distinct().collect()
        }
        loads_to_scan = [
            load
            for load in loads_to_scan
            if load.kind != "replace" or load.name in latest_load_names
        ]
        rows = self._scan("rows", loads_to_scan, predicate)
        if latest_load_names:
            join_conditions = [
                rows[name].eqNullSafe(latest_by_key[name]) for name in self.key
            ]
            rows = rows.join(
                latest_by_key,
                [*join_conditions, rows.load < latest_by_key.since],
                "left_anti",
            )
        return rows.select(self.schema.names)

    def _write(
        self, rows: DataFrame, load: _Load, keys: DataFrame | None = None
    ) -> DataFrame:
        folder = self._folder("rows", load)
        writer = conform_to_schema(rows, self.schema, self.path).write.options(
            **self._options
        )
        writer.parquet(folder, partitionBy=self.day)
        stored_df = self._scan("rows", [load]).select(self.schema.names)
        if load.kind == "replace" or self._locates_keys:
            self._keys_of(stored_df, keys).write.parquet(self._folder("keys", load))
        for name in folders.list_names(self.spark, folder) if self.day else []:
            if day := name.partition("=")[2]:
                folders.make_folder(self.spark, f"{self.path}/days/{day}/{load.name}")
        folders.write_text(self.spark, f"{self.path}/commits/{load.name}", load.name)
        return stored_df

    def _keys_of(self, stored_df: DataFrame, keys: DataFrame | None) -> DataFrame:
        key_index_df = (
            stored_df.select(self._noted) if keys is None else keys.select(self.key)
        )
        if keys is not None and self._locates_keys:
            key_index_df = key_index_df.unionByName(
                stored_df.select(self._noted), allowMissingColumns=True
            )
        return key_index_df.distinct()

    def _folder(self, subdir: str, load: _Load) -> str:
        return f"{self.path}/{subdir}/load={load.name}"

    def _scan(
        self, subdir: str, loads: list[_Load], predicate: Column | None = None
    ) -> DataFrame:
        column_names = self._noted if subdir == "keys" else self.schema.names
        schema = StructType([self.schema[name] for name in column_names]).add(
            "load", "string"
        )
        if not loads:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.path}/{subdir}"
        )
        rows = reader.parquet(*[self._folder(subdir, load) for load in loads])
        return rows if predicate is None else rows.filter(predicate)


class JournaledTable(Table):
    """A table whose rows are visible as soon as a task journals them, even if the job fails."""

    def record(self, produce_rows: Callable[[str], DataFrame]) -> DataFrame:
        """Call `produce_rows` with a new journal directory, then append and return its rows."""
        batch = uuid4().hex
        return self.append(
            produce_rows(folders.as_uri(self.spark, self._journal(batch))), batch
        )

    def is_new(self) -> bool:
        """Return whether the table has no committed loads and no uncommitted journals."""
        return super().is_new() and not self._open_journals()

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the committed rows together with the journaled rows of uncommitted writes."""
        committed_df = super().read(predicate)
        journal_paths = self._open_journals()
        if not journal_paths:
            return committed_df
        timestamp_columns = [
            field.name for field in self.schema if field.dataType == TimestampType()
        ]
        fields = [
            StructField(f.name, LongType()) if f.name in timestamp_columns else f
            for f in self.schema
        ]
        journal_df = self.spark.read.json(
            journal_paths,
            StructType(fields),
            mode="DROPMALFORMED",
            recursiveFileLookup=True,
        ).withColumns({name: timestamp_micros(name) for name in timestamp_columns})
        return committed_df.unionByName(
            journal_df if predicate is None else journal_df.filter(predicate)
        )

    def _open_journals(self) -> list[str]:
        committed_batches = {load.batch for load in self._loads()}
        batches = folders.list_names(self.spark, self._journal(""))
        return [
            self._journal(batch) for batch in batches if batch not in committed_batches
        ]

    def _journal(self, batch: str) -> str:
        return f"{self.path}/journals/{batch}"


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
