"""Utilities for the cluster's shared file system.

No function here overwrites data. Only `temporary` deletes, and only the directory it created.
"""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def generate_unique_name(label: str) -> str:
    """Generate a unique directory name prefixed with the sanitized label."""
    return f"{re.sub(r'[^0-9A-Za-z]+', '_', label).strip('_')[:64]}-{uuid4().hex[:12]}"


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh path under `spark.checkpoint.dir`, which outlives any executor.

    Only a local session may do without that setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="offerlink-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{generate_unique_name(label)}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write the rows to shared scratch space and read them back.

    This truncates the lineage and prevents recomputation. It also gives the planner accurate size
    statistics, so later joins broadcast the result only if it is under the session's threshold.
    """
    return write_and_read(rows, scratch_path(rows.sparkSession, label))


@contextmanager
def temporary(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize the rows and delete them on exit. Write any derived results before exiting."""
    folder = scratch_path(rows.sparkSession, label)
    materialized_df = write_and_read(rows, folder)
    try:
        yield materialized_df
    finally:
        file_system, path = _get_filesystem_and_path(rows.sparkSession, folder)
        file_system.delete(path, True)


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows as Parquet to a path that must not exist yet, and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def file_by_file(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the session's scans to at most one file per task.

    A partitioned write sorts each task's entire input. By default Spark packs files into tasks by
    compressed size, which is only a fraction of their in-memory size.
    """
    conf_key = "spark.sql.files.openCostInBytes"
    previous_value = spark.conf.get(conf_key, None)
    spark.conf.set(conf_key, spark.conf.get("spark.sql.files.maxPartitionBytes"))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(conf_key)
        else:
            spark.conf.set(conf_key, previous_value)


def to_streaming_path(spark: SparkSession, location: str) -> str:
    """Convert a non-directory path to an equivalent glob, as file streams accept only those two."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return (
        location
        if file_system.isDirectory(path)
        else f"{location[:-1]}[{location[-1]}]"
    )


def as_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, for tasks that open the location without Hadoop."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List a directory's non-hidden entries in sorted order. A missing directory has none."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(path)
    )
    if not paths:
        return []
    # Fetch all paths as one `{path,path}` string: a Py4J call costs more than listing an entry.
    listing = _get_jvm_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    names = f",{listing[1:-1]}".split(f",{paths[0].getParent()}/")[1:]
    return sorted(name for name in names if not name.startswith(("_", ".")))


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches the path or glob pattern."""
    file_system, path = _get_filesystem_and_path(spark, pattern)
    return bool(file_system.globStatus(path))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create the directory and its parents if they do not exist."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(path)


def write_text(spark: SparkSession, file: str, text: str) -> None:
    """Write a text file atomically by renaming a temporary file. The target must not exist yet."""
    file_system, path = _get_filesystem_and_path(spark, file)
    if file_system.exists(path):
        raise FileExistsError(file)
    _, temp_path = _get_filesystem_and_path(
        spark, f"{file.rpartition('/')[0]}/_{generate_unique_name('draft')}"
    )
    stream = file_system.create(temp_path, False)
    stream.write(text.encode())
    stream.close()
    if not file_system.rename(temp_path, path):
        raise OSError(f"Could not create {file}")


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)
