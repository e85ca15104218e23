"""Helpers to create, validate and cast DataFrames against a declared schema."""

from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType


class MissingColumnsError(ValueError):
    """Raised when a table is missing columns required by its declared schema."""


def require_columns(df: DataFrame, schema: StructType, table_name: str) -> None:
    """Raise `MissingColumnsError` if the DataFrame lacks any column in the schema."""
    existing_columns = {name.lower() for name in df.columns}
    missing_columns = [
        name for name in schema.names if name.lower() not in existing_columns
    ]
    if missing_columns:
        raise MissingColumnsError(
            f"{table_name} has no column {', '.join(missing_columns)}"
        )


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select and cast the schema's columns in order, raising if any are missing."""
    require_columns(df, schema, table_name)
    return pad_to_schema(df, schema)


def pad_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns in order, filling missing columns with nulls."""
    existing_columns = {name.lower() for name in df.columns}
    return df.selectExpr(
        [
            _build_cast_expr(field, field.name.lower() in existing_columns)
            for field in schema
        ]
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.sql(
        f"SELECT {', '.join(_build_cast_expr(field, False) for field in schema)} LIMIT 0"
    )


def create_single_row_df(
    spark: SparkSession, schema: StructType, **values: Any
) -> DataFrame:
    """Create a single-row DataFrame. Columns without a value are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist([values], to_arrow_schema(schema)), schema
    )


def _build_cast_expr(field: StructField, is_present: bool) -> str:
    source_expr = f"`{field.name}`" if is_present else "NULL"
    return f"CAST({source_expr} AS {field.dataType.simpleString()}) AS `{field.name}`"
