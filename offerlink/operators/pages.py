"""Parse stored pages of warehouse query results, which hold a schema and positional JSON cells.

A page is readable if its HTTP status is 200 and its payload is a well-formed JSON object. Pages may
be stored more than once, so they are deduplicated and each `page_id` counts once.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    from_json,
    get,
    lit,
    map_from_entries,
    max_by,
    min_by,
    nullif,
    posexplode,
    posexplode_outer,
    size,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from offerlink.functions.json_text import parse_ok_response, parse_json_array
from offerlink.functions.text import to_boolean, to_count, to_double, to_long
from offerlink.operators.chains import trace_to_roots
from offerlink.operators.hot_keys import look_up
from offerlink.sources.folders import materialize

# Maps each value column to its warehouse type names and cast function. Other types stay strings.
_CASTS = {
    "long_value": (["INT64", "INTEGER"], to_long),
    "double_value": (["FLOAT64", "FLOAT", "NUMERIC", "BIGNUMERIC"], to_double),
    "bool_value": (["BOOL", "BOOLEAN"], to_boolean),
}
_SCHEMA = "fields array<struct<name: string, type: string>>"
_ROW_SCHEMA = "struct<f: array<struct<v: string>>>"


def add_page_metadata(pages: DataFrame) -> DataFrame:
    """Add `readable` and, for readable pages, `fields`, `total_rows` and `next_token`."""
    json_keys = ("schema", "totalRows", "pageToken")
    response = col("reply")
    return pages.withColumn(
        "reply", parse_ok_response(col("http_status"), col("payload"), *json_keys)
    ).select(
        *pages.columns,
        response.isNotNull().alias("readable"),
        from_json(response["schema"], _SCHEMA)["fields"].alias("fields"),
        to_count(response["totalRows"]).alias("total_rows"),
        nullif(response["pageToken"], lit("")).alias("next_token"),
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse and deduplicate pages, returning `readable`, `fields` and the cell values in `rows`.

    Parsing happens before deduplication so that only the cells are shuffled, not the raw payloads.
    """
    rows = transform(
        parse_json_array(col("payload"), "rows", _ROW_SCHEMA), lambda row: row.f.v
    )
    rows = when(col("readable"), rows).alias("rows")
    parsed = add_page_metadata(pages).select(
        "page_id", "query_id", "readable", "fields", rows
    )
    return parsed.distinct()


def summarize_queries(parsed: DataFrame) -> DataFrame:
    """Return each query's `fields`, from the first page that has any, and whether it `failed`."""
    page_id_with_fields = when(array_size("fields") > 0, col("page_id"))
    return parsed.groupBy("query_id").agg(
        min_by("fields", page_id_with_fields).alias("fields"),
        bool_or(~col("readable")).alias("failed"),
    )


def union_pages(parsed: DataFrame) -> DataFrame:
    """Explode readable pages into result rows with a one-based `row_no` and a `cells` array.

    Duplicate rows and any columns added to the parsed pages are preserved.
    """
    passthrough_cols = parsed.drop("page_id", "readable", "fields", "rows").columns
    # A non-outer explode would make Spark parse each page again to filter out the empty ones.
    exploded = parsed.select(
        "page_id",
        *passthrough_cols,
        posexplode_outer("rows").alias("position", "cells"),
    )
    row_no = (col("position").cast("long") + 1).alias("row_no")
    return exploded.dropna(subset="position").select(
        "page_id", row_no, *passthrough_cols, "cells"
    )


def cast_rows(pages: DataFrame) -> DataFrame:
    """Return the rows of fully readable queries, leniently casting each field to its declared type.

    Schemas differ between queries, so values are returned in one map per type, keyed by field name:
    `long_values`, `double_values`, `bool_values` and `text_values`. A name that is missing, repeats
    an earlier field's or contains `#` is suffixed with `#` and the field's one-based position.
    """

    def disambiguate_name(name: Column, position: Column) -> Column:
        is_unambiguous = (
            array_position("fields.name", name) == position + 1
        ) & ~name.contains("#")
        suffixed = concat(
            coalesce(name, lit("")), lit("#"), (position + 1).cast("string")
        )
        return when(is_unambiguous, name).otherwise(suffixed)

    def build_field_spec(field: Column, position: Column) -> Column:
        kind_cases = [
            when(field.type.isin(type_names), kind)
            for kind, (type_names, _) in _CASTS.items()
        ]
        kind = coalesce(*kind_cases, lit("text_value")).alias("kind")
        return struct(
            disambiguate_name(field["name"], position).alias("label"),
            position.alias("at"),
            kind,
        )

    def build_value_map(kind: str, cast: Callable[[Column], Column]) -> Column:
        matching_fields = F.filter("declared", lambda field: field.kind == kind)
        entries = transform(
            matching_fields,
            lambda field: struct(field.label, cast(get("cells", field.at))),
        )
        return map_from_entries(entries).alias(f"{kind}s")

    parsed = materialize(parse_pages(pages), "pages")
    valid_queries = summarize_queries(parsed).filter(
        ~col("failed") & col("fields").isNotNull()
    )
    field_specs = valid_queries.select(
        "query_id", transform("fields", build_field_spec).alias("declared")
    )
    typed_maps = [build_value_map(kind, cast) for kind, (_, cast) in _CASTS.items()]
    return union_pages(look_up(parsed, field_specs, ["query_id"])).select(
        "page_id",
        "row_no",
        "query_id",
        *typed_maps,
        build_value_map("text_value", lambda cell: cell),
    )


def cast_cells(pages: DataFrame) -> DataFrame:
    """Return one row per result row and field, leniently casting the cell to its declared type."""
    declared_type = col("declared_type")
    cell = col("cell")
    typed_cols = [
        when(declared_type.isin(type_names), cast(cell)).alias(column)
        for column, (type_names, cast) in _CASTS.items()
    ]
    has_cast = declared_type.isin(
        [name for type_names, _ in _CASTS.values() for name in type_names]
    )
    return _explode_cells(pages).select(
        "page_id",
        "row_no",
        "field_no",
        "query_id",
        "field_name",
        *typed_cols,
        when(~has_cast, cell).alias("text_value"),
    )


def count_cast_failures(pages: DataFrame) -> DataFrame:
    """Count the values that lenient casts turn into null, per field and declared type."""
    declared_type = col("declared_type")
    cell = col("cell")
    cast_failures = [
        when(declared_type.isin(names), cast(cell).isNull())
        for names, cast in _CASTS.values()
    ]
    return (
        _explode_cells(pages)
        .groupBy("field_name", "declared_type")
        .agg(
            count("*").alias("cells"),
            count_if(cell.isNull()).alias("null_cells"),
            count_if(cell.isNotNull() & coalesce(*cast_failures)).alias("lost_cells"),
        )
    )


def validate_queries(parsed: DataFrame, required_fields: list[str]) -> DataFrame:
    """Return each query's `fields` and a failure `reason`, null if it supplies `required_fields`."""
    missing_fields = array_except(lit(required_fields), "fields.name")
    reason = (
        when(col("failed"), "unreadable_page")
        .when(col("fields").isNull(), "no_schema")
        .when(
            size(missing_fields) > 0,
            concat(lit("missing_fields:"), array_join(missing_fields, ",")),
        )
    )
    return summarize_queries(parsed).select(
        "query_id", "fields", reason.alias("reason")
    )


def build_typed_table(
    parsed: DataFrame, queries: DataFrame, field_types: Mapping[str, str]
) -> DataFrame:
    """Return the rows of queries that passed validation, with one typed column per requested field.

    `field_types` maps field names to warehouse type names. Field order may differ between queries;
    if a name is duplicated, the first field is used. Column names are the lowercased field names.
    """
    positions = [
        array_position("fields.name", name).cast("int") for name in field_types
    ]
    valid_queries = queries.filter(col("reason").isNull())
    valid_queries = valid_queries.select(
        "query_id", array(positions).alias("positions")
    )
    rows = union_pages(look_up(parsed, valid_queries, ["query_id"]))
    typed_cols = [
        cast_to_warehouse_type(
            try_element_at("cells", col("positions")[i]), type_name
        ).alias(name.lower())
        for i, (name, type_name) in enumerate(field_types.items())
    ]
    return rows.select("page_id", "row_no", "query_id", *typed_cols)


def cast_to_warehouse_type(cell: Column, type_name: str) -> Column:
    """Leniently cast a string column to the given warehouse type."""
    for type_names, cast in _CASTS.values():
        if type_name in type_names:
            return cast(cell)
    return cell


def audit_query_row_counts(pages: DataFrame) -> DataFrame:
    """Compare each query's received row count with the last total that the warehouse declared."""
    row_count = array_size(from_json("payload", "rows array<string>")["rows"])
    page_id_with_total = when(col("total_rows").isNotNull(), col("page_id"))
    verdict = (
        when(col("bad_pages") > 0, "failed")
        .when(col("declared_rows").isNull(), "unfinished")
        .when(col("received_rows") < col("declared_rows"), "short")
        .when(col("received_rows") > col("declared_rows"), "long")
        .otherwise("complete")
    )
    return (
        add_page_metadata(pages)
        .withColumn("rows", when(col("readable"), row_count))
        .select("page_id", "query_id", "readable", "total_rows", "rows")
        .distinct()
        .groupBy("query_id")
        .agg(
            count("*").alias("pages"),
            count_if(~col("readable")).alias("bad_pages"),
            zeroifnull(F.sum("rows")).alias("received_rows"),
            max_by("total_rows", page_id_with_total).alias("declared_rows"),
        )
        .withColumn("verdict", verdict)
    )


def trace_page_tokens(pages: DataFrame) -> DataFrame:
    """Return each page's distance in `hops` from a first page and whether its next page is missing.

    Tokens are the graph's nodes and pages its edges, so a page that was fetched many times is a
    single edge and does not fan out in a join with its successors.
    """
    page_tokens = add_page_metadata(pages).select(
        "page_id", "query_id", "request_token", "next_token"
    )
    page_tokens = materialize(page_tokens.distinct(), "tokens")
    is_first_page = col("request_token").isNull()

    def to_node(token_col: str) -> Column:
        return struct("query_id", col(token_col).alias("request_token"))

    edges = page_tokens.filter(col("next_token").isNotNull()).select(
        to_node("next_token").alias("node"),
        when(~is_first_page, to_node("request_token")).alias("parent"),
        lit(1).cast("long").alias("hops"),
        when(is_first_page, col("query_id")).alias("root"),
    )
    token_hops = trace_to_roots(edges).select("node.*", "hops")
    requested_tokens = page_tokens.select(
        "query_id",
        col("request_token").alias("next_token"),
        lit(True).alias("requested"),
    ).distinct()
    page_hops = look_up(page_tokens, token_hops, ["query_id", "request_token"], "left")
    return look_up(
        page_hops, requested_tokens, ["query_id", "next_token"], "left"
    ).select(
        "page_id",
        "query_id",
        when(is_first_page, 0).otherwise(col("hops")).alias("hops"),
        (col("next_token").isNotNull() & col("requested").isNull()).alias(
            "next_missing"
        ),
    )


def _explode_cells(pages: DataFrame) -> DataFrame:
    """Return one row per result row and field. Missing cells are null; extra cells are ignored."""
    parsed = materialize(parse_pages(pages), "pages")
    query_schemas = summarize_queries(parsed).select(
        "query_id", col("fields").alias("declared")
    )
    return (
        union_pages(look_up(parsed, query_schemas.dropna(), ["query_id"]))
        .select("*", posexplode("declared").alias("position", "field"))
        .select(
            "page_id",
            "row_no",
            (col("position").cast("long") + 1).alias("field_no"),
            "query_id",
            col("field.name").alias("field_name"),
            coalesce("field.type", lit("STRING")).alias("declared_type"),
            get("cells", col("position")).alias("cell"),
        )
    )
