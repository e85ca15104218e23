"""Strict parsing of stored HTTP responses whose bodies are expected to be JSON objects."""

from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomly generated per process so that it cannot collide with stored data.
_END_SENTINEL = f"end_{token_hex(16)}"


def parse_json_object(text: Column, *field_names: str) -> Column:
    """Parse the named fields into a struct of strings, or null unless `text` is one valid object.

    `from_json` stops after the first value and ignores trailing content. To detect such content,
    the text is parsed as the first element of an array whose second element is a random sentinel.
    """
    fields_ddl = ", ".join(
        f"`{name}`: string" for name in (*field_names, _END_SENTINEL)
    )
    wrapped = concat(lit("["), text, lit(f',{{"{_END_SENTINEL}":""}}]'))
    parsed = from_json(wrapped, f"array<struct<{fields_ddl}>>", _STRICT_JSON_OPTIONS)

    def get_first_if_valid(values: Column) -> Column:
        return when(get(values, 1)[_END_SENTINEL].isNotNull(), get(values, 0))

    # Bind the parsed value to a lambda variable so the JSON is not re-parsed for each reference.
    return get(transform(array(parsed), get_first_if_valid), 0)


def parse_ok_response(http_status: Column, body: Column, *field_names: str) -> Column:
    """Parse the named fields of a response body, or return null if non-200 or malformed."""
    return when(http_status == 200, parse_json_object(body, *field_names))


def parse_json_array(text: Column, field_name: str, element_type: str) -> Column:
    """Parse an object's array field as elements of `element_type`, or return null if missing.

    A single element that does not match the schema makes `from_json` null the entire array. In
    that case, fall back to parsing each element separately so only the mismatched ones are nulled.
    """
    parsed = from_json(text, f"`{field_name}` array<{element_type}>")[field_name]
    raw_elements = from_json(text, f"`{field_name}` array<string>")[field_name]
    return coalesce(
        parsed, transform(raw_elements, lambda x: from_json(x, element_type))
    )
