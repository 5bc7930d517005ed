"""Strict parsing of JSON objects, without coercion between JSON types."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    is_variant_null,
    isnull,
    lit,
    schema_of_variant,
    transform,
    when,
    xxhash64,
)

from tallyway.functions.columns import ColumnOrName, as_column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(text: ColumnOrName, fields_ddl: str) -> Column:
    """Parse the fields in ``fields_ddl`` from a JSON object. Return null unless ``text`` is exactly one object.

    Spark ignores anything after the first JSON value. To detect trailing content, the text is wrapped in an
    array and followed by a sentinel, which is the second element only if nothing comes in between.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',{"_seal":'), sentinel, lit("}]"))
    parsed = from_json(
        wrapped, f"array<struct<{fields_ddl}, _seal string>>", _STRICT_JSON_OPTIONS
    )
    return transform(
        array(parsed), lambda pair: when(get(pair, 1)["_seal"] == sentinel, pair[0])
    )[0]


def as_integer(value: ColumnOrName) -> Column:
    """Cast a variant to long if it holds an unquoted integer that fits in 64 bits; otherwise return null."""
    return when(schema_of_variant(value) == "BIGINT", as_column(value).try_cast("long"))


def as_string(value: ColumnOrName) -> Column:
    """Cast a variant to string if it holds a JSON string; otherwise return null."""
    return when(
        schema_of_variant(value) == "STRING", as_column(value).try_cast("string")
    )


def is_missing(value: ColumnOrName) -> Column:
    """Check whether a variant field is absent or JSON null."""
    return isnull(value) | is_variant_null(value)
