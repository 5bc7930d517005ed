"""CSV utilities: line numbering, schema validation, header-based column mapping and type inference."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_set,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    when,
)
from pyspark.sql.types import DataType, DoubleType, LongType, StringType, TimestampType

from tallyway.functions.columns import evaluate_once
from tallyway.functions.csv_fields import parse_value, split_fields
from tallyway.operators.joins import lookup_join
from tallyway.operators.ranking import number_rows
from tallyway.workspace import materialize, repartition_small_table

# Candidate types for column type inference, narrowest first.
INFERRED_TYPES = {
    "integer": LongType(),
    "double": DoubleType(),
    "timestamp": TimestampType(),
    "string": StringType(),
}


@dataclass(frozen=True)
class Field:
    """A CSV field definition.

    Empty values parse to null, or are rejected if ``required``. ``accepts`` is an optional validation predicate.
    """

    name: str
    data_type: DataType
    required: bool = False
    accepts: Callable[[Column], Column] | None = None


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``line_no``, ``file_name`` and ``raw_line``, numbered from 1 by file name and position."""
    lines = spark.read.text(path).select(
        "_metadata.file_name",
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("within_block"),
        col("value").alias("raw_line"),
    )
    numbered, _ = number_rows(
        lines, ["file_name", "file_path", "file_block_start", "within_block"]
    )
    return numbered.selectExpr("position + 1 AS line_no", "file_name", "raw_line")


def read_by_header(
    spark: SparkSession, path: str, layout: Sequence[Field], aliases: Mapping[str, str]
) -> DataFrame:
    """Read CSV files, mapping columns by each file's header, and validate the data lines with ``validate_lines``.

    ``aliases`` maps field names to header names; matching ignores case, spaces and underscores.
    Every file must contain the aliased and required fields. Other missing fields are filled with null.
    """
    lines = read_lines(spark, path)
    headers = file_headers(lines, ["file_name"])
    data_lines = lookup_join(lines, headers, ["file_name"]).filter(
        "line_no != header_no"
    )
    validated = validate_lines(lines.limit(0), layout)
    for (header,) in headers.select("header").distinct().collect():
        matching_lines = data_lines.filter(col("header") == lit(header)).select(
            lines.columns
        )
        matching_lines = validate_lines(
            matching_lines, _order_fields_by_header(header, layout, aliases, path)
        )
        validated = validated.unionByName(
            matching_lines, allowMissingColumns=True
        ).select(validated.columns)
    return validated


def file_headers(lines: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Return a materialized table of each file's first line number (``header_no``) and its fields (``header``)."""
    header_line_numbers = materialize(
        lines.groupBy(*file_key).agg(F.min("line_no").alias("line_no"))
    )
    headers = lookup_join(lines, header_line_numbers, [*file_key, "line_no"])
    headers = headers.withColumn("header", split_fields("raw_line")).withColumnRenamed(
        "line_no", "header_no"
    )
    return materialize(headers.select(*file_key, "header_no", "header"))


def _order_fields_by_header(
    header: Sequence[str],
    layout: Sequence[Field],
    aliases: Mapping[str, str],
    path: str,
) -> list[Field]:
    fields = [
        Field(f"_unused_{position}", StringType()) for position in range(len(header))
    ]
    positions = {
        _normalize_header(column_name): position
        for position, column_name in enumerate(header)
    }
    for field in layout:
        position = positions.get(
            _normalize_header(aliases.get(field.name, field.name)),
            positions.get(_normalize_header(field.name)),
        )
        if position is not None:
            fields[position] = field
        elif field.required or field.name in aliases:
            raise ValueError(f"{path} has no column for {field.name}")
    return fields


def _normalize_header(column_name: str) -> str:
    return column_name.lower().replace(" ", "").replace("_", "")


def validate_lines(lines: DataFrame, layout: Sequence[Field]) -> DataFrame:
    """Parse each line into typed columns and add a rejection ``reason``, which is null for valid lines.

    The reason is ``wrong_field_count``, or ``bad_<field>`` for the first invalid field. Header lines get no
    special handling and are rejected like any other unparseable line. Supports streaming DataFrames.
    """
    raw_values = [get("_fields", index) for index in range(len(layout))]
    typed_columns = {
        field.name: parse_value(raw, field.data_type)
        for field, raw in zip(layout, raw_values)
    }
    parsed = (
        repartition_small_table(lines)
        .withColumn("_fields", split_fields("raw_line"))
        .withColumns(typed_columns)
    )

    reason = when(size("_fields") != len(layout), "wrong_field_count")
    for field, raw in zip(layout, raw_values):
        value = col(field.name)
        is_invalid = value.isNull() if field.required else value.isNull() & (raw != "")
        if field.accepts:
            is_invalid |= ~field.accepts(value)
        reason = reason.when(is_invalid, f"bad_{field.name}")
    return parsed.select(
        *lines.columns, *typed_columns, evaluate_once(reason).alias("reason")
    )


def get_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the lines that passed ``validate_lines``, as typed rows."""
    return validated.filter("reason IS NULL").drop("raw_line", "reason")


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the lines that failed ``validate_lines``, with their raw text and rejection reason."""
    return validated.filter("reason IS NOT NULL").select(
        "line_no", "file_name", "reason", "raw_line"
    )


def infer_column_types(
    lines: DataFrame, file_key: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Infer the narrowest type that fits each column of each file, and count the column's values.

    Compare the results across files to detect schema drift. Empty values and lines whose field count
    differs from the header's are ignored.
    """
    headers = materialize(
        lines.groupBy(*file_key).agg(F.min("line_no").alias("header_no"))
    )
    values = (
        lookup_join(repartition_small_table(lines), headers, file_key)
        .withColumn("fields", evaluate_once(split_fields("raw_line")))
        .withColumn("width", size("fields"))
        .select("*", posexplode("fields").alias("position", "text"))
        .withColumn("title", when(col("line_no") == col("header_no"), col("text")))
    )
    matches = (
        when(parse_value("text", data_type).isNotNull(), name)
        for name, data_type in INFERRED_TYPES.items()
    )
    value_type = when(isnull("title"), coalesce(*matches)).alias("kind")
    column_key = [*file_key, "width", "position"]
    is_mixed_numeric = col("kinds") == lit(["double", "integer"])
    common_type = when(size("kinds") == 1, col("kinds")[0]).when(
        is_mixed_numeric, "double"
    )
    return (
        values.groupBy(*column_key, "title", value_type)
        .count()
        .groupBy(*column_key)
        .agg(
            F.max("title").alias("column_name"),
            array_sort(collect_set("kind")).alias("kinds"),
            F.sum(when(isnotnull("kind"), col("count")).otherwise(0)).alias("filled"),
        )
        .filter("column_name IS NOT NULL")
        .select(
            *file_key,
            "position",
            "column_name",
            common_type.otherwise("string").alias("inferred_type"),
            "filled",
        )
    )
