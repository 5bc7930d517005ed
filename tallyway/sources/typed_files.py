"""Load arbitrary CSV files into tables, with column names from the header and inferred types."""

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    inline,
    lit,
    md5,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from tallyway.functions.columns import evaluate_once
from tallyway.functions.csv_fields import parse_value, split_fields
from tallyway.operators.joins import lookup_join
from tallyway.sources.csv_files import INFERRED_TYPES, infer_column_types
from tallyway.sources.store import Store
from tallyway.workspace import materialize, repartition_small_table

FILE_KEY = ["source", "file_name"]

# Metadata columns added to every loaded table. The last one is the partition column.
_METADATA_COLUMNS = ["_source", "_file_name", "_line_no", "_file"]

_CELLS_SCHEMA = """
    source string, file_name string, line_no long, position int, column_name string,
    integer_value long, double_value double, timestamp_value timestamp, string_value string
"""


def load_typed_files(lines: DataFrame, path: str | None = None) -> DataFrame:
    """Write each file in ``lines`` as a typed Parquet table and return the written data, one row per cell.

    The ``files`` table under ``path`` lists each file's ``columns`` and ``folder``. Lines whose field count differs
    from their header's go to ``quarantine``. Files with the same schema are written in one pass. Empty or duplicate
    column names are stored with their position as a suffix.
    """
    store = Store(lines.sparkSession, path)
    root = f"{store.path}/typed/{uuid.uuid4().hex}"
    column_specs = sort_array(
        collect_list(struct("position", "column_name", "inferred_type"))
    ).alias("columns")
    files = infer_column_types(lines, FILE_KEY).groupBy(FILE_KEY).agg(column_specs)
    files = files.join(
        lines.groupBy(FILE_KEY).agg(F.min("line_no").alias("header_no")), FILE_KEY
    )
    files = materialize(
        files.withColumns(
            {"layout": _digest("columns"), "file": _digest(struct(FILE_KEY))}
        )
    )

    file_metadata = files.select(
        *FILE_KEY, "header_no", "layout", "file", size("columns").alias("width")
    )
    data = lookup_join(repartition_small_table(lines), file_metadata, FILE_KEY).filter(
        "line_no != header_no"
    )
    data = data.withColumn("fields", evaluate_once(split_fields("raw_line")))
    field_count_matches = size("fields") == col("width")
    cell_dfs = [store.spark.createDataFrame([], _CELLS_SCHEMA).limit(0)]
    for schema_hash, columns in files.select("layout", "columns").distinct().collect():
        valid_df = data.filter((col("layout") == schema_hash) & field_count_matches)
        cell_dfs.append(
            _unpivot_to_cells(
                _write_tables(valid_df, columns, f"{root}/{schema_hash}"), columns
            )
        )

    folder = concat(lit(f"{root}/"), "layout", lit("/_file="), "file").alias("folder")
    reason = (
        when(size("fields") < col("width"), "too_few_fields")
        .otherwise("too_many_fields")
        .alias("reason")
    )
    with store.commit():
        store.replace("files", files.select(*FILE_KEY, "columns", folder))
        store.replace(
            "quarantine",
            data.filter(~field_count_matches).select(
                *FILE_KEY, "line_no", reason, "raw_line"
            ),
        )
    return reduce(DataFrame.union, cell_dfs)


def read_typed_file(store: Store, source: str, file_name: str) -> DataFrame:
    """Read a loaded file's typed rows, including ``_line_no``. The file must have at least one data line."""
    file_entry = (
        store.read("files")
        .filter((col("source") == source) & (col("file_name") == file_name))
        .first()
    )
    if file_entry is None:
        raise KeyError(f"{store.path} holds no file {file_name} of {source}")
    return store.spark.read.parquet(file_entry.folder).drop("_source", "_file_name")


def _write_tables(df: DataFrame, columns: Sequence[Row], folder: str) -> DataFrame:
    values = (
        parse_value(
            col("fields")[column.position], INFERRED_TYPES[column.inferred_type]
        )
        for column in columns
    )
    typed_df = df.select(*values, *FILE_KEY, "line_no", "file").toDF(
        *_stored_column_names(columns), *_METADATA_COLUMNS
    )
    typed_df.write.partitionBy("_file").parquet(folder)
    return df.sparkSession.read.schema(typed_df.schema).parquet(folder)


def _stored_column_names(columns: Sequence[Row]) -> list[str]:
    names, used_names = [], {"", *_METADATA_COLUMNS}
    for position, name, _ in columns:
        while name.lower() in used_names:
            name = f"{name}_{position}"
        used_names.add(name.lower())
        names.append(name)
    return names


def _unpivot_to_cells(typed_df: DataFrame, columns: Sequence[Row]) -> DataFrame:
    def build_cell(position: int, column_name: str, inferred_type: str) -> Column:
        values = (
            (
                col(f"field_{position}")
                if name == inferred_type
                else lit(None).cast(dtype)
            ).alias(f"{name}_value")
            for name, dtype in INFERRED_TYPES.items()
        )
        return struct(
            lit(position).alias("position"),
            lit(column_name).alias("column_name"),
            *values,
        )

    renamed_df = typed_df.toDF(
        *(f"field_{column.position}" for column in columns),
        *FILE_KEY,
        "line_no",
        "file",
    )
    return renamed_df.select(
        *FILE_KEY,
        "line_no",
        inline(array(*(build_cell(*column) for column in columns))),
    )


def _digest(value: Column | str) -> Column:
    return md5(to_json(value))
