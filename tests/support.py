"""Test helpers for comparing results regardless of row order and inspecting Spark execution."""

import math
from collections.abc import Callable
from contextlib import suppress
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            scan_path = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{scan_path}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and using a 1e-9 tolerance for floats."""
    actual, expected = (_sort_table(table) for table in (actual, expected))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def _sort_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    table = pa.table(
        [_normalize_column(column) for column in table.columns], table.column_names
    )
    exact_keys = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    # The offset shifts rounding boundaries away from the short decimals that are common in results.
    quantized_keys = [
        pc.floor(pc.add(pc.multiply(c, 1e6), 0.37))
        for c in table.columns
        if pa.types.is_floating(c.type)
    ]
    sort_keys = pa.table(exact_keys + quantized_keys, table.column_names)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def _normalize_column(column: pa.ChunkedArray) -> pa.ChunkedArray | pa.Array:
    if pa.types.is_nested(column.type):
        return pa.array(map(repr, column.to_pylist()), pa.string())
    return (
        column.cast(pa.timestamp("us"))
        if pa.types.is_timestamp(column.type)
        else column
    )


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def root_mean_square(errors) -> float:
    return math.sqrt(np.mean(np.square(errors)))


def shuffle_files(spark: SparkSession) -> dict[Path, int]:
    """Return the size in bytes of each shuffle file that a local session has on disk."""
    sizes = {}
    for local_dir in (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    ):
        for file in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
    return sizes


def shuffled_bytes(spark: SparkSession, job: Callable[[], DataFrame]) -> int:
    """Fully evaluate ``job`` and return the total size in bytes of the new shuffle files left on disk."""
    existing_files = shuffle_files(spark)
    result_df = job()
    checksum_df = result_df.selectExpr("sum(hash(*))")
    checksum_df.collect()
    return sum(
        size
        for file, size in shuffle_files(spark).items()
        if file not in existing_files
    )
