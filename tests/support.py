"""Test helpers for building small DataFrames and comparing results."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattloom import SavedTable


def table(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted in ascending order with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under a directory."""
    return {
        file: file.stat().st_mtime_ns for file in directory.rglob("*") if file.is_file()
    }


def simulate_interrupted_overwrite(
    saved_table: SavedTable,
    df: DataFrame,
    partition_column: str,
    *,
    is_complete: bool = True,
) -> None:
    """Simulate a killed dynamic partition overwrite by leaving partitions in Spark's staging directory."""
    writer = df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", is_complete
    )
    writer.parquet(
        f"{saved_table.versions[-1].path}/.spark-staging-killed",
        partitionBy=partition_column,
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override config values on the shared Spark session."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(statement: str, input_dir: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet feeds in a directory and return the result."""
    with duckdb.connect() as connection:
        for file in Path(input_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(statement).to_arrow_table()


def _assert_same_values(
    name: str, actual: pa.Array, expected: pa.Array, tolerance: float
) -> None:
    null_mismatch = pc.not_equal(actual.is_null(), expected.is_null())
    assert (
        not null_mismatch.true_count
    ), f"{name}: {null_mismatch.true_count} values are null on one side only"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"{name}: lengths differ"
        _assert_same_values(name, actual.flatten(), expected.flatten(), tolerance)
    elif pa.types.is_floating(actual.type):
        rtol = 1e-6 if actual.type == pa.float32() else tolerance
        non_null_arrays = [
            values.drop_null().to_numpy() for values in (actual, expected)
        ]
        np.testing.assert_allclose(
            *non_null_arrays, rtol=rtol, atol=tolerance, equal_nan=False, err_msg=name
        )
    else:
        np.testing.assert_array_equal(
            actual.to_pylist(), expected.to_pylist(), err_msg=name
        )


def _as_arrow(result: DataFrame | pa.Table | pd.DataFrame) -> pa.Table:
    if isinstance(result, pd.DataFrame):
        return pa.Table.from_pandas(result, preserve_index=False)
    return result.toArrow() if isinstance(result, DataFrame) else result


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two tables have the same columns and rows, ignoring order.

    Rows are aligned by sorting on the non-float, non-list columns, so those must form a unique key.
    """
    actual, expected = _as_arrow(actual), _as_arrow(expected)
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    inexact_type_checks = (pa.types.is_floating, pa.types.is_list)
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not any(check(field.type) for check in inexact_type_checks)
    ]
    if sort_keys:
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            name,
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
            tolerance,
        )
