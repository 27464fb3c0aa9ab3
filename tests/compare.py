"""Helpers for comparing Spark results against DuckDB."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from paylens.sources.catalog import input_path
from paylens.sources.schemas import INPUT_TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(input_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_pandas(result: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert a result to a pandas DataFrame with timezone-naive UTC timestamps."""
    return _to_normalized_arrow(result).to_pandas()


def _to_normalized_arrow(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order. Floats use a tolerance, as summation order can vary."""
    actual = _to_normalized_arrow(actual)
    expected = _to_normalized_arrow(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\ninstead of\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields_floats_last:
        left, right = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null() == right.is_null(), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=1e-9,
                atol=1e-8,
                err_msg=field.name,
            )
        elif left != right:
            row = next(
                index for index in range(len(left)) if left[index] != right[index]
            )
            raise AssertionError(
                f"{actual.slice(row, 1).to_pylist()} instead of {expected.slice(row, 1).to_pylist()}"
            )
