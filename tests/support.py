"""Test helpers for comparing results, running DuckDB reference queries and inspecting job output."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, DataFrameWriter

from tenorline.runtime.folders import Folder
from tenorline.sources.schemas import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order.

    Floats are compared with a tolerance because summation order affects rounding.
    """
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-8,
                atol=1e-6,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert (
                not mismatches
            ), f"{name} differs in {len(mismatches)} rows, such as {mismatches[:3]}"


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def capture_write_plans(monkeypatch) -> list[str]:
    """Return a list that collects the physical plan of every subsequent Parquet write."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        return original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return plans


def list_data_files(directory: Path) -> set[Path]:
    """Recursively list the Parquet files in a directory."""
    return set(directory.rglob("*.parquet"))


def fail_once_before_commit(monkeypatch, target_substring: str) -> None:
    """Inject a one-time failure between writing a load and committing it to a path containing `target_substring`."""
    original_move = Folder.move_to

    def move_or_fail(source: Folder, target: Folder) -> None:
        if target_substring in target.path:
            monkeypatch.setattr(Folder, "move_to", original_move)
            raise OSError("stopped by the test")
        original_move(source, target)

    monkeypatch.setattr(Folder, "move_to", move_or_fail)


def _sort_table(table: pa.Table) -> pa.Table:
    exact_cols = [
        field.name
        for field in table.schema
        if not (pa.types.is_floating(field.type) or field.type.num_fields)
    ]
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = {name: table[name] for name in exact_cols}
    for name in float_cols:
        sort_keys[f"{name} is null"] = table[name].is_null()
        sort_keys[name] = pa.array(table[name].to_numpy().round(5).astype("float32"))
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )
