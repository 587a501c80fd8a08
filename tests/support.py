"""Helpers for comparing Spark results with DuckDB and inspecting query plans."""

import functools
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tariffmatch.runtime.sizing import (
    BLOCK_BYTES,
    BROADCAST_BYTES,
    GROUP_ROWS,
    TASK_BYTES,
)

# Force large-table code paths on small inputs: disable broadcasts and treat many keys as hot keys.
LARGE_SCALE_CONF = {
    BROADCAST_BYTES.setting: 1,
    BLOCK_BYTES.setting: 100_000,
    GROUP_ROWS.setting: 12,
    TASK_BYTES.setting: 3000,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": 3,
}


@functools.cache
def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect(config={"temp_directory": ""}) as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(conn.sql(sql))


def _sort_key(value):
    if isinstance(value, list):
        return 3, [_sort_key(item) for item in value]
    if value is None:
        return 0, 0
    return (1, 0) if value != value else (2, value)


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return sorted(
        table.to_pylist(),
        key=lambda row: [_sort_key(row[field.name]) for field in sort_fields],
    )


def _values_match(left, right, tolerance: float = 1e-9) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        # Use a looser tolerance because vectors are single-precision floats.
        return len(left) == len(right) and all(
            _values_match(a, b, 1e-6) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return left == right


def _column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows, ignoring row order."""
    assert _column_types(actual) == _column_types(expected), (
        _column_types(actual),
        _column_types(expected),
    )
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            _values_match(row[c], expected_row[c]) for c in expected_row
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df, sql: str, data_dir) -> None:
    assert_same_rows(df.toArrow(), run_sql(sql, str(data_dir)))


def rows(df, *columns) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected), key=lambda row: [_sort_key(value) for value in row]
    )


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def copy_tables(source, target: Path, **transforms) -> str:
    """Symlink the ``source`` tables into ``target``, writing transformed copies of those named in ``transforms``."""
    target.mkdir(exist_ok=True)
    for path in Path(source).glob("*.parquet"):
        if path.stem in transforms:
            pq.write_table(
                transforms[path.stem](pq.read_table(path)), target / path.name
            )
        else:
            (target / path.name).symlink_to(path)
    return str(target)
