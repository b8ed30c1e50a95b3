"""Order-independent DataFrame assertions with a floating-point tolerance."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"varchar": "string", "integer": "int", "double": "double"}
_SPARK_TYPES |= {
    f"{duckdb_type}[]": f"array<{spark_type}>"
    for duckdb_type, spark_type in _SPARK_TYPES.items()
}


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    return _sort_rows(map(tuple, df.collect()))


def assert_rows(df: DataFrame, expected, tolerance: float = 1e-9) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual = collect_sorted_rows(df)
    expected = _sort_rows(map(tuple, expected))
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's schema and rows match the result of running ``sql`` in DuckDB on ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = conn.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in result.types
        ]
        assert df.dtypes == list(zip(result.columns, expected_types))
        assert_rows(df, result.fetchall())


def _sort_rows(rows) -> list[tuple]:
    """Sort by exactly comparable values first so that floating-point error cannot reorder distinct rows."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (value is not None, value)
            for value in row
            if not isinstance(value, (float, list))
        ]
        return repr(exact_values), [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (tuple, list)) and isinstance(expected, (tuple, list)):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
