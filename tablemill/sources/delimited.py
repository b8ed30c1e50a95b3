"""Parse numbers from text lines, using headerless delimited fields or regex capture groups.

Both parsers keep every line and add a ``status``: 'ok', 'skipped' if the line does not match the expected format,
or 'bad_number' if it matches but a number fails to parse. Parsed values are null unless the status is 'ok'.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import quoted
from tablemill.functions.numbers import parse_number
from tablemill.functions.text import WHITE_SPACE, split_literal
from tablemill.operators.relational import with_columns_once


def parse_delimited(
    lines: DataFrame, column_types: Mapping[str, str], separator: str = ","
) -> DataFrame:
    """Parse ``line`` as one unquoted field per entry in ``column_types``, ignoring surrounding whitespace."""
    split_df = lines.withColumn("_fields", split_literal("line", separator))
    fields = [F.get("_fields", position) for position in range(len(column_types))]
    return _cast_fields(
        split_df, F.size("_fields") == len(column_types), fields, column_types
    ).drop("_fields")


def parse_pattern(
    lines: DataFrame, pattern: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Parse the first match of ``pattern`` in ``line``, with one capture group per entry in ``column_types``."""
    fields = [
        F.regexp_extract("line", pattern, group + 1)
        for group in range(len(column_types))
    ]
    return _cast_fields(lines, F.col("line").rlike(pattern), fields, column_types)


def accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the typed rows for lines that parsed successfully."""
    return parsed_df.filter("status = 'ok'").drop("status", "line")


def filter_invalid_numbers(parsed_df: DataFrame) -> DataFrame:
    """Return the raw lines that match the expected format but contain an unparseable number."""
    return parsed_df.filter("status = 'bad_number'").selectExpr(
        "file_id", "line_no", "line", "status AS reason"
    )


def _cast_fields(
    lines: DataFrame,
    matches_format: Column,
    fields: Sequence[Column],
    column_types: Mapping[str, str],
) -> DataFrame:
    numbers = {
        name: parse_number(field, dtype, WHITE_SPACE)
        for field, (name, dtype) in zip(fields, column_types.items())
    }
    quoted_names = list(map(quoted, column_types))
    is_valid_sql = " AND ".join(
        ["_shaped", *[f"{name} IS NOT NULL" for name in quoted_names]]
    )
    return with_columns_once(lines, _shaped=matches_format, **numbers).selectExpr(
        *map(quoted, lines.columns),
        f"CASE WHEN {is_valid_sql} THEN 'ok' WHEN _shaped THEN 'bad_number' ELSE 'skipped' END AS status",
        *[f"if({is_valid_sql}, {name}, NULL) AS {name}" for name in quoted_names],
    )
