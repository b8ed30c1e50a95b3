"""CSV with headers: read directories with Spark's reader, or parse raw input files line by line.

Spark's reader silently repairs malformed quoting and does not expose line numbers. Every line of a raw input
file must be accounted for, so those files are parsed with strict RFC 4180 regexes, one record per line.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.columns import column, quoted
from tablemill.functions.numbers import INTEGER_PATTERN, parse_number
from tablemill.operators.relational import with_columns_once
from tablemill.sources.landing import split_into_lines

MISSING_MARKERS = ("", "NA")
UNNAMED_PREFIX = "Unnamed: "

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, multiline: bool = False
) -> DataFrame:
    """Read CSV files by column position, converting empty strings and NaN to null. Malformed records raise.

    If ``schema`` is omitted, it is inferred at the cost of an extra pass. Enable ``multiline`` only
    if quoted fields may contain line breaks, because it prevents splitting a file across tasks.
    """
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=multiline, mode="FAILFAST")
    df = reader.csv(path, schema=schema, inferSchema=schema is None)
    blank_headers = {
        f"_c{position}": f"{UNNAMED_PREFIX}{position}"
        for position in range(len(df.columns))
    }
    nan_to_null = {
        name: F.nanvl(column(name), F.lit(None))
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    empty_to_null = {
        name: F.nullif(column(name), F.lit(""))
        for name, dtype in df.dtypes
        if dtype == "string"
    }
    return df.withColumns(nan_to_null | empty_to_null).withColumnsRenamed(blank_headers)


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files that round-trip through ``read_csv``, preserving whitespace and microseconds."""
    options = {**_CSV_OPTIONS, "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    df.write.options(**options).csv(path, mode="overwrite")


def parse_records(files: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Parse every line after each file's header, mapping fields to ``column_types`` by position.

    ``reason`` is null for a valid record, otherwise 'blank_line', 'broken_quoting', 'field_count' or 'bad_number'.
    """
    lines = with_columns_once(
        split_into_lines(files).filter("line_no > 1"),
        _fields=_split_record(F.col("line")),
    )
    parsed_columns, has_parse_error = {}, F.lit(False)
    for position, (name, dtype) in enumerate(column_types.items()):
        field = F.get("_fields", position)
        is_present = ~field.isin(*MISSING_MARKERS)
        parsed_columns[name] = (
            F.when(is_present, field)
            if dtype == "string"
            else parse_number(field, dtype)
        )
        has_parse_error |= is_present & column(name).isNull()
    reason = (
        F.when(F.col("line") == "", "blank_line")
        .when(F.col("_fields").isNull(), "broken_quoting")
        .when(F.size("_fields") != len(column_types), "field_count")
        .when(has_parse_error, "bad_number")
    )
    parsed_df = with_columns_once(lines, **parsed_columns)
    return parsed_df.select(
        "file_id", "line_no", "line", reason.alias("reason"), *map(quoted, column_types)
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type for each header position and name, and count its present and missing values.

    Only records with valid quoting and the same field count as their file's header are considered.
    """
    first_line = F.regexp_extract("body", r"\A([^\n]*?)(?:\r?\n|\z)", 1)
    files_with_header = with_columns_once(files, header=_split_record(first_line))
    lines = with_columns_once(
        split_into_lines(files_with_header, "header"),
        fields=_split_record(F.col("line")),
    )
    cells = (
        lines.filter("size(fields) = size(header)")
        .selectExpr("line_no", "fields", "posexplode(header) AS (column_no, name)")
        .selectExpr(
            "column_no", "name", "if(line_no > 1, fields[column_no], NULL) AS cell"
        )
    )
    is_missing = F.col("cell").isin(*MISSING_MARKERS)
    type_rank = (
        F.when(F.col("cell").rlike(rf"\A *+{INTEGER_PATTERN} *+\z"), 0)
        .when(parse_number("cell", "double").isNotNull(), 1)
        .otherwise(2)
    )
    widest_type = F.get(
        F.lit(["bigint", "double", "string"]), F.max(F.when(~is_missing, type_rank))
    )
    column_name = F.expr(
        f"if(name = '', '{UNNAMED_PREFIX}' || column_no, name) AS column_name"
    )
    return cells.groupBy("column_no", column_name).agg(
        F.coalesce(widest_type, F.lit("double")).alias("inferred_type"),
        F.count_if(~is_missing).alias("value_count"),
        F.count_if(is_missing).alias("missing_count"),
    )


def _split_record(line: Column) -> Column:
    """Split a CSV record into unquoted fields, or return null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    terminated = F.concat(line, F.lit(","))
    fields = F.transform(
        F.regexp_extract_all(terminated, F.lit(f"({_FIELD_PATTERN}),"), 1), unquote
    )
    has_valid_quoting = terminated.rlike(rf"\A(?:(?:{_FIELD_PATTERN}),)*+\z")
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, fields
    )
