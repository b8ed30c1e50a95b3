"""Cleaning and counting successful missions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.dates import parse_date
from tablemill.functions.text import before_delimiter, split_literal
from tablemill.operators.duplicates import find_duplicate_names
from tablemill.operators.ordering import row_index
from tablemill.operators.relational import with_columns_once
from tablemill.sources.landing import read_input_files, split_into_lines
from tablemill.sources.tables import save_table
from tablemill.workspace import new_shared_path

FIELDS = (
    "spacecraft",
    "launch_date",
    "carrier_rocket",
    "operator_name",
    "mission_type",
    "outcome",
)


def successful_missions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the successful missions table, trimming operator names and stripping notes from spacecraft names."""
    missions = clean_successful_missions(
        parse_missions(read_input_files(spark, data_dir, "missions"))
    )
    return save_table(
        missions,
        f"{output_dir or new_shared_path(spark, 'missions')}/successful_missions",
    )


def mission_counts(spark: SparkSession, data_dir: str, min_count: int = 2) -> DataFrame:
    """Rank (operator, mission type) pairs with at least ``min_count`` successful missions, ignoring case."""
    missions = clean_successful_missions(
        parse_missions(read_input_files(spark, data_dir, "missions"))
    )
    group_cols = ["operator_name", "mission_type"]
    trimmed = missions.withColumn("mission_type", F.rtrim("mission_type"))
    counts = find_duplicate_names(trimmed, group_cols, "mission_count", min_count)
    ranked = row_index(
        counts, [F.desc("mission_count"), *map(F.lower, group_cols)], "place", start=1
    )
    return ranked.select("place", *group_cols, "mission_count")


def parse_missions(files: DataFrame) -> DataFrame:
    """Parse tab-separated missions, dropping lines without exactly six fields. Empty fields become null."""
    lines = with_columns_once(
        split_into_lines(files), fields=split_literal("line", "\t")
    )
    field_exprs = [
        f"nullif(get(fields, {position}), '') AS {name}"
        for position, name in enumerate(FIELDS)
    ]
    return lines.filter(F.size("fields") == len(FIELDS)).selectExpr(
        "file_id", "line_no", *field_exprs
    )


def clean_successful_missions(missions: DataFrame) -> DataFrame:
    """Select and clean missions whose outcome starts with 'success', ignoring case. Invalid dates become null."""
    return missions.filter(F.col("outcome").ilike("success%")).select(
        "file_id",
        "line_no",
        before_delimiter("spacecraft", "(").alias("spacecraft"),
        parse_date("launch_date").alias("launch_date"),
        "carrier_rocket",
        F.trim("operator_name").alias("operator_name"),
        "mission_type",
    )
