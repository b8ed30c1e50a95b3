"""Parse points from text files."""

from pyspark.sql import DataFrame, SparkSession

from tablemill.sources.delimited import (
    accepted,
    filter_invalid_numbers,
    parse_delimited,
    parse_pattern,
)
from tablemill.sources.landing import read_input_files, split_into_lines
from tablemill.sources.tables import save_table
from tablemill.workspace import materialize, new_shared_path, run_concurrently

TRAINING_FIELDS = {"width": "double", "length": "double", "label": "int"}
COORDINATES = {"x": "double", "y": "double"}

# Matches "(x, y)" in free text: digits and dots only (no sign), with optional whitespace after the comma.
PAIR_PATTERN = r"(?U)\(([0-9.]+),\s*([0-9.]+)\)"


def training_points_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write training points partitioned by label, quarantine invalid numbers and return each line's parse result."""
    output_dir = output_dir or new_shared_path(spark, "points")
    parsed = materialize(
        parse_training_files(read_input_files(spark, data_dir, "datapoints"))
    )
    run_concurrently(
        spark,
        lambda: save_table(
            accepted(parsed), f"{output_dir}/training_points", partition_by=["label"]
        ),
        lambda: save_table(
            filter_invalid_numbers(parsed), f"{output_dir}/training_quarantine"
        ),
    )
    return parsed.drop("line")


def extract_test_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the first coordinate pair from each line of free text, and quarantine pairs with invalid numbers."""
    parsed = materialize(
        parse_test_files(read_input_files(spark, data_dir, "testpoints"))
    )
    save_table(
        filter_invalid_numbers(parsed),
        f"{output_dir or new_shared_path(spark, 'points')}/test_quarantine",
    )
    return accepted(parsed)


def parse_training_files(files: DataFrame) -> DataFrame:
    """Parse each line as ``width, length, label``."""
    return parse_delimited(split_into_lines(files), TRAINING_FIELDS)


def parse_test_files(files: DataFrame) -> DataFrame:
    """Parse each line as free text containing an ``(x, y)`` pair."""
    return parse_pattern(split_into_lines(files), PAIR_PATTERN, COORDINATES)


def parse_coordinate_files(files: DataFrame) -> DataFrame:
    """Parse each line as ``x,y``."""
    return parse_delimited(split_into_lines(files), COORDINATES)
