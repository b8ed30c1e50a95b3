"""Ingestion of college CSV files."""

from pyspark.sql import DataFrame, SparkSession

from tablemill.plans.colleges.columns import CSV_TYPES
from tablemill.sources.csv_files import infer_column_types, parse_records
from tablemill.sources.landing import read_input_files
from tablemill.sources.tables import save_table
from tablemill.workspace import materialize, new_shared_path, run_concurrently


def college_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the college CSV files into a typed table, and quarantine invalid lines with their rejection reason."""
    return load_college_files(
        read_input_files(spark, data_dir, "college"),
        output_dir or new_shared_path(spark, "colleges"),
    )


def college_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of the college CSV files from all of their records."""
    return infer_column_types(read_input_files(spark, data_dir, "college"))


def load_college_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Parse the files once, write ``colleges`` and ``college_quarantine``, and return the former."""
    parsed = parse_records(files, CSV_TYPES)
    parsed = materialize(
        parsed.selectExpr("* EXCEPT (line)", "if(reason IS NULL, NULL, line) AS line")
    )
    valid_rows = parsed.filter("reason IS NULL").drop("line", "reason")
    rejected_rows = parsed.filter("reason IS NOT NULL").select(
        "file_id", "line_no", "line", "reason"
    )
    colleges, _ = run_concurrently(
        files.sparkSession,
        lambda: save_table(valid_rows, f"{output_dir}/colleges"),
        lambda: save_table(rejected_rows, f"{output_dir}/college_quarantine"),
    )
    return colleges
