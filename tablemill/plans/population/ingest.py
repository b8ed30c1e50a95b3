"""Ingest population records from Excel workbooks."""

from pyspark.sql import DataFrame, SparkSession

from tablemill.sources.excel import read_sheet
from tablemill.sources.landing import read_input_files
from tablemill.sources.tables import save_table
from tablemill.workspace import materialize, new_shared_path, run_concurrently

# Name and schema of the publisher's totals sheet, starting at column A.
SHEET = "Totalt"
COLUMN_TYPES = {
    "rank_2020": "int",
    "rank_2019": "int",
    "municipality": "string",
    "population_2020": "bigint",
    "population_2019": "bigint",
    "change_pct": "double",
}


def population_ingest(
    spark: SparkSession,
    data_dir: str,
    sheet: str = SHEET,
    output_dir: str | None = None,
) -> DataFrame:
    """Load one sheet from each workbook into a typed table, and report the workbooks that fail to load."""
    output_dir = output_dir or new_shared_path(spark, "population")
    sheet_df = materialize(
        read_sheet(read_input_files(spark, data_dir, "population"), sheet, COLUMN_TYPES)
    )
    failed_workbooks = sheet_df.filter("problem IS NOT NULL").select(
        "file_id", "problem"
    )
    records, _ = run_concurrently(
        spark,
        lambda: save_table(_complete(sheet_df), f"{output_dir}/population"),
        lambda: save_table(failed_workbooks, f"{output_dir}/unusable_workbooks"),
    )
    return records


def read_records(files: DataFrame, sheet: str = SHEET) -> DataFrame:
    """Read the records from all workbooks without persisting them."""
    return _complete(read_sheet(files, sheet, COLUMN_TYPES))


def _complete(sheet_df: DataFrame) -> DataFrame:
    """Keep rows with a correctly typed value in all six columns, which filters out titles and footnotes."""
    return sheet_df.dropna(subset=list(COLUMN_TYPES)).drop("problem")
