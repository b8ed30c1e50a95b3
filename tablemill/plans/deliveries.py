"""File ingestion into ``input_files``, the landing table read by the file-based jobs."""

from pyspark.sql import DataFrame, SparkSession

from tablemill.sources.landing import read_folder
from tablemill.sources.tables import find_paths, read_table, save_table, table_path

DELIVERY_KINDS = (
    "datapoints",
    "testpoints",
    "unlabelled",
    "searches",
    "missions",
    "college",
    "population",
)


def import_files(
    spark: SparkSession, data_dir: str, source: str, kind: str
) -> DataFrame:
    """Append the text files or workbooks at ``source`` (a file, directory or glob) to ``input_files``.

    ``kind`` determines which jobs read them: datapoints, testpoints, unlabelled, searches, missions, college or
    population. Imports are not idempotent: a file imported twice is stored and counted twice.
    """
    if kind not in DELIVERY_KINDS:
        raise ValueError(
            f"the kinds of file are {', '.join(DELIVERY_KINDS)}; not {kind}"
        )
    path = table_path(data_dir, "input_files")
    max_file_id = 0
    if find_paths(spark, path):
        max_file_id = (
            read_table(spark, data_dir, "input_files")
            .selectExpr("coalesce(max(file_id), 0)")
            .first()[0]
        )
    saved = save_table(
        read_folder(spark, source, kind, first_id=max_file_id + 1), path, mode="append"
    )
    return saved.filter(saved["file_id"] > max_file_id).select(
        "file_id", "kind", "file_name"
    )
