"""Backfill a streaming job by replaying a stored table in micro-batches."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablemill.operators.relational import lookup
from tablemill.sources.batches import AppendTable
from tablemill.sources.schemas import SCHEMAS
from tablemill.sources.tables import read_table, table_path

DEFAULT_BATCHES = 3

_FILE_REGISTRY_SCHEMA = "source_file string, size bigint, modified timestamp"


def replay_as_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    output_dir: str,
    num_batches: int,
    predicate: str = "true",
) -> DataFrame:
    """Stream the table rows matching ``predicate`` in approximately ``num_batches`` micro-batches.

    A job resumed with the same ``output_dir`` receives only rows from newly added files. Raises ``ValueError`` if
    a previously streamed file was modified or deleted, because its old and new rows cannot be distinguished.

    Micro-batches consist of whole files, so a table with enough files is read in place. A table that starts with
    too few is split into staging files under ``output_dir``, once per source file. The rows are the same either way.
    """
    path = table_path(data_dir, table_name)
    df = read_table(spark, data_dir, table_name)
    columns = StructType.fromDDL(SCHEMAS[table_name]).names
    _register_files(spark, path, table_name, output_dir)
    staging = AppendTable(
        spark,
        f"{output_dir}/replayed_{table_name}",
        f"{SCHEMAS[table_name]}, source_file string",
    )
    if staging.batches() or len(df.inputFiles()) < DEFAULT_BATCHES:
        source_df = (
            df.select("*", _source_file(table_name))
            .filter(predicate)
            .select(*columns, "source_file")
        )
        unstaged_df = lookup(
            source_df,
            staging.read().select("source_file").distinct(),
            "source_file",
            "left_anti",
        )
        if (row_count := unstaged_df.count()) or not staging.batches():
            staging.write(
                staging.next_batch(),
                unstaged_df,
                maxRecordsPerFile=math.ceil(row_count / num_batches),
            )
        path, df = staging.path, staging.read()
    files_per_batch = max(1, len(df.inputFiles()) // num_batches)
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return (
        reader.option("recursiveFileLookup", path == staging.path)
        .parquet(path)
        .filter(predicate)
        .select(*columns)
    )


def _source_file(table_name: str) -> Column:
    """Return each row's file path starting at the table name, since base names can collide across partitions."""
    return F.regexp_extract(
        "_metadata.file_path", rf"/({table_name}\.parquet(?:/.*|$))", 1
    ).alias("source_file")


def _register_files(
    spark: SparkSession, path: str, table_name: str, output_dir: str
) -> None:
    """Verify that files from previous runs are unchanged and register new ones. Reads only file listings."""
    registry = AppendTable(
        spark, f"{output_dir}/files_of_{table_name}", _FILE_REGISTRY_SCHEMA
    )
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    listing = files.select(_source_file(table_name), "length", "modificationTime").toDF(
        "source_file", "size", "modified"
    )
    if registry.batches():
        if changed_file := registry.read().subtract(listing).first():
            raise ValueError(
                f"{changed_file.source_file} was streamed and then changed or removed; use a new output_dir"
            )
        listing = listing.subtract(registry.read())
    registry.write(registry.next_batch(), listing)
