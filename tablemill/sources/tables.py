"""Helpers for Parquet tables, DataFrames built from local data, and temporary views."""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablemill.sources.schemas import SCHEMAS


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path under ``data_dir``. It may be a single Parquet file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths matching a glob on any Hadoop-compatible file system."""
    glob = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = glob.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(glob)
    return [status.getPath().toString() for status in statuses or []]


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple input tables and return them in the order given."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def save_table(
    df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as a Parquet table and return a DataFrame that reads it back.

    ``partition_by`` lists the columns used to partition the output into directories.
    """
    df.write.parquet(path, mode=mode, partitionBy=list(partition_by) or None)
    saved_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return saved_df.select(*df.columns) if partition_by else saved_df


def from_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, so Spark knows its size and launches no tasks for it."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def from_matrices(
    spark: SparkSession, prefix: str, names: Sequence[str], /, **matrices: np.ndarray
) -> DataFrame:
    """Unpivot square matrices to one row per name pair (``<prefix>_a``, ``<prefix>_b``). NaN becomes null."""
    row_indices, col_indices = np.indices((len(names), len(names))).reshape(2, -1)
    labels = pa.array(names, pa.string())
    values = {
        name: pa.array(matrix.ravel(), from_pandas=True)
        for name, matrix in matrices.items()
    }
    pairs = {
        f"{prefix}_a": labels.take(row_indices),
        f"{prefix}_b": labels.take(col_indices),
    }
    return spark.createDataFrame(pa.table(pairs | values))


def create_temp_view(df: DataFrame, view_name: str) -> DataFrame:
    """Create or replace a temporary view of ``df`` and return ``df``."""
    df.createOrReplaceTempView(view_name)
    return df
