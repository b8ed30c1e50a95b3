"""Load raw input files as a table with one row per file, and split them into numbered lines.

Processing is parallelized across files: there can be any number of them, but each must fit in a single row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.operators.ordering import row_index
from tablemill.sources.tables import find_paths, read_table

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def read_input_files(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read the ``input_files`` table in ``data_dir``, filtered by ``kind``."""
    return read_table(spark, data_dir, "input_files").filter(F.col("kind") == kind)


def read_folder(
    spark: SparkSession, path: str, kind: str, first_id: int = 1
) -> DataFrame:
    """Read UTF-8 text files and .xlsx workbooks from a file system into the ``input_files`` schema.

    ``path`` may be a file, a directory or a glob. File IDs are assigned in path order.
    """
    files = spark.read.format("binaryFile").load(find_paths(spark, path) or path)
    file_ids = row_index(files.select("path"), ["path"], "file_id", start=first_id)
    is_workbook = F.lower("path").endswith(".xlsx")
    text = F.ltrim(F.col("content").cast("string"), F.lit(_BYTE_ORDER_MARK))
    return files.join(file_ids, "path").select(
        "file_id",
        F.lit(kind).alias("kind"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.when(~is_workbook, text).alias("body"),
        F.when(is_workbook, F.col("content")).alias("workbook"),
    )


def split_into_lines(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode files into one row ``(file_id, *passthrough_cols, line_no, line)`` per line, including blank lines.

    Lines are numbered from 1 and end with LF or CRLF. A trailing newline does not produce an extra line.
    """
    split_df = files.filter("body != ''").selectExpr(
        "file_id",
        *passthrough_cols,
        r"split(if(endswith(body, '\n'), body, body || '\r\n'), '\r?\n') AS pieces"
    )
    lines = split_df.selectExpr(
        "*", "posexplode(slice(pieces, 1, size(pieces) - 1)) AS (position, line)"
    )
    return lines.selectExpr(
        "file_id", *passthrough_cols, "position + 1 AS line_no", "line"
    )


def write_lines(df: DataFrame, text_col: str, path: str) -> None:
    """Write a column as plain text. Reading the part files in name order gives the original line order."""
    df.orderBy("file_id", "line_no").select(text_col).write.mode("overwrite").text(path)
