"""Read a named sheet from multiple .xlsx workbooks.

Python tasks only extract raw cells from the zipped XML. Column expressions handle naming and casting.
"""

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator, Mapping
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tablemill.functions.columns import quoted

_RAW_ROW_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "sheet_row": pa.int32(),
        "problem": pa.string(),
        "texts": pa.list_(pa.string()),
        "numbers": pa.list_(pa.string()),
    }
)
_ROWS_PER_BATCH = 10_000
# Exceptions raised when an archive or XML part is truncated, encrypted or corrupt.
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    OSError,
    LookupError,
    ValueError,
    RuntimeError,
)


def read_sheet(
    files: DataFrame, sheet_name: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Rows ``(file_id, sheet_row, problem, *types)`` from below the header row of each ``workbook``.

    ``types`` names columns A, B, ... in order. A cell that is blank or of another type is null. A workbook
    that cannot be used gives one row whose ``problem`` is 'unreadable' or 'missing_sheet'.
    """
    num_columns = len(column_types)

    def parse_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for file_id, workbook in zip(
                batch["file_id"].to_pylist(), batch["workbook"]
            ):
                buffer += [
                    (file_id, *row)
                    for row in _read_workbook_rows(
                        workbook.as_py(), sheet_name, num_columns
                    )
                ]
                if len(buffer) >= _ROWS_PER_BATCH:
                    yield pa.record_batch(list(zip(*buffer)), schema=_RAW_ROW_SCHEMA)
                    buffer = []
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=_RAW_ROW_SCHEMA)

    raw_df = files.select("file_id", "workbook").mapInArrow(
        parse_workbooks, from_arrow_schema(_RAW_ROW_SCHEMA)
    )
    cell_exprs = [
        f"{_cell(index, dtype)} AS {quoted(name)}"
        for index, (name, dtype) in enumerate(column_types.items())
    ]
    return raw_df.selectExpr("file_id", "sheet_row", "problem", *cell_exprs)


def _cell(index: int, dtype: str) -> str:
    if dtype == "string":
        return f"nullif(texts[{index}], '')"
    double_expr = f"try_cast(numbers[{index}] AS double)"
    if dtype == "double":
        return f"if(abs({double_expr}) < double('inf'), {double_expr}, NULL)"
    integer_from_double = (
        f"if({double_expr} % 1 = 0, try_cast({double_expr} AS {dtype}), NULL)"
    )
    return f"coalesce(try_cast(numbers[{index}] AS {dtype}), {integer_from_double})"


def _read_workbook_rows(
    workbook: bytes | None, sheet_name: str, num_columns: int
) -> list[tuple]:
    try:
        with zipfile.ZipFile(io.BytesIO(workbook or b"")) as archive:
            sheet_path = _find_sheet_part(archive, sheet_name)
            if sheet_path is None:
                return [(None, "missing_sheet", None, None)]
            return list(_iter_sheet_rows(archive, sheet_path, num_columns))
    except _CORRUPT_WORKBOOK_ERRORS:
        return [(None, "unreadable", None, None)]


def _find_sheet_part(archive: zipfile.ZipFile, sheet_name: str) -> str | None:
    relationships = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    targets = {rel.attrib["Id"]: rel.attrib["Target"] for rel in relationships}
    for sheet in ElementTree.fromstring(archive.read("xl/workbook.xml")).iterfind(
        "{*}sheets/{*}sheet"
    ):
        attributes = {name.rpartition("}")[2]: value for name, value in sheet.items()}
        if attributes["name"] == sheet_name:
            return posixpath.normpath(
                posixpath.join("/xl", targets[attributes["id"]])
            ).lstrip("/")
    return None


def _iter_sheet_rows(
    archive: zipfile.ZipFile, sheet_path: str, num_columns: int
) -> Iterator[tuple]:
    shared_strings = []
    if "xl/sharedStrings.xml" in archive.namelist():
        shared_strings = [
            _extract_text(item)
            for item in ElementTree.fromstring(archive.read("xl/sharedStrings.xml"))
        ]
    worksheet = ElementTree.fromstring(archive.read(sheet_path))
    namespace = worksheet.tag.removesuffix("worksheet")
    row_number = 0
    for row in worksheet.iter(f"{namespace}row"):
        row_number = int(row.get("r", row_number + 1))
        texts = [None] * num_columns
        numbers = [None] * num_columns
        index = -1
        for cell in row:
            index = _column_index(cell.attrib["r"]) if "r" in cell.attrib else index + 1
            if not 0 <= index < num_columns:
                continue
            cell_type = cell.get("t", "n")
            value = cell.findtext(f"{namespace}v")
            if cell_type == "n":
                numbers[index] = value
            elif cell_type == "s" and value:
                texts[index] = shared_strings[int(value)]
            elif cell_type == "str":
                texts[index] = value
            elif cell_type == "inlineStr":
                texts[index] = "".join(
                    map(_extract_text, cell.findall(f"{namespace}is"))
                )
        if row_number > 1:
            yield row_number, None, texts, numbers


def _extract_text(item: ElementTree.Element) -> str:
    """Concatenate a string item's plain text and rich text runs, excluding phonetic hints."""
    return "".join(
        _extract_text(child) if child.tag.endswith("}r") else child.text or ""
        for child in item
        if child.tag.endswith(("}t", "}r"))
    )


def _column_index(cell_ref: str) -> int:
    index = 0
    for letter in cell_ref.rstrip("0123456789"):
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1
