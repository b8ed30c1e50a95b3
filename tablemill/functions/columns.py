"""Helpers for literal column names, where dots, spaces and brackets are part of the name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote ``name`` as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Convert a literal column name to a Column. Column expressions are returned unchanged."""
    return F.col(quoted(value)) if isinstance(value, str) else value
