"""String cleaning, splitting and concatenation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablemill.functions.columns import ColumnOrName, column

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    return F.btrim(column(text), F.lit(WHITE_SPACE))


def normalize_name(text: ColumnOrName) -> Column:
    """Normalize a name for comparison by lowercasing it and trimming trailing spaces."""
    return F.lower(F.rtrim(column(text)))


def before_delimiter(text: ColumnOrName, delimiter: str = "(") -> Column:
    """Return the text before the first ``delimiter``, or the whole text if there is none."""
    return F.substring_index(column(text), delimiter, 1)


def full_name(*parts: ColumnOrName) -> Column:
    """Join the parts with single spaces. Unlike ``concat_ws``, the result is null if any part is null."""
    interleaved = [expr for part in parts for expr in (F.lit(" "), column(part))]
    return F.concat(*interleaved[1:])


def split_literal(text: ColumnOrName, separator: str) -> Column:
    """Split on every occurrence of a literal separator, keeping empty strings."""
    pattern = "".join(char if char.isalnum() else "\\" + char for char in separator)
    return F.split(column(text), pattern)
