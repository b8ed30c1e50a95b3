"""Column expressions over texts, and a way to work beside a table's own columns without touching them."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import ColumnOrName, column

SPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = rf"[^{SPACE_CHARS}]+"


def null_to_empty(text: ColumnOrName) -> Column:
    """The text, or an empty one in place of null."""
    return F.coalesce(column(text), F.lit(""))


def split_words(text: ColumnOrName) -> Column:
    """The runs of characters between ASCII white space. Splitting at one character needs no regular expression."""
    spaced = reduce(
        lambda plain, blank: F.replace(plain, F.lit(blank), F.lit(" ")),
        "\t\n\v\f\r",
        null_to_empty(text),
    )
    return F.array_remove(F.split(spaced, " "), "")


def digest(text: ColumnOrName) -> Column:
    """Sixteen bytes that stand for a text in joins and groups."""
    return F.unhex(F.substring(F.sha2(null_to_empty(text), 256), 1, 32))


def row_key(id_column: ColumnOrName, text: ColumnOrName) -> Column:
    """A key that two rows share only if they have the same id, null included, and the same text."""
    return digest(F.concat_ws(":", column(id_column), F.xxhash64(null_to_empty(text))))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, even where ``body`` uses it for each element of an array."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def word_windows(
    words: Column, size: int, make: Callable[[list[Column], Column], Column]
) -> Column:
    """An array of ``make(window, start)`` for each run of ``size`` words. It is empty if there are fewer."""
    starts = F.when(
        F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)
    ).otherwise(F.array())
    return F.transform(
        starts, lambda start: make([words[start + step] for step in range(size)], start)
    )


def pack(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Fold each row into the struct ``row`` and put ``columns`` beside it, where no name can clash."""
    return rows.select(
        F.struct("*").alias("row"),
        *[value.alias(name) for name, value in columns.items()],
    )


def pack_with_fields(rows: DataFrame, costly: Column) -> DataFrame:
    """Like ``pack``, with the fields of a struct that is evaluated once, whatever later steps do with them.

    The optimizer leaves a generator's output alone. Its input must not be a named column, or that is computed a
    second time to test that it is not empty.
    """
    return rows.select(F.struct("*").alias("row"), F.inline(F.array(costly)))


def unpack(packed: DataFrame, /, **columns: Column) -> DataFrame:
    """Unfold ``row`` and add ``columns``. Each takes the place of a field with its name, in any case."""
    added = {name.lower(): value.alias(name) for name, value in columns.items()}
    fields = packed.schema["row"].dataType.names
    return packed.select(
        *[added.pop(name.lower(), F.col("row")[name].alias(name)) for name in fields],
        *added.values(),
    )
