"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import functions as F

from tablemill.sources.tables import from_rows

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = "row id key body digest node root rank tie cut line words hashes start item size block ids position a.b"


def prose(seed, n_words):
    """Generate a text of random words. Texts from different seeds rarely share a word."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnoprstuvé", k=rng.randint(2, 9)))
        for _ in range(n_words)
    )


def replace_words(text, *positions):
    """Return the text with the words at the given positions replaced."""
    words = text.split(" ")
    for position in positions:
        words[position] = "edit" + "x".join(map(str, (position, *positions)))
    return " ".join(words)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS.split()}
    )


def documents(spark, rows, extra_schema=""):
    """Build a three-partition DataFrame of ``doc_id``, ``text``, ``extra_schema`` and the conflicting columns."""
    return with_conflicting_columns(
        from_rows(spark, rows, f"doc_id bigint, text string{extra_schema}").repartition(
            3
        )
    )


LONG_TEXT = prose("long", 60_000)
SHARED_TEXT = prose("shared", 60)

# Null, empty, whitespace-only, very short and very long texts; a duplicate row; null ids; and two texts sharing an id.
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "one"),
    (-5, LONG_TEXT),
    (6, SHARED_TEXT),
    (6, SHARED_TEXT),
    (7, SHARED_TEXT),
    (None, SHARED_TEXT),
    (None, prose("anonymous", 30)),
    (None, None),
    (8, prose("first", 30)),
    (8, prose("second", 30)),
    (2**62, "Ünï\N{NO-BREAK SPACE}cödé 霧🎬 \0 " + "x" * 3000),
]
