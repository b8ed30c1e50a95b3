"""Check row numbering, running totals and row selection against plain Python.

The data is skewed: one hot key holds about a third of the rows.
"""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from tablemill.operators import ordering
from tablemill.sources.tables import from_rows
from tests.compare import assert_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

_rng = random.Random(0)
ROWS = [
    (
        row_no,
        _rng.choice(["hot", "hot", "a", "b", "c", None]),
        _rng.choice([-2, 0, 5, 5, 2**31 - 1]),
    )
    for row_no in sorted(_rng.sample(range(-200_000, 900_000), 600))
]
ROWS_DESCENDING = sorted(ROWS, key=lambda row: (-row[2], row[0]))


def group_by_key(rows: list[tuple]) -> list[list[tuple]]:
    sorted_rows = sorted(rows, key=lambda row: str(row[1]))
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[1])]


@pytest.fixture
def table(spark):
    return from_rows(
        spark,
        random.Random(1).sample(ROWS, len(ROWS)),
        "`row.no` bigint, `the key` string, value int",
    )


def test_row_index_has_no_gaps(table):
    indexed_df = ordering.row_index(
        table, [F.desc("value"), "row.no"], "place", start=10
    )
    assert_rows(
        indexed_df,
        [(*row, index) for index, row in enumerate(ROWS_DESCENDING, start=10)],
    )


@pytest.mark.parametrize("keys", [[], ["the key"]])
def test_running_total_accumulates_ties_row_by_row(table, keys):
    groups = group_by_key(ROWS_DESCENDING) if keys else [ROWS_DESCENDING]
    expected = [
        (*row, total)
        for rows in groups
        for row, total in zip(rows, accumulate(row[2] for row in rows))
    ]
    assert_rows(
        ordering.running_total(
            table, "value", [F.desc("value"), "row.no"], "total", keys, 30
        ),
        expected,
    )


@pytest.mark.parametrize("block_rows", [7, 150, 1000])
def test_number_rows_continues_across_blocks(table, block_rows):
    expected = [
        (*row, number)
        for rows in group_by_key(ROWS)
        for number, row in enumerate(rows, start=1)
    ]
    assert_rows(
        ordering.number_rows(table, ["the key"], "row.no", "number", block_rows),
        expected,
    )


def test_assign_blocks_splits_only_hot_keys(table):
    sizes = (
        ordering.assign_blocks(table, ["the key"], ["row.no"], 150)
        .groupBy("the key", "_block")
        .count()
        .collect()
    )
    assert max(size for _, _, size in sizes) <= 150
    assert {key for key, block, _ in sizes if block > 0} == {"hot"}


def test_first_per_key_preserves_all_columns(table):
    assert_rows(
        ordering.first_per_key(table, ["the key"], "row.no"),
        [rows[0] for rows in group_by_key(ROWS)],
    )


def test_top_k_and_bottom_k_preserve_sort_direction(table):
    order_by = [-F.col("value"), "row.no"]
    assert_rows(
        ordering.top_k(table, order_by, 3),
        [(*row, n) for n, row in enumerate(ROWS_DESCENDING[:3], 1)],
    )
    assert_rows(
        ordering.bottom_k(table, order_by, 3),
        [(*row, n) for n, row in enumerate(ROWS_DESCENDING[-3:], 1)],
    )


def test_top_k_per_group(table):
    expected = [
        (*row, rank)
        for rows in group_by_key(ROWS_DESCENDING)
        for rank, row in enumerate(rows[:2], start=1)
    ]
    assert_rows(
        ordering.top_k_per_group(table, ["the key"], [F.desc("value"), "row.no"], 2),
        expected,
    )


def test_drop_last_globally_and_per_key(table):
    assert_rows(ordering.drop_last(table, [], "row.no", 5), ROWS[:-5])
    expected = [row for rows in group_by_key(ROWS) for row in rows[:-5]]
    assert_rows(ordering.drop_last(table, ["the key"], "row.no", 5), expected)


@pytest.mark.parametrize("block_rows", [1000, 7])
def test_consecutive_pairs_span_hot_key_blocks(spark, many_partitions, block_rows):
    df = spark.range(60).selectExpr(
        "if(id < 50, 0, id % 2 + 1) AS key", "id", "nullif(id, 20) AS value"
    )
    values_by_key = {
        0: [n if n != 20 else None for n in range(50)],
        1: range(50, 60, 2),
        2: range(51, 60, 2),
    }
    expected = [
        (key, *pair)
        for key, values in values_by_key.items()
        for pair in zip(values, values[1:])
    ]
    assert_rows(
        ordering.consecutive_pairs(df, ["key"], ["id"], "value", block_rows), expected
    )
