"""Check that workbook ingestion round-trips exactly and that population reports match plain Python references."""

from itertools import accumulate

import pytest

from tablemill.plans.population import reports
from tablemill.plans.population.ingest import population_ingest
from tests.compare import assert_rows
from tests.data import read_rows, workbook, write_tables


def test_ingest_round_trips_valid_rows_from_named_sheet(spark, tmp_path):
    valid_rows = {
        5: [1, 2, " Öby & <Å> ", 2**53 + 1, 9, -1.25],
        9: [2, 1, "Alby", 7.0, 0, 3],
    }
    skipped_rows = {
        1: [1, 1, "the header row", 1, 1, 1],
        2: ["A title"],
        6: [1, 1, "dots for a number", "..", 1, 1],
        7: [1, None, "a blank cell", 1, 1, 1],
        8: [1, 1, "a fraction of a person", 1.5, 1, 1],
        10: [1, 1, 404, 1, 1, 1],
        11: [2**31, 1, "a rank too large", 1, 1, 1],
        12: [1, 1, "a number stored as text", "12", 1, 1],
    }
    sheet = dict(sorted((valid_rows | skipped_rows).items()))
    valid_xlsx = workbook({"Draft": {2: [9, 9, "Decoy", 9, 9, 9]}, "Final": sheet})
    # The third workbook is intentionally truncated.
    workbooks = [
        valid_xlsx,
        workbook({"Final": sheet}, shared_strings=False),
        valid_xlsx[:-30],
        None,
        workbook({"final": sheet}),
    ]
    files = [
        (file_id, "population", "p.xlsx", None, content)
        for file_id, content in enumerate(workbooks, start=1)
    ]
    tables_dir = write_tables(
        tmp_path, input_files=[*files, (9, "college", "other.xlsx", None, valid_xlsx)]
    )

    loaded_df = population_ingest(
        spark, tables_dir, sheet="Final", output_dir=f"{tmp_path}/out"
    )
    assert_rows(
        loaded_df,
        [
            (file_id, row_no, *cells)
            for file_id in (1, 2)
            for row_no, cells in valid_rows.items()
        ],
    )
    unusable_df = spark.read.parquet(f"{tmp_path}/out/unusable_workbooks")
    assert_rows(
        unusable_df, [(3, "unreadable"), (4, "unreadable"), (5, "missing_sheet")]
    )


@pytest.fixture
def records(spark, data_dir, many_partitions) -> list[tuple]:
    """Return the ingested records sorted by 2020 population, descending.

    Each record is (file_id, sheet_row, municipality, population_2020, population_2019).
    """
    loaded_df = population_ingest(spark, data_dir).drop(
        "rank_2020", "rank_2019", "change_pct"
    )
    return sorted(
        map(tuple, loaded_df.collect()), key=lambda record: (-record[3], record[:2])
    )


def test_report_lists_largest_and_smallest_municipalities(
    spark, data_dir, records, tmp_path
):
    totals = sum(record[3] for record in records), sum(record[4] for record in records)
    expected = [
        (category, rank, *record[:4], *totals)
        for category, category_records in {
            "largest": records[:5],
            "smallest": records[-5:],
        }.items()
        for rank, record in enumerate(category_records, start=1)
    ]
    assert_rows(
        reports.population_report(spark, data_dir, output_dir=str(tmp_path)), expected
    )
    assert spark.read.parquet(f"{tmp_path}/population_by_name").count() == len(records)


def test_shares_and_lookup_by_name(spark, data_dir, records):
    expected = [
        (*record[:4], record[3] / 2, n if n <= 3 else None)
        for n, record in enumerate(records, start=1)
    ]
    assert_rows(reports.population_shares(spark, data_dir, total=200), expected)
    assert_rows(
        reports.population_shares(spark, data_dir, 200, "Alby"),
        [row for row in expected if row[2] == "Alby"],
    )


def test_ranking_by_name_and_population(spark, data_dir, records):
    sorted_by_name = sorted(records, key=lambda record: (record[2], record[:2]))
    expected = [
        (*record[:4], sorted_by_name.index(record), index)
        for index, record in enumerate(records)
    ]
    assert_rows(reports.population_ranking(spark, data_dir), expected)


def test_totals_include_unusable_workbooks(spark, data_dir, records):
    expected = []
    for file_id in [
        file["file_id"]
        for file in read_rows(data_dir, "input_files")
        if file["kind"] == "population"
    ]:
        pop_2020, pop_2019 = (
            [record[index] for record in records if record[0] == file_id]
            for index in (3, 4)
        )
        stats = (
            (sum(pop_2020) / len(pop_2020), min(pop_2020), max(pop_2020))
            if pop_2020
            else (None, None, None)
        )
        expected.append((file_id, len(pop_2020), sum(pop_2020), sum(pop_2019), *stats))
    assert_rows(reports.population_totals(spark, data_dir), expected)


def test_drop_last_removes_five_rows_per_file(spark, data_dir, records):
    expected = [
        row
        for row in records
        if sum(other[0] == row[0] and other[1] > row[1] for other in records) >= 5
    ]
    assert_rows(reports.population_drop_last(spark, data_dir), expected)


def test_running_totals(spark, data_dir, records):
    expected = [
        (
            *row[:2],
            row[3],
            total,
            sum(other[3] for other in records[: index + 1] if other[0] == row[0]),
        )
        for index, (row, total) in enumerate(
            zip(records, accumulate(record[3] for record in records))
        )
    ]
    assert_rows(reports.population_running_total(spark, data_dir), expected)
