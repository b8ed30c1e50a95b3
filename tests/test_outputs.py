"""Tests for job side outputs: tables, quarantined records, text files and views."""

import json
from datetime import date

from tablemill.operators.constraints import check_rows
from tablemill.plans.bookstore.reports import author_inventory, store_sales
from tablemill.plans.colleges.ingest import college_csv_ingest
from tablemill.plans.company.users import clean_users
from tablemill.plans.points.classify import knn_classify_points, line_side_labelling
from tablemill.plans.points.parsing import training_points_ingest
from tablemill.sources.tables import from_rows
from tests.compare import assert_rows
from tests.data import COLLEGE_HEADER, make_text_file_rows, write_tables


def test_reports_are_published_as_views(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path, authors=[(1, 1, "A", "B", date(1999, 12, 31))], stores=[(1, "Shop")]
    )
    store_sales(spark, tables_dir)
    author_inventory(spark, tables_dir, as_of=date(2000, 1, 1))
    sales_df = spark.sql(
        "SELECT * FROM store_sales WHERE store_name = :name", {"name": "Shop"}
    )
    assert_rows(sales_df, [(1, "Shop", 0, 0, 0)])
    assert_rows(spark.sql("SELECT * FROM author_inventory"), [(1, "A B", 0, 1, 0, 0)])


def test_clean_users_renames_then_deletes_then_inserts(spark, tmp_path):
    # All names, IDs and passwords are synthetic.
    accounts = [
        (1, "690101-0020", "ann", "pw1"),
        (2, "700101-0020", "Ann", "pw2"),
        (8, "19650101-0040", "bo", "pw3"),
    ]
    new_account_df = from_rows(
        spark, [("600101-0000", "ann")], "national_id string, user_name string"
    )
    new_account_df.write.parquet(f"{tmp_path}/new")
    tables_dir = write_tables(tmp_path, user_accounts=accounts)
    assert_rows(
        clean_users(spark, tables_dir, f"{tmp_path}/new", output_dir=tables_dir),
        [("Female", 2, 61)],
    )
    cleaned_df = spark.read.parquet(f"{tmp_path}/clean_accounts").select(
        "account_id", "user_name", "user_password"
    )
    assert_rows(cleaned_df, [(2, "Ann2", "pw2"), (9, "ann", None)])
    assert_rows(spark.read.parquet(f"{tmp_path}/duplicate_user_names"), [("Ann", 2)])


def test_malformed_college_records_are_quarantined_verbatim(spark, tmp_path):
    # These records are intentionally malformed.
    numeric_fields = ",1" * 13
    bad_lines = {
        "": "blank_line",
        f'"Open,Yes{numeric_fields}': "broken_quoting",
        "A,Yes": "field_count",
    }
    bad_lines[f"A,Yes{numeric_fields}.5"] = "bad_number"
    body = "\n".join([COLLEGE_HEADER, *bad_lines, f'"The ""A"", B",NA{numeric_fields}'])
    loaded_df = college_csv_ingest(
        spark,
        write_tables(tmp_path, input_files=make_text_file_rows(college=body)),
        f"{tmp_path}/out",
    )
    assert_rows(
        loaded_df.select("line_no", "college", "private"), [(6, 'The "A", B', None)]
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/college_quarantine").select(
            "line", "reason"
        ),
        bad_lines.items(),
    )


def test_points_are_partitioned_by_label_and_invalid_numbers_quarantined(
    spark, tmp_path
):
    files = make_text_file_rows(
        datapoints="1,0,1\n2,0,0\n3,0,0\n4,0,1.0\n1,2",
        testpoints="(0, 0)\n(1.2.3, 4)\n(-1, 2)",
    )
    tables_dir = write_tables(tmp_path, input_files=files)
    training_points_ingest(spark, tables_dir, tables_dir)
    assert_rows(
        spark.read.parquet(f"{tables_dir}/training_points/label=0").select("width"),
        [(2.0,), (3.0,)],
    )
    for k, expected in {2: (1, 1), 3: (0, 2), 10: (0, 2)}.items():
        assert_rows(
            knn_classify_points(spark, tables_dir, k, tables_dir).select(
                "predicted_label", "votes"
            ),
            [expected],
        )
    assert_rows(
        spark.read.parquet(f"{tables_dir}/point_quarantine").select("line"),
        [("4,0,1.0",), ("(1.2.3, 4)",)],
    )


def test_labelled_text_preserves_input_order_across_part_files(
    spark, many_partitions, tmp_path
):
    files = [
        (
            file_id,
            "unlabelled",
            "u",
            "".join(f"{file_id},{y}\n" for y in range(20)) + "x,y",
        )
        for file_id in (9, 3)
    ]
    line_side_labelling(
        spark, write_tables(tmp_path, input_files=files), 2, 1, f"{tmp_path}/out"
    )
    part_files = sorted(tmp_path.glob("out/labelled_points/part-*"))
    expected = "".join(
        f"({x}.00,{y}.0), {int(y > 2 * x + 1)}\n" for x in (3, 9) for y in range(20)
    )
    assert (
        len(part_files) > 1
        and "".join(path.read_text() for path in part_files) == expected
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/side_totals"),
        [(0, 28, 3.0, 9.0), (1, 12, 3.0, 3.0)],
    )
    assert spark.read.parquet(f"{tmp_path}/out/coordinate_quarantine").count() == 2
