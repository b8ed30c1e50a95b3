"""Test jobs on small synthetic datasets against hand-calculated expected values."""

from datetime import date
from decimal import Decimal

import pytest

from tablemill.plans.bookstore import checks, stock
from tablemill.plans.bookstore import reports as bookstore_reports
from tablemill.plans.bookstore.closing import bookstore_closing_report
from tablemill.plans.colleges import profile
from tablemill.plans.colleges.ingest import college_csv_schema
from tablemill.plans.company import reports as company_reports
from tablemill.plans.company.users import duplicate_user_names
from tablemill.plans.missions.reports import mission_counts, successful_missions
from tablemill.plans.movies.ingest import movie_id_coverage
from tablemill.plans.movies.ratings import top_rated_per_genre
from tablemill.plans.points.classify import knn_accuracy
from tablemill.streaming.bookstore import order_intake_stream
from tests.compare import assert_rows
from tests.data import COLLEGE_HEADER, make_text_file_rows, write_tables

X, Y, Z, UNKNOWN = (digit * 13 for digit in "1239")
DAY = date(2025, 1, 1)


def lines(*line_items):
    return [
        {"isbn": isbn, "quantity": quantity, "price": Decimal(price)}
        for isbn, quantity, price in line_items
    ]


@pytest.fixture(scope="module")
def bookstore(tmp_path_factory) -> str:
    """Write the sample bookstore tables and return their directory.

    Book X has two authors, Y has no price and Z has no stock. Order 3 is duplicated, and order 4 references an
    unknown store and ISBN.
    """
    birth_date = date(1950, 12, 31)
    duplicate_order = (3, None, 1, DAY, lines((X, 2, 160)))
    return write_tables(
        tmp_path_factory.mktemp("bookstore"),
        authors=[
            (1, 1, "A", "One", birth_date, [X, Y]),
            (2, 2, "B", "Two", None, [X, Z]),
            (3, 3, "C", "Three"),
        ],
        books=[
            (1, X, "X", Decimal(100), None, None, 7),
            (2, Y, "Y", None, None, None, 7),
            (3, Z, "Z", Decimal(50)),
        ],
        stores=[(1, "North", "a"), (2, "South", "b"), (3, "Idle", "c")],
        stock=[(1, 1, X, 2), (2, 2, X, 3), (3, 1, Y, 4), (4, 1, Y, 99)],
        book_orders=[
            (1, None, 2, DAY, lines((X, 1, 195))),
            (2, None, 1, DAY, lines((Y, 1, 155), (Y, 0, 1), (UNKNOWN, 0, 1))),
            duplicate_order,
            duplicate_order,
            (4, None, 9, DAY, lines((UNKNOWN, 1, 1))),
        ],
        transfer_requests=[
            (1, None, 2, 1, X, 3),
            (2, None, 1, 3, X, 4),
            (3, None, 1, 3, X, 2),
            (4, None, 1, 1, Y),
        ],
    )


def test_sales_inventory_and_publisher_reports(spark, bookstore):
    expected_sales = [
        (1, "North", 2, 3, 475),
        (2, "South", 1, 1, 195),
        (3, "Idle", 0, 0, 0),
    ]
    assert_rows(bookstore_reports.store_sales(spark, bookstore), expected_sales)
    expected_inventory = [
        (1, "A One", 2, 76, 9, 500),
        (2, "B Two", 2, None, 5, 500),
        (3, "C Three", 0, None, 0, 0),
    ]
    assert_rows(
        bookstore_reports.author_inventory(spark, bookstore), expected_inventory
    )
    assert_rows(bookstore_reports.authors_per_publisher(spark, bookstore), [(7, 2, 3)])


def test_detects_key_violations_and_unfillable_transfers(spark, bookstore):
    duplicate_keys = [("stock", 1, Y), ("book_orders", 3, None), ("order_lines", 2, Y)]
    assert_rows(
        checks.check_primary_keys(spark, bookstore),
        [(*key, "duplicate", 2) for key in duplicate_keys],
    )
    foreign_key_violations = [
        ("book_orders.store_id", "9", 1),
        ("order_lines.isbn", UNKNOWN, 2),
    ]
    assert_rows(checks.check_foreign_keys(spark, bookstore), foreign_key_violations)
    assert_rows(stock.unfillable_transfers(spark, bookstore), [(2, 1, X, 4, 2)])


def test_order_intake_validates_order_lines(spark, bookstore):
    rejected_lines = [
        (2, 2, "duplicate_line"),
        (2, 3, "unknown_book"),
        (4, 1, "unknown_store"),
    ]
    statuses_df = order_intake_stream(spark, bookstore).select(
        "order_id", "line_no", "status"
    )
    assert_rows(
        statuses_df,
        [(order_id, 1, "accepted") for order_id in (1, 2, 3)] + rejected_lines,
    )


def test_closing_report_and_views_are_idempotent(spark, bookstore, tmp_path):
    # South transfers 3 units of X to North, which transfers 4 to Idle, leaving insufficient stock for request 3.
    expected = [
        (1, "North", 2, 3, 475, 6, 4, 5, 5, 100),
        (2, "South", 1, 1, 195, 3, 0, 3, 0, 0),
        (3, "Idle", 0, 0, 0, 0, 4, 0, 4, 400),
    ]
    for _ in range(2):
        assert_rows(
            bookstore_closing_report(spark, bookstore, output_dir=str(tmp_path)),
            expected,
        )
    assert_rows(spark.table("store_sales"), [row[:5] for row in expected])
    assert_rows(
        spark.table("author_inventory").select("units", "stock_value"),
        [(9, 500), (5, 500), (0, 0)],
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/ledger/receipts").filter(
        "status != 'ok'"
    )
    assert_rows(rejected_df.select("request_id", "status"), [(3, "insufficient_stock")])


def test_parses_and_counts_successful_missions(spark, tmp_path):
    tsv_lines = [
        "Probe 2 (B)\t1969-07-20\tR\t Org \tFlyby\tSuccessful",
        "(x)\t2023-02-29\t\torg\tflyby \tSUCCESS",
        "Probe 3\t\tR\tOther\tFlyby\tSuccess",
        "Probe 4\t\tR\tOrg\tFlyby\tPartial success",
    ]
    data_dir = write_tables(
        tmp_path, input_files=make_text_file_rows(missions="\n".join(tsv_lines))
    )
    expected = [
        ("Probe 2 ", date(1969, 7, 20), "R", "Org"),
        ("", None, None, "org"),
        ("Probe 3", None, "R", "Other"),
    ]
    assert_rows(
        successful_missions(spark, data_dir).drop("file_id", "line_no", "mission_type"),
        expected,
    )
    assert_rows(mission_counts(spark, data_dir), [(1, "Org", "Flyby", 2)])


def test_manager_lookup_and_duplicate_user_names(spark, tmp_path):
    common_fields = {
        "first_name": "Al",
        "last_name": "Ek",
        "job_title": "Chief",
        "courtesy_title": "Dr.",
    }
    employees = [
        (1, None, "ann"),
        (2, 1, "Ann "),
        (3, 99, " ann"),
        (4, 4, None),
        (5, None, None),
    ]
    accounts = [
        common_fields | dict(zip(["account_id", "reports_to", "user_name"], row))
        for row in employees
    ]
    data_dir = write_tables(tmp_path, user_accounts=accounts)
    managers = ["Nobody", "Chief Al Ek", None, "Chief Al Ek", "Nobody"]
    report_df = company_reports.reports_to(spark, data_dir).select(
        "account_id", "employee_name", "manager_name"
    )
    assert_rows(
        report_df,
        [
            (account_id, "Dr. Al Ek", manager)
            for account_id, manager in enumerate(managers, 1)
        ],
    )
    assert_rows(duplicate_user_names(spark, data_dir), [(1, "Ann ", 2), (2, None, 2)])


def test_product_catalog_and_employees_per_region(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        part=[(1, "bolt", None, "steel"), (2, "loose", None, None)],
        supplier=[(1, "Acme"), (2, None)],
        lineitem=[(1, 1, 1), (2, 1, 1), (3, 1, 2), (4, 2, 1), (5, 1, 9)],
        region=[(0, "North"), (1, "Empty")],
        nation=[(0, "a", 0), (1, "b", 0), (2, "c", 1)],
        customer=[(1, "x", 0), (2, "y", 1), (3, "z", 2)],
        orders=[(1, 1), (2, 1), (3, 2), (4, 9)],
    )
    expected_catalog = [(1, 1, "bolt", "Acme", "steel"), (1, 2, "bolt", None, "steel")]
    assert_rows(company_reports.product_catalog(spark, data_dir), expected_catalog)
    assert_rows(
        company_reports.employees_per_region(spark, data_dir), [(0, "North", 2)]
    )


def test_college_csv_schema_inference(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        input_files=make_text_file_rows(
            college=',A.B,C,D\n"x, y",1,2,\nz,NA,2.5,\nshort,1'
        ),
    )
    columns = [
        ("Unnamed: 0", "string", 2, 0),
        ("A.B", "bigint", 1, 1),
        ("C", "double", 2, 0),
        ("D", "double", 0, 2),
    ]
    assert_rows(
        college_csv_schema(spark, data_dir),
        [(position, *column) for position, column in enumerate(columns)],
    )


def test_histogram_bins_and_outliers(spark, tmp_path):
    values = [(0, 10), (2, 10), (3, 55), (4, None), (100, 55)]
    colleges = [
        {"row_no": row_no, "apps": apps, "accept": accept}
        for row_no, (apps, accept) in enumerate(values)
    ]
    data_dir = write_tables(tmp_path, colleges=colleges)
    nonempty_bins_df = (
        profile.college_shared_histograms(spark, data_dir)
        .filter("n > 0")
        .drop("comparison")
    )
    bins = [("apps", 0, 4), ("apps", 9, 1), ("accept", 1, 2), ("accept", 5, 2)]
    assert_rows(
        nonempty_bins_df,
        [
            (name, bin_no, 10.0 * bin_no, 10.0 * bin_no + 10, n)
            for name, bin_no, n in bins
        ],
    )
    assert_rows(
        profile.college_pair_density(spark, data_dir),
        [("apps", "apps", 0, 0, 4), ("apps", "apps", 9, 9, 1)],
    )
    assert_rows(
        profile.college_outliers(spark, data_dir).select(
            "row_no", "column_name", "value"
        ),
        [(4, "apps", 100.0)],
    )


def test_college_report_with_two_identical_rows(spark, tmp_path):
    csv_text = "\n".join([COLLEGE_HEADER, *[f"C,Yes{',60' * 13}"] * 2])
    summary_df = profile.college_report(
        spark, write_tables(tmp_path, input_files=make_text_file_rows(college=csv_text))
    )
    # Per table: (row count, number of columns, groups or pairs that each count both colleges once).
    sizes = {
        "describe": (13, 13),
        "elite_counts": (2, 1),
        "histograms": (125, 10),
        "shared_histograms": (40, 4),
        "box_by_group": (11, 11),
        "box_columns": (5, 5),
        "pair_density": (9, 9),
    }
    assert_rows(
        summary_df,
        [
            (f"college_{name}", n_rows, 2 * n_groups, 2)
            for name, (n_rows, n_groups) in sizes.items()
        ],
    )


def test_movie_id_coverage_and_top_rated_per_genre(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        movies=[(1, "Toy", "A|B"), (2, "Toy 2", "A"), (4, "Day", "B")],
        movie_tags=[(1, None, 1, "fun")],
        ratings=[
            (None, *rating)
            for rating in [(1, 4), (1, 4), (1, 4), (2, 5), (3, 2), (3, 2.5)]
        ],
    )
    coverage_df = movie_id_coverage(spark, data_dir).select("movie_id", "coverage")
    assert_rows(coverage_df, [(1, "full"), (2, "partial"), (3, "orphan"), (4, "cold")])
    top_rated_df = top_rated_per_genre(spark, data_dir).select(
        "genre", "place", "movie_id", "weighted_rating"
    )
    assert_rows(
        top_rated_df,
        [("A", 1, 2, 4.078947), ("A", 2, 1, 3.879310), ("B", 1, 1, 3.879310)],
        1e-6,
    )


def test_knn_accuracy_uses_leave_one_out_validation(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        input_files=make_text_file_rows(datapoints="0,0,0\n1,0,0\n3,0,1\n9,0,1"),
    )
    assert_rows(
        knn_accuracy(spark, data_dir, k=1),
        [(0, 0, 2, 0.75), (1, 0, 1, 0.75), (1, 1, 1, 0.75)],
    )
