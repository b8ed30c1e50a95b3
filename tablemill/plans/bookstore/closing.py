"""End-to-end bookstore pipeline: load the feeds, apply transfers and build the closing report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.dates import DEFAULT_AS_OF
from tablemill.operators.relational import lookup, union_all
from tablemill.plans.bookstore.load import LoadedFeeds
from tablemill.plans.bookstore.reports import inventory_per_author, sales_per_store
from tablemill.plans.bookstore.stock import StockLedger
from tablemill.sources.tables import create_temp_view, read_table
from tablemill.workspace import new_shared_path


def bookstore_closing_report(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Load and validate the feeds, apply the transfers, and report each store's sales, movements and closing stock.

    Rejected rows are excluded from all totals, and orders do not change stock. The validated tables and quarantined
    rows are written to ``output_dir``. The updated stock and one receipt per request are written under ``ledger``,
    which makes reruns idempotent. Registers the temp views ``store_sales`` and ``author_inventory`` over these tables.
    """
    output_dir = output_dir or new_shared_path(spark, "closing")
    tables = LoadedFeeds.write(spark, data_dir, output_dir).tables
    ledger = StockLedger(tables["stock"], tables["stores"], f"{output_dir}/ledger")
    ledger.transfer(read_table(spark, data_dir, "transfer_requests"))

    author_books = lookup(tables["authors"], tables["book_authors"], "author_id")
    create_temp_view(
        inventory_per_author(author_books, tables["books"], ledger.balances(), as_of),
        "author_inventory",
    )
    sales = sales_per_store(
        tables["stores"], _order_totals(tables["book_orders"], tables["order_lines"])
    )
    report = create_temp_view(sales, "store_sales").join(
        _stock_per_store(ledger, tables["books"]), "store_id", "left"
    )
    return report.fillna(0)


def _order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    sums = map(
        F.expr, ["sum(quantity) AS units_sold", "sum(quantity * price) AS revenue"]
    )
    return orders.join(
        lines.groupBy("order_id").agg(*sums), "order_id", "left"
    ).withColumn("order_count", F.lit(1))


def _stock_per_store(ledger: StockLedger, books: DataFrame) -> DataFrame:
    priced_balances = lookup(ledger.balances(), books.select("isbn", "price"), "isbn")
    unpivot_expr = "stack(2, to_store_id, quantity, 0, from_store_id, 0, quantity) AS (store_id, received, sent)"
    movements = ledger.receipts().filter("status = 'ok'").selectExpr(unpivot_expr)
    return (
        union_all([priced_balances, movements])
        .groupBy("store_id")
        .agg(
            F.expr("sum(opening_quantity) AS opening_units"),
            F.expr("sum(received) AS units_in"),
            F.expr("sum(sent) AS units_out"),
            F.expr("sum(quantity) AS closing_units"),
            F.expr("CAST(sum(quantity * price) AS decimal(38,2)) AS closing_value"),
        )
    )
