"""Sales and inventory reports. The input feeds are not validated here."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.dates import DEFAULT_AS_OF, year_diff
from tablemill.functions.text import full_name
from tablemill.operators.ordering import first_per_key
from tablemill.operators.relational import count_linked_members, lookup
from tablemill.plans.bookstore.tables import book_authors, one_copy
from tablemill.sources.tables import create_temp_view, read_tables


def store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, units sold and revenue per store, and register the temp view ``store_sales``."""
    stores, orders = read_tables(spark, data_dir, "stores", "book_orders")
    return create_temp_view(
        sales_per_store(stores, order_totals(orders)), "store_sales"
    )


def order_totals(orders: DataFrame) -> DataFrame:
    """Return sales totals for each deduplicated order. Order lines are aggregated before any shuffle."""
    to_decimal = "CAST({} AS decimal(38,2))".format
    units = "aggregate(order_lines.quantity, 0L, (total, quantity) -> total + coalesce(quantity, 0))"
    amounts = "zip_with(order_lines.quantity, order_lines.price, (quantity, price) -> quantity * price)"
    revenue = f"aggregate({amounts}, {to_decimal(0)}, (total, amount) -> {to_decimal('total + coalesce(amount, 0)')})"
    return one_copy(
        orders.selectExpr(
            "order_id",
            "store_id",
            "1L AS order_count",
            f"{units} AS units_sold",
            f"{revenue} AS revenue",
        )
    )


def sales_per_store(stores: DataFrame, totals: DataFrame) -> DataFrame:
    """Aggregate order totals or previous reports by store, filling in zeros for stores with no sales."""
    sums = [
        F.sum(name).alias(name) for name in ("order_count", "units_sold", "revenue")
    ]
    return stores.join(
        totals.groupBy("store_id").agg(*sums), "store_id", "left"
    ).selectExpr(
        "store_id",
        "store_name",
        "coalesce(order_count, 0) AS order_count",
        "coalesce(units_sold, 0) AS units_sold",
        "CAST(coalesce(revenue, 0) AS decimal(38,2)) AS revenue",
    )


def author_inventory(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return title count, age, stock units and value per author, and register the temp view ``author_inventory``.

    Each feed is deduplicated by key, keeping the first row.
    """
    authors, books, stock = read_tables(spark, data_dir, "authors", "books", "stock")
    balances = first_per_key(
        stock.dropna(subset=["store_id", "isbn"]), ["store_id", "isbn"], "row_no"
    )
    author_books = _deduplicate_authors(authors).withColumn(
        "isbn", F.explode_outer(F.array_distinct("isbns"))
    )
    report = inventory_per_author(
        author_books, first_per_key(books, ["isbn"], "row_no"), balances, as_of
    )
    return create_temp_view(report, "author_inventory")


def inventory_per_author(
    author_books: DataFrame, books: DataFrame, balances: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate inventory by author.

    ``author_books`` has one row per author and ``isbn``, with a null ``isbn`` for authors without books.
    A co-authored book counts in full for each author. Stock is aggregated per book before the join to authors,
    which avoids an author-by-store fan-out.
    """
    book_stock = books.join(
        balances.groupBy("isbn").agg(F.sum("quantity").alias("units")), "isbn", "left"
    )
    book_stock = book_stock.selectExpr(
        "isbn", "true AS in_catalogue", "units", "units * price AS stock_value"
    )
    author_books = author_books.select(
        "author_id",
        full_name("first_name", "last_name").alias("author_name"),
        year_diff("birth_date", as_of).alias("age"),
        "isbn",
    )
    return (
        lookup(author_books, book_stock, "isbn")
        .groupBy("author_id", "author_name", "age")
        .agg(
            F.expr("count(in_catalogue) AS titles"),
            F.expr("coalesce(sum(units), 0) AS units"),
            F.expr(
                "CAST(coalesce(sum(stock_value), 0) AS decimal(38,2)) AS stock_value"
            ),
        )
        .select("author_id", "author_name", "titles", "age", "units", "stock_value")
    )


def authors_per_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct authors and distinct author-book pairs per publisher.

    Each feed is deduplicated by key, keeping the first row. Publishers with no known authors are omitted.
    """
    authors, books = read_tables(spark, data_dir, "authors", "books")
    catalogue = first_per_key(books, ["isbn"], "row_no")
    links = book_authors(_deduplicate_authors(authors))
    counts = count_linked_members(catalogue, links, "isbn", "publisher_id", "author_id")
    return counts.toDF("publisher_id", "author_count", "link_count")


def _deduplicate_authors(authors: DataFrame) -> DataFrame:
    return first_per_key(
        authors.filter("author_id IS NOT NULL"), ["author_id"], "row_no"
    )
