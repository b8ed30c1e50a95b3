"""Data quality checks that report constraint violations in the raw bookstore feeds."""

from pyspark.sql import DataFrame, SparkSession

from tablemill.operators.constraints import (
    check_foreign_key,
    check_primary_key,
    check_rows,
)
from tablemill.operators.relational import union_all
from tablemill.plans.bookstore.tables import (
    FEEDS,
    PARENTS,
    TABLES,
    book_authors,
    one_copy,
    order_lines,
)
from tablemill.sources.tables import read_table


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incomplete or duplicate primary keys across all seven tables.

    Authors without an ID are new rather than invalid, so they and their ``book_authors`` rows are excluded.
    """
    tables = {name: read_table(spark, data_dir, name) for name in FEEDS}
    tables["authors"] = tables["authors"].filter("author_id IS NOT NULL")
    tables["book_authors"] = book_authors(tables["authors"])
    # Order line keys can only collide within an order, so only orders with a duplicate or null ISBN need a shuffle.
    has_key_violation = (
        "size(array_distinct(array_compact(order_lines.isbn))) < size(order_lines)"
    )
    tables["order_lines"] = order_lines(
        one_copy(tables["book_orders"].filter(has_key_violation))
    )

    def check_table(name: str) -> DataFrame:
        key = TABLES[name].key
        return check_primary_key(tables[name], key).selectExpr(
            f"'{name}' AS table_name",
            f"bigint({'NULL' if key[0] == 'isbn' else key[0]}) AS key_id",
            f"string({'isbn' if 'isbn' in key else 'NULL'}) AS key_isbn",
            "problem",
            "row_count",
        )

    return union_all(map(check_table, TABLES))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned store IDs and ISBNs. A parent row counts as a match even if it is itself invalid."""
    tables = {name: read_table(spark, data_dir, name) for name in FEEDS}
    tables["book_authors"] = book_authors(tables["authors"])
    order_isbns = one_copy(tables["book_orders"].select("order_id", "order_lines.isbn"))
    tables["order_lines"] = order_isbns.selectExpr("explode(isbn) AS isbn")
    tables["book_orders"] = one_copy(tables["book_orders"])
    return union_all(
        check_foreign_key(tables[name], tables[PARENTS[key]], key).selectExpr(
            f"'{name}.{key}' AS reference_name",
            f"string({key}) AS missing_value",
            "row_count",
        )
        for name, constraints in TABLES.items()
        for key in constraints.foreign_keys
    )


def check_row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every missing, wrong-length or negative value, with a reference to its row.

    ``row_ref`` is the value of the row's first column, and ``line_no`` is 0 for tables other than ``order_lines``.
    """
    tables = {
        name: read_table(spark, data_dir, name).selectExpr("*", "0 AS line_no")
        for name in FEEDS
    }
    tables["order_lines"] = order_lines(tables["book_orders"].drop("line_no"))
    violations = union_all(
        check_rows(df, TABLES[name].rules).selectExpr(
            f"'{name}' AS table_name",
            f"{df.columns[0]} AS row_ref",
            "line_no",
            "column_name",
            "problem",
        )
        for name, df in tables.items()
    )
    # Duplicate orders repeat their violations. Deduplicating those shuffles far less data than deduplicating orders.
    return violations.distinct()
