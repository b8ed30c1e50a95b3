"""Reports on product suppliers, regional headcount and the management hierarchy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.text import full_name
from tablemill.operators.hierarchy import resolve_hierarchy
from tablemill.operators.relational import count_linked_members, lookup
from tablemill.sources.tables import read_table, read_tables

NO_MANAGER = "Nobody"


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product and supplier, excluding products without a category."""
    parts, suppliers, shipments = read_tables(
        spark, data_dir, "part", "supplier", "lineitem"
    )
    product_suppliers = shipments.selectExpr(
        "l_partkey AS product_id", "l_suppkey AS supplier_id"
    ).distinct()
    products = parts.selectExpr(
        "p_partkey AS product_id", "p_name AS product", "p_type AS category"
    )
    companies = suppliers.selectExpr("s_suppkey AS supplier_id", "s_name AS company")
    supplied_products = lookup(
        product_suppliers,
        products.filter("category IS NOT NULL"),
        "product_id",
        "inner",
    )
    catalog = lookup(supplied_products, companies, "supplier_id", "inner")
    return catalog.select("product_id", "supplier_id", "product", "company", "category")


def employees_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the employees with at least one assignment in each region's territories.

    Employees are read from ``customer`` and territories from ``nation``. Each row of ``orders`` assigns an
    employee to their territory.
    """
    regions, nations, employees, orders = read_tables(
        spark, data_dir, "region", "nation", "customer", "orders"
    )
    assigned_employees = employees.join(
        orders.selectExpr("o_custkey AS c_custkey").distinct(), "c_custkey"
    )
    assignments = assigned_employees.selectExpr(
        "c_nationkey AS territory", "c_custkey AS employee"
    )
    territories = nations.selectExpr(
        "n_nationkey AS territory", "n_regionkey AS region_id"
    )
    counts = count_linked_members(
        territories, assignments, "territory", "region_id", "employee"
    )
    region_counts = regions.toDF("region_id", "region_name").join(counts, "region_id")
    return region_counts.selectExpr(
        "region_id", "region_name", "members AS employee_count"
    )


def reports_to(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each employee with their manager's name: 'Nobody' if they have none, null if the id is unmatched."""
    accounts = read_table(spark, data_dir, "user_accounts")
    managers = accounts.select(
        F.col("account_id").alias("reports_to"),
        full_name("job_title", "first_name", "last_name").alias("manager"),
    )
    return lookup(accounts, managers, "reports_to").select(
        "account_id",
        "first_name",
        "last_name",
        "job_title",
        full_name("courtesy_title", "first_name", "last_name").alias("employee_name"),
        F.when(F.isnull("reports_to"), NO_MANAGER)
        .otherwise(F.col("manager"))
        .alias("manager_name"),
    )


def management_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each employee's root manager and hierarchy depth, flagging dangling references and cycles."""
    return resolve_hierarchy(
        read_table(spark, data_dir, "user_accounts"), "account_id", "reports_to"
    )
