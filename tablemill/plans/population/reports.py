"""Population rankings, totals and shares. Ties are always broken by ascending ``file_id``, then ``sheet_row``."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablemill.functions.numbers import percent_of
from tablemill.operators.ordering import (
    bottom_k,
    drop_last,
    row_index,
    running_total,
    top_k,
)
from tablemill.operators.relational import union_all
from tablemill.plans.population.ingest import SHEET, population_ingest, read_records
from tablemill.sources.landing import read_input_files
from tablemill.sources.tables import save_table
from tablemill.workspace import materialize, new_shared_path, run_concurrently

# Sweden's population at the end of 2020.
NATIONAL_POPULATION = 10_379_295

_RECORD_KEY = ["file_id", "sheet_row"]
_ORDER_BY_NAME = ["municipality", *_RECORD_KEY]
_REPORT_COLUMNS = [*_RECORD_KEY, "municipality", "population_2020"]


def population_report(
    spark: SparkSession,
    data_dir: str,
    n: int = 5,
    sheet_name: str = SHEET,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest the workbooks and return the ``n`` largest and smallest municipalities with 2019 and 2020 totals.

    Also writes the records to two sorted tables, ``population_by_name`` and ``population_by_size``.
    """
    output_dir = output_dir or new_shared_path(spark, "population")
    records = population_ingest(spark, data_dir, sheet_name, output_dir)
    totals, *_ = run_concurrently(
        spark,
        records.selectExpr(
            "sum(population_2020) AS total_2020", "sum(population_2019) AS total_2019"
        ).first,
        lambda: save_table(
            records.orderBy(*_ORDER_BY_NAME), f"{output_dir}/population_by_name"
        ),
        lambda: save_table(
            records.orderBy(*_order_by_population_desc()),
            f"{output_dir}/population_by_size",
        ),
    )
    extremes = union_all(
        select_k(records, _order_by_population_desc(), n).select(
            F.lit(label).alias("extreme"), "place", *_REPORT_COLUMNS
        )
        for label, select_k in {"largest": top_k, "smallest": bottom_k}.items()
    )
    return extremes.withColumns(
        {name: F.lit(total).cast("bigint") for name, total in totals.asDict().items()}
    )


def population_shares(
    spark: SparkSession,
    data_dir: str,
    total: int = NATIONAL_POPULATION,
    municipality: str | None = None,
) -> DataFrame:
    """Compute each record's percentage of the national population ``total`` and rank the top three.

    If ``municipality`` is set, return only records whose name matches it exactly.
    """
    records = materialize(_load_records(spark, data_dir).select(*_REPORT_COLUMNS))
    largest = top_k(records, _order_by_population_desc(), 3, "top_place").select(
        *_RECORD_KEY, "top_place"
    )
    if municipality is not None:
        records = records.filter(F.col("municipality") == municipality)
    shares = records.withColumn("share_pct", percent_of("population_2020", total))
    return shares.join(F.broadcast(largest), _RECORD_KEY, "left")


def population_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add two consecutive, zero-based row indexes: one by name and one by descending population."""
    by_name = row_index(
        materialize(_load_records(spark, data_dir).select(*_REPORT_COLUMNS)),
        _ORDER_BY_NAME,
        "name_index",
    )
    return row_index(by_name, _order_by_population_desc(), "size_index")


def population_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate population per workbook, including unusable ones, to expose empty or anomalous input files."""
    files = read_input_files(spark, data_dir, "population").select("file_id")
    agg_exprs = [
        "count(sheet_row) AS record_count",
        "coalesce(sum(population_2020), 0) AS total_2020",
        "coalesce(sum(population_2019), 0) AS total_2019",
        "avg(population_2020) AS mean_2020",
        "min(population_2020) AS min_2020",
        "max(population_2020) AS max_2020",
    ]
    return (
        union_all([files, _load_records(spark, data_dir)])
        .groupBy("file_id")
        .agg(*map(F.expr, agg_exprs))
    )


def population_drop_last(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Drop the last ``n`` records of each workbook, ordered by ``sheet_row``."""
    records = materialize(
        _load_records(spark, data_dir).select(*_REPORT_COLUMNS, "population_2019")
    )
    return drop_last(records, ["file_id"], "sheet_row", n)


def population_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals in descending order of population, both overall and per workbook."""
    records = materialize(
        _load_records(spark, data_dir).select(*_RECORD_KEY, "population_2020")
    )
    overall_totals = running_total(
        records, "population_2020", _order_by_population_desc(), "running_total"
    )
    # An .xlsx sheet has at most 1,048,576 rows, so each window partition is bounded in size.
    workbook_window = Window.partitionBy("file_id").orderBy(
        *_order_by_population_desc()
    )
    return overall_totals.withColumn(
        "file_running_total", F.sum("population_2020").over(workbook_window)
    )


def _load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(read_input_files(spark, data_dir, "population"))


def _order_by_population_desc() -> list[Column | str]:
    return [-F.col("population_2020"), *_RECORD_KEY]
