"""College data profiling: summary statistics and chart data for histograms, box plots and a scatter matrix."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.numbers import cut
from tablemill.operators.histograms import (
    histograms,
    pair_density,
    shared_histograms,
    value_counts,
)
from tablemill.operators.ordering import top_k
from tablemill.operators.quantiles import (
    approximate_quantiles,
    box_stats,
    describe,
    unpivot_numeric,
    find_outliers,
    quantiles,
)
from tablemill.operators.relational import union_all
from tablemill.plans.colleges.columns import CATEGORIES, MEASURES
from tablemill.plans.colleges.ingest import load_college_files
from tablemill.sources.landing import read_input_files
from tablemill.sources.tables import from_rows, read_table, save_table
from tablemill.workspace import new_shared_path, run_concurrently

# A college is elite if more than half of its students come from the top 10% of their class.
ELITE_EDGES = (0, 50, 100)
ELITE_CLASSES = ("No", "Yes")

# Columns included in each chart.
HISTOGRAM_BINS = {
    **dict.fromkeys(["apps", "accept", "grad_rate", "room_board", "phd"], 10),
    **dict.fromkeys(["top10perc", "outstate", "books", "expend", "personal"], 15),
}
COMPARISONS = {
    "apps_accept": ["apps", "accept"],
    "expend_top10perc": ["expend", "top10perc"],
}
BOXES_BY_GROUP = {
    "private": [
        name for name in MEASURES if name not in ("room_board", "books", "personal")
    ],
    "elite": ["outstate"],
}
BOX_COLUMNS = ["apps", "accept", "room_board", "personal", "books"]
SCATTER_COLUMNS = ["top10perc", "apps", "enroll"]
PERCENT_LEVELS = (25, 50, 75, 90)
TAIL_LEVELS = (1, 10, 50, 90, 99)


def with_elite(colleges: DataFrame) -> DataFrame:
    """Add the ``elite`` column, which is null if ``top10perc`` is null or outside (0, 100]."""
    return colleges.withColumn("elite", cut("top10perc", ELITE_EDGES, ELITE_CLASSES))


def elite_counts(colleges: DataFrame) -> DataFrame:
    """Count the colleges in both ``elite`` classes, ranked by descending count."""
    counts = value_counts(colleges, "elite", ELITE_CLASSES)
    return top_k(counts, [-F.col("n"), "elite"], len(ELITE_CLASSES))


def boxes_by_group(colleges: DataFrame) -> DataFrame:
    """Compute box plot statistics per grouping column, group and measure. Requires the ``elite`` column."""
    unpivoted = union_all(
        unpivot_numeric(
            colleges.dropna(subset=[group_col]), columns, [group_col]
        ).selectExpr(
            f"'{group_col}' AS group_column",
            f"{group_col} AS group_value",
            "column_name",
            "value",
        )
        for group_col, columns in BOXES_BY_GROUP.items()
    )
    return box_stats(unpivoted, ["group_column", "group_value", "column_name"])


def boxes_by_column(colleges: DataFrame) -> DataFrame:
    """Compute box plot statistics for the columns plotted side by side."""
    return box_stats(unpivot_numeric(colleges, BOX_COLUMNS), ["column_name"])


SECTIONS = {
    "college_describe": partial(describe, columns=MEASURES),
    "college_elite_counts": elite_counts,
    "college_histograms": partial(histograms, bins=HISTOGRAM_BINS),
    "college_shared_histograms": partial(shared_histograms, comparisons=COMPARISONS),
    "college_box_by_group": boxes_by_group,
    "college_box_columns": boxes_by_column,
    "college_pair_density": partial(pair_density, columns=SCATTER_COLUMNS),
}


def college_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the college CSV files, write all seven profile tables and return a summary row for each."""
    output_dir = output_dir or new_shared_path(spark, "college-report")
    colleges = with_elite(
        load_college_files(read_input_files(spark, data_dir, "college"), output_dir)
    )

    def write_section(section: str) -> DataFrame:
        saved = save_table(SECTIONS[section](colleges), f"{output_dir}/{section}")
        return saved.selectExpr(f"'{section}' AS section", "n")

    section_dfs = run_concurrently(
        spark, *[partial(write_section, section) for section in SECTIONS]
    )
    section_names = from_rows(
        spark, [(section,) for section in SECTIONS], "section string"
    )
    agg_exprs = [
        "count(n) AS row_count",
        "coalesce(sum(n), 0) AS n_total",
        "coalesce(max(n), 0) AS n_max",
    ]
    return (
        union_all([*section_dfs, section_names])
        .groupBy("section")
        .agg(*map(F.expr, agg_exprs))
    )


def college_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each measure."""
    return describe(read_table(spark, data_dir, "colleges"), MEASURES)


def college_quantiles(
    spark: SparkSession, data_dir: str, percent_levels: tuple[int, ...] = TAIL_LEVELS
) -> DataFrame:
    """Compute exact quantiles of each measure, by default the median and tail percentiles."""
    probabilities = {f"p{percent}": percent / 100 for percent in percent_levels}
    return quantiles(read_table(spark, data_dir, "colleges"), MEASURES, probabilities)


def college_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count colleges per raw value of each categorical column, to expose inconsistent spellings."""
    colleges = read_table(spark, data_dir, "colleges")
    return union_all(
        value_counts(colleges, name).selectExpr(
            f"'{name}' AS column_name", f"{name} AS level", "n"
        )
        for name in CATEGORIES
    )


def college_quantiles_approximate(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the quartiles and 90th percentile of each measure using fixed-size sketches."""
    return approximate_quantiles(
        read_table(spark, data_dir, "colleges"), MEASURES, PERCENT_LEVELS, rank_error
    )


def college_elite_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count elite and non-elite colleges, classified by ``top10perc``."""
    return elite_counts(with_elite(read_table(spark, data_dir, "colleges")))


def college_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms for ten measures, each over its own range."""
    return histograms(read_table(spark, data_dir, "colleges"), HISTOGRAM_BINS)


def college_shared_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms with shared bin edges to compare pairs of measures."""
    return shared_histograms(read_table(spark, data_dir, "colleges"), COMPARISONS)


def college_box_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for private vs. public and elite vs. non-elite colleges."""
    return boxes_by_group(with_elite(read_table(spark, data_dir, "colleges")))


def college_box_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for applications, admissions and each type of student cost."""
    return boxes_by_column(read_table(spark, data_dir, "colleges"))


def college_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the box plot outliers of each measure, with the colleges they belong to."""
    return find_outliers(
        read_table(spark, data_dir, "colleges"), MEASURES, ["row_no", "college"]
    )


def college_pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise 2D histograms of ``top10perc``, ``apps`` and ``enroll``."""
    return pair_density(read_table(spark, data_dir, "colleges"), SCATTER_COLUMNS)
