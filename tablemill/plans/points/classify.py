"""Classify 2D points using k-nearest neighbours (k-NN) or a linear decision boundary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.numbers import format_fixed_point, above_line_indicator
from tablemill.operators.classification import DEFAULT_K, confusion_counts, knn_classify
from tablemill.operators.neighbours.euclidean import nearest_neighbours
from tablemill.plans.points.parsing import (
    parse_coordinate_files,
    parse_test_files,
    parse_training_files,
)
from tablemill.sources.delimited import accepted, filter_invalid_numbers
from tablemill.sources.landing import read_input_files, write_lines
from tablemill.sources.tables import save_table
from tablemill.workspace import materialize, new_shared_path, run_concurrently

DEFAULT_SLOPE = -1.0
DEFAULT_INTERCEPT = 0.0

_LINE_KEY = ["file_id", "line_no"]


def knn_classify_points(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_K,
    output_dir: str | None = None,
) -> DataFrame:
    """Classify each test point by majority vote of its k nearest training points."""
    training_files, test_files = (
        read_input_files(spark, data_dir, kind) for kind in ("datapoints", "testpoints")
    )
    return classify_point_files(
        training_files, test_files, k, output_dir or new_shared_path(spark, "points")
    )


def classify_point_files(
    training_files: DataFrame, test_files: DataFrame, k: int, output_dir: str
) -> DataFrame:
    """Classify the points in ``test_files`` and write lines with invalid numbers to ``point_quarantine``.

    Distance ties go to the earlier input line. Vote ties go to the label with the nearest neighbour.
    """
    training_df, test_df = run_concurrently(
        training_files.sparkSession,
        lambda: materialize(parse_training_files(training_files)),
        lambda: materialize(parse_test_files(test_files)),
    )
    queries = accepted(test_df).withColumn("vector", F.array("x", "y"))
    predictions, _ = run_concurrently(
        training_files.sparkSession,
        lambda: knn_classify(_training_vectors(training_df), queries, _LINE_KEY, k),
        lambda: save_table(
            filter_invalid_numbers(training_df).union(filter_invalid_numbers(test_df)),
            f"{output_dir}/point_quarantine",
        ),
    )
    return predictions.filter("votes > 0")


def nearest_training_points(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """List each test point's k nearest training points, ordered by distance, to explain its classification."""
    training_df = _training_vectors(
        parse_training_files(read_input_files(spark, data_dir, "datapoints"))
    )
    test_df = accepted(
        parse_test_files(read_input_files(spark, data_dir, "testpoints"))
    )
    queries = test_df.select(
        F.struct(*_LINE_KEY).alias("id"), F.array("x", "y").alias("vector")
    )
    neighbours = nearest_neighbours(
        queries, training_df.withColumn("id", F.struct(*_LINE_KEY, "label")), k
    )
    return neighbours.selectExpr("id.*", "posexplode(neighbours)").selectExpr(
        *_LINE_KEY,
        "pos + 1 AS place",
        "col.id.file_id AS training_file_id",
        "col.id.line_no AS training_line_no",
        "col.id.label",
        "col.distance",
    )


def knn_accuracy(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Evaluate the k-NN classifier using leave-one-out cross-validation."""
    points = _training_vectors(
        parse_training_files(read_input_files(spark, data_dir, "datapoints"))
    )
    predictions = knn_classify(points, points, _LINE_KEY, k, leave_out=True).filter(
        "votes > 0"
    )
    return confusion_counts(predictions, "label", "predicted_label").withColumnRenamed(
        "row_count", "point_count"
    )


def line_side_labelling(
    spark: SparkSession,
    data_dir: str,
    slope: float = DEFAULT_SLOPE,
    intercept: float = DEFAULT_INTERCEPT,
    output_dir: str | None = None,
) -> DataFrame:
    """Label each point by its side of a line, and write the labelled text, per-side totals and quarantined rows."""
    output_dir = output_dir or new_shared_path(spark, "points")
    parsed = materialize(
        parse_coordinate_files(read_input_files(spark, data_dir, "unlabelled"))
    )
    labelled = label_by_side(accepted(parsed), slope, intercept)
    run_concurrently(
        spark,
        lambda: write_lines(labelled, "labelled_line", f"{output_dir}/labelled_points"),
        lambda: save_table(side_totals(labelled), f"{output_dir}/side_totals"),
        lambda: save_table(
            filter_invalid_numbers(parsed), f"{output_dir}/coordinate_quarantine"
        ),
    )
    return labelled


def line_side_counts(
    spark: SparkSession,
    data_dir: str,
    slope: float = DEFAULT_SLOPE,
    intercept: float = DEFAULT_INTERCEPT,
) -> DataFrame:
    """Count the points on each side of a line without writing output, as a dry run before labelling."""
    points = accepted(
        parse_coordinate_files(read_input_files(spark, data_dir, "unlabelled"))
    )
    return side_totals(
        points.withColumn("side", above_line_indicator("x", "y", slope, intercept))
    )


def label_by_side(points: DataFrame, slope: float, intercept: float) -> DataFrame:
    """Add each point's ``side`` and a formatted ``labelled_line``, such as '(1.23,5.7), 1'."""
    side = above_line_indicator("x", "y", slope, intercept)
    text = F.concat(
        F.lit("("),
        format_fixed_point("x", 2),
        F.lit(","),
        format_fixed_point("y", 1),
        F.lit("), "),
        "side",
    )
    return points.withColumn("side", side).withColumn("labelled_line", text)


def side_totals(labelled: DataFrame) -> DataFrame:
    """Return the point count and the minimum and maximum x for each non-empty side."""
    agg_exprs = ["count(*) AS point_count", "min(x) AS min_x", "max(x) AS max_x"]
    return labelled.groupBy("side").agg(*map(F.expr, agg_exprs))


def _training_vectors(parsed: DataFrame) -> DataFrame:
    return accepted(parsed).select(
        *_LINE_KEY, "label", F.array("width", "length").alias("vector")
    )
