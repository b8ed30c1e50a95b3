"""Estimate the effect of price on quantity ordered, using a regression with book fixed effects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.operators.regression.absorbed import AbsorbedModel
from tablemill.operators.relational import lookup
from tablemill.sources.tables import from_rows, read_table, save_table
from tablemill.workspace import new_shared_path

# Predictions below this magnitude are treated as rounding error and reported as 0.
MIN_PREDICTION = 1e-7


def book_demand_model(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Regress quantity on price with book fixed effects, and predict each book's quantity at its list price.

    Popularity can confound comparisons across books, so ``slope`` uses only within-book price variation. The
    catalogue is scored with the model at ``model_path``. If no path is given, a model is fitted on all complete order
    lines and saved as ``model``, with the used and removed line counts in ``fitted_lines``. ISBNs that were never
    ordered are written to ``unseen_levels``. The result is empty if the slope is not identified.
    """
    output_dir = output_dir or new_shared_path(spark, "demand")
    if model_path is None:
        orders = (
            read_table(spark, data_dir, "book_orders")
            .select("order_id", "order_lines")
            .distinct()
        )
        fitted = AbsorbedModel.fit_within(
            orders.select(F.inline("order_lines")), ["price"], "quantity", "isbn"
        )
        fitted.save(spark, model_path := f"{output_dir}/model")
        counts = from_rows(
            spark,
            [(fitted.solution.n, fitted.removed_rows)],
            "used bigint, removed bigint",
        )
        save_table(counts, f"{output_dir}/fitted_lines")

    model = AbsorbedModel.load(spark, model_path)
    books = read_table(spark, data_dir, "books")
    predictor = model.predictor(spark)
    save_table(predictor.unseen_levels(books), f"{output_dir}/unseen_levels")
    scored = lookup(
        predictor.predict(books),
        model.intercepts().withColumnRenamed("level", "isbn"),
        "isbn",
    )
    std_error = model.solution.standard_errors[0] if model.is_identified else None
    return scored.filter(F.lit(model.is_identified)).select(
        "row_no",
        "status",
        F.coalesce("row_count", F.lit(0)).alias("line_count"),
        F.col("intercept").alias("book_intercept"),
        F.lit(predictor.slopes["price"]).alias("slope"),
        F.lit(std_error).cast("double").alias("std_error"),
        F.expr(f"if(abs(prediction) < {MIN_PREDICTION}D, 0, prediction) AS prediction"),
    )
