"""Linear models of graduation rate and enrolment, and correlations between the measures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.distributions import check_alpha
from tablemill.operators.regression import correlation
from tablemill.operators.regression.absorbed import fit_model
from tablemill.operators.regression.design import Design, is_complete, level_counts
from tablemill.operators.regression.model import (
    DEFAULT_ALPHA,
    LinearModel,
    fit_per_group,
)
from tablemill.operators.regression.predictor import Predictor
from tablemill.plans.colleges.columns import CATEGORIES, MEASURES
from tablemill.plans.colleges.ingest import load_college_files
from tablemill.sources.landing import read_input_files
from tablemill.sources.tables import read_table, save_table
from tablemill.workspace import new_shared_path, run_concurrently

LABEL = "grad_rate"
NUMERIC_FEATURES = ("top10perc", "outstate", "books", "s_f_ratio")
FEATURES = (*NUMERIC_FEATURES, *CATEGORIES)
DISTRICT_FEATURES = ("top10perc", "outstate", "s_f_ratio")

# Residuals below this magnitude are treated as rounding error and reported as 0.
MIN_RESIDUAL = 1e-7


def ols_summary(
    spark: SparkSession,
    data_dir: str,
    features: tuple[str, ...] = FEATURES,
    label: str = LABEL,
    intercept: bool = True,
    alpha: float = DEFAULT_ALPHA,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit a linear model and return each term's coefficient, standard error, t-test and confidence interval.

    Saves the fitted model as ``fit``, its goodness-of-fit statistics as ``model_statistics``, and the predictor used
    for scoring as ``model``. One categorical feature may have arbitrarily high cardinality.
    """
    check_alpha(alpha)
    output_dir = output_dir or new_shared_path(spark, "model")
    model = fit_model(
        read_table(spark, data_dir, "colleges"), features, label, intercept
    )
    run_concurrently(
        spark,
        lambda: model.save(spark, f"{output_dir}/fit"),
        lambda: model.predictor(spark).save(f"{output_dir}/model"),
        lambda: save_table(model.statistics(spark), f"{output_dir}/model_statistics"),
    )
    return model.summary(spark, alpha)


def ols_model_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the graduation-rate model's goodness of fit: sums of squares, explained variance and the F-test."""
    return fit_model(
        read_table(spark, data_dir, "colleges"), FEATURES, LABEL
    ).statistics(spark)


def ols_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the covariance matrix of the graduation-rate model's coefficients."""
    return LinearModel.fit(
        read_table(spark, data_dir, "colleges"), FEATURES, LABEL
    ).covariance(spark)


def ols_predict(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict each college's graduation rate, leaving rows with unseen categorical levels unscored.

    Uses the model at ``model_path``, or fits and saves one if no path is given. Levels not seen in
    training are written to ``unseen_levels``.
    """
    colleges = read_table(spark, data_dir, "colleges")
    output_dir = output_dir or new_shared_path(spark, "model")
    if model_path is None:
        predictor = (
            fit_model(colleges, FEATURES, LABEL)
            .predictor(spark)
            .save(f"{output_dir}/model")
        )
    else:
        predictor = Predictor.load(spark, model_path)
    save_table(predictor.unseen_levels(colleges), f"{output_dir}/unseen_levels")
    return predictor.predict(colleges).select("row_no", "status", "prediction")


def ols_unseen_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categorical levels that the graduation-rate model cannot score because no complete row has them."""
    colleges = read_table(spark, data_dir, "colleges")
    levels = level_counts(
        colleges, CATEGORIES, is_complete(colleges, [*FEATURES, LABEL])
    )
    return levels.filter("complete_rows = 0").drop("complete_rows")


def ols_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted graduation rate and residual for each college in the training set."""
    colleges = read_table(spark, data_dir, "colleges")
    residuals = fit_model(colleges, FEATURES, LABEL).residuals(colleges)
    residual_expr = f"if(abs(residual) < {MIN_RESIDUAL}D, 0, residual) AS residual"
    return residuals.selectExpr("row_no", LABEL, "fitted", residual_expr)


def ols_design_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the design matrix from complete rows, with an intercept and dummy-encoded categorical features.

    Saves the ordered categorical ``levels`` for later scoring, and the count of incomplete rows as ``removed_rows``.
    """
    colleges, output_dir = read_table(
        spark, data_dir, "colleges"
    ), output_dir or new_shared_path(spark, "design")
    design = Design.learn(colleges, FEATURES, LABEL)
    complete = is_complete(colleges, [*FEATURES, LABEL])
    run_concurrently(
        spark,
        lambda: save_table(design.level_table(spark), f"{output_dir}/levels"),
        lambda: save_table(
            colleges.agg(F.count_if(~complete).alias("removed_rows")),
            f"{output_dir}/removed_rows",
        ),
    )
    label = F.col(LABEL).cast("double").alias("label")
    return colleges.filter(complete).select(
        "row_no", design.vector().alias("design"), label
    )


def ols_holdout_evaluation(
    spark: SparkSession,
    data_dir: str,
    features: tuple[str, ...] = (*NUMERIC_FEATURES, "private"),
    label: str = LABEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit a model on the college table and evaluate it on the holdout colleges in the CSV files."""
    colleges = read_table(spark, data_dir, "colleges")
    files = read_input_files(spark, data_dir, "college")
    return evaluate_on_files(
        colleges,
        files,
        features,
        label,
        output_dir or new_shared_path(spark, "holdout"),
    )


def evaluate_on_files(
    training: DataFrame,
    files: DataFrame,
    features: Sequence[str],
    label: str,
    output_dir: str,
) -> DataFrame:
    """Fit a model on ``training`` and return one row of evaluation metrics for the holdout college CSV files.

    Records with missing values or unseen categorical levels are counted but not scored. The rest are
    written to ``scored_records`` with their prediction and error.
    """
    model, holdout = run_concurrently(
        training.sparkSession,
        lambda: fit_model(training, features, label),
        lambda: load_college_files(files, output_dir),
    )
    errors = model.errors(holdout)
    save_table(
        errors.filter("status = 'ok'").drop("status"), f"{output_dir}/scored_records"
    )
    return model.accuracy(errors)


def ols_no_intercept(
    spark: SparkSession, data_dir: str, alpha: float = 0.01
) -> DataFrame:
    """Regress enrolment on applications, admissions and book costs without an intercept, with confidence intervals."""
    check_alpha(alpha)
    colleges = read_table(spark, data_dir, "colleges")
    model = LinearModel.fit(
        colleges, ["apps", "accept", "books"], "enroll", intercept=False
    )
    return model.summary(spark, alpha, repeating=["rmse", "r2"]).drop(
        "t_value", "p_value"
    )


def ols_collinear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a minimum-norm enrolment model with collinear features: applications, admissions and their difference."""
    colleges = read_table(spark, data_dir, "colleges").selectExpr(
        "*", "bigint(apps) - accept AS rejected"
    )
    model = LinearModel.fit(
        colleges, ["apps", "accept", "rejected", "top10perc"], "enroll"
    )
    return model.summary(spark, repeating=["n", "rmse"]).select(
        "term", "coefficient", "n", "rmse"
    )


def ols_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate graduation-rate model for each district to compare their coefficients."""
    colleges = read_table(spark, data_dir, "colleges").filter("district IS NOT NULL")
    return fit_per_group(colleges, ["district"], DISTRICT_FEATURES, LABEL)


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation and its significance for each pair of measures, using pairwise-complete rows."""
    return correlation.pearson_matrix(read_table(spark, data_dir, "colleges"), MEASURES)


def pearson_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between the graduation-rate model's terms, including dummies, to detect collinearity."""
    return correlation.pearson_design(
        read_table(spark, data_dir, "colleges"), FEATURES, LABEL
    )
