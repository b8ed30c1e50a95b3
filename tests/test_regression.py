"""Check linear models and correlations against a worked example and NumPy results on the full design matrix."""

import math
from dataclasses import dataclass
from itertools import product

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from tablemill.functions.distributions import (
    f_survival,
    t_critical,
    t_two_sided_p_value,
)
from tablemill.operators.regression.correlation import pearson_matrix
from tablemill.operators.regression.model import LinearModel
from tablemill.plans.colleges import models
from tablemill.plans.colleges.columns import MEASURES
from tablemill.plans.colleges.ingest import college_csv_ingest
from tablemill.sources.tables import from_rows
from tablemill.streaming.colleges import ols_fit_stream
from tests.compare import assert_rows, collect_sorted_rows
from tests.data import COLLEGE_HEADER, read_rows, write_tables


def has_valid_values(row: dict, columns) -> bool:
    return all(
        row[name] is not None
        and (isinstance(row[name], str) or math.isfinite(row[name]))
        for name in columns
    )


@dataclass
class ReferenceLeastSquares:
    """Reference OLS implementation using the pseudo-inverse of the full design matrix."""

    rows: list[dict]
    features: tuple[str, ...]
    label: str
    intercept: bool = True

    def __post_init__(self):
        self.rows = [
            row
            for row in self.rows
            if has_valid_values(row, [*self.features, self.label])
        ]
        categorical_features = [
            name for name in self.features if isinstance(self.rows[0][name], str)
        ]
        self.levels = {
            name: sorted({row[name] for row in self.rows})
            for name in categorical_features
        }
        self.terms = list(self.encode(self.rows[0]))
        self.x = np.array([list(self.encode(row).values()) for row in self.rows], float)
        y = np.array([row[self.label] for row in self.rows], float)
        x_pinv = np.linalg.pinv(self.x, rcond=1e-14)
        self.n, self.df, self.b = len(y), len(y) - len(self.terms), x_pinv @ y
        self.sse, self.sst = float(((y - self.x @ self.b) ** 2).sum()), float(
            ((y - y.mean()) ** 2).sum()
        )
        self.mse, self.r2 = self.sse / self.df, 1 - self.sse / self.sst
        self.covariance = x_pinv @ x_pinv.T * self.mse
        self.lines = list(
            zip(self.terms, self.b.tolist(), np.sqrt(np.diag(self.covariance)).tolist())
        )

    def encode(self, row: dict) -> dict[str, float]:
        values = {"Intercept": 1} if self.intercept else {}
        for name in self.features:
            if name in self.levels:
                values |= {
                    f"{name}={level}": row[name] == level
                    for level in self.levels[name][1:]
                }
            else:
                values[name] = row[name]
        return values

    def summary(self, alpha: float = 0.05) -> list[tuple]:
        t = t_critical(alpha, self.df)
        return [
            (
                term,
                b,
                se,
                b / se,
                t_two_sided_p_value(b / se, self.df),
                b - t * se,
                b + t * se,
            )
            for term, b, se in self.lines
        ]


def pairwise_correlations(columns: dict[str, np.ndarray]) -> list[tuple]:
    pairs = []
    for (name_a, a), (name_b, b) in product(columns.items(), repeat=2):
        finite_mask = np.isfinite(a) & np.isfinite(b)
        n = int(finite_mask.sum())
        r = 1.0 if name_a == name_b else None
        p = None
        if (
            r is None
            and n >= 3
            and min(a[finite_mask].std(ddof=1), b[finite_mask].std(ddof=1)) > 1e-8
        ):
            r = float(np.corrcoef(a[finite_mask], b[finite_mask])[0, 1])
            p = (
                t_two_sided_p_value(r * math.sqrt((n - 2) / (1 - r * r)), n - 2)
                if abs(r) < 1
                else 0.0
            )
        pairs.append((name_a, name_b, n, r, p))
    return pairs


@pytest.fixture(params=["sample_dir", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def colleges(folder) -> list[dict]:
    return read_rows(folder, "colleges")


@pytest.fixture
def graduation(colleges) -> ReferenceLeastSquares:
    return ReferenceLeastSquares(colleges, models.FEATURES, "grad_rate")


def test_fit_matches_worked_example(spark):
    df = from_rows(
        spark,
        [(1, 2), (2, 4), (3, 5), (4, 4), (5, 5), (math.nan, 1), (6, None)],
        "`x.1` double, y int",
    )
    model = LinearModel.fit(df, ["x.1"], "y")
    expected_summary = [
        ("Intercept", 2.2, 0.938083, 2.345208, 0.100743, -0.785399, 5.185399),
        ("x.1", 0.6, 0.282843, 2.121320, 0.124027, -0.300132, 1.500132),
    ]
    assert_rows(model.summary(spark), expected_summary, 1e-6)
    expected_stats = (
        5,
        2,
        2,
        2.4,
        6,
        3.6,
        0.8,
        0.894427,
        3.6,
        0.6,
        0.466667,
        4.5,
        0.124027,
    )
    assert_rows(model.statistics(spark), [expected_stats], 1e-6)
    assert_rows(
        model.residuals(df).select("residual"), zip([-0.8, 0.6, 1.0, -0.6, -0.2])
    )


def test_ols_summary_saves_model_and_statistics(spark, folder, graduation, tmp_path):
    assert_rows(
        models.ols_summary(spark, folder, output_dir=str(tmp_path)),
        graduation.summary(),
    )
    assert_rows(
        LinearModel.load(spark, f"{tmp_path}/fit").summary(spark, 0.2),
        graduation.summary(0.2),
    )
    assert spark.read.parquet(
        f"{tmp_path}/model_statistics"
    ).first().r2 == pytest.approx(graduation.r2)


def test_model_statistics(spark, folder, colleges, graduation):
    fit, p = graduation, len(graduation.terms)
    msr = (fit.sst - fit.sse) / (p - 1)
    anova_stats = (fit.sse, fit.sst, fit.sst - fit.sse, fit.mse, fit.mse**0.5, msr)
    fit_stats = (
        fit.r2,
        1 - fit.mse / (fit.sst / (fit.n - 1)),
        msr / fit.mse,
        f_survival(msr / fit.mse, p - 1, fit.df),
    )
    assert_rows(
        models.ols_model_statistics(spark, folder),
        [(fit.n, p, len(colleges) - fit.n, *anova_stats, *fit_stats)],
    )


def test_covariance(spark, folder, graduation):
    pairs = zip(
        product(graduation.terms, repeat=2), graduation.covariance.ravel().tolist()
    )
    assert_rows(
        models.ols_covariance(spark, folder), [(*pair, value) for pair, value in pairs]
    )


def test_residuals(spark, folder, graduation):
    fitted = zip(graduation.rows, (graduation.x @ graduation.b).tolist())
    expected = [
        (row["row_no"], row["grad_rate"], value, row["grad_rate"] - value)
        for row, value in fitted
    ]
    assert_rows(models.ols_residuals(spark, folder), expected)


def test_saved_model_scores_another_table(
    spark, sample_dir, folder, colleges, tmp_path
):
    fit = ReferenceLeastSquares(
        read_rows(sample_dir, "colleges"), models.FEATURES, "grad_rate"
    )

    def score_row(row: dict) -> tuple:
        if not has_valid_values(row, fit.features):
            return "missing_feature", None
        if any(row[name] not in levels for name, levels in fit.levels.items()):
            return "unseen_level", None
        return "ok", float(fit.b @ list(fit.encode(row).values()))

    models.ols_predict(spark, sample_dir, output_dir=str(tmp_path))
    scored_df = models.ols_predict(
        spark, folder, model_path=f"{tmp_path}/model", output_dir=f"{tmp_path}/scored"
    )
    assert_rows(scored_df, [(row["row_no"], *score_row(row)) for row in colleges])
    observed_levels = {(name, row[name]) for row in colleges for name in fit.levels}
    unseen_levels = [
        (name, value)
        for name, value in observed_levels
        if value not in [None, *fit.levels[name]]
    ]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/scored/unseen_levels").drop("row_count"),
        unseen_levels,
    )


def test_fit_without_intercept(spark, folder, colleges):
    fit = ReferenceLeastSquares(
        colleges, ("apps", "accept", "books"), "enroll", intercept=False
    )
    expected = [(*row[:3], *row[5:], fit.mse**0.5, fit.r2) for row in fit.summary(0.01)]
    assert_rows(models.ols_no_intercept(spark, folder), expected)


def test_collinear_features_yield_minimum_norm_solution(spark, folder, colleges):
    # A numerical pseudo-inverse is too imprecise here, so project the known null vector out of the full-rank fit.
    fit = ReferenceLeastSquares(colleges, ("apps", "accept", "top10perc"), "enroll")
    padded_coefs = np.append(fit.b, 0)
    null_vector = np.array([0, 1, -1, 0, -1])
    min_norm_coefs = padded_coefs - null_vector * (padded_coefs @ null_vector) / 3
    rmse = math.sqrt(fit.sse / (fit.n - 5))
    expected = [
        (term, b, fit.n, rmse)
        for term, b in zip([*fit.terms, "rejected"], min_norm_coefs.tolist())
    ]
    assert_rows(models.ols_collinear(spark, folder), expected)


def test_fits_one_model_per_district(spark, folder, colleges):
    expected = []
    for district in {
        row["district"]
        for row in colleges
        if has_valid_values(row, ["district", "grad_rate"])
    }:
        fit = ReferenceLeastSquares(
            [row for row in colleges if row["district"] == district],
            models.DISTRICT_FEATURES,
            "grad_rate",
        )
        expected += [(district, *coef_row, fit.n, fit.r2) for coef_row in fit.lines]
    assert_rows(models.ols_per_district(spark, folder), expected)


def test_streaming_fit_matches_batch_fit(spark, folder, colleges):
    fit = ReferenceLeastSquares(colleges, models.NUMERIC_FEATURES, "grad_rate")
    assert_rows(
        ols_fit_stream(spark, folder), [(*coef_row, fit.n) for coef_row in fit.lines]
    )


def test_correlations_use_pairwise_complete_rows(spark, configure, folder, colleges):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    columns = {
        name: np.array([row[name] for row in colleges], float) for name in MEASURES
    }
    assert_rows(models.pearson_matrix(spark, folder), pairwise_correlations(columns))


def test_design_matrix_correlations(spark, folder, graduation):
    pairs = pairwise_correlations(dict(zip(graduation.terms, graduation.x.T)))
    assert_rows(
        models.pearson_design(spark, folder), [(a, b, r, p) for a, b, _, r, p in pairs]
    )


@pytest.mark.parametrize("partitions", [1, 4])
def test_correlations_handle_zero_variance_in_one_pair_only(spark, partitions):
    values = np.array(
        [[1e6, np.nan, -2e6], *[[0.1, n, -0.2] for n in range(20)], [7, np.inf, -14]]
    )
    df = from_rows(spark, values.tolist(), "a double, b double, c double").coalesce(
        partitions
    )
    assert_rows(
        pearson_matrix(df, list("abc")),
        pairwise_correlations(dict(zip("abc", values.T))),
    )


def test_fit_supports_interleaved_categorical_and_numeric_features(spark):
    rng = np.random.default_rng(0)
    rows = [
        {"a": str(a), "x": x, "b": str(b), "c": str(c), "y": a * x + b}
        for (a, b, c), x in zip(
            rng.integers(0, 3, (200, 3)).tolist(), rng.normal(size=200).tolist()
        )
    ] + [{"a": None, "x": 1.0, "b": "only in an incomplete row", "c": "0", "y": 1.0}]
    df = from_rows(
        spark,
        map(dict.values, rows),
        "a string, x double, b string, c string, y double",
    )
    model = LinearModel.fit(df, list("axbc"), "y")
    assert_rows(
        model.summary(spark), ReferenceLeastSquares(rows, tuple("axbc"), "y").summary()
    )
    assert model.removed_rows == 1


def test_fit_is_numerically_stable_with_large_feature_mean(spark):
    df = spark.range(1000).selectExpr(
        "1e9 + id AS x", "3 * id + if(id % 4 IN (0, 3), 1e-4, -1e-4) AS y"
    )
    fit = LinearModel.fit(df, ["x"], "y").solution
    assert fit.coefficients == pytest.approx([-3e9, 3], rel=1e-9)
    assert fit.sse == pytest.approx(1e-5, rel=1e-3)


@pytest.mark.parametrize("label, r2", [("2 * id + 1", 1.0), ("0.1D", None)])
def test_perfect_fit_has_null_test_statistics(spark, label, r2):
    model = LinearModel.fit(
        spark.range(50).selectExpr("id", f"{label} AS y"), ["id"], "y"
    )
    assert (
        collect_sorted_rows(
            model.summary(spark).select("std_error", "t_value", "p_value")
        )
        == [(0, None, None)] * 2
    )
    assert collect_sorted_rows(
        model.statistics(spark).select("r2", "f_value", "f_p_value")
    ) == [(r2, None, None)]


def test_constant_feature_shares_intercept_and_zero_feature_has_zero_coefficient(spark):
    rows = [{"zero": 0, "x": n, "seven": 7, "y": n * n % 11} for n in range(30)]
    df = from_rows(spark, map(dict.values, rows), "zero int, x int, seven int, y int")
    summary_df = LinearModel.fit(df, ["zero", "x", "seven"], "y").summary(spark)
    assert_rows(
        summary_df.select("term", "coefficient", "std_error"),
        ReferenceLeastSquares(rows, ("zero", "x", "seven"), "y").lines,
    )
    assert collect_sorted_rows(summary_df.where("term = 'zero'")) == [
        ("zero", 0, 0, None, None, 0, 0)
    ]


def test_insufficient_rows_produce_empty_reports(spark, empty_dir):
    model = LinearModel.fit(
        spark.range(2).selectExpr("id", "id * id AS y"), ["id"], "y"
    )
    assert (
        model.summary(spark).isEmpty()
        and model.statistics(spark).isEmpty()
        and model.covariance(spark).isEmpty()
    )
    for job in (
        models.ols_summary,
        models.ols_predict,
        models.ols_no_intercept,
        models.ols_per_district,
    ):
        assert job(spark, empty_dir).isEmpty()


def test_strict_scoring_raises_on_unseen_level(spark):
    model = LinearModel.fit(
        spark.range(9).selectExpr("string(id % 2) AS kind", "id AS y"), ["kind"], "y"
    )
    with pytest.raises(SparkRuntimeException, match="never saw"):
        model.predict(
            spark.range(3).selectExpr("string(id) AS kind"), strict=True
        ).collect()


def test_invalid_alpha_raises(spark, odd_dir):
    with pytest.raises(ValueError, match="alpha"):
        models.ols_no_intercept(spark, odd_dir, alpha=0)


def test_jobs_handle_high_cardinality_categorical_feature(spark, tmp_path):
    rng = np.random.default_rng(0)
    colleges = [
        {
            "row_no": n,
            "private": "ABC"[rng.integers(3)],
            "district": f"d{n % 1500}",
            "grad_rate": values[0] + n % 7,
        }
        | dict(zip(models.NUMERIC_FEATURES, values))
        for n, values in enumerate(rng.integers(0, 100, (3300, 4)).tolist())
    ]
    unlabelled_row = colleges[0] | {"row_no": -1, "district": "new", "grad_rate": None}
    folder = write_tables(tmp_path, colleges=[*colleges, unlabelled_row])
    fit = ReferenceLeastSquares(colleges, models.FEATURES, "grad_rate")

    def pivot_to_matrix(df, value_col: str) -> np.ndarray:
        wide_pdf = (
            df.toArrow()
            .to_pandas()
            .pivot(index="term_a", columns="term_b", values=value_col)
        )
        return wide_pdf.loc[fit.terms, fit.terms]

    fitted = list(enumerate((fit.x @ fit.b).tolist()))
    assert_rows(models.ols_summary(spark, folder), fit.summary(), 1e-7)
    assert models.ols_model_statistics(spark, folder).first().r2 == pytest.approx(
        fit.r2
    )
    assert_rows(models.ols_predict(spark, folder).drop("status"), [*fitted, (-1, None)])
    assert_rows(models.ols_residuals(spark, folder).select("row_no", "fitted"), fitted)
    assert_rows(models.ols_unseen_levels(spark, folder), [("district", "new", 1)])
    encoded = (
        models.ols_design_matrix(spark, folder).toArrow().sort_by("row_no")["design"]
    )
    assert np.array_equal(np.stack(encoded.to_numpy()), fit.x)
    assert np.allclose(
        pivot_to_matrix(models.ols_covariance(spark, folder), "covariance"),
        fit.covariance,
    )
    with np.errstate(invalid="ignore"):
        expected = np.corrcoef(fit.x.T)
    np.fill_diagonal(expected, 1)
    assert np.allclose(
        pivot_to_matrix(models.pearson_design(spark, folder), "r"),
        expected,
        equal_nan=True,
    )


def test_holdout_evaluation_reports_out_of_sample_metrics(spark, folder, colleges):
    fit = ReferenceLeastSquares(
        colleges, (*models.NUMERIC_FEATURES, "private"), "grad_rate"
    )
    holdout_rows = [row.asDict() for row in college_csv_ingest(spark, folder).collect()]
    complete_rows = [
        row
        for row in holdout_rows
        if has_valid_values(row, [*fit.features, "grad_rate"])
    ]
    scored_rows = [
        row for row in complete_rows if row["private"] in fit.levels["private"]
    ]
    labels = np.array([row["grad_rate"] for row in scored_rows])
    errors = (
        labels
        - np.array([list(fit.encode(row).values()) for row in scored_rows], float)
        @ fit.b
    )
    counts = (
        fit.n,
        len(holdout_rows) - len(complete_rows),
        len(complete_rows) - len(scored_rows),
        len(scored_rows),
    )
    metrics = (
        errors.mean(),
        math.sqrt((errors**2).mean()),
        1 - (errors**2).mean() / labels.var(),
    )
    assert_rows(models.ols_holdout_evaluation(spark, folder), [(*counts, *metrics)])


def test_holdout_evaluation_counts_skipped_records(spark, empty_dir, tmp_path):
    train_df = from_rows(
        spark, [("Yes", 60), ("Yes", 80), ("No", 50)], "private string, grad_rate int"
    )
    holdout_rows = [("Yes", 73), ("No", 49), ("yes", 1), ("yes", ""), ("", 1)]
    lines = [f"C,{private}{',1' * 12},{rate}" for private, rate in holdout_rows]
    files_df = from_rows(
        spark, [(1, "\n".join([COLLEGE_HEADER, *lines]))], "file_id bigint, body string"
    )
    result_df = models.evaluate_on_files(
        train_df, files_df, ["private"], "grad_rate", str(tmp_path)
    )
    assert_rows(result_df, [(3, 2, 1, 2, 1.0, math.sqrt(5), 1 - 10 / 288)])
    scored_df = spark.read.parquet(f"{tmp_path}/scored_records")
    assert_rows(scored_df.select("prediction", "error"), [(70.0, 3.0), (50.0, -1.0)])
    assert_rows(
        models.ols_holdout_evaluation(spark, empty_dir),
        [(0, 0, 0, 0, None, None, None)],
    )
