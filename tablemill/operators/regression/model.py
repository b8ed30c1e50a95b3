"""Fit, evaluate, persist and apply linear regression models."""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.columns import column, quoted
from tablemill.functions.distributions import (
    check_alpha,
    f_survival,
    t_critical,
    t_two_sided_p_value,
)
from tablemill.operators.regression.design import Design, is_complete
from tablemill.operators.regression.moments import (
    Moments,
    design_moments,
    moment_aggregates,
)
from tablemill.operators.regression.predictor import EFFECTS_SCHEMA, Predictor
from tablemill.operators.regression.solve import MIN_TOTAL_SQUARES, Solution, solve
from tablemill.sources.tables import from_matrices, from_rows

DEFAULT_ALPHA = 0.05

# Below this fraction of the label's sum of squares, an SSE computed from moments has lost too much precision.
NEAR_PERFECT_FIT = 1e-6
# An SSE below this fraction is treated as rounding error in a perfect fit.
PERFECT_FIT = 1e-24

_SUMMARY_SCHEMA = (
    "term string, coefficient double, std_error double, t_value double, p_value double, "
    "ci_low double, ci_high double"
)
_STATISTIC_TYPES = {
    "n": "bigint",
    "p": "int",
    "removed_rows": "bigint",
    **dict.fromkeys(
        "sse sst ssr mse rmse msr r2 adjusted_r2 f_value f_p_value".split(), "double"
    ),
}


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. Its reports are empty if the fit has no residual degrees of freedom."""

    design: Design
    label: str
    solution: Solution
    removed_rows: int = 0

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], label: str, intercept: bool = True
    ) -> "LinearModel":
        """Fit by least squares on rows with no missing values. String features are dummy-encoded."""
        design, moments, removed_rows = design_moments(df, features, label, intercept)
        solution = solve(moments, intercept)
        uncentered_ss = solution.sst + solution.n * moments.means[-1] ** 2
        model = cls(design, label, solution, removed_rows)
        return model.with_checked_error(
            df, solution.sst if intercept else uncentered_ss, uncentered_ss
        )

    def with_checked_error(
        self, df: DataFrame, total_ss: float, uncentered_ss: float
    ) -> "LinearModel":
        """Return the model, recomputing its SSE from ``df`` if it is too small relative to ``total_ss`` to trust."""
        if self.solution.sse >= NEAR_PERFECT_FIT * total_ss:
            return self
        sse = self.residuals(df).selectExpr("sum(residual * residual)").first()[0]
        return replace(
            self,
            solution=replace(
                self.solution, sse=sse if sse > PERFECT_FIT * uncentered_ss else 0.0
            ),
        )

    def predictor(self, spark: SparkSession) -> Predictor:
        """Build a ``Predictor`` from the fitted coefficients."""
        design = self.design
        weights = self.solution.coefficients.tolist()
        weight_by_source = dict(
            zip(design.sources, weights[design.intercept :], strict=True)
        )
        slopes = {
            name: weight
            for (name, level), weight in weight_by_source.items()
            if level is None
        }
        levels = [
            (name, level)
            for name, feature_levels in design.levels.items()
            for level in feature_levels
        ]
        effects = from_rows(
            spark,
            [(*level, weight_by_source.get(level, 0.0)) for level in levels],
            EFFECTS_SCHEMA,
        )
        return Predictor(
            weights[0] if design.intercept else 0.0,
            slopes,
            list(design.levels),
            effects,
        )

    def predict(self, df: DataFrame, strict: bool = False) -> DataFrame:
        """Add ``status`` and ``prediction`` columns. See ``Predictor.predict``."""
        return self.predictor(df.sparkSession).predict(df, strict)

    def residuals(self, df: DataFrame) -> DataFrame:
        """Return the complete rows with ``fitted`` and ``residual`` columns added."""
        predictor = self.predictor(df.sparkSession)
        complete_df = df.filter(
            is_complete(df, [*predictor.slopes, *predictor.factors, self.label])
        )
        fitted_df = predictor.with_value(complete_df, "fitted")
        return fitted_df.withColumn(
            "residual", column(self.label).cast("double") - F.col("fitted")
        )

    def errors(self, df: DataFrame) -> DataFrame:
        """Score labeled rows: add ``status`` ('incomplete', 'unseen_level' or 'ok'), ``prediction`` and ``error``."""
        is_complete_row = is_complete(df, [self.label]) & (
            F.col("status") != "missing_feature"
        )
        return self.predict(df).withColumns(
            {
                "status": F.when(is_complete_row, F.col("status")).otherwise(
                    "incomplete"
                ),
                "error": F.when(
                    is_complete_row,
                    column(self.label).cast("double") - F.col("prediction"),
                ),
            }
        )

    def accuracy(self, errors_df: DataFrame) -> DataFrame:
        """Aggregate ``errors`` output into one row of metrics. R-squared uses the mean label of the scored rows."""
        label_expr = f"if(status = 'ok', double({quoted(self.label)}), NULL)"
        sse = "sum(error * error)"
        sst = f"(var_pop({label_expr}) * count(error))"
        return errors_df.selectExpr(
            f"{self.solution.n}L AS fitted_rows",
            "count_if(status = 'incomplete') AS incomplete_rows",
            "count_if(status = 'unseen_level') AS unseen_rows",
            "count(error) AS scored_rows",
            "avg(error) AS mean_error",
            "sqrt(avg(error * error)) AS rmse",
            f"if({sst} > {MIN_TOTAL_SQUARES}D, 1 - {sse} / {sst}, NULL) AS r2",
        )

    def summary(
        self,
        spark: SparkSession,
        alpha: float = DEFAULT_ALPHA,
        repeating: Sequence[str] = (),
    ) -> DataFrame:
        """Return each term's coefficient, standard error, t-test and ``1 - alpha`` confidence interval.

        ``repeating`` lists the ``statistics`` columns to append to every row.
        """
        check_alpha(alpha)
        solution, rows = self.solution, []
        if solution.df_error > 0:
            t_crit = t_critical(alpha, solution.df_error)
            model_stats = [self._overall()[name] for name in repeating]
            std_errors = solution.standard_errors
            t_values = solution.coefficients / np.where(std_errors, std_errors, np.inf)
            t_tests = zip(t_values, t_two_sided_p_value(t_values, solution.df_error))
            for term, coef, std_error, t_test in zip(
                self.design.terms, solution.coefficients, std_errors, t_tests
            ):
                interval = (coef - t_crit * std_error, coef + t_crit * std_error)
                rows.append(
                    (
                        term,
                        coef,
                        std_error,
                        *(t_test if std_error else (None, None)),
                        *interval,
                        *model_stats,
                    )
                )
        schema_fields = [
            _SUMMARY_SCHEMA,
            *[f"{name} {_STATISTIC_TYPES[name]}" for name in repeating],
        ]
        return from_rows(spark, rows, ", ".join(schema_fields))

    def statistics(self, spark: SparkSession) -> DataFrame:
        """Return one row of model-level statistics: sums of squares, explained variance and the F-test."""
        rows = (
            [[self._overall()[name] for name in _STATISTIC_TYPES]]
            if self.solution.df_error > 0
            else []
        )
        return from_rows(
            spark, rows, ", ".join(map(" ".join, _STATISTIC_TYPES.items()))
        )

    def covariance(self, spark: SparkSession) -> DataFrame:
        """Return the coefficient covariance for every ordered pair of terms."""
        if self.solution.df_error <= 0:
            return from_rows(
                spark, [], "term_a string, term_b string, covariance double"
            )
        return from_matrices(
            spark, "term", self.design.terms, covariance=self.solution.covariance
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single line of JSON to any file system that Spark can write to."""
        model_json = json.dumps(asdict(self), default=np.ndarray.tolist)
        from_rows(spark, [(model_json,)], "value string").write.mode("overwrite").text(
            path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a model written by ``save``."""
        payload = json.loads(spark.read.text(path).first().value)
        arrays = {
            name: np.array(payload["solution"][name])
            for name in ("coefficients", "gram_inverse")
        }
        solution = Solution(**payload["solution"] | arrays)
        return cls(
            Design(**payload["design"]),
            payload["label"],
            solution,
            payload["removed_rows"],
        )

    def _overall(self) -> dict[str, float | None]:
        solution = self.solution
        df_model = len(self.design.sources) + max(self.solution.absorbed - 1, 0)
        msr = (solution.sst - solution.sse) / df_model if df_model else None
        f_value = msr / solution.mse if df_model and solution.mse else None
        return {
            "n": solution.n,
            "p": solution.n - solution.df_error,
            "removed_rows": self.removed_rows,
            "sse": solution.sse,
            "sst": solution.sst,
            "ssr": solution.sst - solution.sse,
            "mse": solution.mse,
            "rmse": math.sqrt(solution.mse),
            "msr": msr,
            "r2": solution.r2,
            "adjusted_r2": (
                None
                if solution.r2 is None
                else 1 - (1 - solution.r2) * (solution.n - 1) / solution.df_error
            ),
            "f_value": f_value,
            "f_p_value": (
                None
                if f_value is None
                else f_survival(f_value, df_model, solution.df_error)
            ),
        }


def fit_per_group(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    label: str,
    intercept: bool = True,
) -> DataFrame:
    """Fit one model per group on numeric features, returning ``(*keys, term, coefficient, std_error, n, r2)``.

    Each group is aggregated to its moments before the shuffle and solved on the executors, so this scales with
    both group size and group count. Groups with no more rows than terms are omitted.
    """
    complete_df = df.filter(is_complete(df, [*features, label]))
    moments_df = complete_df.groupBy(*map(quoted, keys)).agg(
        *moment_aggregates([*features, label])
    )
    return solve_groups(moments_df, Design(features, {}, intercept))


def solve_groups(moments_df: DataFrame, design: Design) -> DataFrame:
    """Fit a model from each row of ``moment_aggregates`` output, returning one row per group and term."""
    terms, intercept = design.terms, design.intercept
    moment_cols = ["n", "means", "covariances"]

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = [
                solve(Moments.unpack(**group), intercept)
                for group in batch.select(moment_cols).to_pylist()
            ]
            results = {
                "term": pa.array(terms * len(fits)),
                "coefficient": np.concatenate([fit.coefficients for fit in fits]),
                "std_error": np.concatenate([fit.standard_errors for fit in fits]),
                "n": pa.array([fit.n for fit in fits for _ in terms]),
                "r2": pa.array([fit.r2 for fit in fits for _ in terms], pa.float64()),
            }
            keys = batch.drop_columns(moment_cols).take(
                np.repeat(np.arange(len(fits)), len(terms))
            )
            yield pa.record_batch(dict(zip(keys.column_names, keys.columns)) | results)

    key_fields = [
        f"{quoted(name)} {dtype}"
        for name, dtype in moments_df.drop(*moment_cols).dtypes
    ]
    schema = ", ".join(
        [
            *key_fields,
            "term string, coefficient double, std_error double, n bigint, r2 double",
        ]
    )
    return moments_df.filter(F.col("n") > len(terms)).mapInArrow(solve_batches, schema)
