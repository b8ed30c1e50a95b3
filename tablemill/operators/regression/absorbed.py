"""Linear models that absorb a high-cardinality categorical feature as fixed effects.

Centring every column within each level eliminates the per-level intercepts and leaves the other coefficients
unchanged (the Frisch-Waugh-Lovell theorem). One aggregation computes each level's means and centred cross-products.
Only the summed cross-products, a matrix over the other terms, are collected to the driver. Each level's intercept and
standard error are derived from its own row, so the levels stay in a DataFrame from fitting to scoring.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.columns import column
from tablemill.functions.distributions import t_critical, t_two_sided_p_value
from tablemill.operators.regression.design import INTERCEPT, Design, is_complete
from tablemill.operators.regression.model import DEFAULT_ALPHA, LinearModel
from tablemill.operators.regression.moments import Moments, moment_aggregates
from tablemill.operators.regression.predictor import Predictor
from tablemill.operators.regression.solve import CONSTANT_TOLERANCE, solve
from tablemill.sources.tables import save_table
from tablemill.workspace import materialize_with_metrics

# Above this cardinality, a dense square matrix over the levels costs more than absorbing them.
MAX_DENSE_LEVELS = 500


def fit_model(
    df: DataFrame, features: Sequence[str], label: str, intercept: bool = True
) -> LinearModel:
    """Fit by least squares, absorbing the highest-cardinality categorical feature if it exceeds ``MAX_DENSE_LEVELS``.

    The fit is the same either way. Only the coefficients of perfectly collinear terms may differ.
    """
    categorical_cols = [
        name for name in features if dict(df.dtypes).get(name) == "string"
    ]
    if intercept and categorical_cols:
        cardinalities = df.agg(
            *[F.approx_count_distinct(column(name), 0.2) for name in categorical_cols]
        ).first()
        num_levels, factor = max(zip(cardinalities, categorical_cols))
        if num_levels > MAX_DENSE_LEVELS:
            return AbsorbedModel.fit_within(
                df, [name for name in features if name != factor], label, factor
            )
    return LinearModel.fit(df, features, label, intercept)


@dataclass(frozen=True, kw_only=True)
class AbsorbedModel(LinearModel):
    """A model with an intercept for each level of ``factor``. Its design and covariance cover only the other terms.

    ``cells`` has one row per ``level``, with its row count ``n`` and the ``means`` of the other terms and the label.
    """

    factor: str
    cells: DataFrame = field(compare=False)

    @classmethod
    def fit_within(
        cls, df: DataFrame, features: Sequence[str], label: str, factor: str
    ) -> "AbsorbedModel":
        """Fit the within estimator on the complete rows.

        Categorical features other than ``factor`` are dummy-coded, so they should have low cardinality.
        A term that is constant within every level is collinear with the intercepts, and gets a coefficient of 0
        with no standard error.
        """
        complete = is_complete(df, [*features, label, factor])
        design = Design.learn(df.filter(complete), features, label, intercept=False)
        terms = [
            column(name) if level is None else column(name) == level
            for name, level in design.sources
        ]
        values = {
            f"value_{i}": value.cast("double")
            for i, value in enumerate([*terms, column(label)])
        }
        encoded_df = df.select(
            F.when(complete, column(factor)).cast("string"), *values.values()
        ).toDF("level", *values)

        num_cols = len(values)
        levels_df, metrics = materialize_with_metrics(
            encoded_df.groupBy("level").agg(*moment_aggregates(list(values))),
            all_rows="coalesce(sum(n), 0)",
            counts=_level_totals_sql(["1", "n"]),
            sums=_level_totals_sql(f"n * means[{i}]" for i in range(num_cols)),
            squares=_level_totals_sql(
                f"n * pow(means[{i}], 2)" for i in range(num_cols)
            ),
            products=_level_totals_sql(
                f"n * covariances[{i}]" for i in range(num_cols * (num_cols + 1) // 2)
            ),
        )
        (num_levels, n), squares = metrics["counts"], np.array(metrics["squares"])
        within_moments = Moments.unpack(
            n, np.zeros(num_cols), np.array(metrics["products"]) / max(n, 1)
        )
        varies = np.diag(within_moments.scatter) > CONSTANT_TOLERANCE**2 * squares
        fit = solve(
            replace(
                within_moments,
                scatter=within_moments.scatter * np.outer(varies, varies),
            ),
            intercept=False,
        )

        levels_df = levels_df.filter("level IS NOT NULL").drop("covariances")
        deviation = F.element_at("means", -1) - metrics["sums"][-1] / max(n, 1)
        ss_between = (
            levels_df.agg(F.sum(F.col("n") * deviation * deviation)).first()[0] or 0.0
        )
        solution = replace(fit, sst=fit.sst + ss_between, absorbed=num_levels)
        model = cls(
            design,
            label,
            solution,
            metrics["all_rows"] - n,
            factor=factor,
            cells=levels_df,
        )
        return model.with_checked_error(df, fit.sst, fit.sst + squares[-1])

    @property
    def is_identified(self) -> bool:
        """Whether there are more rows than terms, and each non-absorbed term varies within at least one level."""
        return self.solution.df_error > 0 and bool(
            np.diag(self.solution.gram_inverse).all()
        )

    def intercepts(self) -> DataFrame:
        """Return the ``row_count`` and ``intercept`` of each ``level``."""
        return self.cells.select(
            "level", F.col("n").alias("row_count"), self._intercept().alias("intercept")
        )

    def predictor(self, spark: SparkSession) -> Predictor:
        base = super().predictor(spark)
        effects_df = self.cells.select(F.lit(self.factor), "level", self._intercept())
        return replace(
            base,
            factors=[*base.factors, self.factor],
            effects=base.effects.union(effects_df),
        )

    def summary(
        self,
        spark: SparkSession,
        alpha: float = DEFAULT_ALPHA,
        repeating: Sequence[str] = (),
    ) -> DataFrame:
        """Return the coefficient table as with dummy coding, using the first level as the intercept and reference."""
        base_df = super().summary(spark, alpha, repeating)
        fit = self.solution
        if fit.df_error <= 0:
            return base_df
        reference = (
            self.cells.withColumn("intercept", self._intercept())
            .orderBy("level")
            .first()
        )
        is_reference = F.col("level") == reference.level
        df_error = fit.df_error

        def zero_if_reference(value: float) -> Column:
            return F.when(is_reference, 0.0).otherwise(value)

        @F.arrow_udf("double")
        def p_value(t_values: pa.Array) -> pa.Array:
            p_values = t_two_sided_p_value(t_values.fill_null(0.0).to_numpy(), df_error)
            return pa.array(
                p_values, mask=t_values.is_null().to_numpy(zero_copy_only=False)
            )

        deltas = [
            F.col("means")[i] - zero_if_reference(mean)
            for i, mean in enumerate(reference.means[:-1])
        ]
        variance_terms = (
            deltas[a] * deltas[b] * float(weight)
            for (a, b), weight in np.ndenumerate(fit.gram_inverse)
        )
        estimates_df = self.cells.select(
            F.when(is_reference, INTERCEPT)
            .otherwise(F.concat(F.lit(f"{self.factor}="), "level"))
            .alias("term"),
            (self._intercept() - zero_if_reference(reference.intercept)).alias("value"),
            F.sqrt(
                fit.mse
                * sum(
                    variance_terms, 1 / F.col("n") + zero_if_reference(1 / reference.n)
                )
            ).alias("error"),
        )
        estimate = F.col("value")
        t_value = F.try_divide("value", "error")
        margin = t_critical(alpha, df_error) * F.col("error")
        fit_stats = [self._overall()[name] for name in repeating]
        inference_cols = t_value, p_value(t_value), estimate - margin, estimate + margin
        return base_df.union(
            estimates_df.select("*", *inference_cols, *map(F.lit, fit_stats))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the non-absorbed terms as a ``LinearModel``, and the per-level statistics as a separate table."""
        LinearModel(self.design, self.label, self.solution, self.removed_rows).save(
            spark, f"{path}/terms"
        )
        save_table(
            self.cells.withMetadata("level", {"factor": self.factor}), f"{path}/levels"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AbsorbedModel":
        base_model = LinearModel.load(spark, f"{path}/terms")
        levels_df = spark.read.parquet(f"{path}/levels")
        return cls(
            **vars(base_model),
            factor=levels_df.schema["level"].metadata["factor"],
            cells=levels_df,
        )

    def _intercept(self) -> Column:
        slopes = self.solution.coefficients.tolist()
        return sum(
            (F.col("means")[i] * -slope for i, slope in enumerate(slopes)),
            F.col("means")[len(slopes)],
        )


def _level_totals_sql(exprs: Iterable[str]) -> str:
    """Build a SQL array of each expression's sum over all levels, excluding the null level of incomplete rows."""
    return f"array({', '.join(f'coalesce(sum(if(level IS NULL, 0, {expr})), 0)' for expr in exprs)})"
