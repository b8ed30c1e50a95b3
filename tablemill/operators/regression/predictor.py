"""Linear model scoring. Level effects are held in a lookup table, so plan size is independent of cardinality."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.columns import column
from tablemill.operators.regression.design import is_complete, level_counts
from tablemill.operators.relational import lookup
from tablemill.sources.tables import from_rows, save_table

EFFECTS_SCHEMA = "column_name string, level string, effect double"


@dataclass(frozen=True)
class Predictor:
    """An intercept (``constant``), numeric feature ``slopes``, and per-level ``effects`` of categorical ``factors``."""

    constant: float
    slopes: Mapping[str, float]
    factors: Sequence[str]
    effects: DataFrame

    def predict(self, df: DataFrame, strict: bool = False) -> DataFrame:
        """Add ``status`` ('missing_feature', 'unseen_level' or 'ok') and ``prediction`` (null unless 'ok').

        If ``strict`` is set, a level not seen during training fails the job instead.
        """
        has_features = is_complete(df, [*self.slopes, *self.factors])
        value = F.col("_value")
        on_unseen = (
            F.raise_error("a text feature has a level that the fit never saw")
            if strict
            else "unseen_level"
        )
        status = (
            F.when(~has_features, "missing_feature")
            .when(value.isNull(), on_unseen)
            .otherwise("ok")
        )
        scored = self.with_value(df, "_value").withColumns(
            {"status": status, "prediction": F.when(has_features, value)}
        )
        return scored.drop("_value")

    def with_value(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted value as ``output_col``. It is null for rows with a level missing from ``effects``."""
        terms = (
            column(feature).cast("double") * slope
            for feature, slope in self.slopes.items()
        )
        df = df.withColumn("_sum", sum(terms, F.lit(self.constant)))
        for factor in self.factors:
            effects = self.effects.filter(F.col("column_name") == factor).selectExpr(
                "level _level", "effect _effect"
            )
            df = lookup(df.withColumn("_level", column(factor)), effects, "_level")
            df = df.withColumn("_sum", F.col("_sum") + F.col("_effect")).drop(
                "_level", "_effect"
            )
        return df.withColumn(output_col, F.col("_sum")).drop("_sum")

    def unseen_levels(self, df: DataFrame) -> DataFrame:
        """Return ``(column_name, level, row_count)`` for the levels in ``df`` that are missing from ``effects``."""
        observed_levels = level_counts(df, self.factors, F.lit(True)).drop(
            "complete_rows"
        )
        return observed_levels.join(self.effects, ["column_name", "level"], "left_anti")

    def save(self, path: str) -> "Predictor":
        """Save the predictor as a single table and return a predictor backed by that table.

        Rows with a null level hold the intercept (null ``column_name``), the slopes and the factor names.
        """
        params = [
            (None, self.constant),
            *self.slopes.items(),
            *((factor, None) for factor in self.factors),
        ]
        df = from_rows(
            self.effects.sparkSession,
            [(name, None, value) for name, value in params],
            EFFECTS_SCHEMA,
        )
        saved = save_table(df.unionByName(self.effects), path)
        return Predictor(
            self.constant, self.slopes, self.factors, saved.filter("level IS NOT NULL")
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Predictor":
        """Load a predictor written by ``save``, without collecting the level effects to the driver."""
        saved = spark.read.schema(EFFECTS_SCHEMA).parquet(path)
        params = dict(
            saved.filter("level IS NULL").drop("level").orderBy("column_name").collect()
        )
        constant = params.pop(None)
        slopes = {name: value for name, value in params.items() if value is not None}
        return cls(
            constant,
            slopes,
            [name for name in params if name not in slopes],
            saved.filter("level IS NOT NULL"),
        )
