"""Encoding of DataFrame columns as the numeric terms of a linear model's design matrix."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.columns import column, quoted
from tablemill.functions.numbers import is_finite_sql
from tablemill.sources.tables import from_rows

INTERCEPT = "Intercept"


def is_complete(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build a predicate that is true when none of the given columns is null, NaN or infinite."""
    dtypes = dict(df.dtypes)
    if missing_cols := [name for name in columns if name not in dtypes]:
        raise ValueError(
            f"there are no columns named {missing_cols} among {list(dtypes)}"
        )
    conditions = [
        (
            f"{quoted(name)} IS NOT NULL"
            if dtypes[name] == "string"
            else f"({is_finite_sql(name)}) IS TRUE"
        )
        for name in columns
    ]
    return F.expr(" AND ".join(conditions) or "true")


def level_counts(df: DataFrame, columns: Sequence[str], complete: Column) -> DataFrame:
    """Return ``(column_name, level, row_count, complete_rows)`` for each level of the given categorical columns."""
    names = F.lit(list(columns)).cast("array<string>")
    values = F.array(*map(column, columns)).cast("array<string>")
    long_df = df.select(complete, F.explode(F.map_from_arrays(names, values)))
    grouped = (
        long_df.toDF("complete", "column_name", "level")
        .filter("level IS NOT NULL")
        .groupBy("column_name", "level")
    )
    return grouped.agg(
        F.count("*").alias("row_count"), F.count_if("complete").alias("complete_rows")
    )


@dataclass(frozen=True)
class Design:
    """The mapping from features to model terms.

    A numeric feature is one term. A categorical feature has a 0/1 dummy term for each of its ``levels`` but the first.
    """

    features: Sequence[str]
    levels: Mapping[str, Sequence[str]]
    intercept: bool = True

    @classmethod
    def learn(
        cls, df: DataFrame, features: Sequence[str], label: str, intercept: bool = True
    ) -> "Design":
        """Infer the design without fitting a model, taking the categorical levels from the complete rows."""
        complete = is_complete(df, [*features, label])
        levels = {name: [] for name in features if dict(df.dtypes)[name] == "string"}
        level_rows = (
            level_counts(df.filter(complete), list(levels), F.lit(True)).collect()
            if levels
            else []
        )
        for name, level, *_ in sorted(level_rows):
            levels[name].append(level)
        return cls(list(features), levels, intercept)

    @property
    def sources(self) -> list[tuple[str, str | None]]:
        """The ``(feature, level)`` of each non-intercept term. The level is None for numeric features."""
        return [
            (name, level)
            for name in self.features
            for level in (self.levels[name][1:] if name in self.levels else [None])
        ]

    @property
    def terms(self) -> list[str]:
        """The names of all terms, in order."""
        names = [
            name if level is None else f"{name}={level}" for name, level in self.sources
        ]
        return [INTERCEPT, *names] if self.intercept else names

    def vector(self) -> Column:
        """Build a row's feature vector as an array of doubles, with one element per term."""
        parts = [F.array(F.lit(1.0))] if self.intercept else []
        for name in self.features:
            if name in self.levels:
                dummy_levels = F.lit(list(self.levels[name][1:])).cast("array<string>")
                parts.append(
                    F.transform(
                        dummy_levels,
                        lambda level: (column(name) == level).cast("double"),
                    )
                )
            else:
                parts.append(F.array(column(name).cast("double")))
        return F.concat(*parts)

    def level_table(self, spark: SparkSession) -> DataFrame:
        """Return ``(column_name, position, level)`` rows. Position 0 is the reference level, which has no term."""
        entries = [
            (name, *entry)
            for name, levels in self.levels.items()
            for entry in enumerate(levels)
        ]
        return from_rows(
            spark, entries, "column_name string, position int, level string"
        )
