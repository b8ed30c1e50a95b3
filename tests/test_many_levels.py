"""Tests for models, rule tables and wide matrices whose size depends on categorical feature cardinality."""

import random

import numpy as np
import pyarrow as pa
import pytest
from tablemill.operators.features import multi_hot, multi_hot_wide
from tablemill.operators.regression.absorbed import AbsorbedModel, fit_model
from tablemill.operators.regression.model import LinearModel
from tablemill.operators.regression.predictor import Predictor
from tablemill.sources.tables import from_rows, save_table
from tests.compare import assert_rows


def test_absorbed_model_matches_numpy_on_dummy_coded_matrix(spark):
    rng = np.random.default_rng(0)
    district = np.append(rng.integers(0, 12, 299), 12)
    private = rng.integers(0, 2, 300)
    cost = 1e4 + rng.normal(size=300) + district
    rate = 2 * cost - private + np.sin(district) + rng.normal(size=300)
    rows = [
        (c, "NY"[p], f"d{d:02}", r) for c, p, d, r in zip(cost, private, district, rate)
    ]
    rows += [(float("nan"), "Y", "unseen", 1.0), (1.0, "Y", None, 1.0)]
    df = from_rows(
        spark, rows, "cost double, private string, district string, rate double"
    ).repartition(3)

    model = AbsorbedModel.fit_within(df, ["cost", "private"], "rate", "district")
    design_matrix = np.column_stack([np.eye(13)[district], cost, private])
    weights = np.linalg.lstsq(design_matrix, rate)[0]
    assert_rows(
        model.intercepts(),
        [(f"d{d:02}", int((district == d).sum()), weights[d]) for d in range(13)],
        1e-6,
    )
    dense_model = LinearModel.fit(df, ["cost", "private", "district"], "rate")
    assert_rows(
        model.summary(spark, 0.1), dense_model.summary(spark, 0.1).collect(), 1e-6
    )
    assert_rows(model.statistics(spark), dense_model.statistics(spark).collect(), 1e-6)
    expected = [
        *(("ok", value) for value in (design_matrix @ weights).tolist()),
        *[("missing_feature", None)] * 2,
    ]
    assert_rows(model.predict(df).select("status", "prediction"), expected)


def test_feature_without_within_group_variation_is_not_identified(spark):
    df = spark.range(0, 700, 1, 7).selectExpr(
        "string(id % 9) AS isbn", "id % 9 / 10 + 0.1 AS price", "id AS sold"
    )
    assert not AbsorbedModel.fit_within(df, ["price"], "sold", "isbn").is_identified


def test_high_cardinality_feature_keeps_gram_matrix_and_query_plan_small(
    spark, tmp_path
):
    df = spark.range(300_000).selectExpr(
        "string(id div 3) AS district", "sin(id) AS cost", "id div 3 % 7 AS base"
    )
    df = df.selectExpr(
        "*",
        "base + 2.5 * cost AS truth",
        "truth + cos(base * cost * 1e4) / 100 AS rate",
    )
    model = fit_model(df, ["cost", "district"], "rate")
    assert (
        model.solution.gram_inverse.shape == (1, 1)
        and model.solution.df_error == 199_999
    )
    model.predictor(spark).save(f"{tmp_path}/model")
    scored_df = Predictor.load(spark, f"{tmp_path}/model").predict(df)
    assert len(scored_df._jdf.queryExecution().analyzed().toString()) < 10_000
    assert scored_df.filter("abs(prediction - truth) < 0.02").count() == 300_000


@pytest.mark.parametrize("levels", [None, ["drama", "Western", "Drama"]])
def test_multi_hot_wide_matches_long_format_with_case_sensitive_levels(
    spark, tmp_path, levels
):
    rng = random.Random(0)
    genres = ["Drama", "drama", " Drama", "", "Sci-Fi", "sci.fi", "`", "霧", "🎬", "ﬁ"]
    rows = [
        (0, None),
        *(
            (n, "|".join(rng.choices(genres, k=rng.randint(1, 5))))
            for n in range(1, 60)
        ),
    ]
    movies_df = from_rows(spark, rows, "movie_id int, genres string")
    save_table(
        multi_hot_wide(movies_df, "movie_id", "genres", levels), f"{tmp_path}/wide"
    )
    wide_df = spark.read.parquet(f"{tmp_path}/wide")
    column_levels = [field.metadata["level"] for field in wide_df.schema[1:]]
    assert column_levels == (levels or sorted(genres))
    counts = {
        (row.movie_id, row.feature): row.occurrences
        for row in multi_hot(movies_df, "movie_id", "genres").collect()
    }
    assert_rows(
        wide_df,
        [(n, *(counts.get((n, genre), 0) for genre in column_levels)) for n, _ in rows],
    )
