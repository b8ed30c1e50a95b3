"""Test that recommenders match their reference SQL on a multi-tile catalogue without storing per-weight sketches."""

import random
from functools import partial

import pytest

from tablemill.operators.neighbours import cosine
from tablemill.plans.movies import recommend, requests, sql
from tests.compare import assert_matches_sql
from tests.data import make_text_file_rows, write_tables

MOVIES = range(1000)


@pytest.fixture(scope="module")
def catalogue(tmp_path_factory) -> str:
    # All titles, tags, ratings and searches are synthetic.
    rng = random.Random(0)
    words = ["dark", "fun", "slow", "loud"]
    return write_tables(
        tmp_path_factory.mktemp("large"),
        movies=[
            (movie_id, f"Film {movie_id:04}", rng.choice(["A", "A|B", "A|C", None]))
            for movie_id in MOVIES
        ],
        movie_tags=[
            (movie_id, None, movie_id, " ".join(rng.choices(words, k=12)))
            for movie_id in MOVIES
            if movie_id % 50
        ],
        ratings=[(movie_id, movie_id, rng.randint(1, 5)) for movie_id in MOVIES],
        input_files=make_text_file_rows(
            searches="\n".join(
                f"film {movie_id:04}\t{movie_id % 3 + 1}" for movie_id in MOVIES
            )
        ),
    )


@pytest.fixture(autouse=True)
def small_tiles(monkeypatch):
    monkeypatch.setattr(
        cosine.CosineIndex,
        "build",
        partial(cosine.CosineIndex.build, tile_entries=8_000),
    )
    monkeypatch.setattr(
        cosine, "postings", lambda *_: pytest.fail("a sketch is stored for each weight")
    )


def test_recommend_from_title_matches_sql(spark, catalogue):
    assert_matches_sql(
        recommend.recommend_from_title(spark, catalogue),
        sql.SEARCH_RESULTS_SQL,
        catalogue,
    )


def test_recommend_hybrid_matches_sql(spark, catalogue):
    assert_matches_sql(
        recommend.recommend_hybrid(spark, catalogue), sql.SIMILAR_HYBRID_SQL, catalogue
    )


def test_recommend_tags_matches_sql(spark, catalogue):
    assert_matches_sql(
        recommend.recommend_tags(spark, catalogue), sql.SIMILAR_BY_TAGS_SQL, catalogue
    )


def test_recommend_for_ids_matches_sql(spark, catalogue):
    assert_matches_sql(
        requests.recommend_for_ids(spark, catalogue),
        sql.SIMILAR_TO_LAST_RATED_SQL,
        catalogue,
    )


def test_recommend_matches_sql_for_large_subset_of_movies(spark, catalogue):
    recommender = recommend.Recommender.from_folder(
        spark, catalogue, recommend.RECOMMENDATIONS_PER_MOVIE, ["hybrid"]
    )
    requests_df = recommender.movies.filter("movie_id % 7 > 0").selectExpr(
        "'hybrid' AS search_mode", "movie_id"
    )
    expected_sql = f"SELECT * FROM ({sql.SIMILAR_HYBRID_SQL}) WHERE movie_id % 7 > 0"
    assert_matches_sql(
        recommender.recommend(requests_df).drop("search_mode"), expected_sql, catalogue
    )
