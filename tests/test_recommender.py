"""Recommender tests using a four-movie catalogue and hand-computed expected values."""

import shutil
from datetime import UTC, datetime

import pytest

from tablemill.operators.features import ALL_ENGLISH
from tablemill.plans.movies.evaluation import recommender_evaluation
from tablemill.plans.movies.features import hybrid_features, tag_tfidf, tag_vocabulary
from tablemill.plans.movies.recommend import (
    Recommender,
    recommend_genre,
    recommend_hybrid,
    recommend_tags,
    similar_movies_approximate,
)
from tablemill.plans.movies.requests import (
    last_rated_per_user,
    serve_recommendations,
    resolve_choices,
)
from tablemill.sources.schemas import SCHEMAS
from tablemill.sources.tables import from_rows, read_tables
from tests.compare import assert_rows
from tests.data import write_tables

SEARCHES_SCHEMA = "file_id bigint, line_no int, search_text string, search_mode string"


@pytest.fixture(scope="module")
def catalogue(tmp_path_factory) -> str:
    tags = [
        (1, " Pixar"),
        (1, "fun"),
        (1, "pixar"),
        (2, "pixar"),
        (3, "dark"),
        (3, None),
    ]
    return write_tables(
        tmp_path_factory.mktemp("catalogue"),
        movies=[
            (1, "Toy", "A|B"),
            (2, "Toy 2", "A"),
            (3, "Night", "C"),
            (4, "Day", "B|C"),
        ],
        movie_tags=[(row_no, None, *tag) for row_no, tag in enumerate(tags)],
        ratings=[
            (None, *rating)
            for rating in [(1, 4), (1, 4), (1, 4), (2, 5), (3, 2), (3, 2.5)]
        ],
    )


@pytest.fixture(scope="module")
def recommender(spark, catalogue) -> Recommender:
    return Recommender.build(
        *read_tables(spark, catalogue, "movies", "movie_tags", "ratings"), n=10
    )


def test_answer_handles_all_modes_and_unresolved_searches(spark, recommender):
    searches = [
        ("toy", "genre"),
        ("TOY", "tags"),
        ("Toy", "hybrid"),
        ("to", "genre"),
        ("%", "tags"),
    ]
    result_df = recommender.answer(
        from_rows(
            spark,
            [(1, n, *search) for n, search in enumerate(searches)],
            SEARCHES_SCHEMA,
        )
    )
    expected = [
        *[
            (0, "resolved", *row, None)
            for row in [(1, 2, 0.707107), (2, 4, 0.5), (3, 3, 0.0)]
        ],
        *[
            (1, "resolved", *row, None)
            for row in [(1, 2, 0.486934), (2, 3, 0.0), (3, 4, 0.0)]
        ],
        (2, "resolved", 1, 2, 0.521099, 4.078947),
        (2, "resolved", 2, 3, 0.0, 3.125),
        (2, "resolved", 3, 4, 0.196960, None),
        (3, "ambiguous", 0, None, None, None),
        (4, "not_found", 0, None, None, None),
    ]
    actual_df = result_df.select(
        "line_no", "status", "place", "recommended_id", "similarity", "weighted_rating"
    )
    assert_rows(actual_df, expected, 1e-6)


def test_ratings_rerank_without_changing_candidates(spark, catalogue):
    top_two_df = recommend_hybrid(spark, catalogue, n=2).filter("movie_id = 1")
    assert_rows(top_two_df.select("place", "recommended_id"), [(1, 2), (2, 4)])


def test_saved_vocabulary_and_features_reproduce_results(
    spark, catalogue, empty_dir, tmp_path
):
    tag_vocabulary(spark, catalogue, size=2, output_dir=str(tmp_path))
    tfidf_df = tag_tfidf(spark, catalogue, vocabulary_path=f"{tmp_path}/tag_vocabulary")
    assert_rows(tfidf_df, [(1, "pixar", 1.0), (2, "pixar", 1.0), (3, "dark", 1.0)])
    hybrid_features(spark, catalogue, output_dir=str(tmp_path))
    similar_df = similar_movies_approximate(
        spark, empty_dir, n=1, features_path=f"{tmp_path}/hybrid_features"
    )
    assert_rows(similar_df.filter("movie_id = 1"), [(1, 1, 2, 0.521099)], 1e-6)


def test_recommend_genre_requires_only_movies_table(spark, catalogue, tmp_path):
    shutil.copy(f"{catalogue}/movies.parquet", tmp_path)
    assert recommend_genre(spark, str(tmp_path)).count() == 12


def test_unknown_mode_raises(spark, recommender):
    with pytest.raises(ValueError, match="plot"):
        recommender.answer(from_rows(spark, [(1, 1, "toy", "plot")], SEARCHES_SCHEMA))


def test_unknown_movie_id_is_skipped_and_reported(spark, recommender, tmp_path):
    requests_df = from_rows(
        spark, [("a", 1), ("b", 99), ("c", 99), ("d", 1)], "who string, movie_id bigint"
    )
    result_df = serve_recommendations(
        requests_df, recommender, "genre", str(tmp_path)
    ).select("who", "place", "recommended_id")
    assert_rows(
        result_df, [(user, *row) for user in "ad" for row in [(1, 2), (2, 4), (3, 3)]]
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/unknown_ids"), [(99, 2)])
    with pytest.raises(ValueError, match="plot"):
        serve_recommendations(requests_df, recommender, "plot", str(tmp_path))


def test_resolve_choices_accepts_first_valid_reply_and_rejects_earlier_ones(
    spark, recommender, tmp_path
):
    searches_df = from_rows(
        spark,
        [(1, 1, "TO", "genre"), (1, 2, "to", "tags"), (1, 3, "night", "tags")],
        SEARCHES_SCHEMA,
    )
    replies = [
        (1, "Toy"),
        (1, "2"),
        (1, " +00\t"),
        (1, "1"),
        (1, "later"),
        (2, None),
        (2, "9" * 30),
        (3, "2"),
    ]
    replies_df = from_rows(
        spark,
        [(n, 1, *reply) for n, reply in enumerate(replies)],
        SCHEMAS["search_replies"],
    )
    result_df = resolve_choices(searches_df, replies_df, recommender, str(tmp_path))
    expected = [
        ("candidate", None, 0, 1, None),
        ("candidate", None, 1, 2, None),
        *[("recommendation", 1, 0, 1, recommended_id) for recommended_id in (2, 4, 3)],
        ("waiting", 2, None, None, None),
    ]
    assert_rows(
        result_df.select(
            "row_kind", "line_no", "choice_no", "movie_id", "recommended_id"
        ),
        expected,
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/refused_replies").select(
        "row_no", "reason"
    )
    assert_rows(
        rejected_df,
        [
            (0, "not_a_number"),
            (1, "not_listed"),
            (5, "not_a_number"),
            (6, "not_listed"),
        ],
    )


def test_evaluation_counts_consecutive_likes_per_user(spark, tmp_path):
    days = [datetime(2020, 1, n + 1, tzinfo=UTC) for n in range(3)]
    ratings = [
        (7, 1, 4, days[0]),
        (7, 2, 5, days[1]),
        (7, 1, 5, days[2]),
        (7, 3, 4, days[2]),
    ]
    ratings += [(8, 1, 4, days[0]), (8, 2, 3, days[1])]
    tables_dir = write_tables(
        tmp_path, movies=[(1, "a", "A"), (2, "b", "A"), (3, "c", "C")], ratings=ratings
    )
    # The evaluation pairs are (1, 2) and (2, 3). The top recommendation is 2 for movie 1, and 1 for movies 2 and 3.
    expected = [
        (mode, 2, 1, 0.5, 0.5, 2, 2 / 3) for mode in ("genre", "tags", "hybrid")
    ]
    assert_rows(recommender_evaluation(spark, tables_dir, n=1), expected)


def test_full_english_stop_word_list_removes_words_kept_by_default(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path,
        movies=[(1, "a"), (2, "b")],
        movie_tags=[(1, 1, 1, "very"), (2, 1, 2, "very")],
    )
    assert_rows(
        recommend_tags(spark, tables_dir).select("similarity"), [(1.0,), (1.0,)]
    )
    assert_rows(
        recommend_tags(spark, tables_dir, stop_words=(ALL_ENGLISH,)).select(
            "similarity"
        ),
        [(0.0,), (0.0,)],
    )


def test_last_rated_breaks_ties_by_lowest_id_and_treats_null_timestamps_as_oldest(
    spark,
):
    min_long, max_long = -(1 << 63), (1 << 63) - 1
    rows = [
        (1, 3, None),
        (1, 9, -5),
        (2, max_long, 7),
        (2, min_long, 7),
        (2, 0, 6),
        (3, 8, None),
        (3, 4, None),
    ]
    rows += [(3, None, 9), (None, 1, 9), (4, max_long, 2), (4, max_long, 2), (4, 1, 1)]
    ratings_df = spark.createDataFrame(
        rows, "user_id bigint, movie_id bigint, second int"
    )
    latest_df = last_rated_per_user(
        ratings_df.selectExpr("*", "timestamp_seconds(second) AS rated_at")
    )
    assert sorted(map(tuple, latest_df.collect())) == [
        (1, 9),
        (2, min_long),
        (3, 4),
        (4, max_long),
    ]
