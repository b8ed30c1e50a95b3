"""Recommendation requests that identify a movie by its id or by a choice among ambiguous title matches."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.text import strip
from tablemill.operators.ordering import first_per_key, row_index
from tablemill.operators.relational import lookup, union_all
from tablemill.operators.substring import find_substrings
from tablemill.plans.movies.features import STOP_WORDS
from tablemill.plans.movies.recommend import (
    RECOMMENDATIONS_PER_MOVIE,
    RECOMMENDATIONS_PER_SEARCH,
    Recommender,
)
from tablemill.plans.movies.search import DEFAULT_MODE, TitleIndex, parse_searches
from tablemill.sources.landing import read_input_files
from tablemill.sources.tables import read_table, save_table
from tablemill.workspace import materialize, new_shared_path, run_concurrently

REQUEST_KEY = ["file_id", "line_no"]
CHOICE_COLUMNS = (
    "row_kind search_text file_id line_no choice_no place search_mode movie_id recommended_id title similarity "
    "weighted_rating"
).split()


@dataclass(frozen=True)
class TitleChoices:
    """Ambiguous search requests and the numbered ``candidates`` for each distinct ``search_text``.

    A movie's ``choice_no`` is its row index in the full catalogue ordered by id, so it is stable across searches.
    """

    requests: DataFrame
    candidates: DataFrame

    @classmethod
    def offer(cls, searches: DataFrame, movies: DataFrame) -> "TitleChoices":
        """Build candidate lists for the parsed searches that are ambiguous. Replies are not required."""
        ambiguous = (
            TitleIndex.of(movies).resolve(searches).filter("status = 'ambiguous'")
        )
        requests, indexed_movies = run_concurrently(
            movies.sparkSession,
            lambda: materialize(
                ambiguous.selectExpr(
                    *REQUEST_KEY, "lower(search_text) AS search_text", "search_mode"
                )
            ),
            lambda: row_index(
                movies.select("movie_id", "title"), ["movie_id"], "choice_no"
            ),
        )
        titles = indexed_movies.withColumn("text", F.lower("title"))
        matches = find_substrings(
            titles, "movie_id", "text", requests.select("search_text")
        )
        return cls(
            requests,
            materialize(
                matches.selectExpr(
                    "needle AS search_text", "choice_no", "movie_id", "title"
                )
            ),
        )

    def judge(self, replies: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Validate replies and return the requests with a selected movie, and the rejected replies.

        A request's first reply that matches a candidate number selects that movie. Until then, replies are rejected
        with ``reason`` 'not_a_number' or 'not_listed'. Later replies and replies to other searches are ignored.
        """
        trimmed_reply = strip("reply")
        is_number = trimmed_reply.rlike(r"^[+-]?[0-9]+\z").eqNullSafe(True)
        parsed = replies.withColumns(
            {
                "choice_no": F.when(is_number, trimmed_reply.try_cast("bigint")),
                "is_number": is_number,
            }
        )
        matched_replies = lookup(parsed, self.requests, REQUEST_KEY, "inner")
        with_candidates = materialize(
            lookup(
                matched_replies,
                self.candidates.drop("title"),
                ["search_text", "choice_no"],
            )
        )

        selections = first_per_key(
            with_candidates.filter("movie_id IS NOT NULL").drop("reply", "is_number"),
            REQUEST_KEY,
            "row_no",
        )
        with_selections = lookup(
            with_candidates,
            selections.selectExpr(*REQUEST_KEY, "row_no AS chosen_at"),
            REQUEST_KEY,
        )
        rejected = with_selections.filter(
            "chosen_at IS NULL OR row_no < chosen_at"
        ).selectExpr(
            "row_no",
            *REQUEST_KEY,
            "reply",
            "if(is_number, 'not_listed', 'not_a_number') AS reason",
        )
        return selections.drop("row_no"), rejected


def resolve_choices(
    searches: DataFrame, replies: DataFrame, recommender: Recommender, output_dir: str
) -> DataFrame:
    """Return 'candidate', 'recommendation' and 'waiting' rows for the ambiguous searches.

    ``recommender`` sets the number of results per selection. Rejected replies are written to ``refused_replies``.
    """
    choices = TitleChoices.offer(searches, recommender.movies)
    selections, rejected = choices.judge(replies)
    save_table(rejected, f"{output_dir}/refused_replies")
    dfs_by_kind = {
        "candidate": choices.candidates,
        "recommendation": recommender.answer_ids(selections),
        "waiting": choices.requests.join(selections, REQUEST_KEY, "left_anti"),
    }
    return union_all(
        df.withColumn("row_kind", F.lit(kind)) for kind, df in dfs_by_kind.items()
    ).select(*CHOICE_COLUMNS)


def ambiguous_title_choices(
    spark: SparkSession,
    data_dir: str,
    n: int = RECOMMENDATIONS_PER_SEARCH,
    stop_words: tuple[str, ...] = STOP_WORDS,
    output_dir: str | None = None,
) -> DataFrame:
    """List numbered candidates for each ambiguous search, with recommendations once a reply selects one."""
    recommender = Recommender.from_folder(spark, data_dir, n, stop_words=stop_words)
    searches = parse_searches(read_input_files(spark, data_dir, "searches"))
    replies = read_table(spark, data_dir, "search_replies")
    return resolve_choices(
        searches, replies, recommender, output_dir or new_shared_path(spark, "choices")
    )


def serve_recommendations(
    requests: DataFrame, recommender: Recommender, mode: str, output_dir: str
) -> DataFrame:
    """Join any DataFrame with a ``movie_id`` column to its recommendations in the given mode.

    Ids missing from the catalogue are dropped and written to ``unknown_ids`` with their request counts.
    """
    requests = materialize(requests)
    request_counts = requests.groupBy("movie_id").agg(F.count("*").alias("requests"))
    results = recommender.answer_ids(requests.withColumn("search_mode", F.lit(mode)))
    save_table(
        request_counts.join(recommender.movies, "movie_id", "left_anti"),
        f"{output_dir}/unknown_ids",
    )
    return results.drop("search_mode")


def last_rated_per_user(ratings: DataFrame) -> DataFrame:
    """Return ``(user_id, movie_id)`` for each user's latest rating, breaking ties by lowest movie id."""
    # Null timestamps sort first. Bitwise NOT reverses the id order without overflow.
    latest_movie_expr = (
        "~max(struct(rated_at, ~movie_id AS inverted)).inverted AS movie_id"
    )
    return (
        ratings.dropna(subset=["user_id", "movie_id"])
        .groupBy("user_id")
        .agg(F.expr(latest_movie_expr))
    )


def recommend_for_ids(
    spark: SparkSession,
    data_dir: str,
    mode: str = DEFAULT_MODE,
    n: int = RECOMMENDATIONS_PER_MOVIE,
    stop_words: tuple[str, ...] = STOP_WORDS,
    output_dir: str | None = None,
) -> DataFrame:
    """Recommend movies similar to each user's most recently rated movie, and report unknown ids.

    Ratings with a null timestamp are treated as the oldest. Ties are broken by lowest movie id.
    """
    recommender = Recommender.from_folder(spark, data_dir, n, [mode], stop_words)
    requests = last_rated_per_user(read_table(spark, data_dir, "ratings"))
    results = serve_recommendations(
        requests, recommender, mode, output_dir or new_shared_path(spark, "requests")
    )
    return results.select(
        "user_id",
        "place",
        "movie_id",
        "recommended_id",
        "title",
        "similarity",
        "weighted_rating",
    )
