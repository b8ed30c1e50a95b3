"""Content-based movie recommendations using genre, tag or hybrid similarity."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablemill.functions.numbers import RANKING_DECIMALS
from tablemill.operators.neighbours.cosine import CosineIndex
from tablemill.operators.ratings import rating_stats, weighted_ratings
from tablemill.operators.relational import lookup
from tablemill.plans.movies.features import STOP_WORDS, blended_weights
from tablemill.plans.movies.search import TitleIndex, parse_searches
from tablemill.sources.landing import read_input_files
from tablemill.sources.tables import read_table, read_tables, save_table
from tablemill.workspace import materialize, materialize_with_metrics, run_concurrently

# Feature blocks used by each search mode.
MODE_BLOCKS = {"genre": ["genre"], "tags": ["tag"], "hybrid": ["tag", "genre"]}

RECOMMENDATIONS_PER_MOVIE = 5
RECOMMENDATIONS_PER_SEARCH = 10

RESULT_COLUMN_TYPES = {
    "file_id": "bigint",
    "line_no": "int",
    "place": "int",
    "search_mode": "string",
    "status": "string",
    "movie_id": "bigint",
    "recommended_id": "bigint",
    "title": "string",
    "similarity": "double",
    "weighted_rating": "double",
}


@dataclass(frozen=True)
class Recommender:
    """Movie recommender that computes features and weighted ratings once and reuses them across requests."""

    movies: DataFrame
    details: DataFrame
    titles: TitleIndex
    index: CosineIndex
    modes: Sequence[str]

    @classmethod
    def build(
        cls,
        movies: DataFrame,
        tags: DataFrame | None,
        ratings: DataFrame | None,
        n: int,
        modes: Sequence[str] = tuple(MODE_BLOCKS),
        stop_words: Sequence[str] = STOP_WORDS,
    ) -> "Recommender":
        """Build a top-``n`` recommender. Only 'hybrid' requires ratings, and 'genre' does not require tags."""
        _check_modes(modes, MODE_BLOCKS)

        def build_index() -> CosineIndex:
            weights = blended_weights(
                movies, None if list(modes) == ["genre"] else tags, stop_words
            )
            return CosineIndex.build(
                movies.selectExpr("movie_id AS id"),
                _explode_by_mode(weights, modes),
                max(n, 1),
            )

        def build_details() -> DataFrame:
            if "hybrid" not in modes:
                return movies.withColumn("weighted_rating", F.lit(None).cast("double"))
            return movies.join(
                weighted_ratings(rating_stats(ratings, "movie_id")), "movie_id", "left"
            )

        index, details = run_concurrently(
            movies.sparkSession, build_index, build_details
        )
        details = details.selectExpr(
            "movie_id AS recommended_id", "title", "weighted_rating"
        )
        return cls(movies, details, TitleIndex.of(movies), index, modes)

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        data_dir: str,
        n: int,
        modes: Sequence[str] = tuple(MODE_BLOCKS),
        stop_words: Sequence[str] = STOP_WORDS,
    ) -> "Recommender":
        """Build a recommender from ``data_dir``, reading only the tables that ``modes`` require."""
        tags = (
            read_table(spark, data_dir, "movie_tags")
            if list(modes) != ["genre"]
            else None
        )
        ratings = read_table(spark, data_dir, "ratings") if "hybrid" in modes else None
        return cls.build(
            read_table(spark, data_dir, "movies"), tags, ratings, n, modes, stop_words
        )

    def stored(self, folder: str) -> "Recommender":
        """Return a copy with its movie details and title index persisted to ``folder`` for reuse across batches."""
        details, title_index = run_concurrently(
            self.movies.sparkSession,
            lambda: save_table(self.details, f"{folder}/details"),
            lambda: self.titles.stored(folder),
        )
        return replace(self, details=details, titles=title_index)

    def recommend(self, requests: DataFrame) -> DataFrame:
        """Return recommendations for each distinct ``(search_mode, movie_id)``, skipping unknown movies.

        Movies are selected by similarity only. 'hybrid' mode then re-ranks them by weighted rating, unrated last.
        """
        request_keys, metrics = materialize_with_metrics(
            requests.select("search_mode", "movie_id").distinct(),
            modes="collect_set(search_mode)",
        )
        _check_modes(metrics["modes"], self.modes)
        return self._recommend_known(
            request_keys.join(self.movies, "movie_id", "left_semi")
        )

    def recommend_all(self) -> DataFrame:
        """Return recommendations for every movie in every configured mode."""
        mode_col = F.explode(F.lit(list(self.modes))).alias("search_mode")
        return self._recommend_known(self.movies.select(mode_col, "movie_id"))

    def answer(self, searches: DataFrame) -> DataFrame:
        """Resolve searches ``(file_id, line_no, search_text, search_mode)`` and return their recommendations."""
        return self.answer_resolved(
            _resolve_and_validate(searches, self.titles, self.modes)
        )

    def answer_resolved(self, resolved: DataFrame) -> DataFrame:
        """Join resolved searches to recommendations. An ambiguous or unmatched search keeps its status, with place 0."""
        request_keys = (
            resolved.filter("status = 'resolved'")
            .select("search_mode", "movie_id")
            .distinct()
        )
        results = lookup(
            resolved, self._recommend_known(request_keys), ["search_mode", "movie_id"]
        ).fillna({"place": 0})
        return results.select(*RESULT_COLUMN_TYPES)

    def answer_ids(self, requests: DataFrame) -> DataFrame:
        """Join each row that has a ``search_mode`` and a known ``movie_id`` to its recommendations."""
        return lookup(
            requests, self.recommend(requests), ["search_mode", "movie_id"], "inner"
        )

    def _recommend_known(self, request_keys: DataFrame) -> DataFrame:
        neighbours = self.index.most_similar(
            request_keys.selectExpr("search_mode AS space", "movie_id AS id")
        )
        recommendations = neighbours.toDF(
            "search_mode", "movie_id", "place", "recommended_id", "similarity"
        )
        enriched = lookup(recommendations, self.details, "recommended_id").selectExpr(
            *recommendations.columns[:-1],
            "title",
            "similarity",
            "if(search_mode = 'hybrid', weighted_rating, NULL) AS weighted_rating",
        )
        if "hybrid" not in self.modes:
            return enriched
        rating_order = F.round("weighted_rating", RANKING_DECIMALS).desc_nulls_last()
        rank_window = Window.partitionBy("search_mode", "movie_id").orderBy(
            rating_order, "place"
        )
        return enriched.withColumn("place", F.row_number().over(rank_window))


def recommend_from_title(
    spark: SparkSession,
    data_dir: str,
    n: int = RECOMMENDATIONS_PER_SEARCH,
    stop_words: tuple[str, ...] = STOP_WORDS,
) -> DataFrame:
    """Recommend similar movies for each title search, using its requested mode (genre, tags or hybrid)."""
    title_index = TitleIndex.of(read_table(spark, data_dir, "movies"))
    searches = parse_searches(read_input_files(spark, data_dir, "searches"))
    recommender, resolved = run_concurrently(
        spark,
        lambda: Recommender.from_folder(spark, data_dir, n, stop_words=stop_words),
        lambda: _resolve_and_validate(searches, title_index, MODE_BLOCKS),
    )
    return recommender.answer_resolved(resolved)


def recommend_genre(
    spark: SparkSession, data_dir: str, n: int = RECOMMENDATIONS_PER_MOVIE
) -> DataFrame:
    """Return the top recommendations for every movie by genre similarity."""
    return (
        Recommender.from_folder(spark, data_dir, n, ["genre"])
        .recommend_all()
        .drop("search_mode", "weighted_rating")
    )


def recommend_tags(
    spark: SparkSession,
    data_dir: str,
    n: int = RECOMMENDATIONS_PER_MOVIE,
    stop_words: tuple[str, ...] = STOP_WORDS,
) -> DataFrame:
    """Return the top recommendations for every movie by TF-IDF tag similarity."""
    recommender = Recommender.from_folder(spark, data_dir, n, ["tags"], stop_words)
    return recommender.recommend_all().drop("search_mode", "weighted_rating")


def recommend_hybrid(
    spark: SparkSession,
    data_dir: str,
    n: int = RECOMMENDATIONS_PER_MOVIE,
    stop_words: tuple[str, ...] = STOP_WORDS,
) -> DataFrame:
    """Return the top recommendations for every movie by tag and genre similarity, re-ranked by weighted rating."""
    return (
        Recommender.from_folder(spark, data_dir, n, ["hybrid"], stop_words)
        .recommend_all()
        .drop("search_mode")
    )


def similar_movies_approximate(
    spark: SparkSession,
    data_dir: str,
    n: int = RECOMMENDATIONS_PER_MOVIE,
    recall: float = 0.93,
    features_path: str | None = None,
    stop_words: tuple[str, ...] = STOP_WORDS,
) -> DataFrame:
    """Find approximate nearest neighbours for every movie that has tag or genre features.

    This is cheaper than an exact search: movies are compared only if they share a top-weighted feature, and the
    candidate set is just large enough to reach the target ``recall``. Set ``features_path`` to a table written by
    ``hybrid_features`` to avoid recomputing the features.
    """
    if features_path is None:
        weights = materialize(
            blended_weights(
                *read_tables(spark, data_dir, "movies", "movie_tags"), stop_words
            )
        )
    else:
        weights = spark.read.parquet(features_path)
    features = _explode_by_mode(weights, ["hybrid"])
    movie_keys = features.select("space", "id").distinct()
    neighbours = CosineIndex.build(movie_keys, features, n).most_similar(
        movie_keys, recall
    )
    return neighbours.selectExpr(
        "id AS movie_id", "place", "neighbour_id AS recommended_id", "similarity"
    )


def _explode_by_mode(weights: DataFrame, modes: Sequence[str]) -> DataFrame:
    """Explode each blended weight into one row per mode that uses its feature block."""
    spaces = F.array(
        *[F.when(F.col("block").isin(MODE_BLOCKS[mode]), mode) for mode in modes]
    )
    # This filter lets Spark prune unused blocks. Tag-only weights are already partitioned by movie.
    selected_weights = weights.filter(
        F.col("block").isin([block for mode in modes for block in MODE_BLOCKS[mode]])
    )
    features = selected_weights.withColumn("space", F.explode(spaces)).filter(
        "space IS NOT NULL"
    )
    return features.selectExpr(
        "space", "movie_id AS id", "block || ':' || feature AS feature", "weight"
    )


def _resolve_and_validate(
    searches: DataFrame, title_index: TitleIndex, modes: Collection[str]
) -> DataFrame:
    resolved, metrics = materialize_with_metrics(
        title_index.resolve(searches), modes="collect_set(search_mode)"
    )
    _check_modes(metrics["modes"], modes)
    return resolved


def _check_modes(modes: Collection[str], available: Collection[str]) -> None:
    if unknown := set(modes) - set(available):
        raise ValueError(
            f"the search modes are {list(available)}, not {sorted(unknown)}"
        )
