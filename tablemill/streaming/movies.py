"""Streaming jobs for movie ratings, tags and title searches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tablemill.operators.features import join_tags
from tablemill.operators.ratings import rating_stats, weighted_ratings
from tablemill.operators.relational import lookup
from tablemill.plans.movies.features import STOP_WORDS, known_tags
from tablemill.plans.movies.recommend import (
    RESULT_COLUMN_TYPES,
    RECOMMENDATIONS_PER_SEARCH,
    Recommender,
)
from tablemill.plans.movies.search import parse_searches
from tablemill.sources.batches import AppendTable, UpsertTable
from tablemill.sources.replay import DEFAULT_BATCHES, replay_as_stream
from tablemill.sources.tables import read_table
from tablemill.streaming.running import run_available_now, build_foreach_batch_writer
from tablemill.workspace import materialize, materialize_with_metrics, new_shared_path

_TAG_KEY = ["movie_id", "tag"]


class RatingAggregator:
    """Maintains a running rating count and mean for each movie. The state is two numbers per movie."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = "movie_id bigint, rating_count bigint, mean_rating double"
        self._folder = folder
        self._stats = UpsertTable(spark, f"{folder}/rating_stats", schema, ["movie_id"])

    def writer(self, ratings_df: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of ``ratings`` rows."""
        stats_df = rating_stats(ratings_df, "movie_id")
        return build_foreach_batch_writer(
            stats_df,
            self._folder,
            lambda df, batch_id: self._stats.write(batch_id, df),
            "update",
        )

    def ratings(self) -> DataFrame:
        """Return the current statistics. Weighted ratings are computed on read, as each new rating changes them all."""
        return weighted_ratings(self._stats.read()).drop("prior_mean", "prior_count")


class TagAggregator:
    """Maintains each movie's tag text, ordered by ``row_no`` regardless of arrival order.

    Each micro-batch reads only the buckets containing its movies. Duplicate tags are ignored, and new tags are
    appended to the movie's text. The text is rebuilt only when a late-arriving tag sorts before an existing one.
    """

    def __init__(self, movies: DataFrame, folder: str):
        bucketed_table = partial(UpsertTable, movies.sparkSession, bucket_by="movie_id")
        self._movies, self._folder = movies, folder
        self._tags = bucketed_table(
            f"{folder}/tags",
            "movie_id bigint, tag string, first_seen bigint",
            ["movie_id", "tag"],
        )
        schema = "movie_id bigint, tag_text string, tag_count bigint, last_seen bigint"
        self._documents = bucketed_table(
            f"{folder}/tag_documents", schema, ["movie_id"]
        )

    def writer(self, tags_df: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of ``movie_tags`` rows."""
        return build_foreach_batch_writer(tags_df, self._folder, self.add)

    def add(self, tags_df: DataFrame, batch_id: int) -> None:
        """Upsert tags that are new or have an earlier ``first_seen``, and update the affected movies' tag text."""
        incoming_df, metrics = materialize_with_metrics(
            known_tags(self._movies, tags_df), count="count(*)"
        )
        stored_df = self._tags.versions_near(incoming_df, before=batch_id).drop("batch")
        duplicates_df = lookup(
            stored_df,
            incoming_df.withColumnRenamed("first_seen", "again"),
            _TAG_KEY,
            "inner",
            metrics["count"],
        )
        changes_df = materialize(
            incoming_df.join(
                duplicates_df.filter("first_seen <= again"), _TAG_KEY, "left_anti"
            )
        )
        self._tags.write(batch_id, changes_df)

        bounds_df = changes_df.groupBy("movie_id").agg(
            F.min("first_seen").alias("low"), F.max("first_seen").alias("high")
        )
        previous_docs_df, metrics = materialize_with_metrics(
            self._documents.read_for(bounds_df, "movie_id", batch_id),
            late="count_if(low < last_seen)",
        )
        if metrics["late"]:
            rebuild_ids_df = previous_docs_df.filter("low < last_seen").select(
                "movie_id"
            )
            existing_tags_df = lookup(
                stored_df, rebuild_ids_df, "movie_id", "left_semi", metrics["late"]
            )
            changes_df = (
                changes_df.union(existing_tags_df)
                .groupBy(*_TAG_KEY)
                .agg(F.min("first_seen").alias("first_seen"))
            )
        added_text_df = (
            join_tags(changes_df, "movie_id")
            .toDF("movie_id", "added_text", "added_count")
            .join(bounds_df, "movie_id")
        )
        documents_df = added_text_df.join(
            previous_docs_df.drop("low", "high"), "movie_id", "left"
        ).selectExpr(
            "movie_id",
            "if(low > last_seen, tag_text || ' ' || added_text, added_text) AS tag_text",
            "if(low > last_seen, tag_count + added_count, added_count) AS tag_count",
            "greatest(last_seen, high) AS last_seen",
        )
        self._documents.write(batch_id, documents_df)

    def documents(self) -> DataFrame:
        """Return the current tag text and distinct tag count for each tagged movie."""
        return self._documents.read().drop("last_seen")


class TitleSearchProcessor:
    """Processes title searches as their files arrive. Features, ratings and the title index are built once."""

    def __init__(self, recommender: Recommender, folder: str):
        self._recommender = recommender.stored(f"{folder}/catalogue")
        self._folder = folder
        schema = ", ".join(map(" ".join, RESULT_COLUMN_TYPES.items()))
        self.answers = AppendTable(
            recommender.movies.sparkSession, f"{folder}/answers", schema
        )

    def writer(self, files_df: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of search files with the ``input_files`` schema."""
        return build_foreach_batch_writer(
            parse_searches(files_df), self._folder, self.add
        )

    def add(self, searches_df: DataFrame, batch_id: int) -> None:
        """Append the results for a micro-batch of parsed searches."""
        self.answers.write(batch_id, self._recommender.answer(searches_df))


def rating_stats_stream(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Aggregate the ratings stream into a count, a mean and a weighted rating per movie."""
    output_dir = output_dir or new_shared_path(spark, "rating-stream")
    aggregator = RatingAggregator(spark, output_dir)
    run_available_now(
        aggregator.writer(
            replay_as_stream(spark, data_dir, "ratings", output_dir, batches)
        )
    )
    return aggregator.ratings()


def tag_documents_stream(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Aggregate the tags stream into one document per tagged movie."""
    output_dir = output_dir or new_shared_path(spark, "tag-stream")
    aggregator = TagAggregator(read_table(spark, data_dir, "movies"), output_dir)
    run_available_now(
        aggregator.writer(
            replay_as_stream(spark, data_dir, "movie_tags", output_dir, batches)
        )
    )
    return aggregator.documents()


def recommend_request_stream(
    spark: SparkSession,
    data_dir: str,
    n: int = RECOMMENDATIONS_PER_SEARCH,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
    stop_words: tuple[str, ...] = STOP_WORDS,
) -> DataFrame:
    """Stream the search files and generate recommendations once per search."""
    output_dir = output_dir or new_shared_path(spark, "search-stream")
    processor = TitleSearchProcessor(
        Recommender.from_folder(spark, data_dir, n, stop_words=stop_words), output_dir
    )
    run_available_now(
        processor.writer(
            replay_as_stream(
                spark, data_dir, "input_files", output_dir, batches, "kind = 'searches'"
            )
        )
    )
    return processor.answers.read()
