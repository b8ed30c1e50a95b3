"""Genre and tag feature engineering for the movie recommender."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.operators import features
from tablemill.operators.relational import lookup
from tablemill.sources.tables import from_rows, read_table, read_tables, save_table
from tablemill.workspace import (
    materialize,
    materialize_with_metrics,
    new_shared_path,
    run_concurrently,
)

VOCABULARY_SIZE = 2000

# Default English stop words. Every job that tokenises tags accepts a custom list as a parameter,
# in which "@english" expands to a full English stop word list.
STOP_WORDS = (
    "an",
    "and",
    "at",
    "by",
    "for",
    "from",
    "in",
    "is",
    "not",
    "of",
    "on",
    "the",
    "to",
    "with",
)

# Feature block weights in a blended vector. Cosine similarity squares them, so tags contribute about 84%.
TAG_WEIGHT = 0.7
GENRE_WEIGHT = 0.3


def genre_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the movie-by-genre matrix in long format, with counts and L2-normalised weights."""
    return genre_weights(read_table(spark, data_dir, "movies")).withColumnRenamed(
        "feature", "genre"
    )


def genre_matrix_wide(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the movie-by-genre matrix with one count column per genre, and return each row's counts as an array.

    Genres match exactly, so 'Drama' and 'drama' get separate columns. The output table is ``genre_matrix``, and
    ``genre_columns`` maps its columns to genres. ``present_genres`` lists a row's genres with non-zero counts.
    """
    target_dir = output_dir or new_shared_path(spark, "features")
    wide = features.multi_hot_wide(
        read_table(spark, data_dir, "movies"), "movie_id", "genres"
    )
    column_mapping = [
        (index, field.name, field.metadata["level"])
        for index, field in enumerate(wide.schema[1:])
    ]
    save_table(
        from_rows(
            spark, column_mapping, "position int, column_name string, genre string"
        ),
        f"{target_dir}/genre_columns",
    )
    saved = save_table(wide, f"{target_dir}/genre_matrix")
    genres = F.lit([genre for *_, genre in column_mapping]).cast("array<string>")
    vectors = saved.select(
        "movie_id", F.array(*saved.columns[1:]).cast("array<int>").alias("cells")
    )
    return vectors.withColumn(
        "present_genres", F.filter(genres, lambda _, index: F.col("cells")[index] > 0)
    )


def tag_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each movie's distinct cleaned tags into one document; untagged movies get an empty string."""
    movies, tags = read_tables(spark, data_dir, "movies", "movie_tags")
    documents = features.join_tags(known_tags(movies, tags), "movie_id")
    return (
        movies.select("movie_id")
        .join(documents, "movie_id", "left")
        .fillna({"tag_text": "", "tag_count": 0})
    )


def tag_vocabulary(
    spark: SparkSession,
    data_dir: str,
    stop_words: tuple[str, ...] = STOP_WORDS,
    size: int = VOCABULARY_SIZE,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and save a vocabulary of the most frequent tag unigrams and bigrams, with their IDF weights."""
    movies, tags = read_tables(spark, data_dir, "movies", "movie_tags")
    terms = features.term_counts(known_tags(movies, tags), "movie_id", stop_words)
    vocabulary = features.learn_vocabulary(terms, movies.count(), size).selectExpr(
        "feature AS term", "place", "term_count", "item_count AS movie_count", "idf"
    )
    return save_table(
        vocabulary, f"{output_dir or new_shared_path(spark, 'features')}/tag_vocabulary"
    )


def tag_tfidf(
    spark: SparkSession,
    data_dir: str,
    stop_words: tuple[str, ...] = STOP_WORDS,
    size: int = VOCABULARY_SIZE,
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Encode each movie's tags as an L2-normalised TF-IDF vector over the most frequent unigrams and bigrams.

    Set ``vocabulary_path`` to a table written by ``tag_vocabulary`` to keep new vectors comparable with
    earlier ones. Otherwise, the vocabulary is fitted on the input tags.
    """
    movies, tags = read_tables(spark, data_dir, "movies", "movie_tags")
    if vocabulary_path is None:
        weights = tag_weights(movies, tags, stop_words, size)
    else:
        vocabulary = spark.read.parquet(vocabulary_path).withColumnRenamed(
            "term", "feature"
        )
        terms = features.term_counts(known_tags(movies, tags), "movie_id", stop_words)
        weights = features.tfidf(terms, vocabulary, "movie_id")
    return weights.withColumnRenamed("feature", "term")


def hybrid_features(
    spark: SparkSession,
    data_dir: str,
    stop_words: tuple[str, ...] = STOP_WORDS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each movie's combined tag and genre features, scaled by the recommender's block weights."""
    movies, tags = read_tables(spark, data_dir, "movies", "movie_tags")
    blended = blended_weights(movies, tags, stop_words)
    return save_table(
        blended, f"{output_dir or new_shared_path(spark, 'features')}/hybrid_features"
    )


def known_tags(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Return the distinct cleaned tags of the movies in the catalogue.

    Only ids are joined to the catalogue. Unmatched ids are usually few enough to drop with a broadcast anti join.
    """
    tagged_ids = tags.select("movie_id").distinct()
    unmatched_ids, metrics = materialize_with_metrics(
        tagged_ids.join(movies, "movie_id", "left_anti"), count="count(*)"
    )
    return lookup(
        features.distinct_tags(tags, "movie_id"),
        unmatched_ids,
        "movie_id",
        "anti",
        metrics["count"],
    )


def genre_weights(movies: DataFrame) -> DataFrame:
    """Multi-hot encode each movie's pipe-delimited genres, preserving case and whitespace."""
    return features.multi_hot(movies, "movie_id", "genres", "|")


def tag_weights(
    movies: DataFrame,
    tags: DataFrame,
    stop_words: Sequence[str] = STOP_WORDS,
    size: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Compute TF-IDF features from tags. Untagged movies have no features but still count as documents."""
    terms, movie_count = run_concurrently(
        movies.sparkSession,
        lambda: materialize(
            features.term_counts(known_tags(movies, tags), "movie_id", stop_words)
        ),
        movies.count,
    )
    return features.tfidf(
        terms, features.learn_vocabulary(terms, movie_count, size), "movie_id"
    )


def blended_weights(
    movies: DataFrame, tags: DataFrame | None, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Return the weighted 'genre' feature block, plus the weighted 'tag' block if ``tags`` is provided."""
    blocks = {"genre": (genre_weights(movies), GENRE_WEIGHT)}
    if tags is not None:
        blocks["tag"] = (tag_weights(movies, tags, stop_words), TAG_WEIGHT)
    return features.blend(blocks, "movie_id")
