"""CSV ingestion and referential integrity checks for the movie catalogue."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.operators.relational import key_presence
from tablemill.sources.csv_files import read_csv
from tablemill.sources.schemas import SCHEMAS
from tablemill.sources.tables import read_tables, save_table, table_path
from tablemill.workspace import new_shared_path, run_concurrently

# Whether a table has free text, which needs multiline parsing. Ratings have none, so their files are splittable.
HAS_TEXT = {"movies": True, "ratings": False, "movie_tags": True}


def load_movie_files(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load ``movies.csv``, ``ratings.csv`` and ``movie_tags.csv`` into typed tables, and total them by movie.

    Each is a file or a folder of files with headers. ``output_dir`` becomes a data folder for the other movie
    jobs. The totals are taken from the written tables, to be compared with the sender's.
    """
    output_dir = output_dir or new_shared_path(spark, "movies")

    def load_table(name: str) -> DataFrame:
        df = read_csv(
            spark, f"{csv_dir}/{name}.csv", SCHEMAS[name], multiline=HAS_TEXT[name]
        )
        return save_table(df, table_path(output_dir, name))

    movies, ratings, tags = run_concurrently(
        spark, *[partial(load_table, name) for name in HAS_TEXT]
    )
    rating_totals = ratings.groupBy("movie_id").agg(
        F.count("rating").alias("rating_count"), F.sum("rating").alias("rating_sum")
    )
    tag_totals = tags.groupBy("movie_id").agg(
        F.count("tag").alias("tag_count"), F.sum(F.length("tag")).alias("tag_chars")
    )
    totals = movies.join(rating_totals, "movie_id", "left").join(
        tag_totals, "movie_id", "left"
    )
    return totals.fillna(0, ["rating_count", "rating_sum", "tag_count", "tag_chars"])


def movie_id_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each movie id appears in the catalogue, the tags and the ratings.

    ``coverage`` is 'orphan' for an id missing from the catalogue, 'cold' for a movie with neither tags nor
    ratings, 'full' for one with both, and 'partial' otherwise.
    """
    movies, tags, ratings = read_tables(
        spark, data_dir, "movies", "movie_tags", "ratings"
    )
    return key_presence(
        "movie_id", in_movies=movies, in_tags=tags, in_ratings=ratings
    ).selectExpr(
        "*",
        """CASE WHEN NOT in_movies THEN 'orphan' WHEN in_tags AND in_ratings THEN 'full'
                WHEN in_tags OR in_ratings THEN 'partial' ELSE 'cold' END AS coverage""",
    )
