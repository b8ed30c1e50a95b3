"""Case-insensitive substring search over movie titles. All characters are matched literally."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.operators.relational import lookup
from tablemill.operators.substring import find_substrings, write_fragment_index
from tablemill.sources.landing import read_input_files, split_into_lines
from tablemill.sources.tables import read_table, save_table

# Maps the menu choice at the end of a search line to its mode. Any other value falls back to the default.
MODE_BY_CHOICE = {"1": "genre", "2": "tags", "3": "hybrid"}
DEFAULT_MODE = "hybrid"


def title_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all movies whose title contains each distinct search text."""
    search_terms = parse_searches(read_input_files(spark, data_dir, "searches")).select(
        F.lower("search_text")
    )
    titles = read_table(spark, data_dir, "movies").selectExpr(
        "movie_id", "title", "lower(title) AS text"
    )
    matches = find_substrings(titles, "movie_id", "text", search_terms)
    return matches.selectExpr("needle AS search_text", "movie_id", "title")


def resolve_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each title search to one movie, or report it as ambiguous or not found."""
    searches = parse_searches(read_input_files(spark, data_dir, "searches")).drop(
        "search_mode"
    )
    return TitleIndex.of(read_table(spark, data_dir, "movies")).resolve(searches)


def parse_searches(files: DataFrame) -> DataFrame:
    """Parse tab-separated search text and menu choices into ``(file_id, line_no, search_text, search_mode)``."""
    parts = F.split("line", "\t", 2)
    mode_map = F.map_from_arrays(
        F.lit(list(MODE_BY_CHOICE)), F.lit(list(MODE_BY_CHOICE.values()))
    )
    mode = F.coalesce(F.try_element_at(mode_map, F.get(parts, 1)), F.lit(DEFAULT_MODE))
    searches = split_into_lines(files).withColumns(
        {"search_text": parts[0], "search_mode": mode}
    )
    return searches.filter("search_text != ''").drop("line")


@dataclass(frozen=True)
class TitleIndex:
    """Search index over a catalogue's distinct lowercase ``titles``. Movies with the same title share one entry."""

    titles: DataFrame
    fragments: DataFrame | None = None

    @classmethod
    def of(cls, movies: DataFrame) -> "TitleIndex":
        """Build a lazily evaluated index for a single batch of searches."""
        by_title = movies.groupBy(F.lower("title").alias("text"))
        return cls(
            by_title.agg(
                F.min("movie_id").alias("movie_id"), F.count("*").alias("movies")
            )
        )

    def stored(self, folder: str) -> "TitleIndex":
        """Return a copy of the index persisted to ``folder`` for reuse across batches."""
        titles = save_table(self.titles, f"{folder}/titles")
        return TitleIndex(
            titles,
            write_fragment_index(
                titles, "movie_id", "text", f"{folder}/title_fragments"
            ),
        )

    def resolve(self, searches: DataFrame) -> DataFrame:
        """Add ``match_count``, ``status`` and ``movie_id`` for each row's ``search_text``.

        A search is 'resolved' if it has a unique substring match or, failing that, a unique exact match.
        Search terms are deduplicated before matching.
        """
        searches = searches.withColumn("needle", F.lower("search_text"))
        matches = find_substrings(
            self.titles,
            "movie_id",
            "text",
            searches.select("needle"),
            stored=self.fragments,
        )
        match_summary = matches.groupBy("needle").agg(
            F.expr("sum(movies) AS match_count"),
            F.expr(
                "if(sum(movies) = 1, min(movie_id), min(if(text = needle AND movies = 1, movie_id, NULL))) AS pick"
            ),
        )
        return lookup(searches, match_summary, "needle").selectExpr(
            "* EXCEPT (needle, match_count, pick)",
            "coalesce(match_count, 0) AS match_count",
            """CASE WHEN match_count IS NULL THEN 'not_found' WHEN pick IS NULL THEN 'ambiguous'
                    ELSE 'resolved' END AS status""",
            "pick AS movie_id",
        )
