"""Test that streams interrupted mid-batch resume without losing or duplicating input."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tablemill.plans.movies.ratings import bayesian_rating
from tablemill.plans.movies.recommend import Recommender
from tablemill.sources.batches import AppendTable, SnapshotTable, UpsertTable
from tablemill.sources.replay import replay_as_stream
from tablemill.sources.tables import from_rows, read_table, table_path
from tablemill.streaming import bookstore, colleges, movies, points
from tests.compare import assert_rows, collect_sorted_rows
from tests.data import write_tables

# Maps each stream to the table class it writes last in a micro-batch.
LAST_WRITES = {
    bookstore.store_sales_stream: SnapshotTable,
    bookstore.order_intake_stream: AppendTable,
    bookstore.transfer_stock_stream: UpsertTable,
    movies.rating_stats_stream: UpsertTable,
    movies.tag_documents_stream: UpsertTable,
    movies.recommend_request_stream: AppendTable,
    points.line_side_stream: SnapshotTable,
    colleges.ols_fit_stream: SnapshotTable,
}


@pytest.mark.parametrize("stream", LAST_WRITES, ids=lambda stream: stream.__name__)
def test_resumed_stream_matches_single_batch_result(
    spark, odd_dir, tmp_path, stop_once, stream
):
    expected = collect_sorted_rows(stream(spark, odd_dir, batches=1))
    stop_once(LAST_WRITES[stream], batch=1)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        stream(spark, odd_dir, output_dir=str(tmp_path))
    assert_rows(stream(spark, odd_dir, output_dir=str(tmp_path)), expected)
    assert sorted(path.name for path in tmp_path.glob("progress/commits/[0-9]")) == [
        "0",
        "1",
        "2",
    ]


@pytest.mark.parametrize("files_per_delivery, in_place", [(2, False), (3, True)])
def test_rerun_ingests_only_appended_rows(
    spark, odd_dir, tmp_path, files_per_delivery, in_place
):
    data_dir = f"{tmp_path}/data"
    output_dir = f"{tmp_path}/out"
    ratings_df = read_table(spark, odd_dir, "ratings")
    for increment_df in (ratings_df.limit(30), ratings_df):
        increment_df.repartition(files_per_delivery).write.parquet(
            table_path(data_dir, "ratings"), mode="append"
        )
        expected_df = bayesian_rating(spark, data_dir).drop("prior_mean", "prior_count")
        assert_rows(
            movies.rating_stats_stream(spark, data_dir, 1, output_dir),
            collect_sorted_rows(expected_df),
        )
    assert (tmp_path / "out" / "replayed_ratings").exists() != in_place


def write_ratings_file(folder: Path, relative_path: str, ratings: list[float]) -> None:
    (folder / relative_path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table({"movie_id": [1] * len(ratings), "rating": ratings}),
        folder / relative_path,
    )


@pytest.mark.parametrize("first_files", [1, 2, 3])
def test_ingests_new_partition_with_duplicate_file_name(spark, tmp_path, first_files):
    def compute_rating_stats():
        stats_df = movies.rating_stats_stream(
            spark, str(tmp_path), 1, f"{tmp_path}/out"
        )
        return stats_df.select("rating_count", "mean_rating")

    for day in range(first_files):
        write_ratings_file(tmp_path, f"ratings.parquet/day={day}/part-0.parquet", [1.0])
    assert_rows(compute_rating_stats(), [(first_files, 1.0)])
    write_ratings_file(
        tmp_path, "ratings.parquet/day=9/part-0.parquet", [4.0] * 2 * first_files
    )
    assert_rows(compute_rating_stats(), [(3 * first_files, 3.0)])


@pytest.mark.parametrize(
    "paths",
    [["ratings.parquet"], [f"ratings.parquet/part-{n}.parquet" for n in range(3)]],
)
def test_rejects_source_file_modified_after_streaming(spark, tmp_path, paths):
    for path in paths:
        write_ratings_file(tmp_path, path, [1.0])
    replay_as_stream(spark, str(tmp_path), "ratings", f"{tmp_path}/out", 1)
    write_ratings_file(tmp_path, paths[0], [1.0, 2.0])
    with pytest.raises(ValueError, match="changed or removed"):
        replay_as_stream(spark, str(tmp_path), "ratings", f"{tmp_path}/out", 1)


def test_tag_batch_upserts_only_changed_movies(spark, tmp_path):
    aggregator = movies.TagAggregator(spark.range(6).toDF("movie_id"), str(tmp_path))
    first_batch = [
        (10 * movie_id + n, movie_id, tag)
        for movie_id in range(1, 6)
        for n, tag in enumerate(["a", "b"])
    ]
    # Movie 0 is new, 1 has no updates, 2 gets a duplicate tag, 3 a new tag, 4 a late-arriving tag,
    # and 5 an earlier occurrence of an existing tag.
    second_batch = [(90, 0, "z"), (91, 2, "A "), (92, 3, "c"), (1, 4, "c"), (2, 5, "b")]
    for batch_id, tags in enumerate([first_batch, second_batch]):
        aggregator.add(
            from_rows(spark, tags, "row_no bigint, movie_id bigint, tag string"),
            batch_id,
        )
    texts = ["z", "a b", "a b", "a b c", "c a b", "b a"]
    assert_rows(
        aggregator.documents(),
        [(movie_id, text, len(text.split())) for movie_id, text in enumerate(texts)],
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/tag_documents/batch=1").select("movie_id"),
        zip([0, 3, 4, 5]),
    )
    assert spark.read.parquet(f"{tmp_path}/tags/batch=1").count() == 4


def test_title_searches_do_not_reread_source_tables(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        movies=[(1, "Toy", "A"), (2, "Night", "A")],
        ratings=[(1, 2, 4.0)],
    )
    processor = movies.TitleSearchProcessor(
        Recommender.from_folder(spark, data_dir, 1), f"{tmp_path}/out"
    )
    for table_file in Path(data_dir).iterdir():
        table_file.write_bytes(b"made unreadable for the test")
    search_schema = (
        "file_id bigint, line_no int, search_text string, search_mode string"
    )
    for batch_id, search_text in enumerate(["toy", "nig"]):
        processor.add(
            from_rows(spark, [(batch_id, 1, search_text, "hybrid")], search_schema),
            batch_id,
        )
    results_df = processor.answers.read().select("file_id", "title", "weighted_rating")
    assert_rows(results_df, [(0, "Night", 4.0), (1, "Toy", None)])
