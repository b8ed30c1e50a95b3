"""Round-trip tests for file sources and batch tables."""

from datetime import UTC, datetime
from math import nan
from tablemill.plans.movies.ingest import load_movie_files
from tablemill.sources.batches import AppendTable, SnapshotTable, UpsertTable
from tablemill.sources.csv_files import read_csv, write_csv
from tablemill.sources.landing import split_into_lines
from tablemill.sources.tables import from_rows, read_table
from tests.compare import assert_rows, collect_sorted_rows


def test_split_into_lines_handles_line_endings(spark):
    bodies = ["a\r\n\nb", "a\n", "\n", "a\r", "", None]
    lines_df = split_into_lines(
        from_rows(spark, enumerate(bodies), "file_id int, body string")
    )
    assert_rows(
        lines_df,
        [(0, 1, "a"), (0, 2, ""), (0, 3, "b"), (1, 1, "a"), (2, 1, ""), (3, 1, "a\r")],
    )


def test_csv_round_trip_preserves_special_characters_and_timestamp_precision(
    spark, tmp_path
):
    texts = [" pad ", "\t", 'a "b", c', '"', '""', "a\nb", "a\r\nb", "a\rb", "\n"]
    texts += ["back\\", '\\"', "#x", "NA", "🎬", None]
    timestamp = datetime(2024, 3, 31, 1, 30, 0, 123456, UTC)
    schema = "text string, id int, value double, at timestamp"
    df = from_rows(
        spark, [(text, n, 0.1 * n, timestamp) for n, text in enumerate(texts)], schema
    )
    write_csv(
        df.union(from_rows(spark, [("", -1, nan, None)], schema)).coalesce(1),
        f"{tmp_path}/csv",
    )
    assert_rows(
        read_csv(spark, f"{tmp_path}/csv", schema, multiline=True),
        [*collect_sorted_rows(df), (None, -1, None, None)],
        0,
    )


def test_read_csv_infers_schema(spark, tmp_path):
    (tmp_path / "c.csv").write_text(',Room.Board,S.F.Ratio\n"A, B",3300,18.1\nC,,\n')
    df = read_csv(spark, f"{tmp_path}/c.csv")
    assert df.dtypes == [
        ("Unnamed: 0", "string"),
        ("Room.Board", "int"),
        ("S.F.Ratio", "double"),
    ]
    assert_rows(df, [("A, B", 3300, 18.1), ("C", None, None)])


def test_load_movie_files_writes_tables_to_data_dir(spark, tmp_path):
    (tmp_path / "movies.csv").write_bytes(
        b'movieId,title,genres\r\n1,"Toy, The",A|B\r\n2,Day,\r\n'
    )
    (tmp_path / "ratings.csv").write_text(
        "userId,movieId,rating,at\n7,1,4.5,2020-01-01 00:00:00\n7,1,NaN,\n7,9,1,\n"
    )
    (tmp_path / "movie_tags.csv").write_text(
        'row,userId,movieId,tag,at\n1,7,1,"a\n""b""",\n'
    )
    totals_df = load_movie_files(spark, str(tmp_path), f"{tmp_path}/data")
    assert_rows(
        totals_df,
        [(1, "Toy, The", "A|B", 1, 4.5, 1, 5), (2, "Day", None, 0, 0.0, 0, 0)],
    )
    assert read_table(spark, f"{tmp_path}/data", "ratings").count() == 3


def test_uncommitted_batches_are_ignored_and_rewrites_are_idempotent(spark, tmp_path):
    append_table, snapshot_table = (
        cls(spark, str(tmp_path), "id bigint") for cls in (AppendTable, SnapshotTable)
    )
    assert append_table.read().isEmpty()
    for batch_id in (0, 1, 1):
        append_table.write(batch_id, spark.range(batch_id, batch_id + 1))
    append_table.write(
        2,
        spark.range(99),
        **{"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"},
    )
    assert (collect_sorted_rows(append_table.read()), append_table.next_batch()) == (
        [(0,), (1,)],
        2,
    )
    assert (
        collect_sorted_rows(snapshot_table.read()),
        collect_sorted_rows(snapshot_table.read(before=1)),
    ) == ([(1,)], [(0,)])


def test_compaction_preserves_upserts(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "key int, value int", ["key"], compact_every=3
    )
    expected = {}
    for batch_id, changes in enumerate(
        [{1: 1, 2: 1}, {2: None}, {3: 3}, {3: 4}, {4: 5}]
    ):
        table.write(batch_id, from_rows(spark, changes.items(), table.schema))
        expected |= changes
        assert_rows(table.read(), expected.items())
