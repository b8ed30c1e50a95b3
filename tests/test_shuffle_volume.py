"""Test the shuffle volume of search steps with automatic broadcast joins disabled, to simulate large tables."""

from contextlib import suppress
from pathlib import Path

import pytest

from tablemill.operators import relational
from tablemill.operators.features import term_counts
from tablemill.operators.neighbours import cosine
from tablemill.operators.neighbours.cosine import CosineIndex
from tablemill.operators.substring import find_substrings, write_fragment_index
from tablemill.plans.movies.features import known_tags, tag_weights
from tablemill.plans.movies.recommend import Recommender
from tablemill.sources.tables import from_rows
from tests.compare import assert_rows

VECTORS, WIDTH = 300, 200
WEIGHT_BYTES = 8 * VECTORS * WIDTH


@pytest.fixture
def shuffled(spark, configure):
    """Return a function that reports the shuffle bytes written since its previous call."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    seen_paths = set()

    def measure_new_shuffle_bytes() -> int:
        total_bytes = 0
        for path in {
            path for root in local_dirs for path in Path(root).glob("*/shuffle_*.data")
        } - seen_paths:
            seen_paths.add(path)
            # Spark may delete the files of a completed shuffle at any time.
            with suppress(FileNotFoundError):
                total_bytes += path.stat().st_size
        return total_bytes

    measure_new_shuffle_bytes()
    return measure_new_shuffle_bytes


def build_wide_index(spark, num_identical: int) -> CosineIndex:
    """Build a multi-tile index with incompressible weights. The first ``num_identical`` vectors are identical."""
    cells_df = spark.range(VECTORS).selectExpr(
        "id", f"explode(sequence(1, {WIDTH})) AS feature"
    )
    weight_expr = (
        f"abs(double(xxhash64(greatest(id, {num_identical - 1}), feature))) AS weight"
    )
    features_df = cells_df.selectExpr(
        "'a' AS space", "id", "string(feature) AS feature", weight_expr
    )
    return CosineIndex.build(spark.range(VECTORS), features_df, 2, VECTORS * WIDTH // 2)


@pytest.mark.parametrize("store", [False, True])
def test_patterns_with_shared_anchors_do_not_shuffle_candidate_pairs(
    spark, shuffled, tmp_path, store
):
    # The patterns share only 256 anchor fragments, so each text position has about 64 candidates.
    patterns_df = spark.range(1 << 14).selectExpr("lpad(bin(id), 14, '0')")
    texts_df = spark.range(200).selectExpr(
        "id", "bin(xxhash64(id)) || bin(xxhash64(id, 1)) AS text"
    )
    expected = {
        (text_id, text[i : i + 14])
        for text_id, text in texts_df.collect()
        for i in range(len(text) - 13)
    }
    fragment_index = (
        write_fragment_index(texts_df, "id", "text", str(tmp_path / "fragments"))
        if store
        else None
    )
    shuffled()
    matches_df = find_substrings(
        texts_df, "id", "text", patterns_df, 0, fragment_index
    ).drop("text")
    assert_rows(matches_df, expected)
    assert shuffled() < 400 * len(expected)


def test_skewed_item_does_not_shuffle_terms_of_other_items(spark, shuffled):
    words_expr = "array_join(transform(sequence(1, 100), word -> left(md5(id || ' ' || word), 16)), ' ')"
    tags_df = spark.range(300).selectExpr(
        "greatest(id, 5) AS item", f"{words_expr} AS tag", "id AS first_seen"
    )
    term_rows = term_counts(tags_df, "item", (), block_rows=2).collect()
    assert len(term_rows) == 2 * 300 * 100 - 295
    assert shuffled() < 2 * 300 * 100 * 17


def test_dropping_unknown_movie_tags_does_not_reshuffle_remaining_tags(spark, shuffled):
    tag_expr = "sha2(string(id), 512) AS tag"
    tags_df = spark.range(5000).selectExpr(
        "id AS row_no", "nullif(id % 100, 0) AS movie_id", tag_expr
    )
    known_tag_rows = known_tags(spark.range(90).toDF("movie_id"), tags_df).collect()
    assert sorted(row.first_seen for row in known_tag_rows) == [
        i for i in range(5000) if 0 < i % 100 < 90
    ]
    assert shuffled() < 1.6 * 5000 * 128


def test_vectorizing_tag_weights_adds_no_shuffle(spark, shuffled):
    movies_df = spark.range(VECTORS).selectExpr(
        "id AS movie_id", "'Film' AS title", "'Drama' AS genres"
    )
    tag_expr = "md5(string(pmod(xxhash64(id), 1000))) AS tag"
    tags_df = spark.range(10 * VECTORS).selectExpr(
        "id AS row_no", f"id % {VECTORS} AS movie_id", tag_expr
    )
    tag_weights(movies_df, tags_df).collect()
    baseline_bytes = shuffled()
    assert (
        Recommender.build(movies_df, tags_df, None, 2, ["tags"]).index.entries.count
        == VECTORS
    )
    assert shuffled() < 1.05 * baseline_bytes


@pytest.mark.parametrize("copies", [1, 10])
def test_ranking_duplicates_does_not_shuffle_unique_vectors(spark, shuffled, copies):
    ranks_df = build_wide_index(spark, copies).entries.rows.select("id", "copy")
    duplicate_ranks = [(item_id, item_id + 1) for item_id in range(min(copies, 3))]
    assert_rows(
        ranks_df, duplicate_ranks + [(item_id, 1) for item_id in range(copies, VECTORS)]
    )
    assert shuffled() < WEIGHT_BYTES / 2


def test_duplicate_ranks_are_unchanged_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(cosine, "MAX_BROADCAST_ROWS", 0)
    ranks_df = build_wide_index(spark, 10).entries.rows.select("id", "copy")
    assert_rows(
        ranks_df,
        [(0, 1), (1, 2), (2, 3), *((item_id, 1) for item_id in range(10, VECTORS))],
    )


@pytest.fixture
def pick(spark, shuffled, monkeypatch):
    """Return a function that queries the given IDs and reports the probe vector count and shuffle bytes."""
    probe_keys = []

    def record_probes(index, probes):
        probe_keys.extend(row.key for row in probes.rows.collect())
        return from_rows(spark, [], index.search.schema)

    def run_query(ids: list[int], num_identical: int) -> tuple[int, int]:
        index = build_wide_index(spark, num_identical)
        shuffled()
        index.most_similar(
            from_rows(
                spark, [("a", item_id) for item_id in ids], "space string, id bigint"
            )
        )
        return len(probe_keys), shuffled()

    monkeypatch.setattr(CosineIndex, "_search_exactly", record_probes)
    return run_query


def test_querying_all_ids_selects_vectors_without_shuffle_or_broadcast(
    pick, monkeypatch
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", 1)
    probe_count, shuffle_bytes = pick(list(range(VECTORS)), num_identical=10)
    assert probe_count == VECTORS - 9
    assert shuffle_bytes < WEIGHT_BYTES / 2


def test_querying_ids_without_features_does_not_shuffle_other_vectors(
    pick, monkeypatch
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", 1)
    probe_count, shuffle_bytes = pick(list(range(VECTORS + 50)), num_identical=1)
    assert probe_count == VECTORS
    assert shuffle_bytes < WEIGHT_BYTES / 2


def test_querying_id_subset_selects_vectors_without_shuffling_index(pick):
    probe_count, shuffle_bytes = pick([*range(0, VECTORS, 3), 10**9], num_identical=10)
    assert probe_count == VECTORS // 3 - 3
    assert shuffle_bytes < WEIGHT_BYTES / 2


def test_querying_id_subset_above_broadcast_limit_filters_vectors_without_shuffle(
    pick, monkeypatch
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", 50)
    probe_count, shuffle_bytes = pick([*range(VECTORS - 30), 10**9], num_identical=10)
    assert probe_count == VECTORS - 30 - 9
    assert shuffle_bytes < WEIGHT_BYTES / 2
