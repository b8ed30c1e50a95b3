"""Tests for spelling variant grouping against a brute-force reference. All misspellings are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tablemill.llm import spelling
from tablemill.llm.spelling import group_variants, extract_words
from tablemill.sources.tables import from_rows
from tests.compare import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_DOCS, documents, with_conflicting_columns


def occurrences(spark, words):
    return with_conflicting_columns(
        from_rows(spark, zip(words), "word string").repartition(3)
    ).withColumn("n", F.lit("extra"))


def expand_word_counts(**counts):
    return [word for word, count in counts.items() for _ in range(count)]


def test_grouping_handles_ties_thresholds_and_transitive_variants(spark):
    words = expand_word_counts(
        colour=125, collour=25, colloure=5, colours=26, rarest=4, short=900
    )
    words += expand_word_counts(batter=30, bätter=30, bitter=6)
    expected = [
        ("colour", None, "colour", 125, 2, None),
        ("collour", "colour", "colour", 25, 2, 125),
        ("colloure", "collour", "colour", 5, 1, 25),
        ("colours", None, "colours", 26, 1, None),
        ("batter", None, "batter", 30, 2, None),
        ("bätter", None, "bätter", 30, 2, None),
        ("bitter", "batter", "batter", 6, 2, 30),
    ]
    assert_rows(group_variants(occurrences(spark, [*words, *[None, ""] * 9])), expected)


@pytest.mark.parametrize("block_points", [spelling.BLOCK_POINTS, 40])
def test_dense_vocabulary_matches_brute_force_for_any_tile_size(spark, block_points):
    rng = random.Random(0)
    vocab = {"".join(rng.choices("aab🎬", k=rng.randint(1, 9))) for _ in range(1200)}
    vocab |= {
        f"common{chr(0x4E00 + offset)}{infix}stem"
        for offset in range(30)
        for infix in ("", "é", "\0")
    }
    words = [
        word for word in sorted(vocab) for _ in range(rng.choice([1, 1, 1, 5, 5, 25]))
    ]
    grouped_df = group_variants(
        occurrences(spark, words), min_length=1, min_count=1, block_points=block_points
    )
    assert_rows(grouped_df, brute_force.group_spelling_variants(words, 1, 1))


def test_common_prefix_does_not_skew_tile_sizes(spark):
    words_df = spark.range(20_000).selectExpr(
        "'international' || substr(md5(string(id)), 1, 6) AS word", "1L AS n"
    )
    tiles_df, _ = spelling._assign_tiles(words_df, 2_000)
    tile_stats = (
        tiles_df.groupBy("tile")
        .count()
        .selectExpr("max(count)", "sum(count * count)")
        .first()
    )
    assert tile_stats[0] <= 2 * 2_000 / 19 and tile_stats[1] < 20_000**2 / 100


def test_very_long_words_are_compared_without_truncation(spark):
    half = "ab" * 50_000
    common = f"{half}c{half}"
    rare = f"{half}{half}"
    distant = f"{half}d{half}e"
    grouped_df = group_variants(
        occurrences(spark, [*[common] * 5, rare, distant]), min_count=1
    )
    expected = [(200_001, 200_001, 1), (200_000, 200_001, 1), (200_002, 200_002, 0)]
    assert_rows(
        grouped_df.selectExpr("length(word)", "length(root)", "n_near"), expected
    )


def test_handles_edge_case_documents(spark):
    words_df = extract_words(documents(spark, [*EDGE_CASE_DOCS, (10, "ÉTÉ-Straße,9x")]))
    assert_rows(
        words_df.filter("doc_id = 10"), [(10, "ÉtÉ"), (10, "straße"), (10, "x")]
    )
    expected = brute_force.group_spelling_variants(
        [row.word for row in words_df.collect()], 2, 4
    )
    assert_rows(group_variants(words_df, min_length=2, min_count=4), expected)
    assert group_variants(words_df.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="dominance"):
        group_variants(words_df, dominance=1)
