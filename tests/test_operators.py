"""Operator tests: worked examples, and large-input code paths checked against plain Python references."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from tablemill.operators import constraints, duplicates, features, quantiles
from tablemill.operators.hierarchy import resolve_hierarchy
from tablemill.operators.histograms import histograms
from tablemill.operators.relational import (
    count_linked_members,
    lookup,
    lookup_or_default,
)
from tablemill.operators.substring import find_substrings
from tablemill.plans.colleges.columns import MEASURES
from tablemill.plans.colleges.profile import college_quantiles_approximate
from tablemill.plans.dosing import dose_patients
from tablemill.sources.tables import from_rows
from tests.compare import assert_rows, collect_sorted_rows
from tests.data import read_rows


def test_lookup_joins_int_and_bigint_keys(spark):
    df = from_rows(spark, [("a", 1), ("b", None)], "name string, key int")
    lookup_df = from_rows(
        spark,
        [(1, "one"), (2**32 + 1, "big"), (None, "none")],
        "key bigint, value string",
    )
    assert_rows(lookup(df, lookup_df, "key"), [("a", 1, "one"), ("b", None, None)])


def test_lookup_or_default_preserves_matched_nulls(spark):
    titles_df = from_rows(spark, [(0, "A"), (1, None)], "id bigint, title string")
    assert_rows(
        lookup_or_default(spark.range(3), titles_df, "id", "title", "?"),
        [(0, "A"), (1, None), (2, "?")],
    )


def test_check_rows_reports_each_constraint_violation(spark):
    df = from_rows(
        spark,
        [("ab   ", 0), ("abc", -1), (None, None)],
        "`short.name` string, price int",
    )
    rules = constraints.not_null("short.name") + constraints.max_length(2, "short.name")
    violations_df = constraints.check_rows(
        df, rules + constraints.not_negative("price")
    ).drop("price")
    expected = [
        ("abc", "short.name", "length"),
        ("abc", "price", "negative"),
        (None, "short.name", "missing"),
    ]
    assert_rows(violations_df, expected)


def test_suffix_duplicates_can_introduce_new_collision(spark):
    df = from_rows(
        spark,
        enumerate(["ann", "Ann ", "ann", "ann2", None, None]),
        "id bigint, name string",
    )
    renamed_df = duplicates.suffix_duplicates(df, "name", "id")
    assert_rows(renamed_df, enumerate(["ann", "Ann 2", "ann3", "ann2", None, None]))


@pytest.mark.parametrize("max_family", [1000, 30])
def test_suffix_until_unique_matches_iterative_reference(spark, max_family):
    rng = random.Random(0)
    stems = ["ann", "ann", "Ann", "bo", ""]
    suffixes = ["", "", "", " ", "2", "22", " 2", "3"]
    names = [rng.choice(stems) + rng.choice(suffixes) for _ in range(70)]
    df = from_rows(spark, enumerate(names), "`account.id` bigint, user_name string")
    rename_counts = [0] * len(names)
    while len({name.lower().rstrip() for name in names}) < len(names):
        seen = Counter()
        for index, name in enumerate(list(names)):
            seen[name.lower().rstrip()] += 1
            if (occurrence := seen[name.lower().rstrip()]) > 1:
                names[index], rename_counts[index] = (
                    f"{name}{occurrence}",
                    rename_counts[index] + 1,
                )
    renamed_df = duplicates.suffix_until_unique(
        df, "user_name", "account.id", max_family
    )
    assert_rows(renamed_df, zip(range(len(names)), names, rename_counts))


def test_suffix_until_unique_iterates_only_on_cascading_collisions(spark, monkeypatch):
    monkeypatch.setattr(
        duplicates,
        "_repair_family",
        lambda group: [(member[1], "looped", 0) for member in group],
    )
    names = ["solo", "bo", "bo7", "ann", "Ann ", "ann", "cy", "cy", "cy2"]
    accounts_df = from_rows(spark, enumerate(names), "id bigint, name string")
    renamed_df = duplicates.suffix_until_unique(accounts_df, "name", "id")
    assert_rows(
        renamed_df.drop("renames"),
        enumerate(["solo", "bo", "bo7", "ann", "Ann 2", "ann3", *["looped"] * 3]),
    )


def test_count_linked_members_counts_distinct_employees_per_region(spark):
    territories_df = from_rows(
        spark,
        enumerate(["north", "north", "south", "east"], 1),
        "territory int, region string",
    )
    links = [
        (1, 10),
        (2, 10),
        (2, 10),
        (2, 11),
        (3, 10),
        (9, 12),
        (None, 12),
        (4, None),
    ]
    assignments_df = from_rows(spark, links, "territory int, employee int")
    counts_df = count_linked_members(
        territories_df, assignments_df, "territory", "region", "employee"
    )
    assert_rows(counts_df, [("north", 2, 3), ("south", 1, 1)])


def test_resolve_hierarchy_handles_deep_chain_and_long_cycle(spark):
    df = spark.range(600).selectExpr(
        "id", "CASE id WHEN 0 THEN NULL WHEN 300 THEN 599 ELSE id - 1 END AS parent"
    )
    expected = [(n, "rooted", 0, n) for n in range(300)] + [
        (n, "loop", None, None) for n in range(300, 600)
    ]
    assert_rows(resolve_hierarchy(df, "id", "parent"), expected)


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_substring_join_matches_brute_force(spark, max_broadcast_bytes):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("ab%ö🎬", k=rng.randint(0, 60))) for _ in range(80)
    ] + ["a" * 50_000 + "the end"]
    patterns = [
        text[start : start + rng.randint(1, 45)] for text in texts for start in (0, 3)
    ] + ["the end", "zz"]
    matches_df = find_substrings(
        from_rows(spark, enumerate([*texts, None]), "id int, text string"),
        "id",
        "text",
        from_rows(spark, zip([*patterns, None]), "wanted string"),
        max_broadcast_bytes,
    )
    expected = {
        (n, pattern)
        for n, text in enumerate(texts)
        for pattern in patterns
        if pattern and pattern in text
    }
    assert_rows(matches_df.drop("text"), expected)


@pytest.mark.parametrize("block_rows", [1000, 3])
def test_joined_text_and_bigrams_span_tags_and_blocks(
    spark, many_partitions, block_rows
):
    rng = random.Random(0)
    phrases = ["red", "red fox", "the", "of the", "", "x", "fox of red sky"]
    tags = [
        (rng.choice([0, 0, index // 3 + 1]), rng.choice(phrases), index * 10**12)
        for index in range(150)
    ]
    item_tokens = defaultdict(list)
    for item, tag, _ in tags:
        item_tokens[item] += [
            token for token in tag.split() if token in ("red", "fox", "sky")
        ]
    expected = Counter(
        (item, term)
        for item, tokens in item_tokens.items()
        for term in tokens + list(map(" ".join, pairwise(tokens)))
    )
    tags_df = from_rows(spark, tags, "item int, tag string, first_seen bigint")
    counts_df = features.term_counts(tags_df, "item", ["of", "the"], block_rows)
    assert_rows(counts_df, [(*key, count) for key, count in expected.items()])
    tags_by_item = {
        item: [tag for item_id, tag, _ in tags if item_id == item]
        for item in item_tokens
    }
    expected_joined = [
        (item, " ".join(item_tags), len(item_tags))
        for item, item_tags in tags_by_item.items()
    ]
    assert_rows(features.join_tags(tags_df, "item", block_rows), expected_joined)


@pytest.mark.parametrize("max_buffered", [10_000, 50])
def test_quantiles_are_exact_above_and_below_buffer_limit(spark, max_buffered):
    rng = np.random.default_rng(0)
    groups = {
        "wide": rng.normal(size=700),
        "tied": rng.integers(0, 4, 300),
        None: np.ones(1),
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    counts = quantiles.ValueCounts.of(
        from_rows(spark, rows, "name string, value double"), ["name"]
    )
    levels = {"lowest": 0, "q1": 0.25, "p90": 0.9, "highest": 1}
    expected = [
        (name, len(v), v.mean(), *np.quantile(v, list(levels.values())))
        for name, v in groups.items()
    ]
    assert_rows(
        counts.quantiles(levels, max_buffered).selectExpr(
            "group.*", "* EXCEPT (group)"
        ),
        expected,
    )


def test_approximate_quantiles_stay_within_rank_error(spark, data_dir):
    colleges = read_rows(data_dir, "colleges")
    columns = {
        name: np.array([row[name] for row in colleges], float) for name in MEASURES
    }
    columns = {
        name: values[np.isfinite(values)]
        for name, values in columns.items()
        if np.isfinite(values).any()
    }
    estimates = collect_sorted_rows(college_quantiles_approximate(spark, data_dir))
    assert {row[:2] for row in estimates} == {
        (name, level) for name in columns for level in (25, 50, 75, 90)
    }
    for name, level, n, estimate in estimates:
        assert n == len(columns[name]) and estimate in columns[name]
        assert (columns[name] < estimate).sum() <= (level / 100 + 0.001) * n + 1
        assert (columns[name] <= estimate).sum() >= (level / 100 - 0.001) * n - 1


def test_profiling_supports_dotted_column_names(spark):
    df = from_rows(
        spark,
        [(value, 3, "text") for value in (1, 2, 3, 4, 100)],
        "`Room.Board` int, same int, t string",
    )
    box_stats_df = quantiles.box_stats(
        quantiles.unpivot_numeric(df, ["Room.Board"]), ["column_name"]
    )
    assert_rows(box_stats_df, [("Room.Board", 5, 2, 3, 4, 1, 4, 1)])
    assert_rows(
        quantiles.describe(df).select("column_name", "mean"),
        [("Room.Board", 22), ("same", 3)],
    )
    expected_bins = [("Room.Board", 0, 1, 50.5, 4), ("Room.Board", 1, 50.5, 100, 1)]
    expected_bins += [("same", 0, 2.5, 3, 0), ("same", 1, 3, 3.5, 5)]
    assert_rows(histograms(df, {"Room.Board": 2, "same": 2}), expected_bins)


def test_dose_patients_applies_default_rules(spark, tmp_path):
    patients_df = from_rows(
        spark, [(41, 13), (41, 12), (25, 17), (15, 9), (None, 9)], "weight int, age int"
    )
    expected = [
        (1, "1-2"),
        (2, "0.5-1"),
        (3, "0.5"),
        (None, "alternative"),
        (None, "alternative"),
    ]
    patients_df.write.parquet(f"{tmp_path}/patients")
    assert_rows(
        dose_patients(spark, f"{tmp_path}/patients").select("rule_no", "dose"), expected
    )
