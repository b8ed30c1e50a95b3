"""Tests for MinHash signatures, connected components and near-duplicate clustering."""

import random

import numpy as np
import pytest

from tablemill.llm.components import connected_components
from tablemill.llm.minhash import MinHash
from tablemill.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tablemill.sources.tables import from_rows
from tests.compare import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    SHARED_TEXT,
    documents,
    replace_words,
    prose,
)


def test_shingle_counts_use_ascii_case_folding_and_whitespace():
    rng = random.Random(0)
    fragments = [
        "a ",
        "A\t",
        "É\n",
        "é\r",
        "\N{NO-BREAK SPACE}",
        "\0",
        "abcdefgh",
        "abcdefghijklmnopq ",
        "\x1c",
        "\f",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(500)]
    _, bounds = MinHash().shingle_sets([text.encode() for text in texts])
    assert np.diff(bounds).tolist() == [
        len(brute_force.shingles(brute_force.lower_words(text))) for text in texts
    ]


def test_signature_and_band_collision_rates_match_theory():
    minhash, collisions = MinHash(), []
    for seed in range(200):
        text = prose(seed, 84)
        first, second = minhash.signatures(
            *minhash.shingle_sets([text.encode(), text.rsplit(" ", 20)[0].encode()])
        )
        collisions.append(first == second)
    assert np.mean(collisions) == pytest.approx(0.75, abs=0.01)
    assert np.reshape(collisions, (-1, minhash.rows)).all(
        axis=1
    ).mean() == pytest.approx(0.75**minhash.rows, abs=0.02)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((399, node) for node in range(100, 200))]
    edges += [rng.sample(range(200, 399), 2) for _ in range(90)]
    roots, count = connected_components(
        from_rows(spark, [*edges, *edges[:5], (500, 500), (501, None)], "a int, b int")
    )
    root_by_node = brute_force.find_connected_components(range(400), edges)
    expected = [(node, root) for node, root in root_by_node.items() if node != root]
    assert_rows(roots, expected)
    assert count == len(expected)


@pytest.mark.parametrize("tile_values", [1 << 18, 3000])
def test_adversarial_clusters_match_brute_force(spark, tile_values):
    rng = random.Random(0)
    original = prose("original", 120)
    quoted = prose("quoted", 40)
    chain_words = prose("drifting", 200).split(" ")
    texts = [
        *(
            replace_words(original, *rng.sample(range(120), rng.randint(1, 5)))
            for _ in range(120)
        ),
        *(f"{quoted} {prose(n, rng.randint(4, 25))}" for n in range(120)),
        *(" ".join(chain_words[start : start + 80]) for start in range(0, 120, 8)),
        *[prose("exact", count) for count in (84, 64, 64, 64)],
        *[prose("below", count) for count in (84, 63)],
        *["A b", "a\tB ", "a b c", "É", "é"],
    ]
    rows = list(zip(rng.sample(range(9999), len(texts)), texts))
    actual = find_near_duplicates(documents(spark, rows), tile_values=tile_values)
    assert_rows(actual, brute_force.near_duplicates(rows))


def test_handles_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_DOCS)
    sizes = [
        len(brute_force.shingles(brute_force.lower_words(text)))
        for _, text in EDGE_CASE_DOCS
    ]
    roots = [6 if text == SHARED_TEXT else doc_id for doc_id, text in EDGE_CASE_DOCS]
    expected = [
        (doc_id, size, root, doc_id == root)
        for (doc_id, _), size, root in zip(EDGE_CASE_DOCS, sizes, roots)
    ]
    assert_rows(find_near_duplicates(docs), expected)

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated.select("doc_id", "text"),
        set(EDGE_CASE_DOCS) - {(7, SHARED_TEXT), (None, SHARED_TEXT)},
    )
    assert find_near_duplicates(docs.limit(0)).isEmpty()
