"""Tests for nearest-neighbour search against brute force. Small tiles force the code paths used for large tables."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tablemill.operators.neighbours import cosine
from tablemill.operators.neighbours.cosine import CosineIndex, prune_and_shard_index
from tablemill.plans.movies.features import hybrid_features
from tablemill.plans.movies.recommend import similar_movies_approximate
from tablemill.sources.tables import from_rows
from tablemill.workspace import get_shared_folder
from tests.compare import assert_rows


def best(costs: np.ndarray, k: int, exclude_self: bool = True) -> list[tuple]:
    """Return the exact top-k (query, rank, neighbour, cost) rows for each query from a full cost matrix."""
    rows = []
    for query, query_costs in enumerate(costs):
        ranked = [
            neighbour
            for neighbour in np.argsort(query_costs.round(9), kind="stable")
            if not (exclude_self and neighbour == query)
        ]
        rows += [
            (query, rank, int(neighbour), float(query_costs[neighbour]))
            for rank, neighbour in enumerate(ranked[:k], start=1)
        ]
    return rows


def check_and_compute_recall(rows: list[tuple], costs: np.ndarray, k: int) -> float:
    """Validate an approximate search result and return its recall@k, counting ties with the exact top k as hits."""
    assert sorted(row[:2] for row in rows) == [
        (q, rank) for q in range(len(costs)) for rank in range(1, k + 1)
    ]
    assert len(
        {(query, neighbour) for query, _, neighbour, _ in rows if query != neighbour}
    ) == len(rows)
    assert all(
        cost == pytest.approx(costs[query, neighbour])
        for query, _, neighbour, cost in rows
    )
    kth_costs = {query: cost for query, _, _, cost in best(costs, k)}
    return np.mean([cost <= kth_costs[query] + 1e-9 for query, _, _, cost in rows])


def pairwise_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.array([np.sqrt(((points - query) ** 2).sum(axis=1)) for query in queries])


def make_dense_vector_df(spark, vectors: np.ndarray):
    return from_rows(
        spark, enumerate(vectors.tolist()), "id bigint, vector array<double>"
    )


def flatten_neighbours(df):
    return df.selectExpr("id", "posexplode(neighbours)").selectExpr(
        "id", "pos + 1", "col.id", "col.distance"
    )


def make_edge_case_points(dimensions: int, count: int = 900) -> np.ndarray:
    """Generate duplicates (a third of all points), a lattice with tied distances, two clusters, a line and outliers."""
    rng = np.random.default_rng(dimensions)
    shape = (count // 6, dimensions)
    parts = [
        np.ones((count // 3, dimensions)),
        rng.integers(0, 3, shape),
        rng.normal(0, 1, shape),
        rng.normal(1e6, 0.01, shape),
        np.outer(rng.normal(size=shape[0]), np.eye(dimensions)[0]),
        rng.normal(0, 1e9, (5, dimensions)),
    ]
    return rng.permutation(np.vstack(parts))


def make_sparse_vectors(count: int, seed: int) -> np.ndarray:
    """Generate small-integer vectors with skewed feature frequencies, many duplicates and some zero vectors."""
    rng = np.random.default_rng(seed)
    nonzero_mask = rng.random((count, 150)) < rng.random((count, 1)) * 3 / np.arange(
        2, 152
    )
    vectors = nonzero_mask * rng.integers(1, 4, nonzero_mask.shape)
    vectors[rng.random(count) < 0.2] = np.arange(150) < 2
    return vectors.astype(float)


def negative_cosines(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300
    )
    return 0 - unit_vectors @ unit_vectors.T


def run_cosine_search(
    spark,
    spaces: dict[str, np.ndarray],
    query_ids: range,
    tile_entries: int,
    recall: float = 1.0,
):
    weights = [
        (space, int(item), f"f{feature}", vectors[item, feature])
        for space, vectors in spaces.items()
        for item, feature in np.argwhere(vectors)
    ]
    features_df = from_rows(
        spark, weights, "space string, id bigint, feature string, weight double"
    )
    index = CosineIndex.build(
        spark.range(len(spaces["a"])), features_df, 5, tile_entries
    )
    queries_df = from_rows(
        spark,
        [(space, item) for space in spaces for item in query_ids],
        "space string, id bigint",
    )
    return index.most_similar(queries_df, recall).selectExpr(
        "space", "id", "place", "neighbour_id", "-similarity"
    )


@pytest.mark.parametrize(
    "asked, tile_entries", [(range(400), 100_000), (range(8), 500), (range(400), 500)]
)
def test_cosine_search_is_exact_in_every_space(spark, asked, tile_entries):
    spaces = {
        "a": make_sparse_vectors(400, seed=1),
        "b": make_sparse_vectors(400, seed=2),
    }
    expected = [
        (name, *row)
        for name, vectors in spaces.items()
        for row in best(negative_cosines(vectors), 5)
    ]
    assert_rows(
        run_cosine_search(spark, spaces, asked, tile_entries),
        [row for row in expected if row[1] in asked],
    )


def test_sketches_prune_candidate_pairs_despite_many_ties(spark, monkeypatch):
    tied_vectors = np.hstack([np.tile(np.eye(150)[7], (200, 1)), np.eye(200)])
    other_vectors = np.pad(make_sparse_vectors(400, seed=4), ((0, 0), (0, 200)))
    vectors = np.random.default_rng(0).permutation(
        np.vstack([other_vectors, tied_vectors])
    )
    original_score_pairs = cosine._score_pairs
    pair_counts = []

    def score_pairs_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_score_pairs(pairs_df, *args)

    monkeypatch.setattr(cosine, "_score_pairs", score_pairs_spy)
    result_df = run_cosine_search(spark, {"a": vectors}, range(600), 2_000).drop(
        "space"
    )
    assert_rows(result_df, best(negative_cosines(vectors), 5))
    assert 0 < pair_counts[0] < 20 * len(vectors)


def make_overlapping_vectors(count: int, seed: int) -> np.ndarray:
    """Generate distinct vectors that each use about half the features of a small vocabulary."""
    rng = np.random.default_rng(seed)
    return rng.random((count, 12)) * (rng.random((count, 12)) < 0.5)


def test_checkpoint_size_is_bounded_for_high_frequency_features(spark, tmp_path):
    vectors = make_overlapping_vectors(1500, seed=5)
    original_checkpoint_dir = get_shared_folder(spark)
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    try:
        result_df = run_cosine_search(spark, {"a": vectors}, range(1500), 6_000).drop(
            "space"
        )
        checkpoint_bytes = sum(path.stat().st_size for path in tmp_path.rglob("part-*"))
    finally:
        spark.sparkContext.setCheckpointDir(original_checkpoint_dir)
    assert_rows(result_df, best(negative_cosines(vectors), 5))
    assert checkpoint_bytes < 300 * np.count_nonzero(vectors)


@pytest.mark.parametrize("asked", [range(400), range(0, 400, 3)])
def test_blockwise_cosine_search_is_exact_in_every_space(spark, monkeypatch, asked):
    monkeypatch.setattr(cosine, "CROWDED_VECTORS", 0)
    spaces = {
        "a": make_sparse_vectors(400, seed=1),
        "b": make_sparse_vectors(400, seed=2),
        "unrelated": np.eye(400),
    }
    expected = [
        (name, *row)
        for name, vectors in spaces.items()
        for row in best(negative_cosines(vectors), 5)
    ]
    assert_rows(
        run_cosine_search(spark, spaces, asked, 900),
        [row for row in expected if row[1] in asked],
    )


def test_approximate_cosine_search_meets_recall_target(spark):
    vectors = make_sparse_vectors(1200, seed=3) * np.log(np.arange(3, 153))
    result_df = run_cosine_search(
        spark, {"a": vectors}, range(1200), 2_000, recall=0.9
    ).drop("space")
    assert (
        0.9
        < check_and_compute_recall(result_df.collect(), negative_cosines(vectors), 5)
        < 1
    )


def check_and_compute_recall_by_id(
    result_df, ids: list[int], costs: np.ndarray, k: int, sign: int = 1
) -> float:
    rows = [
        (ids.index(query), rank, ids.index(neighbour), sign * cost)
        for query, rank, neighbour, cost in result_df.collect()
    ]
    return (
        check_and_compute_recall(rows, costs, min(k, len(ids) - 1))
        if len(ids) > 1
        else float(not rows)
    )


def test_approximate_movie_job_meets_recall_target_on_small_tables(spark, data_dir):
    weights = hybrid_features(spark, data_dir).toPandas()
    vectors = (
        weights.pivot(index="movie_id", columns=["block", "feature"], values="weight")
        .fillna(0)
        .sort_index()
    )
    result_df = similar_movies_approximate(spark, data_dir)
    assert (
        check_and_compute_recall_by_id(
            result_df,
            list(vectors.index),
            negative_cosines(vectors.to_numpy()),
            5,
            sign=-1,
        )
        >= 0.9
    )


def test_index_tails_join_only_queries_whose_norm_bound_they_meet(spark):
    tails = [(1, 0, 0.2), (2, 0, 0.55), (3, 0, 0.95), (4, 1, 1.0)]
    index_df = from_rows(
        spark,
        [(*tail, 10) for tail in tails],
        "id int, region bigint, length double, size int",
    )
    queries = [("easy", 0, 1.0, -0.5, 1), ("hard", 0, 0.5, -0.45, 1)]
    queries_df = from_rows(
        spark,
        queries,
        "key string, region bigint, length double, limit double, size int",
    )
    index_df, queries_df = prune_and_shard_index(index_df, queries_df, capacity=10)
    assert_rows(index_df.select("id"), [(2,), (3,)])
    assert_rows(
        index_df.join(queries_df, "region").select("key", "id"),
        [("easy", 2), ("easy", 3), ("hard", 3)],
    )
