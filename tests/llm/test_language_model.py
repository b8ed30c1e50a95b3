"""Tests for the n-gram backoff automaton against a recursive reference implementation."""

import math
import random

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from tablemill.llm import jobs
from tablemill.llm.arrays import sort_with_indices
from tablemill.llm.automaton import Automaton
from tablemill.llm.gram_table import (
    distinct_keys,
    hash_ngrams,
    pack_matrix,
    decode_shard,
    unpack_matrix,
)
from tablemill.llm.language_model import BackoffModel
from tablemill.sources.tables import find_paths
from tablemill.workspace import get_shared_folder
from tests.compare import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_DOCS, documents

PHRASES = ["the cat sat", "The dog sat down", "on the mat", "and", "a cat", "É", "é"]


def test_sorts_hashes_that_differ_only_in_low_bits():
    hashes = np.random.default_rng(0).integers(0, 2**64, 5000, np.uint64) & np.uint64(
        0xF0000000000000FF
    )
    sorted_hashes, order = sort_with_indices(hashes)
    assert np.array_equal(order, np.argsort(hashes, kind="stable")) and np.array_equal(
        sorted_hashes, np.sort(hashes)
    )
    assert not len(sort_with_indices(hashes[:0])[1])


def sentences(seed, count):
    rng = random.Random(seed)
    return [
        " ".join(
            rng.choices([*PHRASES * 5, f"rare{rng.random()}"], k=rng.randint(0, 9))
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize("dtype", ["int32", "int64"])
@pytest.mark.parametrize("size", [0, 1, 1000])
def test_pack_matrix_round_trip(dtype, size):
    matrix = np.random.default_rng(0).integers(
        np.iinfo(dtype).min, np.iinfo(dtype).max, (3, size), dtype
    )
    unpacked = unpack_matrix(pack_matrix(matrix))
    assert np.array_equal(unpacked, matrix) and unpacked.dtype == dtype


@pytest.mark.parametrize("order, min_count", [(1, 1), (2, 1), (4, 3)])
def test_scores_match_reference_with_small_blocks_and_shards(
    spark, configure, order, min_count
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    train_texts = sentences(0, 150)
    texts = [*sentences(1, 60), " ".join(sentences(2, 200))]
    sizes = {"block_bytes": 500, "shard_grams": 60}
    model = BackoffModel.train(
        documents(spark, enumerate(train_texts)),
        order=order,
        min_count=min_count,
        **sizes,
    )
    reference = brute_force.BackoffModel(train_texts, order, min_count)
    scores = model.score(documents(spark, enumerate(texts)), **sizes)
    assert_rows(
        scores, [(doc_id, *reference.score(text)) for doc_id, text in enumerate(texts)]
    )
    assert not find_paths(spark, f"{get_shared_folder(spark)}/scratch-*")


def test_saved_model_probabilities_sum_to_one_in_every_state(spark, tmp_path):
    BackoffModel.train(
        documents(spark, enumerate(sentences(0, 100))), f"{tmp_path}/model", min_count=2
    )
    model = BackoffModel.load(spark, f"{tmp_path}/model")
    tables = [
        np.hstack([decode_shard(shard) for shard in table.rows.collect()])
        for table in model.tables
    ]
    token_ids = np.concatenate(
        [table[:n].T.ravel() for n, table in enumerate(tables, 1)]
    )
    values = []
    for n, table in enumerate(tables, start=1):
        lookup, ngrams = {
            tuple(entry[:n]): entry[n:] for entry in table.T
        }, sliding_window_view(token_ids, n)
        distinct_ngrams = ngrams[distinct_keys(hash_ngrams(ngrams.T))[0]]
        values.append(
            np.array(
                [
                    lookup.get(tuple(ngram), 0 * table[n:, 0])
                    for ngram in distinct_ngrams
                ]
            ).T
        )
    automaton = Automaton(token_ids.astype(np.uint64), values, model.smoothing)
    alphabet = np.arange(model.smoothing.vocabulary + 1, dtype=np.uint64)
    assert len(tables) == 3 and len(automaton.weights) == 1 + sum(
        table.shape[1] for table in tables
    )
    for state in range(-1, len(automaton.weights) - 1):
        _, weights = automaton.step(
            np.full(len(alphabet), state), alphabet, automaton.root_arcs(alphabet)
        )
        assert (10**weights).sum() == pytest.approx(1)


def test_job_learns_singleton_ngrams(spark, tmp_path):
    rows = [(1, "red green blue"), (3, "blue green red")]
    documents(spark, rows).select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    seen, reordered = sorted(
        jobs.language_model_scores(
            spark, str(tmp_path), model_dir=f"{tmp_path}/model"
        ).collect()
    )
    assert not seen.held_out and reordered.held_out
    assert_rows(
        BackoffModel.load(spark, f"{tmp_path}/model").arc_counts().drop("bytes"),
        [(1, 4), (2, 4), (3, 3)],
    )
    assert seen.score == pytest.approx(4 * math.log10(0.25))
    assert seen.score > seen.base_score > reordered.score


def test_handles_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_DOCS)
    reference = brute_force.BackoffModel([text for _, text in EDGE_CASE_DOCS])
    model = BackoffModel.train(docs)
    assert_rows(
        model.score(docs),
        [(doc_id, *reference.score(text)) for doc_id, text in EDGE_CASE_DOCS],
    )
    assert model.score(docs.limit(0)).isEmpty()


def test_model_trained_on_empty_input_scores_zero(spark):
    model = BackoffModel.train(documents(spark, []))
    assert_rows(
        model.score(documents(spark, [(1, "two words")])), [(1, 3, 0, 0.0, 0.0)]
    )
