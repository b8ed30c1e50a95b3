"""Tests for jump consistent hashing, slot assignment and writing shard files."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from tablemill.llm import sharding
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_DOCS, documents


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 2, 16, 1000, 2**31 - 1])
def test_vectorized_jump_hash_matches_scalar_reference(shards):
    rng = random.Random(0)
    keys = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(2000))]
    expected = [reference_jump_hash(key, shards) for key in keys]
    assert sharding.jump_hash(np.array(keys, np.uint64), shards).tolist() == expected


def test_shards_are_balanced_and_resharding_moves_minimal_rows(
    spark, many_partitions, tmp_path
):
    sharded_df = sharding.assign_shards(spark.range(16_000).toDF("doc_id"), 16)
    moves = sharding.rows_to_move(sharded_df, 20).collect()
    assert {row.new_shard for row in moves} == {16, 17, 18, 19} and len(
        moves
    ) == pytest.approx(3200, rel=0.06)

    sharding.write_shards(sharded_df, f"{tmp_path}/shards")
    for shard in range(16):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots))) and len(slots) == pytest.approx(
            1000, rel=0.15
        )


def test_edge_case_shard_assignment_is_independent_of_partitioning(spark):
    docs_df = documents(
        spark, [(*row, "old") for row in EDGE_CASE_DOCS], ", shard string"
    )
    sharded_df = sharding.assign_shards(docs_df, 3)
    assert sharded_df.columns == [*docs_df.columns, "slot"]
    assert_rows(sharded_df.select("doc_id", "text"), EDGE_CASE_DOCS)
    assert_rows(
        sharding.assign_shards(docs_df.coalesce(1), 3), collect_sorted_rows(sharded_df)
    )
    assert sharded_df.select("shard", "slot").distinct().count() == len(EDGE_CASE_DOCS)
    assert sharded_df.select("doc_id", "shard").distinct().count() == len(
        {doc_id for doc_id, _ in EDGE_CASE_DOCS}
    )
    assert sharding.assign_shards(docs_df.limit(0), 3).isEmpty()
    with pytest.raises(ValueError, match="positive"):
        sharding.assign_shards(docs_df, 0)
