"""Block nested loop search for hot regions, where shuffling both sides for every tile would have quadratic cost.

Each side is serialized once into size-limited blocks, one row per block. Tiles are the Cartesian product of these
rows, which Spark computes by rereading materialized partitions, without a shuffle. Index blocks are distributed
round-robin across a few partitions (lanes). Each task searches one probe block against one lane, tile by tile, and
emits a single candidate list per probe.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.operators.neighbours.shortlist import TIE_MARGIN, Shortlist
from tablemill.operators.neighbours.tiles import TileSearch
from tablemill.operators.relational import lookup
from tablemill.workspace import materialize, materialize_with_metrics, run_concurrently

# Baseline number of index partitions. More are used only if cores would otherwise be idle.
MIN_PARALLELISM = 3


def search_by_blocks(
    search: TileSearch, index_df: DataFrame, probes_df: DataFrame
) -> DataFrame:
    """Search each probe against all index rows in its region and return ``(key, found)``."""
    spark = index_df.sparkSession
    kernel = search.kernel
    k = search.k
    (index_blocks_df, num_index_blocks), (probe_blocks_df, num_probe_blocks) = (
        run_concurrently(
            spark,
            lambda: _pack_blocks(index_df, "id", search.capacity),
            lambda: _pack_blocks(probes_df, "key", search.capacity),
        )
    )
    num_index_partitions = min(
        num_index_blocks,
        max(MIN_PARALLELISM, spark.sparkContext.defaultParallelism // num_probe_blocks),
    )
    partitioned_index_df = index_blocks_df.repartitionById(
        num_index_partitions, F.col("block") % num_index_partitions
    ).sortWithinPartitions("block")
    materialized_index_df, materialized_probes_df = run_concurrently(
        spark,
        lambda: materialize(
            partitioned_index_df.selectExpr(
                "region",
                f"place < {num_index_partitions} AS opens_lane",
                "packed AS held",
            )
        ),
        lambda: materialize(
            probe_blocks_df.repartitionById(num_probe_blocks, "block").selectExpr(
                "region", "packed AS asked"
            )
        ),
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidate_lists = []
        for batch in batches:
            for packed_index, packed_probes in zip(*batch.columns):
                if not candidate_lists:
                    probe_block = _unpack_block(packed_probes)
                candidates = kernel(_unpack_block(packed_index), probe_block)[
                    "found"
                ].combine_chunks()
                shortlist = _merge_shortlists(
                    [*candidate_lists, candidates], probe_block["limit"], k
                )
                candidate_lists = [shortlist.found()]
                probe_block = probe_block.drop_columns("limit").append_column(
                    "limit", [shortlist.limits - TIE_MARGIN]
                )
        if candidate_lists:
            yield from probe_block.select(["key"]).append_column(
                "found", candidate_lists
            ).to_batches()

    # Each probe block has its own partition, so a task only needs to receive it with the first tile.
    tiles_df = materialized_index_df.join(
        materialized_probes_df.hint("shuffle_replicate_nl"), "region"
    )
    return search.merge(
        tiles_df.selectExpr("held", "if(opens_lane, asked, NULL)").mapInArrow(
            search_partition, search.schema
        )
    )


def _pack_blocks(df: DataFrame, key: str, capacity: int) -> tuple[DataFrame, int]:
    """Serialize rows into ``(region, block, place, packed)`` and return them with a partition count of one per block.

    ``block`` is the zero-based block index across all regions, and ``place`` is the index within a region.
    """
    block_counts_df, metrics = materialize_with_metrics(
        df.groupBy("region")
        .agg(F.expr(f"ceil(sum(size) / {capacity}) AS blocks"))
        .selectExpr("*", "sum(blocks) OVER (ORDER BY region) - blocks AS first"),
        regions="count(*)",
        blocks="coalesce(sum(blocks), 1)",
    )
    bucket_sql = f"pmod(xxhash64({key}), blocks)"
    block_id_cols = ["region", "block", "place"]
    bucketed_df = lookup(
        df, block_counts_df, "region", "inner", metrics["regions"]
    ).selectExpr(
        "* EXCEPT (size, blocks, first)",
        f"int(first + {bucket_sql}) AS block",
        f"{bucket_sql} AS place",
    )

    def serialize_block(block: pa.Table) -> pa.Table:
        payload = block.drop_columns(block_id_cols).combine_chunks()
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, payload.schema, options=options) as writer:
            writer.write_table(payload)
        return (
            block.select(block_id_cols)
            .slice(0, 1)
            .append_column("packed", [[sink.getvalue().to_pybytes()]])
        )

    output_schema = bucketed_df.selectExpr(
        *block_id_cols, "binary(NULL) AS packed"
    ).schema.toNullable()
    grouped = bucketed_df.repartitionById(metrics["blocks"], "block").groupBy("block")
    return grouped.applyInArrow(serialize_block, output_schema), metrics["blocks"]


def _unpack_block(packed: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(
        packed.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _merge_shortlists(
    candidate_lists: list[pa.ListArray], limits: pa.ChunkedArray, k: int
) -> Shortlist:
    """Merge candidate lists for the same probes from different index blocks."""
    _, ids, costs = pa.concat_arrays(
        [candidates.flatten() for candidates in candidate_lists]
    ).flatten()
    shortlist = Shortlist(pa.chunked_array([ids]), limits, k)
    probe_indices = np.concatenate(
        [pc.list_parent_indices(candidates) for candidates in candidate_lists]
    )
    shortlist.offer(probe_indices, np.arange(len(ids)), costs.to_numpy())
    return shortlist
