"""Near-duplicate detection with MinHash LSH: banding, verification and connected components.

Exact duplicates are collapsed into a single node first. Nodes whose signatures match on a band share a bucket.
Candidate pairs are verified in two stages, without materializing all pairs in a bucket:

1. Each node is compared with the leader (lowest node) of each of its buckets, first by signature and then by full
   shingle set. This takes linear time and resolves a cluster of near-identical documents of any size.
2. Buckets whose remaining nodes still span multiple components are compared in bounded-size tiles. Tiles skip
   pairs within a component and emit only edges that merge two components. Before a group is split into multiple
   tiles, an exact upper bound prunes nodes with too little overlap with any other component, such as the many
   documents that only quote the same passage.

The resulting components are identical to those from an all-pairs comparison within every bucket.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import column
from tablemill.llm.components import connected_components
from tablemill.llm.minhash import MinHash
from tablemill.llm.scratch import freeing_shuffles
from tablemill.llm.texts import digest, null_to_empty, pack, row_key, unpack
from tablemill.operators.relational import lookup
from tablemill.workspace import materialize, materialize_with_metrics

TILE_VALUES = 1 << 18


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (the lowest id in its component) and ``kept`` flag.

    The document with the lowest id is kept. Null texts and texts with no words never match and are always kept.
    Matching depends only on the text. Null ids sort last, so a component with only null ids has a null id, and
    ties between different texts with the same id are broken by digest. Duplicate rows get the same result.

    Each text is shingled in full by a single task, regardless of length. Empty input produces empty output.
    No other columns are read or returned.
    """
    digests_df = docs.select(
        column(id_column).alias("id"), digest(text_column).alias("digest")
    )
    flagged_df = _judge(
        digests_df, _cluster_texts(docs, minhash, id_column, text_column, tile_values)
    )
    return flagged_df.select(
        F.col("id").alias(id_column), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the original rows kept by ``find_near_duplicates``, deduplicated on id and text."""
    key = row_key(id_column, text_column)
    digests_df = docs.select(
        key.alias("key"),
        column(id_column).alias("id"),
        digest(text_column).alias("digest"),
    )
    kept_keys_df = (
        _judge(
            digests_df,
            _cluster_texts(docs, minhash, id_column, text_column, TILE_VALUES),
        )
        .filter("kept")
        .select("key")
    )
    # The aggregation and the join share one shuffle of the texts. The key includes the id, so copies don't cause skew.
    representative_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias(
        "row"
    )
    return unpack(
        pack(docs, key=key)
        .groupBy("key")
        .agg(representative_row)
        .join(kept_keys_df.distinct(), "key")
    )


def _judge(digests_df: DataFrame, clusters_df: DataFrame) -> DataFrame:
    has_no_shingles = F.col("n_shingles") == 0
    return lookup(digests_df, clusters_df, "digest", "inner").withColumns(
        {
            "component_id": F.when(has_no_shingles, F.col("id")).otherwise(
                F.col("first_id")
            ),
            "kept": has_no_shingles
            | F.col("leads") & F.col("id").eqNullSafe(F.col("first_id")),
        }
    )


def _cluster_texts(
    docs: DataFrame,
    minhash: MinHash,
    id_column: str,
    text_column: str,
    tile_values: int,
) -> DataFrame:
    """Cluster distinct texts into connected components.

    Returns each text's ``digest``, ``n_shingles``, ``first_id`` (the lowest id in its component) and ``leads``
    (whether it is the component's root).
    """
    body = null_to_empty(text_column).cast("binary").alias("body")
    texts_df = docs.select(
        column(id_column).alias("id"), digest(text_column).alias("digest"), body
    )
    with freeing_shuffles(docs.sparkSession):
        nodes_df = _build_nodes(texts_df, minhash)
        candidates_df = _find_bucket_candidates(nodes_df, minhash)
        profiles_df = _build_candidate_profiles(
            texts_df, nodes_df, candidates_df, minhash
        )
        roots_df, roots_row_count = connected_components(
            _verify_leader_links(candidates_df, profiles_df, minhash)
        )
        groups_df = _find_unresolved_groups(
            _with_roots(candidates_df, roots_df, roots_row_count)
        )
        new_edges_df, metrics = materialize_with_metrics(
            _find_links_within_groups(groups_df, profiles_df, minhash, tile_values),
            links="count(*)",
        )
        if metrics["links"]:
            roots_df, roots_row_count = connected_components(
                roots_df.unionByName(new_edges_df)
            )

        components_df = _with_roots(
            nodes_df.select("node", "digest", "size"), roots_df, roots_row_count
        )
        labeled_df = lookup(
            components_df,
            nodes_df.selectExpr("node AS root", "id AS first_id"),
            "root",
            "inner",
        )
        return materialize(
            labeled_df.selectExpr(
                "digest", "size AS n_shingles", "first_id", "node = root AS leads"
            )
        )


def _with_roots(df: DataFrame, roots_df: DataFrame, roots_row_count: int) -> DataFrame:
    return lookup(df, roots_df, "node", table_rows=roots_row_count).withColumn(
        "root", F.coalesce("root", "node")
    )


def _build_nodes(texts_df: DataFrame, minhash: MinHash) -> DataFrame:
    """Build one node per distinct text, with its signature, numbered in order of lowest document id."""
    schema = (
        f"{texts_df.drop('body').schema.toDDL()}, size bigint, signature array<int>"
    )
    sketches_df = texts_df.mapInArrow(minhash.sketch, schema)
    deduplicated_df = sketches_df.groupBy("digest", "size", "signature").agg(
        F.min("id").alias("id")
    )
    sorted_df = deduplicated_df.orderBy(F.asc_nulls_last("id"), "digest")
    return materialize(sorted_df.withColumn("node", F.monotonically_increasing_id()))


def _find_bucket_candidates(nodes_df: DataFrame, minhash: MinHash) -> DataFrame:
    """Pair the ``leader`` (lowest node) of each LSH ``bucket`` with every other ``node`` in that bucket."""
    banded_df = nodes_df.filter("size > 0").select(
        "node", F.explode(minhash.band_keys(F.col("signature"))).alias("bucket")
    )
    leaders_df = (
        banded_df.groupBy("bucket")
        .agg(F.min("node").alias("leader"), F.count("*").alias("nodes"))
        .filter("nodes > 1")
    )
    return materialize(
        lookup(banded_df, leaders_df.drop("nodes"), "bucket", "inner").filter(
            "node != leader"
        )
    )


def _build_candidate_profiles(
    texts_df: DataFrame, nodes_df: DataFrame, candidates_df: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return signatures and shingle sets for nodes that share a bucket. Other sets are never stored or shuffled."""
    node_ids_df = candidates_df.select(
        F.explode(F.array("node", "leader")).alias("node")
    ).distinct()
    candidate_nodes_df, metrics = materialize_with_metrics(
        nodes_df.join(node_ids_df, "node").drop("id"), nodes="count(*)"
    )
    bodies_df = lookup(
        texts_df.drop("id"),
        candidate_nodes_df.select("digest"),
        "digest",
        "semi",
        metrics["nodes"],
    ).distinct()
    enriched_df = bodies_df.join(candidate_nodes_df, "digest").select(
        "node", "size", "signature", "body"
    )
    schema = "node bigint, size bigint, signature array<int>, shingles array<bigint>"
    return materialize(enriched_df.mapInArrow(minhash.expand, schema))


def _verify_leader_links(
    candidates_df: DataFrame, profiles_df: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the (``node``, ``leader``) pairs that pass both the signature filter and the exact similarity check."""

    def join_pair_profiles(pairs_df: DataFrame, column_name: str) -> DataFrame:
        values_df = profiles_df.select("node", column_name)
        left_df = lookup(
            pairs_df.select("node", "leader"),
            values_df.toDF("node", "own"),
            "node",
            "inner",
        )
        return lookup(left_df, values_df.toDF("leader", "other"), "leader", "inner")

    agreement = F.size(
        F.filter("own", lambda hash_value, i: hash_value == F.col("other")[i])
    )
    prefiltered_df = join_pair_profiles(
        candidates_df.drop("bucket").distinct(), "signature"
    ).filter(agreement >= minhash.min_agreement)
    overlap = F.size(F.array_intersect("own", "other"))
    total_size = F.size("own") + F.size("other")
    verified_df = join_pair_profiles(prefiltered_df, "shingles").filter(
        minhash.similar(overlap.cast("bigint"), total_size.cast("bigint"))
    )
    return verified_df.select("node", "leader")


def _find_unresolved_groups(candidates_df: DataFrame) -> DataFrame:
    """Return the ``node`` and ``root`` of candidates in buckets that span multiple components.

    Buckets are grouped by ``major``, their largest component. Near-duplicates collide in many buckets, so this
    grouping avoids comparing them repeatedly.
    """
    component_sizes_df = candidates_df.groupBy("bucket", "root").count()
    largest_component = F.expr("min_by(root, struct(-count, root))")
    bucket_stats_df = component_sizes_df.groupBy("bucket").agg(
        largest_component.alias("major"), F.count("*").alias("roots")
    )
    unresolved_df = lookup(
        candidates_df,
        bucket_stats_df.filter("roots > 1").drop("roots"),
        "bucket",
        "inner",
    )
    return unresolved_df.select("major", "node", "root").distinct()


def _find_links_within_groups(
    groups_df: DataFrame, profiles_df: DataFrame, minhash: MinHash, tile_values: int
) -> DataFrame:
    """Compare each group's probe nodes (those outside its largest component) with all nodes in the group."""
    sized_df = materialize(
        lookup(groups_df, profiles_df.select("node", "size"), "node", "inner")
    )
    members_df, metrics = materialize_with_metrics(
        _with_block_counts(sized_df, minhash, tile_values),
        crowded="count_if(blocks > 1)",
    )
    if metrics["crowded"]:
        linkable_df = _filter_linkable_members(
            members_df.filter("blocks > 1"), profiles_df, minhash
        )
        remaining_df = materialize(
            linkable_df.unionByName(members_df.filter("blocks = 1")).select(
                *sized_df.columns
            )
        )
        members_df = _with_block_counts(remaining_df, minhash, tile_values)

    member_tiles_sql = "transform(sequence(0, probe_blocks - 1), b -> struct(b, pmod(xxhash64(node), blocks), false))"
    probe_tiles_sql = "transform(sequence(0, blocks - 1), b -> struct(pmod(xxhash64(node), probe_blocks), b, true))"
    tiles_type = "array<struct<probe_block: bigint, block: bigint, probe: boolean>>"
    tile_assignments = F.concat(
        F.expr(member_tiles_sql).cast(tiles_type),
        F.expr(f"if(root != major, {probe_tiles_sql}, array())").cast(tiles_type),
    )
    enriched_df = lookup(members_df, profiles_df.drop("size"), "node", "inner")
    tiled_df = enriched_df.select(
        "major", "root", "size", "signature", "shingles", F.inline(tile_assignments)
    )
    tiles = tiled_df.groupBy("major", "probe_block", "block")
    return tiles.applyInArrow(
        lambda tile: minhash.spanning_links(tile), "node bigint, root bigint"
    )


def _with_block_counts(
    members_df: DataFrame, minhash: MinHash, tile_values: int
) -> DataFrame:
    """Add each group's ``blocks`` and ``probe_blocks`` counts. A tile pairs one block with one probe block."""
    values_per_node = F.col("size") + minhash.bands * minhash.rows
    block_counts_df = members_df.groupBy("major").agg(
        F.ceil(
            F.sum(F.when(F.col("root") != F.col("major"), values_per_node))
            / tile_values
        ).alias("probe_blocks"),
        F.ceil(F.sum(values_per_node) / tile_values).alias("blocks"),
        F.min("size").alias("smallest"),
    )
    return lookup(
        members_df, block_counts_df.filter("probe_blocks > 0"), "major", "inner"
    )


def _filter_linkable_members(
    members_df: DataFrame, profiles_df: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep members whose component shares enough shingles with the rest of its group for a match to be possible."""
    shingle_sets_df = lookup(
        members_df, profiles_df.select("node", "shingles"), "node", "inner"
    )
    shingles_df = shingle_sets_df.select(
        "major", "root", F.explode("shingles").alias("shingle")
    ).distinct()
    unshared_df = (
        shingles_df.groupBy("major", "shingle")
        .agg(F.min("root").alias("root"), F.expr("count(*) AS n"))
        .filter("n = 1")
    )
    count_deltas_df = shingles_df.selectExpr("major", "root", "1 AS n").union(
        unshared_df.selectExpr("major", "root", "-1")
    )
    shared_counts_df = count_deltas_df.groupBy("major", "root").agg(
        F.sum("n").alias("shared")
    )
    enriched_df = lookup(members_df, shared_counts_df, ["major", "root"], "inner")
    max_overlap = F.least("shared", "size")
    return enriched_df.filter(
        minhash.similar(
            max_overlap, F.col("size") + F.greatest("smallest", max_overlap)
        )
    ).drop("shared")
