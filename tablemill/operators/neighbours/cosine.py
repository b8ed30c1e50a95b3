"""Top-k cosine similarity search over sparse vectors.

If the distinct vectors fit in one tile or there are few queries, that side is replicated to every partition of the other.
If posting lists are long, as they are for a fixed vocabulary in any large catalogue, vectors are compared in ``blocks``
and each tile builds a local inverted index (``sketch_tile``). Shuffle and storage then grow only with the number of weights.
If posting lists are short, most blocks would have little overlap. A global inverted index is built instead, with one
region per feature, and searched in up to three passes:

1. Vectors are matched on a few of their highest-weight features. This finds most true neighbours and gives each query
   a lower bound on the similarity of its k-th neighbour.
2. Features are sorted by ascending frequency. If the first feature two vectors share is f, their similarity equals the
   dot product of their suffixes starting at f, which is at most the product of the suffix norms. A query therefore
   probes only the features where its suffix norm is still large enough, which prunes the most frequent features
   (prefix filtering, after Bayardo et al., WWW 2007, and Anastasiu and Karypis, CIKM 2015). Likewise, a
   suffix is not indexed if its norm is too small for every query on its feature, and long posting lists are sharded by
   suffix norm, so that a query probes only the shards that can meet its threshold. Postings carry ids and
   ``sketches`` instead of suffixes, and only the few pairs that pass the sketch filter are joined to their vectors and scored.
3. If a feature yields too many candidates for a query, for example due to ties, the suffixes are compared directly in
   tiles instead of enumerating the pairs.

At any size, approximate search runs only the first pass, with the features per vector calibrated on a query sample.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.numbers import RANKING_DECIMALS
from tablemill.operators.neighbours.blocks import search_by_blocks
from tablemill.operators.neighbours.shortlist import TIE_MARGIN, Shortlist
from tablemill.operators.neighbours.sketch_tile import SKETCH_SIZE, offer_by_sketches
from tablemill.operators.neighbours.sketches import find_candidates, postings
from tablemill.operators.neighbours.sparse_tile import offer_most_similar
from tablemill.operators.neighbours.tiles import Sized, TileSearch, result_schema
from tablemill.operators.ordering import row_index, top_k_per_group
from tablemill.operators.relational import MAX_BROADCAST_ROWS, lookup, with_columns_once
from tablemill.operators.skew import KeySet, find_hot_keys, key_hash
from tablemill.workspace import materialize, materialize_with_metrics, run_concurrently

TILE_ENTRIES = 1_500_000
# Use block search when the posting list length, averaged over all non-zero weights, exceeds this threshold.
CROWDED_VECTORS = 500
# A task holds postings in addition to the vectors of its two blocks, so a block is smaller than a regular tile side.
BLOCK_SIZE_DIVISOR = 2
# Exact search needs only a good bound from its first pass, so it uses few features per vector and smaller tiles.
SEED_FEATURE_COUNT = 4
SEED_TILE_DIVISOR = 16
CALIBRATION_QUERIES = 1_000
# A feature present in more than this fraction of the vectors produces a large region with poor selectivity.
COMMON_FEATURE_FRACTION = 0.05
LENGTH_BUCKETS = 64
# Maximum number of candidate pairs a tile emits for each neighbour that a query needs.
MAX_CANDIDATES_PER_NEIGHBOUR = 8

_FEATURES_BY_WEIGHT_DESC = "sort_array(arrays_zip(weights, features), false).features"


@dataclass(frozen=True)
class CosineIndex:
    """A reusable search index over one catalogue's vectors in one or more feature spaces."""

    vectors: DataFrame
    entries: Sized
    lowest_ids: list
    search: TileSearch

    @classmethod
    def build(
        cls,
        items: DataFrame,
        features: DataFrame,
        k: int,
        tile_entries: int = TILE_ENTRIES,
    ) -> "CosineIndex":
        """Build a top-``k`` index from ``features``, rows of ``(space, id, feature, weight)`` with positive weights.

        ``items`` has one row per catalogue ``id``. Items without features are treated as zero vectors.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        vectors, lowest_id_rows = run_concurrently(
            items.sparkSession,
            lambda: Sized.of(_unit_vectors(features)),
            lambda: items.select("id").orderBy("id").limit(k + 1).collect(),
        )
        # Among duplicate vectors, only the lowest ids can be returned. Keep one extra, as a result may be the query itself.
        entries = _limit_duplicate_vectors(vectors, k + 1, tile_entries)
        return cls(
            vectors.rows,
            entries,
            [row.id for row in lowest_id_rows],
            _build_tile_search(vectors.rows, k + 1, tile_entries),
        )

    def most_similar(self, queries: DataFrame, recall: float = 1.0) -> DataFrame:
        """Return the ``k`` most similar other items for each distinct ``(space, id)`` in ``queries``.

        Output columns are ``(space, id, place, neighbour_id, similarity)``. Similarities are compared at 9 decimals, ties
        go to the lower id, and items with similarity 0 are eligible. With ``recall`` below 1, only about that
        fraction of the results need to be true neighbours; the reported similarities are still exact.
        """
        if not 0 < recall <= 1:
            raise ValueError(f"recall must be in (0, 1], not {recall}")
        keyed_queries = queries.select("space", "id").join(
            self.vectors, ["space", "id"], "left"
        )
        keyed_queries, metrics = materialize_with_metrics(
            keyed_queries.drop("features", "weights"),
            count="approx_count_distinct(key)",
        )
        query_keys = keyed_queries.select("key", "size").distinct()
        query_vectors = (
            self.entries.rows.filter("copy = 1")
            .drop("id", "copy")
            .join(query_keys, "key", "left_semi")
        )
        if recall < 1:
            results = self._search_roughly(Sized.of(query_vectors), recall)
        elif self.entries.size <= self.search.capacity:
            results = self._search_everywhere(
                Sized(query_vectors, metrics["count"], self.entries.size)
            )
        else:
            results = self._search_exactly(self._vectors_of(query_keys))

        padding_expr = """transform(array_except(lowest_ids, found.id),
            other -> named_struct('rank', 0D, 'id', other, 'cost', 0D))"""
        neighbours_expr = f"filter(sort_array(concat(found, {padding_expr})), entry -> entry.id != id)"
        lowest_ids = F.lit(self.lowest_ids).cast(
            f"array<{dict(keyed_queries.dtypes)['id']}>"
        )
        return (
            lookup(keyed_queries, results, "key")
            .select(
                "space",
                "id",
                F.coalesce("found", F.array()).alias("found"),
                lowest_ids.alias("lowest_ids"),
            )
            .selectExpr(
                "space",
                "id",
                f"posexplode(slice({neighbours_expr}, 1, {self.search.k - 1}))",
            )
            .selectExpr(
                "space",
                "id",
                "pos + 1 AS place",
                "col.id AS neighbour_id",
                "least(0 - col.cost, 1) AS similarity",
            )
        )

    def _vectors_of(self, query_keys: DataFrame) -> Sized:
        """Select one vector per distinct ``(key, size)``, avoiding a shuffle if the key hashes can be broadcast.

        A hash collision only causes an extra vector to be searched, whose result joins to no query. If most vectors are
        requested, the hashes to exclude are sent instead. If all are requested, the join is skipped at any size.
        """
        hashes = Sized.of(
            query_keys.filter("key IS NOT NULL").select(key_hash(["key"]), "size")
        )
        distinct_vectors = self.entries.rows.filter("copy = 1").drop("id", "copy")
        included_hashes = hashes.rows.drop("size")
        excluded_count = distinct_vectors.count() - hashes.count
        if excluded_count == 0:
            query_vectors = distinct_vectors
        elif excluded_count < hashes.count:
            excluded_hashes = materialize(
                distinct_vectors.select(key_hash(["key"])).subtract(included_hashes)
            )
            _, query_vectors = KeySet(excluded_hashes, excluded_count).split(
                distinct_vectors, ["key"]
            )
        else:
            query_vectors, _ = KeySet(included_hashes, hashes.count).split(
                distinct_vectors, ["key"]
            )
        return replace(hashes, rows=query_vectors)

    def _search_exactly(self, probes: Sized) -> DataFrame:
        if self.search.needs_no_regions(self.entries, probes):
            return self._search_everywhere(probes)
        postings_df = self.entries.rows.selectExpr(
            "space", "explode(features) AS feature"
        )
        avg_frequency_df = (
            postings_df.groupBy("space", "feature")
            .count()
            .selectExpr("sum(double(count) * count) / sum(count)")
        )
        return (
            self._search_blocks(probes)
            if avg_frequency_df.first()[0] > CROWDED_VECTORS
            else self._search_inverted(probes)
        )

    def _search_roughly(self, probes: Sized, recall: float) -> DataFrame:
        results = materialize(
            self._search_heaviest(
                self.search, probes.rows, *self._calibrate(probes, recall)
            )
        )
        # Incomplete results are later padded with zero-similarity items, which is only correct after an exact search.
        incomplete_results = results.filter(F.size("found") < self.search.k)
        exact_results = self._search_exactly(
            Sized.of(probes.rows.join(incomplete_results, "key", "left_semi"))
        )
        return results.filter(F.size("found") == self.search.k).union(exact_results)

    def _search_everywhere(self, probes: Sized) -> DataFrame:
        index_df = self.entries.rows.selectExpr(
            "space AS region", "id", "features", "weights"
        )
        probe_df = probes.rows.selectExpr(
            "space AS region", "key", "features", "weights", "0D AS limit"
        )
        return self.search.against_all(
            replace(self.entries, rows=index_df), replace(probes, rows=probe_df)
        )

    def _search_blocks(self, probes: Sized) -> DataFrame:
        vector_cols = [
            "space AS region",
            "features",
            "weights",
            f"size + {SKETCH_SIZE} AS size",
        ]
        index_df = self.entries.rows.selectExpr(*vector_cols, "id")
        probe_df = probes.rows.selectExpr(*vector_cols, "key", "0D AS limit")
        search = _build_tile_search(
            self.vectors,
            self.search.k,
            self.search.capacity // BLOCK_SIZE_DIVISOR,
            offer_by_sketches,
        )
        return search_by_blocks(search, index_df, probe_df)

    def _search_heaviest(
        self,
        search: TileSearch,
        probes: DataFrame,
        num_features: int,
        common_features: Sequence[str] = (),
    ) -> DataFrame:
        def build_postings(
            vectors: DataFrame, features: Column, *passthrough_cols: str
        ) -> DataFrame:
            postings_df = vectors.withColumn(
                "feature", F.explode(F.slice(features, 1, num_features))
            )
            return postings_df.selectExpr(
                *passthrough_cols,
                "array(space, feature) AS region",
                "features",
                "weights",
                "size",
            )

        index_df = build_postings(
            self.entries.rows, _indexable_features(common_features), "id"
        )
        return search.merge(
            search.by_region(
                index_df,
                build_postings(
                    probes, F.expr(_FEATURES_BY_WEIGHT_DESC), "key", "0D AS limit"
                ),
            )
        )

    def _search_inverted(self, probes: Sized) -> DataFrame:
        seed_search = replace(
            self.search,
            capacity=self.search.capacity // SEED_TILE_DIVISOR,
            every_shard=False,
        )
        seeds, entries = run_concurrently(
            self.vectors.sparkSession,
            lambda: materialize(
                self._search_heaviest(seed_search, probes.rows, SEED_FEATURE_COUNT)
            ),
            lambda: materialize(_reindex_by_frequency(self.entries.rows)),
        )
        limits = seeds.selectExpr(
            "key", f"coalesce(get(found, {self.search.k - 1}).cost, 0) AS limit"
        )
        prefix_length_expr = f"""aggregate(weights, named_struct('rest', 1D, 'count', 0), (so_far, weight) ->
            named_struct(
                'rest', so_far.rest - weight * weight,
                'count', so_far.count + int(so_far.rest >= limit * limit - {4 * TIE_MARGIN}D)
            )).count"""
        bounded_queries = materialize(
            entries.filter("copy = 1")
            .join(limits, "key")
            .selectExpr("*", f"{prefix_length_expr} AS heads")
        )
        candidates, metrics = materialize_with_metrics(
            self._screen(entries, bounded_queries),
            unlisted="count_if(candidates IS NULL)",
        )
        results = seeds.union(
            _score_pairs(
                _new_candidate_pairs(candidates, seeds), bounded_queries, entries
            )
        )
        if metrics["unlisted"]:
            overflow_regions = candidates.filter("candidates IS NULL").selectExpr(
                "key", "feature AS region"
            )
            overflow_queries = bounded_queries.join(
                overflow_regions.groupBy("key").agg(
                    F.collect_set("region").alias("regions")
                ),
                "key",
            )
            probe_df = _suffix_postings(
                overflow_queries, "heads", "key", "limit", "regions"
            ).filter("array_contains(regions, region)")
            index_df = _suffix_postings(entries, "size(features)", "id")
            sharded_inputs = prune_and_shard_index(
                index_df, materialize(probe_df.drop("regions")), self.search.capacity
            )
            results = results.union(self.search.by_region(*sharded_inputs))
        return self.search.merge(results.filter("size(found) > 0"))

    def _screen(self, entries: DataFrame, bounded_queries: DataFrame) -> DataFrame:
        """Filter by sketch and return ``(key, feature, candidates)`` per query and tile; ``candidates`` is null if too many."""
        k = self.search.k
        max_candidates = MAX_CANDIDATES_PER_NEIGHBOUR * self.search.k
        index_df, probe_df = run_concurrently(
            entries.sparkSession,
            lambda: materialize(postings(entries, "size(features)", "id")),
            lambda: materialize(
                postings(bounded_queries, "heads", "key", "limit").withColumn(
                    "feature", F.col("region")
                )
            ),
        )
        schema = entries.selectExpr(
            "key", "0L AS feature", "array(id) AS candidates"
        ).schema.toNullable()
        candidate_search = replace(
            self.search,
            kernel=lambda *tile: find_candidates(*tile, k, max_candidates),
            schema=schema,
        )
        return candidate_search.by_region(
            *prune_and_shard_index(index_df, probe_df, candidate_search.capacity)
        )

    def _calibrate(self, probes: Sized, recall: float) -> tuple[int, list[str]]:
        """Run an exact search on a sample to choose how many features to index and which common ones to skip."""
        sample = Sized.of(probes.sample("key", CALIBRATION_QUERIES, "calibration"))
        frequencies = (
            sample.rows.selectExpr("explode(features) AS feature")
            .groupBy("feature")
            .count()
        )
        common_features = [
            row.feature
            for row in frequencies.filter(
                F.col("count") > COMMON_FEATURE_FRACTION * sample.count
            ).collect()
        ]

        ground_truth = self._search_everywhere(sample).selectExpr(
            "key", "explode(found.id) AS id"
        )
        query_features = sample.rows.selectExpr(
            "space", "key", f"{_FEATURES_BY_WEIGHT_DESC} AS own"
        )
        index_df = self.entries.rows.selectExpr(
            "space", "id", "key AS other_key", "features", "weights"
        )
        pairs = index_df.join(
            F.broadcast(ground_truth.join(query_features, "key")), ["space", "id"]
        ).filter("key != other_key")
        pairs = with_columns_once(
            pairs,
            skipping=_indexable_features(common_features),
            plain=F.expr(_FEATURES_BY_WEIGHT_DESC),
        )

        def build_feature_count_expr(features_col: str) -> str:
            min_prefix_expr = f"""array_min(transform(array_intersect(own, {features_col}), feature ->
                greatest(array_position(own, feature), array_position({features_col}, feature))))"""
            return f"percentile_disc({float(recall)!r}D) WITHIN GROUP (ORDER BY coalesce({min_prefix_expr}, double('inf')))"

        filtered_count, unfiltered_count = pairs.selectExpr(
            build_feature_count_expr("skipping"), build_feature_count_expr("plain")
        ).first()
        if unfiltered_count is None:
            return SEED_FEATURE_COUNT, []
        return (
            (math.ceil(filtered_count), common_features)
            if filtered_count <= 2 * unfiltered_count
            else (math.ceil(unfiltered_count), [])
        )


def prune_and_shard_index(
    held: DataFrame, probes: DataFrame, capacity: int
) -> tuple[DataFrame, DataFrame]:
    """Drop suffixes that no query can match from the index ``held``, and shard each region by descending suffix norm.

    A suffix can match only if its norm (``length``) times the query's suffix norm reaches the query's threshold, so a
    query probes only the leading shards. Each shard becomes a separate region.
    """
    min_norm_expr = f"greatest(-limit - {4 * TIE_MARGIN}D, 0) / length"
    held = held.selectExpr(
        "* EXCEPT (length)", f"floor(length * {LENGTH_BUCKETS}) AS step"
    )
    probes = probes.selectExpr(
        "* EXCEPT (length)", f"floor({min_norm_expr} * {LENGTH_BUCKETS}) AS step"
    )
    probe_buckets = probes.selectExpr("region", "step", "0 AS size", "step AS wanted")
    partition_clause = "PARTITION BY region"
    bucket_stats, metrics = materialize_with_metrics(
        probe_buckets.union(held.selectExpr("region", "step", "size", "NULL"))
        .groupBy("region", "step")
        .agg(F.sum("size").alias("mass"), F.min("wanted").alias("wanted"))
        .selectExpr(
            "*", f"sum(mass) OVER ({partition_clause} ORDER BY step DESC) AS reach"
        )
        .selectExpr("*", f"min(wanted) OVER ({partition_clause}) AS last")
        .filter("step >= last AND reach > 0")
        .selectExpr("*", f"max(reach) OVER ({partition_clause}) AS total")
        .selectExpr(
            "region",
            "step",
            "mass",
            "reach",
            f"total / ceil(total / {capacity}) AS width",
        ),
        count="count(*)",
    )

    def assign_shards(df: DataFrame, shard_expr: str) -> DataFrame:
        sharded_df = lookup(
            df, bucket_stats, ["region", "step"], "inner", metrics["count"]
        ).selectExpr("*", f"{shard_expr} AS shard")
        return sharded_df.withColumn("region", F.array("region", "shard")).select(
            *df.drop("step").columns
        )

    index_shard_expr = "floor((reach - 1 - pmod(xxhash64(id), mass)) / width)"
    return assign_shards(held, index_shard_expr), assign_shards(
        probes, "explode(sequence(0, floor((reach - 1) / width)))"
    )


def _new_candidate_pairs(candidates: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the distinct ``(key, id)`` candidate pairs not already found by the first pass."""
    seed_pairs = seeds.selectExpr("key", "explode(found.id) AS id")
    return candidates.selectExpr("key", "explode(candidates) AS id").subtract(
        seed_pairs
    )


def _score_pairs(pairs: DataFrame, queries: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one ``(key, found)`` row per pair with its exact cost (negative dot product)."""
    vector_expr = "map_from_arrays(features, weights)"
    joined_df = lookup(
        pairs, entries.selectExpr("id", f"{vector_expr} AS other"), "id", "inner"
    )
    products_expr = (
        "map_values(map_zip_with(own, other, (feature, a, b) -> coalesce(a * b, 0)))"
    )
    cost = F.expr(
        f"aggregate({products_expr}, 0D, (total, product) -> total - product)"
    )
    scored_df = with_columns_once(
        joined_df.join(queries.selectExpr("key", f"{vector_expr} AS own"), "key"),
        cost=cost,
    )
    return scored_df.selectExpr(
        "key",
        f"array(struct(bround(cost, {RANKING_DECIMALS}) AS rank, id, cost)) AS found",
    )


def _indexable_features(common_features: Sequence[str]) -> Column:
    """Return a vector's features by descending weight, excluding common features unless one of them ranks first."""
    features = F.expr(_FEATURES_BY_WEIGHT_DESC)
    excluded = F.lit(list(common_features)).cast("array<string>")
    return F.when(F.array_contains(excluded, features[0]), features).otherwise(
        F.array_except(features, excluded)
    )


def _unit_vectors(features: DataFrame) -> DataFrame:
    """Build one L2-normalized vector per row. Duplicates share a hash ``key``, so they are searched only once."""
    norm_expr = (
        "sqrt(aggregate(pairs.weight, 0D, (total, weight) -> total + weight * weight))"
    )
    return (
        features.groupBy("space", "id")
        .agg(F.expr("sort_array(collect_list(struct(feature, weight))) AS pairs"))
        .selectExpr("*", f"explode(array({norm_expr})) AS length")
        .selectExpr(
            "space",
            "id",
            "pairs.feature AS features",
            "transform(pairs.weight, weight -> weight / length) AS weights",
            "size(pairs) AS size",
        )
        .withColumn(
            "key",
            F.unhex(F.sha2(F.to_json(F.struct("space", "features", "weights")), 256)),
        )
    )


def _limit_duplicate_vectors(vectors: Sized, count: int, tile_entries: int) -> Sized:
    """Keep the ``count`` lowest ids in each group of identical vectors, ranked from 1 in ``copy``.

    In a large catalogue, only duplicated vectors are shuffled and rematerialized, unless there are too many
    to select with a broadcast join.
    """

    def rank_duplicates(df: DataFrame) -> DataFrame:
        return top_k_per_group(df, ["key"], ["id"], count, "copy")

    if vectors.size <= tile_entries:
        return replace(vectors, rows=rank_duplicates(vectors.rows))
    duplicate_keys = find_hot_keys(vectors.rows, ["key"], 1)
    if duplicate_keys is None:
        return replace(vectors, rows=vectors.rows.withColumn("copy", F.lit(1)))
    if duplicate_keys.size > MAX_BROADCAST_ROWS:
        return Sized.of(rank_duplicates(vectors.rows))
    duplicates_df, unique_df = duplicate_keys.split(vectors.rows, ["key"])
    result_df = unique_df.withColumn("copy", F.lit(1)).unionByName(
        materialize(rank_duplicates(duplicates_df))
    )
    return Sized(result_df, *result_df.selectExpr("count(*)", "sum(size)").first())


def _reindex_by_frequency(entries: DataFrame) -> DataFrame:
    """Replace each feature with its rank by ascending frequency, and sort each vector by that rank."""
    postings_df = entries.selectExpr(
        "space", "id", "key", "copy", "inline(arrays_zip(features, weights))"
    )
    frequencies = postings_df.groupBy("space", "features").count()
    feature_ranks = row_index(
        frequencies, ["count", "space", "features"], "position"
    ).drop("count")
    return (
        lookup(postings_df, feature_ranks, ["space", "features"], "inner")
        .groupBy("id", "key", "copy")
        .agg(F.expr("sort_array(collect_list(struct(position, weights))) AS pairs"))
        .selectExpr(
            "id",
            "key",
            "copy",
            "pairs.position AS features",
            "pairs.weights AS weights",
        )
    )


def _suffix_postings(
    vectors: DataFrame, prefix_length_expr: str, *passthrough_cols: str
) -> DataFrame:
    """Emit a posting per feature in each vector's prefix, with the suffix starting there and its norm (``length``)."""
    squared_norms_expr = "aggregate(reverse(weights), array(0D), (sums, weight) -> array_prepend(sums, sums[0] + weight * weight))"
    vectors_with_norms = with_columns_once(vectors, squares=F.expr(squared_norms_expr))
    return vectors_with_norms.selectExpr(
        "*",
        f"posexplode(slice(features, 1, {prefix_length_expr})) AS (skipped, region)",
    ).selectExpr(
        *passthrough_cols,
        "region",
        "sqrt(squares[skipped]) AS length",
        "slice(features, skipped + 1, size(features)) AS features",
        "slice(weights, skipped + 1, size(weights)) AS weights",
        "size(features) - skipped AS size",
    )


def _build_tile_search(
    vectors: DataFrame,
    k: int,
    tile_entries: int,
    score_fn: Callable = offer_most_similar,
) -> TileSearch:
    def search_tile(index: pa.Table, probes: pa.Table) -> pa.Table:
        shortlist = Shortlist(index["id"], probes["limit"], k)
        if len(index) and len(probes):
            score_fn(shortlist, index, probes)
        return pa.table({"key": probes["key"], "found": shortlist.found()})

    return TileSearch(
        search_tile, result_schema(vectors.select("key"), vectors), k, tile_entries
    )
