"""Detect benchmark contamination with SimHash over item-length windows, using only built-in Spark functions.

1. A prefilter scans the corpus once and keeps the segments around distinctive shingles, since no other window can
   match. It tracks only which item lengths contain a shingle, not which items, so a phrase costs the same however many
   items share it. Only these segments are shuffled.
2. Within each segment, a sliding window of that length is fingerprinted at every word.
3. Multi-index hashing pairs each window with all items of the same length within the Hamming radius.
4. Exact weighted shingle metrics verify each candidate pair. Most false positives share no distinctive shingle, so
   they are filtered out before the word arrays are joined in.

A partial copy that omits much of its item can fall outside the radius. Optionally, such windows become candidates by
aligning an item's distinctive shingle with the segment, and their matches are labelled accordingly.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import column
from tablemill.llm import simhash
from tablemill.llm.scratch import freeing_shuffles
from tablemill.llm.shingle_weights import (
    MatchConfig,
    containment,
    tokenize_words,
    build_shingles,
    similarity,
    compute_item_weights,
)
from tablemill.llm.texts import digest, pack, row_key, unpack
from tablemill.operators.relational import lookup, union_all, with_columns_once
from tablemill.workspace import materialize, materialize_with_metrics

# A segment holds the windows for one item ``length`` in document ``key``, starting at word offset ``first``.
_SEGMENT_KEYS = ["key", "length", "first"]


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    matching: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, whether it is ``contaminated``, the ``item_ids`` found in it and their ``matches``.

    ``items`` has ``item_id`` and ``text``, and every item with at least one word is searched for. A match gives the
    zero-based word offset and similarity of an item's best window, with ties going to the earliest. A match accepted
    on containment may have a low similarity. ``found_by`` is 'fingerprint', or 'shingle' when the document contains
    only partial copies of the item that fall outside the Hamming radius.

    The result depends only on the text, so null ids and duplicate rows need no special handling. Null or empty texts
    match nothing. Duplicate items are all reported, including any with a null id, and if there are no items every row
    is clean. Empty input gives empty output. Each text is searched by a single task regardless of its length. No other
    column is read.
    """
    item_matches = _find_matches(docs, items, matching, id_column, text_column)
    matches_agg = F.expr(
        "sort_array(collect_set(struct(item_id, start, similarity, found_by))) AS matches"
    )
    doc_keys = docs.select(
        column(id_column).alias("id"), row_key(id_column, text_column).alias("key")
    )
    joined = lookup(doc_keys, item_matches.groupBy("key").agg(matches_agg), "key")
    return joined.withColumn("matches", F.coalesce("matches", F.array())).select(
        F.col("id").alias(id_column),
        (F.size("matches") > 0).alias("contaminated"),
        F.array_distinct("matches.item_id").alias("item_ids"),
        "matches",
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    matching: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, leaving all columns unchanged."""
    item_matches = _find_matches(docs, items, matching, id_column, text_column)
    contaminated_keys, metrics = materialize_with_metrics(
        item_matches.select("key").distinct(), keys="count(*)"
    )
    return unpack(
        lookup(
            pack(docs, key=row_key(id_column, text_column)),
            contaminated_keys,
            "key",
            "anti",
            metrics["keys"],
        )
    )


def _find_matches(
    docs: DataFrame,
    items: DataFrame,
    matching: MatchConfig,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return one row per document ``key`` and matched ``item_id``, with ``start``, ``similarity`` and ``found_by``."""
    tokenized_items = items.select(
        "item_id", tokenize_words("text").alias("words")
    ).filter("size(words) > 0")
    keyed_items = tokenized_items.withColumn("item", digest(F.array_join("words", " ")))
    tokenized_docs = docs.select(
        row_key(id_column, text_column).alias("key"),
        tokenize_words(text_column).alias("words"),
    )
    with freeing_shuffles(docs.sparkSession):
        weighted_items, metrics = materialize_with_metrics(
            compute_item_weights(
                keyed_items.select("item", "words").distinct(), matching
            ),
            items="count(*)",
            shingles="coalesce(sum(size(weights)), 0)",
            longest="coalesce(max(size(item_words)), 0)",
            sizes=f"collect_set(least(size(item_words), {matching.shingle_words}))",
        )
        target_items = weighted_items.selectExpr(
            "*", "item_words AS words", "size(item_words) AS length", "length AS size"
        )
        shingles = _shingle_hashes(target_items, [matching.shingle_words]).filter(
            "get(weights, place) >= telling_from"
        )
        distinctive_shingles = shingles.selectExpr(
            "item", "length", "place AS offset", "shingle"
        )
        sizes = metrics["sizes"] or [1]
        chunk_count = max(1, math.ceil(metrics["shingles"] / matching.index_entries))
        segments = materialize(
            _screen(
                _shingle_hashes(tokenized_docs, sizes),
                distinctive_shingles,
                chunk_count,
            )
        )
        aligned, aligned_metrics = materialize_with_metrics(
            _align_candidate_windows(
                segments, sizes, distinctive_shingles, metrics["shingles"]
            ),
            rows="count(*)",
        )

        windows = materialize(
            simhash.window_fingerprints(segments, _SEGMENT_KEYS, metrics["longest"])
        )
        targets = simhash.window_fingerprints(
            target_items, ["item", "length"], metrics["longest"]
        )
        targets = targets.selectExpr("item", "length", "fingerprint AS target")
        simhash_pairs = simhash.within_radius(
            windows, targets, "length", matching.radius, metrics["items"]
        )
        filtered_pairs = lookup(
            simhash_pairs,
            aligned.select(*_SEGMENT_KEYS, "item"),
            [*_SEGMENT_KEYS, "item"],
            "semi",
            aligned_metrics["rows"],
        )
        candidates = filtered_pairs.selectExpr(
            *_SEGMENT_KEYS, "start", "item", "0 AS shift", "'fingerprint' AS found_by"
        )
        if matching.partial_copies:
            aligned_pairs = lookup(
                aligned.join(windows, [*_SEGMENT_KEYS, "start"]),
                targets,
                ["item", "length"],
                "inner",
            )
            partial_candidates = aligned_pairs.filter(
                f"bit_count(fingerprint ^ target) > {matching.radius} OR shift != 0"
            )
            candidates = candidates.union(
                partial_candidates.selectExpr(
                    *_SEGMENT_KEYS, "start", "item", "shift", "'shingle'"
                )
            )
        best_matches = materialize(
            _best_copies(candidates, segments, weighted_items, matching)
        )
    return lookup(
        best_matches, keyed_items.select("item", "item_id").distinct(), "item", "inner"
    )


def _shingle_hashes(rows: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Explode ``words`` into one row per position (``place``) and shingle size, with the ``shingle`` hash."""
    word_exprs = [f"get(words, place + {offset})" for offset in range(max(sizes))]
    hashes = ", ".join(
        f"xxhash64({', '.join(word_exprs[:size])})" for size in sorted(sizes)
    )
    exploded = rows.selectExpr(
        "*", "explode(sequence(0, greatest(size(words) - 1, 0))) AS place"
    )
    return exploded.selectExpr(
        "*", f"{f'explode(array({hashes}))' if len(sizes) > 1 else hashes} AS shingle"
    )


def _screen(
    shingles: DataFrame, distinctive_shingles: DataFrame, chunk_count: int
) -> DataFrame:
    """Return segments that cover, exactly once, every window with a distinctive shingle of an item of its length.

    A window has ``size`` words, which is less than the item length only in a shorter document, and no window starts
    after offset ``last``. The hashes are broadcast in ``chunk_count`` chunks of bounded size, with one scan per chunk.
    """
    shingle_index = distinctive_shingles.select("shingle", "length").distinct()
    chunks = (
        F.broadcast(
            shingle_index.filter(
                F.pmod(F.xxhash64("shingle", "length"), chunk_count) == i
            )
        )
        for i in range(chunk_count)
    )
    segment_indices = (
        "sequence(greatest(place - size + 1, 0) div size, least(place, last) div size)"
    )
    return union_all(
        shingles.join(chunk, "shingle")
        .selectExpr(
            "key", "length", "words", "place", "least(length, size(words)) AS size"
        )
        .selectExpr("*", "size(words) - size AS last")
        .withColumn("cell", F.expr(f"explode({segment_indices})"))
        .selectExpr(
            "key", "length", "int(cell * size) AS first", "size", "last", "words"
        )
        .withColumn("words", F.expr("slice(words, first + 1, 2 * size - 1)"))
        for chunk in chunks
    ).distinct()


def _align_candidate_windows(
    stretches: DataFrame,
    sizes: Sequence[int],
    distinctive_shingles: DataFrame,
    shingle_count: int,
) -> DataFrame:
    """Return the windows in which a distinctive shingle has the same offset as in its ``item``.

    Windows are clamped to the document bounds. Where an item extends past them, item word i aligns with window word
    i + ``shift``.
    """
    shingles = _shingle_hashes(stretches, sizes).drop("words")
    hits = lookup(
        shingles, distinctive_shingles, ["shingle", "length"], "inner", shingle_count
    )
    aligned = hits.selectExpr(
        "*", "greatest(-first, least(place - offset, last - first)) AS start"
    )
    in_segment = aligned.filter("start >= 0 AND start < size")
    return in_segment.selectExpr(
        *_SEGMENT_KEYS, "start", "item", "place - offset - start AS shift"
    ).distinct()


def _best_copies(
    proposals: DataFrame,
    stretches: DataFrame,
    weighed: DataFrame,
    matching: MatchConfig,
) -> DataFrame:
    """Verify the candidates and return the best match per document and item.

    Containment is more expensive, so it is computed only for pairs with no window meeting the similarity threshold.
    """

    def join_windows_and_items(rows: DataFrame) -> DataFrame:
        windows = lookup(rows, stretches, _SEGMENT_KEYS, "inner")
        pairs = lookup(
            windows.withColumn("words", F.expr("slice(words, start + 1, size)")),
            weighed,
            "item",
            "inner",
        )
        return with_columns_once(
            pairs, shingles=F.array_distinct(build_shingles(F.col("words"), matching))
        )

    scored = materialize(
        join_windows_and_items(proposals).select(
            *proposals.columns, similarity().alias("similarity")
        )
    )
    is_similar = F.col("similarity") >= matching.similarity
    unmatched = lookup(
        scored,
        scored.filter(is_similar).select("key", "item").distinct(),
        ["key", "item"],
        "anti",
    )
    with_containment = with_columns_once(
        join_windows_and_items(unmatched), containment=containment(matching)
    )
    containment_matches = with_containment.filter(
        F.col("containment") >= matching.containment
    ).select(*scored.columns)
    best_start = F.expr(
        "min_by(first + start, struct(-similarity, first + start)) AS start"
    )
    grouped_matches = (
        scored.filter(is_similar).union(containment_matches).groupBy("key", "item")
    )
    return grouped_matches.agg(
        best_start,
        F.max("similarity").alias("similarity"),
        F.min("found_by").alias("found_by"),
    )
