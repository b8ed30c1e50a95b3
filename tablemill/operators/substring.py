"""Multi-pattern substring search implemented as an equi-join.

A text can contain a search string (needle) only if it contains all of its fragments. Each needle is therefore
joined to the texts on a single fragment, its anchor, and only those candidates are verified. The anchor is the
fragment shared by the fewest other needles, which limits the candidates per text. Fragments are UTF-8 byte
n-grams, which can be sliced from a text of any length in constant time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import column, quoted
from tablemill.operators.relational import lookup
from tablemill.sources.tables import from_rows, save_table
from tablemill.workspace import materialize, materialize_with_metrics

# Each needle uses the largest of these widths that fits, so texts only need fragments of a few sizes.
FRAGMENT_WIDTHS = (1, 2, 4, 8, 16, 32)
# Number of evenly spaced fragments considered for the anchor. The choice does not affect the result.
FRAGMENT_CHOICES = 5
MAX_BROADCAST_BYTES = 16 << 20
# Maximum number of anchors pushed down to the fragment index scan, which then skips non-matching pages.
MAX_PUSHED_ANCHORS = 2_000
# Texts up to this size are cheap to replicate for each matching anchor.
SHORT_TEXT_BYTES = 256

_ROW_OVERHEAD_BYTES = 32


def write_fragment_index(
    texts: DataFrame, key: str, text_col: str, path: str
) -> DataFrame:
    """Write an index of all fragments for repeated searches, sorted by fragment hash for data skipping."""
    fragments = _with_fragments(
        texts.withColumn("_bytes", column(text_col).cast("binary")),
        list(FRAGMENT_WIDTHS),
    )
    return save_table(
        fragments.select(column(key), "_start", "_fragment").orderBy("_fragment"), path
    )


def find_substrings(
    texts: DataFrame,
    key: str,
    text_col: str,
    needles: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Return each row of ``texts`` once per distinct non-empty ``needle`` that is a literal substring of ``text_col``.

    ``key`` must be unique in ``texts``, and ``needles`` must have one column. If the needles can be broadcast,
    the texts are scanned once and never shuffled. Pass a fragment index as ``stored`` to avoid recomputing fragments.
    """
    width_expr = f"array_max(filter(array{FRAGMENT_WIDTHS}, width -> width <= octet_length(needle))) AS width"
    needles, metrics = materialize_with_metrics(
        needles.toDF("needle")
        .filter("needle != ''")
        .distinct()
        .selectExpr("needle", width_expr),
        count="count(*)",
        bytes=f"coalesce(sum(octet_length(needle) + {_ROW_OVERHEAD_BYTES}), 0)",
        widths="collect_set(width)",
    )
    encoded_df = texts.withColumn("_bytes", column(text_col).cast("binary"))
    fragments = (
        _with_fragments(encoded_df, sorted(metrics["widths"]))
        if stored is None
        else stored
    )
    choices = _anchor_candidates(needles)
    if metrics["bytes"] <= max_broadcast_bytes:
        anchors = _select_rarest_anchors(
            choices.selectExpr("*", "count(*) OVER (PARTITION BY _fragment) AS count")
        )
        if stored is not None and 0 < metrics["count"] <= MAX_PUSHED_ANCHORS:
            anchor_rows = anchors.collect()
            anchors = from_rows(texts.sparkSession, anchor_rows, anchors.schema)
            fragments = stored.filter(
                f"_fragment IN ({', '.join(str(row['_fragment']) for row in anchor_rows)})"
            )
        candidates = fragments.join(F.broadcast(anchors), "_fragment")
    else:
        counts_df = lookup(choices, choices.groupBy("_fragment").count(), "_fragment")
        candidates = _shuffle_join_candidates(
            encoded_df, key, fragments, materialize(_select_rarest_anchors(counts_df))
        )
    if "_bytes" not in candidates.columns:
        candidates = lookup(candidates, encoded_df, key, "inner")
    # Match only a needle's first occurrence in each text, which avoids a shuffle to deduplicate the results.
    is_first_occurrence = f"""CASE WHEN substring(_bytes, _start - _offset, octet_length(needle)) = binary(needle)
        THEN octet_length(substring_index({quoted(text_col)}, needle, 1)) + 1 = _start - _offset END"""
    return candidates.filter(is_first_occurrence).select(
        *map(quoted, texts.columns), "needle"
    )


def _shuffle_join_candidates(
    encoded_df: DataFrame, key: str, fragments: DataFrame, anchors: DataFrame
) -> DataFrame:
    """Return candidate matches with their texts when the needles are too large to broadcast.

    Candidates grow with the product of texts and needles, so short texts are attached before the anchor join and
    verified without another shuffle. Long texts are expensive to replicate, so they are attached after it.
    """
    anchor_hashes, metrics = materialize_with_metrics(
        anchors.select("_fragment").distinct(), count="count(*)"
    )
    fragment_index = fragments.select(column(key), "_start", "_fragment")
    hits = materialize(
        lookup(fragment_index, anchor_hashes, "_fragment", "semi", metrics["count"])
    )

    def join_needles(df: DataFrame) -> DataFrame:
        # Force a sort-merge join: Spark estimates fragments as no larger than their texts and might broadcast them.
        return lookup(df, anchors.hint("merge"), "_fragment", "inner")

    is_short = F.length("_bytes") <= SHORT_TEXT_BYTES
    short_df, long_df = (
        encoded_df.filter(condition).hint("merge")
        for condition in (is_short, ~is_short)
    )
    long_candidates = join_needles(
        lookup(hits, long_df.select(column(key)), key, "semi")
    )
    return join_needles(lookup(hits, short_df, key, "inner")).unionByName(
        lookup(long_candidates, long_df, key, "inner")
    )


def _anchor_candidates(needles: DataFrame) -> DataFrame:
    offset = f"int((octet_length(needle) - width) * choice div {FRAGMENT_CHOICES - 1})"
    offsets = f"array_distinct(transform(sequence(0L, {FRAGMENT_CHOICES - 1}), choice -> {offset}))"
    return needles.selectExpr("*", f"explode({offsets}) AS _offset").selectExpr(
        "needle",
        "_offset",
        "xxhash64(substring(binary(needle), _offset + 1, width)) AS _fragment",
    )


def _select_rarest_anchors(candidates: DataFrame) -> DataFrame:
    anchors = candidates.groupBy("needle").agg(
        F.expr("min(struct(count, _offset, _fragment)) AS anchor")
    )
    return anchors.select("needle", "anchor._offset", "anchor._fragment")


def _with_fragments(encoded_df: DataFrame, widths: list[int]) -> DataFrame:
    return (
        encoded_df.withColumn("_width", F.explode(F.lit(widths).cast("array<int>")))
        .filter("_width <= length(_bytes)")
        .selectExpr("*", "explode(sequence(1, length(_bytes) - _width + 1)) AS _start")
        .selectExpr("*", "xxhash64(substring(_bytes, _start, _width)) AS _fragment")
    )
