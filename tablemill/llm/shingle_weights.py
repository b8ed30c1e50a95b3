"""Exact similarity metrics for detecting copies of benchmark items, using word shingles weighted by rarity."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import ColumnOrName
from tablemill.llm.texts import let, null_to_empty, word_windows
from tablemill.operators.relational import lookup

# Scripts written without spaces: Thai, Lao, Tibetan, Burmese, Khmer, kana and Chinese characters.
_UNSPACED_SCRIPT_CHARS = r"\x{0E00}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
_WORD_CHARS = r"\p{L}\p{N}\p{M}"
_WORD_PATTERN = rf"[a-z[{_WORD_CHARS}&&[^{_UNSPACED_SCRIPT_CHARS}]]]+|[{_WORD_CHARS}]"


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds and fingerprint search settings for detecting copies of an item.

    Words are lowercased runs of letters and digits, so matching ignores punctuation and layout. In scripts without
    spaces, each character is a word. An item is compared with windows of the same length, using the weighted
    Jaccard index of their shingles. Each of the item's shingles has a weight of 1 divided by the number of distinct
    items containing it, which downweights shared templates; any other shingle has a weight of 1. An item shorter
    than a shingle is treated as a single shingle, so it only matches verbatim.

    An item's most common shingles cannot produce a match while their combined share of its weight is below
    ``similarity``. The remaining shingles are *discriminative*, and every match contains at least one of them.

    Changing one word changes every shingle that covers it, which in a short item is most of them. A window with a
    discriminative shingle therefore also matches if it meets the ``containment`` threshold: the weighted fraction
    of the item's words found in the window, either at the same position or within a shared shingle. A word's weight
    is the minimum weight of its shingles. For items of 14 or more words, the default accepts three quarters of the
    item, rounded down to whole words.

    If ``partial_copies`` is false, only matches whose fingerprints are within ``radius`` bits of the item's are
    reported. ``index_entries`` limits the size of each broadcast and does not affect the result.
    """

    shingle_words: int = 5
    similarity: float = 0.75
    containment: float = 0.7
    radius: int = 14
    partial_copies: bool = True
    index_entries: int = 4_000_000


def tokenize_words(text: ColumnOrName) -> Column:
    """Split text into lowercased runs of letters and digits, or single characters for scripts without spaces."""
    return F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(_WORD_PATTERN), 0)


def build_shingles(words: Column, config: MatchConfig) -> Column:
    """Return the word shingles in order. Input shorter than the shingle size becomes a single shingle."""
    shingles = word_windows(
        words, config.shingle_words, lambda window, _: F.concat_ws(" ", *window)
    )
    return F.when(
        F.size(words) < config.shingle_words, F.array(F.array_join(words, " "))
    ).otherwise(shingles)


def compute_item_weights(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Compute shingle and word weights for distinct ``(item, words)`` rows.

    Returns each item's ``item_words``, ``item_shingles`` and their ``weights``, ``word_weights``, the distinct
    shingles in ``groups`` of equal weight, and ``telling_from``, the minimum weight of a discriminative shingle.
    """
    item_shingles = items.select(
        "item",
        F.posexplode(build_shingles(F.col("words"), config)).alias("offset", "shingle"),
    )
    weights = item_shingles.groupBy("shingle").agg(
        (1 / F.count_distinct("item")).alias("weight")
    )
    weighted = lookup(item_shingles, weights, "shingle", "inner")
    shingles_by_item = weighted.groupBy("item").agg(
        F.expr("sort_array(collect_list(struct(offset, shingle, weight))) AS held")
    )
    members_sql = "array_distinct(filter(held, h -> h.weight = w).shingle)"
    grouped = shingles_by_item.join(items, "item").selectExpr(
        "item",
        f"transform(sort_array(array_distinct(held.weight)), w -> struct(w AS weight, {members_sql} AS members)) AS groups",
        "words AS item_words",
        "held.shingle AS item_shingles",
        "held.weight AS weights",
    )
    cumulative_share_sql = f"round({_total_weight_sql('filter(groups, other -> other.weight <= w)')} / {_total_weight_sql('groups')}, 9)"
    word_weights = F.transform(
        "item_words",
        lambda _, position: F.array_min(
            _slice_covering_shingles("weights", position, config)
        ),
    )
    min_discriminative_weight = F.expr(
        f"array_min(filter(groups.weight, w -> {cumulative_share_sql} >= {min(config.similarity, 1)}D))"
    )
    return grouped.withColumns(
        {"word_weights": word_weights, "telling_from": min_discriminative_weight}
    )


def similarity() -> Column:
    """Return the weighted Jaccard index of an item's ``groups`` and a window's distinct ``shingles``, to 9 decimals."""
    shared_weight_sql = "aggregate(groups, 0D, (total, g) -> total + g.weight * size(array_intersect(g.members, shingles)))"
    return F.expr(
        f"round({shared_weight_sql} / ({_total_weight_sql('groups')} + size(array_except(shingles, item_shingles))), 9)"
    )


def containment(config: MatchConfig) -> Column:
    """Return the weighted fraction of an item's words found in a window, to 9 decimals.

    The score is 0 if the window has no discriminative shingle. Word i of the item is aligned with word
    i + ``shift`` of the window's ``words``.
    """

    def compute_score(shared_shingles: Column) -> Column:
        def get_matched_weight(weight: Column, position: Column) -> Column:
            matches_position = F.get("item_words", position).eqNullSafe(
                F.get("words", position + F.col("shift"))
            )
            in_shared_shingle = F.arrays_overlap(
                _slice_covering_shingles("item_shingles", position, config),
                shared_shingles,
            )
            return F.when(matches_position | in_shared_shingle, weight).otherwise(0.0)

        def sum_weights(weights: Column) -> Column:
            return F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight)

        discriminative_shingles = F.expr(
            "flatten(filter(groups, g -> g.weight >= telling_from).members)"
        )
        matched_fraction = sum_weights(
            F.transform("word_weights", get_matched_weight)
        ) / sum_weights(F.col("word_weights"))
        return F.when(
            F.arrays_overlap(shared_shingles, discriminative_shingles),
            F.round(matched_fraction, 9),
        ).otherwise(0.0)

    return let(F.array_intersect("item_shingles", "shingles"), compute_score)


def _total_weight_sql(groups_sql: str) -> str:
    return (
        f"aggregate({groups_sql}, 0D, (total, g) -> total + g.weight * size(g.members))"
    )


def _slice_covering_shingles(
    array_column: str, position: Column, config: MatchConfig
) -> Column:
    """Slice a per-shingle array to the elements whose shingles cover the word at ``position``."""
    start = F.greatest(position - config.shingle_words + 1, F.lit(0))
    return F.slice(array_column, start + 1, position - start + 1)
