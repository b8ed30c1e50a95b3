"""Group spelling variants by mapping rare words to much more frequent words at edit distance 1.

Two distinct words are at edit distance 1 if and only if the lengths of their common prefix and suffix sum to at least
the longer word's length minus one. Tasks evaluate this block by block on padded code point matrices.

Blocking limits the candidate pairs. If the edit falls within a given range, the words match everywhere outside it,
so the text outside the range serves as the blocking key. The initial ranges are the two halves of a word, and
oversized blocks are bisected recursively. A skewed prefix shared by a third of all words therefore costs a few extra
copies of those words rather than a quadratic number of comparisons. A block that is still oversized at a single
position is split into parts, which are compared pairwise.
"""

import math
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import column
from tablemill.llm.scratch import freeing_shuffles
from tablemill.llm.texts import null_to_empty
from tablemill.operators.hierarchy import resolve_hierarchy
from tablemill.operators.relational import lookup, union_all
from tablemill.workspace import materialize, materialize_with_metrics

# ASCII letters plus the upper quarter of Latin-1, which contains the accented letters.
LETTERS = r"A-Za-zÀ-ÿ"
BLOCK_POINTS = 1 << 14

# Small tiles are packed into groups of roughly _BLOCKS_PER_PACK blocks. Tasks compare up to _STRIP_ROWS rows at a time.
_BLOCKS_PER_PACK = 8
_STRIP_ROWS = 32
_PADDING = 0xFFFFFFFF
_NEIGHBOUR_SCHEMA = "word string, n bigint, n_near bigint, best string, best_n bigint"


def extract_words(
    docs: DataFrame,
    letters: str = LETTERS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the document id and ``word`` for each maximal run of the character class ``letters``, lowercasing A-Z.

    Null and empty texts produce no rows, long texts are not truncated, and input rows are not deduplicated.
    No other column is read or returned.
    """
    matches = F.regexp_extract_all(
        null_to_empty(text_column), F.lit(f"[{letters}]+"), 0
    )
    words = docs.select(column(id_column).alias("id"), F.explode(matches).alias("word"))
    return words.select(
        F.col("id").alias(id_column), _lower_ascii(F.col("word")).alias("word")
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    dominance: float = 5,
    word_column: str = "word",
    block_points: int = BLOCK_POINTS,
) -> DataFrame:
    """Group spelling variants among words with at least ``min_length`` code points and ``min_count`` occurrences.

    Returns one row per word. ``n`` is its frequency and ``n_near`` is the number of qualifying words that differ by
    one inserted, deleted or substituted code point. ``form`` is the most frequent of these neighbours, with ties
    broken by code point order, and ``form_n`` is its frequency. Both are null unless that neighbour occurs at least
    ``dominance`` times as often as the word. ``root`` is the end of the chain of forms, or the word itself if it has
    no form. Words with the same root belong to the same group.

    Null words are dropped, duplicate rows are all counted, long words are not truncated, and empty input produces
    empty output. No other column is read. ``block_points`` limits the number of code points per block and does not
    affect the result.
    """
    if dominance <= 1:
        raise ValueError(
            "the dominance must be above 1, or two words could be each other's form"
        )
    long_words = occurrences.select(column(word_column).alias("word")).filter(
        F.length("word") >= max(min_length, 1)
    )
    word_counts = (
        long_words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )
    with freeing_shuffles(occurrences.sparkSession):
        neighbours = find_similar_words(materialize(word_counts), block_points)
        is_dominated = F.col("best_n") >= dominance * F.col("n")
        form, form_n = (
            F.when(is_dominated, F.col(name)) for name in ("best", "best_n")
        )
        forms = materialize(
            neighbours.select(
                "word", form.alias("form"), "n", "n_near", form_n.alias("form_n")
            )
        )
        roots = resolve_hierarchy(forms, "word", "form").selectExpr(
            "word", "top_id AS root"
        )
    return forms.join(roots, "word").select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def find_similar_words(words: DataFrame, block_points: int = BLOCK_POINTS) -> DataFrame:
    """Find the neighbours at edit distance 1 of each word, given distinct ``(word, n)`` rows.

    Adds the neighbour count ``n_near``, plus the most frequent neighbour ``best`` and its frequency ``best_n``, which
    are null if there is none. Pairs are never shuffled: each task emits only partial counts and best candidates.
    """
    tiles, total_points = _assign_tiles(words, block_points)
    num_packs = max(1, math.ceil(total_points / (_BLOCKS_PER_PACK * block_points)))
    packs = tiles.withColumn("pack", F.pmod("tile", F.lit(num_packs))).groupBy("pack")
    partials = union_all(
        [
            packs.applyInArrow(_compare_within_tiles, _NEIGHBOUR_SCHEMA),
            words.withColumn("n_near", F.lit(0)),
        ]
    )
    best = F.expr(
        "min(struct(-best_n AS rank, best AS word)) FILTER (WHERE best IS NOT NULL) AS best"
    )
    aggregated = partials.groupBy("word", "n").agg(
        F.sum("n_near").alias("n_near"), best
    )
    return aggregated.selectExpr(
        "word", "n", "n_near", "best.word AS best", "-best.rank AS best_n"
    )


def _lower_ascii(word: Column) -> Column:
    """Lowercase A-Z only. ASCII-only words use ``lower``, which is equivalent to ``translate`` but much faster."""
    is_ascii = F.octet_length(word) == F.length(word)
    return F.when(is_ascii, F.lower(word)).otherwise(
        F.translate(word, ascii_uppercase, ascii_lowercase)
    )


def _assign_tiles(words: DataFrame, block_points: int) -> tuple[DataFrame, int]:
    """Assign words to tiles, and return the assignments with their total number of code points.

    A block covers the pairs whose shorter word has length ``shorter`` and whose common prefix length is in
    ``[low, high)``, so each pair belongs to one block. A ``tile`` compares the words in one ``part`` of a block
    with those in the ``other`` part.
    """
    lengths_expr = "explode(array(length(word), length(word) - 1)) AS shorter"
    pending = words.selectExpr("word", "n", lengths_expr).selectExpr(
        "*", "0 AS low", "shorter + 1 AS high"
    )
    needs_split = "parts > 1 AND high - low > 1"
    levels = []
    total_points = 0
    while True:
        assignments = _split_blocks_by_half(pending)
        sizes = assignments.groupBy("block").agg(
            F.count("*").alias("words"), F.sum(F.length("word")).alias("points")
        )
        parts = sizes.filter("words > 1").selectExpr(
            "block", f"least(words, ceil(points / {block_points})) AS parts"
        )
        assignments, metrics = materialize_with_metrics(
            lookup(assignments, parts, "block", "inner"),
            crowded=f"count_if({needs_split})",
            points=f"coalesce(sum(if({needs_split}, 0, length(word) * parts)), 0)",
        )
        levels.append(assignments.filter(f"NOT ({needs_split})"))
        pending = assignments.filter(needs_split)
        total_points = total_points + metrics["points"]
        if not metrics["crowded"]:
            break
    part_pairs = union_all(levels).selectExpr(
        "*",
        "pmod(xxhash64(word), parts) AS part",
        "explode(sequence(0, parts - 1)) AS other",
    )
    tile_expr = "xxhash64(block, least(part, other), greatest(part, other)) AS tile"
    return part_pairs.selectExpr("* EXCEPT (block, parts)", tile_expr), total_points


def _split_blocks_by_half(seats: DataFrame) -> DataFrame:
    """Emit each word once per half of its edit range, with the text outside that half hashed as the ``block`` key."""
    midpoint = "int((low + high) div 2)"
    halves = seats.selectExpr(
        "word",
        "n",
        "shorter",
        f"stack(2, low, {midpoint}, {midpoint}, high) AS (low, high)",
    )
    block_key = (
        "xxhash64(shorter, low, high, left(word, low), right(word, shorter - high))"
    )
    return halves.filter("low < high").withColumn("block", F.expr(block_key))


def _compare_within_tiles(seats: pa.Table) -> pa.Table:
    """Return the neighbour count and most frequent neighbour for each row that has neighbours in its tile."""
    ranked = seats.sort_by([("n", "descending"), ("word", "ascending")])
    lengths = ranked["shorter"].to_numpy()
    tiles = ranked["tile"].to_numpy()
    tile_order = np.lexsort((tiles, lengths))
    n_near = np.zeros(len(ranked), np.int64)
    best_ranks = np.full(len(ranked), len(ranked))
    for ranks in np.split(tile_order, np.flatnonzero(np.diff(lengths[tile_order])) + 1):
        pairs = ranks[_find_single_edit_pairs(ranked.take(ranks))]
        np.add.at(n_near, pairs, 1)
        np.minimum.at(best_ranks, pairs, pairs[::-1])
    matched = ranked.filter(n_near > 0)
    best_neighbours = ranked.take(best_ranks[n_near > 0])
    columns = [
        matched["word"],
        matched["n"],
        n_near[n_near > 0],
        best_neighbours["word"],
        best_neighbours["n"],
    ]
    return pa.table(columns, names=["word", "n", "n_near", "best", "best_n"])


def _find_single_edit_pairs(seats: pa.Table) -> np.ndarray:
    """Return the row index pairs at edit distance 1. Rows must share a ``shorter`` length and be sorted by tile."""
    lengths = pc.utf8_length(seats["word"]).to_numpy()
    forward, backward = (
        _code_points(words, lengths)
        for words in (seats["word"], pc.utf8_reverse(seats["word"]))
    )
    tile, part, other, low, high = (
        seats[name].to_numpy() for name in ("tile", "part", "other", "low", "high")
    )
    is_shorter = lengths == seats["shorter"].to_numpy()
    tile_ends = np.searchsorted(tile, tile, "right")
    step = min(_STRIP_ROWS, 1 + BLOCK_POINTS // forward.shape[1])
    pairs = []
    for start in range(0, len(seats), step):
        rows = slice(start, min(start + step, len(seats)))
        columns = slice(start, tile_ends[rows.stop - 1])
        prefix, suffix = (
            (matrix[rows, None] != matrix[columns]).argmax(axis=2)
            for matrix in (forward, backward)
        )
        matches = np.nonzero(
            prefix + suffix >= np.maximum(lengths[rows, None], lengths[columns]) - 1
        )
        (first, second), edit_pos = np.add(matches, start), prefix[matches]
        in_tile = (
            (first < second)
            & (tile[first] == tile[second])
            & (other[first] == part[second])
        )
        in_block = (
            (is_shorter[first] | is_shorter[second])
            & (low[first] <= edit_pos)
            & (edit_pos < high[first])
        )
        pairs.append(np.stack([first, second])[:, in_tile & in_block])
    return np.hstack(pairs)


def _code_points(words: pa.ChunkedArray, lengths: np.ndarray) -> np.ndarray:
    """Return a code point matrix with one row per word, padded to the longest word."""
    matrix = np.full((len(words), lengths.max()), _PADDING, np.uint32)
    code_points = np.frombuffer(
        "".join(words.to_pylist()).encode("utf-32-le"), np.uint32
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = code_points
    return matrix
