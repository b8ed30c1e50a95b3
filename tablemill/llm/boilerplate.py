"""Line-level deduplication by site frequency: a line that appears on many distinct sites is boilerplate.

Counting distinct sites rather than occurrences preserves lines that are only repeated within one large site. Each
task builds a HyperLogLog sketch of the sites per line and the aggregation merges them, so even the most frequent line
costs one small sketch per task. Exact counts are computed only for lines whose estimate is close to the threshold.

An article mirrored on many sites is content, not boilerplate, so all copies of a text are attributed to one site.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import column
from tablemill.llm.scratch import freeing_shuffles
from tablemill.llm.texts import (
    SPACE_CHARS,
    digest,
    let,
    null_to_empty,
    pack,
    row_key,
    split_words,
    unpack,
    word_windows,
)
from tablemill.operators.relational import lookup
from tablemill.workspace import materialize, materialize_with_metrics

MIN_SITES = 10
SKETCH_BITS = 12

# Skip the exact count when the estimate is more than this many standard errors from the threshold.
_CONFIDENCE_FACTOR = 6
_SHINGLE_WORDS = 5


def line_occurrences(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    site_column: str = "source",
    with_minhash: bool = False,
) -> DataFrame:
    """Return one row per non-blank line: the document's ``id``, ``key``, ``text`` and ``site``, ``line_no``, ``line``.

    Texts, sites and lines are hashed, and lines are trimmed before hashing. Null sites count as one site.
    ``with_minhash`` populates ``minimum`` with the MinHash of the text's word shingles, which near-duplicates
    usually share.
    """

    def compute_minhash(words: Column) -> Column:
        return F.array_min(
            word_windows(words, _SHINGLE_WORDS, lambda window, _: F.xxhash64(*window))
        )

    line_hashes = F.transform(
        F.split(null_to_empty(text_column), "\n"),
        lambda line: digest(
            F.regexp_extract(line, rf"(?s)[^{SPACE_CHARS}](?:.*[^{SPACE_CHARS}])?", 0)
        ),
    )
    hashed_docs = docs.select(
        column(id_column).alias("id"),
        row_key(id_column, text_column).alias("key"),
        digest(text_column).alias("text"),
        F.xxhash64(column(site_column)).alias("site"),
        F.when(
            F.lit(with_minhash), let(split_words(text_column), compute_minhash)
        ).alias("minimum"),
        line_hashes.alias("lines"),
    )
    lines = hashed_docs.selectExpr(
        "* EXCEPT (lines)", "posexplode_outer(lines) AS (line_no, line)"
    )
    return lines.filter(F.col("line") != digest(F.lit("")))


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return each ``line`` found on at least ``min_sites`` sites, its ``sites`` count and whether that is ``exact``."""
    margin = math.ceil(
        min_sites * _CONFIDENCE_FACTOR * 1.04 / math.sqrt(2**sketch_bits)
    )
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    approx_counts = occurrences.groupBy("line").agg(
        estimate.alias("sites"), F.count("*").alias("copies")
    )
    candidates = approx_counts.filter(
        (F.col("sites") >= min_sites - margin) & (F.col("copies") >= min_sites)
    )
    is_borderline = f"sites <= {min_sites + margin}"
    candidates, metrics = materialize_with_metrics(
        candidates, close=f"count_if({is_borderline})"
    )

    borderline = lookup(
        occurrences,
        candidates.filter(is_borderline).select("line"),
        "line",
        "semi",
        metrics["close"],
    )
    exact_counts = (
        borderline.groupBy("line")
        .agg(F.count_distinct("site").alias("sites"))
        .filter(F.col("sites") >= min_sites)
    )
    above_margin = candidates.filter(f"NOT {is_borderline}").select(
        "line", "sites", F.lit(False).alias("exact")
    )
    return above_margin.unionByName(exact_counts.withColumn("exact", F.lit(True)))


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    keep_first: bool = False,
    sketch_bits: int = SKETCH_BITS,
    id_column: str = "doc_id",
    text_column: str = "text",
    site_column: str = "source",
    spare_near_copies: bool = False,
) -> DataFrame:
    """Remove lines that appear on ``min_sites`` or more sites from every text, and add ``n_removed_lines``.

    Identical texts are attributed to the site of the copy with the lowest id, so a mirrored article is preserved and
    the same lines are removed from every copy. ``spare_near_copies`` also keeps a line if most of the distinct texts
    containing it are near-duplicates of one another, so downstream near-duplicate detection can still match them.

    With ``keep_first``, the first occurrence of each boilerplate line in the document with the lowest id is kept. Null
    ids sort last, and ties are broken by a hash. Duplicate rows count as one document and all get the same result.

    Blank lines are kept, a null text stays null, and a text containing only boilerplate becomes empty. Each text is
    processed by a single task regardless of its length. Empty input gives empty output. An existing
    ``n_removed_lines`` column is overwritten, and all other columns except the text are unchanged.
    """
    with freeing_shuffles(docs.sparkSession):
        occurrences = materialize(
            line_occurrences(
                docs, id_column, text_column, site_column, spare_near_copies
            )
        )
        boilerplate_lines = find_boilerplate_lines(
            _assign_canonical_sites(occurrences), min_sites, sketch_bits
        )
        boilerplate_lines, metrics = materialize_with_metrics(
            boilerplate_lines, lines="count(*)"
        )
        if spare_near_copies:
            candidate_occurrences = lookup(
                occurrences,
                boilerplate_lines.select("line"),
                "line",
                "semi",
                metrics["lines"],
            )
            boilerplate_lines = materialize(
                _exclude_near_duplicate_lines(candidate_occurrences)
            )
        to_remove = lookup(
            occurrences,
            boilerplate_lines.select("line"),
            "line",
            "semi",
            metrics["lines"],
        )
        if keep_first:
            to_remove = to_remove.withColumn(
                "place", F.struct(F.isnull("id").alias("last"), "id", "key", "line_no")
            )
            first_occurrences = to_remove.groupBy("line").agg(
                F.min("place").alias("first")
            )
            to_remove = lookup(
                to_remove, first_occurrences, "line", "inner", metrics["lines"]
            ).filter("place > first")
        removals = materialize(
            to_remove.groupBy("key").agg(F.collect_set("line_no").alias("cut"))
        )

    # Join against a narrow table of line numbers so the texts are shuffled only once and never exploded.
    joined = lookup(pack(docs, key=row_key(id_column, text_column)), removals, "key")
    text = F.col("row")[text_column]
    line_numbers = F.col("cut")
    cleaned = F.when(line_numbers.isNull(), text).otherwise(
        let(F.split(text, "\n"), lambda lines: _remove_lines(lines, line_numbers))
    )
    removed_count = F.coalesce(F.array_size(line_numbers), F.lit(0)).cast("bigint")
    return unpack(joined, **{text_column: cleaned}, n_removed_lines=removed_count)


def _assign_canonical_sites(occurrences: DataFrame) -> DataFrame:
    """Assign all copies of a text to the site of the copy with the lowest id."""
    canonical_site = F.expr("min_by(site, struct(isnull(id), id, site)) AS home")
    texts = (
        occurrences.select("text", "id", "site")
        .distinct()
        .groupBy("text")
        .agg(canonical_site, F.count("*").alias("copies"))
    )
    duplicate_texts, metrics = materialize_with_metrics(
        texts.filter("copies > 1").drop("copies"), texts="count(*)"
    )
    joined = lookup(occurrences, duplicate_texts, "text", table_rows=metrics["texts"])
    return joined.withColumn("site", F.coalesce("home", "site"))


def _exclude_near_duplicate_lines(occurrences: DataFrame) -> DataFrame:
    """Return the lines for which at most half of the distinct texts share the same MinHash (``minimum``)."""
    cluster_key = F.coalesce("minimum", F.xxhash64("text"))
    cluster_sizes = occurrences.groupBy("line", cluster_key).agg(
        F.count_distinct("text").alias("texts")
    )
    return (
        cluster_sizes.groupBy("line")
        .agg(F.expr("2 * max(texts) <= sum(texts) AS unrelated"))
        .filter("unrelated")
    )


def _remove_lines(lines: Column, line_numbers: Column) -> Column:
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
    )
    return F.array_join(
        F.transform(retained_indices, lambda line_no: lines[line_no]), "\n"
    )
