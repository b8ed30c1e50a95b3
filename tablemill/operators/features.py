"""Sparse item features in long format ``(key, feature, weight)``: multi-hot categories and TF-IDF over tags."""

import re
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablemill.functions.columns import column, quoted
from tablemill.functions.text import split_literal, strip
from tablemill.operators.ordering import BLOCK_ROWS, assign_blocks, top_k
from tablemill.operators.relational import lookup, union_all, with_columns_once
from tablemill.sources.tables import from_rows
from tablemill.workspace import materialize_with_metrics

# A token is a run of two or more letters, numbers or underscores, in any script.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}+"

ALL_ENGLISH = "@english"


def expand_stop_words(stop_words: Sequence[str]) -> list[str]:
    """Return the stop words with the ``ALL_ENGLISH`` placeholder expanded to Spark's default English list."""
    english_stop_words = (
        StopWordsRemover.loadDefaultStopWords("english")
        if ALL_ENGLISH in stop_words
        else []
    )
    return sorted({*stop_words, *english_stop_words} - {ALL_ENGLISH})


def multi_hot(
    items_df: DataFrame, key: str, text_col: str, separator: str = "|"
) -> DataFrame:
    """Encode a delimited string as one ``(key, feature, occurrences, weight)`` row per category, without a shuffle.

    Weights are L2-normalized occurrence counts. A null string produces one row with a null feature and zero values.
    """
    counts_sql = """transform(array_distinct(pieces), piece ->
        named_struct('feature', piece, 'occurrences', size(pieces) - size(array_remove(pieces, piece))))"""
    norm_sql = "sqrt(aggregate(counts.occurrences, 0D, (total, count) -> total + double(count) * count))"
    return (
        items_df.select(column(key), split_literal(text_col, separator).alias("pieces"))
        .selectExpr(quoted(key), f"{counts_sql} AS counts")
        .selectExpr("*", f"{norm_sql} AS length")
        .selectExpr("*", "inline_outer(counts)")
        .selectExpr(
            quoted(key),
            "feature",
            "coalesce(occurrences, 0) AS occurrences",
            "coalesce(occurrences / length, 0) AS weight",
        )
    )


def multi_hot_wide(
    items_df: DataFrame,
    key: str,
    text_col: str,
    levels: Sequence[str] | None = None,
    separator: str = "|",
) -> DataFrame:
    """Encode a delimited string in wide format, with one row per item and one count column per category in ``levels``.

    ``levels`` defaults to all observed categories in code point order. Categories that differ only in case or padding
    can map to the same column name, so names are prefixed with their position. The exact category is stored in the
    column's ``level`` metadata, which Parquet preserves. Null strings produce zeros; unlisted categories are ignored.
    """
    long_df = multi_hot(items_df, key, text_col, separator)
    if levels is None:
        levels = sorted(
            row.feature
            for row in long_df.select("feature").dropna().distinct().collect()
        )
    if not levels:
        return items_df.select(column(key))
    positions_df = from_rows(
        items_df.sparkSession, enumerate(levels), "position int, feature string"
    )
    indexed_df = lookup(long_df, positions_df, "feature", table_rows=len(levels))
    wide_df = (
        indexed_df.groupBy(column(key))
        .pivot("position", list(range(len(levels))))
        .sum("occurrences")
    )
    col_names = [
        f"n{position}_{re.sub('[^a-z0-9]+', '_', level.lower())[:40]}"
        for position, level in enumerate(levels)
    ]
    counts = (
        F.expr(f"int(coalesce(`{position}`, 0))") for position in range(len(levels))
    )
    feature_cols = [
        count.alias(name, metadata={"level": level})
        for count, name, level in zip(counts, col_names, levels)
    ]
    return wide_df.select(column(key), *feature_cols)


def distinct_tags(
    tags_df: DataFrame, key: str, tag_col: str = "tag", order: str = "row_no"
) -> DataFrame:
    """Trim, lowercase and deduplicate each item's tags, returning ``(key, tag, first_seen)``."""
    non_null_df = tags_df.filter(column(key).isNotNull() & column(tag_col).isNotNull())
    grouped = non_null_df.groupBy(column(key), F.lower(strip(tag_col)).alias("tag"))
    return grouped.agg(F.min(column(order)).alias("first_seen"))


def join_tags(tags_df: DataFrame, key: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Concatenate each item's distinct tags with spaces in first-seen order, returning ``(key, tag_text, tag_count)``.

    Items with very many tags are sorted and concatenated in blocks across tasks. Only the final concatenation
    of those blocks into one value has to run in a single task.
    """
    grouped_blocks = _concat_tag_blocks(tags_df, key, block_rows).groupBy(column(key))
    return grouped_blocks.agg(
        _concat_ordered("tag_text", "_block"), F.sum("tag_count").alias("tag_count")
    )


def term_counts(
    tags_df: DataFrame,
    key: str,
    stop_words: Sequence[str],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Count the unigrams and bigrams in each item's concatenated tags, returning ``(key, feature, count)``.

    Stop words are removed before bigrams are formed. Items with very many tags are processed in blocks without
    building the full text, and cross-block bigrams come from the boundary tokens. Only the terms of those items
    are shuffled; all others are counted in the partition where their tags are concatenated.
    """
    tokens = F.regexp_extract_all("tag_text", F.lit(TOKEN_PATTERN), 0)
    filtered_tokens = (
        F.filter(tokens, lambda token: ~token.isin(*expand_stop_words(stop_words)))
        if stop_words
        else tokens
    )
    tokenized_df = with_columns_once(
        _concat_tag_blocks(tags_df, key, block_rows), words=filtered_tokens
    ).filter("size(words) > 0")
    bigrams_sql = "transform(slice(words, 2, size(words) - 1), (word, position) -> words[position] || ' ' || word)"
    block_terms_df = tokenized_df.selectExpr(
        quoted(key), "_block", f"explode(concat(words, {bigrams_sql})) AS feature"
    )
    boundaries_df = tokenized_df.filter("_block > 0").selectExpr(
        "*", "words[0] AS head", "element_at(words, -1) AS tail"
    )
    boundary_bigrams_df = boundaries_df.selectExpr(
        quoted(key),
        f"lag(tail) OVER (PARTITION BY {quoted(key)} ORDER BY _block) || ' ' || head",
    )
    unsplit_counts_df = (
        block_terms_df.filter("_block = 0")
        .groupBy(column(key), "_block", "feature")
        .count()
        .drop("_block")
    )
    split_terms_df = (
        block_terms_df.filter("_block > 0")
        .drop("_block")
        .union(boundary_bigrams_df)
        .filter("feature IS NOT NULL")
    )
    return unsplit_counts_df.union(
        split_terms_df.groupBy(column(key), "feature").count()
    )


def learn_vocabulary(
    terms_df: DataFrame, item_count: int, vocab_size: int
) -> DataFrame:
    """Return the ``vocab_size`` most frequent terms with counts and smoothed ``idf``, breaking ties by code point."""
    totals_df = terms_df.groupBy("feature").agg(
        F.sum("count").alias("term_count"), F.count("*").alias("item_count")
    )
    top_terms_df = top_k(totals_df, [-F.col("term_count"), "feature"], vocab_size)
    return top_terms_df.selectExpr(
        "*", f"ln({1 + item_count}D / (1 + item_count)) + 1 AS idf"
    )


def tfidf(terms_df: DataFrame, vocabulary_df: DataFrame, key: str) -> DataFrame:
    """Compute L2-normalized TF-IDF weights (``count * idf``) for each item's in-vocabulary terms."""
    matched_df = lookup(
        terms_df, vocabulary_df.select("feature", "idf"), "feature", "inner"
    )
    return l2_normalize(
        matched_df.selectExpr(quoted(key), "feature", "count * idf AS weight"), key
    )


def l2_normalize(features_df: DataFrame, key: str) -> DataFrame:
    """Scale each item's weights to unit L2 norm. Zero weights are dropped, so a zero vector has no rows."""
    weight = F.col("weight")
    norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy(column(key))))
    return features_df.filter(weight != 0).withColumn("weight", weight / norm)


def blend(feature_blocks: Mapping[str, tuple[DataFrame, float]], key: str) -> DataFrame:
    """Scale each named feature table by its factor and union the results as ``(key, block, feature, weight)``."""
    return union_all(
        features_df.filter("weight != 0").select(
            column(key),
            F.lit(name).alias("block"),
            "feature",
            (F.col("weight") * factor).alias("weight"),
        )
        for name, (features_df, factor) in feature_blocks.items()
    )


def _concat_tag_blocks(tags_df: DataFrame, key: str, block_rows: int) -> DataFrame:
    tags_df, metrics = materialize_with_metrics(tags_df, count="count(*)")
    grouped = assign_blocks(
        tags_df, [key], ["first_seen"], block_rows, metrics["count"]
    ).groupBy(column(key), "_block")
    return grouped.agg(
        _concat_ordered("tag", "first_seen"), F.count("*").alias("tag_count")
    )


def _concat_ordered(text_col: str, order: str) -> Column:
    return F.expr(
        f"array_join(sort_array(collect_list(struct({order}, {text_col}))).{text_col}, ' ') AS tag_text"
    )
