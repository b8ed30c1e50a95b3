"""Rule-based text quality filtering, with failures stored as a bitmask.

All rules are evaluated in a single pass over the texts, producing a metrics table with one bit set per failed
rule. A policy is a pair of masks over those bits, so evaluating another policy or ablating a rule reads only the
metrics table and never rescans the texts. Only built-in Spark functions are used.
"""

import operator
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import column
from tablemill.llm.texts import (
    WORD_PATTERN,
    let,
    null_to_empty,
    pack,
    pack_with_fields,
    split_words,
    unpack,
    word_windows,
)

REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"

# Both patterns are anchored, so each is attempted once per line, regardless of line length or padding.
_BULLET_PATTERN = r"\A\s*+[-*•‣▪]\s"
_TRAILING_ELLIPSIS_PATTERN = r"(?s)\A(?>.*\S)(?<=\.\.\.|…)"

# Common English abusive terms. Most also have harmless meanings, so the rule checks their density.
ABUSIVE_TERMS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "disgusting",
    "dumb",
    "dumbass",
    "filth",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "scumbag",
    "stupid",
    "trash",
    "vermin",
    "worthless",
)

# Maps each rule to its failure condition. Append only: a rule's position is its bit index in persisted bitmasks.
RULES = {
    "too_short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
    "symbols": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "n_dup_lines >= 3 AND 100 * n_dup_lines > 30 * n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "shouting": "100 * n_capital_words > 50 * n_words",
    "few_letters": "100 * n_letterless_words > 40 * n_words",
    "trailing_off": "100 * n_ellipsis_lines > 30 * n_lines",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "short_lines": "n_words < 3 * n_lines",
    "abusive": "n_insults >= 2 AND 200 * n_insults >= n_words",
}


def rule_bitmask(rules: Iterable[str]) -> int:
    """Return the bitmask for the given rule names."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


def rule_names(bitmask: Column) -> Column:
    """Return the names of the rules whose bits are set in ``bitmask``."""
    return F.array_compact(
        F.array(
            *[
                F.when(bitmask.bitwiseAND(rule_bitmask([rule])) != 0, rule)
                for rule in RULES
            ]
        )
    )


@dataclass(frozen=True)
class Policy:
    """A filter policy that keeps documents failing no ``fatal`` rules and at most ``tolerance`` ``minor`` rules."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerance: int = 1

    def keeps(self, failed_bits: Column) -> Column:
        """Return whether a document with this failure bitmask passes the policy."""
        minor_failures = F.bit_count(failed_bits.bitwiseAND(rule_bitmask(self.minor)))
        return (failed_bits.bitwiseAND(rule_bitmask(self.fatal)) == 0) & (
            minor_failures <= self.tolerance
        )


BASE_POLICY = Policy(1, ("too_short", "repetitive"))
PROSE_POLICY = Policy(
    2,
    (
        *BASE_POLICY.fatal,
        "symbols",
        "repeated_lines",
        "word_length",
        "shouting",
        "few_letters",
    ),
    ("trailing_off", "bullet_list", "short_lines"),
)
CIVIL_PROSE_POLICY = Policy(3, (*PROSE_POLICY.fatal, "abusive"), PROSE_POLICY.minor)
POLICIES = (BASE_POLICY, PROSE_POLICY, CIVIL_PROSE_POLICY)

# A word blocklist misses a lot of abusive content, so CIVIL_PROSE_POLICY is opt-in.
DEFAULT_POLICY = PROSE_POLICY


def compute_quality_metrics(
    docs: DataFrame,
    text_column: str = "text",
    abusive_terms: Sequence[str] = ABUSIVE_TERMS,
) -> DataFrame:
    """Add text quality metrics and ``failed_bits``, a bitmask of the ``RULES`` each text fails.

    Results depend only on the text, so null ids and duplicate rows need no special handling. Null or empty text
    scores 0 on every metric and fails only ``too_short``. A value exactly at a "greater than" threshold passes.
    Each text is processed in full by a single task, regardless of length. Empty input produces empty output.
    Existing columns with the same name as an added column are overwritten; all others are preserved.
    """
    metrics_df = pack_with_fields(
        docs, _text_metrics(null_to_empty(text_column), abusive_terms)
    )
    rule_bits = [
        F.when(F.expr(condition), rule_bitmask([rule])).otherwise(0).cast("bigint")
        for rule, condition in RULES.items()
    ]
    failed_bits = reduce(lambda acc, bit: acc.bitwiseOR(bit), rule_bits)
    return unpack(
        metrics_df,
        **{name: F.col(name) for name in metrics_df.columns[1:]},
        failed_bits=failed_bits,
    )


def apply_policy(metrics_df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` used to compute it."""
    return metrics_df.withColumns(
        {
            "kept": policy.keeps(F.col("failed_bits")),
            "policy_version": F.lit(policy.version),
        }
    )


def keep_good(
    docs: DataFrame, policy: Policy = DEFAULT_POLICY, text_column: str = "text"
) -> DataFrame:
    """Return the rows that pass the policy, with their original columns unchanged."""
    metrics_df = compute_quality_metrics(pack(docs, text=column(text_column)))
    return unpack(apply_policy(metrics_df, policy).filter("kept"))


def compute_ablations(
    metrics_df: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Compute each rule's impact under each policy from a single aggregation of the metrics by failure bitmask.

    ``docs_regained`` and ``words_regained`` count what disabling the rule would recover, ``docs_at_stake`` counts
    the kept documents that making it fatal would drop, and ``implies`` lists the other rules that fail whenever
    this one does.
    """
    failed_bits = F.col("failed_bits")
    bitmask_counts_df = metrics_df.groupBy(failed_bits).agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    ablations = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule).alias("rule"),
            (failed_bits.bitwiseAND(rule_bitmask([rule])) != 0).alias("fails"),
            policy.keeps(failed_bits).alias("kept"),
            policy.keeps(failed_bits.bitwiseAND(~rule_bitmask([rule]))).alias(
                "kept_if_waived"
            ),
        )
        for policy in policies
        for rule in RULES
    ]
    return (
        bitmask_counts_df.select("*", F.inline(F.array(*ablations)))
        .groupBy("policy_version", "rule")
        .agg(
            F.expr("sum(if(kept, docs, 0)) AS docs_kept"),
            F.expr("sum(if(fails, docs, 0)) AS docs_failing"),
            F.expr("sum(if(kept_if_waived AND NOT kept, docs, 0)) AS docs_regained"),
            F.expr("sum(if(kept_if_waived AND NOT kept, words, 0)) AS words_regained"),
            F.expr("sum(if(kept AND fails, docs, 0)) AS docs_at_stake"),
            F.array_except(
                rule_names(F.bit_and(F.when(F.col("fails"), failed_bits))),
                F.array("rule"),
            ).alias("implies"),
        )
    )


def _text_metrics(text: Column, abusive_terms: Sequence[str]) -> Column:
    def build_metrics_struct(
        words: Column, lines: Column, words_without_lowercase: Column
    ) -> Column:
        without_symbols = reduce(
            lambda acc, symbol: F.replace(acc, F.lit(symbol)), SYMBOLS, text
        )
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.octet_length(text) - F.octet_length(without_symbols),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capital_words": F.size(
                F.filter(words_without_lowercase, lambda word: word.rlike(r"\p{Lu}"))
            ),
            "n_letterless_words": F.size(
                F.filter(words_without_lowercase, lambda word: ~word.rlike(r"\p{L}"))
            ),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: line.rlike(_TRAILING_ELLIPSIS_PATTERN))
            ),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(_BULLET_PATTERN))
            ),
            "n_insults": _count_terms(text, abusive_terms),
        }
        return F.struct(
            *[count.cast("bigint").alias(name) for name, count in metrics.items()]
        )

    def compute_metrics(words: Column) -> Column:
        non_blank_lines = F.filter(
            F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        words_without_lowercase = F.filter(words, lambda word: F.upper(word) == word)
        return let(
            non_blank_lines,
            lambda lines: let(
                words_without_lowercase,
                lambda filtered_words: build_metrics_struct(
                    words, lines, filtered_words
                ),
            ),
        )

    return let(split_words(text), compute_metrics)


def _count_terms(text: Column, terms: Sequence[str]) -> Column:
    """Count whole-word matches of the terms or their plurals. A substring prefilter skips the regex for most texts."""
    terms = [term.lower() for term in terms]
    pattern = F.lit(rf"(?<!\p{{L}})(?:{'|'.join(map(re.escape, terms))})s?(?!\p{{L}})")

    def count_matches(lowercase_text: Column) -> Column:
        contains_term = reduce(
            operator.or_, map(lowercase_text.contains, terms), F.lit(False)
        )
        return F.when(contains_term, F.regexp_count(lowercase_text, pattern)).otherwise(
            0
        )

    return let(F.lower(text), count_matches)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams, short-circuiting to 0 if all n-gram hashes are distinct."""

    def find_duplicate_ngrams(sorted_ngrams: Column) -> Column:
        def equals_neighbor(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                F.get(sorted_ngrams, i - 1)["words"],
                F.get(sorted_ngrams, i + 1)["words"],
            )

        return F.filter(sorted_ngrams, equals_neighbor)

    def count_covered_words(starts: Column) -> Column:
        span_lengths = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(span_lengths, F.lit(0), lambda acc, length: acc + length)

    hashes = word_windows(words, REPEAT_WINDOW, lambda ngram, _: F.xxhash64(*ngram))
    all_distinct = let(
        hashes, lambda values: F.size(F.array_distinct(values)) == F.size(values)
    )
    ngrams = word_windows(
        words,
        REPEAT_WINDOW,
        lambda ngram, start: F.struct(
            F.concat_ws(" ", *ngram).alias("words"), start.alias("start")
        ),
    )
    duplicate_ngrams = let(F.sort_array(ngrams), find_duplicate_ngrams)
    return F.when(all_distinct, 0).otherwise(
        let(F.sort_array(duplicate_ngrams["start"]), count_covered_words)
    )
