"""Licence detection with sentence-matching rules (based on German, Manabe and Inoue, 2010).

Each text is split into sentences, each sentence is normalised and mapped to the ids of the known licence clauses it
contains, and ordered rules are matched against the id sequence. A grant must match a full sentence, so one that is
negated, qualified or about another work is treated as unknown, like a bare mention, and prevents the text from being
classified as openly licensed. A short licence with an added condition matches no rule. A long licence, such as the
GPL, is identified by its opening and closing sentences, so changes between them are not detected. The scan is a
single pass of built-in Spark functions, without a shuffle.
"""

import operator
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.llm import license_catalog as catalog
from tablemill.llm.texts import let, null_to_empty, pack_with_fields, unpack

# A sentence ends at a blank line, or at terminal punctuation followed by whitespace, except after an abbreviation.
# Licence texts are hard-wrapped, so a single line break ends a sentence only if the next line starts like a notice or
# the current line has a licence label.
SENTENCE_END_PATTERN = (
    r"""[.!?](?<!\b[vV]\.)(?<!\b(?:Inc|INC|Ltd|LTD)\.)["')\]]*+\s|\n[ \t\r]*+\n"""
    r"|\n(?=[^\p{L}\n]{0,8}+(?:Licen[cs]ed |Released |Distributed |Available |Published |This |Licen[cs]e ?:|SPDX))"
)
LICENSE_LINE_PATTERN = r"(?:SPDX-License-Identifier|Licen[cs]e) ?:[ \t]*+\S[^\n]*+\n?"


def scan_licenses(
    docs: DataFrame,
    text_column: str = "text",
    rules: Sequence[catalog.LicenseRule] = catalog.RULES,
) -> DataFrame:
    """Detect the licences in each text and add the results as columns.

    ``licenses`` holds the distinct SPDX identifiers in alphabetical order, and ``license_category`` the strictest
    of their categories. If no licence matches, the category is "unrecognised" for a text with legal sentences and
    "none" otherwise, including for null or empty text. ``license_sentences`` holds the evidence: the ids of the
    legal sentences in text order, with "unknown" for a sentence that is not in the catalogue, or "unknown:terms" if
    it also names a licence. The latter makes the category "unrecognised" or stricter.

    Results depend only on the text, so null ids and duplicate rows need no special handling. Each text is
    processed by one task, regardless of length. Empty input gives empty output. Existing columns with the same
    names as the added columns are replaced, and all others are preserved.
    """
    result = let(
        sentence_ids(null_to_empty(text_column)),
        lambda ids: F.struct(ids.alias("ids"), _match_rules(ids, rules)),
    )
    scanned = pack_with_fields(docs, result)
    strictest_category = F.get(
        F.lit(list(catalog.CATEGORIES)), F.array_max("matched.strictness")
    )
    legal_ids = F.array_remove("ids", catalog.ORDINARY)
    return unpack(
        scanned,
        licenses=F.array_sort(F.array_distinct(F.array_compact("matched.license"))),
        license_category=F.coalesce(
            strictest_category,
            F.when(F.size(legal_ids) > 0, "unrecognised").otherwise("none"),
        ),
        license_sentences=legal_ids,
    )


def sentence_ids(text: Column) -> Column:
    """Return the ids of a text's legal sentences in order, with a placeholder for each prose sentence."""

    def classify_sentence(sentence: Column) -> Column:
        legal_ids = F.when(
            _has_legal_keyword(sentence), let(normalize(sentence), _identify_clauses)
        )
        is_prose = sentence.rlike(catalog.PROSE_PATTERN) & ~sentence.rlike(
            catalog.ATTRIBUTION_PATTERN
        )
        return F.coalesce(
            legal_ids, F.when(is_prose, F.lit([catalog.ORDINARY])), F.array()
        )

    sentences = F.split(
        F.regexp_replace(text, LICENSE_LINE_PATTERN, "$0\n"), SENTENCE_END_PATTERN
    )
    return F.when(
        _has_legal_keyword(text), F.flatten(F.transform(sentences, classify_sentence))
    ).otherwise(F.array())


def normalize(sentence: Column) -> Column:
    """Lowercase a sentence, strip punctuation and comment markers, replace synonyms, and pad each end with a space."""
    expanded = _apply_replacements(F.lower(sentence), catalog.MARKER_REPLACEMENTS)
    words = F.regexp_extract_all(
        expanded, F.lit(r"[\p{L}\p{N}]++(?:(?<=\d)\.\d++)?"), 0
    )
    return _apply_replacements(
        F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" ")),
        catalog.SYNONYM_REPLACEMENTS,
    )


def _apply_replacements(
    text: Column, replacements: Sequence[tuple[str, str]]
) -> Column:
    return reduce(
        lambda acc, replacement: F.regexp_replace(acc, *replacement), replacements, text
    )


def _has_legal_keyword(text: Column) -> Column:
    return let(
        F.lower(text),
        lambda lowered: reduce(
            operator.or_, map(lowered.contains, catalog.LEGAL_KEYWORDS)
        ),
    )


def _identify_clauses(sentence: Column) -> Column:
    """Return the ids of the clauses in a normalised sentence, ordered by position, or null if it is not legal text.

    Lists and headers can combine several clauses into one sentence.
    """

    def locate(text: Column, pattern: str) -> Column:
        return F.regexp_instr(text, F.lit(f" (?:{pattern}) "))

    def find_matches(text: Column, patterns: dict[str, str], offset: Column) -> Column:
        starts = F.array(*[locate(text, pattern) for pattern in patterns.values()])
        return F.zip_with(
            starts,
            F.lit(list(patterns)),
            lambda start, name: F.when(
                start > 0, F.struct((start + offset).alias("start"), name.alias("id"))
            ),
        )

    name_patterns = {
        f"grant:{name}": pattern for name, (pattern, _) in catalog.LICENSE_NAMES.items()
    }
    any_name_pattern = "|".join(name_patterns.values())

    def find_grants(start: Column) -> Column:
        def match_license_names(terms: Column) -> Column:
            canonical_terms = F.regexp_replace(
                terms, f"^ (?:{catalog.GRANT_PATTERN})(?= )", " under"
            )
            is_full_match = canonical_terms.rlike(
                f"^(?: (?:{any_name_pattern}|under|{catalog.FILLER_PATTERN})(?= ))*+ $"
            )
            return F.when(
                is_full_match,
                F.array_compact(find_matches(terms, name_patterns, start)),
            )

        has_valid_prefix = (start > 0) & F.left(sentence, start).rlike(
            f"^ {catalog.GRANT_PREFIX_PATTERN}$"
        )
        terms = F.regexp_replace(
            F.substr(sentence, start), f" {catalog.GRANT_SUFFIX_PATTERN}$", " "
        )
        return F.coalesce(
            F.when(has_valid_prefix, let(terms, match_license_names)), F.array()
        )

    def merge_with_clauses(grants: Column) -> Column:
        known_ids = F.sort_array(
            F.array_compact(
                F.concat(find_matches(sentence, catalog.CLAUSES, F.lit(0)), grants)
            )
        )["id"]
        has_rejected_grant = (F.size(grants) == 0) & (
            locate(sentence, catalog.GRANT_PATTERN) > 0
        )

        def flag_unknown(ids: Column) -> Column:
            has_unknown_terms = (has_rejected_grant | (F.size(ids) == 0)) & (
                locate(sentence, any_name_pattern) > 0
            )
            fallback_ids = F.when(
                locate(sentence, catalog.LEGAL_TERMS_PATTERN) > 0,
                F.lit([catalog.UNKNOWN]),
            )
            flagged_ids = F.when(
                has_unknown_terms, F.array_append(ids, catalog.UNKNOWN_TERMS)
            )
            return flagged_ids.when(F.size(ids) > 0, ids).otherwise(fallback_ids)

        return let(known_ids, flag_unknown)

    return let(
        let(locate(sentence, catalog.GRANT_PATTERN), find_grants), merge_with_clauses
    )


def _match_rules(ids: Column, rules: Sequence[catalog.LicenseRule]) -> Column:
    """Apply the rules in order and return those that match.

    Consecutive duplicate ids are collapsed first. Each matching rule replaces its sentences with a placeholder.
    """

    def apply_rule(state: Column, rule: Column) -> Column:
        remaining = F.regexp_replace(
            state["rest"], rule["pattern"], F.lit(f"<{catalog.USED}>")
        )
        next_state = F.struct(
            remaining.alias("rest"),
            F.array_append(state["matched"], rule).alias("matched"),
        )
        # Check for the substring first, which avoids compiling the regex for nearly every rule.
        is_match = state["rest"].contains(rule["opening"]) & F.regexp_like(
            state["rest"], rule["pattern"]
        )
        return F.when(is_match, next_state).otherwise(state)

    rules_schema = "array<struct<license: string, strictness: int, opening: string, pattern: string>>"
    rule_array = F.arrays_zip(
        F.lit([rule.license for rule in rules]),
        F.lit(
            [
                catalog.CATEGORIES.index(rule.category) if rule.category else None
                for rule in rules
            ]
        ),
        F.lit([f"<{rule.sentences[0]}>" for rule in rules]),
        F.lit(list(map(_sequence_pattern, rules))),
    ).cast(rules_schema)
    no_matches = F.array().cast(rules_schema)
    deduped_ids = F.filter(
        ids, lambda name, index: ~name.eqNullSafe(F.get(ids, index - 1))
    )
    initial_state = F.struct(
        F.format_string("<%s>", F.array_join(deduped_ids, "><")).alias("rest"),
        no_matches.alias("matched"),
    )
    has_legal_text = F.exists(ids, lambda name: name != catalog.ORDINARY)
    return (
        F.when(
            has_legal_text,
            F.aggregate(rule_array, initial_state, apply_rule)["matched"],
        )
        .otherwise(no_matches)
        .alias("matched")
    )


def _sequence_pattern(rule: catalog.LicenseRule) -> str:
    """Convert a rule to a regular expression over sentence ids in angle brackets."""
    separator = (
        ""
        if rule.adjacent or catalog.GAP in rule.sentences
        else f"(?:<{catalog.ORDINARY}>)?"
    )
    return separator.join(
        "[^#]*?" if name == catalog.GAP else re.escape(f"<{name}>")
        for name in rule.sentences
    )
