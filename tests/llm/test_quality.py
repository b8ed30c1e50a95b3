"""Tests for quality metrics, filtering policies and rule ablations."""

import random

import pytest

from tablemill.llm import quality
from tablemill.sources.tables import from_rows
from tests.compare import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_DOCS, documents, prose

BASE_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
PASSING_TEXT = prose(0, 60)

# Each text is constructed to fail exactly one rule.
FAILING_TEXTS = {
    "too_short": prose(0, 9),
    "repetitive": f"{PASSING_TEXT} {prose(0, 8)}",
    "symbols": PASSING_TEXT.replace(" ", "# "),
    "repeated_lines": PASSING_TEXT
    + "".join(f"\nsee also\n{prose(n, 3)}" for n in range(1, 6)),
    "word_length": " ".join(prose(n, 5).replace(" ", "") for n in range(12)),
    "shouting": PASSING_TEXT.upper(),
    "few_letters": f"{PASSING_TEXT} {' '.join(map(str, range(100, 150)))}",
    "trailing_off": f"{PASSING_TEXT}... ",
    "bullet_list": f"• {PASSING_TEXT}",
    "short_lines": PASSING_TEXT.replace(" ", "\n"),
    "abusive": f"Idiots! {PASSING_TEXT}, you moron.",
}


def test_metrics_match_brute_force_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "b ",
        "A\t",
        "\n",
        "a b\n",
        "|#\r",
        "é\N{NO-BREAK SPACE}",
        "\x1c",
        "\v",
    ]
    rows = EDGE_CASE_DOCS + [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 60)))) for n in range(300)
    ]
    metrics = quality.compute_quality_metrics(documents(spark, rows))
    assert_rows(
        metrics.select("doc_id", *BASE_METRICS),
        [(doc_id, *brute_force.measurements(text)) for doc_id, text in rows],
    )


def test_each_rule_sets_its_own_bit(spark):
    assert list(FAILING_TEXTS) == list(quality.RULES)
    passing = [
        PASSING_TEXT,
        prose(0, 10),
        f"{prose(0, 45)} {prose(0, 5)}",
        f"Take out the trash. {PASSING_TEXT} Scumble, oxymoron.",
    ]
    rows = [
        *enumerate(FAILING_TEXTS.values()),
        (0, None),
        (0, ""),
        *((-1, text) for text in passing),
    ]
    metrics = quality.compute_quality_metrics(documents(spark, rows))
    assert_rows(
        metrics.select("doc_id", "failed_bits"),
        [(bit, 1 << bit if bit >= 0 else 0) for bit, _ in rows],
    )


def test_bullet_and_ellipsis_counts_ignore_whitespace_padding(spark):
    lines = [
        "- first point...",
        "• second point…",
        "-no bullet..",
        "not... at - the end\N{LINE SEPARATOR}",
        "* 🎬...",
    ]
    rows = [
        (size, "\n".join(f"{' ' * size}{line}{' \t\r' * size}" for line in lines))
        for size in (0, 6, 7, 5000)
    ]
    metrics = quality.compute_quality_metrics(documents(spark, rows))
    assert_rows(
        metrics.select("n_bullet_lines", "n_ellipsis_lines"), [(3, 3)] * len(rows)
    )


@pytest.fixture
def ledger(spark):
    failures = [
        "",
        "",
        "symbols",
        "symbols shouting",
        "abusive",
        "bullet_list",
        "bullet_list short_lines",
    ]
    rows = [
        (n, 10 * n, quality.rule_bitmask(rules.split()))
        for n, rules in enumerate(failures)
    ]
    return from_rows(spark, rows, "doc_id int, n_words bigint, failed_bits bigint")


@pytest.mark.parametrize(
    "policy, kept", list(zip(quality.POLICIES, [range(7), [0, 1, 4, 5], [0, 1, 5]]))
)
def test_policies_depend_only_on_failure_bitmask(ledger, policy, kept):
    retained = (
        quality.apply_policy(ledger, policy)
        .filter("kept")
        .select("doc_id", "policy_version")
    )
    assert_rows(retained, [(doc_id, policy.version) for doc_id in kept])


def test_default_policy_ignores_abusive_word_list(ledger):
    assert quality.apply_policy(ledger).filter("doc_id = 4").first().kept


def test_ablations_report_marginal_effect_of_each_rule(ledger):
    ablations = (
        quality.compute_ablations(ledger)
        .filter("policy_version = 2 AND docs_failing > 0")
        .drop("policy_version")
    )
    expected = [
        ("symbols", 4, 2, 1, 20, 0, []),
        ("shouting", 4, 1, 0, 0, 0, ["symbols"]),
        ("abusive", 4, 1, 0, 0, 1, []),
        ("bullet_list", 4, 2, 1, 60, 1, []),
        ("short_lines", 4, 1, 1, 60, 0, ["bullet_list"]),
    ]
    assert_rows(ablations, expected)


def test_filtering_preserves_input_columns(spark):
    docs = documents(
        spark,
        [
            (1, PASSING_TEXT, False),
            (1, PASSING_TEXT, False),
            (None, PASSING_TEXT, None),
            (2, None, True),
        ],
        ", kept boolean",
    )
    filtered = quality.keep_good(docs)
    assert filtered.columns == docs.columns
    assert_rows(filtered, docs.filter("text IS NOT NULL").collect())
    assert quality.keep_good(docs.limit(0)).isEmpty()
    assert quality.compute_ablations(
        quality.compute_quality_metrics(docs.limit(0))
    ).isEmpty()
