"""Tests for removing boilerplate lines that appear on many sites."""

import pytest

from tablemill.llm.boilerplate import remove_boilerplate, find_boilerplate_lines
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    SHARED_TEXT,
    documents,
    replace_words,
    prose,
)

PAGES = [
    (1, "Cookies\nOwn one\n\nHouse style\nCookies", "a"),
    (2, "House style\n Cookies\r\n", "a"),
    (3, "House style\nTwo sites", "a"),
    (4, "Cookies", "b"),
    (5, "Two sites\n\nCookies\ncookies", None),
    (6, "Two sites\n", None),
]


@pytest.mark.parametrize("keep_first", [False, True])
def test_removes_only_lines_meeting_distinct_site_threshold(spark, keep_first):
    docs = documents(spark, PAGES, ", source string")
    cleaned = remove_boilerplate(docs, 3, keep_first)
    assert cleaned.columns == [*docs.columns, "n_removed_lines"]
    expected = [
        (
            (1, "Cookies\nOwn one\n\nHouse style", 1)
            if keep_first
            else (1, "Own one\n\nHouse style", 2)
        ),
        (2, "House style\n", 1),
        (3, "House style\nTwo sites", 0),
        (4, "", 1),
        (5, "Two sites\n\ncookies", 1),
        (6, "Two sites\n", 0),
    ]
    assert_rows(cleaned.select("doc_id", "text", "n_removed_lines"), expected)


def test_uses_exact_counts_when_sketch_estimate_is_near_threshold(spark):
    occurrences = spark.range(1, 900).selectExpr(
        "id AS line", "explode(sequence(1, 2 * id)) AS copy"
    )
    boilerplate = find_boilerplate_lines(
        occurrences.selectExpr("line", "xxhash64(line, copy % line) AS site"),
        300,
        sketch_bits=8,
    )
    rows = boilerplate.collect()
    assert sorted(row.line for row in rows) == list(range(300, 900))
    assert all(row.sites == row.line for row in rows if row.exact)
    assert not any(row.exact for row in rows if row.line > 600)
    assert any(row.sites != row.line for row in rows)


@pytest.mark.parametrize("spare_near_copies", [False, True])
def test_removes_only_boilerplate_from_mirrored_articles(spark, spare_near_copies):
    mirrored = f"{prose(1, 30)}\n{prose(2, 30)}"
    opening = prose(3, 200)
    body = prose(4, 200)
    texts = [mirrored] * 12 + [
        f"{opening}\n{replace_words(body, n)}" for n in range(12)
    ]
    texts += [prose(n + 9, 9) for n in range(30)]
    docs = documents(
        spark,
        [(n, f"{text}\nCookies", f"site{n}") for n, text in enumerate(texts)],
        ", source string",
    )
    expected = (
        texts
        if spare_near_copies
        else [text.removeprefix(f"{opening}\n") for text in texts]
    )
    cleaned = remove_boilerplate(docs, spare_near_copies=spare_near_copies)
    assert_rows(cleaned.select("doc_id", "text"), enumerate(expected))


@pytest.mark.parametrize("keep_first", [False, True])
def test_handles_edge_case_rows(spark, keep_first):
    quoting_rows = [(9, f"{SHARED_TEXT}\nnine"), (10, f"ten\n{SHARED_TEXT}")]
    docs = documents(
        spark,
        [(*row, str(row[0])) for row in EDGE_CASE_DOCS + quoting_rows],
        ", source string",
    )
    expected = [
        (
            (i, "", 1)
            if text == SHARED_TEXT and not (keep_first and i == 6)
            else (i, text, 0)
        )
        for i, text in EDGE_CASE_DOCS
    ]
    cleaned = remove_boilerplate(docs, 3, keep_first).select(
        "doc_id", "text", "n_removed_lines"
    )
    assert_rows(cleaned, [*expected, (9, "nine", 1), (10, "ten", 1)])
    assert remove_boilerplate(docs.limit(0), keep_first=keep_first).isEmpty()
