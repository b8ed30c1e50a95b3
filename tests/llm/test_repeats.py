"""Tests for suffix sorting and exact substring deduplication."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablemill.llm.byte_windows import first_occurrence_mask, window_hashes
from tablemill.llm.repeats import remove_duplicate_substrings
from tablemill.llm.suffix_array import bucket_pointers
from tests.compare import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_DOCS, LONG_TEXT, SHARED_TEXT, documents, prose


def expected_rows(rows, window):
    results = brute_force.remove_repeated_spans(rows, window)
    return [
        (doc_id, len((text or "").encode()), *results[doc_id]) for doc_id, text in rows
    ]


@given(st.text("ab", min_size=1, max_size=300), st.integers(1, 120))
def test_bucket_pointers_match_suffix_array_positions(text, depth):
    prefixes = [text[start : start + depth] for start in range(len(text))]
    sorted_prefixes = sorted(prefixes)
    assert bucket_pointers(text.encode(), depth).tolist() == [
        sorted_prefixes.index(prefix) for prefix in prefixes
    ]


@given(
    st.text("a\0", min_size=40, max_size=300), st.integers(1, 40), st.integers(0, 30)
)
def test_hashes_identify_first_occurrence_of_each_window(text, window, num_seen):
    windows = [text[start : start + window] for start in range(len(text) - window + 1)]
    hashes = window_hashes(text.encode(), window, np.arange(len(windows)))
    expected = [
        windows.index(content) == start for start, content in enumerate(windows)
    ]
    assert (
        first_occurrence_mask(hashes[:, num_seen:], hashes[:, :num_seen]).tolist()
        == expected[num_seen:]
    )


@pytest.mark.parametrize(
    "window, bucket_bytes", [(5, 1 << 19), (12, 1 << 19), (12, 40), (30, 300)]
)
def test_deduplication_matches_brute_force_on_small_alphabet(
    spark, configure, window, bucket_bytes
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = random.Random(window)
    rows = [
        (
            n,
            "".join(
                rng.choices(["a", "ab" * 4, "é", "abaabaaab"], k=rng.randint(0, 40))
            ),
        )
        for n in range(80)
    ]
    result_df = remove_duplicate_substrings(
        documents(spark, rows), window, bucket_bytes=bucket_bytes
    )
    assert_rows(result_df, expected_rows(rows, window))


@pytest.mark.parametrize("bucket_bytes", [1 << 19, 1000])
def test_span_boundaries_are_exact_on_heavily_duplicated_corpus(spark, bucket_bytes):
    base_text = prose(1, 60).replace("é", "e")
    texts = [
        base_text,
        f"<{base_text[:99]}>",
        f"<{base_text[5:105]}>",
        base_text[:60],
        base_text[60:120],
        "z" * 105,
        "qw" * 50_000,
    ]
    texts += [LONG_TEXT, LONG_TEXT[30_000:70_000], *[SHARED_TEXT] * 30]
    texts += [
        f"{prose(n, 20)} {SHARED_TEXT} {prose(f'after {n}', 9)}" for n in range(2, 32)
    ]
    rows = list(enumerate(texts))
    assert_rows(
        remove_duplicate_substrings(documents(spark, rows), bucket_bytes=bucket_bytes),
        expected_rows(rows, 100),
    )


def test_handles_edge_case_documents(spark):
    expected = []
    for doc_id, text in EDGE_CASE_DOCS:
        size = len((text or "").encode())
        single_doc_result = expected_rows([(0, text)], 100)[0][1:]
        expected.append(
            (doc_id, size, [(0, size)], b"")
            if text == SHARED_TEXT and doc_id != 6
            else (doc_id, *single_doc_result)
        )
    assert_rows(remove_duplicate_substrings(documents(spark, EDGE_CASE_DOCS)), expected)
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()


def test_shared_substring_is_kept_once_across_duplicate_doc_ids(spark):
    result_df = remove_duplicate_substrings(
        documents(spark, [(1, f"<{SHARED_TEXT}"), (1, f">{SHARED_TEXT}")])
    )
    assert sorted(len(row.kept) for row in result_df.collect()) == [
        1,
        len(SHARED_TEXT.encode()) + 1,
    ]
