"""Tests for SimHash fingerprints, multi-index search and benchmark contamination detection."""

import random

import pytest
from pyspark.sql import functions as F

from tablemill.llm import decontamination, simhash
from tablemill.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tablemill.sources.tables import from_rows
from tests.compare import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    LONG_TEXT,
    SHARED_TEXT,
    documents,
    replace_words,
    prose,
    with_conflicting_columns,
)


def benchmark(spark, rows):
    return with_conflicting_columns(
        from_rows(spark, rows, "item_id bigint, text string")
    )


def collect_similarities(report):
    return {
        (row.doc_id, match.item_id): match.similarity
        for row in report.collect()
        for match in row.matches
    }


def to_signed_int64(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("sizes", [(1, 2, 9, 127), (9, 128, 270)])
def test_fingerprints_equal_bitwise_majority_of_word_hashes(spark, sizes):
    words = prose(0, 140).split(" ") + ["same"] * 130
    df = from_rows(
        spark,
        [(size, size, words) for size in sizes],
        "row int, size int, words array<string>",
    )
    hashes = df.select(F.transform("words", lambda word: F.xxhash64(word))).first()[0]
    expected = [
        (
            size,
            start,
            to_signed_int64(
                sum(
                    1 << bit
                    for bit in range(64)
                    if 2 * sum(h >> bit & 1 for h in window) > size
                )
            ),
        )
        for size in sizes
        for start, window in enumerate(brute_force.sliding_windows(hashes, size))
    ]
    assert_rows(simhash.window_fingerprints(df, ["row"], max(sizes)), expected)


@pytest.mark.parametrize("radius", [3, 7, 14])
def test_multi_index_returns_exactly_the_pairs_within_hamming_radius(spark, radius):
    rng = random.Random(radius)
    targets = [rng.getrandbits(64) for _ in range(300)]
    probes = [
        t ^ sum(1 << bit for bit in rng.sample(range(64), n))
        for t in targets
        for n in (0, radius, radius + 1)
    ]
    input_dfs = [
        from_rows(
            spark,
            [(0, to_signed_int64(value)) for value in values],
            f"length int, {name} bigint",
        )
        for name, values in (("fingerprint", probes), ("target", targets))
    ]
    expected = [
        (0, to_signed_int64(p), to_signed_int64(t))
        for p in probes
        for t in targets
        if (p ^ t).bit_count() <= radius
    ]
    assert_rows(
        simhash.within_radius(*input_dfs, "length", radius, len(targets)), expected
    )


def test_fingerprints_detect_verbatim_copies_at_any_length_and_offset(spark):
    items = [
        (length, prose(f"item {length}", length))
        for length in (1, 2, 4, 5, 9, 10, 14, 70, 94, 400)
    ]
    rows = [
        (
            100 * length + offset,
            f"{prose(offset, offset)} {text.upper()}!\n{prose(length, offset % 3)}",
        )
        for length, text in items
        for offset in range(17)
    ]
    report = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert_rows(
        report,
        [
            (n, True, [n // 100], [(n // 100, n % 100, 1.0, "fingerprint")])
            for n, _ in rows
        ],
    )


def test_verbatim_copy_is_missed_without_fingerprint_search(spark, monkeypatch):
    original_within_radius = simhash.within_radius
    monkeypatch.setattr(
        simhash, "within_radius", lambda *args: original_within_radius(*args).limit(0)
    )
    docs = documents(spark, [(1, f"{prose(1, 9)} {SHARED_TEXT} {prose(2, 9)}")])
    assert (
        collect_similarities(
            find_contamination(docs, benchmark(spark, [(1, SHARED_TEXT)]))
        )
        == {}
    )


def test_edited_copies_match_brute_force_with_high_fingerprint_recall(spark):
    rng = random.Random(0)
    items = [(n, prose(f"item {n}", n)) for n in range(15, 61)]
    copies = [
        replace_words(text, *rng.sample(range(n), n_edits))
        for n, text in items
        for n_edits in (1, 1, 2, 6)
    ]
    rows = [
        (n, f"{prose(n, rng.randint(0, 30))} {copy} {prose(-n, 9)}")
        for n, copy in enumerate(copies)
    ]
    expected = brute_force.contamination(rows, items)
    # The low limit forces the prefilter to be distributed in several chunks.
    report = find_contamination(
        documents(spark, rows),
        benchmark(spark, items),
        MatchConfig(index_entries=1_000),
    )
    assert len(expected) >= 160 and collect_similarities(report) == pytest.approx(
        expected
    )
    fingerprint_report = find_contamination(
        documents(spark, rows),
        benchmark(spark, items),
        MatchConfig(partial_copies=False),
    )
    fingerprint_matches = report.selectExpr("doc_id", "inline(matches)").filter(
        "found_by = 'fingerprint'"
    )
    assert_rows(
        fingerprint_matches.select("doc_id", "item_id"),
        detected := collect_similarities(fingerprint_report),
    )
    assert len(detected) >= 0.95 * len(expected)


def test_detects_edited_and_partial_copies_of_short_and_long_items(spark):
    items, copies = [
        (length, prose(f"item {length}", length)) for length in (16, 17, 25, 38, 60)
    ], []
    for length, text in items:
        words, middle, partial_len = text.split(" "), length // 2, 3 * length // 4
        copies += [
            (length, replace_words(text, position)) for position in range(length)
        ]
        copies += [
            (length, replace_words(text, position, (position + middle) % length))
            for position in range(length)
        ]
        inserted, deleted = [*words[:middle], "new", *words[middle:]], words[
            :middle
        ] + words[middle + 1 :]
        copies += [
            (length, " ".join(copy))
            for copy in (inserted, deleted, words[:partial_len], words[-partial_len:])
        ]
        copies += [
            (None, " ".join(copy))
            for copy in (words[:5], words[:middle], reversed(words))
        ]
    padded = [
        (item_id, f"{prose(0, pad)} {copy} {prose(1, pad)}")
        for item_id, copy in copies
        for pad in (0, 23)
    ]
    docs = documents(spark, [(n, text) for n, (_, text) in enumerate(padded)])
    report = find_contamination(docs, benchmark(spark, items)).select(
        "doc_id", "item_ids"
    )
    assert_rows(
        report,
        [(n, [item_id] if item_id else []) for n, (item_id, _) in enumerate(padded)],
    )
    clean = drop_contaminated(docs, benchmark(spark, items)).select("doc_id")
    assert_rows(clean, [(n,) for n, (item_id, _) in enumerate(padded) if not item_id])


def test_shared_item_template_is_not_flagged_as_contamination(spark):
    template = prose("template", 50)
    items = [(n, f"{template} {prose(n, 5)}") for n in range(10)]
    docs = documents(spark, [(1, f"{template} {prose('other', 5)}"), (2, items[3][1])])
    assert collect_similarities(find_contamination(docs, benchmark(spark, items))) == {
        (2, 3): 1.0
    }


def test_common_phrase_does_not_inflate_candidate_count(spark, monkeypatch):
    items = [
        (n, f"Which of the following is {prose(f'item {n}', 12)}?") for n in range(1000)
    ]
    rows = [
        (n, f"{prose(n, 20)} which of the following is {prose(-n, 20)}")
        for n in range(1, 1000)
    ]
    verify = decontamination._best_copies
    candidate_counts = []

    def count_and_verify(candidates, *args):
        candidate_counts.append(candidates.count())
        return verify(candidates, *args)

    monkeypatch.setattr(decontamination, "_best_copies", count_and_verify)
    report = find_contamination(
        documents(spark, [*rows, (0, items[7][1])]), benchmark(spark, items)
    )
    assert collect_similarities(report) == {(0, 7): 1.0} and candidate_counts[0] < 50


def test_handles_edge_case_rows(spark):
    question = "下列哪一项是光合作用的主要产物？"
    suffix = " ".join(LONG_TEXT.split(" ")[-60:])
    rows = [*EDGE_CASE_DOCS, (9, f"今天的作业是{question[:-1]}请大家认真回答")]
    texts = [SHARED_TEXT, SHARED_TEXT, SHARED_TEXT, suffix, None, "", "one", question]
    docs = documents(spark, rows)
    items = benchmark(spark, zip([1, 1, None, 2, 3, 4, 5, 6], texts))
    item_ids_by_text = {
        SHARED_TEXT: [None, 1],
        LONG_TEXT: [2],
        "one": [5],
        rows[-1][1]: [6],
    }
    item_ids_by_text[LONG_TEXT] += [5] * ("one" in LONG_TEXT.split(" "))
    expected = [
        (doc_id, text in item_ids_by_text, item_ids_by_text.get(text, []))
        for doc_id, text in rows
    ]
    assert_rows(find_contamination(docs, items).drop("matches"), expected)

    clean = drop_contaminated(docs, items)
    assert clean.columns == docs.columns
    assert_rows(
        clean.select("doc_id", "text"),
        [row for row in rows if row[1] not in item_ids_by_text],
    )
    assert drop_contaminated(docs, items.limit(0)).count() == len(rows)
    assert find_contamination(docs.limit(0), items).isEmpty()
