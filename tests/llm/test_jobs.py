"""Tests for each corpus job on the sample tables, against a brute-force implementation or reference library."""

import hashlib
import os
import zlib
from collections import Counter, defaultdict
from itertools import product

import pyarrow.parquet as pq
import pytest
import xxhash
from sentencepiece import SentencePieceProcessor

from tablemill import cli
from tablemill.llm import jobs, quality
from tablemill.llm.pieces import DEFAULT_MODEL_FILE
from tests.compare import assert_rows
from tests.llm import brute_force


def stored(folder, table_name, *columns):
    return list(
        zip(
            *pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def docs(sample_dir):
    return stored(sample_dir, "documents", "doc_id", "text")


def test_quality_ledger_matches_brute_force_and_agrees_with_labels(
    spark, sample_dir, docs
):
    ledger = jobs.quality_ledger(spark, sample_dir)
    metrics = [(doc_id, *brute_force.measurements(text)) for doc_id, text in docs]
    assert_rows(
        ledger.select(ledger.columns[:7]),
        [(*row, row[1] < 10 or 5 * row[5] > row[1]) for row in metrics],
    )

    rows_by_id = {row.doc_id: row for row in ledger.collect()}
    assert not any(row.kept and row.base_failed for row in rows_by_id.values())
    labels = stored(sample_dir, "labels", "doc_id", "quality", "toxic")
    clean = [
        rows_by_id[doc_id]
        for doc_id, is_good, is_toxic in labels
        if is_good and not is_toxic
    ]
    low_quality = [rows_by_id[doc_id] for doc_id, is_good, _ in labels if not is_good]
    assert sum(row.kept or row.base_failed for row in clean) >= 0.99 * len(clean)
    assert sum(row.kept for row in low_quality) <= 0.05 * len(low_quality)


def test_quality_ablations_match_per_document_reevaluation(spark, sample_dir, tmp_path):
    def passes(policy, failed):
        return (
            failed.isdisjoint(policy.fatal)
            and len(failed & set(policy.minor)) <= policy.tolerance
        )

    report = jobs.quality_ablations(spark, sample_dir, str(tmp_path))
    expected = []
    ledger = (
        spark.read.parquet(f"{tmp_path}/ledger")
        .select("failed_bits", "n_words")
        .collect()
    )
    rows = [
        ({rule for bit, rule in enumerate(quality.RULES) if bits >> bit & 1}, n_words)
        for bits, n_words in ledger
    ]
    for policy, rule in product(quality.POLICIES, quality.RULES):
        retained = [failed for failed, _ in rows if passes(policy, failed)]
        recovered = [
            n_words
            for failed, n_words in rows
            if passes(policy, failed - {rule}) and not passes(policy, failed)
        ]
        n_failing = sum(rule in failed for failed, _ in rows)
        n_retained_failing = sum(rule in failed for failed in retained)
        expected.append(
            (
                policy.version,
                rule,
                len(retained),
                n_failing,
                len(recovered),
                sum(recovered),
                n_retained_failing,
            )
        )
    assert_rows(report.drop("implies"), expected)


def test_repeated_passages(spark, sample_dir, docs):
    expected = []
    for doc_id, (spans, deduplicated) in brute_force.remove_repeated_spans(
        docs, 100
    ).items():
        n_removed = sum(stop - start for start, stop in spans)
        expected.append(
            (
                doc_id,
                len(deduplicated) + n_removed,
                n_removed,
                len(spans),
                sha256(deduplicated),
                spans,
            )
        )
    assert_rows(jobs.repeated_passages(spark, sample_dir), expected)


def test_near_duplicate_classes(spark, sample_dir, docs):
    assert_rows(
        jobs.near_duplicate_classes(spark, sample_dir),
        brute_force.near_duplicates(docs),
    )


def test_boilerplate_removal(spark, sample_dir):
    rows = stored(sample_dir, "documents", "doc_id", "source", "text")
    sites_by_line = defaultdict(set)
    for text, source in {
        text: source for _, source, text in sorted(rows, reverse=True)
    }.items():
        for line in filter(str.strip, text.split("\n")):
            sites_by_line[line.strip()].add(source)
    expected = []
    for doc_id, source, text in rows:
        retained_lines = [
            line for line in text.split("\n") if len(sites_by_line[line.strip()]) < 10
        ]
        expected.append(
            (
                doc_id,
                source,
                "\n".join(retained_lines),
                text.count("\n") + 1 - len(retained_lines),
            )
        )
    assert any(row[3] for row in expected)
    assert_rows(jobs.boilerplate_removal(spark, sample_dir), expected)


def test_language_model_scores_match_reference_and_beat_unigrams_on_held_out_texts(
    spark, sample_dir, docs
):
    held_out = {
        doc_id for doc_id, _ in docs if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    model = brute_force.BackoffModel(
        text for doc_id, text in docs if doc_id not in held_out
    )
    scores = {doc_id: model.score(text) for doc_id, text in docs}
    expected = [
        (doc_id, doc_id in held_out, *row[:2], model.tokens, *row[2:])
        for doc_id, row in scores.items()
    ]
    assert_rows(
        jobs.language_model_scores(spark, sample_dir).drop("perplexity"), expected
    )
    assert sum(scores[doc_id][3] - scores[doc_id][2] for doc_id in held_out) > 0


def test_benchmark_contamination(spark, sample_dir, docs):
    rows = jobs.benchmark_contamination(spark, sample_dir).collect()
    expected = brute_force.contamination(
        docs, stored(sample_dir, "benchmark", "item_id", "text")
    )
    assert expected and len(rows) == len(docs)
    actual = {
        (row.doc_id, match.item_id): match.similarity
        for row in rows
        for match in row.matches
    }
    assert actual == pytest.approx(expected)
    assert {row.doc_id for row in rows if row.contaminated} == {
        doc_id for doc_id, _ in expected
    }


def test_page_archive(spark, sample_dir):
    expected = [
        (
            page_id,
            len(html.encode()),
            hashlib.sha1(html.encode()).hexdigest(),
            "response",
            None,
            url,
        )
        for page_id, url, html in stored(sample_dir, "pages", "page_id", "url", "html")
    ]
    assert_rows(jobs.page_archive(spark, sample_dir), expected)


def test_piece_encoding(spark, sample_dir, docs):
    processor = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    )
    expected = []
    for doc_id, text in docs:
        ids = processor.encode(text, add_eos=True)
        digests = sha256(" ".join(map(str, ids)).encode()), sha256(
            processor.decode(ids).encode()
        )
        expected.append((doc_id, len(ids), *digests, len(text.encode())))
    assert_rows(jobs.piece_encoding(spark, sample_dir), expected)


def test_shard_assignment(spark, sample_dir, docs):
    assigned = jobs.shard_assignment(spark, sample_dir)
    assert assigned.dtypes[1:] == [
        ("size", "bigint"),
        ("text_crc32", "bigint"),
        ("law", "string"),
        ("shard", "int"),
        ("slot", "bigint"),
        ("grown_shard", "int"),
    ]
    keys = {doc_id: xxhash.xxh64_intdigest(str(doc_id), seed=42) for doc_id, _ in docs}
    expected, shard_sizes = [], Counter()
    for doc_id, text in sorted(docs, key=lambda doc: keys[doc[0]] ^ 1 << 63):
        shard, new_shard = (
            brute_force.jump_hash(keys[doc_id], n_shards) for n_shards in (16, 17)
        )
        expected.append(
            (
                doc_id,
                len(text.encode()) + 1,
                zlib.crc32(text.encode()),
                "key",
                shard,
                shard_sizes[shard],
                new_shard,
            )
        )
        shard_sizes[shard] += 1
    assert len(shard_sizes) == 16 and all(row[-1] in (row[-3], 16) for row in expected)
    assert_rows(assigned, expected)


def test_license_scan(spark, sample_dir, docs):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    expected = [
        (doc_id, [name for notice, name in notices.items() if notice in text])
        for doc_id, text in docs
    ]
    assert_rows(
        jobs.license_scan(spark, sample_dir).select("doc_id", "licenses"), expected
    )


def test_cli_lists_and_runs_jobs(spark, sample_dir, docs, tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"], [jobs])
    assert "near_duplicate_classes" in capsys.readouterr().out
    cli.main(
        [
            "shard_assignment",
            sample_dir,
            "--shards",
            "3",
            "--save",
            f"{tmp_path}/shards",
        ],
        [jobs],
    )
    assert spark.read.parquet(f"{tmp_path}/shards").filter("shard < 3").count() == len(
        docs
    )
