"""Tests for each operator on a synthetic 10 MB text, with the content to detect placed at the very end."""

import hashlib
import random

import pytest

from tablemill.llm import jobs
from tablemill.llm.tables import SCHEMAS
from tablemill.sources.tables import from_rows
from tests.llm.corpus import prose

WORDS = random.Random(0).choices(prose("vocabulary", 5000).split(" "), k=1_500_000)
QUESTION = prose("question", 30)
FOOTER = "Released under the MIT License."
ENDING = f"{QUESTION} token=made-up-value {' '.join(f'zzzzzzz{n // 25 * 'y'} {n}' for n in range(30))}\n{FOOTER}"
TEXT = f"{' '.join(WORDS)} {ENDING}"
N_WORDS = len(TEXT.split())
N_BYTES = len(TEXT.encode())

EXPECTED = {
    jobs.quality_ledger: f"n_words = {N_WORDS} AND n_lines = 2 AND kept",
    jobs.repeated_passages: f"n_bytes = {N_BYTES} AND n_removed = {len(QUESTION.encode())}",
    jobs.near_duplicate_classes: f"n_shingles = {N_WORDS - 4}",
    jobs.boilerplate_removal: f"octet_length(text) = {N_BYTES - len(FOOTER) - 1}",
    jobs.language_model_scores: f"n_known = {N_WORDS + 1} AND score > base_score",
    jobs.benchmark_contamination: f"get(matches, 0).start = {len(WORDS)}",
    jobs.page_archive: f"payload_digest = '{hashlib.sha1(TEXT.encode()).hexdigest()}'",
    jobs.piece_encoding: f"decoded_sha256 = '{hashlib.sha256(TEXT.encode()).hexdigest()}'",
    jobs.shard_assignment: f"size = {N_BYTES + 1}",
    jobs.license_scan: "doc_id = 1 AND licenses = array('MIT')",
    jobs.secret_scan: f"spans = 'assign:{TEXT.index('token=')}:{TEXT.index('-value') + 6}'",
    jobs.spelling_variants: "word = 'zzzzzzzy' AND form = 'zzzzzzz'",
    jobs.token_alignment: f"n_groups >= {N_WORDS} AND n_links = n_a + n_b - n_groups",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = {1: TEXT, 0: QUESTION} | {
        -n: f"{prose(n, 12)}\n{FOOTER}" for n in range(1, 10)
    }
    documents = [
        (doc_id, text, "en", f"site{doc_id}", len(text))
        for doc_id, text in texts.items()
    ]
    tables = {
        "documents": documents,
        "benchmark": [(1, QUESTION)],
        "pages": [(1, "https://example.org/", TEXT)],
    }
    path = tmp_path_factory.mktemp("long")
    for name, rows in tables.items():
        from_rows(spark, rows, SCHEMAS[name]).coalesce(2).write.parquet(
            f"{path}/{name}.parquet"
        )
    return str(path)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_processes_10_mb_text_without_truncation(spark, folder, job):
    assert N_BYTES > 10_000_000
    assert job(spark, folder).filter(EXPECTED[job]).count() == 1
