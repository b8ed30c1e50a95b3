"""Tests for secret scanning and redaction. All keys, passwords and digests are synthetic."""

import base64
import hashlib
import os
import random
import uuid
from string import ascii_letters, ascii_uppercase, digits

import pytest
from tokenizers import Tokenizer

from tablemill.llm import jobs
from tablemill.llm.secrets import RANDOM, EfficiencyTest, redact_secrets, scan_secrets
from tests.compare import assert_rows
from tests.data import read_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_DOCS, documents

KEY = "zQ8vX2kLp9WfT4rB7yNc1HsD"
ALPHABETS = [
    ascii_letters + digits + "+/",
    ascii_letters + digits,
    ascii_uppercase + "234567",
]


@pytest.fixture(scope="module")
def efficiency():
    return EfficiencyTest.load()


def collect_secret_spans(spark, efficiency, texts):
    rows = (
        scan_secrets(documents(spark, enumerate(texts)), efficiency)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(secret.kind, secret.start, secret.stop) for secret in row.secrets]
        for row in rows
    ]


def test_pattern_detection_matches_brute_force_on_near_misses(spark, efficiency):
    parts = [
        "token",
        "toKen",
        "to\N{KELVIN SIGN}en",
        "API_KEY",
        "apikey",
        "passwd",
        "=",
        "=",
        ":",
        " ",
        "\t",
        '"',
        "'",
    ]
    parts += ["AKIA", "ABCD1234", "0123456789ab", "abcde", "é", "🎬", "\n"]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(parts, k=rng.randint(0, 150))) for _ in range(1500)
    ] + ["token=token: abcdefgh"]
    expected = list(map(brute_force.announced_secrets, texts))
    assert {span[0] for spans in expected for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    actual = collect_secret_spans(spark, efficiency, texts)
    assert [
        [span for span in spans if span[0] != RANDOM] for spans in actual
    ] == expected


@pytest.mark.parametrize("alphabet", ALPHABETS)
def test_detects_random_keys_without_keywords(spark, efficiency, alphabet):
    rng = random.Random(alphabet)
    prefixes = ["", "sk_", "xb-"]
    keys = [
        rng.choice(prefixes) + "".join(rng.choices(alphabet, k=rng.randint(24, 60)))
        for _ in range(500)
    ]
    actual = collect_secret_spans(
        spark, efficiency, [f"Café: ({key})." for key in keys]
    )
    assert sum(
        spans == [(RANDOM, 7, 7 + len(key))] for key, spans in zip(keys, actual)
    ) >= 0.98 * len(keys)


def test_ignores_digests_identifiers_and_long_words(spark, efficiency):
    digests = [
        hashlib.new(name, b"sample")
        for name in ("md5", "sha1", "sha224", "sha256", "sha384", "sha512")
    ]
    allowlisted = [digest.hexdigest().upper() for digest in digests] + [
        str(uuid.UUID(bytes=digests[0].digest()))
    ]
    allowlisted += [
        f"sha512-{base64.b64encode(digests[-1].digest()).decode()}",
        "01HZX3K9QW7R5T2V8B4N6M0PJC",
    ]
    words = [
        "AbstractSingletonProxyFactoryBean",
        "x86_64-pc-linux-gnu-gcc",
        "/usr/lib/jvm/jdk-17/bin/jshell",
    ]
    words += [
        "Donaudampfschifffahrtsgesellschaft",
        "RECHTSSCHUTZVERSICHERUNG",
        "=" * 40,
        "zq" * 20,
    ]
    assert collect_secret_spans(spark, efficiency, allowlisted + words) == [[]] * len(
        allowlisted + words
    )
    unfiltered_spans = collect_secret_spans(
        spark, EfficiencyTest.load(harmless=()), allowlisted
    )
    assert sum(map(len, unfiltered_spans)) >= len(allowlisted) - 1


def test_token_efficiency_ratio_matches_reference_tokenizer(spark, efficiency):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    actual = (
        scan_secrets(documents(spark, [(1, f"{KEY} password: sunshine")]), efficiency)
        .first()
        .secrets
    )
    ratios = [
        len(value) / len(tokenizer.encode(value).ids) for value in (KEY, "sunshine")
    ]
    assert actual == [(0, RANDOM, 24, 0, ratios[0]), (25, "assign", 43, 35, ratios[1])]


def test_redaction_replaces_all_secret_values_and_preserves_other_text(
    spark, efficiency
):
    text_with_secrets = f'é token = "{"3f9a" * 10}" and {KEY}, or AKIA{"Q7" * 8}.'
    docs_df = documents(spark, [(0, text_with_secrets), *EDGE_CASE_DOCS])
    redacted_df = redact_secrets(docs_df, efficiency, "***")
    assert redacted_df.columns == docs_df.columns
    assert_rows(
        redacted_df.select("doc_id", "text"),
        [(0, 'é token = "***" and ***, or ***.'), *EDGE_CASE_DOCS],
    )


def test_handles_edge_case_documents(spark, efficiency):
    docs_df = documents(
        spark, [(*row, "old") for row in EDGE_CASE_DOCS], ", secrets string"
    )
    scanned_df = scan_secrets(docs_df, efficiency)
    assert scanned_df.columns == docs_df.columns
    assert_rows(
        scanned_df.select("doc_id", "text", "secrets"),
        [(*row, []) for row in EDGE_CASE_DOCS],
    )
    assert scan_secrets(docs_df.limit(0), efficiency).isEmpty()


def test_scans_very_long_string_in_linear_time(spark, efficiency):
    blob = "".join(random.Random(0).choices(ascii_letters, k=2_000_000))
    assert (RANDOM, 0, len(blob)) in collect_secret_spans(spark, efficiency, [blob])[0]


def test_secret_scan_job_matches_brute_force_on_sample_documents(spark, sample_dir):
    expected = []
    for row in read_rows(sample_dir, "documents"):
        spans = brute_force.announced_secrets(row["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert any(row[-1] for row in expected)
    assert_rows(jobs.secret_scan(spark, sample_dir), expected)
