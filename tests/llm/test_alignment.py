"""Tests for token alignment against a byte-level reference that tokenizes whole texts with both libraries."""

import hashlib
import os
import random
from collections import Counter
from dataclasses import replace
from itertools import accumulate, pairwise

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tablemill.llm import jobs
from tablemill.llm.alignment import LinkStatistics, align
from tablemill.llm.tokenizer_pair import TokenizerPair
from tablemill.operators import relational
from tests.compare import assert_rows
from tests.data import read_rows
from tests.llm.corpus import EDGE_CASE_DOCS, documents


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair.load()


class ReferenceAligner:
    def __init__(self):
        self.a = Tokenizer.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(
            model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
        )

    def tokens(self, text):
        """Return a list of (token id, byte length) pairs for each tokenizer."""
        a_encoding = self.a.encode(f" {text}", add_special_tokens=False)
        b_ids = self.b.encode(text)
        b_bytes = [
            (
                bytes([int(piece[1:-1], 16)])
                if self.b.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )
            for token_id, piece in zip(b_ids, self.b.id_to_piece(b_ids))
        ]
        if b"".join(b_bytes) != f" {text}".encode():
            return [], []
        return list(zip(a_encoding.ids, map(len, a_encoding.tokens))), list(
            zip(b_ids, map(len, b_bytes))
        )

    def align(self, text):
        """Return both token counts, the serialized alignment groups, and the token id pair of each link."""
        a, b = sides = self.tokens(text or "")
        byte_to_token = [
            [index for index, (_, size) in enumerate(side) for _ in range(size)]
            for side in sides
        ]
        boundaries = set.intersection(
            *(set(accumulate((size for _, size in side), initial=0)) for side in sides)
        )
        groups = []
        for start, stop in pairwise(sorted(boundaries)):
            members = [
                side[indices[start] : indices[stop - 1] + 1]
                for side, indices in zip(sides, byte_to_token)
            ]
            groups.append(
                "|".join(
                    ",".join(str(token_id) for token_id, _ in tokens)
                    for tokens in members
                )
            )
        return (
            len(a),
            len(b),
            groups,
            [(a[i][0], b[j][0]) for i, j in set(zip(*byte_to_token))],
        )


def compute_reference_alignment(docs):
    """Return the expected rows of ``documents`` and ``pair_counts``."""
    aligner = ReferenceAligner()
    aligned = [(doc_id, *aligner.align(text)) for doc_id, text in docs]
    counts = Counter(link for *_, links in aligned for link in set(links))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    rows = []
    for doc_id, n_a, n_b, groups, links in aligned:
        scores = sum(counts[link] == max_counts[link[0]] for link in links), sum(
            map(counts.get, links)
        )
        rows.append(
            (doc_id, n_a, n_b, len(groups), len(links), ";".join(groups), *scores)
        )
    return rows, [
        (*link, count, count == max_counts[link[0]]) for link, count in counts.items()
    ]


def make_edge_case_texts():
    whitespace = [" "] * 12 + [
        "  ",
        *map(chr, (0x09, 0x0A, 0x1C, 0x85, 0xA0, 0x1680, 0x2003, 0x2028, 0x3000)),
    ]
    words = [
        "the",
        "it's",
        "'ll",
        "tokenisation",
        "12345",
        "é",
        "ß",
        "霧",
        "🎬",
        "…",
        "\0",
        "<s>",
        "<|endoftext|>",
        "?!",
    ]
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(whitespace + words * 2, k=rng.randint(1, 25)))
        for _ in range(600)
    ]
    return [
        *random_texts,
        " ",
        "a ",
        "a  ",
        " a",
        "the space▁mark is read as a space",
        "<0x41>",
    ]


@pytest.mark.parametrize(
    "by_word, batch_bytes, broadcast_rows",
    [(True, 1 << 20, 10**6), (True, 90, 0), (False, 900, 0)],
)
def test_all_execution_paths_match_reference(
    spark, pair, monkeypatch, by_word, batch_bytes, broadcast_rows
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", broadcast_rows)
    docs = list(enumerate(make_edge_case_texts()))
    aligned = align(
        documents(spark, docs),
        replace(pair, splits_at_words=by_word),
        batch_bytes=batch_bytes,
    )
    statistics, (rows, pairs) = LinkStatistics.gather(
        aligned
    ), compute_reference_alignment(docs)
    assert pair.splits_at_words and rows[-2][1:] == (0, 0, 0, 0, "", 0, 0)
    assert_rows(statistics.documents(), rows)
    assert_rows(statistics.pair_counts(), pairs)


def test_handles_edge_case_rows(spark, pair):
    docs = documents(spark, EDGE_CASE_DOCS)
    assert_rows(
        LinkStatistics.gather(align(docs, pair)).documents(),
        compute_reference_alignment(EDGE_CASE_DOCS)[0],
    )
    assert LinkStatistics.gather(align(docs.limit(0), pair)).documents().isEmpty()
    # The byte FF is never valid in UTF-8.
    invalid_utf8 = align(spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text"), pair)
    assert_rows(
        LinkStatistics.gather(invalid_utf8).documents(), [(1, 0, 0, 0, 0, "", 0, 0)]
    )


def test_job_matches_reference_on_sample_documents(spark, sample_dir, tmp_path):
    rows, pairs = compute_reference_alignment(
        (row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")
    )
    expected = [
        (*row[:5], *row[6:], row[5] and hashlib.sha256(row[5].encode()).hexdigest())
        for row in rows
    ]
    assert_rows(
        jobs.token_alignment(spark, sample_dir, output_dir=str(tmp_path)), expected
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/pair_counts"), pairs)
