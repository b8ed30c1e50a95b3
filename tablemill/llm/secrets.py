"""Secret scanning using regular expressions and token efficiency.

Three patterns match secrets with a recognizable format. Other secrets are detected by their randomness: a BPE
vocabulary trained on real text encodes three or four characters of a word per token, but has no long tokens for
random strings. Digests and identifiers are also random but are not secrets, so an allowlist excludes their known
formats before the test. Rows are processed independently, so no shuffle is needed.
"""

import base64
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tablemill.llm.texts import null_to_empty, pack, unpack
from tablemill.llm.vocabularies import read_vocabulary

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern of the default vocabulary, applied before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Maps each secret kind to a regex that captures the value, and the minimum length of that value.
PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
RANDOM = "random"
KINDS = (*PATTERNS, RANDOM)

# Formats that look random but are not secrets. A pattern must match the entire candidate.
ALLOWLIST_PATTERNS = {
    "hex_digest": r"(?:0x|[a-z]++\d*+[-_])?(?i:[0-9a-f]{32}(?:[0-9a-f]{8})?|[0-9a-f]{56}|(?:[0-9a-f]{32}){2,4})",
    "integrity_digest": r"(?:md5|sha(?:1|256|384|512))-[A-Za-z0-9+/]++={0,2}",
    "content_id": r"Qm[1-9A-HJ-NP-Za-km-z]{44}|baf[a-z2-7]{56}",
    "uuid": r"(?:[A-Za-z]++[-_])?(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})",
    "ulid": r"0[0-9A-HJKMNP-TV-Z]{25}",
    "number": r"[A-Z]{0,4}[0-9+/_-]++(?:T[0-9-]++Z?)?",
    "joined_words": r"[+/_-]*+(?:(?:[A-Z]?[a-z]++\d{0,4}|[A-Z]++\d{0,4}|\d++)(?:[+/_-]++|\Z)){2,}+",
    "camel_case": r"[a-z]*+(?:[A-Z]{1,4}[a-z]{2,}+\d{0,4}){2,}+",
}

# BPE encoding time is quadratic in string length, so longer strings are tokenized in slices of this size.
_SLICE_SIZE = 256
_FINDINGS_SCHEMA = "array<struct<start: bigint, kind: string, stop: bigint, value_start: bigint, chars_per_token: double>>"


class Finding(NamedTuple):
    """A detected secret, with offsets in code points.

    For an assignment, ``start`` is the offset of the keyword and ``value_start`` is that of the secret value.
    """

    start: int
    kind: str
    stop: int
    value_start: int
    chars_per_token: float


@dataclass(frozen=True)
class EfficiencyTest:
    """Settings for detecting random strings with a tiktoken vocabulary, given as the bytes of its rank file.

    A candidate is a run of at least ``min_length`` characters from the Base64 alphabets that has at least
    ``min_variety`` distinct characters and matches no ``harmless`` pattern. It is classified as random if it has
    at most ``max_ratio`` characters per token. Long words in languages that the vocabulary covers poorly come close
    to that threshold, so strings with word-like casing use the stricter ``max_word_ratio``.
    """

    ranks: bytes
    split_pattern: str = SPLIT_PATTERN
    min_length: int = 20
    min_variety: int = 10
    max_ratio: float = 2.0
    max_word_ratio: float = 1.6
    harmless: Sequence[str] = tuple(ALLOWLIST_PATTERNS.values())

    @classmethod
    def load(cls, path: str | None = None, **settings: object) -> "EfficiencyTest":
        """Load a rank file, defaulting to ``DEFAULT_RANKS_FILE`` in the TOKENIZER_DIR directory."""
        return cls(read_vocabulary(path, DEFAULT_RANKS_FILE), **settings)


def scan_secrets(
    docs: DataFrame, config: EfficiencyTest, text_column: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column with every ``Finding`` in the text, sorted by start offset and then ``KINDS`` order.

    Each pattern finds its leftmost non-overlapping matches, then drops those whose value is too short. Spans of
    different kinds may overlap. A random string is reported unless it is fully covered by pattern matches.

    Results depend only on the text, so null ids and duplicate rows need no special handling. Null or empty text
    has no findings, and empty input returns an empty DataFrame. Each text is scanned in full, in linear time, after
    invalid UTF-8 is repaired. An existing ``secrets`` column is replaced; all other columns are unchanged.
    """
    return unpack(
        pack(docs, secrets=_detect_secrets(_to_valid_utf8(text_column), config)),
        secrets=F.col("secrets"),
    )


def redact_secrets(
    docs: DataFrame,
    config: EfficiencyTest,
    placeholder: str = "<SECRET>",
    text_column: str = "text",
) -> DataFrame:
    """Replace each value found by ``scan_secrets`` with ``placeholder``. Overlapping values share one placeholder.

    Assignment keywords are preserved. Null text, text without secrets and all other columns are unchanged.
    """

    @F.arrow_udf("string")
    def redact(texts: pa.Array, findings: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), findings.to_pylist())
        return pa.array(
            [
                text and _redact_values(text, row_findings, placeholder)
                for text, row_findings in rows
            ],
            pa.string(),
        )

    scanned = pack(docs, secrets=_detect_secrets(_to_valid_utf8(text_column), config))
    text = F.col("row")[text_column]
    redacted = redact(F.when(F.size("secrets") > 0, _to_valid_utf8(text)), "secrets")
    return unpack(scanned, **{text_column: F.coalesce(redacted, text)})


def _to_valid_utf8(text: Column | str) -> Column:
    return F.make_valid_utf8(null_to_empty(text))


def _detect_secrets(text: Column, config: EfficiencyTest) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(_FINDINGS_SCHEMA))

    @F.arrow_udf(_FINDINGS_SCHEMA)
    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _Scanner(config)
        for texts in batches:
            yield pa.array([scanner.scan(text.as_py()) for text in texts], arrow_type)

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in every filter on its result.
    return scan_batches.asNondeterministic()(text)


class _Scanner:
    """Scans text for secrets, using patterns and a tokenizer that are initialized once per task."""

    def __init__(self, config: EfficiencyTest):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, config.ranks.splitlines())
        }
        self._test = config
        self._encoding = tiktoken.Encoding(
            "scan",
            pat_str=config.split_pattern,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._patterns = [
            (kind, re.compile(pattern), min_length)
            for kind, (pattern, min_length) in PATTERNS.items()
        ]
        self._candidates = re.compile(
            rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{config.min_length},}}={{0,2}}"
        )
        self._harmless = list(map(re.compile, config.harmless))

    def scan(self, text: str) -> list[Finding]:
        findings = [
            Finding(
                match.start(),
                kind,
                match.end(),
                match.start(1),
                self._chars_per_token(match[1]),
            )
            for kind, pattern, min_length in self._patterns
            for match in pattern.finditer(text)
            if len(match[1]) >= min_length
        ]
        unmatched_mask = bytearray(b"\1") * len(text)
        for finding in findings:
            unmatched_mask[finding.start : finding.stop] = bytes(
                finding.stop - finding.start
            )
        for match in self._candidates.finditer(text):
            if unmatched_mask.find(1, *match.span()) >= 0 and (
                ratio := self._ratio_if_random(match[0])
            ):
                findings.append(
                    Finding(match.start(), RANDOM, match.end(), match.start(), ratio)
                )
        return sorted(
            findings, key=lambda finding: (finding.start, KINDS.index(finding.kind))
        )

    def _ratio_if_random(self, candidate: str) -> float | None:
        if len(set(candidate)) < self._test.min_variety or any(
            pattern.fullmatch(candidate) for pattern in self._harmless
        ):
            return None
        is_wordlike = candidate.isalpha() and (
            candidate[1:].islower() or candidate.isupper()
        )
        # Vocabularies contain few uppercase words, so lowercase word-like candidates before tokenizing.
        ratio = self._chars_per_token(candidate.lower() if is_wordlike else candidate)
        return (
            ratio
            if ratio
            <= (self._test.max_word_ratio if is_wordlike else self._test.max_ratio)
            else None
        )

    def _chars_per_token(self, value: str) -> float:
        slices = (
            value[start : start + _SLICE_SIZE]
            for start in range(0, len(value), _SLICE_SIZE)
        )
        return len(value) / sum(
            len(self._encoding.encode_ordinary(part)) for part in slices
        )


def _redact_values(text: str, findings: Sequence[dict], placeholder: str) -> str:
    parts, cursor = [], 0
    for start, stop in sorted(
        (finding["value_start"], finding["stop"]) for finding in findings
    ):
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, stop)
    return "".join([*parts, text[cursor:]])
