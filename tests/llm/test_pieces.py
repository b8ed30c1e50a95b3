"""Tests for piece ids, byte offsets and decoding against the sentencepiece library."""

import os
import random
from pathlib import Path

import pytest
import sentencepiece

from tablemill.llm import pieces
from tablemill.sources.tables import from_rows
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_DOCS, documents

FRAGMENTS = [
    *[
        "word",
        " word",
        " The",
        "  ",
        " ",
        "\t",
        "\n",
        "▁",
        "é",
        "e\N{COMBINING ACUTE ACCENT}",
        "霧",
        "🎬",
        "𝒳",
        "<s>",
    ],
    *[
        "ﬁ",
        "①",
        "Ｆ",
        "㍿",
        "ｶ",
        "ﾞ",
        "\N{NO-BREAK SPACE}",
        "\N{DIAERESIS}",
        "\N{HANGUL CHOSEONG KIYEOK}",
        "ᅡ",
        "12",
    ],
]


def encode_proto_field(field_number, payload):
    """Encode a length-delimited protocol buffer field."""
    length_varint = [len(payload) >> shift & 0x7F | 0x80 for shift in (0, 7, 14)] + [
        len(payload) >> 21
    ]
    return bytes([field_number << 3 | 2, *length_varint]) + payload


def write_model_file(
    folder,
    charsmap_file=None,
    remove_extra_whitespaces=False,
    add_dummy_prefix=True,
    extra_fields=b"",
):
    """Write the default model with new normalizer settings, an optional built-in charsmap and ``extra_fields``."""
    charsmap_dir = Path(sentencepiece.__file__).with_name("package_data")
    charsmap = (charsmap_dir / charsmap_file).read_bytes() if charsmap_file else b""
    normalizer_spec = encode_proto_field(2, charsmap) + bytes(
        [3 << 3, add_dummy_prefix, 4 << 3, remove_extra_whitespaces]
    )
    path = folder / "variant.model"
    original = Path(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL_FILE).read_bytes()
    path.write_bytes(original + encode_proto_field(3, normalizer_spec) + extra_fields)
    return str(path)


def encode_user_symbols(*symbols):
    return b"".join(
        encode_proto_field(
            1, encode_proto_field(1, symbol.encode()) + bytes([3 << 3, 4])
        )
        for symbol in symbols
    )


UNIGRAM_TRAINER_SPEC = encode_proto_field(2, bytes([3 << 3, 1]))
VARIANTS = {
    "plain": (),
    "nfkc": ("nmt_nfkc.bin", True),
    "case folding": ("nfkc_cf.bin", False),
    "no leading space": (None, True, False),
    "own symbols": (
        "nmt_nfkc.bin",
        True,
        True,
        encode_user_symbols("Ｆ①", "Ｆ①ﬁ", "①ｶ", "㍿"),
    ),
    "unigram": (
        "nmt_nfkc.bin",
        True,
        True,
        UNIGRAM_TRAINER_SPEC + encode_user_symbols("ﬁword"),
    ),
}


@pytest.mark.parametrize("settings", VARIANTS.values(), ids=list(VARIANTS))
def test_ids_offsets_and_decoded_text_match_sentencepiece(
    spark, configure, tmp_path, settings
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    rng = random.Random(0)
    path = write_model_file(tmp_path, *settings)
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(1500)]
    rows = pieces.encode(
        documents(spark, enumerate(texts)),
        pieces.PieceModel.load(path),
        with_decoded=True,
    ).collect()
    assert len(rows) == len(texts)
    for doc_id, ids, offsets, decoded in rows:
        expected = processor.encode_as_offset_mapping(texts[doc_id].encode())
        assert ids == [*expected["ids"], processor.eos_id()]
        assert list(zip(offsets, offsets[1:])) == expected["offsets"]
        assert decoded == processor.decode(ids)


def test_offsets_refer_to_unnormalized_bytes(spark, tmp_path):
    model = pieces.PieceModel.load(write_model_file(tmp_path, "nmt_nfkc.bin", True))
    text = "  ﬁne   Ｔｈｅ "
    offsets = pieces.encode(documents(spark, [(1, text)]), model).first().offsets
    assert [
        text.encode()[start:stop].decode() for start, stop in zip(offsets, offsets[1:])
    ] == ["ﬁne", "   Ｔｈｅ"]


def test_edge_case_rows_round_trip(spark):
    model = pieces.PieceModel.load()
    processor = sentencepiece.SentencePieceProcessor(model_proto=model.proto)
    encoded = pieces.encode(documents(spark, EDGE_CASE_DOCS), model)
    expected = [
        (doc_id, text or "", processor.encode(text or "", add_eos=True))
        for doc_id, text in EDGE_CASE_DOCS
    ]
    assert_rows(encoded.select("doc_id", pieces.decode("ids", model), "ids"), expected)
    assert_rows(pieces.encode(documents(spark, [(1, None)]), model), [(1, [2], [0])])
    assert pieces.encode(documents(spark, []), model).isEmpty()
    ids_df = from_rows(spark, [(None,), ([],)], "ids array<bigint>")
    assert_rows(ids_df.select(pieces.decode("ids", model)), [(None,), ("",)])
