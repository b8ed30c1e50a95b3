"""SentencePiece tokenization with byte offsets into the original text.

Each text is normalized here using the model's character map, tracking the source offset of every byte.
The sentencepiece library then tokenizes the normalized text with its own normalizer disabled, and the piece
boundaries are mapped back to source offsets. The token ids match the library's output for the original text.
Rows are processed independently, so no shuffle is needed.
"""

import os
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tablemill.functions.columns import ColumnOrName, column
from tablemill.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    split_batches,
)
from tablemill.llm.normalization import SPACE_MARK, CharacterMap, Normalizer
from tablemill.llm.texts import null_to_empty

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

_BATCH_BYTES = 2 << 20
_MAX_CACHED_WORDS = 400_000

# Protobuf field numbers for ModelProto, SentencePiece, TrainerSpec and NormalizerSpec, respectively.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE = 1, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP, _LEADING_SPACE, _SQUEEZE_SPACES, _MARK_SPACES = 2, 3, 4, 5

# Model type and piece type enum values used in this module.
_BPE, _USER_DEFINED = 2, 4

# Appending these fields to a serialized model disables its character map, leading space and whitespace collapsing.
_DISABLED_NORMALIZER_FIELDS = bytes(
    [_CHARACTER_MAP << 3 | 2, 0, _LEADING_SPACE << 3, 0, _SQUEEZE_SPACES << 3, 0]
)
_NO_NORMALIZATION = (
    bytes([_NORMALIZER << 3 | 2, len(_DISABLED_NORMALIZER_FIELDS)])
    + _DISABLED_NORMALIZER_FIELDS
)


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model and its encoding metadata. Serialized with the job, so executors don't need the file."""

    proto: bytes
    normalizer: Normalizer
    piece_bytes: np.ndarray
    splits_at_words: bool

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model from ``path``, defaulting to ``DEFAULT_MODEL_FILE`` under ``$TOKENIZER_DIR``."""
        proto = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
        ).read_bytes()
        trainer_spec = _parse_settings(proto, _TRAINER)
        normalizer_spec = _parse_settings(proto, _NORMALIZER)
        if trainer_spec.get(_SPACE_AS_SUFFIX) or not normalizer_spec.get(
            _MARK_SPACES, True
        ):
            raise ValueError(
                "only models that mark the space before a word are supported"
            )
        whitespace_flags = [
            bool(normalizer_spec.get(field_number, True))
            for field_number in (_LEADING_SPACE, _SQUEEZE_SPACES)
        ]
        normalizer = Normalizer(
            CharacterMap(
                normalizer_spec.get(_CHARACTER_MAP, b""), _user_symbols(proto)
            ),
            *whitespace_flags,
        )

        processor = SentencePieceProcessor(model_proto=proto)
        if processor.eos_id() < 0:
            raise ValueError("the model has no end id")
        ids = list(range(processor.piece_size()))
        pieces = list(map(_piece_to_bytes, processor.id_to_piece(ids)))
        piece_bytes = np.where(
            processor.is_byte(ids), 1, [len(piece) for piece in pieces]
        ).astype(np.int32)
        has_multiword_pieces = any(b" " in piece.lstrip(b" ") for piece in pieces)
        return cls(
            proto,
            normalizer,
            piece_bytes,
            trainer_spec.get(_MODEL_TYPE) == _BPE and not has_multiword_pieces,
        )


def encode(
    docs: DataFrame,
    model: PieceModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each row and return its id, its token ``ids`` ending with EOS, and their byte ``offsets``.

    Piece i covers the UTF-8 bytes from ``offsets[i]`` up to ``offsets[i + 1]``; EOS covers none. If a character is
    split into multiple pieces, its bytes are assigned to the last one. ``with_decoded`` adds a ``decoded`` column
    with the detokenized text, avoiding a separate call to ``decode``.

    Encoding depends only on the text, so null ids and duplicate rows need no special handling. Null or empty text
    produces only the EOS id. Invalid UTF-8 is repaired first, and offsets then refer to the repaired text.
    Each text is encoded in full by a single task, regardless of length. Empty input produces empty output.
    No other columns are read or returned.
    """
    body = F.make_valid_utf8(null_to_empty(text_column)).cast("binary")
    texts_df = docs.select(column(id_column).alias("id"), body.alias("body"))
    schema = (
        f"{texts_df.select('id').schema.toDDL()}, ids array<int>, offsets array<int>"
    )
    if with_decoded:
        schema += ", decoded string"
    encoded_df = texts_df.mapInArrow(
        partial(_encode_batches, model=model, with_decoded=with_decoded), schema
    )
    return encoded_df.withColumnRenamed("id", id_column)


def decode(ids: ColumnOrName, model: PieceModel) -> Column:
    """Decode an array of token ids to text. Control tokens are skipped, and a null array returns null."""
    proto = model.proto

    @F.arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=proto)
        for id_lists in batches:
            yield _decode_lists(processor, id_lists)

    return decode_ids(column(ids).cast("array<int>"))


class _Segmenter:
    """Tokenizes normalized texts, caching results per word for BPE models whose pieces never span words."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._processor = SentencePieceProcessor(
            model_proto=model.proto + _NO_NORMALIZATION
        )
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], pa.list_(pa.int32()))

    def segment(
        self, texts: Sequence[bytes]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the piece ids and piece sizes in bytes for each text."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_bounds = sizes_to_offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._model.splits_at_words:
            is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_bounds).dictionary_encode()
        id_lists = self._ids_of(words.dictionary).take(words.indices)

        ids = id_lists.values.to_numpy()
        sizes = self._model.piece_bytes[ids]
        is_unknown = ids == self._processor.unk_id()
        id_bounds = id_lists.offsets.to_numpy()[
            np.searchsorted(word_bounds, text_bounds)
        ]
        for text, (start, stop) in zip(texts, pairwise(id_bounds.tolist())):
            if is_unknown[start:stop].any():
                sizes[start:stop] = [
                    len(_piece_to_bytes(piece))
                    for piece in self._processor.encode_as_pieces(text.decode())
                ]
            yield ids[start:stop], sizes[start:stop]

    def _ids_of(self, words: pa.Array) -> pa.Array:
        cache_indices = (
            pc.index_in(words, self._words)
            .fill_null(-1)
            .to_numpy(zero_copy_only=False, writable=True)
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        new_ids = pa.array(
            self._processor.encode(uncached_words.to_pylist(), num_threads=1),
            self._word_ids.type,
        )
        word_ids = pa.concat_arrays([self._word_ids, new_ids])
        if self._model.splits_at_words and len(self._words) < _MAX_CACHED_WORDS:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, uncached_words]),
                word_ids,
            )
        return word_ids.take(cache_indices)


def _encode_batches(
    batches: Iterable[pa.RecordBatch], model: PieceModel, with_decoded: bool
) -> Iterator[pa.RecordBatch]:
    segmenter = _Segmenter(model)
    processor = SentencePieceProcessor(model_proto=model.proto)
    eos = np.array([processor.eos_id()], np.int32)
    for batch in split_batches(batches, "body", _BATCH_BYTES):
        normalized_texts, alignments = zip(
            *map(model.normalizer.normalize, batch["body"].to_pylist())
        )
        ids, offsets = [], []
        for source_offsets, (piece_ids, sizes) in zip(
            alignments, segmenter.segment(normalized_texts)
        ):
            ids += [piece_ids, eos]
            offsets.append(source_offsets[sizes_to_offsets(sizes)])
        row_bounds = sizes_to_offsets([len(starts) for starts in offsets])
        columns = {
            "id": batch["id"],
            "ids": to_list_array(np.concatenate(ids), row_bounds),
        }
        columns["offsets"] = to_list_array(np.concatenate(offsets), row_bounds)
        if with_decoded:
            columns["decoded"] = _decode_lists(processor, columns["ids"])
        yield pa.record_batch(columns)


def _decode_lists(processor: SentencePieceProcessor, id_lists: pa.Array) -> pa.Array:
    texts = [
        (processor.decode(ids.values.to_numpy()) or "") if ids.is_valid else None
        for ids in id_lists
    ]
    return pa.array(texts, pa.string())


def _piece_to_bytes(piece: str) -> bytes:
    return piece.encode().replace(SPACE_MARK, b" ")


def _user_symbols(proto: bytes) -> list[bytes]:
    """Return the model's user-defined symbols, which are never normalized or split."""
    vocabulary = (
        dict(_fields(value))
        for field_number, value in _fields(proto)
        if field_number == _PIECE
    )
    return [
        piece[_PIECE_TEXT]
        for piece in vocabulary
        if piece.get(_PIECE_TYPE) == _USER_DEFINED
    ]


def _parse_settings(proto: bytes, spec_field: int) -> dict[int, int | bytes]:
    """Parse a submessage of the model proto. If it occurs more than once, later values override earlier ones."""
    return dict(
        _fields(
            b"".join(
                value
                for field_number, value in _fields(proto)
                if field_number == spec_field
            )
        )
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialized protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field_number, message[position - size : position]
