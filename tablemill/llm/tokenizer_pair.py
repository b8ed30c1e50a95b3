"""Encode the same texts with a byte-level BPE tokenizer (A) and a SentencePiece model (B)."""

import json
import os
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tablemill.llm.arrays import to_binary_array, to_list_array, sizes_to_offsets
from tablemill.llm.normalization import SPACE_MARK
from tablemill.llm.pieces import PieceModel
from tablemill.llm.vocabularies import read_vocabulary

DEFAULT_BYTE_LEVEL_FILE = "byte_bpe_50k.json"

# A byte-level vocabulary maps these bytes to themselves and the rest, in order, to code points starting at U+0100.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_MAX_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 4096


@dataclass(frozen=True)
class TokenizerPair:
    """Both serialized models, their id-to-bytes mappings, and whether both encode each word independently."""

    a_json: str
    b_proto: bytes
    a_bytes: pa.Array
    b_bytes: pa.Array
    splits_at_words: bool

    @classmethod
    def load(
        cls, a_path: str | None = None, b_path: str | None = None
    ) -> "TokenizerPair":
        """Load a ``tokenizers`` file and a SentencePiece model, by default from TOKENIZER_DIR."""
        a_json = read_vocabulary(a_path, DEFAULT_BYTE_LEVEL_FILE).decode()
        b_model = PieceModel.load(b_path)
        config = json.loads(a_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        if pre_tokenizer.get("type") != "ByteLevel":
            raise ValueError("tokenizer A must be a byte-level one")
        all_special = all(token["special"] for token in config["added_tokens"])
        a_splits_at_words = (
            pre_tokenizer.get("use_regex", True)
            and all_special
            and config["normalizer"] is None
        )
        token_bytes = _byte_level_surfaces(a_json), _piece_surfaces(b_model.proto)
        return cls(
            a_json,
            b_model.proto,
            *token_bytes,
            a_splits_at_words and b_model.splits_at_words
        )


class PairEncoder:
    """Encoder for both tokenizers, initialized once per task, with a size-limited cache of word encodings."""

    def __init__(self, pair: TokenizerPair):
        # Disable tokenizer parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._pair = pair
        self._a = Tokenizer.from_str(pair.a_json)
        self._b = SentencePieceProcessor(model_proto=pair.b_proto)
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        self._known = self._encode_words(pa.array([], pa.binary()))

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """Prefix each binary text with a space and return its token ids from A and B.

        Both lists are empty if the text is empty or if either encoding does not round-trip to the same bytes.
        """
        prefixed = [text and b" " + text for text in texts.to_pylist()]
        data = np.frombuffer(b"".join(prefixed), np.uint8)
        text_bounds = sizes_to_offsets([len(text) for text in prefixed])
        word_bounds = self._word_bounds(data, text_bounds)
        words = to_binary_array(data, word_bounds).dictionary_encode()
        encoded = self._recall(words.dictionary).take(words.indices)

        first_words = np.searchsorted(word_bounds, text_bounds)
        is_lossless = (
            np.diff(
                sizes_to_offsets(encoded["altered"].to_numpy(zero_copy_only=False))[
                    first_words
                ]
            )
            == 0
        )
        id_lists = (
            to_list_array(
                encoded[name].values, encoded[name].offsets.to_numpy()[first_words]
            )
            for name in "ab"
        )
        return tuple(
            (
                ids
                if is_lossless.all()
                else pc.if_else(is_lossless, ids, pa.scalar([], ids.type))
            )
            for ids in id_lists
        )

    def _word_bounds(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        """Return split offsets safe for both tokenizers: text boundaries and single spaces after non-whitespace."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_bounds] = True
        if self._pair.splits_at_words:
            spaces = np.flatnonzero(data[3:-1] == ord(" ")) + 3
            # In UTF-8, all non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
            after_whitespace = (
                (data[spaces - 1] <= ord(" "))
                | (data[spaces - 2] == 0xC2)
                | (data[spaces - 3] - 0xE1 < 3)
            )
            is_boundary[
                spaces[
                    ~after_whitespace
                    & (data[spaces + 1] != ord(" "))
                    & ~is_boundary[spaces + 1]
                ]
            ] = True
        return np.flatnonzero(is_boundary)

    def _recall(self, words: pa.Array) -> pa.RecordBatch:
        """Return the encodings of distinct words, passing only cache misses to ``_encode_words``."""
        cache_indices = np.full(len(words), -1)
        word_indices = pc.index_in(self._known["word"], words)
        cache_indices[word_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            word_indices.is_valid()
        ).to_numpy()
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(uncached_words)
        )
        updated_cache = pa.concat_batches(
            [self._known, self._encode_words(uncached_words)]
        )
        if updated_cache.nbytes <= _MAX_CACHE_BYTES:
            self._known = updated_cache
        return updated_cache.drop_columns("word").take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.RecordBatch:
        """Encode space-prefixed words as token ids ``a`` and ``b``. ``altered`` is true if either encoding is lossy."""
        a_ids, b_ids = [], []
        for texts in batched(words.cast(pa.string()).to_pylist(), _WORDS_PER_CALL):
            a_ids += [
                encoding.ids
                for encoding in self._a.encode_batch_fast(
                    list(texts), add_special_tokens=False
                )
            ]
            b_ids += self._b.encode([text[1:] for text in texts], num_threads=1)
        a, b = (pa.array(ids, pa.list_(pa.int32())) for ids in (a_ids, b_ids))
        mismatches = (
            pc.not_equal(
                pc.binary_join(
                    pa.ListArray.from_arrays(ids.offsets, token_bytes.take(ids.values)),
                    b"",
                ),
                words,
            )
            for ids, token_bytes in ((a, self._pair.a_bytes), (b, self._pair.b_bytes))
        )
        return pa.record_batch(
            {"word": words, "a": a, "b": b, "altered": pc.or_(*mismatches)}
        )


def _byte_level_surfaces(a_json: str) -> pa.Array:
    remapped_bytes = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    to_latin_1 = {0x100 + index: byte for index, byte in enumerate(remapped_bytes)}
    id_to_token = {
        token_id: token
        for token, token_id in Tokenizer.from_str(a_json).get_vocab().items()
    }
    tokens = (
        id_to_token.get(token_id, "").translate(to_latin_1)
        for token_id in range(max(id_to_token) + 1)
    )
    return pa.array(
        [token.encode("latin-1", "replace") for token in tokens], pa.binary()
    )


def _piece_surfaces(b_proto: bytes) -> pa.Array:
    processor = SentencePieceProcessor(model_proto=b_proto)
    ids = list(range(processor.piece_size()))
    token_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if is_byte
            else piece.encode().replace(SPACE_MARK, b" ")
        )
        for piece, is_byte in zip(processor.id_to_piece(ids), processor.is_byte(ids))
    ]
    return pa.array(token_bytes, pa.binary())
