"""Store a corpus as blocks of word ids. Texts are read and tokenized once, and downstream steps use the blocks.

Ids start at 1 in descending frequency order, so blocks and sorted n-grams compress well. Unknown words have id 0.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.llm.arrays import to_list_array, split_batches
from tablemill.llm.automaton import token_stream
from tablemill.llm.gram_table import (
    GramTable,
    Layout,
    Part,
    distinct_keys,
    iter_parts,
    hash_ngrams,
    pack_matrix,
    decode_shard,
    store,
    unpack_matrix,
    map_with_responses,
)
from tablemill.llm.scratch import scratch_folder
from tablemill.operators.ordering import row_index

BLOCK_BYTES = 5 << 20


@dataclass(frozen=True)
class SplitTexts:
    """Persisted token blocks, with the total token count (``tokens``) and summed block vocabulary sizes (``words``).

    Each block has its row ``ids``, their ``sizes`` in tokens, a vocabulary of hashes and counts (``words``), and a
    ``stream`` of indices into that vocabulary: a leading end token, then each text's words followed by an end token.
    """

    blocks: DataFrame
    tokens: int
    words: int

    @classmethod
    def of(cls, texts: DataFrame, path: str, block_bytes: int) -> "SplitTexts":
        """Tokenize rows with an ``id`` and a binary ``body``, and write the blocks to ``path``."""
        schema = f"ids array<{dict(texts.dtypes)['id']}>, sizes array<int>, n_words bigint, words binary, stream binary"
        blocks = texts.mapInArrow(partial(_tokenize_batches, limit=block_bytes), schema)
        blocks = store(
            [blocks.withColumn("part", F.monotonically_increasing_id())], path
        )
        totals = blocks.selectExpr(
            "sum(aggregate(sizes, 0L, (total, size) -> total + size))", "sum(n_words)"
        ).first()
        return cls(blocks, *(total or 0 for total in totals))

    def learn_lexicon(self, path: str, layout: Layout) -> GramTable:
        """Build a lookup table from word hash to word id."""
        with scratch_folder(self.blocks.sparkSession) as scratch:
            source = self.blocks.select("words"), lambda block: unpack_matrix(
                block["words"]
            )
            counts = GramTable.tally(
                [source], f"{scratch}/counts", 1, 1, "int64", layout
            )
            words = counts.rows.mapInArrow(
                _unpack_word_counts, "word bigint, count bigint"
            )
            ranked = row_index(
                words, [F.desc("count"), "word"], "id", start=1
            ).mapInArrow(_pack_word_ids, "words binary")
            return GramTable.tally([(ranked, source[1])], path, 1, 1, "int64", layout)

    def with_ids(self, lexicon: GramTable, path: str, dtype: str) -> DataFrame:
        """Write and return blocks with ``part``, ``ids``, ``sizes`` and a ``stream`` of word ids from ``lexicon``."""

        def remap_ids(block: pa.Table, word_ids: np.ndarray) -> pa.Table:
            stream = word_ids[0].astype(dtype)[
                unpack_matrix(block["stream"][0].as_py())
            ]
            return block.drop_columns("stream").append_column(
                "stream", [[pack_matrix(stream)]]
            )

        with scratch_folder(self.blocks.sparkSession) as scratch:
            requests = self.blocks.select("part", "words")
            streams = self.blocks.select("part", "ids", "sizes", "stream")
            responses = lexicon.fetch(
                requests,
                lambda block: unpack_matrix(block["words"])[:1],
                f"{scratch}/ids",
            )
            schema = streams.schema.toNullable().toDDL()
            return store(
                map_with_responses(
                    streams, [responses], remap_ids, schema, lexicon.layout.passes
                ),
                path,
            )


def grams_in(block: Part, n: int) -> np.ndarray:
    """Return all n-grams in a block's stream, including those that cross text boundaries."""
    stream = unpack_matrix(block["stream"])[0]
    return np.stack(
        [
            stream[offset : max(offset, len(stream) - n + 1 + offset)]
            for offset in range(n)
        ]
    )


def within_text_mask(block: Part, n: int) -> np.ndarray:
    """Return a mask selecting the n-grams from ``grams_in`` that have no interior end token.

    The stream's leading end token does not count as a unigram.
    """
    end_positions = np.append(0, np.cumsum(block["sizes"]))
    mask = np.ones(end_positions[-1] + 1, bool)
    mask[0] = n > 1
    for offset in range(1, n - 1):
        mask[end_positions[end_positions >= offset] - offset] = False
    return mask[: max(0, len(mask) - n + 1)]


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "body", limit):
        hashes, sizes = token_stream(batch["body"].to_pylist())
        first_indices, inverse = distinct_keys(hash_ngrams(hashes[None]))
        words = np.stack(
            [hashes[first_indices].view(np.int64), np.bincount(inverse[1:])]
        )
        offsets = np.array([0, len(batch)])
        list_columns = {
            "ids": to_list_array(batch["id"], offsets),
            "sizes": to_list_array(sizes.astype(np.int32), offsets),
        }
        packed_columns = {
            "words": [pack_matrix(words)],
            "stream": [pack_matrix(inverse[None])],
        }
        yield pa.record_batch(
            {**list_columns, "n_words": [len(first_indices)], **packed_columns}
        )


def _unpack_word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(list(decode_shard(shard)), ["word", "count"])
        for shard in iter_parts(batches)
    )


def _pack_word_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(
            {"words": [pack_matrix(np.stack([batch["word"], batch["id"]]))]}
        )
        for batch in batches
    )
