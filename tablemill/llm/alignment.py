"""Align the tokens of two tokenizers by byte span, for cross-tokenizer model distillation.

Tasks use vectorized Arrow operations. The token id lists are flattened, and a per-document cumulative sum keys each
token by document and end offset. An Acero full outer hash join on that key yields one row per distinct end offset.
Exactly one token from each side covers the byte before an end offset, so each row is a link (a pair of overlapping
tokens), and offsets shared by both sides are group boundaries. ``Table.group_by`` pre-aggregates id pairs per batch
and Spark sums the partial counts, so a pair that occurs in every document produces only one entry per batch. Texts
are tokenized once and never shuffled.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import column
from tablemill.llm.arrays import to_list_array, sizes_to_offsets, split_batches
from tablemill.llm.texts import null_to_empty, unpack
from tablemill.llm.tokenizer_pair import PairEncoder, TokenizerPair
from tablemill.operators.relational import lookup
from tablemill.workspace import materialize_with_metrics, new_shared_path

BATCH_BYTES = 1 << 20

# Packs two 32-bit values into one key: (document index, end offset) or (A's token id, B's token id).
_DOC_KEY_STRIDE = 1 << 32
_ALIGNMENT_SCHEMA = (
    "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
    "links array<struct<pair: bigint, count: int>>, tally array<struct<pair: bigint, count: int>>"
)


def align(
    docs: DataFrame,
    pair: TokenizerPair,
    id_column: str = "doc_id",
    text_column: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Align each text, returning its id, token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, and:

    * ``groups``: the token ids of both sides, split at shared token boundaries, formatted as ``a1,a2|b1;a3|b2,b3``;
    * ``links``: each ``pair`` of ids whose tokens overlap, packed as ``a_id * 2^32 + b_id``, with its ``count``;
    * ``tally``: partial document counts per pair, only meaningful when summed over all rows.

    Both sides encode the text with a leading space and treat special token strings as plain text. Text that is null,
    empty, or does not round-trip byte for byte on both sides (such as invalid UTF-8) has no tokens: its counts are 0
    and its groups are empty. Alignment depends only on the text, so null ids and duplicate rows need no special
    handling, and empty input produces empty output. Each text is aligned in full within a single task, so memory use
    is proportional to its length. No other columns are read or returned.
    """
    body = null_to_empty(F.try_validate_utf8(column(text_column))).cast("binary")
    texts = docs.select(column(id_column).alias("id"), body.alias("body"))
    schema = f"{texts.select('id').schema.toDDL()}, {_ALIGNMENT_SCHEMA}"
    aligned = texts.mapInArrow(
        partial(_align_batches, pair=pair, limit=batch_bytes), schema
    )
    return aligned.withColumnRenamed("id", id_column)


@dataclass(frozen=True)
class LinkStatistics:
    """The materialized ``align`` output for a corpus and its linked token id pairs, of which there are ``size``."""

    stored: DataFrame
    pairs: DataFrame
    size: int

    @classmethod
    def gather(cls, aligned: DataFrame, path: str | None = None) -> "LinkStatistics":
        """Write the ``align`` output to a new ``path`` (default: the shared directory) and sum its partial counts.

        Columns other than ``links`` and ``tally`` are passed through, so drop or hash ``groups`` first if its text is
        not needed. Every row counts as a document, including duplicates.
        """
        spark = aligned.sparkSession
        path = path or new_shared_path(spark, "alignment")
        passthrough = F.struct(
            *map(column, aligned.drop("links", "tally").columns)
        ).alias("row")
        with_row_id = aligned.select(
            F.monotonically_increasing_id().alias("serial"),
            passthrough,
            "links",
            "tally",
        )
        with_row_id.write.parquet(path, compression="zstd")
        stored = spark.read.schema(with_row_id.schema).parquet(path)

        counts = (
            stored.select(F.inline("tally"))
            .groupBy("pair")
            .agg(F.sum("count").alias("documents"))
        )
        max_sql = f"max(documents) OVER (PARTITION BY pair div {_DOC_KEY_STRIDE})"
        pairs, metrics = materialize_with_metrics(
            counts.selectExpr("*", f"documents = {max_sql} AS is_best"), size="count(*)"
        )
        return cls(stored, pairs, metrics["size"])

    def pair_counts(self) -> DataFrame:
        """Return each (``a_id``, ``b_id``) pair with the number of ``documents`` linking it and an ``is_best`` flag.

        ``is_best`` marks the highest count per ``a_id``, including ties. These pairs map one vocabulary to the other.
        """
        id_exprs = (
            f"int(pair div {_DOC_KEY_STRIDE}) AS a_id",
            f"int(pair % {_DOC_KEY_STRIDE}) AS b_id",
        )
        return self.pairs.selectExpr(*id_exprs, "documents", "is_best")

    def documents(self) -> DataFrame:
        """Return each row's passthrough columns along with ``n_best`` and ``count_sum``.

        ``n_best`` counts the row's links that are best pairs; ``count_sum`` sums the document counts over its links.
        """
        links = self.stored.select("serial", F.inline("links"))
        by_doc = lookup(links, self.pairs, "pair", "inner", self.size).groupBy("serial")
        sums = by_doc.agg(
            F.expr("sum(if(is_best, count, 0)) AS n_best"),
            F.expr("sum(documents * count) AS count_sum"),
        )
        scored = self.stored.select("serial", "row").join(sums, "serial", "left")
        return unpack(
            scored,
            **{name: F.coalesce(name, F.lit(0)) for name in ("n_best", "count_sum")},
        )


def _align_batches(
    batches: Iterable[pa.RecordBatch], pair: TokenizerPair, limit: int
) -> Iterator[pa.RecordBatch]:
    encoder = PairEncoder(pair)
    a_sizes, b_sizes = (
        pc.binary_length(token_bytes).cast(pa.int64())
        for token_bytes in (pair.a_bytes, pair.b_bytes)
    )
    id_strings = pa.array(np.arange(max(len(a_sizes), len(b_sizes)))).cast(pa.string())
    for batch in split_batches(batches, "body", limit):
        a, b = encoder.encode(batch["body"])
        a_ends = _token_ends(a, a_sizes, "a")
        b_ends = _token_ends(b, b_sizes, "b")
        ends = a_ends.join(b_ends, "end", join_type="full outer", use_threads=False)
        links = ends.take(
            np.argsort(ends["end"].to_numpy(), kind="stable")
        ).combine_chunks()
        offsets = np.searchsorted(
            links["end"].to_numpy(), np.arange(len(batch) + 1) * _DOC_KEY_STRIDE
        )
        groups = _format_groups(
            links, offsets, id_strings.take(a.flatten()), id_strings.take(b.flatten())
        )
        counts = {
            "n_a": a.value_lengths(),
            "n_b": b.value_lengths(),
            "n_groups": groups.value_lengths(),
        }
        columns = {name: count.cast(pa.int64()) for name, count in counts.items()}
        columns |= {
            "n_links": np.diff(offsets),
            "groups": pc.binary_join(groups, ";"),
            **_count_pairs(links, offsets),
        }
        yield pa.record_batch({"id": batch["id"], **columns})


def _token_ends(ids: pa.ListArray, token_sizes: pa.Array, side: str) -> pa.Table:
    """Return one row per token, with its packed (document, end offset) key in ``end`` and its id in column ``side``."""
    tokens = pc.list_flatten(ids)
    doc_idx = pc.list_parent_indices(ids).to_numpy()
    byte_offsets = sizes_to_offsets(token_sizes.take(tokens).to_numpy())
    doc_shifts = (
        np.arange(len(ids)) * _DOC_KEY_STRIDE
        - byte_offsets[ids.offsets.to_numpy()[:-1]]
    )
    return pa.table({"end": byte_offsets[1:] + doc_shifts[doc_idx], side: tokens})


def _format_groups(
    links: pa.Table, offsets: np.ndarray, a_strings: pa.Array, b_strings: pa.Array
) -> pa.ListArray:
    """Format each document's groups as strings. In ``links``, a side is null unless one of its tokens ends there."""
    is_a_end, is_b_end = (links[side].is_valid().to_numpy() for side in "ab")
    group_ends = np.flatnonzero(is_a_end & is_b_end)
    formatted_sides = (
        pc.binary_join(
            to_list_array(id_strings, np.append(0, np.flatnonzero(is_shared_end) + 1)),
            ",",
        )
        for id_strings, is_shared_end in (
            (a_strings, is_b_end[is_a_end]),
            (b_strings, is_a_end[is_b_end]),
        )
    )
    return to_list_array(
        pc.binary_join_element_wise(*formatted_sides, "|"),
        np.searchsorted(group_ends, offsets),
    )


def _count_pairs(links: pa.Table, offsets: np.ndarray) -> dict[str, pa.ListArray]:
    """Build the ``links`` and ``tally`` columns. The first row's ``tally`` holds the counts for the whole batch."""

    def count_by_all_columns(table: pa.Table) -> pa.Table:
        return table.group_by(table.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )

    def to_lists(table: pa.Table, list_offsets: np.ndarray) -> pa.ListArray:
        fields = [
            table["pair"].combine_chunks(),
            table["count_all"].cast(pa.int32()).combine_chunks(),
        ]
        return to_list_array(
            pa.StructArray.from_arrays(fields, ["pair", "count"]), list_offsets
        )

    a_ids, b_ids = (pc.fill_null_backward(links[side]).to_numpy() for side in "ab")
    doc_idx = np.arange(len(offsets), dtype=np.int32)
    pairs = a_ids.astype(np.int64) * _DOC_KEY_STRIDE + b_ids
    documents = np.repeat(doc_idx[:-1], np.diff(offsets))
    per_doc = count_by_all_columns(
        pa.table({"pair": pairs, "document": documents})
    ).sort_by("document")
    doc_freqs = count_by_all_columns(per_doc.select(["pair"]))
    doc_offsets = np.searchsorted(per_doc["document"].to_numpy(), doc_idx)
    return {
        "links": to_lists(per_doc, doc_offsets),
        "tally": to_lists(doc_freqs, np.where(doc_idx, len(doc_freqs), 0)),
    }
