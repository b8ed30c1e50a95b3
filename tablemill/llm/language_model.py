"""Train a backoff n-gram model on a corpus and score texts by running it as a weighted automaton.

The model grows with the corpus, so it is never broadcast or collected. It consists of a lexicon and one sharded table
per n-gram order, which stores sorted word ids and integer counts at about four bytes per arc. To score a block of
texts, a task fetches the block's n-gram counts from the shards, builds that part of the automaton, and traverses it
over each text from left to right. Each shard is read and shuffled once.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.columns import column
from tablemill.llm.arrays import sizes_to_offsets
from tablemill.llm.automaton import VALUE_FIELDS, Automaton, Smoothing
from tablemill.llm.gram_table import (
    NGRAMS_PER_SHARD,
    GramTable,
    Layout,
    Part,
    distinct_keys,
    hash_ngrams,
    pack_matrix,
    decode_shard,
    store,
    unpack_matrix,
    map_with_responses,
)
from tablemill.llm.scratch import freeing_shuffles, scratch_folder
from tablemill.llm.texts import null_to_empty
from tablemill.llm.token_blocks import (
    BLOCK_BYTES,
    SplitTexts,
    grams_in,
    within_text_mask,
)
from tablemill.operators.relational import union_all
from tablemill.sources.tables import from_rows
from tablemill.workspace import materialize, new_shared_path

_SUMMARY_SCHEMA = "order int, tokens bigint, vocabulary bigint, discount double, dtype string, word_shards bigint, gram_shards bigint"
_SCORE_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"


@dataclass(frozen=True)
class BackoffModel:
    """A backoff n-gram model with a ``lexicon`` of word ids and n-gram ``tables``, one per order starting at 1.

    Texts are tokenised on ASCII whitespace, with A-Z lowercased and one end-of-text token appended. Words and
    n-grams are identified by 64-bit hashes.
    """

    lexicon: GramTable
    tables: tuple[GramTable, ...]
    smoothing: Smoothing

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        path: str | None = None,
        order: int = 3,
        min_count: int = 1,
        discount: float = 0.75,
        text_column: str = "text",
        passes: int = 2,
        block_bytes: int = BLOCK_BYTES,
        shard_grams: int = NGRAMS_PER_SHARD,
    ) -> "BackoffModel":
        """Count the n-grams of all texts and write the model to a new ``path`` (by default, in the shared directory).

        Every word gets an arc, with a pseudocount of 0.5 added to each word and to the unknown word. Every
        higher-order n-gram also gets an arc, with ``discount`` subtracted from its count. Each history's failure arc
        carries exactly the remaining probability mass, so every state has a normalised distribution. A ``min_count``
        above 1 prunes higher-order n-grams below that count, which gives a smaller but less accurate model.

        Duplicate rows are counted each time, and a null or empty text is a single end-of-text token. Each text is
        processed by one task, regardless of length. A model trained on empty input scores every text as 0.
        Only ``text_column`` is read. More ``passes`` reduce disk usage, and smaller blocks and shards reduce memory
        usage; none of these settings affects the scores.
        """
        if order < 1 or not 0 < discount < 1:
            raise ValueError(
                "the order must be positive and the discount between 0 and 1"
            )
        spark = docs.sparkSession
        path = path or new_shared_path(spark, "language-model")
        texts = docs.select(
            F.lit(0).alias("id"),
            null_to_empty(text_column).cast("binary").alias("body"),
        )
        with freeing_shuffles(spark), scratch_folder(spark) as counts_dir:
            with scratch_folder(spark) as encoded_dir:
                with scratch_folder(spark) as tokens_dir:
                    corpus = SplitTexts.of(texts, f"{tokens_dir}/blocks", block_bytes)
                    dtype = "int32" if corpus.tokens < 2**31 else "int64"
                    word_layout = Layout.fitting(spark, corpus.words, 1, shard_grams)
                    lexicon = corpus.learn_lexicon(f"{path}/lexicon", word_layout)
                    blocks = corpus.with_ids(
                        lexicon, f"{encoded_dir}/blocks", dtype
                    ).select("sizes", "stream")
                layout = Layout.fitting(spark, corpus.tokens, passes, shard_grams)
                count_tables = []
                for n in range(1, order + 1):
                    sources, out_dir = [(blocks, partial(_ngram_occurrences, n=n))], (
                        path if n == order else counts_dir
                    )
                    tally_args = (
                        (layout, max(min_count, 1)) if n > 1 else (word_layout, 1)
                    )
                    count_tables.append(
                        GramTable.tally(
                            sources, f"{out_dir}/{n}-grams", n, 1, dtype, *tally_args
                        )
                    )
            for n in range(1, order):
                _write_states(count_tables[n - 1], count_tables[n], f"{path}/{n}-grams")
        vocab_size = lexicon.rows.agg(F.sum("size")).first()[0] or 0
        summary = (
            order,
            corpus.tokens,
            vocab_size,
            discount,
            dtype,
            lexicon.layout.shards,
            layout.shards,
        )
        from_rows(spark, [summary], _SUMMARY_SCHEMA).write.parquet(f"{path}/summary")
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BackoffModel":
        """Load a model written by ``train``."""
        summary = spark.read.schema(_SUMMARY_SCHEMA).parquet(f"{path}/summary").first()
        lexicon = GramTable.load(
            spark, f"{path}/lexicon", 1, 1, "int64", summary.word_shards
        )
        tables = []
        for n in range(1, summary.order + 1):
            num_values = len(VALUE_FIELDS) if n < summary.order else 1
            num_shards = summary.gram_shards if n > 1 else summary.word_shards
            tables.append(
                GramTable.load(
                    spark, f"{path}/{n}-grams", n, num_values, summary.dtype, num_shards
                )
            )
        return cls(
            lexicon,
            tuple(tables),
            Smoothing(summary.tokens, summary.vocabulary, summary.discount),
        )

    def arc_counts(self) -> DataFrame:
        """Return the number of ``arcs`` and their size in ``bytes`` for each n-gram order ``n``."""
        shards = union_all(
            table.rows.withColumn("n", F.lit(table.n)) for table in self.tables
        )
        return shards.groupBy("n").agg(
            F.sum("size").alias("arcs"), F.sum(F.length("records")).alias("bytes")
        )

    def score(
        self,
        docs: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        passes: int = 2,
        block_bytes: int = BLOCK_BYTES,
        shard_grams: int = NGRAMS_PER_SHARD,
    ) -> DataFrame:
        """Return each row's id, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score``.

        ``score`` is the log10 probability of the whole text, and ``base_score`` is its unigram log10 probability.
        Scores depend only on the text, so null ids and duplicate rows need no special handling. A null or empty text
        is a single end-of-text token, and empty input gives empty output. Each text is processed by one task,
        regardless of length. No other column is read or returned. See ``train`` for the last three parameters.
        """
        spark = docs.sparkSession
        texts = docs.select(
            column(id_column).alias("id"),
            null_to_empty(text_column).cast("binary").alias("body"),
        )
        score_fn = partial(
            _score_block, order=len(self.tables), smoothing=self.smoothing
        )
        with freeing_shuffles(spark), scratch_folder(spark) as tmp_dir:
            with scratch_folder(spark) as tokens_dir:
                corpus = SplitTexts.of(texts, f"{tokens_dir}/blocks", block_bytes)
                passes = Layout.fitting(
                    spark, corpus.tokens, passes, shard_grams
                ).passes
                blocks = corpus.with_ids(
                    self.lexicon.in_passes(passes),
                    f"{tmp_dir}/blocks",
                    self.tables[0].dtype,
                )
            # Fetch the highest-order n-grams first, since they have the most requests and the smallest responses.
            responses = [
                table.in_passes(passes).fetch(
                    blocks.select("part", "stream"),
                    partial(grams_in, n=table.n),
                    f"{tmp_dir}/{table.n}-grams",
                )
                for table in reversed(self.tables)
            ]
            schema = (
                f"{texts.select('id').schema.toNullable().toDDL()}, {_SCORE_SCHEMA}"
            )
            scores = [
                materialize(df)
                for df in map_with_responses(
                    blocks, responses, score_fn, schema, passes**2
                )
            ]
        return union_all(scores).withColumnRenamed("id", id_column)


def _ngram_occurrences(block: Part, n: int) -> np.ndarray:
    """Return the n-gram at each position with a count of 1, or 0 if it crosses a text boundary."""
    return np.vstack([grams_in(block, n), within_text_mask(block, n)])


def _write_states(histories: GramTable, successors: GramTable, path: str) -> None:
    """Compute and write the ``VALUE_FIELDS`` of each n-gram in ``histories``.

    Each shard of ``successors``, the (n+1)-gram counts, looks up its suffix counts in ``histories``.
    """
    n = histories.n

    def get_suffixes(shard: Part) -> np.ndarray:
        return decode_shard(shard)[1 : n + 1]

    def sum_by_history(shard: pa.Table, suffix_counts: np.ndarray) -> pa.Table:
        entries = decode_shard(shard.to_pylist()[0])
        backoff_counts = suffix_counts[
            0, distinct_keys(hash_ngrams(entries[1 : n + 1]))[1]
        ]
        starts = np.flatnonzero(np.append(True, np.diff(entries[:n]).any(axis=0)))
        sums = np.add.reduceat(
            [np.ones_like(backoff_counts), backoff_counts, entries[-1]],
            starts,
            axis=1,
            dtype=entries.dtype,
        )
        return pa.table(
            {"records": [pack_matrix(np.vstack([entries[:n, starts], sums]))]}
        )

    def build_successor_entries(part: Part) -> np.ndarray:
        *ngram, num_successors, backoff_total, successor_total = unpack_matrix(
            part["records"]
        )
        return np.stack(
            [
                *ngram,
                np.zeros_like(num_successors),
                num_successors,
                backoff_total,
                -successor_total,
            ]
        )

    def build_history_entries(shard: Part) -> np.ndarray:
        *ngram, count = decode_shard(shard)
        return np.stack(
            [*ngram, count, np.zeros_like(count), np.zeros_like(count), count]
        )

    with scratch_folder(histories.rows.sparkSession) as tmp_dir:
        responses = histories.in_passes(1).fetch(
            successors.rows, get_suffixes, f"{tmp_dir}/suffixes"
        )
        sums = store(
            map_with_responses(
                successors.rows, [responses], sum_by_history, "records binary", 1
            ),
            f"{tmp_dir}/sums",
        )
        sources = [
            (histories.rows, build_history_entries),
            (sums, build_successor_entries),
        ]
        GramTable.tally(
            sources, path, n, len(VALUE_FIELDS), histories.dtype, histories.layout
        )


def _score_block(
    block: pa.Table, *values: np.ndarray, order: int, smoothing: Smoothing
) -> pa.Table:
    stream = unpack_matrix(block["stream"][0].as_py())[0]
    sizes = block["sizes"][0].values.to_numpy()
    automaton = Automaton(stream, values, smoothing)
    root_arcs = automaton.root_arcs(stream)
    token_metrics = {
        "n_known": (root_arcs[1:] >= 0).astype(np.int64),
        "base_score": automaton.weights[root_arcs[1:]],
        "score": automaton.traverse(stream, root_arcs, order),
    }
    sums = {
        name: np.add.reduceat(values, sizes_to_offsets(sizes)[:-1])
        for name, values in token_metrics.items()
    }
    return pa.table(
        {"id": block["ids"][0].values, "n_tokens": sizes.astype(np.int64), **sums}
    )
