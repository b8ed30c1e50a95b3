"""Jobs that apply each corpus operator to a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.llm import (
    boilerplate,
    licenses,
    pieces,
    quality,
    repeats,
    secrets,
    sharding,
    warc_reader,
    warc_writer,
)
from tablemill.llm.alignment import LinkStatistics, align
from tablemill.llm.decontamination import find_contamination
from tablemill.llm.language_model import BackoffModel
from tablemill.llm.near_duplicates import find_near_duplicates
from tablemill.llm.spelling import group_variants, extract_words
from tablemill.llm.tables import read_corpus_table
from tablemill.llm.texts import null_to_empty
from tablemill.llm.tokenizer_pair import TokenizerPair
from tablemill.sources.tables import save_table
from tablemill.workspace import new_shared_path


def quality_ledger(
    spark: SparkSession,
    data_dir: str,
    policy_version: int = quality.DEFAULT_POLICY.version,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute and save each document's quality metrics and failed rules, then apply a policy to the saved table.

    ``base_failed`` marks the documents that are too short or too repetitive, which every policy rejects.
    """
    policy = {policy.version: policy for policy in quality.POLICIES}[policy_version]
    failed_bits = F.col("failed_bits")
    failure_columns = {
        "base_failed": ~quality.BASE_POLICY.keeps(failed_bits),
        "failed_rules": quality.rule_names(failed_bits),
    }
    evaluated = quality.apply_policy(
        _save_quality_metrics(spark, data_dir, output_dir), policy
    ).withColumns(failure_columns)
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated.select(
        *leading_columns,
        *[name for name in evaluated.columns if name not in leading_columns],
    )


def quality_ablations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report, per policy and quality rule, how many documents and words disabling or enabling the rule would affect."""
    return quality.compute_ablations(_save_quality_metrics(spark, data_dir, output_dir))


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = repeats.WINDOW_BYTES
) -> DataFrame:
    """Remove every ``window``-byte substring seen earlier, and report what is removed and retained per document."""
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return repeats.remove_duplicate_substrings(
        _read_texts(spark, data_dir), window
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "spans",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the documents whose five-word shingles overlap by 75% or more, and keep the first of each cluster."""
    return find_near_duplicates(_read_texts(spark, data_dir))


def boilerplate_removal(
    spark: SparkSession, data_dir: str, min_sites: int = boilerplate.MIN_SITES
) -> DataFrame:
    """Remove the lines that appear in ``min_sites`` or more sources from every document."""
    docs = read_corpus_table(spark, data_dir, "documents", "doc_id", "source", "text")
    return boilerplate.remove_boilerplate(docs, min_sites)


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 3, model_dir: str | None = None
) -> DataFrame:
    """Train a backoff model on an 80% split of the documents, and score all documents with it.

    Documents marked ``held_out`` are excluded from training, so their scores show how well the model generalises.
    """
    docs = _read_texts(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = BackoffModel.train(docs.filter(~is_held_out), model_dir, order)
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.smoothing.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document, with their offsets and similarity scores."""
    return find_contamination(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )


def page_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages as ZIP-packaged WARC files, then read them back and return each page's record metadata.

    A page whose payload was deduplicated is a revisit record, and ``refers_to`` is the page that stores the payload.
    """
    output_path = output_dir or new_shared_path(spark, "archive")
    manifest = warc_writer.write_packages(
        read_corpus_table(spark, data_dir, "pages"), output_path
    )
    headers = F.col("headers")
    page_id_header = warc_writer.PAGE_ID_HEADER.lower()
    return warc_reader.resolve_revisits(warc_reader.read_packages(manifest)).select(
        headers[page_id_header].cast("bigint").alias("page_id"),
        "payload_bytes",
        F.col("payload_sha1").alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        F.col("original_headers")[page_id_header].cast("bigint").alias("refers_to"),
        headers["warc-target-uri"].alias("url"),
    )


def piece_encoding(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document into SentencePiece ids, decode them back to text, and report digests of both.

    ``aligned_bytes`` is the number of bytes of the original text covered by the token spans.
    """
    encoded = pieces.encode(
        _read_texts(spark, data_dir),
        pieces.PieceModel.load(model_path),
        with_decoded=True,
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.element_at("offsets", -1) - F.element_at("offsets", 1)).alias(
            "aligned_bytes"
        ),
    )


def shard_assignment(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign every document a shard and a slot within it, and report its shard if one more shard were added.

    ``size`` is the text's UTF-8 byte length plus a separator, and ``text_crc32`` lets a reader verify the text.
    ``law`` names the sharding strategy, which is by key.
    """
    text_bytes = null_to_empty("text").cast("binary")
    doc_metadata = _read_texts(spark, data_dir).select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return sharding.assign_shards(doc_metadata, shards).withColumn(
        "grown_shard", sharding.shard_of("doc_id", shards + 1)
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences that each document declares, their most restrictive category and the matching sentences."""
    return licenses.scan_licenses(_read_texts(spark, data_dir)).drop("text")


def secret_scan(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Report the locations of secrets in each document without exposing their values.

    ``spans`` lists all findings as ``kind:start:end``. Findings from the three patterns are also counted by kind, and
    ``base_sha256`` is a digest of only their spans, so it does not depend on the vocabulary.
    """

    def format_spans(findings: str) -> str:
        return f"array_join(transform({findings}, found -> concat_ws(':', found.kind, found.start, found.stop)), ',')"

    pattern_spans = format_spans(
        f"filter(secrets, found -> found.kind != '{secrets.RANDOM}')"
    )
    return secrets.scan_secrets(
        _read_texts(spark, data_dir), secrets.EfficiencyTest.load(ranks_path)
    ).selectExpr(
        "doc_id",
        *[
            f"bigint(size(filter(secrets, found -> found.kind = '{kind}'))) AS n_{kind}"
            for kind in secrets.PATTERNS
        ],
        f"sha2({pattern_spans}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the corpus to a much more frequent spelling at edit distance 1, and to the root of its group."""
    return group_variants(extract_words(_read_texts(spark, data_dir)))


def token_alignment(
    spark: SparkSession,
    data_dir: str,
    a_path: str | None = None,
    b_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Align each document's byte-level BPE and SentencePiece tokens, and report how common its alignment links are.

    The document frequency of each aligned pair of token ids is saved to ``pair_counts``.
    """
    output_path = output_dir or new_shared_path(spark, "alignment")
    aligned = align(_read_texts(spark, data_dir), TokenizerPair.load(a_path, b_path))
    hashed = aligned.withColumn(
        "groups", F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    )
    statistics = LinkStatistics.gather(hashed, f"{output_path}/links")
    save_table(statistics.pair_counts(), f"{output_path}/pair_counts", "errorifexists")
    return statistics.documents().selectExpr(
        "* EXCEPT (groups)", "groups AS groups_sha256"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents", "doc_id", "text")


def _save_quality_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    output_path = output_dir or new_shared_path(spark, "quality")
    return save_table(
        quality.compute_quality_metrics(_read_texts(spark, data_dir)).drop("text"),
        f"{output_path}/ledger",
        "errorifexists",
    )
