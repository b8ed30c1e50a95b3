"""Corpus preparation pipeline: filter, strip boilerplate, deduplicate, decontaminate and tokenize raw documents.

Each stage takes a session, the previous stage's output, and the data directory. All stages but the last return
exactly the columns of ``documents`` and drop any others, regardless of name. Empty input produces empty output.
Every stage processes each text in full within a single task, so memory use is proportional to text length.
"""

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import tablemill
from tablemill.llm import boilerplate, pieces, quality
from tablemill.llm.decontamination import drop_contaminated
from tablemill.llm.minhash import MinHash
from tablemill.llm.near_duplicates import drop_near_duplicates
from tablemill.llm.scratch import freeing_shuffles
from tablemill.llm.shingle_weights import MatchConfig
from tablemill.llm.tables import files_digest, read_corpus_table
from tablemill.llm.texts import WORD_PATTERN
from tablemill.sources.tables import find_paths, save_table
from tablemill.workspace import new_shared_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Stage configuration.
POLICY = quality.DEFAULT_POLICY
MIN_SITES = boilerplate.MIN_SITES
MINHASH = MinHash()
MATCHING = MatchConfig()


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality policy, including those with null or empty text.

    Only the text is evaluated, so duplicate rows and nulls in other columns get no special handling.
    """
    return quality.keep_good(docs.select(*COLUMNS), POLICY)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, recompute ``n_chars`` for modified texts, and drop any that become empty.

    This runs before deduplication. Lines of an article mirrored by many sources, verbatim or edited, are preserved
    so that the next stage can detect the copies. Null sources count as a single source, texts that were already null
    or empty pass through, and duplicate rows are treated identically.
    """
    cleaned = boilerplate.remove_boilerplate(
        docs.select(*COLUMNS), MIN_SITES, spare_near_copies=True
    )
    unchanged = F.col("n_removed_lines") == 0
    n_chars = F.when(unchanged, F.col("n_chars")).otherwise(F.length("text"))
    return (
        cleaned.filter(unchanged | F.col("text").rlike(WORD_PATTERN))
        .withColumn("n_chars", n_chars)
        .select(*COLUMNS)
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each cluster of near duplicates.

    Exact duplicate rows are also deduplicated. Null texts and texts without words are not clustered and are kept.
    """
    return drop_near_duplicates(docs.select(*COLUMNS), MINHASH)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``.

    Only the text is evaluated. Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(
        docs.select(*COLUMNS), read_corpus_table(spark, sf_dir, "benchmark"), MATCHING
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into token ``ids``, their ``offsets`` in the text, the ``decoded`` text, and ``n_tokens``.

    All rows are encoded, including duplicates and those with a null id. Null or empty text encodes to one end token.
    """
    encoded = pieces.encode(docs, pieces.PieceModel.load(), with_decoded=True)
    return encoded.withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", decontaminate),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Prepare the documents in ``sf_dir`` for training and return the encoded corpus.

    Each stage is checkpointed as a Parquet table in ``output_dir`` (default: the shared directory) for the next stage
    to read. A rerun with the same ``output_dir`` resumes after the last completed stage, or starts over if the input
    files or settings have changed. Each stage attempt writes to a unique path, so nothing is ever overwritten.
    """
    base_dir = output_dir or new_shared_path(spark, "corpus")
    fingerprint = _input_fingerprint(spark, sf_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    with freeing_shuffles(spark):
        for name, stage in STAGES:
            fingerprint = hashlib.sha256(f"{fingerprint} {name}".encode()).hexdigest()[
                :16
            ]
            path_prefix = f"{base_dir}/{name}-{fingerprint}"
            if success_markers := find_paths(spark, f"{path_prefix}-*/_SUCCESS"):
                docs = spark.read.parquet(success_markers[0].removesuffix("/_SUCCESS"))
            else:
                docs = save_table(
                    stage(spark, docs, sf_dir),
                    f"{path_prefix}-{uuid.uuid4().hex}",
                    "errorifexists",
                )
    return docs


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Fingerprint everything that affects the output: input files (with sizes and times), tokenizer and settings."""
    file_digests = [
        files_digest(spark, sf_dir, name) for name in ("documents", "benchmark")
    ]
    model_digest = hashlib.sha256(pieces.PieceModel.load().proto).hexdigest()
    return repr(
        (
            file_digests,
            model_digest,
            tablemill.__version__,
            quality.RULES,
            POLICY,
            MIN_SITES,
            MINHASH,
            MATCHING,
        )
    )
