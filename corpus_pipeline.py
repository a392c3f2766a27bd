"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate, redact and pack.

Each stage consumes the full output of the previous one. All stages except the last preserve their input columns,
whatever their names. No stage truncates long texts, and empty input produces empty output throughout.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from counterweight.llm.decontamination import drop_contaminated
from counterweight.llm.near_duplicates import drop_near_duplicates
from counterweight.llm.packing import pack_pieces
from counterweight.llm.quality import drop_low_quality
from counterweight.llm.secret_examples import generate_synthetic_findings
from counterweight.llm.secret_scan import SECRET_MARKER, SecretScanner
from counterweight.llm.tables import read_corpus_table, read_documents
from counterweight.llm.tokenizer import TokenFormat, Vocabulary, tokenize_to_pieces
from counterweight.sources.scratch import stage


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail a quality rule, including null and empty texts. Rows are evaluated independently."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated rows and clusters of texts with 80% five-word shingle overlap, keeping the lowest id.

    Rows with no id or no words never match another row and are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain 80% of a benchmark item's five-word shingles. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a marker and update ``n_chars``. All rows are kept, and null texts stay null."""
    scanner = SecretScanner.train(generate_synthetic_findings(spark))
    redacted = scanner.redact(
        docs, path="source" if "source" in docs.columns else "NULL"
    )
    updated_n_chars = expr(
        f"IF(contains(text, '{SECRET_MARKER}'), length(text), n_chars)"
    )
    return (
        redacted.withColumn("n_chars", updated_n_chars)
        if "n_chars" in docs.columns
        else redacted
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its 16-bit token ids and position in a sequence of up to 2048 tokens.

    A null or empty text yields only the end token. The result can be passed directly to ``shards.write_shards``.
    """
    token_format = TokenFormat(
        Vocabulary.load("word_bpe_49k.json"), end_id=0, id_bytes=2
    )
    return pack_pieces(
        tokenize_to_pieces(docs, token_format), token_format.sequence_length
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, staging each result as Parquet on shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
