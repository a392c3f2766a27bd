"""Queries that run the corpus operators with production settings on the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from counterweight.llm.decontamination import find_contamination
from counterweight.llm.identifiers import BASE_DETECTORS
from counterweight.llm.near_duplicates import SimilarityRule, find_near_duplicates
from counterweight.llm.packing import pack_pieces
from counterweight.llm.quality import evaluate_quality
from counterweight.llm.quality_rules import (
    MAX_REPEAT_PERCENT,
    MIN_WORDS,
    compute_text_metrics,
)
from counterweight.llm.sanitisation import SanitisationPolicy, sanitise
from counterweight.llm.secret_examples import generate_synthetic_findings
from counterweight.llm.secret_scan import SecretScanner
from counterweight.llm.shards import concatenate_documents, read_shards, write_shards
from counterweight.llm.tables import read_corpus_table, read_documents
from counterweight.llm.token_cache import TokenCache
from counterweight.llm.tokenizer import TokenFormat, Vocabulary, tokenize_to_pieces
from counterweight.sources.scratch import create_scratch_folder


def secret_findings(spark: SparkSession, data: str) -> DataFrame:
    """Return each candidate secret with its random forest prediction. Values are hashed to avoid leaking them."""
    findings = SecretScanner.train(generate_synthetic_findings(spark)).scan(
        read_documents(spark, data), path="source"
    )
    return findings.selectExpr(
        "doc_id",
        "start",
        "end",
        "sha2(value, 256) AS value_sha256",
        "score",
        "is_secret",
    )


def benchmark_leaks(spark: SparkSession, data: str) -> DataFrame:
    """Return (document, benchmark item) pairs where the document has at least 80% of the item's five-word shingles."""
    return find_contamination(
        read_documents(spark, data), read_corpus_table(spark, data, "benchmark")
    )


def quality_verdicts(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's text metrics, whether it fails the base checks, and whether it passes the cascade."""
    evaluated = evaluate_quality(read_documents(spark, data)).withColumn(
        "measures", compute_text_metrics()
    )
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return evaluated.select("doc_id", "measures.*", "rejected_by").selectExpr(
        "* EXCEPT (rejected_by)",
        f"{base_failed} AS base_failed",
        "rejected_by IS NULL AS kept",
    )


def personal_data_spans(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's identifier counts and hashes, and all spans to redact as ``kind:start:end``."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    kinds = [detector.kind for detector in BASE_DETECTORS]
    counts = [
        f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
        for kind in (*kinds, "term")
    ]
    identifiers = format_spans("filter(spans, s -> s.kind != 'term')")
    return sanitise(
        read_documents(spark, data), SanitisationPolicy(protect_groups=True)
    ).selectExpr(
        "doc_id",
        *counts[:-1],
        f"sha2({identifiers}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
        counts[-1],
        "sha2(sanitised, 256) AS sanitised_sha256",
    )


def token_counts(
    spark: SparkSession, data: str, cache: str | None = None, limit: int = 1024
) -> DataFrame:
    """Count bytes and byte-level BPE tokens per document. Pass a ``cache`` folder to reuse counts across runs."""
    token_cache = TokenCache(
        spark,
        cache or create_scratch_folder(spark, "token-cache"),
        Vocabulary.load("byte_bpe_50k.json"),
    )
    counts = token_cache.count_tokens(read_documents(spark, data))
    return counts.selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {limit} AS over_limit",
        "was_cached",
    )


def near_duplicate_classes(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's connected component, linking documents that share at least 85% of three-word shingles."""
    return find_near_duplicates(
        read_documents(spark, data), SimilarityRule(shingle_words=3, percent=85)
    ).drop("n_rows")


def packed_sequences(spark: SparkSession, data: str) -> DataFrame:
    """Return the best-fit packing position of each document piece, with a checksum of its 32-bit token ids."""
    token_format = TokenFormat(Vocabulary.load("word_bpe_49k.json"), end_id=0)
    pieces = tokenize_to_pieces(read_documents(spark, data), token_format)
    return pack_pieces(
        pieces.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"),
        token_format.sequence_length,
    )


def training_shards(
    spark: SparkSession, data: str, output: str | None = None, key: str = "epoch-1"
) -> DataFrame:
    """Write all documents as shuffled shards of 16-bit token ids, then read back each slot with a checksum."""
    token_format = TokenFormat(
        Vocabulary.load("byte_bpe_50k.json"), end_id=50256, id_bytes=2
    )
    folder = output or create_scratch_folder(spark, "shards")
    write_shards(
        concatenate_documents(
            read_corpus_table(spark, data, "documents"), token_format
        ),
        folder,
        token_format,
        key,
    )
    return read_shards(spark, folder).selectExpr(
        "* EXCEPT (ids)", "crc32(ids) AS ids_crc32"
    )
