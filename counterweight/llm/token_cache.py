"""Persistent cache of token counts, computed once per distinct text and tokenizer version and reused across runs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from counterweight.functions.sql import exprs
from counterweight.llm.batches import (
    CLEAN_TEXT_EXPR,
    iter_chunks,
    configure_arrow_batch_size,
)
from counterweight.llm.tables import stage_lookup_table
from counterweight.llm.tokenizer import ENCODE_BYTES, Vocabulary
from counterweight.operators.relational import proportional_salted_join
from counterweight.sources.files import Folder, escape_glob
from counterweight.sources.scratch import stage, stage_with_metrics

_CACHE_SCHEMA = "digest binary, n_tokens long"


class TokenCache:
    """Token counts keyed by the SHA-256 of the normalised text, stored in one Parquet folder per tokenizer version.

    The cache is append-only and its entries are independent. Interrupted or concurrent runs can
    leave missing or duplicate entries, but never incorrect ones.
    """

    def __init__(
        self, spark: SparkSession, folder: str, vocabulary: Vocabulary
    ) -> None:
        self.spark, self.vocabulary = spark, vocabulary
        self._root = Folder(spark, folder)
        self._name = f"tokenizer={vocabulary.digest}"
        self.path = f"{self._root.path}/{self._name}"

    def entries(self) -> DataFrame:
        """Return the cache entries for this tokenizer version."""
        if not self._root.glob(self._name):
            return self.spark.sql(
                "SELECT binary(NULL) AS digest, bigint(NULL) AS n_tokens WHERE false"
            )
        return self.spark.read.schema(_CACHE_SCHEMA).parquet(escape_glob(self.path))

    def count_tokens(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``was_cached`` (cached by an earlier run) for each row.

        Lookups use only the digest. Texts are reread only on cache misses, and identical texts are encoded once.
        A null text is treated as empty and has no tokens. Duplicate rows and null ids are preserved, and empty
        input returns no rows. Texts are never truncated, and other columns are ignored.
        """
        contents = self._contents(docs)
        keys = stage(contents.drop("content"))
        key_counts = keys.groupBy("digest", "doc_id").agg(
            *exprs("count(*) AS n", "count(*) > 1 AS is_repeated")
        )
        representatives = key_counts.groupBy("digest").agg(
            *exprs("min(struct(is_repeated, doc_id)) AS owner", "sum(n) AS key_rows")
        )
        digests, miss_counts = stage_with_metrics(
            representatives.select("digest", "key_rows", "owner.*").join(
                self._counts(), "digest", "left"
            ),
            single="count_if(n_tokens IS NULL AND NOT is_repeated)",
            repeated="count_if(n_tokens IS NULL AND is_repeated)",
        )
        misses = digests.filter("n_tokens IS NULL")
        if miss_counts["single"]:
            self._append(
                _filter_by_keys(
                    contents,
                    misses.filter("NOT is_repeated"),
                    keys,
                    2 * miss_counts["single"] > keys.count(),
                )
            )
        if miss_counts["repeated"]:
            self._append(
                _filter_by_keys(
                    contents, misses.filter("is_repeated"), keys
                ).dropDuplicates(["digest"])
            )
        cache_status = digests.selectExpr(
            "digest", "key_rows", "n_tokens IS NOT NULL AS was_cached"
        )
        token_counts = stage(cache_status.join(self._counts(), "digest"))
        return proportional_salted_join(keys, token_counts, "digest", "doc_id").select(
            "doc_id", "n_bytes", "n_tokens", "was_cached"
        )

    def _counts(self) -> DataFrame:
        return self.entries().groupBy("digest").agg(*exprs("min(n_tokens) AS n_tokens"))

    def _contents(self, docs: DataFrame) -> DataFrame:
        """Normalise and hash texts, using only the tokenizer's own normalisation so equal digests mean equal counts."""
        content_expr = (
            r"regexp_replace(text, r'\s+', ' ')"
            if self.vocabulary.collapses_white_space
            else "text"
        )
        return (
            docs.selectExpr("doc_id", f"{CLEAN_TEXT_EXPR} AS text")
            .selectExpr(
                "doc_id",
                "bigint(octet_length(text)) AS n_bytes",
                f"{content_expr} AS content",
            )
            .selectExpr("*", "unhex(sha2(content, 256)) AS digest")
        )

    def _append(self, contents: DataFrame) -> None:
        configure_arrow_batch_size(self.spark)
        vocabulary = self.vocabulary

        @arrow_udf("long")
        def encode_and_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = None
            for texts in batches:
                encode = encode or vocabulary.encoder()
                yield pa.array(
                    np.concatenate(
                        [
                            np.diff(encode(chunk)[1])
                            for chunk in iter_chunks(texts, ENCODE_BYTES)
                        ]
                    )
                )

        contents.select(
            "digest", encode_and_count("content").alias("n_tokens")
        ).write.mode("append").parquet(self.path)


def _filter_by_keys(
    contents: DataFrame,
    target_keys: DataFrame,
    all_keys: DataFrame,
    use_anti_join: bool = False,
) -> DataFrame:
    """Filter by the smaller key set: semi-join the targets (warm cache) or anti-join their complement (cold cache)."""
    key_expr = "struct(doc_id, digest) AS row_key"
    keyed = contents.selectExpr("*", key_expr)
    target_keys = target_keys.selectExpr(key_expr)
    if use_anti_join:
        return keyed.join(
            stage_lookup_table(
                all_keys.selectExpr(key_expr).join(target_keys, "row_key", "left_anti")
            ),
            "row_key",
            "left_anti",
        )
    return keyed.join(stage_lookup_table(target_keys), "row_key", "left_semi")
