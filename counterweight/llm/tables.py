"""Helpers for reading corpus tables and joining results back to documents."""

from pyspark.sql import DataFrame, SparkSession

from counterweight.sources.scratch import stage

# Maximum row count and JSON-serialised size of a broadcast table.
BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 32 * 2**20
# Below this size, a file costs more to open than to read.
SMALL_FILE_BYTES = 4 * 2**20

_ROW_GROUP_BYTES = 128 * 2**20
_MAX_PARTITIONS = 2**31 - 1


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it is a single file too small for one row group per core."""
    docs = read_corpus_table(spark, folder, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    needs_repartition = (
        estimate_source_bytes(docs) < n_cores * _ROW_GROUP_BYTES
        and len(docs.inputFiles()) <= 1
    )
    return docs.repartition(n_cores, "doc_id") if needs_repartition else docs


def estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the stored size of a plan's source tables without running a job. Unknown sizes count as very large."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).computeStats().sizeInBytes())
        for i in range(sources.size())
    )


def stage_narrow(rows: DataFrame) -> DataFrame:
    """Stage a narrow table of ids and numbers, coalescing only as much as needed to avoid small files.

    The task count scales with the input size, not just the cluster size. Staging an aggregate also discards its
    partitioning, so a later join on the same key can split skewed partitions.
    """
    n_files = max(
        estimate_source_bytes(rows) // SMALL_FILE_BYTES,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return stage(rows.coalesce(n_files) if n_files <= _MAX_PARTITIONS else rows)


def stage_lookup_table(rows: DataFrame) -> DataFrame:
    """Stage the side of a join that has no text, and broadcast it if small enough to avoid shuffling the texts.

    Larger tables use a sort-merge join, where adaptive query execution splits skewed partitions.
    """
    staged = stage_narrow(rows)
    return staged.hint("broadcast" if is_broadcastable(staged) else "merge")


def is_broadcastable(staged: DataFrame) -> bool:
    """Return whether a staged table is within the broadcast row and size limits."""
    size_expr = "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    return (
        staged.count() <= BROADCAST_ROWS
        and staged.selectExpr(size_expr).first()[0] <= BROADCAST_BYTES
    )
