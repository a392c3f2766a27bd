"""Stage intermediate results on shared storage so they survive executor loss."""

import tempfile
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from counterweight.sources.files import Folder

BROADCAST_BYTES = 32 * 2**20


def get_checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``. Only a local session may do without."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if context.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = Folder(spark, tempfile.gettempdir()).create_temporary(
            f"counterweight-{uuid.uuid4().hex}"
        )
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage that is removed when the application ends."""
    return Folder(spark, get_checkpoint_root(spark)).create_temporary(
        f"{label}-{uuid.uuid4().hex}"
    )


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table so they can be reused without recomputation."""
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'stage')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage_with_metrics(
    rows: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage ``rows`` and return the staged table along with the named aggregate metrics."""
    staged = stage(rows)
    return staged, dict(zip(metrics, staged.selectExpr(*metrics.values()).first()))


def stage_lookup_table(rows: DataFrame) -> DataFrame:
    """Checkpoint the lookup side of a join and add a join hint based on its measured size.

    Tables up to ``BROADCAST_BYTES`` are broadcast. Larger tables use a sort-merge join, where adaptive
    query execution splits skewed partitions.
    """
    get_checkpoint_root(rows.sparkSession)
    staged = rows.checkpoint()
    return staged.hint("broadcast" if fits_broadcast(staged) else "merge")


def fits_broadcast(staged: DataFrame) -> bool:
    """Return whether the estimated size of a materialized table is at most ``BROADCAST_BYTES``."""
    row_size = " + ".join(
        _estimate_size_expr(field.name, field.dataType) for field in staged.schema
    )
    return (
        staged.selectExpr(f"coalesce(sum({row_size}), 0)").first()[0] <= BROADCAST_BYTES
    )


def _estimate_size_expr(value: str, kind: DataType) -> str:
    """Build SQL that estimates a value's in-memory size. Array elements must be numbers or structs of numbers."""
    if isinstance(kind, ArrayType):
        width = (
            len(kind.elementType) + 2 if isinstance(kind.elementType, StructType) else 1
        )
        return f"24L + {8 * width}L * coalesce(array_size({value}), 0)"
    return (
        f"16L + coalesce(octet_length({value}), 0)"
        if isinstance(kind, StringType)
        else "8L"
    )
