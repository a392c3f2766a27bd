"""Write and read shards of token ids in training order.

A keyed permutation assigns each sequence a global slot. A shard stores a contiguous range of slots as a flat array
of ids with a fixed stride. A trainer reads the shards sequentially and only needs the next slot number to resume.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from itertools import accumulate, batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from counterweight.functions.sql import exprs
from counterweight.llm.batches import (
    CLEAN_TEXT_EXPR,
    to_binary_array,
    counts_to_offsets,
    configure_arrow_batch_size,
)
from counterweight.llm.permutation import FeistelPermutation
from counterweight.llm.storage import list_file_names, new_file, open_file
from counterweight.llm.tokenizer import PIECE_SCHEMA, TokenFormat
from counterweight.session import parallelism
from counterweight.sources.scratch import create_scratch_folder

_LAYOUT, _COMPLETE = "layout.json", "_SUCCESS"
_READ_BYTES = 4 * 2**20


@dataclass(frozen=True)
class ShardLayout:
    """Metadata a reader needs to locate a slot. ``fingerprint`` is a checksum of the content."""

    key: str
    n_sequences: int
    sequence_length: int
    id_bytes: int
    pad_id: int
    sequences_per_shard: int
    fingerprint: str

    @classmethod
    def read(cls, folder: str) -> "ShardLayout":
        """Load the layout from a shard folder."""
        with open_file(f"{folder}/{_LAYOUT}") as file:
            return cls(**json.loads(file.read()))

    @property
    def stride(self) -> int:
        """Bytes per sequence."""
        return self.sequence_length * self.id_bytes

    @property
    def n_shards(self) -> int:
        """The number of shard files; only the last may be partially filled."""
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def permutation(self) -> FeistelPermutation:
        """The permutation that maps sequence ids to slots."""
        return FeistelPermutation(self.n_sequences, self.key)

    def slots(self, shard: int) -> range:
        """Return the range of slots stored in a shard."""
        return range(self.n_sequences)[
            shard * self.sequences_per_shard : (shard + 1) * self.sequences_per_shard
        ]


def shard_name(shard: int) -> str:
    """Return the file name of a shard."""
    return f"shard-{shard:08d}.bin"


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each query's shuffle files on completion instead of waiting for garbage collection."""
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "true")
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)


def concatenate_documents(docs: DataFrame, token_format: TokenFormat) -> DataFrame:
    """Concatenate documents in id order and split them into fixed-length sequences; an alternative to ``pack_pieces``.

    Returns ``doc_id``, ``sequence_id``, ``offset`` and ``ids`` for each document segment in a sequence. Null ids
    sort first and ties are broken by a hash of the text, so the result doesn't depend on partitioning. Duplicate
    rows are kept, and a null or empty text yields only the end id. Long texts span as many sequences as needed.
    Other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    sequence_length = token_format.sequence_length
    id_bytes = token_format.id_bytes

    def encode_with_offsets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for pieces in token_format.cut(batches):
            offsets = running_total + counts_to_offsets(pieces["length"].to_numpy())
            running_total = offsets[-1]
            yield pieces.append_column("place", pa.array(offsets[:-1]))

    configure_arrow_batch_size(spark)
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", f"{CLEAN_TEXT_EXPR} AS text")
    sort_keys = exprs("doc_id", "xxhash64(text)")
    sorted_texts = texts.repartitionByRange(
        parallelism(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    encoded = sorted_texts.mapInArrow(
        encode_with_offsets, f"{PIECE_SCHEMA}, place long"
    )
    encoded = encoded.selectExpr(
        "doc_id", "length", "ids", "place", "spark_partition_id() AS part"
    )
    path = f"{create_scratch_folder(spark, 'tokens')}/rows"
    with _eager_shuffle_cleanup(spark):
        encoded.write.parquet(path, compression="zstd")
    staged = spark.read.schema(encoded.schema).parquet(path)
    partition_sizes = dict(staged.groupBy("part").sum("length").collect())
    partition_offsets = accumulate(
        (
            partition_sizes.get(part, 0)
            for part in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    return (
        staged.selectExpr(
            "*",
            f"array({', '.join(f'{offset}L' for offset in partition_offsets)})[part] + place AS first",
        )
        .selectExpr(
            "*",
            f"explode(sequence(first div {sequence_length}, (first + length - 1) div {sequence_length})) AS sequence_id",
        )
        .selectExpr("*", f"greatest(first, sequence_id * {sequence_length}) AS cut")
        .selectExpr(
            "doc_id",
            "sequence_id",
            f"cut % {sequence_length} AS offset",
            f"substring(ids, int(cut - first) * {id_bytes} + 1, int({sequence_length} - cut % {sequence_length}) * {id_bytes}) AS ids",
        )
    )


def write_shards(
    segments: DataFrame,
    folder: str,
    token_format: TokenFormat,
    key: str,
    sequences_per_shard: int = 8192,
    waves: int = 4,
) -> ShardLayout:
    """Write sequences, given as rows of ``sequence_id``, ``offset`` and ``ids``, in an order seeded by ``key``.

    Sequence ids must be contiguous from 0. Unfilled positions are padded with the end id. Rows containing a null
    are dropped. Where rows are duplicated or overlap, the first by offset and ids takes precedence. Empty input
    produces a layout with no shards.

    Shards are written in up to ``waves`` batches, which limits shuffle disk usage while keeping all cores busy.
    Each shard is written atomically, and a rerun writes only the missing ones. Raises ``FileExistsError`` if the
    folder was initialised with different content or settings.
    """
    segments = segments.select("sequence_id", "offset", "ids").dropna()
    end_offset_expr = f"offset + length(ids) / {token_format.id_bytes}"
    n_sequences, n_expected, n_out_of_bounds, fingerprint = segments.selectExpr(
        "count(DISTINCT sequence_id)",
        "coalesce(max(sequence_id) + 1, 0)",
        f"count_if(least(sequence_id, offset) < 0 OR {end_offset_expr} > {token_format.sequence_length})",
        "string(coalesce(sum(cast(xxhash64(sequence_id, offset, ids) AS decimal(38))), 0))",
    ).first()
    if n_sequences != n_expected or n_out_of_bounds:
        raise ValueError(
            "Sequence ids must be gapless from 0, and ids must lie inside their sequence"
        )
    layout = ShardLayout(
        key,
        n_sequences,
        token_format.sequence_length,
        token_format.id_bytes,
        token_format.end_id,
        sequences_per_shard,
        fingerprint,
    )
    existing_files = _init_or_validate_layout(folder, layout)
    missing_shards = [
        shard
        for shard in range(layout.n_shards)
        if shard_name(shard) not in existing_files
    ]
    shards_per_wave = max(
        -(-layout.n_shards // waves),
        segments.sparkSession.sparkContext.defaultParallelism,
    )
    with _eager_shuffle_cleanup(segments.sparkSession):
        for wave in batched(missing_shards, shards_per_wave):
            _write_wave(segments, folder, layout, np.array(wave))
    with new_file(f"{folder}/{_COMPLETE}"):
        return layout


def _init_or_validate_layout(folder: str, layout: ShardLayout) -> set[str]:
    """Write the layout to an empty folder, or validate it against the stored one. Return the existing file names."""
    existing_files = {
        name for name in list_file_names(folder) if not name.startswith(".")
    }
    if not existing_files:
        with new_file(f"{folder}/{_LAYOUT}") as file:
            file.write(json.dumps(asdict(layout), indent=2).encode())
    elif _LAYOUT not in existing_files or ShardLayout.read(folder) != layout:
        raise FileExistsError(f"{folder} holds other content; write to a new folder")
    return existing_files


def _write_wave(
    segments: DataFrame, folder: str, layout: ShardLayout, shards: np.ndarray
) -> None:
    """Write the given shards, one partition each. Slots are uniformly distributed, so no range sampling is needed."""

    @arrow_udf("slot long, task int")
    def assign_slot_and_partition(sequence_ids: pa.Array) -> pa.Array:
        slots = layout.permutation.forward(sequence_ids.to_numpy())
        shard_ids = slots // layout.sequences_per_shard
        partition_ids = pa.array(
            np.searchsorted(shards, shard_ids),
            pa.int32(),
            mask=~np.isin(shard_ids, shards),
        )
        return pa.StructArray.from_arrays([slots, partition_ids], ["slot", "task"])

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pad_token = layout.pad_id.to_bytes(layout.id_bytes, "little")
        shard_bytes = layout.sequences_per_shard * layout.stride
        rows = (
            row
            for batch in batches
            for row in zip(batch["position"].to_pylist(), batch["ids"].to_pylist())
        )
        for shard, shard_rows in groupby(rows, lambda row: row[0] // shard_bytes):
            with new_file(f"{folder}/{shard_name(shard)}") as file:
                write_position = shard * shard_bytes
                for position, ids in shard_rows:
                    padding = pad_token * (
                        (position - write_position) // layout.id_bytes
                    )
                    write_position += file.write(
                        padding + ids[max(write_position - position, 0) :]
                    )
                file.write(
                    pad_token
                    * (
                        (layout.slots(shard).stop * layout.stride - write_position)
                        // layout.id_bytes
                    )
                )
            yield pa.record_batch({"shard": [shard]})

    assigned = segments.withColumn(
        "place", assign_slot_and_partition("sequence_id")
    ).selectExpr(
        f"place.slot * {layout.stride} + offset * {layout.id_bytes} AS position",
        "ids",
        "explode(array_compact(array(place.task))) AS task",
    )
    partitioned = assigned.repartitionById(
        len(shards), expr("task")
    ).sortWithinPartitions("position", "ids")
    partitioned.mapInArrow(write_partition, "shard long").count()


def read_sequences(folder: str, from_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at ``from_slot``."""
    layout = _read_completed_layout(folder)
    for shard in range(from_slot // layout.sequences_per_shard, layout.n_shards):
        for _, block in _read_blocks(folder, layout, shard, from_slot):
            yield from block


def read_shards(spark: SparkSession, folder: str, from_slot: int = 0) -> DataFrame:
    """Read sequences as a DataFrame of ``slot``, ``sequence_id``, ``shard``, ``byte_offset`` and padded ``ids``."""
    layout = _read_completed_layout(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for slots, block in _read_blocks(folder, layout, shard, from_slot):
                ids = to_binary_array(
                    block.ravel(), np.arange(len(slots) + 1) * layout.sequence_length
                )
                yield pa.record_batch(
                    {
                        "slot": slots,
                        "sequence_id": layout.permutation.backward(slots),
                        "ids": ids,
                    }
                )

    shards = spark.range(
        from_slot // layout.sequences_per_shard,
        layout.n_shards,
        1,
        max(layout.n_shards, 1),
    )
    return shards.mapInArrow(
        read_partition, "slot long, sequence_id long, ids binary"
    ).selectExpr(
        "slot",
        "sequence_id",
        f"slot div {layout.sequences_per_shard} AS shard",
        f"slot % {layout.sequences_per_shard} * {layout.stride} AS byte_offset",
        "ids",
    )


def _read_completed_layout(folder: str) -> ShardLayout:
    if _COMPLETE not in list_file_names(folder):
        raise FileNotFoundError(f"{folder} holds no complete set of shards")
    return ShardLayout.read(folder)


def _read_blocks(
    folder: str, layout: ShardLayout, shard: int, from_slot: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a shard's slots and sequences in blocks of a few megabytes, using a single seek."""
    shard_slots = layout.slots(shard)
    slots_per_block = max(_READ_BYTES // layout.stride, 1)
    first_slot = min(max(from_slot, shard_slots.start), shard_slots.stop)
    with open_file(f"{folder}/{shard_name(shard)}") as file:
        file.seek((first_slot - shard_slots.start) * layout.stride)
        for start in range(first_slot, shard_slots.stop, slots_per_block):
            slots = np.arange(start, min(start + slots_per_block, shard_slots.stop))
            ids = np.frombuffer(
                file.read(len(slots) * layout.stride), f"<u{layout.id_bytes}"
            )
            yield slots, ids.reshape(len(slots), layout.sequence_length)
