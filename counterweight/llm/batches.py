"""Helpers for processing Arrow batches as NumPy arrays inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# Normalized document text shared by all operators: non-null and valid UTF-8.
CLEAN_TEXT_EXPR = "make_valid_utf8(coalesce(string(text), ''))"

BATCH_BYTES = 2 * 2**20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``BATCH_BYTES``, unless the session already sets a limit.

    Spark's default is 64 MB, and the executor and its Python worker each keep several copies of a batch.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, BATCH_BYTES)


def get_data_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and its ``n + 1`` value offsets."""
    _, offsets_buffer, data = values.buffers()
    dtype = (
        np.int64 if values.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(offsets_buffer, dtype, values.offset + len(values) + 1)[
        values.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one value for each segment of ``data`` between consecutive offsets."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def iter_chunks(texts: pa.Array, chunk_bytes: int = 2**19) -> Iterator[pa.Array]:
    """Yield slices of about ``chunk_bytes``, so memory use is independent of batch size. Texts are never split."""
    _, offsets = get_data_and_offsets(texts)
    for start, end in pairwise(run_offsets(offsets[:-1] // chunk_bytes)):
        yield texts.slice(start, end - start)
    # Python workers are reused across tasks, so release the Arrow allocator's cached memory before going idle.
    pa.default_memory_pool().release_unused()


def run_offsets(keys: np.ndarray) -> list[int]:
    """Return the start offset of each run of equal keys, followed by the total length."""
    return [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def expand_segments(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given segment lengths, return each element's segment index and its position within that segment."""
    segment_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - counts_to_offsets(counts)[segment_ids],
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to zero."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.int64)
    return sums


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per key from input sorted by ``key``. Far cheaper than ``applyInArrow`` for tiny groups."""
    slices, current_key = [], None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        for start, end in pairwise(run_offsets(keys)):
            if slices and keys[start] != current_key:
                yield slices[0] if len(slices) == 1 else pa.concat_batches(slices)
                slices = []
            current_key = keys[start]
            slices.append(batch.slice(start, end - start))
    if slices:
        yield pa.concat_batches(slices)


def rows_to_batches(
    rows: Iterable[tuple],
    schema: pa.Schema,
    estimate_bytes: Callable[[tuple], int] = lambda row: 0,
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into record batches of at most a few thousand rows or a few megabytes."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += 1024 + estimate_bytes(row)
        if buffered_bytes >= 2**22:
            yield pa.record_batch(list(zip(*buffer)), schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema)
