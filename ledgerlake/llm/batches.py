"""Helpers for running NumPy and Arrow code on size-limited batch slices in Spark tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20

_VALUES_PER_CHUNK = 1 << 16
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MB, unless the session already sets a limit.

    Larger batches would be sliced anyway, and their buffers use off-heap executor memory.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 8_000_000)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices, each smaller than `limit` plus the size of one row."""
    slice_ids = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text, or 0 for nulls."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about `limit` bytes each, without splitting any text."""
    return slice_by_size(byte_lengths(texts) + 1, limit)


def sliced(
    batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `limit` bytes of `text`."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], limit):
            yield batch[row_slice]


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, limit: int = SLICE_BYTES
) -> Callable[[Column | str], Column]:
    """Wrap a vectorized text function as an Arrow UDF, passing nulls to it as empty strings."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_slices(texts, limit):
                yield func(texts[row_slice].fill_null(""))

    return F.arrow_udf(apply, return_type)


def sum_over_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: int | tuple[int, ...],
) -> np.ndarray:
    """Apply `func` to each partition and return the element-wise sum of the resulting arrays.

    Spark aggregates by array index, so the driver collects one array regardless of the task count.
    """

    def compute_sparse_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        values = func(batches).ravel()
        indices = np.flatnonzero(values)
        yield pa.record_batch(
            {"place": indices, "value": values[indices].astype(np.float64)}
        )

    partial_sums = df.mapInArrow(compute_sparse_entries, "place long, value double")
    sums = partial_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.flat[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return total


def dense_sum_over_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum large, dense arrays like `sum_over_partitions`, shuffling them as float32 chunks."""

    def emit_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = func(batches).astype(np.float32, copy=False).ravel()
        for start in range(0, len(values), _VALUES_PER_CHUNK):
            chunk = values[start : start + _VALUES_PER_CHUNK]
            if chunk.any():
                yield pa.record_batch({"first": [start], "strip": [chunk.tobytes()]})

    def sum_chunks(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in batch["strip"].to_pylist())
        summed = sum(
            np.frombuffer(chunk, np.float32).astype(np.float64) for chunk in chunks
        )
        chunk = summed.astype(np.float32).tobytes()
        yield pa.record_batch({"first": [key[0].as_py()], "strip": [chunk]})

    schema = "first long, strip binary"
    total = np.zeros(shape)
    sums = (
        df.mapInArrow(emit_chunks, schema)
        .groupBy("first")
        .applyInArrow(sum_chunks, schema)
        .toArrow()
    )
    for start, chunk in zip(sums["first"].to_pylist(), sums["strip"]):
        total.ravel()[start : start + _VALUES_PER_CHUNK] = np.frombuffer(
            chunk.as_buffer(), np.float32
        )
    return total


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit them."""
    binary = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, binary.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_positions(offsets: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for empty segments."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten(column: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return values and offsets (the inverse of `to_list_array`), treating null lists as empty."""
    return column.flatten(), sizes_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()
