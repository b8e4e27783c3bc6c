"""Helpers for processing Arrow record batches with bounded memory per task."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from claimloom.scratch import materialize

Batches = Iterator[pa.RecordBatch]
Source = TypeVar("Source")
Built = TypeVar("Built")

SLICE_BYTES = 4 << 20
BATCH_BYTES = 1 << 20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def materialize_in_small_batches(df: DataFrame, label: str) -> DataFrame:
    """Materialize a job that sends full texts to Python, in Arrow batches of about `BATCH_BYTES`.

    Spark's default batches hold up to 64 MB, with several copies per task off-heap and in the
    Python worker, which slicing them in the worker cannot prevent. A limit already set on the
    session takes precedence, and the session config is restored afterwards.
    """
    conf = df.sparkSession.conf
    if conf.get(ARROW_BATCH_BYTES_CONF, None) is not None:
        return materialize(df, label)
    conf.set(ARROW_BATCH_BYTES_CONF, BATCH_BYTES)
    try:
        return materialize(df, label)
    finally:
        conf.unset(ARROW_BATCH_BYTES_CONF)


def broadcast_lazy_singleton(
    spark: SparkSession, source: Source, factory: Callable[[Source], Built]
) -> Callable[[], Built]:
    """Broadcast `source` and return a getter that builds an object from it once per Python worker.

    `source` must be plain data of bounded size.
    """
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_instance() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(broadcast.value["source"])
        return broadcast.value["built"]

    return get_instance


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices whose sizes sum to at most `max_size`. An oversized item gets its own slice."""
    cumulative_sizes, start = np.cumsum(sizes), 0
    while start < len(cumulative_sizes):
        limit = cumulative_sizes[start] - sizes[start] + max_size
        stop = max(start + 1, int(np.searchsorted(cumulative_sizes, limit, "right")))
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches so that each holds at most about `max_bytes` of the non-null `column`."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        yield from (batch[row_slice] for row_slice in chunk_by_size(sizes, max_bytes))


def find_group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start and end offsets of the runs of equal numeric `keys` in a non-empty batch."""
    columns = [batch[key].to_numpy() for key in keys]
    key_changed = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(batch)]])


def rebatch_by_group(batches: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Batches:
    """Rebatch rows sorted by `keys` so that no group spans batches. Group size must be bounded."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = find_group_offsets(combined, keys)[-2]
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a non-null string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from `data` and its byte `offsets`, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def python_values(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each pair of `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
