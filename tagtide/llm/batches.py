"""Executor-side helpers for splitting Arrow batches into bounded slices and processing segments of flat arrays."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 20
BATCH_BYTES = 4 << 20

_BYTES_PER_ROW = 128
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

TextFunction = Callable[[pa.Array], pa.Array | np.ndarray | list | dict]


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the maximum Arrow batch size in bytes, unless the session already configures one.

    By default a batch of documents is many times larger than what a task processes at once, and the JVM and Python
    each keep several off-heap copies of it.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def text_udf(
    func_factory: Callable[[], TextFunction],
    result_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply an Arrow UDF to ``text``, calling ``func_factory`` once per task to create the function.

    The function receives slices of complete texts, with nulls replaced by empty strings, and returns an array, a list,
    or a dict of columns for a struct. The UDF is marked nondeterministic so that a filter never evaluates it twice.
    """
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for texts in batches:
            for row_slice in iter_text_slices(texts, slice_bytes):
                yield _to_arrow_array(func(texts[row_slice]), arrow_type)

    return F.arrow_udf(process_batches, result_type).asNondeterministic()(
        sanitize_text()
    )


def sanitize_text() -> Column:
    """Return ``text`` with nulls converted to empty strings and invalid UTF-8 sequences replaced."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows with at most ``max_bytes`` of text. An oversized text gets its own slice."""
    return iter_bounded_slices(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _BYTES_PER_ROW, max_bytes
    )


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive items whose total size is at most ``limit``. An oversized item gets its own slice."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` into one array."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers between each pair of consecutive offsets."""
    return np.diff(counts_to_offsets(values)[offsets])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_records(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the records between consecutive offsets into one binary value each, to avoid per-record shuffle overhead."""
    byte_offsets = (np.asarray(offsets) * records.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(records.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def unpack_records(
    packed: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values, returning the records and the record count per value."""
    counts = pc.binary_length(packed).to_numpy() // dtype.itemsize
    return np.frombuffer(b"".join(packed.to_pylist()), dtype), counts


def _to_arrow_array(
    values: pa.Array | np.ndarray | list | dict, arrow_type: pa.DataType
) -> pa.Array:
    if isinstance(values, dict):
        columns = [
            _to_arrow_array(values[field.name], field.type) for field in arrow_type
        ]
        return pa.StructArray.from_arrays(columns, fields=list(arrow_type))
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )
