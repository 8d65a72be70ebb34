"""Helpers for applying NumPy kernels to untruncated texts in size-bounded slices of each partition."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattloom.operators.columns import project

TEXT = "coalesce(text, '')"
VALID_TEXT = f"make_valid_utf8({TEXT})"

# Limit the input per kernel call so its arrays fit in the CPU cache. An oversized text gets a slice of its own.
MAX_SLICE_ROWS = 512
_MAX_SLICE_BYTES = 1 << 19


class _PickleByValue:
    """Wrapper that unpickles as the wrapped value, even where the value's classes cannot be imported."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size. A plain broadcast would require this package on the executors."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def iter_slices(
    sizes: np.ndarray,
    max_bytes: int = _MAX_SLICE_BYTES,
    most_rows: int = MAX_SLICE_ROWS,
) -> Iterator[slice]:
    """Yield consecutive row slices within the byte and row limits, given each row's size in bytes."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + most_rows)
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of a text array within the default byte and row limits."""
    return iter_slices(pc.binary_length(texts).to_numpy())


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones based on the size of their ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    )


def map_texts(
    docs: DataFrame, kernel: Callable[[pa.Array], Sequence], added_schema: str
) -> DataFrame:
    """Replace ``text`` with the columns ``kernel`` computes from it, declared as DDL in ``added_schema``."""
    passthrough_fields = [field for field in docs.schema if field.name != "text"]
    schema = StructType([*passthrough_fields, *StructType.fromDDL(added_schema)])
    column_names = schema.names

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                [*batch.columns[:-1], *kernel(batch["text"])], column_names
            )

    return project(
        docs, column_names[: len(passthrough_fields)], {"text": VALID_TEXT}
    ).mapInArrow(apply_kernel, schema)


def apply_text_kernel(kernel: Callable[[pa.Array], pa.Array], data_type: str) -> Column:
    """Return a column that applies ``kernel`` to ``text``. Other columns are not sent to the Python workers."""

    @F.arrow_udf(data_type)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[row_slice]) for row_slice in iter_text_slices(texts)]
        )

    return apply_kernel(F.expr(VALID_TEXT))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    _, offset_buffer, data_buffer = texts.buffers()
    offset_dtype = (
        np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(offset_buffer, offset_dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from values and offsets. Hashes are reinterpreted as int64, as Spark has no uint64."""
    signed_values = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(offsets.astype(np.int32), signed_values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list array and the offsets that delimit each list."""
    return pc.list_flatten(lists).to_numpy(), sizes_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )
