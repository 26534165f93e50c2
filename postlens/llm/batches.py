"""Helpers for running NumPy code on size-bounded column slices, keeping task memory independent of input size."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postlens.operators.frames import with_column_computed_once

SLICE_BYTES = 2**21
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**23 - 2**17

SliceFunction = Callable[[pa.Array], pa.Array]


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. The words of text `i` are `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    codes: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray


def to_valid_utf8(column: Column | str) -> Column:
    """Convert a string column to valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(column), lit(""))


def map_slices(
    column: Column,
    make_slice_fn: Callable[[], SliceFunction],
    return_type: str,
    max_size: int = SLICE_BYTES,
) -> Column:
    """Apply an Arrow UDF to `column` in slices. Each task calls `make_slice_fn` once to build the slice function.

    Spark keeps several off-heap copies of each batch, so this lowers the Arrow batch size from 64 MB to
    8 MB unless the session already sets it. The batch size does not affect results.
    """

    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slice_fn = None
        for batch in batches:
            slice_fn = slice_fn or make_slice_fn()
            yield from (
                slice_fn(batch[chunk]) for chunk in slice_by_size(batch, max_size)
            )
            pa.default_memory_pool().release_unused()

    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, str(_BATCH_BYTES))
    return arrow_udf(compute_slices, return_type)(column)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row and expand its fields into columns, replacing any with the same names."""
    temp_name = f"fields_{uuid.uuid4().hex}"
    struct_df = with_column_computed_once(df, temp_name, struct_col)
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def slice_by_size(values: pa.Array, max_size: int = SLICE_BYTES) -> list[slice]:
    """Return slices of about `max_size` bytes or list elements each, without splitting any value."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return chunk_by_size(sizes.fill_null(0).to_numpy(), max_size)


def chunk_by_size(sizes: np.ndarray, max_size: int) -> list[slice]:
    """Group consecutive items into chunks that exceed `max_size` by at most the size of their last item."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // max_size, prepend=-1)
    )
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    ]


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each position up to the last offset."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting `data` at `offsets`, which are in elements rather than bytes."""
    byte_offsets = (
        offsets.astype(np.int64) * data.itemsize
        if len(offsets)
        else np.zeros(1, np.int64)
    )
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(byte_offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def to_python_values(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list. Several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build a list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def int_list_array(lists: Sequence[Sequence[int]]) -> pa.Array:
    """Convert Python lists to an Arrow array for an `array<int>` column."""
    return list_array(
        sizes_to_offsets([len(items) for items in lists]),
        np.fromiter(chain.from_iterable(lists), np.int32),
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Lowercase ASCII letters and split on runs of `separators`, which must be ASCII and include the space."""
    data, text_offsets = flatten_bytes(
        pc.ascii_lower(pc.binary_join_element_wise(texts.cast(pa.string()), "", " "))
    )
    in_word = np.frombuffer(
        data.tobytes().translate(bytes(byte not in separators for byte in range(256))),
        bool,
    )
    word_bounds = np.flatnonzero(np.diff(in_word, prepend=False))
    words = (
        to_binary_array(data, word_bounds)
        .take(np.arange(0, len(word_bounds), 2))
        .dictionary_encode()
    )
    return TokenizedTexts(
        words.indices.to_numpy(),
        words.dictionary,
        np.searchsorted(word_bounds[::2], text_offsets),
    )


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema to Arrow. Requires a Spark session, so call it on the driver and pass the result to tasks."""
    return to_arrow_schema(StructType.fromDDL(schema))


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the rows of record batches as dicts, converting them in small chunks."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def to_record_batches(
    rows: Iterable[dict],
    schema: pa.Schema,
    size_of: Callable[[dict], int] = lambda row: 0,
) -> Iterator[pa.RecordBatch]:
    """Group rows into record batches of a few thousand rows, or fewer if `size_of` reports large rows."""
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += 256 + size_of(row)
        if buffer_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
