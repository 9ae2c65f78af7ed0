"""Apply NumPy kernels to Spark columns in bounded-size chunks using Arrow UDFs."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipmill.llm.arrays import lengths_to_offsets, owners, portions
from pipmill.plans.staging import with_columns_evaluated_once

# Intermediate arrays are many times larger than the text; this size keeps them in the CPU cache.
CHUNK_BYTES = 1 << 17

SPANS_TYPE = "array<struct<start: long, end: long>>"

Kernel = Callable[..., pa.Array]


def text_or_empty(column: str = "text") -> Column:
    """Return valid Unicode text: null becomes empty, and malformed UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def text_bytes(column: str = "text") -> Column:
    """Return the raw bytes of the text, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def with_expensive_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns, preventing downstream filters from re-evaluating them."""
    temp_to_final = {f"_new_{name}": name for name in columns}
    temp_columns = {
        temp_name: columns[name] for temp_name, name in temp_to_final.items()
    }
    computed = with_columns_evaluated_once(df.drop(*temp_to_final), **temp_columns)
    return computed.drop(*columns).withColumnsRenamed(temp_to_final)


def iter_chunk_slices(values: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slice texts or lists into chunks of about ``limit`` bytes or elements, or one long value."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    # Empty values still produce output, so count a fixed per-row overhead towards the limit.
    return portions(lengths.fill_null(0).to_numpy() + 64, limit)


def apply_chunked_kernel(
    kernel_factory: Callable[[], Kernel], result_type: str, *inputs: Column
) -> Column:
    """Compute a column by applying a kernel, created once per task, to chunks of ``inputs``.

    The first input determines the chunk boundaries. Only ``inputs`` are serialized to Python.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            columns = batch.flatten()
            for chunk in iter_chunk_slices(columns[0]):
                yield kernel(*(column[chunk] for column in columns))

    fields = [column.alias(f"input_{index}") for index, column in enumerate(inputs)]
    return F.arrow_udf(process_batches, result_type)(F.struct(*fields))


def with_kernel_columns(
    df: DataFrame, kernel: Kernel, field_types: dict[str, str], *inputs: Column
) -> DataFrame:
    """Add or replace one column for each field of the struct that ``kernel`` returns."""
    schema = ", ".join(f"{name} {data_type}" for name, data_type in field_types.items())
    computed = with_expensive_columns(
        df, _fields=apply_chunked_kernel(lambda: kernel, schema, *inputs)
    )
    return computed.withColumns(
        {name: F.col("_fields")[name] for name in field_types}
    ).drop("_fields")


def flatten_struct_lists(lists: pa.Array) -> list[np.ndarray]:
    """Flatten struct lists into row indices, then one array per field. Null lists count as empty."""
    row_indices = owners(pc.list_value_length(lists).fill_null(0).to_numpy())
    return [
        row_indices,
        *(field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()),
    ]


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes, in order of first occurrence."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` into consecutive values of the given lengths."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths)),
        pa.py_buffer(data.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def build_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a list array by splitting ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def build_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build a struct array from field arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def build_span_array(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_rows: int
) -> pa.Array:
    """Build a ``SPANS_TYPE`` array from spans sorted by row index."""
    return build_list_array(
        build_struct_array(start=starts, end=ends),
        np.bincount(row_indices, minlength=n_rows),
    )
