"""NumPy and Arrow helpers for code that runs on executors."""

import ctypes
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, Any]

MEGABYTE = 1 << 20
MAX_BATCH_ROWS = 1 << 16


def as_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def make_table_builder(schema: StructType | str) -> Callable[[Columns], pa.Table]:
    """Return a function that converts named arrays or lists to an Arrow table with ``schema``."""
    arrow_schema = to_arrow_schema(as_schema(schema))

    def to_array(values, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return lambda columns: pa.table(
        [to_array(columns[f.name], f.type) for f in arrow_schema], arrow_schema
    )


def table_to_columns(table: pa.Table) -> dict[str, pa.Array]:
    return {name: table[name].combine_chunks() for name in table.column_names}


def rebatch(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[dict[str, pa.Array]]:
    """Regroup rows into batches of at most ``max_bytes``. An oversized row gets its own batch."""

    def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if len(batch) > 1 and (
            batch.nbytes > max_bytes // 8 or len(batch) > MAX_BATCH_ROWS
        ):
            yield from split_batch(batch[: len(batch) // 2])
            yield from split_batch(batch[len(batch) // 2 :])
        elif len(batch):
            yield batch

    buffer, n_bytes, n_rows = [], 0, 0
    for chunk in (chunk for batch in batches for chunk in split_batch(batch)):
        if buffer and (
            n_bytes + chunk.nbytes > max_bytes or n_rows + len(chunk) > MAX_BATCH_ROWS
        ):
            yield table_to_columns(pa.Table.from_batches(buffer))
            buffer, n_bytes, n_rows = [], 0, 0
        buffer.append(chunk)
        n_bytes = n_bytes + chunk.nbytes
        n_rows = n_rows + len(chunk)
    if buffer:
        yield table_to_columns(pa.Table.from_batches(buffer))


def map_batches(
    df: DataFrame,
    func: Callable[[Columns], Columns],
    schema: StructType | str,
    max_bytes: int = 4 * MEGABYTE,
) -> DataFrame:
    """Apply a columnar function with ``mapInArrow``, limiting input batches to ``max_bytes``."""
    build_table = make_table_builder(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in rebatch(batches, max_bytes):
            yield from build_table(func(columns)).to_batches()

    return df.mapInArrow(process_partition, schema)


def release_memory() -> None:
    """Release freed memory to the OS, since reused Spark workers would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets, treating nulls as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def cut_bytes(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split ``values`` at ``bounds`` into an Arrow binary array, zero-copy if contiguous."""
    byte_offsets = bounds.astype(np.int64) * values.itemsize
    data = np.ascontiguousarray(values).view(np.uint8)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def cut_lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges into sorted, disjoint ranges."""
    starts, ends = [
        np.sort(edges[starts < ends], kind="stable") for edges in (starts, ends)
    ]
    has_gap = starts[1:] > ends[:-1]
    return np.append(starts[:1], starts[1:][has_gap]), np.append(
        ends[:-1][has_gap], ends[-1:]
    )


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true within any of the ranges."""
    edges = np.column_stack(merge_ranges(starts, ends)).ravel().clip(0, size)
    lengths = np.diff(edges, prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any key changes."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return is_start


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal keys."""
    return np.append(np.flatnonzero(run_start_mask(*keys)), len(keys[0]))


def find_candidate_indices(hashes: np.ndarray, target_hashes: np.ndarray) -> np.ndarray:
    """Return indices of all hashes matching a target's low 32 bits. May include false positives."""
    n_bits = min(len(target_hashes).bit_length() + 4, 24)

    def might_contain(probe_hashes: np.ndarray, shift: int) -> np.ndarray:
        bitmap = np.zeros(1 << n_bits, bool)
        bitmap[(target_hashes.astype(np.uint32) >> shift) & (len(bitmap) - 1)] = True
        return bitmap.take(
            (probe_hashes.astype(np.uint32) >> shift) & (len(bitmap) - 1)
        )

    candidates = np.flatnonzero(might_contain(hashes, 32 - n_bits))
    return candidates[might_contain(hashes[candidates], 0)]


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function for 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values
