"""Join the words of a corpus with corpus-wide statistics, without shuffling a row per word.

The texts are stored once, in blocks of bounded size. Each block sends its *distinct* keys to the
shards that own them, each shard computes a response per key from all of its requests, and the
responses are cogrouped with the stored blocks. As a result, the texts are never shuffled, nothing
is broadcast, and even the most frequent key costs only one entry per block.
"""

import copy
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartilha.llm.arrays import (
    MEGABYTE,
    Columns,
    lengths_to_offsets,
    cut_bytes,
    flatten_strings,
    rebatch,
    release_memory,
    run_offsets,
    make_table_builder,
)
from cartilha.sources.bucketing import read_bucketed, write_bucketed
from cartilha.sources.scratch import new_scratch_folder

BLOCK_BYTES = 4 * MEGABYTE
# Each shard receives roughly this many full blocks' worth of keys, regardless of corpus size.
BLOCKS_PER_SHARD = 2
# Larger Arrow batches cause the JVM to retain hundreds of megabytes of freed native memory.
TRANSFER_BYTES = MEGABYTE
TRANSFER_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# A block ID is the partition ID followed by a sequence number of this many bits.
SEQUENCE_BITS = 20
PAYLOAD_SCHEMA = "block long, shard long, entries long, bytes long, data binary"
# Smaller payloads are not worth the compression overhead.
MIN_COMPRESSED_BYTES = 2048
COMPRESSION_LEVEL = 3
# Combined with the hash bits that select the shard, a 32-bit key has a 1 in 3,000 collision rate.
KEY_COUNT_DTYPE = np.dtype([("key", "<u4"), ("count", "u1")])


class Block(NamedTuple):
    """A stored block and the rows of another table joined to it by block ID."""

    number: int
    columns: dict[str, pa.Array]
    joined: pa.Table | None

    def answers(self, dtype) -> np.ndarray:
        """Return the ``Blocks.look_up`` responses for this block's keys, in request order."""
        return decode_payloads(self.joined.sort_by("shard")).view(dtype)


# Maps a block to the ascending 64-bit hashes of its keys and one binary entry per hash.
RequestBuilder = Callable[[Block], tuple[np.ndarray, pa.Array]]


class Blocks:
    """Rows stored in the shared scratch folder as compressed blocks, bucketed by block ID.

    ``encode`` can transform a block's columns into arbitrary arrays before they are stored. With
    ``keep_rows``, the original columns are stored too, but are only read through ``with_rows``.
    """

    def __init__(
        self,
        rows: DataFrame,
        block_bytes: int = BLOCK_BYTES,
        encode: Callable[[Columns], Columns] = dict,
        keep_rows: bool = False,
    ):
        def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            first_block_id = TaskContext.get().partitionId() << SEQUENCE_BITS
            for block_id, columns in enumerate(
                rebatch(batches, block_bytes), first_block_id
            ):
                size = sum(column.nbytes for column in columns.values())
                body = _serialize_columns(encode(columns))
                original = _serialize_columns(columns) if keep_rows else b""
                release_memory()
                yield pa.record_batch(
                    {
                        "block": [block_id],
                        "bytes": [size],
                        "body": [body],
                        "given": [original],
                    }
                )

        spark = rows.sparkSession
        self._folder = new_scratch_folder(spark, "blocks")
        blocks_df = rows.mapInArrow(
            build_blocks, "block long, bytes long, body binary, given binary"
        )
        with _limit_arrow_batch_size(spark):
            write_bucketed(blocks_df, self._folder.path, ["block"], compression="none")
        self._folder.remove_at_exit()
        stored_df = read_bucketed(spark, self._folder.path)
        self._stored = stored_df
        self._bodies = stored_df.select("block", "body")
        self.bytes = stored_df.agg(F.sum("bytes")).first()[0] or 1
        self.shards = math.ceil(self.bytes / (BLOCKS_PER_SHARD * block_bytes))

    def remove(self) -> None:
        """Delete the stored blocks. Call only after all dependent results have been computed."""
        self._folder.remove()

    def with_rows(self) -> "Blocks":
        """Return a view of the blocks that includes both the original and the encoded columns."""
        view = copy.copy(self)
        view._bodies = self._stored.select("block", "body", "given")
        return view

    def map(
        self,
        func: Callable[[Block], Columns],
        schema: StructType | str,
        joined_df: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each block, cogrouped with ``joined_df`` on ``block`` if provided."""
        build_table = make_table_builder(schema)

        def process_block(
            block_table: pa.Table, joined_table: pa.Table | None
        ) -> pa.Table:
            block_id = block_table["block"][0].as_py()
            columns = {}
            for body in block_table.drop_columns("block").columns:
                columns |= _deserialize_columns(body[0].as_buffer())
            result = build_table(func(Block(block_id, columns, joined_table)))
            release_memory()
            rows_per_batch = len(result) * TRANSFER_BYTES // (result.nbytes + 1) + 1
            return pa.Table.from_batches(
                result.to_batches(rows_per_batch), result.schema
            )

        if joined_df is None:
            return self._bodies.groupBy("block").applyInArrow(
                lambda table: process_block(table, None), schema
            )
        cogrouped = self._bodies.groupBy("block").cogroup(joined_df.groupBy("block"))
        return cogrouped.applyInArrow(process_block, schema)

    def aggregate(
        self,
        build_requests: RequestBuilder,
        reduce_fn: Callable[[np.ndarray], Columns],
        schema: str,
    ) -> DataFrame:
        """Group request entries by shard and apply ``reduce_fn`` to each shard's raw bytes."""
        build_table = make_table_builder(schema)
        by_shard = self._parcels(build_requests, None).groupBy("shard")
        return by_shard.applyInArrow(
            lambda payloads: build_table(reduce_fn(decode_payloads(payloads))), schema
        )

    def look_up(
        self,
        build_requests: RequestBuilder,
        build_responses: Callable[[np.ndarray], pa.Array],
        joined_df: DataFrame | None = None,
    ) -> DataFrame:
        """Look up every block's keys and return the responses, for later use as ``joined_df``.

        ``build_responses`` receives the raw bytes of all entries in a shard and returns one
        response, possibly empty, per entry.
        """
        build_table = make_table_builder(PAYLOAD_SCHEMA)

        def process_shard(payloads: pa.Table) -> pa.Table:
            metadata = {
                name: payloads[name].to_numpy()
                for name in ("block", "shard", "entries")
            }
            data, offsets = flatten_strings(build_responses(decode_payloads(payloads)))
            release_memory()
            return build_table(
                metadata
                | _encode_payloads(
                    data, offsets[lengths_to_offsets(metadata["entries"])]
                )
            )

        return (
            self._parcels(build_requests, joined_df)
            .groupBy("shard")
            .applyInArrow(process_shard, PAYLOAD_SCHEMA)
        )

    def _parcels(
        self, build_requests: RequestBuilder, joined_df: DataFrame | None
    ) -> DataFrame:
        """Build one request payload row per (block, shard) pair. Each shard owns a hash range."""
        num_shards = np.uint64(self.shards)

        def partition_requests(block: Block) -> Columns:
            hashes, requests = build_requests(block)
            shard_ids = ((hashes >> 32) * num_shards) >> 32
            shard_offsets = run_offsets(shard_ids)
            data, offsets = flatten_strings(requests)
            return {
                "block": np.full(len(shard_offsets) - 1, block.number),
                "shard": shard_ids[shard_offsets[:-1]],
                "entries": np.diff(shard_offsets),
                **_encode_payloads(data, offsets[shard_offsets]),
            }

        return self.map(partition_requests, PAYLOAD_SCHEMA, joined_df)


def pack_entries(
    dtype: np.dtype, where: np.ndarray | None = None, **fields: np.ndarray
) -> pa.Array:
    """Pack fields into fixed-width entries. With a ``where`` mask, fill only its true positions."""
    values = np.empty(len(fields[dtype.names[0]]), dtype)
    for name, field in fields.items():
        values[name] = field
    return cut_bytes(
        values,
        np.arange(len(values) + 1) if where is None else lengths_to_offsets(where),
    )


def lookup_frequency_levels(
    blocks: Blocks, get_hashes: Callable[[Block], np.ndarray]
) -> DataFrame:
    """Look up each hash's corpus-wide frequency level, to be read with ``read_frequency_levels``.

    A level grows with the logarithm of the count and is the same for every occurrence of a hash.
    Level 0 guarantees that the hash occurs only once.
    """

    def build_requests(block: Block) -> tuple[np.ndarray, pa.Array]:
        hashes, counts = np.unique(get_hashes(block), return_counts=True)
        return hashes, pack_entries(
            KEY_COUNT_DTYPE,
            key=hashes.astype(np.uint32),
            count=_quantize_counts(counts),
        )

    def build_responses(data: np.ndarray) -> pa.Array:
        key_counts = data.view(KEY_COUNT_DTYPE)
        _, key_indices = np.unique(key_counts["key"], return_inverse=True)
        levels = _quantize_counts(
            np.bincount(key_indices, np.exp2(key_counts["count"] / 4))
        )
        return cut_bytes(levels[key_indices], np.arange(len(key_indices) + 1))

    return blocks.look_up(build_requests, build_responses)


def read_frequency_levels(block: Block, hashes: np.ndarray) -> np.ndarray:
    return block.answers(np.uint8)[np.unique(hashes, return_inverse=True)[1]]


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    previous_limit = spark.conf.get(TRANSFER_CONFIG_KEY)
    spark.conf.set(TRANSFER_CONFIG_KEY, TRANSFER_BYTES)
    try:
        yield
    finally:
        spark.conf.set(TRANSFER_CONFIG_KEY, previous_limit)


def _quantize_counts(counts: np.ndarray) -> np.ndarray:
    return np.rint(4 * np.log2(counts)).astype(np.uint8)


def _encode_payloads(data: np.ndarray, offsets: np.ndarray) -> dict:
    """Split data into payloads at ``offsets``. A payload shorter than its ``bytes`` is compressed."""
    sizes = np.diff(offsets)
    payloads = cut_bytes(data, offsets).to_numpy(zero_copy_only=False)
    codec = pa.Codec("zstd", COMPRESSION_LEVEL)
    for i in np.flatnonzero(sizes >= MIN_COMPRESSED_BYTES):
        payloads[i] = min(
            payloads[i], codec.compress(payloads[i], asbytes=True), key=len
        )
    return {"bytes": sizes, "data": payloads}


def decode_payloads(payloads: pa.Table) -> np.ndarray:
    sizes = payloads["bytes"].to_numpy()
    chunks = payloads["data"].to_numpy()
    for i in np.flatnonzero(pc.binary_length(payloads["data"]).to_numpy() < sizes):
        chunks[i] = pa.decompress(chunks[i], sizes[i], "zstd", asbytes=True)
    return np.frombuffer(b"".join(chunks), np.uint8)


def _serialize_columns(columns: Columns) -> bytes:
    """Serialize arrays of arbitrary lengths as a single compressed Arrow row."""
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(array)], array)
            for name, array in columns.items()
        }
    )
    sink = pa.BufferOutputStream()
    codec = pa.Codec("zstd", COMPRESSION_LEVEL)
    options = pa.ipc.IpcWriteOptions(compression=codec, use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_columns(body: pa.Buffer) -> dict[str, pa.Array]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    batch = pa.ipc.open_stream(body.to_pybytes(), options=options).read_next_batch()
    return {name: batch[name].values for name in batch.schema.names}
