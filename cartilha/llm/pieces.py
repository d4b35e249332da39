"""SentencePiece encoding via a lookup table of the corpus's distinct chunks, and decoding.

A chunk is a word with its leading whitespace markers. If no piece in the model crosses a chunk
boundary, a text's token ids are the concatenation of its chunks' ids. Each distinct chunk in the
corpus is therefore tokenized once, and its ids are joined back to its positions.
"""

import os
import re
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from cartilha.llm.arrays import (
    MEGABYTE,
    Columns,
    lengths_to_offsets,
    cut_bytes,
    cut_lists,
    flatten_strings,
    hash_strings,
    map_batches,
    expand_ranges,
)
from cartilha.llm.blocks import Block, Blocks
from cartilha.llm.documents import long_column, text_column
from cartilha.llm.words import pack_codes, unpack_codes

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# Larger blocks send fewer duplicate chunks through the shuffle.
BLOCK_BYTES = 8 * MEGABYTE
# Terminates a chunk in storage and in the shuffle. This byte never occurs in valid UTF-8.
CHUNK_TERMINATOR = b"\xff"


def default_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def encode(
    docs: DataFrame,
    model_path: str | None = None,
    packed: bool = False,
    with_decoded: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_tokens`` and ``token_ids``, including BOS and EOS.

    Token ids match the sentencepiece library's output. They are returned as an array or, if
    ``packed``, as little-endian unsigned 32-bit integers. ``with_decoded`` adds the ``decoded``
    text. The model file is read on the driver only.

    Returns one row per input row; document ids may be null or duplicated. Null or empty text
    yields only the BOS and EOS ids. Text is never truncated.
    """
    model = _read_model(model_path)
    _validate_chunkwise_model(SentencePieceProcessor(model_proto=model))
    texts_df = docs.select(long_column(), text_column())
    blocks = Blocks(
        texts_df, block_bytes, lambda columns: _split_into_chunks(columns, model)
    )
    chunk_token_ids = blocks.look_up(
        _build_encode_requests, lambda data: _encode_distinct_chunks(data, model)
    )

    def encode_block(block: Block) -> Columns:
        processor = SentencePieceProcessor(model_proto=model)
        token_ids, offsets = _assemble_token_ids(block, processor)
        return {
            "doc_id": block.columns["doc_id"],
            "n_tokens": np.diff(offsets),
            "token_ids": (cut_bytes if packed else cut_lists)(token_ids, offsets),
            "decoded": (
                _decode_texts(processor, token_ids, offsets) if with_decoded else None
            ),
        }

    schema = (
        f"doc_id long, n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    )
    return blocks.map(
        encode_block,
        f"{schema}, decoded string" if with_decoded else schema,
        chunk_token_ids,
    )


def decode(encoded_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return ``doc_id`` and the ``decoded`` text of each ``token_ids`` array, skipping null tokens."""
    model = _read_model(model_path)

    def decode_batch(columns: Columns) -> Columns:
        token_lists = columns["token_ids"]
        offsets = lengths_to_offsets(
            token_lists.value_lengths().fill_null(0).to_numpy()
        )
        processor = SentencePieceProcessor(model_proto=model)
        texts = _decode_texts(processor, token_lists.flatten().to_numpy(), offsets)
        return {"doc_id": columns["doc_id"], "decoded": texts}

    tokens_df = encoded_df.selectExpr(
        "cast(doc_id as long) doc_id", "array_compact(token_ids) token_ids"
    )
    return map_batches(tokens_df, decode_batch, "doc_id long, decoded string")


def _read_model(path: str | None) -> bytes:
    return Path(path or default_model_path()).read_bytes()


def _validate_chunkwise_model(processor: SentencePieceProcessor) -> None:
    boundary_pattern = re.compile(f"[^{SPACE_MARKER}]{SPACE_MARKER}")
    if any(
        map(boundary_pattern.search, processor.id_to_piece(list(range(len(processor)))))
    ):
        raise ValueError("The model has pieces that cross white space")
    if processor.normalize("a") != f"{SPACE_MARKER}a":
        raise ValueError("The model does not mark the first word of a text")
    if min(processor.bos_id(), processor.eos_id()) < 0:
        raise ValueError("The model lacks a begin or an end id")


def _split_into_chunks(columns: Columns, model: bytes) -> Columns:
    """Split a block's texts into dictionary-encoded chunks, with markers replaced by spaces."""
    normalize = SentencePieceProcessor(model_proto=model).normalize
    normalized = (
        normalize(text.as_py() or "").replace(SPACE_MARKER, " ")
        for text in columns["text"]
    )
    data, text_starts = flatten_strings(
        pa.array([text.encode() for text in normalized], pa.large_binary())
    )
    is_chunk_start = data == ord(" ")
    is_chunk_start[1:] &= data[:-1] != ord(" ")
    is_chunk_start[text_starts[text_starts < len(data)]] = True
    starts = np.flatnonzero(is_chunk_start)
    encoded = cut_bytes(data, np.append(starts, len(data))).dictionary_encode()
    order, codes = pack_codes(encoded.indices.to_numpy(), len(encoded.dictionary))
    chunks = encoded.dictionary.take(order).cast(pa.binary())
    return {
        "doc_id": columns["doc_id"],
        "bounds": np.searchsorted(starts, text_starts),
        "chunks": flatten_strings(
            pc.binary_join_element_wise(chunks, b"", CHUNK_TERMINATOR)
        )[0],
        "codes": codes,
    }


def _parse_chunks(data: np.ndarray) -> pa.Array:
    return cut_bytes(
        data, np.append(0, np.flatnonzero(data == CHUNK_TERMINATOR[0]) + 1)
    )


def _build_encode_requests(block: Block) -> tuple[np.ndarray, pa.Array]:
    chunks = _parse_chunks(block.columns["chunks"].to_numpy())
    hashes = hash_strings(chunks)
    order = np.argsort(hashes, kind="stable")
    return hashes[order], chunks.take(order)


def _encode_distinct_chunks(data: np.ndarray, model: bytes) -> pa.Array:
    """Encode one shard of the chunk table. Each response is a chunk's token ids followed by EOS."""
    processor = SentencePieceProcessor(model_proto=model)
    requests = _parse_chunks(data).dictionary_encode()
    # The library restores the leading marker, except on empty input (a text's trailing space).
    marker_ids = [processor.piece_to_id(SPACE_MARKER)]
    eos_ids = [processor.eos_id()]
    tokenized = (
        (processor.encode(chunk[1:-1].decode()) or marker_ids) + eos_ids
        for chunk in requests.dictionary.to_numpy(zero_copy_only=False)
    )
    token_ids = np.fromiter(
        chain.from_iterable(tokenized), np.min_scalar_type(len(processor))
    )
    return cut_bytes(
        token_ids, np.append(0, np.flatnonzero(token_ids == eos_ids) + 1)
    ).take(requests.indices)


def _assemble_token_ids(
    block: Block, processor: SentencePieceProcessor
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of a block's texts and the offsets of each text."""
    chunk_token_ids = block.answers(np.min_scalar_type(len(processor)))
    ends = np.flatnonzero(chunk_token_ids == processor.eos_id())
    hashes = hash_strings(_parse_chunks(block.columns["chunks"].to_numpy()))
    response_indices = np.argsort(np.argsort(hashes, kind="stable"))
    lengths = (np.diff(ends, prepend=-1) - 1)[response_indices]
    starts = ends[response_indices] - lengths

    codes = unpack_codes(block.columns["codes"])
    chunk_offsets = block.columns["bounds"].to_numpy()
    offsets = lengths_to_offsets(lengths[codes])[chunk_offsets] + 2 * np.arange(
        len(chunk_offsets)
    )
    token_ids = np.empty(offsets[-1], "<i4")
    token_ids[offsets[:-1]], token_ids[offsets[1:] - 1] = (
        processor.bos_id(),
        processor.eos_id(),
    )
    for (start, end), chunk_codes in zip(
        pairwise(offsets), np.split(codes, chunk_offsets[1:-1])
    ):
        token_ids[start + 1 : end - 1] = chunk_token_ids[
            expand_ranges(starts[chunk_codes], lengths[chunk_codes])
        ]
    return token_ids, offsets


def _decode_texts(
    processor: SentencePieceProcessor, token_ids: np.ndarray, offsets: np.ndarray
) -> list:
    return [
        processor.decode(token_ids[start:end].tolist()).encode()
        for start, end in pairwise(offsets)
    ]
