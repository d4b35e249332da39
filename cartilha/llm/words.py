"""Array-based tokenization and n-gram hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartilha.llm.arrays import Columns, cut_bytes, flatten_strings, hash_strings, mix64

WORD_COLUMNS = "word_hashes", "word_codes", "word_bounds"
# Small enough for a batch of hashes to stay in the CPU cache between passes.
WINDOW_BATCH_SIZE = 15_000


class TokenizedBatch(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts.

    Token ``i`` is ``vocabulary[codes[i]]``, and text ``t`` starts at token ``bounds[t]``.
    ``starts`` and ``text_starts`` are the byte offsets of the tokens and texts within the batch.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    text_starts: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]


class HashedTokenBatch(NamedTuple):
    """A ``TokenizedBatch`` with a hashed vocabulary, reused across passes to avoid retokenizing."""

    vocabulary: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self, dtype: type = np.uint64) -> np.ndarray:
        """Return each token's hash, truncated to the low-order bits that fit in ``dtype``."""
        return self.vocabulary.astype(dtype, copy=False).take(self.codes)


def encode_word_columns(texts: pa.Array) -> Columns:
    """Tokenize texts and encode the result as ``WORD_COLUMNS``."""
    tokens = tokenize_texts(texts)
    vocab_order, codes = pack_codes(tokens.codes, len(tokens.vocabulary))
    arrays = hash_strings(tokens.vocabulary)[vocab_order], codes, tokens.bounds
    return dict(zip(WORD_COLUMNS, map(pa.array, arrays)))


def decode_word_columns(columns: Columns) -> HashedTokenBatch:
    vocabulary, codes, bounds = (columns[name] for name in WORD_COLUMNS)
    return HashedTokenBatch(
        vocabulary.to_numpy(), unpack_codes(codes), bounds.to_numpy()
    )


def tokenize_texts(texts: pa.Array) -> TokenizedBatch:
    """Lowercase ASCII letters and split on ASCII whitespace. Null texts produce no tokens."""
    data, text_starts = flatten_strings(pc.ascii_lower(texts))
    in_word, is_word_start = _compute_word_masks(data, text_starts)
    word_bytes = data[in_word]
    offsets = np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    encoded = cut_bytes(word_bytes, offsets).dictionary_encode()
    starts = np.flatnonzero(is_word_start)
    bounds = np.searchsorted(starts, text_starts)
    return TokenizedBatch(
        encoded.dictionary, encoded.indices.to_numpy(), bounds, starts, text_starts
    )


def find_word_offsets(
    data: np.ndarray, text_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word in a batch."""
    in_word, is_word_start = _compute_word_masks(data, text_starts)
    in_word[:-1] &= is_word_start[1:] | ~in_word[1:]
    return np.flatnonzero(is_word_start), np.flatnonzero(in_word) + 1


def _compute_word_masks(
    data: np.ndarray, text_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks for the bytes that belong to a word and the bytes that start one."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_word_start = in_word.copy()
    is_word_start[1:] &= ~in_word[:-1]
    valid_text_starts = text_starts[text_starts < len(data)]
    is_word_start[valid_text_starts] = in_word[valid_text_starts]
    return in_word, is_word_start


def compute_window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash per sliding window of ``width`` hashes, in about log2(width) passes."""
    window_hashes = np.empty(max(len(hashes) - width + 1, 0), np.uint64)
    for start in range(0, len(window_hashes), WINDOW_BATCH_SIZE):
        batch = hashes[start : start + WINDOW_BATCH_SIZE + width - 1]
        span = 1
        while span < width:
            step = min(span, width - span)
            batch = mix64(batch[:-step] + np.uint64(span)) + batch[step:]
            span += step
        window_hashes[start : start + WINDOW_BATCH_SIZE] = batch
    return window_hashes


def pack_codes(codes: np.ndarray, vocab_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary order by descending frequency and the codes remapped to that order.

    Codes are stored as four byte planes, which compress to less than two bytes per token.
    """
    vocab_order = np.argsort(-np.bincount(codes, minlength=vocab_size), kind="stable")
    ranks = np.empty(vocab_size, "<i4")
    ranks[vocab_order] = np.arange(vocab_size)
    return vocab_order, ranks[codes].view(np.uint8).reshape(-1, 4).T.ravel()


def unpack_codes(byte_planes: pa.Array) -> np.ndarray:
    return np.stack(byte_planes.to_numpy().reshape(4, -1), axis=1).ravel().view("<i4")
