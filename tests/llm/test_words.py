"""Tests comparing vectorized word, range and hash operations with plain Python on synthetic data."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cartilha.llm import words
from cartilha.llm.arrays import (
    ranges_to_mask,
    flatten_strings,
    find_candidate_indices,
    mix64,
)
from tests.llm.corpus import tokenize

no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(st.lists(st.none() | st.text("aAé😀 \t\n", max_size=12), max_size=6))
def test_decoded_words_and_offsets_match_tokenized_text(texts):
    column = pa.array(texts, pa.string())
    tokenized = words.tokenize_texts(column)
    decoded = words.decode_word_columns(words.encode_word_columns(column))
    assert decoded.hashes().tolist() == tokenized.hashes().tolist()
    assert decoded.bounds.tolist() == tokenized.bounds.tolist()
    data, text_starts = flatten_strings(column)
    offsets = zip(*words.find_word_offsets(data, text_starts), strict=True)
    actual = [data[start:end].tobytes().decode() for start, end in offsets]
    assert actual == [word for text in texts for word in tokenize(text)]


def test_window_hash_is_position_independent():
    hashes = mix64(np.arange(2 * words.WINDOW_BATCH_SIZE + 60, dtype=np.uint64) % 77)
    window_hashes = words.compute_window_hashes(hashes, 50)
    assert (
        len(window_hashes) == len(hashes) - 49
        and len(set(window_hashes.tolist())) == 77
    )
    assert (window_hashes[77:] == window_hashes[:-77]).all()


@no_deadline
@given(st.lists(st.tuples(*[st.integers(-5, 35)] * 2), max_size=8))
def test_mask_covers_union_of_ranges(ranges):
    starts, ends = np.array(ranges, np.int64).reshape(-1, 2).T
    expected = [any(start <= i < end for start, end in ranges) for i in range(30)]
    assert ranges_to_mask(starts, ends, 30).tolist() == expected


def test_hash_filter_has_no_false_negatives_and_few_false_positives():
    hashes = mix64(np.arange(100_000, dtype=np.uint64))
    candidates = set(find_candidate_indices(hashes, hashes[::100]).tolist())
    assert candidates >= set(range(0, len(hashes), 100)) and len(candidates) < 2000
    assert not len(find_candidate_indices(hashes, hashes[:0]))
