"""Tests for the helpers shared by several operators."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cartilha.llm.arrays import rebatch
from cartilha.llm.blocks import Blocks, lookup_frequency_levels, read_frequency_levels
from cartilha.llm.components import connected_components, find_roots
from cartilha.llm.words import (
    pack_codes,
    unpack_codes,
    tokenize_texts,
    compute_window_hashes,
)
from tests.llm.corpus import frame, generate_words, connected_component_ids, tokenize

no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(st.lists(st.none() | st.text("aAéÉ \t\n\x0b\x1c ")))
def test_tokenization_matches_regex_reference(texts):
    words = tokenize_texts(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [word.decode() for word in words.vocabulary.take(words.codes).to_pylist()]
    assert [actual[a:b] for a, b in pairwise(words.bounds)] == [
        tokenize(t, True) for t in texts
    ]
    order, planes = pack_codes(words.codes, len(words.vocabulary))
    assert order[unpack_codes(pa.array(planes))].tolist() == words.codes.tolist()


@no_deadline
@given(st.text("ab", max_size=40), st.integers(1, 9))
def test_window_hashes_match_only_for_identical_windows(letters, width):
    hashes = compute_window_hashes(
        tokenize_texts(pa.array([" ".join(letters)])).hashes(), width
    ).tolist()
    windows = [letters[n : n + width] for n in range(len(letters) - width + 1)]
    assert (
        len(set(hashes))
        == len(set(windows))
        == len(set(zip(hashes, windows, strict=True)))
    )


def test_rebatch_limits_batch_size_and_isolates_oversized_rows():
    texts = ["x" * 30] * 50 + ["y" * 5000] + ["z"] * 50
    batches = [
        batch["text"] for batch in rebatch([pa.record_batch({"text": texts})], 1000)
    ]
    assert [text for batch in batches for text in batch.to_pylist()] == texts
    assert all(batch.nbytes <= 1000 or len(batch) == 1 for batch in batches)


def test_frequency_levels_span_blocks_without_shuffling_text(spark):
    texts = [
        generate_words(seed, 300, vocabulary=4000) + ["hot"] * 100 for seed in range(20)
    ]
    docs_df = frame(
        spark, [(n, " ".join(words)) for n, words in enumerate(texts)]
    ).select("text")
    blocks = Blocks(docs_df, block_bytes=6000)

    def hash_words(block):
        return tokenize_texts(block.columns["text"]).hashes()

    def with_levels(block):
        words = " ".join(block.columns["text"].to_pylist()).split()
        return {"word": words, "level": read_frequency_levels(block, hash_words(block))}

    result_df = blocks.map(
        with_levels,
        "word string, level int",
        lookup_frequency_levels(blocks, hash_words),
    )
    actual = set(result_df.collect())
    counts = Counter(word for words in texts for word in words)
    assert blocks.shards > 3 and len(actual) == len(counts)
    assert all((level == 0) == (counts[word] == 1) for word, level in actual)
    assert max(actual, key=lambda row: row.level).word == "hot"
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert (
        plan.count("Exchange hashpartitioning(block") == 1 and "Bucketed: true" in plan
    )


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30))))
def test_local_connected_components_match_reference(edges):
    a, b = np.array(edges, int).reshape(-1, 2).T
    assert find_roots(31, a, b).tolist() == connected_component_ids(range(31), edges)


def test_connected_components_of_chain_and_star_over_multiple_passes(spark):
    edges = [*pairwise(range(120)), *((500, n) for n in range(501, 700)), (900, 900)]
    edges_df = frame(spark, edges, "a long, b long").select("a", "b")
    actual = connected_components(edges_df, max_links_per_task=25).collect()
    components = {}
    for node, component_id in actual:
        components.setdefault(component_id, set()).add(node)
    assert sorted(map(sorted, components.values())) == [
        [*range(120)],
        [*range(500, 700)],
        [900],
    ]
    assert all(component_id in nodes for component_id, nodes in components.items())
