"""Tests for the disk usage of the exhaustive seed search, using synthetic texts and edits."""

from cartilha.llm import passages, seed_search
from cartilha.llm.blocks import Blocks
from tests.llm.corpus import frame, generate_words
from tests.shuffles import measure_shuffle_bytes


def pad_with_random_words(seed: int, words: list[str]) -> str:
    return " ".join(
        generate_words(1000 + seed, 60) + words + generate_words(5000 + seed, 60)
    )


def test_common_phrase_search_leaves_less_shuffle_data_than_input_size(spark):
    rows = [(n, pad_with_random_words(n, generate_words(1, 13))) for n in range(300)]
    docs = frame(spark, rows)
    result_df, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: passages.find_repeated_passages(docs)
    )
    assert sorted((row.doc_id, row.text) for row in result_df.collect()) == rows
    assert shuffle_bytes < sum(len(text) for _, text in rows)


def test_batched_search_finds_all_near_duplicates(spark, monkeypatch):
    monkeypatch.setattr(seed_search, "PART_ROWS", 2)
    monkeypatch.setattr(seed_search, "MIN_WAVE_BYTES", 50_000)
    passage = generate_words(6, 70)
    texts = [passage[:40], passage[30:]] * 10 + [passage]
    texts += [[*passage[:34], f"name{n}", *passage[35:]] for n in range(10)]
    docs = frame(
        spark, [(n, pad_with_random_words(n, words)) for n, words in enumerate(texts)]
    )
    result = passages.find_repeated_passages(docs, block_bytes=8000).collect()
    expected = {
        n: pad_with_random_words(n, words if n <= 20 else [])
        for n, words in enumerate(texts)
    }
    assert {row.doc_id: row.text for row in result} == expected


def test_reads_text_once_and_reshuffles_only_aligned_runs(spark, monkeypatch):
    texts_read = spark.sparkContext.accumulator(0)
    prefilter_results = []
    original_map = Blocks.map
    original_prefilter = seed_search._promising_places

    def map_spy(blocks, func, *args):
        def counting_wrapper(block):
            texts_read.add(len(block.columns.get("text", [])))
            return func(block)

        return original_map(blocks, counting_wrapper, *args)

    def prefilter_spy(*args):
        prefilter_results.append(original_prefilter(*args))
        return prefilter_results[-1]

    monkeypatch.setattr(Blocks, "map", map_spy)
    monkeypatch.setattr(seed_search, "_promising_places", prefilter_spy)
    texts = [[f"left{n}"] * 70 + ["echo"] * 30 + [f"right{n}"] * 70 for n in range(40)]
    texts[30][100:121] = ["other", *texts[5][101:121]]
    docs = frame(spark, [(n, " ".join(words)) for n, words in enumerate(texts)])
    result = passages.find_repeated_passages(docs).collect()
    assert {row.doc_id: row.n_removed_words for row in result if row.passages} == {
        30: 51
    }
    assert texts_read.value == len(texts)
    assert {row.doc_id for row in prefilter_results[0].collect()} <= {5, 30}
