"""Integration tests for the named queries and the pipeline, using the provided tables."""

import hashlib
import html
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from cartilha.llm import pieces, queries
from cartilha.llm.__main__ import main
from cartilha.registry import get_equivalent_sql
from cartilha.sources.scratch import materialize
from tests.comparison import assert_matches_sql, collect_sorted
from tests.executors import run_with_shuffle_loss
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    replace_random_words,
    frame,
    generate_words,
    count_rows_by,
    tokenize,
)
from tests.llm.test_quality import SIGNALS, expected_signals


def column(data_dir: str, table_name: str, column_name: str) -> dict:
    """Read a column into a dict keyed by the table's ID (its first column)."""
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


def long_windows(text: str) -> set[str]:
    words = tokenize(text, lower=True)
    return {" ".join(words[i : i + 50]) for i in range(len(words) - 49)}


@pytest.fixture(scope="module")
def texts(medium_data) -> dict[int, str]:
    return column(medium_data, "documents", "text")


def test_warc_round_trip_preserves_every_page(spark, medium_data):
    records = run_with_shuffle_loss(
        spark, lambda: queries.warc_round_trip(spark, medium_data).collect()
    )
    sizes = {
        n: len(page.encode())
        for n, page in column(medium_data, "pages", "html").items()
    }
    assert count_rows_by(records, "page_id", "payload_bytes") == Counter(sizes.items())


def test_host_quality_keeps_documents_labelled_high_quality(spark, medium_data, texts):
    evaluated = queries.host_quality(spark, medium_data).collect()
    quality_labels = column(medium_data, "labels", "quality")
    assert count_rows_by(evaluated, "doc_id", *SIGNALS) == Counter(
        (n, *expected_signals(t)) for n, t in texts.items()
    )
    assert all(
        row.kept
        for row in evaluated
        if quality_labels.get(row.doc_id) and not row.base_failed
    )


def test_jaccard_components_match_equivalent_sql(spark, medium_data):
    query = queries.jaccard_components
    assert_matches_sql(
        query(spark, medium_data), get_equivalent_sql(query), medium_data
    )


def test_toxicity_model_is_accurate_without_label_leakage(spark, medium_data, tmp_path):
    scored = queries.toxicity_scores(spark, medium_data).collect()
    toxicity_labels = column(medium_data, "labels", "toxic")
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    held_out = [row for row in scored if row.held_out and row.doc_id in toxicity_labels]
    assert (
        np.mean([row.predicted == toxicity_labels[row.doc_id] for row in held_out])
        >= 0.97
    )

    flipped_label = F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels = spark.read.parquet(f"{medium_data}/labels.parquet")
    labels.withColumn("toxic", flipped_label).write.parquet(str(tmp_path / "labels"))
    (tmp_path / "documents.parquet").symlink_to(Path(medium_data, "documents.parquet"))
    assert queries.toxicity_scores(spark, str(tmp_path)).collect() == scored


def test_deduplicates_long_passages_across_documents(spark, medium_data, texts):
    result = run_with_shuffle_loss(
        spark, lambda: queries.repeated_passages(spark, medium_data).collect(), 3
    )
    before = Counter(window for text in texts.values() for window in long_windows(text))
    after = Counter(
        window
        for row in result
        for window in long_windows(row.text)
        if window in before
    )
    assert max(before.values()) > 1 and max(after.values()) == 1
    assert all(bool(row.passages) == (row.text != texts[row.doc_id]) for row in result)


def test_source_mix_is_within_half_a_document_of_each_target(spark, medium_data):
    sources = queries.source_mix(spark, medium_data).toPandas().groupby("source")
    assert sources.target.first().sum() == pytest.approx(sources["size"].sum().sum())
    assert (
        (sources.taken.sum() - sources.target.first()).abs()
        <= sources["size"].max() / 2
    ).all()


def test_round_trip_digests_match_sentencepiece(spark, medium_data, texts):
    tokenizer = SentencePieceProcessor(model_file=pieces.default_model_path())
    expected = set()
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_bos=True, add_eos=True)
        payloads = np.array(ids, "<u4").tobytes(), tokenizer.decode(ids).encode()
        expected.add(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert set(queries.piece_round_trip(spark, medium_data).collect()) == expected


def test_class_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, medium_data
):
    held_out = (
        queries.class_model_scores(spark, medium_data)
        .where("held_out")
        .toPandas()
        .sum()
    )
    assert (held_out.score - held_out.base_score) / held_out.n_tokens > 0.1


def test_embedding_duplicates_cli_keeps_all_dissimilar_vectors(
    spark, medium_data, tmp_path
):
    main(
        [
            "embedding_duplicates",
            "--data",
            medium_data,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    ids = sorted(column(medium_data, "embeddings", "label"))
    assert collect_sorted(spark.read.parquet(str(tmp_path / "out"))) == [
        (n, 0, n, True) for n in ids
    ]


def test_main_text_matches_article_element(spark, medium_data):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    actual = {
        row.page_id: row.text
        for row in queries.page_main_text(spark, medium_data).collect()
    }
    assert actual == {
        n: extract_article(page)
        for n, page in column(medium_data, "pages", "html").items()
    }


def test_each_pipeline_stage_produces_expected_output(spark):
    passage = generate_words(99, 60)
    clean = {n: generate_words(n, 200) for n in range(30)}
    injected = {
        30: replace_random_words(clean[0], 1, 2),
        31: clean[1][:10] * 20,
        32: generate_words(32, 140) + passage,
    }
    injected[33] = passage + generate_words(33, 200)
    rows = [
        (n, " ".join(words), "ab"[n % 2]) for n, words in (clean | injected).items()
    ]
    rows += [*rows[:2], (None, " ".join(generate_words(98, 200)), "a")]
    outputs = [frame(spark, rows + EDGE_CASE_DOCUMENTS)]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], "")))
    assert all(output.dtypes == outputs[0].dtypes for output in outputs[:-1])

    filtered, doc_deduped, passage_deduped, mixed, encoded = (
        output.collect() for output in outputs[1:]
    )
    assert Counter(row.doc_id for row in filtered) == Counter(
        [*clean, 0, 1, 30, 32, 33, None]
    )
    assert Counter(row.doc_id for row in doc_deduped) == Counter([*clean, 32, 33, None])
    assert {len(tokenize(row.text)) for row in passage_deduped} == {200} and len(
        passage_deduped
    ) == 33
    assert Counter(row.source for row in mixed) == {"a": 11, "b": 22}
    assert count_rows_by(encoded, "doc_id", "decoded") == count_rows_by(
        mixed, "doc_id", "text"
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    frame(spark, []).write.parquet(str(tmp_path / "documents"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
