"""Queries that run the text operators on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.llm import (
    class_lm,
    embeddings,
    jaccard,
    mixing,
    passages,
    pieces,
    quality,
    templates,
    toxicity,
    warc,
)
from cartilha.llm.documents import in_fold
from cartilha.operators.frames import alias_columns
from cartilha.sources.readers import FolderSource
from cartilha.sources.scratch import new_scratch_folder


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return FolderSource(spark, data_dir).table(name)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read the records back."""
    folder = new_scratch_folder(spark, "archive")
    warc.write_warc(_read_table(spark, data_dir, "pages"), folder.path)
    folder.remove_at_exit()
    records_df = warc.resolve_revisits(
        warc.read_warc(spark, folder.path, with_payloads=False)
    )
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality signals, classify sources by failure rate, and flag the documents to keep."""
    return quality.evaluate_quality_by_host(
        _read_table(spark, data_dir, "documents")
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "host", "host_rate", "host_verdict"),
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    docs = _read_table(spark, data_dir, "documents")
    return jaccard.jaccard_components(docs, shingle_words=4, threshold=0.85).drop(
        "fingerprint"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on 80% of the labels and score every document."""
    docs = _read_table(spark, data_dir, "documents")
    is_held_out = in_fold(0)
    model = toxicity.train_toxicity(
        docs, _read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    score = F.col("score")
    prediction_cols = alias_columns(
        held_out=is_held_out, score=score, predicted=(score >= 0.5).cast("int")
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", *prediction_cols, "worst_window_start"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 words that already appear in an earlier document."""
    return passages.find_repeated_passages(_read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with cyclic weights of 1, 2 and 3, and return each document's contribution."""
    docs = _read_table(spark, data_dir, "documents")
    return mixing.plan_mix(docs, mixing.cyclic_weights((1, 2, 3))).drop("fingerprint")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with SentencePiece, and return digests of both outputs."""
    encoded_df = pieces.encode(
        _read_table(spark, data_dir, "documents"), packed=True, with_decoded=True
    )
    digest_cols = alias_columns(
        ids_sha256=F.sha2("token_ids", 256), decoded_sha256=F.sha2("decoded", 256)
    )
    return encoded_df.select("doc_id", "n_tokens", *digest_cols)


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a class-based trigram model on 80% of the documents and score every document."""
    return class_lm.score_with_class_model(
        _read_table(spark, data_dir, "documents"), in_fold(1)
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link vectors with cosine similarity >= 0.95 and keep the first of each connected component."""
    return embeddings.find_near_duplicate_vectors(
        _read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each host's template and extract the main text from every page."""
    return templates.extract_main_text(_read_table(spark, data_dir, "pages"))
