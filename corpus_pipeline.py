"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes a SparkSession, the previous stage's output and the input data directory.
All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from cartilha.llm import jaccard, mixing, passages, pieces, quality
from cartilha.sources.readers import FolderSource
from cartilha.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have null text or fail document- or source-level quality checks."""
    return quality.drop_rejected(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group (Jaccard >= 0.8 on five-word shingles)."""
    return jaccard.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each passage of 50+ words only in its first document and drop documents left empty."""
    return passages.drop_repeated_passages(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to cyclic weights of 1, 2 and 3, using each document at most three times."""
    return mixing.mix_sources(docs, mixing.cyclic_weights((1, 2, 3)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids and decoded text for each row of the mix."""
    return pieces.encode(docs, with_decoded=True)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    (_, first_stage), *remaining_stages = STAGES
    docs = first_stage(spark, FolderSource(spark, sf_dir).table("documents"), sf_dir)
    for _, stage in remaining_stages:
        docs = stage(spark, materialize(docs), sf_dir)
    return docs
