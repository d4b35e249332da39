"""Train the toxicity classifier on a bounded sample and score a full corpus with it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.llm.arrays import MEGABYTE, Columns, map_batches
from cartilha.llm.documents import fingerprint, long_column, text_column
from cartilha.llm.toxicity_model import ToxicityModel, TrainingConfig, fit
from cartilha.operators.joins import look_up
from cartilha.sources.scratch import materialize

MAX_TEXTS_PER_LABEL = 3000
MAX_BYTES_PER_LABEL = 6 * MEGABYTE


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_texts_per_label: int = MAX_TEXTS_PER_LABEL,
    max_bytes_per_label: int = MAX_BYTES_PER_LABEL,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit the classifier on full texts, sampled from those whose ``doc_id`` has a ``toxic`` label.

    Only the sample is collected to the driver, and the two limits bound its size. Sampling is by
    text hash, so it is deterministic and duplicates count once. A text or id with conflicting labels
    is treated as toxic. Null ids, texts and labels are ignored.
    """
    any_toxic = F.max(F.col("toxic").cast("boolean")).alias("toxic")
    doc_labels = materialize(labels.groupBy(long_column()).agg(any_toxic).dropna())
    texts = docs.select(long_column(), fingerprint("text"), text_column())
    text_sizes = texts.select(
        "doc_id", "fingerprint", F.octet_length("text").alias("bytes")
    )
    labelled_fingerprints = materialize(
        look_up(text_sizes, doc_labels, ["doc_id"], "inner")
        .groupBy("fingerprint", "bytes")
        .agg(any_toxic)
    )

    sample_labels = {}
    sampling_hash = F.xxhash64("fingerprint", F.lit(config.seed))
    for label in (True, False):
        candidates = labelled_fingerprints.filter(
            (F.col("toxic") == label) & (F.col("bytes") > 0)
        )
        remaining_bytes = max_bytes_per_label
        for key, size, _ in (
            candidates.orderBy(sampling_hash).limit(max_texts_per_label).collect()
        ):
            if size <= remaining_bytes:
                sample_labels[key], remaining_bytes = label, remaining_bytes - size
    key_literals = ", ".join(["null", *(f"{key}L" for key in sample_labels)])
    sample = sorted(
        texts.filter(f"fingerprint in ({key_literals})")
        .drop("doc_id")
        .distinct()
        .collect()
    )
    return fit(
        [text for _, text in sample], [sample_labels[key] for key, _ in sample], config
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's ``score`` from 0 to 1 and the word offset of its most toxic window.

    Scores every window without a shuffle, using only the text. Returns one row per input row; ids
    may be null or duplicated. A text that is null or has no words scores 0.
    """
    # Safe to broadcast: the embedding tables have a fixed size, 16 MB in total.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(columns: Columns) -> Columns:
        scores, starts = ToxicityModel(*broadcast_model.value).score(columns["text"])
        return {
            "doc_id": columns["doc_id"],
            "score": scores,
            "worst_window_start": starts,
        }

    texts = docs.select(long_column(), text_column())
    return map_batches(
        texts, score_batch, "doc_id long, score double, worst_window_start long"
    )
