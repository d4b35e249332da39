"""Mix sources to target weights using full epochs plus a weighted sample for the remainder."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.llm.documents import (
    SYMBOL_PATTERN,
    WORD_PATTERN,
    apply_decisions,
    fingerprint,
    long_column,
)
from cartilha.operators.duplicates import number_duplicates
from cartilha.operators.frames import alias_columns
from cartilha.operators.joins import look_up
from cartilha.operators.ordering import add_global_row_number, add_running_totals
from cartilha.sources.scratch import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

MAX_EPOCHS = 3
MIN_QUALITY = 1e-9
SEED = 1


def fixed_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Return a weighting by source name. Unlisted sources are excluded from the mix."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(w))
        for name, w in weights.items()
    )
    weight = F.coalesce(*cases, F.lit(0.0))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(cycle: Sequence[float] = (1, 2, 3)) -> Weighting:
    """Return a weighting that repeats ``cycle`` over sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = add_global_row_number(
            sources, "place", F.isnull("source"), F.col("source")
        )
        cycle_index = ((F.col("place") - 1) % len(cycle)).cast("int")
        return ranked.withColumn(
            "weight", F.get(F.lit([float(w) for w in cycle]), cycle_index)
        )

    return add_weights


def prose_quality() -> Column:
    """Return a quality score that is 1 for plain prose and falls towards 0 with symbol density."""
    text = F.col("text").cast("string")
    return 1 / (
        1
        + 50
        * F.try_divide(
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)), F.octet_length(text)
        )
    )


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    quality: Column | None = None,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Compute each document's repeat count (``times``) and words contributed (``taken``).

    The budget, ``budget_share`` of all words, is allocated to sources by weight. Each source first
    contributes as many full epochs as fit its ``target``. For the remainder, its documents are
    sorted by an exponential variate divided by ``quality``, which gives a weighted sample without
    replacement (Efraimidis and Spirakis, 2006), and selected until the running total is closest to
    the target. Documents are never split, so a source misses its target by at most half a document.

    Returns one row per input row; duplicate rows are sampled independently. Sampling is based on
    content hashes, so it is deterministic under any partitioning. Null is treated as a regular
    source. A null text has size 0, and documents of size 0 are never selected. Documents with a
    null, NaN or non-positive quality are sampled last.
    """
    quality = prose_quality() if quality is None else quality.cast("double")
    word_count = F.regexp_count(F.col("text").cast("string"), F.lit(WORD_PATTERN))
    stat_cols = alias_columns(
        source=F.col("source").cast("string"),
        size=F.coalesce(word_count, F.lit(0)).cast("long"),
        quality=F.greatest(F.nanvl(quality, F.lit(0.0)), F.lit(MIN_QUALITY)),
    )
    doc_stats = materialize(
        docs.select(long_column(), fingerprint("text", "source"), *stat_cols)
    )
    sources = materialize(
        doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets = materialize(
        compute_source_targets(weighting(sources), budget_share, max_epochs)
    )

    row_key = ["doc_id", "fingerprint", "copy"]
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *row_key), 12) + 0.5
    ) / 2.0**52
    with_sort_key = number_duplicates(doc_stats).withColumn(
        "key", -F.log(uniform) / F.col("quality")
    )
    with_totals = add_running_totals(
        with_sort_key, ["source"], ["key", *row_key], {"reached": F.col("size")}
    )

    size = F.col("size")
    full_epochs = F.floor(F.col("target") / F.col("source_size"))
    remainder = F.col("target") - full_epochs * F.col("source_size")
    is_sampled = F.col("reached") - size / 2 <= remainder
    repeat_count = F.when(size > 0, full_epochs + is_sampled.cast("long")).otherwise(0)
    return look_up(with_totals, targets, ["source"], "inner", nulls_match=True).select(
        *("doc_id", "size", "source_size", "target"),
        *alias_columns(taken=repeat_count * size, times=repeat_count),
        *("source", "quality", "fingerprint"),
    )


def mix_sources(docs: DataFrame, weighting: Weighting, **options) -> DataFrame:
    """Build the mix by repeating each row of ``docs`` as many times as ``plan_mix`` specifies."""
    plan = plan_mix(docs, weighting, **options)
    return apply_decisions(docs, plan, F.col("times"), "text", "source")


def compute_source_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` word count from its ``weight`` and ``source_size``.

    Sources are capped at ``max_epochs``, and the excess is redistributed by weight until no further
    source hits its cap. Each pass is a single aggregation, so any number of sources is supported.
    """
    sources = materialize(sources)
    weight = F.col("weight")
    max_words = (max_epochs * F.col("source_size")).cast("double")
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= weight * words_per_weight
        remaining_budget = budget_share * F.sum("source_size") - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        (next_words_per_weight,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            target = F.least(max_words, weight * words_per_weight)
            return sources.select("source", "source_size", target.alias("target"))
        words_per_weight = next_words_per_weight
