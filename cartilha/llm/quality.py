"""Document quality filtering by per-host rule failure rates, using only built-in Spark functions."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.functions.measures import weighted_mean
from cartilha.llm.documents import (
    SYMBOL_PATTERN,
    WORD_PATTERN,
    apply_decisions,
    fingerprint,
    long_column,
)
from cartilha.operators.frames import alias_columns
from cartilha.operators.joins import look_up
from cartilha.sources.scratch import materialize

MIN_WORDS = 50
REPEAT_WINDOW = 3
ANY_RULE = "any"
TRUST_THRESHOLD = 0.05
BLOCK_THRESHOLD = 0.5
# A host is trusted or blocked only if its rate is this many standard deviations past the threshold.
CERTAINTY = 2.0
# Lower and upper bounds on the prior's effective sample size, in documents.
PRIOR_STRENGTH_RANGE = (2.0, 1000.0)
INFORMATIVE_HOST_SIZE = 10


def base_failed() -> Column:
    """Flag documents that are too short or too repetitive to keep, regardless of host."""
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (2 * F.col("n_repeat_words") > n_words)


def default_rules() -> dict[str, Column]:
    """Return the failure conditions on ``text_signals``, keyed by rule name."""
    n_words = F.col("n_words")
    return {
        "base": base_failed(),
        "symbols": 4 * F.col("n_symbols") > n_words,
        "repeated_lines": 2 * F.col("n_dup_lines") > F.col("n_lines"),
        "word_length": ~F.col("word_chars").between(2 * n_words, 15 * n_words),
    }


def evaluate_quality_by_host(
    docs: DataFrame,
    host: str = "source",
    rules: Mapping[str, Column] | None = None,
    trust_threshold: float = TRUST_THRESHOLD,
    block_threshold: float = BLOCK_THRESHOLD,
) -> DataFrame:
    """Return each document's signals, ``failed_rules``, host verdict and ``kept`` flag.

    Documents that fail the base rule are always rejected. Of the rest, all are rejected for a
    ``blocked`` host, those failing any rule for a ``screened`` host, and none for a ``trusted`` one.

    Returns one row per input row; duplicate rows are each counted. Null text has zero words.
    Documents with a null host are screened and excluded from host rates. Ids are only passed through.
    """
    rules = rules or default_rules()
    failed_rules = F.array_compact(
        F.array(*(F.when(rule, name) for name, rule in rules.items()))
    )
    signals_df = docs.select(
        long_column(),
        text_signals(F.col("text").cast("string")).alias("signals"),
        F.col(host).cast("string").alias("host"),
        fingerprint("text", host),
    )
    evaluated_df = (
        materialize(signals_df)
        .select("doc_id", "signals.*", "host", "fingerprint")
        .withColumns({"base_failed": base_failed(), "failed_rules": failed_rules})
    )
    hosts_df = materialize(
        classify_hosts(evaluated_df, list(rules), trust_threshold, block_threshold)
    )
    verdict = F.coalesce("host_verdict", F.lit("screened"))
    passes_host_filter = (verdict == "trusted") | (
        (verdict == "screened") & (F.size("failed_rules") == 0)
    )
    joined_df = look_up(
        evaluated_df, hosts_df.select("host", "host_rate", "host_verdict"), ["host"]
    )
    return joined_df.withColumns(
        {"host_verdict": verdict, "kept": ~F.col("base_failed") & passes_host_filter}
    )


def drop_rejected(docs: DataFrame, host: str = "source", **options) -> DataFrame:
    """Filter ``docs`` to the rows kept by ``evaluate_quality_by_host``, preserving all columns."""
    return apply_decisions(
        docs,
        evaluate_quality_by_host(docs, host, **options),
        F.col("kept"),
        "text",
        host,
    )


def classify_hosts(
    evaluated_df: DataFrame,
    rules: list[str],
    trust_threshold: float = TRUST_THRESHOLD,
    block_threshold: float = BLOCK_THRESHOLD,
) -> DataFrame:
    """Compute the smoothed per-rule and overall failure rates and the verdict for each ``host``.

    Each rule has a beta prior fitted across all hosts. It shrinks the rates of small hosts
    towards the prior mean, so a host is not blocked for just two failures out of two documents.
    """
    failure_conditions = {
        name: F.array_contains("failed_rules", name) for name in rules
    }
    failure_conditions[ANY_RULE] = F.size("failed_rules") > 0
    failure_counts = (
        F.struct(*alias_columns(rule=F.lit(name), failures=F.count_if(condition)))
        for name, condition in failure_conditions.items()
    )
    counts_df = materialize(
        evaluated_df.dropna(subset=["host"])
        .groupBy("host")
        .agg(*alias_columns(documents=F.count("*"), tallies=F.array(*failure_counts)))
        .select("host", "documents", F.inline("tallies"))
    )
    posterior_strength = F.col("documents") + F.col("strength")
    rate = (F.col("failures") + F.col("strength") * F.col("mean")) / posterior_strength
    margin = CERTAINTY * F.sqrt(rate * (1 - rate) / (posterior_strength + 1))
    verdict = (
        F.when(rate - margin > block_threshold, "blocked")
        .when(rate + margin < trust_threshold, "trusted")
        .otherwise("screened")
    )
    is_overall = F.col("rule") == ANY_RULE
    aggregations = alias_columns(
        host_rate=F.max(F.when(is_overall, rate)),
        host_verdict=F.max(F.when(is_overall, verdict)),
        rule_rates=F.map_from_entries(
            F.sort_array(F.collect_list(F.struct("rule", rate)))
        ),
    )
    # The priors have only one row per rule, so broadcast them.
    with_prior_df = counts_df.join(F.broadcast(fit_beta_priors(counts_df)), "rule")
    return with_prior_df.groupBy("host", "documents").agg(*aggregations)


def fit_beta_priors(counts_df: DataFrame) -> DataFrame:
    """Fit a beta prior on host failure rates per ``rule``: ``mean`` and ``strength`` (alpha + beta).

    Uses the beta-binomial method of moments: the prior variance is the observed variance in excess
    of sampling noise. Very small hosts are mostly noise and are down-weighted. Larger hosts get
    roughly equal weight, so a single very large host cannot dominate the prior.
    """
    n_docs = F.col("documents")
    rate = F.col("failures") / n_docs
    weight = (n_docs / (n_docs + INFORMATIVE_HOST_SIZE)) ** 2
    observed_mean = weighted_mean(rate, weight)
    sampling_noise = weighted_mean(1 / n_docs, weight)
    variance = weighted_mean(rate**2, weight) - observed_mean**2
    # A pseudocount of 0.5 per outcome keeps the mean away from 0 and 1, where the variance is zero.
    mean = (observed_mean * F.sum(n_docs) + 0.5) / (F.sum(n_docs) + 1)
    correlation = F.try_divide(
        variance / (mean * (1 - mean)) - sampling_noise, 1 - sampling_noise
    )
    min_strength, max_strength = PRIOR_STRENGTH_RANGE
    strength = 1 / F.greatest(correlation, F.lit(1 / (max_strength + 1))) - 1
    prior = alias_columns(mean=mean, strength=F.greatest(strength, F.lit(min_strength)))
    return counts_df.groupBy("rule").agg(*prior)


def text_signals(text: Column) -> Column:
    """Compute a struct of counts over the full text in O(n log n) time, without a shuffle.

    ``n_lines`` counts lines containing a word, and ``n_dup_lines`` those equal to an earlier line.
    ``n_repeat_words`` counts the words covered by trigrams that occur more than once.
    """
    text = F.coalesce(text, F.lit(""))

    def build_signals(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _repeated_words(words),
            "n_lines": F.size(lines),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _let(
        all_words,
        lambda words: _let(all_lines, lambda lines: build_signals(words, lines)),
    )


def _repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Candidates are found by sorting hashes, then compared as text."""
    offsets = range(REPEAT_WINDOW)

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in offsets]

    def pack_hash_key(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), 32).bitwiseOR(
            start.cast("long")
        )

    def resolve_ngram(key: Column) -> Column:
        start = key.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            *alias_columns(window=F.concat_ws(" ", *get_ngram(start)), start=start)
        )

    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    candidates = _filter_duplicates_by_key(
        F.transform(starts, pack_hash_key), lambda key: F.shiftright(key, 32)
    )
    repeated = _filter_duplicates_by_key(
        F.transform(candidates, resolve_ngram), lambda entry: entry["window"]
    )
    covered_positions = F.transform(
        repeated,
        lambda entry: F.array(*(entry["start"] + offset for offset in offsets)),
    )
    count = F.size(F.array_distinct(F.flatten(covered_positions)))
    return F.when(F.size(words) > REPEAT_WINDOW, count).otherwise(0)


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the items whose key occurs more than once. The key must be their leading sort key."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(F.get(sorted_items, i - 1)))
            | (key(item) == key(F.get(sorted_items, i + 1))),
        )

    return _let(F.sort_array(items), filter_adjacent_duplicates)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding per-element evaluation in lambdas."""
    return F.transform(F.array(value), body)[0]
