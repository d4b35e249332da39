"""Target attainment and year-over-year progress of municipal networks.

``targets`` arguments hold the current targets, with a ``meta_<year>`` column for each required year.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartilha.domain import FINAL_TARGET_YEAR, REPORT_YEAR
from cartilha.functions.codes import first_match
from cartilha.operators.frames import alias_columns
from cartilha.operators.joins import join_null_safe
from cartilha.operators.quantiles import compute_weighted_quantiles
from cartilha.plans.silver.rates import filter_municipal_network, pivot_rates_by_year
from cartilha.plans.silver.targets import (
    TARGET_PREFIX,
    filter_raw_municipal_targets,
    get_targets_for_year,
)
from cartilha.sources.scratch import materialize

TOP_N_PER_STATE = 5
CHANGE_RANGE = (-100, 100)


def stagnant_municipalities(
    results: DataFrame, targets: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Return municipalities with no year-over-year rate increase, flagging those below target."""
    previous_rate = F.col(f"taxa_{year - 1}")
    current_rate = F.col(f"taxa_{year}")
    return (
        pivot_rates_by_year(
            filter_municipal_network(results), [year - 1, year], "sigla_uf"
        )
        .filter(current_rate <= previous_rate)
        .withColumn("variacao", current_rate - previous_rate)
        .join(get_targets_for_year(targets, year), "id_municipio", "left")
        .withColumn("below_target", current_rate < F.col(f"meta_{year}"))
    )


def network_progress(results: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Summarize annual change per state and network for municipalities with a rate in both years.

    The median is exact but, unlike ``median``, avoids collecting all of a state's values in one task.
    """
    group_cols = ["sigla_uf", "rede_codigo"]
    change = F.col("change")
    changes = materialize(
        pivot_rates_by_year(
            results.dropna(subset="rede_codigo"), [year - 1, year], *group_cols
        )
        .select(
            *group_cols,
            (F.col(f"taxa_{year}") - F.col(f"taxa_{year - 1}")).alias("change"),
        )
        .filter(change.isNotNull())
    )
    summary = changes.groupBy(*group_cols).agg(
        *alias_columns(
            municipalities=F.count("*"),
            improved=F.count_if(change > 0),
            worsened=F.count_if(change < 0),
            mean_change=F.avg(change),
        )
    )
    median_ranks = {
        "lower": lambda count: count / 2,
        "upper": lambda count: (count + 1) / 2,
    }
    medians = compute_weighted_quantiles(
        changes, group_cols, change, F.lit(1), median_ranks, CHANGE_RANGE
    ).select(
        *group_cols, ((F.col("lower") + F.col("upper")) / 2).alias("median_change")
    )
    return join_null_safe(summary, medians, group_cols)


def gap_ranking_by_state(
    results: DataFrame,
    targets: DataFrame,
    year: int = REPORT_YEAR,
    top_n: int = TOP_N_PER_STATE,
) -> DataFrame:
    """Return the ``top_n`` municipal networks farthest below their target in each state.

    Spark applies the rank limit in each task before the shuffle, so few rows per state are shuffled.
    Counting over the same window would disable that optimization, so the count is joined instead.
    """
    rate = F.col(f"taxa_{year}")
    target = F.col(f"meta_{year}")
    metrics = {"taxa_alfabetizacao": rate, "meta_alfabetizacao": target}
    below_target = (
        pivot_rates_by_year(filter_municipal_network(results), [year], "sigla_uf")
        .join(get_targets_for_year(targets, year), "id_municipio")
        .filter(F.col("sigla_uf").isNotNull() & (rate < target))
        .withColumns({**metrics, "distancia_meta": rate - target})
    )
    rank_window = Window.partitionBy("sigla_uf").orderBy(
        "distancia_meta", "id_municipio"
    )
    return (
        below_target.withColumn("state_rank", F.row_number().over(rank_window))
        .filter(F.col("state_rank") <= top_n)
        .select("sigla_uf", "state_rank", "id_municipio", *metrics, "distancia_meta")
        .join(
            below_target.groupBy("sigla_uf").agg(F.count("*").alias("below_in_state")),
            "sigla_uf",
        )
    )


def pace_to_final_target(
    results: DataFrame, targets: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Compare the annual gain each municipality needs for its final target with its latest gain."""
    rate = F.col(f"taxa_{year}")
    target = F.col(f"meta_{FINAL_TARGET_YEAR}")
    required_gain = F.greatest(
        (target - rate) / max(FINAL_TARGET_YEAR - year, 1), F.lit(0.0)
    )
    last_gain = rate - F.col(f"taxa_{year - 1}")
    outlook = first_match(
        {
            "reached": rate >= target,
            "unknown": last_gain.isNull(),
            "on_pace": last_gain >= required_gain,
        },
        otherwise="behind",
    )
    metrics = alias_columns(
        required_gain=required_gain, last_gain=last_gain, outlook=outlook
    )
    return (
        pivot_rates_by_year(filter_municipal_network(results), [year - 1, year])
        .filter(rate.isNotNull())
        .join(get_targets_for_year(targets, FINAL_TARGET_YEAR), "id_municipio")
        .select("id_municipio", rate, target, *metrics)
    )


def verdicts_turned_by_revision(
    results: DataFrame, raw_targets: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Return municipalities whose attainment differs between the original and current targets.

    A withdrawn target yields null attainment, which is treated as distinct from both met and missed.
    """
    target = F.col(f"{TARGET_PREFIX}{year}").alias("target")
    first_version = F.max(
        F.when(target.isNotNull(), F.struct(-F.col("ano").cast("long"), target))
    )
    latest_version = F.max(F.struct("ano", target))
    targets = (
        filter_raw_municipal_targets(raw_targets, [year])
        .groupBy("id_municipio")
        .agg(
            *alias_columns(
                first_target=first_version["target"],
                current_target=latest_version["target"],
            )
        )
    )
    rate = F.col(f"taxa_{year}")
    met_first = rate >= F.col("first_target")
    met_current = rate >= F.col("current_target")
    return (
        pivot_rates_by_year(filter_municipal_network(results), [year])
        .join(targets, "id_municipio")
        .filter(~met_first.eqNullSafe(met_current))
        .withColumns({"met_first": met_first, "met_current": met_current})
    )
