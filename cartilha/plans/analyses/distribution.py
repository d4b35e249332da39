"""Score distribution analyses: proficiency levels, percentiles and variance decomposition."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartilha.domain import LEVEL_COLUMNS, LITERACY_CUTOFF, REPORT_YEAR, SCORE_RANGE
from cartilha.functions.codes import explode_state_and_country
from cartilha.functions.measures import percent, total, weighted_mean
from cartilha.functions.scores import has_all_levels, is_tested
from cartilha.operators.frames import explode_records, alias_columns
from cartilha.operators.quantiles import compute_weighted_quantiles
from cartilha.plans.silver.rates import filter_municipal_network

PERCENTILES = (10, 25, 50, 75, 90)
# Floating-point tolerance for reaching a percentile, as a fraction of the total weight.
SHARE_TOLERANCE = 1e-12

# Hierarchy tiers above the student, from the top down, mapped to their key columns.
TIER_COLUMNS = {
    "regiao": "regiao",
    "uf": "sigla_uf",
    "municipio": "id_municipio",
    "escola": "id_escola",
}


def level_distribution_by_state(
    results: DataFrame, students: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute each state's distribution across the nine proficiency levels.

    Municipalities are weighted by their number of valid students.
    """
    shares = (
        filter_municipal_network(results, year)
        .filter(has_all_levels() & F.col("sigla_uf").isNotNull())
        .groupBy("id_municipio", "sigla_uf")
        .agg(F.array(*map(F.avg, LEVEL_COLUMNS)).alias("shares"))
    )
    weights = (
        filter_municipal_network(students, year)
        .filter("aluno_valido")
        .groupBy("id_municipio")
        .agg(F.count("*").alias("weight"))
    )
    cumulative_window = Window.partitionBy("sigla_uf").orderBy("nivel")
    return (
        shares.join(weights, "id_municipio")
        .select("sigla_uf", "weight", F.posexplode("shares").alias("nivel", "share"))
        .groupBy("sigla_uf", "nivel")
        .agg(
            *alias_columns(
                municipalities=F.count("*"), share_pct=weighted_mean("share", "weight")
            )
        )
        .withColumn("cumulative_pct", F.sum("share_pct").over(cumulative_window))
    )


def weighted_score_percentiles(students: DataFrame) -> DataFrame:
    """Compute exact weighted score percentiles by year at the state and national levels."""

    def make_target_fn(percentile: int) -> Callable[[Column], Column]:
        return lambda total_weight: total_weight * (percentile / 100 - SHARE_TOLERANCE)

    scored_students = students.filter(is_tested()).dropna(
        subset=["ano", "proficiencia"]
    )
    return compute_weighted_quantiles(
        scored_students,
        group=["ano", "sigla_uf"],
        value=F.col("proficiencia"),
        weight=F.col("peso_aluno"),
        goals={
            f"p{percentile}": make_target_fn(percentile) for percentile in PERCENTILES
        },
        usual_range=SCORE_RANGE,
        roll_up={"sigla_uf": explode_state_and_country()},
    ).withColumnRenamed("row_count", "students")


def score_inequality_by_tier(students: DataFrame) -> DataFrame:
    """Decompose each year's score variance by region, state, municipality, school and student.

    A tier's component is the increase in the weighted sum of squared unit means over its parent
    tier. This needs one aggregation of students by school and no join back to student rows. Scores
    are centered on the literacy cutoff to keep the squares small and limit floating-point error.
    """
    counts = F.col("counts")
    squares = F.col("squares")

    def build_component(depth: int, tier: str) -> dict[str, Column]:
        increment = F.greatest(squares[depth] - squares[depth - 1], F.lit(0.0)) / F.col(
            "weight"
        )
        can_add_variance = F.col("varies") & (counts[depth] > counts[depth - 1])
        variance = F.when(can_add_variance, increment).otherwise(0.0)
        return {
            "tier": F.lit(tier),
            "unit_count": counts[depth],
            "score_variance": variance,
        }

    yearly_stats = _sum_squares_by_depth(_aggregate_scores_by_tier(students))
    components = explode_records(
        build_component(depth, tier)
        for depth, tier in enumerate([*TIER_COLUMNS, "aluno"], start=1)
    )
    total_variance = F.sum("score_variance").over(Window.partitionBy("ano"))
    return yearly_stats.select("ano", components).withColumn(
        "share_pct", percent("score_variance", total_variance)
    )


def _aggregate_scores_by_tier(students: DataFrame) -> DataFrame:
    """Roll up weighted score sums for every unit, from schools to yearly totals at ``depth`` 0."""
    weight = F.col("peso_aluno")
    score = F.col("proficiencia") - LITERACY_CUTOFF
    weighted_score = weight * score
    sum_exprs = {
        "rows": F.lit(1),
        "weight": weight,
        "points": weighted_score,
        "squares": weighted_score * score,
    }
    school_stats = (
        students.filter(is_tested())
        .dropna(subset=["ano", "sigla_uf", "id_escola", "proficiencia"])
        .groupBy("ano", *TIER_COLUMNS.values())
        .agg(
            *(F.sum(expr).alias(name) for name, expr in sum_exprs.items()),
            *alias_columns(lowest=F.min(score), highest=F.max(score)),
        )
    )
    num_rolled_up = F.bit_count(F.grouping_id())
    unit_stats = school_stats.rollup("ano", *TIER_COLUMNS.values()).agg(
        *(F.sum(name).alias(name) for name in sum_exprs),
        *alias_columns(
            depth=len(TIER_COLUMNS) - num_rolled_up,
            varies=F.min("lowest") < F.max("highest"),
        ),
    )
    return unit_stats.dropna(subset="ano")


def _sum_squares_by_depth(unit_stats: DataFrame) -> DataFrame:
    """Count units and sum their weighted squared means by year and depth, with students last."""

    def sum_at_depth(depth: int, value: Column | str) -> Column:
        return total(value, where=F.col("depth") == depth)

    depths = range(len(TIER_COLUMNS) + 1)
    weighted_squared_mean = F.col("points") * F.col("points") / F.col("weight")
    return unit_stats.groupBy("ano").agg(
        *alias_columns(
            counts=F.array(
                *(sum_at_depth(depth, F.lit(1)) for depth in depths),
                sum_at_depth(0, "rows"),
            ),
            squares=F.array(
                *(sum_at_depth(depth, weighted_squared_mean) for depth in depths),
                sum_at_depth(0, "squares"),
            ),
            weight=sum_at_depth(0, "weight"),
            varies=F.bool_or("varies"),
        )
    )
