"""Literacy indicator and participation metrics computed from student records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.domain import (
    COUNTRY,
    MUNICIPAL_LEVEL,
    MUNICIPAL_NETWORK,
    NATIONAL_LEVEL,
    PUBLIC_NETWORK,
    REGION_LEVEL,
    STATE_LEVEL,
    STATE_NETWORK,
)
from cartilha.functions.codes import first_match
from cartilha.functions.measures import mean, percent, total
from cartilha.functions.scores import is_tested, literacy_rate, tested_weight
from cartilha.operators.frames import explode_records, alias_columns
from cartilha.plans.silver.rates import filter_municipal_network
from cartilha.sources.states import with_territory

# Published and recomputed rates agree if they differ by at most this many percentage points.
RECONCILIATION_TOLERANCE_POINTS = 1.0


def indicator_from_students(students: DataFrame) -> DataFrame:
    """Compute the public-network rate and mean score by municipality, state, region and country.

    Student records are aggregated once, by municipality. Higher levels roll up those partial sums,
    so they are weighted by student rather than by municipality.
    """
    weight = tested_weight()
    score = F.col("proficiencia")
    municipal_totals = (
        _filter_public_network(students)
        .dropna(subset=["ano", "sigla_uf"])
        .groupBy("ano", "regiao", "sigla_uf", "id_municipio")
        .agg(
            *alias_columns(
                rows=F.count("*"),
                valid=F.count_if("aluno_valido"),
                weight=F.sum(weight),
                literate_weight=total(weight, where=F.col("alfabetizado")),
                scored_weight=total(weight, where=score.isNotNull()),
                points=F.sum(weight * score),
            )
        )
    )
    entity_ids = {
        MUNICIPAL_LEVEL: F.col("id_municipio"),
        STATE_LEVEL: F.col("sigla_uf"),
        REGION_LEVEL: F.col("regiao"),
        NATIONAL_LEVEL: F.lit(COUNTRY),
    }
    levels = (
        {"nivel_territorial": F.lit(level), "entity_id": entity_id}
        for level, entity_id in entity_ids.items()
    )
    return (
        municipal_totals.select("*", explode_records(levels))
        .groupBy("ano", "nivel_territorial", "entity_id")
        .agg(
            *alias_columns(
                students=F.sum("rows"),
                valid_students=F.sum("valid"),
                taxa_alfabetizacao=percent(F.sum("literate_weight"), F.sum("weight")),
                media_portugues=F.try_divide(F.sum("points"), F.sum("scored_weight")),
            )
        )
    )


def published_vs_recomputed(results: DataFrame, students: DataFrame) -> DataFrame:
    """Reconcile published municipal-network rates with rates recomputed from student records."""
    return _reconcile(
        filter_municipal_network(results),
        filter_municipal_network(students),
        "id_municipio",
    )


def state_rate_reconciliation(
    state_results: DataFrame, students: DataFrame
) -> DataFrame:
    """Reconcile states' published public-network rates with rates recomputed from student records."""
    public_results = state_results.filter(F.col("rede_codigo") == PUBLIC_NETWORK)
    return _reconcile(public_results, _filter_public_network(students), "sigla_uf")


def _filter_public_network(students: DataFrame) -> DataFrame:
    return students.filter(F.col("rede_codigo").isin(STATE_NETWORK, MUNICIPAL_NETWORK))


def _reconcile(
    results: DataFrame, students: DataFrame, territory_col: str
) -> DataFrame:
    grain = ["ano", territory_col]
    published_rates = (
        results.dropna(subset=[*grain, "taxa_alfabetizacao"])
        .groupBy(*grain)
        .agg(mean("taxa_alfabetizacao").alias("taxa_alfabetizacao"))
    )
    recomputed_rates = (
        students.filter(is_tested())
        .dropna(subset=grain)
        .groupBy(*grain)
        .agg(literacy_rate().alias("recomputed_rate"))
    )
    published = F.col("taxa_alfabetizacao")
    recomputed = F.col("recomputed_rate")
    status = first_match(
        {
            "published_only": recomputed.isNull(),
            "students_only": published.isNull(),
            "agrees": F.abs(published - recomputed) <= RECONCILIATION_TOLERANCE_POINTS,
        },
        otherwise="differs",
    )
    return published_rates.join(recomputed_rates, grain, "full").select(
        *grain,
        *alias_columns(
            published_rate=published,
            recomputed_rate=recomputed,
            difference=published - recomputed,
            status=status,
        ),
    )


def participation_by_network(raw_students: DataFrame, states: DataFrame) -> DataFrame:
    """Count test participants, and non-participants by reason, per year, state and network.

    Uses raw records because the silver flags do not distinguish absences from unexpected values.
    """
    attendance = F.col("presenca")
    booklet = F.col("preenchimento_caderno")
    enrolled_count = F.count("*")
    absent_count = F.count_if(attendance == "0")
    valid_count = F.count_if((attendance == "1") & (booklet == "1"))
    blank_count = F.count_if((attendance == "1") & (booklet == "0"))
    students = with_territory(raw_students, states).withColumnRenamed(
        "rede", "rede_codigo"
    )
    return students.groupBy("ano", "sigla_uf", "rede_codigo").agg(
        *alias_columns(
            students=enrolled_count,
            valid_students=valid_count,
            absent=absent_count,
            blank_booklets=blank_count,
            undetermined=enrolled_count - valid_count - absent_count - blank_count,
            participation_pct=percent(valid_count, enrolled_count),
        )
    )
