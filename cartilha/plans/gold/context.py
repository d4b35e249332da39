"""School census and socioeconomic indicators by municipality and year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartilha.domain import MUNICIPAL_NETWORK
from cartilha.functions.instants import utc_date
from cartilha.functions.measures import percent, total
from cartilha.operators.frames import alias_columns, union_all
from cartilha.operators.ordering import greatest_per_key
from cartilha.plans.gold.features import GRAIN
from cartilha.plans.gold.tables import CONTEXT, SOCIOECONOMIC_COLUMNS
from cartilha.plans.silver.rates import filter_municipal_network
from cartilha.sources.readers import FolderSource
from cartilha.sources.schemas import SCHOOL_CENSUS, SOCIAL_INDICATORS


def read_external_sources(source: FolderSource) -> tuple[DataFrame, DataFrame]:
    """Read the school census and socioeconomic indicators with their declared schemas."""
    reader = source.spark.read
    census = reader.schema(SCHOOL_CENSUS).parquet(source.path("censo_escolar"))
    return census, reader.schema(SOCIAL_INDICATORS).parquet(
        source.path("indicadores_sociais")
    )


def build_municipal_context(
    results: DataFrame, census: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Build one context row per municipal network and year with a result, without school IDs.

    To prevent data leakage in model training, each year uses only values released by the end of
    that year. All three inputs are keyed by municipality and year before the union. The latest
    indicator values are then forward-filled over a small window of years per municipality.
    """
    result_keys = filter_municipal_network(results).select(
        *GRAIN, F.lit(True).alias("wanted")
    )
    combined_df = union_all(
        [result_keys, _aggregate_census(census), _pivot_indicator_releases(indicators)]
    )
    window = Window.partitionBy("id_municipio").orderBy("ano")
    agg_exprs = {name: F.max(name) for name in combined_df.columns if name not in GRAIN}
    agg_exprs |= {
        name: F.max(F.max(name)).over(window)["valor"] for name in SOCIOECONOMIC_COLUMNS
    }
    context = (
        combined_df.dropna(subset=GRAIN)
        .groupBy(*GRAIN)
        .agg(*alias_columns(**agg_exprs))
        .filter("wanted")
    )
    return context.fillna(0, ["census_schools", "enrolled"]).select(
        *CONTEXT.schema.names
    )


def _aggregate_census(census: DataFrame) -> DataFrame:
    """Aggregate census metrics for municipal schools by municipality and year.

    Deduplicates to the latest record per school and year, even if that record moves the school to
    another network.
    """
    valid_df = census.dropna(subset=["ano", "id_escola"])
    flattened_df = valid_df.withColumn(
        "tutoring", F.array_contains("recursos", "reforco")
    ).drop("recursos")
    schools = greatest_per_key(flattened_df, ["ano", "id_escola"], ["id_registro"])
    has_valid_counts = F.col("docentes_formados").between(0, F.col("docentes"))
    agg_exprs = alias_columns(
        census_schools=F.count("*"),
        enrolled=total("matriculas", where=F.col("matriculas") > 0),
        rural_pct=percent(F.count_if(F.col("localizacao") == "rural"), F.count("*")),
        tutoring_pct=percent(F.count_if("tutoring"), F.count("*")),
        trained_pct=percent(
            total("docentes_formados", has_valid_counts),
            total("docentes", has_valid_counts),
        ),
    )
    return (
        schools.filter(F.col("rede") == MUNICIPAL_NETWORK)
        .groupBy(*GRAIN)
        .agg(*agg_exprs)
    )


def _pivot_indicator_releases(indicators: DataFrame) -> DataFrame:
    """Pivot releases into one column per indicator, keyed by the first year each is available."""
    release = F.struct("ano", "divulgado_em", "id_registro", "valor")
    return indicators.dropna(subset=["ano", "valor"]).select(
        "id_municipio",
        F.greatest("ano", F.year(utc_date("divulgado_em"))).alias("ano"),
        *(
            F.when(F.col("indicador") == name, release).alias(name)
            for name in SOCIOECONOMIC_COLUMNS
        ),
    )
