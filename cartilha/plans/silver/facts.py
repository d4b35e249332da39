"""Student and result facts, and the two dimensions. Fact rows are flagged, never filtered out."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import LITERACY_CUTOFF, NETWORKS
from cartilha.functions.codes import network_description, network_name
from cartilha.functions.measures import total
from cartilha.functions.scores import has_levels, score_band
from cartilha.operators.conform import conform_to_schema
from cartilha.operators.frames import create_literal_df, alias_columns, union_all
from cartilha.plans.silver import tables
from cartilha.sources.schemas import (
    RAW_MUNICIPAL_RESULTS,
    RAW_STATE_RESULTS,
    RAW_STUDENTS,
)
from cartilha.sources.states import with_territory


def with_network(df: DataFrame) -> DataFrame:
    """Replace the ``rede`` code column with ``rede_codigo`` and ``rede_nome``."""
    decoded_df = df.withColumn("rede_nome", network_name("rede"))
    return decoded_df.withColumnRenamed("rede", "rede_codigo")


def refine_students(raw_df: DataFrame) -> DataFrame:
    """Conform raw student records to their schema and add network columns and flags."""
    return add_student_flags(with_network(conform_to_schema(raw_df, RAW_STUDENTS)))


def add_student_flags(students_df: DataFrame) -> DataFrame:
    """Add validity flags and the distance from the literacy cutoff.

    Absent students are kept to measure participation, so rates must filter on ``aluno_valido``.
    """
    is_present = F.col("presenca") == "1"
    has_answered = F.col("preenchimento_caderno") == "1"
    return students_df.withColumns(
        {
            "presente": is_present,
            "prova_preenchida": has_answered,
            "aluno_valido": is_present & has_answered,
            "alfabetizado": F.col("alfabetizado") == "1",
            "distancia_corte": F.col("proficiencia") - LITERACY_CUTOFF,
            "faixa_proximidade": score_band(F.col("proficiencia")),
        }
    )


def refine_municipal_results(raw_df: DataFrame) -> DataFrame:
    """Conform published municipal results, adding network name and a level distribution flag."""
    return _refine_results(conform_to_schema(raw_df, RAW_MUNICIPAL_RESULTS))


def refine_state_results(raw_df: DataFrame) -> DataFrame:
    """Conform published state results, adding network name and a level distribution flag."""
    return _refine_results(conform_to_schema(raw_df, RAW_STATE_RESULTS))


def _refine_results(results_df: DataFrame) -> DataFrame:
    return with_network(results_df).withColumn("tem_distribuicao_nivel", has_levels())


def build_territory_dimension(results_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Return one row per municipality id in the results. Names are null, as the source has none."""
    municipalities_df = with_territory(
        results_df.select("id_municipio").distinct(), states_df
    )
    return conform_to_schema(municipalities_df, tables.TERRITORIES.schema)


def build_network_dimension(spark: SparkSession) -> DataFrame:
    return create_literal_df(spark, NETWORKS, tables.NETWORKS.schema)


def count_network_usage(
    networks_df: DataFrame, fact_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Count rows for every known or observed network code, with one column per fact table."""
    count_dfs = [
        fact_df.groupBy("rede_codigo").agg(F.count("*").alias(column))
        for column, fact_df in fact_dfs.items()
    ]
    label_columns = alias_columns(
        rede_nome=network_name("rede_codigo"),
        rede_descricao=network_description("rede_codigo"),
    )
    return (
        union_all([networks_df.select("rede_codigo"), *count_dfs])
        .groupBy("rede_codigo")
        .agg(*label_columns, *(total(column).alias(column) for column in fact_dfs))
    )
