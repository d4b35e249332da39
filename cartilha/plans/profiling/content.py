"""Content profiling that checks assumptions about the raw assessment tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.domain import (
    MUNICIPAL_LEVEL,
    MUNICIPALITIES_IN_COUNTRY,
    STATE_LEVEL,
    STATES,
)
from cartilha.functions.codes import ALL_YEARS, first_match, explode_year_and_all
from cartilha.functions.measures import percent, total
from cartilha.operators.frames import (
    explode_records,
    create_literal_df,
    alias_columns,
    union_all,
)
from cartilha.plans.profiling.structure import Tables, value_counts
from cartilha.plans.silver.targets import (
    TARGET_LEVELS,
    TARGET_PREFIX,
    TargetLevel,
    conform_targets,
    get_target_years,
)
from cartilha.sources.schemas import INT, NETWORK_RESULT_KEY, STUDENT_KEY, TEXT, schema

STUDENT_FLAGS = ("presenca", "preenchimento_caderno", "alfabetizado")

# Entity ID column of each table.
ENTITY_COLUMNS = {
    "alfabetizacao": "sigla_uf",
    "municipios": "id_municipio",
    "alunos": "id_aluno",
    "metas_uf": "sigla_uf",
    "metas_municipios": "id_municipio",
}

NATURAL_KEYS = {
    "alfabetizacao": ("ano", "sigla_uf", "rede"),
    "municipios": NETWORK_RESULT_KEY,
    "alunos": STUDENT_KEY,
    "metas_brasil": ("ano", "rede"),
    "metas_uf": ("ano", "sigla_uf", "rede"),
    "metas_municipios": ("ano", "id_municipio", "rede"),
}

# Raw tables and their coded columns, keyed by the table names in the source's data dictionary.
DICTIONARY_TABLES = {
    "uf": "alfabetizacao",
    "municipio": "municipios",
    "alunos": "alunos",
}
DICTIONARY_COLUMNS = {
    "uf": ("rede", "serie"),
    "municipio": ("rede", "serie"),
    "alunos": ("rede", "serie", *STUDENT_FLAGS),
}

# (results table, targets table) for each territorial level.
COVERAGE_TABLES = {
    MUNICIPAL_LEVEL: ("municipios", "metas_municipios"),
    STATE_LEVEL: ("alfabetizacao", "metas_uf"),
}


def score_nulls_by_attendance(raw_students: DataFrame) -> DataFrame:
    """Count null scores, and rows inconsistent with the flags, per pair of attendance flags."""
    took_test = (F.col("presenca") == "1") & (F.col("preenchimento_caderno") == "1")
    scored_count = F.count("proficiencia")
    null_count = F.count("*") - scored_count
    return raw_students.groupBy("presenca", "preenchimento_caderno").agg(
        *alias_columns(
            row_count=F.count("*"),
            null_scores=null_count,
            unexplained=F.when(took_test, null_count).otherwise(scored_count),
        )
    )


def naive_vs_weighted_rate(students: DataFrame) -> DataFrame:
    """Compare the unweighted literacy rate of all rows with the weighted rate of valid students.

    Returns one row per year and one for all years combined.
    """
    is_valid = F.col("aluno_valido")
    is_literate = F.col("alfabetizado")
    yearly_df = students.groupBy("ano").agg(
        *alias_columns(
            rows=F.count("*"),
            valid=F.count_if(is_valid),
            literate=F.count_if(is_literate),
            weight=total("peso_aluno", where=is_valid),
            literate_weight=total("peso_aluno", where=is_valid & is_literate),
        )
    )
    placeholder_df = create_literal_df(
        students.sparkSession, [(ALL_YEARS,)], schema(period=TEXT)
    )
    naive_rate = percent(total("literate"), total("rows"))
    weighted_rate = percent(total("literate_weight"), total("weight"))
    return (
        union_all(
            [yearly_df.withColumn("period", explode_year_and_all()), placeholder_df]
        )
        .groupBy("period")
        .agg(
            *alias_columns(
                row_count=total("rows"),
                valid_rows=total("valid"),
                naive_rate=naive_rate,
                weighted_rate=weighted_rate,
                gap=weighted_rate - naive_rate,
            )
        )
    )


def coverage(
    tables: Tables, tables_by_level: Mapping[str, tuple[str, str]] = COVERAGE_TABLES
) -> DataFrame:
    """Flag whether each municipality and state has a result and whether it has a target."""
    entity_dfs = (
        tables[name].select(
            *alias_columns(
                nivel_territorial=F.lit(level),
                entity_id=F.col(ENTITY_COLUMNS[name]),
                is_result=F.lit(name == results_table),
            )
        )
        for level, (results_table, targets_table) in tables_by_level.items()
        for name in (results_table, targets_table)
    )
    return (
        union_all(entity_dfs)
        .dropna(subset="entity_id")
        .groupBy("nivel_territorial", "entity_id")
        .agg(
            *alias_columns(
                has_result=F.bool_or("is_result"), has_target=~F.bool_and("is_result")
            )
        )
    )


def coverage_gaps(tables: Tables) -> DataFrame:
    """Count municipalities and states by whether they have results, targets or neither."""
    expected_counts = [
        (MUNICIPAL_LEVEL, MUNICIPALITIES_IN_COUNTRY),
        (STATE_LEVEL, len(STATES)),
    ]
    coverage_df = coverage(tables)
    expected_df = create_literal_df(
        coverage_df.sparkSession,
        expected_counts,
        schema(nivel_territorial=TEXT, size=INT),
    )
    has_result = F.col("has_result")
    has_target = F.col("has_target")
    return (
        union_all([coverage_df, expected_df])
        .groupBy("nivel_territorial")
        .agg(
            *alias_columns(
                with_result=F.count_if(has_result),
                with_target=F.count_if(has_target),
                result_only=F.count_if(has_result & ~has_target),
                target_only=F.count_if(has_target & ~has_result),
                in_either=F.count("entity_id"),
                in_neither=F.max("size") - F.count("entity_id"),
            )
        )
    )


def find_unmatched_entities(coverage_df: DataFrame) -> DataFrame:
    """Return the ``coverage`` entities missing a result or a target, and which one is missing."""
    missing_side = first_match(
        {"result": ~F.col("has_result"), "target": ~F.col("has_target")}
    )
    entities = coverage_df.select(
        "nivel_territorial", "entity_id", missing_side.alias("lacking")
    )
    return entities.dropna(subset="lacking")


def revised_targets(tables: Tables) -> DataFrame:
    """Return targets published with more than one value, ignoring withdrawn (null) values."""

    def unpivot_targets(level: TargetLevel) -> DataFrame:
        years = get_target_years(tables[level.table])
        entity_id = F.coalesce(*level.entity, F.lit(None).cast("string"))
        year_records = (
            {"ano_meta": F.lit(y), "target": F.col(f"{TARGET_PREFIX}{y}")}
            for y in years
        )
        key_columns = alias_columns(
            nivel_territorial=F.lit(level.name), entity_id=entity_id
        )
        wide_df = conform_targets(tables[level.table], level, years)
        return wide_df.select(
            *key_columns, "rede", "ano", explode_records(year_records)
        )

    return (
        union_all(map(unpivot_targets, TARGET_LEVELS))
        .dropna(subset="target")
        .groupBy("nivel_territorial", "entity_id", "rede", "ano_meta")
        .agg(
            *alias_columns(
                distinct_values=F.count_distinct("target"),
                lowest=F.min("target"),
                highest=F.max("target"),
                first_safra=F.min("ano"),
                last_safra=F.max("ano"),
            )
        )
        .filter(F.col("distinct_values") > 1)
    )


def dictionary_decode(dictionary: DataFrame, tables: Tables) -> DataFrame:
    """Return each code's dictionary label and row count, flagging unused and unlisted codes."""
    tables_by_alias = {alias: tables[name] for alias, name in DICTIONARY_TABLES.items()}
    key_columns = ["id_tabela", "nome_coluna", "chave"]
    observed_codes = value_counts(tables_by_alias, DICTIONARY_COLUMNS).toDF(
        *key_columns, "rows"
    )
    dictionary_codes = dictionary.select(*key_columns, "valor").dropna()
    label, row_count = F.min("valor"), total("rows")
    status = first_match(
        {"unlisted": label.isNull(), "unused": row_count == 0}, otherwise="decoded"
    )
    grouped_codes = union_all([dictionary_codes, observed_codes]).groupBy(*key_columns)
    return grouped_codes.agg(
        *alias_columns(valor=label, row_count=row_count, status=status)
    )
