"""Diagnostic queries that locate the invalid ids, keys and flags behind a failed check."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.domain import MUNICIPALITY_ID_LENGTH
from cartilha.functions.codes import first_match
from cartilha.functions.scores import (
    has_all_levels,
    has_level_year_mismatch,
    is_false_positive_literacy_flag,
    is_false_negative_literacy_flag,
)
from cartilha.operators.duplicates import flag_duplicate_keys
from cartilha.operators.frames import (
    deduplicate_with_counts,
    alias_columns,
    measure_each_table,
    union_all,
)
from cartilha.sources.schemas import NETWORK_RESULT_KEY, STUDENT_KEY
from cartilha.sources.states import with_territory


def orphan_municipalities(
    child_tables: Mapping[str, DataFrame], results: DataFrame
) -> DataFrame:
    """Find municipality ids referenced by child tables but missing from the published results.

    All tables are unioned into a single aggregation. Joining instead would keep a hash table and a
    sort for both sides of every join in the same task.
    """

    def reference_stats(table_name: str) -> Column:
        is_from_table = F.col("table_name") == table_name
        year = F.when(is_from_table, F.col("ano"))
        metrics = alias_columns(
            row_count=F.count_if(is_from_table),
            first_year=F.min(year),
            last_year=F.max(year),
        )
        return F.struct(F.lit(table_name).alias("table_name"), "id_municipio", *metrics)

    references = measure_each_table(
        child_tables, lambda _, df: df.select("id_municipio", "ano")
    )
    has_result = F.bool_or(F.isnull("table_name"))
    return (
        union_all([references, results.select("id_municipio")])
        .dropna(subset="id_municipio")
        .groupBy("id_municipio")
        .agg(
            *alias_columns(
                known=has_result, tables=F.array(*map(reference_stats, child_tables))
            )
        )
        .filter(~F.col("known"))
        .select(F.inline("tables"))
        .filter(F.col("row_count") > 0)
    )


def malformed_identifiers(
    tables: Mapping[str, DataFrame], states: DataFrame
) -> DataFrame:
    """Find municipality ids that would silently fail a join or state lookup, with the reason."""
    municipality_id = F.col("id_municipio")
    reason = first_match(
        {
            "missing": municipality_id.isNull(),
            "wrong_length": F.length(municipality_id) != MUNICIPALITY_ID_LENGTH,
            "not_digits": municipality_id.rlike("[^0-9]"),
            "unknown_state": F.col("sigla_uf").isNull(),
        }
    )
    id_counts = measure_each_table(
        tables, lambda _, df: df.groupBy(municipality_id).count()
    )
    return (
        with_territory(id_counts, states)
        .select(
            "table_name",
            municipality_id,
            *alias_columns(problem=reason, row_count=F.col("count"))
        )
        .dropna(subset="problem")
    )


def duplicate_key_groups(raw_results: DataFrame, raw_students: DataFrame) -> DataFrame:
    """Find duplicate natural keys, distinguishing exact duplicates from conflicting rows."""
    keys = {"municipios": NETWORK_RESULT_KEY, "alunos": STUDENT_KEY}

    def summarize_duplicates(table_name: str, df: DataFrame) -> DataFrame:
        duplicates = flag_duplicate_keys(df, keys[table_name], "_repeated").filter(
            "_repeated"
        )
        distinct_count = F.count("*")
        metrics = alias_columns(
            row_count=F.sum("_copies"),
            distinct_rows=distinct_count,
            conflicting=distinct_count > 1,
        )
        groups = (
            deduplicate_with_counts(duplicates).groupBy(*keys[table_name]).agg(*metrics)
        )
        return groups.withColumnsRenamed(
            dict.fromkeys(["id_municipio", "id_aluno"], "entity_id")
        )

    return measure_each_table(
        {"municipios": raw_results, "alunos": raw_students}, summarize_duplicates
    )


def cut_score_coherence(raw_students: DataFrame, states: DataFrame) -> DataFrame:
    """Count scored rows whose literacy flag contradicts the score, by year and state."""
    false_positives = F.count_if(is_false_positive_literacy_flag())
    false_negatives = F.count_if(is_false_negative_literacy_flag())
    valid_flag_count = F.count_if(F.col("alfabetizado").isin("0", "1"))
    return (
        with_territory(raw_students.filter(F.col("proficiencia").isNotNull()), states)
        .groupBy("ano", "sigla_uf")
        .agg(
            *alias_columns(
                scored_rows=F.count("*"),
                wrongly_literate=false_positives,
                wrongly_not_literate=false_negatives,
                unreadable_flags=F.count("*") - valid_flag_count,
                coherent=false_positives + false_negatives == 0,
            )
        )
    )


def level_presence_by_year(results: DataFrame) -> DataFrame:
    """Count silver results with and without a level distribution, by year.

    Distinguishes distributions that are absent by design from missing data.
    """
    has_levels = F.col("tem_distribuicao_nivel")
    return results.groupBy("ano").agg(
        *alias_columns(
            with_levels=F.count_if(has_levels),
            without_levels=F.count_if(~has_levels),
            incomplete=F.count_if(has_levels & ~has_all_levels()),
            unexpected=F.count_if(has_level_year_mismatch()),
        )
    )
