"""Revalidate the ten profiling findings that the silver layer's design is based on.

Each finding is an assumption about the raw tables. If one no longer holds, the data is not
necessarily wrong, but the corresponding design decision should be reviewed.
"""

import json
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cartilha.domain import LITERACY_CUTOFF, NETWORK_NAMES
from cartilha.functions.measures import percent, total
from cartilha.functions.scores import flag_contradicts_score
from cartilha.operators.conform import conform_to_schema
from cartilha.operators.frames import create_literal_df, alias_columns, union_all
from cartilha.plans.profiling import content
from cartilha.plans.profiling.structure import (
    Tables,
    check_candidate_keys,
    value_counts,
)
from cartilha.plans.quality.diagnostics import level_presence_by_year
from cartilha.plans.silver.facts import refine_municipal_results
from cartilha.plans.silver.targets import TARGET_LEVELS, get_target_years
from cartilha.session import map_concurrently
from cartilha.sources.readers import Source
from cartilha.sources.reports import format_markdown_table, publish_report
from cartilha.sources.schemas import (
    ASSESSMENT_TABLES,
    BOOLEAN,
    INT,
    RAW_STUDENTS,
    RAW_TABLES,
    TEXT,
    schema,
)
from cartilha.sources.scratch import materialize

STUDENT_AGGREGATES = "student_cells"
REPORT_SCHEMA = schema(
    finding_number=INT, finding=TEXT, holds=BOOLEAN, evidence=TEXT, decision=TEXT
)


class Finding(NamedTuple):
    claim: str
    decision: str
    evidence: Callable[[Tables], DataFrame]
    holds: Callable[[Row], bool]


def _aggregate_metrics(rows: DataFrame, /, **metrics: Column) -> DataFrame:
    return rows.agg(*alias_columns(**metrics))


def _sum_columns(rows: DataFrame, *columns: str) -> DataFrame:
    return _aggregate_metrics(rows, **{column: total(column) for column in columns})


def _aggregate_students(raw_students: DataFrame) -> DataFrame:
    """Pre-aggregate the student table in a single pass for reuse by four findings."""
    group_columns = alias_columns(
        rede=F.col("rede"),
        valid=(F.col("presenca") == "1") & (F.col("preenchimento_caderno") == "1"),
        literate=F.col("alfabetizado") == "1",
        scored=F.col("proficiencia").isNotNull(),
        contradictory=flag_contradicts_score(),
    )
    metrics = alias_columns(row_count=F.count("*"), weight=F.sum("peso_aluno"))
    return (
        conform_to_schema(raw_students, RAW_STUDENTS)
        .groupBy(*group_columns)
        .agg(*metrics)
    )


def _count_students(condition: Column) -> Column:
    return total("row_count", where=condition)


def _measure_result_grain(tables: Tables) -> DataFrame:
    municipality_count = F.count_distinct("id_municipio")
    return _aggregate_metrics(
        tables["municipios"], rows=F.count("*"), municipalities=municipality_count
    )


def _measure_network_encodings(tables: Tables) -> DataFrame:
    non_student_tables = {
        name: tables[name] for name in ASSESSMENT_TABLES if name != "alunos"
    }
    student_counts = tables[STUDENT_AGGREGATES].selectExpr(
        "'alunos' AS table_name", "rede AS code_value", "row_count"
    )
    is_target_table = F.col("table_name").isin(
        *(level.table for level in TARGET_LEVELS)
    )
    is_code = F.col("code_value").isin(*NETWORK_NAMES)
    is_name = F.col("code_value").isin(*NETWORK_NAMES.values())
    dictionary_codes = tables["dicionario"].filter(F.col("nome_coluna") == "rede")
    return _aggregate_metrics(
        union_all(
            [
                value_counts(
                    non_student_tables, dict.fromkeys(non_student_tables, ["rede"])
                ),
                student_counts,
            ]
        ),
        results_by_code=total("row_count", where=~is_target_table & is_code),
        results_by_name=total("row_count", where=~is_target_table & is_name),
        targets_by_code=total("row_count", where=is_target_table & is_code),
        targets_by_name=total("row_count", where=is_target_table & is_name),
    ).withColumn(
        "codes_in_dictionary", dictionary_codes.agg(F.count_distinct("chave")).scalar()
    )


def _measure_target_layout(tables: Tables) -> DataFrame:
    wide_df = tables["metas_municipios"]
    years = get_target_years(wide_df)
    return _aggregate_metrics(
        wide_df,
        first_vintage=F.min("ano"),
        last_vintage=F.max("ano"),
        first_target_year=F.lit(years[0]),
        last_target_year=F.lit(years[-1]),
    )


def _measure_target_revisions(tables: Tables) -> DataFrame:
    max_revision = F.round(F.max(F.col("highest") - F.col("lowest")), 2)
    return _aggregate_metrics(
        content.revised_targets(tables), revised=F.count("*"), largest_move=max_revision
    )


def _measure_level_presence(tables: Tables) -> DataFrame:
    yearly_df = level_presence_by_year(refine_municipal_results(tables["municipios"]))
    return _sum_columns(yearly_df, "with_levels", "without_levels", "unexpected")


def _measure_missing_scores(tables: Tables) -> DataFrame:
    has_score = F.col("scored")
    unexplained_count = _count_students(F.col("valid").eqNullSafe(True) != has_score)
    return _aggregate_metrics(
        tables[STUDENT_AGGREGATES],
        null_scores=_count_students(~has_score),
        unexplained=unexplained_count,
    )


def _measure_cut_score_consistency(tables: Tables) -> DataFrame:
    scored_count, mismatch_count = (
        _count_students(F.col(name)) for name in ("scored", "contradictory")
    )
    return _aggregate_metrics(
        tables[STUDENT_AGGREGATES], scored=scored_count, contradictions=mismatch_count
    )


def _measure_absentee_impact(tables: Tables) -> DataFrame:
    is_valid = F.col("valid")
    is_literate = F.col("literate")
    naive_rate = percent(_count_students(is_literate), total("row_count"))
    weighted_rate = percent(
        total("weight", where=is_valid & is_literate), total("weight", where=is_valid)
    )
    rates = {
        "naive_rate": naive_rate,
        "weighted_rate": weighted_rate,
        "gap": weighted_rate - naive_rate,
    }
    return _aggregate_metrics(
        tables[STUDENT_AGGREGATES],
        **{name: F.round(rate, 2) for name, rate in rates.items()},
    )


def _measure_coverage(tables: Tables) -> DataFrame:
    return _sum_columns(
        content.coverage_gaps(tables), "in_either", "result_only", "target_only"
    )


def _keys(tables: Tables) -> DataFrame:
    candidate_keys = {name: [key] for name, key in content.NATURAL_KEYS.items()}
    key_checks = check_candidate_keys(
        {name: tables[name] for name in candidate_keys}, candidate_keys
    )
    return _sum_columns(key_checks, "distinct_keys", "surplus_rows")


FINDINGS = (
    Finding(
        "The municipal table holds results; it is not a register of places",
        "Derive state and region from the first two characters of the id",
        _measure_result_grain,
        lambda metrics: metrics.rows > metrics.municipalities,
    ),
    Finding(
        "Results name the network by code, targets by text",
        "Translate the text of targets into codes before any join",
        _measure_network_encodings,
        lambda metrics: metrics.results_by_code > metrics.results_by_name
        and metrics.targets_by_name > metrics.targets_by_code,
    ),
    Finding(
        "Targets are wide: ano is the vintage, and each target year has a column",
        "Unpivot them to one row per entity and target year",
        _measure_target_layout,
        lambda metrics: metrics.last_target_year > metrics.first_target_year,
    ),
    Finding(
        "Targets get revised after they are published",
        "Let the latest vintage prevail",
        _measure_target_revisions,
        lambda metrics: metrics.revised > 0,
    ),
    Finding(
        "The level distribution is missing for whole years, and only so",
        "Flag its presence and never fill it with zeros",
        _measure_level_presence,
        lambda metrics: metrics.unexpected == 0,
    ),
    Finding(
        "A score is missing exactly when the test was not taken",
        "Mark valid students instead of dropping the others",
        _measure_missing_scores,
        lambda metrics: metrics.unexplained == 0,
    ),
    Finding(
        f"The literacy flag follows the cut of {LITERACY_CUTOFF}",
        "Keep the cut as a constant and have the gate verify it",
        _measure_cut_score_consistency,
        lambda metrics: metrics.contradictions == 0,
    ),
    Finding(
        "Absentees are flagged as not literate, which lowers the plain rate",
        "Compute rates over valid students, by weight",
        _measure_absentee_impact,
        lambda metrics: (metrics.gap or 0) > 0,
    ),
    Finding(
        "Results and targets do not cover the same places",
        "Say why a target is missing, and quarantine the anomalies",
        _measure_coverage,
        lambda metrics: metrics.result_only + metrics.target_only > 0,
    ),
    Finding(
        "The natural keys are unique",
        "Do not deduplicate, and have the gate stop at repeated keys",
        _keys,
        lambda metrics: metrics.surplus_rows == 0,
    ),
)


def publish_exploration_report(source: Source, report_folder: str) -> DataFrame:
    """Evaluate all findings, publish a report, and return them with their evidence as JSON."""
    tables = source.tables(RAW_TABLES)
    tables[STUDENT_AGGREGATES] = materialize(_aggregate_students(tables["alunos"]))
    metrics_by_finding = map_concurrently(
        source.spark, lambda finding: finding.evidence(tables).first(), FINDINGS
    )
    rows = [
        (
            number,
            finding.claim,
            finding.holds(metrics),
            json.dumps(metrics.asDict()),
            finding.decision,
        )
        for number, (finding, metrics) in enumerate(metrics_by_finding.items(), start=1)
    ]
    markdown_table = format_markdown_table(
        ["No.", "Finding", "Holds", "Evidence", "Decision"], rows
    )
    publish_report(
        source.spark,
        report_folder,
        "exploration",
        ["# What the raw tables hold", markdown_table],
    )
    return create_literal_df(source.spark, rows, REPORT_SCHEMA)
