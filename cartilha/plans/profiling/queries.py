"""Profiling jobs that run on a directory of raw tables."""

import logging
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import STATE_LEVEL
from cartilha.plans.profiling import content, structure
from cartilha.plans.profiling.exploration import publish_exploration_report
from cartilha.plans.silver.refinery import Refinery
from cartilha.plans.silver.targets import TARGET_LEVELS
from cartilha.sources.lake import Lake
from cartilha.sources.readers import FolderSource
from cartilha.sources.schemas import ASSESSMENT_TABLES, RAW_TABLES

log = logging.getLogger(__name__)


def bronze_exploration(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Report the ten findings behind the silver layer's design, and whether each still holds."""
    lake = lake or Lake.scratch(spark)
    return publish_exploration_report(
        FolderSource(spark, data_dir), lake.path("quality", "reports")
    )


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, columns, exact duplicates and distinct entities in each raw table."""
    tables = FolderSource(spark, data_dir).tables(RAW_TABLES)
    return structure.table_inventory(tables, content.ENTITY_COLUMNS)


def storage_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw table's file count and size, which drive storage and scan costs."""
    return structure.storage_footprint(FolderSource(spark, data_dir), RAW_TABLES)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of every raw table."""
    return structure.null_profile(FolderSource(spark, data_dir).tables(RAW_TABLES))


def code_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the distribution of years, networks and student flags in each raw table."""
    columns = dict.fromkeys(ASSESSMENT_TABLES, ("ano", "rede"))
    columns["alunos"] += content.STUDENT_FLAGS
    return structure.code_value_profile(
        FolderSource(spark, data_dir).tables(columns), columns
    )


def candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the uniqueness of each natural key and of the student id on its own."""
    keys = {name: [key] for name, key in content.NATURAL_KEYS.items()}
    keys["alunos"].append(("id_aluno",))
    return structure.check_candidate_keys(
        FolderSource(spark, data_dir).tables(keys), keys
    )


def score_nulls_by_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that null scores are explained by absence or a blank test booklet."""
    return content.score_nulls_by_attendance(
        FolderSource(spark, data_dir).table("alunos")
    )


def naive_vs_weighted_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the unweighted literacy rate with the correctly weighted rate."""
    return content.naive_vs_weighted_rate(
        Refinery.of(spark, data_dir).students(located=False)
    )


def _read_coverage_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return FolderSource(spark, data_dir).tables(
        chain(*content.COVERAGE_TABLES.values())
    )


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the geographic coverage of results and targets, and log states without results."""
    tables = _read_coverage_tables(spark, data_dir)
    states = content.coverage(
        tables, {STATE_LEVEL: content.COVERAGE_TABLES[STATE_LEVEL]}
    )
    missing_states = sorted(
        state.entity_id for state in states.filter(~F.col("has_result")).collect()
    )
    if missing_states:
        log.warning("States with targets but no results: %s", ", ".join(missing_states))
    return content.coverage_gaps(tables)


def uncovered_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the municipalities and states that have results but no targets, or vice versa."""
    return content.find_unmatched_entities(
        content.coverage(_read_coverage_tables(spark, data_dir))
    )


def revised_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find targets whose value changed between publications, with the size of the revision."""
    table_names = (level.table for level in TARGET_LEVELS)
    return content.revised_targets(FolderSource(spark, data_dir).tables(table_names))


def dictionary_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode coded columns with the source's data dictionary, showing unused and unmapped codes."""
    table_names = ["dicionario", *content.DICTIONARY_TABLES.values()]
    tables = FolderSource(spark, data_dir).tables(table_names)
    return content.dictionary_decode(tables["dicionario"], tables)
