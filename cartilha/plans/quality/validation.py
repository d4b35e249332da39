"""Raw table validation. Failed expectations are recorded but never fail the run."""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from cartilha.domain import RATE_RANGE, SCORE_RANGE
from cartilha.operators.frames import create_literal_df
from cartilha.plans.quality.expectations import (
    Between,
    Expectation,
    ForeignKey,
    NotNull,
    Unique,
    evaluate_expectations,
)
from cartilha.plans.silver.targets import TARGET_PREFIX, get_target_years
from cartilha.session import map_concurrently
from cartilha.sources import files
from cartilha.sources.readers import Source
from cartilha.sources.schemas import BOOLEAN, LONG, RESULT_KEY, TEXT, schema

log = logging.getLogger(__name__)

VALIDATED_TABLES = ("municipios", "metas_municipios", "alunos")
FINDINGS_SCHEMA = schema(
    table_name=TEXT,
    expectation=TEXT,
    column_name=TEXT,
    row_count=LONG,
    unexpected=LONG,
    success=BOOLEAN,
    table_passed=BOOLEAN,
)


class Finding(NamedTuple):
    expectation: str
    column_name: str
    row_count: int
    unexpected: int
    success: bool


def build_raw_suites(tables: Mapping[str, DataFrame]) -> dict[str, list[Expectation]]:
    """Build the expectation suites for the raw results, targets and students tables."""
    years = get_target_years(tables["metas_municipios"])
    return {
        "municipios": [
            Unique(RESULT_KEY),
            NotNull("id_municipio"),
            NotNull("ano"),
            Between("taxa_alfabetizacao", *RATE_RANGE),
        ],
        "metas_municipios": [
            Unique(("ano", "id_municipio", "rede")),
            NotNull("id_municipio"),
            ForeignKey("id_municipio", parent="municipios"),
            *(Between(f"{TARGET_PREFIX}{year}", *RATE_RANGE) for year in years),
        ],
        "alunos": [
            NotNull("id_municipio"),
            NotNull("id_aluno"),
            ForeignKey("id_municipio", parent="municipios"),
            Between("proficiencia", *SCORE_RANGE),
        ],
    }


def _all_passed(findings: Sequence[Finding]) -> bool:
    return all(finding.success for finding in findings)


def validate_raw(raw: Source, output_dir: str) -> DataFrame:
    """Validate the raw tables and save suites, results and a summary as JSON in ``output_dir``."""
    spark = raw.spark
    timestamp = files.utc_timestamp()
    tables = raw.tables(VALIDATED_TABLES)
    suites = build_raw_suites(tables)

    def save_json(content: dict, *path_parts: str) -> None:
        files.write_json(spark, files.join(output_dir, *path_parts), content)

    def validate_table(name: str) -> list[Finding]:
        expectation_configs = [expectation.describe() for expectation in suites[name]]
        save_json(
            {"table": name, "expectations": expectation_configs},
            "expectations",
            f"{name}.json",
        )
        counts = evaluate_expectations(tables[name], suites[name], tables).collect()
        findings = [Finding(*row, success=row.unexpected == 0) for row in counts]
        results = [finding._asdict() for finding in findings]
        table_report = {
            "table": name,
            "passed": _all_passed(findings),
            "results": results,
        }
        save_json(table_report, "validations", f"{name}-{timestamp}.json")
        return findings

    findings_by_table = map_concurrently(spark, validate_table, suites)
    failed_tables = [
        name
        for name, findings in findings_by_table.items()
        if not _all_passed(findings)
    ]
    summary = {
        "validated_at": timestamp,
        "tables_validated": len(findings_by_table),
        "tables_failed": len(failed_tables),
        "tables": [
            {
                "table": name,
                "passed": name not in failed_tables,
                "expectations": len(findings),
            }
            for name, findings in findings_by_table.items()
        ],
    }
    save_json(summary, "reports", f"bronze-{timestamp}.json")
    if failed_tables:
        log.warning(
            "Expectations failed in %s; see %s", ", ".join(failed_tables), output_dir
        )

    rows = (
        (name, *finding, name not in failed_tables)
        for name, findings in findings_by_table.items()
        for finding in findings
    )
    return create_literal_df(spark, rows, FINDINGS_SCHEMA)
