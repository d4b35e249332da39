"""Quality gate between the silver and gold layers: eight rules checked on the stored tables."""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import COMPARABLE, LITERACY_CUTOFF, MUNICIPALITY_ID_LENGTH
from cartilha.errors import CheckFailed
from cartilha.functions.measures import total
from cartilha.functions.scores import flag_contradicts_score, has_level_year_mismatch
from cartilha.operators.conform import conform_to_schema
from cartilha.operators.frames import create_literal_df, alias_columns
from cartilha.plans.silver.integration import summarize_target_status
from cartilha.plans.silver.tables import INTEGRATION, MUNICIPAL_RESULTS, TERRITORIES
from cartilha.session import run_concurrently
from cartilha.sources.readers import Source
from cartilha.sources.reports import format_markdown_table, publish_report
from cartilha.sources.schemas import BOOLEAN, LONG, RAW_STUDENTS, TEXT, schema

log = logging.getLogger(__name__)

BLOCKING = "bloqueante"
WARNING = "alerta"
GATE_INPUTS = (MUNICIPAL_RESULTS, TERRITORIES, INTEGRATION)
OUTCOMES_SCHEMA = schema(
    rule_id=TEXT,
    severidade=TEXT,
    found=LONG,
    second_figure=LONG,
    aprovado=BOOLEAN,
    situacao=TEXT,
)


class Coverage(NamedTuple):
    """Expected number of municipalities and years in a complete publication of results."""

    municipalities: int = 5550
    years: int = 2


class RuleOutcome(NamedTuple):
    """A rule's description, its one or two observed metrics, and whether it passed."""

    rule_id: str
    severity: str
    demand: str
    figures: dict[str, int]
    passed: bool

    @property
    def found(self) -> int:
        return next(iter(self.figures.values()))

    @property
    def second_figure(self) -> int | None:
        return [*self.figures.values(), None][1]

    @property
    def evidence(self) -> str:
        return ", ".join(
            f"{name.replace('_', ' ')}: {value}" for name, value in self.figures.items()
        )


class GateClosed(CheckFailed):
    """Raised when one or more blocking rules fail."""

    def __init__(self, rules: Sequence[str], report: str):
        super().__init__(f"Blocking rules failed: {', '.join(rules)}; see {report}")
        self.rules = list(rules)


@dataclass(frozen=True)
class GateResult:
    outcomes: Sequence[RuleOutcome]
    report: str

    def enforce(self) -> None:
        """Raise ``GateClosed`` if any blocking rule failed. Warnings never raise."""
        if failed_rule_ids := _get_blocking_failures(self.outcomes):
            raise GateClosed(failed_rule_ids, self.report)

    def frame(self, spark: SparkSession) -> DataFrame:
        status = _get_gate_status(self.outcomes)
        rows = (
            (
                rule.rule_id,
                rule.severity,
                rule.found,
                rule.second_figure,
                rule.passed,
                status,
            )
            for rule in self.outcomes
        )
        return create_literal_df(spark, rows, OUTCOMES_SCHEMA)


def run_gate(
    raw: Source, silver: Source, report_folder: str, coverage: Coverage = Coverage()
) -> GateResult:
    """Evaluate the rules and publish the report.

    Call ``enforce`` on the result to raise on blocking failures.
    """
    silver_tables = silver.tables(table.name for table in GATE_INPUTS)
    results, territories, integration = silver_tables.values()
    status_rows, *metric_rows = run_concurrently(
        raw.spark,
        lambda: summarize_target_status(integration).collect(),
        lambda: _measure_students(raw.table("alunos")).first(),
        lambda: _measure_results(results).first(),
        lambda: _measure_orphans(integration, territories).first(),
        lambda: _measure_territories(territories).first(),
        lambda: Row(raw_rows=raw.table("municipios").count()),
    )
    metrics = Row(
        **{name: value for row in metric_rows for name, value in row.asDict().items()}
    )
    outcomes = list(
        _evaluate_rules(metrics, dict(results.dtypes)["id_municipio"], coverage)
    )
    for rule in outcomes:
        level = logging.INFO if rule.passed else logging.WARNING
        log.log(
            level,
            "%s (%s) %s; %s",
            rule.rule_id,
            rule.severity,
            rule.demand,
            rule.evidence,
        )
    run_info = (
        f"Checked {silver} against {raw} at {datetime.now(UTC):%Y-%m-%d %H:%M:%S} UTC."
    )
    blocks = _format_report(run_info, outcomes, status_rows)
    return GateResult(
        outcomes, publish_report(raw.spark, report_folder, "silver", blocks)
    )


def _measure_results(results: DataFrame) -> DataFrame:
    """Compute the metrics for five rules in a single scan of the municipal results."""
    key_counts = results.groupBy("ano", "id_municipio", "rede_codigo").agg(
        *alias_columns(
            rows=F.count("*"), misplaced=F.count_if(has_level_year_mismatch())
        )
    )
    return key_counts.agg(
        *alias_columns(
            misshapen_ids=total(
                "rows", where=F.length("id_municipio") != MUNICIPALITY_ID_LENGTH
            ),
            repeated_keys=F.count_if(F.col("rows") > 1),
            municipalities=F.count_distinct("id_municipio"),
            years=F.count_distinct("ano"),
            misplaced_levels=total("misplaced"),
            refined_rows=total("rows"),
        )
    )


def _measure_orphans(integration: DataFrame, territories: DataFrame) -> DataFrame:
    municipality_counts = integration.groupBy("id_municipio").count()
    orphans = municipality_counts.join(territories, "id_municipio", "left_anti")
    return orphans.agg(total("count").alias("orphans"))


def _measure_territories(territories: DataFrame) -> DataFrame:
    missing_state_or_region = F.col("sigla_uf").isNull() | F.col("regiao").isNull()
    return territories.agg(F.count_if(missing_state_or_region).alias("stateless"))


def _measure_students(raw_students: DataFrame) -> DataFrame:
    return conform_to_schema(raw_students, RAW_STUDENTS).agg(
        *alias_columns(
            contradictions=F.count_if(flag_contradicts_score()),
            scored=F.count("proficiencia"),
        )
    )


def _evaluate_rules(
    metrics: Row, id_type: str, coverage: Coverage
) -> Iterator[RuleOutcome]:
    def evaluate_rule(
        rule_id: str,
        severity: str,
        description: str,
        *metric_names: str,
        passed: bool | None = None,
    ) -> RuleOutcome:
        """Build a rule's outcome. By default, the rule passes when its first metric is 0."""
        passed = metrics[metric_names[0]] == 0 if passed is None else passed
        return RuleOutcome(
            rule_id,
            severity,
            description,
            {name: metrics[name] for name in metric_names},
            passed,
        )

    yield evaluate_rule(
        "Q1", BLOCKING, "Every integrated municipality is in the dimension", "orphans"
    )

    description = f"Municipality ids are text of {MUNICIPALITY_ID_LENGTH} characters (type: {id_type})"
    has_valid_ids = metrics.misshapen_ids == 0 and id_type == "string"
    yield evaluate_rule(
        "Q2", BLOCKING, description, "misshapen_ids", passed=has_valid_ids
    )

    yield evaluate_rule(
        "Q3",
        BLOCKING,
        "Year, municipality and network identify a result",
        "repeated_keys",
    )
    yield evaluate_rule(
        "Q4", BLOCKING, "Every municipality has a state and a region", "stateless"
    )

    description = f"The literacy flag agrees with the cut of {LITERACY_CUTOFF}"
    yield evaluate_rule("Q5", BLOCKING, description, "contradictions", "scored")

    description = f"Results cover {coverage.municipalities} municipalities and {coverage.years} years"
    coverage_matches = (metrics.municipalities, metrics.years) == coverage
    yield evaluate_rule(
        "Q6", WARNING, description, "municipalities", "years", passed=coverage_matches
    )

    # A failure here indicates a change in what the source publishes, not invalid data.
    description = "The level distribution is present in just the years that publish it"
    yield evaluate_rule("Q7", WARNING, description, "misplaced_levels")

    description = "The refined results have as many rows as the raw ones"
    row_counts_match = metrics.refined_rows == metrics.raw_rows
    yield evaluate_rule(
        "Q8", BLOCKING, description, "refined_rows", "raw_rows", passed=row_counts_match
    )


def _get_blocking_failures(outcomes: Sequence[RuleOutcome]) -> list[str]:
    return [
        rule.rule_id
        for rule in outcomes
        if rule.severity == BLOCKING and not rule.passed
    ]


def _get_gate_status(outcomes: Sequence[RuleOutcome]) -> str:
    return "REPROVADA" if _get_blocking_failures(outcomes) else "APROVADA"


def _format_report(
    run_info: str, outcomes: Sequence[RuleOutcome], status_rows: Sequence[Row]
) -> Iterator[str]:
    passed = sum(rule.passed for rule in outcomes)
    yield f"# Quality of the refined layer: {_get_gate_status(outcomes)}"
    yield run_info
    yield f"{passed} passed, {len(outcomes) - passed} failed, {len(_get_blocking_failures(outcomes))} blocking."
    yield "## Rules"
    get_cells = attrgetter("rule_id", "severity", "passed", "demand", "evidence")
    yield format_markdown_table(
        ["Rule", "Severity", "Passed", "Demand", "Found"], map(get_cells, outcomes)
    )

    yield "## Composition of the target integration"
    counts = sorted(
        (row.situacao_meta, row.linhas, row.municipios) for row in status_rows
    )
    yield format_markdown_table(["Situation", "Rows", "Municipalities"], counts)

    yield "## Attainment"
    row = next((row for row in status_rows if row.situacao_meta == COMPARABLE), None)
    if row is None:
        yield "No result has a target to be compared with."
    else:
        yield f"{row.atingiram} of {row.linhas} results ({row.percentual}%) met their target."
