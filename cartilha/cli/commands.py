"""CLI command handlers. The first line of each handler's docstring is used as its help text."""

import inspect
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from cartilha.errors import CheckFailed
from cartilha.plans.analyses.export import ANALYSES, CSV_DIALECT, export_analyses
from cartilha.plans.bronze.discovery import register_bronze_tables
from cartilha.plans.bronze.history import LoadHistory
from cartilha.plans.bronze.ingest import FOLDER_NAMES, ingest
from cartilha.plans.corrections.refresh import IntegrationRefresh
from cartilha.plans.gold.build import REFINED_INPUTS, build_gold
from cartilha.plans.gold.tables import CONTEXT, GOLD_TABLES
from cartilha.plans.models.forecast import (
    forecast_with_external_sources,
    publish_forecast,
)
from cartilha.plans.privacy.classification import Sensitivity, publish_students
from cartilha.plans.quality.gate import GATE_INPUTS, Coverage, run_gate
from cartilha.plans.quality.validation import validate_raw
from cartilha.plans.silver.build import (
    refresh_stale_tables,
    build_silver,
    reload_students,
)
from cartilha.plans.silver.refinery import Refinery
from cartilha.plans.silver.tables import MUNICIPAL_RESULTS, SILVER_TABLES, STUDENTS
from cartilha.plans.workflow.chain import FAILED, Workflow
from cartilha.plans.workflow.repair import reload_valid_rows
from cartilha.registry import QUERIES
from cartilha.session import session_builder
from cartilha.sources import files
from cartilha.sources.corrected import MergeOnReadTable
from cartilha.sources.lake import BRONZE, GOLD, SILVER, Lake, TableReader
from cartilha.sources.readers import (
    CatalogSource,
    ConnectorSource,
    FallbackSource,
    FolderSource,
    Source,
)
from cartilha.sources.schemas import RESULT_EVENTS
from cartilha.sources.states import read_states
from cartilha.streaming.consumer import Consumer, FileStreamSource
from cartilha.streaming.corrected_layer import CorrectedLayer
from cartilha.streaming.jobs import JOBS

LAYER_TABLES = {SILVER: SILVER_TABLES, GOLD: (*GOLD_TABLES, CONTEXT)}
COMPACTED_JOBS = ("results", "students", "rates", "refresh", "correct")


class UsageError(ValueError):
    """Raised when the arguments parse but are insufficient for the requested operation."""


def summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _get_spark() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()


def _get_lake(args: Namespace) -> Lake:
    if not args.lake:
        raise UsageError("--lake is required for this")
    return Lake(_get_spark(), args.lake, args.env)


def _get_source_lake(args: Namespace) -> Lake:
    """Return the lake to read from, defaulting to the destination lake."""
    return Lake(_get_spark(), args.from_lake or args.lake, args.env)


def _get_source(args: Namespace) -> Source:
    if args.connector:
        return ConnectorSource(_get_spark(), args.connector, dict(args.option))
    return FolderSource(_get_spark(), args.source)


def _get_coverage(args: Namespace) -> Coverage:
    return Coverage(args.expect_municipalities, args.expect_years)


def _get_corrected_layer(args: Namespace) -> CorrectedLayer:
    lake = _get_lake(args)
    return CorrectedLayer(lake.folders(BRONZE), lake, args.states)


def _get_table_reader(args: Namespace) -> TableReader:
    return _get_corrected_layer(args) if args.corrected else _get_lake(args)


def _get_corrected_tables(args: Namespace) -> list[MergeOnReadTable]:
    lake = _get_lake(args)
    if args.job == "refresh":
        refresh = IntegrationRefresh(Refinery(lake.folders(BRONZE)), lake)
        return [refresh.integration, refresh.quarantine]
    if args.job == "correct":
        layer = CorrectedLayer(lake.folders(BRONZE), lake)
        return [layer.students.table, layer.results.table]
    job = JOBS[args.job](lake)
    return [job.students if args.job == "rates" else job.table]


def _output_result(df: DataFrame, args: Namespace) -> None:
    if args.output:
        options = CSV_DIALECT if args.format == "csv" else {}
        df.write.format(args.format).options(**options).save(args.output)
    else:
        df.show(args.rows, truncate=60)


def run_preview(args: Namespace) -> None:
    """Preview a few rows of a source table to verify access and inspect its contents."""
    _output_result(_get_source(args).table(args.table).limit(args.rows), args)


def run_ingest(args: Namespace) -> None:
    """Ingest the source tables unchanged into the bronze layer."""
    lake = _get_lake(args)
    ingested = ingest(
        _get_source(args), lake, args.tables, FOLDER_NAMES | dict(args.folder)
    )
    if args.keep_history:
        LoadHistory(lake).append(*ingested.items())


def run_audit(args: Namespace) -> None:
    """List the load history and fail on any checksum mismatch."""
    _output_result(LoadHistory(_get_lake(args)).audit(), args)


def run_catalog(args: Namespace) -> None:
    """Register bronze tables in the catalog and fail if a municipality ID is not a string."""
    register_bronze_tables(_get_lake(args))


def run_validate(args: Namespace) -> None:
    """Validate the bronze tables and save the results without failing on data quality issues."""
    lake = _get_lake(args)
    roots = [lake.path(BRONZE), *args.fallback]
    bronze = FallbackSource(lake.spark, {root: root for root in roots})
    _output_result(validate_raw(bronze, lake.path("quality")), args)


def run_silver(args: Namespace) -> None:
    """Rebuild the silver layer from bronze."""
    source_lake = _get_source_lake(args)
    bronze = (
        source_lake.catalog(BRONZE)
        if args.input == "catalog"
        else source_lake.folders(BRONZE)
    )
    build_silver(
        Refinery(bronze, args.states), _get_lake(args), args.partition_students
    )


def run_reload(args: Namespace) -> None:
    """Rebuild one year of the partitioned silver student table, leaving other years unchanged."""
    lake = _get_lake(args)
    reload_students(Refinery(lake.folders(BRONZE), args.states), lake, args.year)


def run_quality(args: Namespace) -> None:
    """Run the silver quality gate, publish the report, then fail if any blocking rule failed."""
    lake = _get_lake(args)
    bronze = lake.folders(BRONZE)
    silver = lake.folders(SILVER, GATE_INPUTS)
    if args.raw_database:
        bronze = CatalogSource(lake.spark, args.raw_database)
    if args.refined_database:
        silver = CatalogSource(lake.spark, args.refined_database)
    if args.refined_database in (None, lake.database(SILVER)):
        refresh_stale_tables(Refinery(bronze, args.states), lake, GATE_INPUTS)
    reports_path = args.reports or lake.path("quality", "reports")
    run_gate(bronze, silver, reports_path, _get_coverage(args)).enforce()


def run_gold(args: Namespace) -> None:
    """Rebuild the gold layer from silver without running the quality gate."""
    source_lake = _get_source_lake(args)
    refresh_stale_tables(
        Refinery(source_lake.folders(BRONZE), args.states), source_lake, REFINED_INPUTS
    )
    build_gold(source_lake.folders(BRONZE), source_lake, _get_lake(args))


def run_workflow(args: Namespace) -> None:
    """Register the bronze tables, build silver, then build gold if the quality gate passes."""
    for step in Workflow(
        _get_lake(args), args.states, _get_coverage(args), args.partition_students
    ).run():
        if step.status == FAILED:
            raise CheckFailed(f"Step {step.name} failed. {step.error}")


def run_repair(args: Namespace) -> None:
    """Reload results and students, quarantining rows that fail the quality gate."""
    reload_valid_rows(
        _get_source(args), _get_lake(args), read_states(_get_spark(), args.states)
    )


def run_export(args: Namespace) -> None:
    """Export silver layer analyses as CSV, or list the available ones if none is specified."""
    names = ANALYSES if args.all else args.analyses
    if not names:
        for name, analysis in ANALYSES.items():
            print(f"{name}: {summary(analysis.run)}")
        return
    lake = _get_lake(args)
    export_analyses(
        lake.spark, _get_table_reader(args), args.output or lake.path("exports"), names
    )


def run_sql(args: Namespace) -> None:
    """Run a Spark SQL statement with a layer's existing tables registered as temp views."""
    lake = _get_lake(args)
    reader = _get_table_reader(args)
    for table in filter(lake.holds, LAYER_TABLES[args.layer]):
        reader.read(table).createOrReplaceTempView(table.name)
    _output_result(lake.spark.sql(files.read_text(lake.spark, args.file)), args)


def run_release(args: Namespace) -> None:
    """Publish the bronze student table with only the columns at or below a sensitivity level."""
    lake = _get_lake(args)
    max_sensitivity = Sensitivity[args.highest.upper()]
    publish_students(lake.folders(BRONZE).table("alunos"), lake, max_sensitivity)


def run_forecast(args: Namespace) -> None:
    """Forecast municipal rates with and without external sources and report each model's error."""
    lake = _get_lake(args)
    sources = {name: lake.spark.read.parquet(path) for name, path in args.sources}
    results_df = lake.read(MUNICIPAL_RESULTS)
    students_df = lake.read(STUDENTS)
    forecast = forecast_with_external_sources(
        results_df, students_df, sources, args.year
    )
    _output_result(
        publish_forecast(forecast, lake, "enriched_rate_forecast", args.year), args
    )


def run_stream(args: Namespace) -> None:
    """Run a streaming job on an input directory, resuming from its checkpoint."""
    lake = _get_lake(args)
    job = JOBS[args.job](lake)
    job.seed(lake.folders(BRONZE))
    job.start(
        FileStreamSource(args.inbox, args.files_per_batch), args.every
    ).awaitTermination()
    _output_result(job.read(), args)


def run_refresh(args: Namespace) -> None:
    """Merge pending monthly corrections into the integrated results and targets table."""
    lake = _get_lake(args)
    refresh = IntegrationRefresh(Refinery(lake.folders(BRONZE), args.states), lake)
    refresh.catch_up(lake.spark.read.schema(RESULT_EVENTS).parquet(args.events))
    _output_result(refresh.integration.read(), args)


def run_correct(args: Namespace) -> None:
    """Process pending events from all three correction feeds and refresh the gold tables."""

    def drain_feed(job: Consumer, feed: str) -> None:
        source = FileStreamSource(files.join(args.inbox, feed), args.files_per_batch)
        if files.exists(job.spark, source.folder):
            job.drain(source)

    _get_corrected_layer(args).refresh(drain_feed)


def run_compact(args: Namespace) -> None:
    """Compact corrections into a job's tables and print the superseded directories."""
    for table in _get_corrected_tables(args):
        for path in table.compact() if table.exists else []:
            print(path)


def run_query(args: Namespace) -> None:
    """Run a named query on a directory of raw tables, or list the queries if none is specified."""
    if args.name is None:
        for name, query in QUERIES.items():
            print(f"{name}: {summary(query)}")
        return
    query = QUERIES[args.name]
    writes_to_lake = args.lake and "lake" in inspect.signature(query).parameters
    lake_kwargs = {"lake": _get_lake(args)} if writes_to_lake else {}
    _output_result(
        query(_get_spark(), args.data or _get_lake(args).path(BRONZE), **lake_kwargs),
        args,
    )
