"""End-to-end pipeline jobs that run on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from cartilha.operators.frames import create_literal_df
from cartilha.plans.bronze.ingest import ingest
from cartilha.plans.silver.tables import MUNICIPAL_RESULTS, STUDENTS
from cartilha.plans.workflow.chain import Workflow, build_status_df
from cartilha.plans.workflow.repair import reload_valid_rows
from cartilha.sources.lake import Lake
from cartilha.sources.readers import FolderSource
from cartilha.sources.schemas import INT, LONG, TEXT, schema
from cartilha.sources.states import read_states

ATTEMPT_SCHEMA = schema(
    attempt=INT, step_name=TEXT, status=TEXT, indicator_rows=LONG, student_rows=LONG
)


def lake_workflow(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Ingest and catalog the tables, build silver, and build gold if the quality gate passes."""
    lake = lake or Lake.scratch(spark)
    ingest(FolderSource(spark, data_dir), lake)
    return build_status_df(spark, Workflow(lake, data_dir).run())


def lake_workflow_recovery(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Run the pipeline, reload bronze without the rows that fail the quality gate, and rerun."""
    source = FolderSource(spark, data_dir)
    lake = lake or Lake.scratch(spark)
    workflow = Workflow(lake, data_dir)
    ingest(source, lake)
    first_run = workflow.run()
    reload_valid_rows(source, lake, read_states(spark, data_dir))
    second_run = workflow.run()

    reported_tables = (MUNICIPAL_RESULTS.name, STUDENTS.name)
    rows = (
        (attempt, step.name, step.status, *map(step.tables.get, reported_tables))
        for attempt, steps in enumerate([first_run, second_run], start=1)
        for step in steps
    )
    return create_literal_df(spark, rows, ATTEMPT_SCHEMA)
