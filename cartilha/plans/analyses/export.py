"""Export the headline analyses to CSV."""

import logging
from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.operators.frames import alias_columns, union_all
from cartilha.plans.analyses import headline
from cartilha.plans.silver.tables import (
    INTEGRATION,
    MUNICIPAL_RESULTS,
    QUARANTINE,
    STUDENTS,
)
from cartilha.session import map_concurrently
from cartilha.sources import files
from cartilha.sources.lake import Table, TableReader

log = logging.getLogger(__name__)

# By default Spark trims whitespace and escapes quotes with a backslash, which few CSV readers expect.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class Analysis(NamedTuple):
    """An analysis definition: source table, query (``run``) and input row filter (``takes``)."""

    table: Table
    run: Callable[[DataFrame], DataFrame]
    takes: Callable[[DataFrame], DataFrame] = lambda df: df


ANALYSES = {
    analysis.run.__name__: analysis
    for analysis in (
        Analysis(INTEGRATION, headline.attainment_by_region, headline.comparable),
        Analysis(STUDENTS, headline.score_band_distribution, headline.valid_students),
        Analysis(INTEGRATION, headline.farthest_from_target, headline.comparable),
        Analysis(QUARANTINE, headline.quarantine_by_reason),
        Analysis(
            MUNICIPAL_RESULTS, headline.state_rate_change, headline.located_results
        ),
    )
}
ANALYSED_TABLES = tuple(dict.fromkeys(analysis.table for analysis in ANALYSES.values()))


def export_analyses(
    spark: SparkSession,
    silver: TableReader,
    output_dir: str,
    names: Iterable[str] = ANALYSES,
) -> dict[str, str]:
    """Write each named analysis to a new timestamped CSV directory and return the paths.

    Names are validated before any analysis runs. Exports from previous runs are preserved.
    """
    timestamp = files.utc_timestamp()
    paths = {name: files.join(output_dir, f"{name}-{timestamp}") for name in names}
    if unknown := sorted(set(paths) - set(ANALYSES)):
        raise ValueError(
            f"Unknown analysis {', '.join(unknown)}; known: {', '.join(ANALYSES)}"
        )

    def export_analysis(name: str) -> None:
        table, run, _ = ANALYSES[name]
        result_df = run(silver.read(table))
        # Results are small (at most a top 30 or one row per state), so write a single file.
        result_df.coalesce(1).write.options(**CSV_DIALECT).csv(paths[name])
        scanned_mb = files.bytes_scanned(result_df) / 1e6
        log.info("%s exported to %s, %.3f MB scanned", name, paths[name], scanned_mb)

    map_concurrently(spark, export_analysis, paths)
    return paths


def measure_scan_volumes(silver: TableReader) -> DataFrame:
    """Return the rows used and bytes scanned by each analysis, with its source table's totals."""

    def measure_analysis(name: str) -> DataFrame:
        table, run, input_filter = ANALYSES[name]
        df = silver.read(table)
        metrics = alias_columns(
            query_name=F.lit(name),
            source_table=F.lit(table.name),
            table_rows=F.col("count"),
            rows_taken=input_filter(df).groupBy().count().scalar(),
            table_bytes=F.lit(files.bytes_scanned(df)).cast("long"),
            scanned_bytes=F.lit(files.bytes_scanned(run(df))).cast("long"),
        )
        return df.groupBy().count().select(*metrics)

    return union_all(map(measure_analysis, ANALYSES))


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export with all columns as strings."""
    return spark.read.options(**CSV_DIALECT, multiLine=True).csv(path)


def summarize_exports(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read back each export and return its header and row count."""

    def summarize_export(name: str) -> DataFrame:
        df = read_export(spark, paths[name])
        header = F.lit(",".join(df.columns))
        return df.agg(
            *alias_columns(
                query_name=F.lit(name), header=header, row_count=F.count("*")
            )
        )

    return union_all(map_concurrently(spark, summarize_export, paths).values())
