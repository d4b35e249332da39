"""Batched upserts and compaction, with metrics to verify that compaction preserves the data."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.operators.frames import alias_columns, union_all
from cartilha.sources import files
from cartilha.sources.scratch import materialize
from cartilha.streaming.upserts import StudentUpserts


def merge_and_compact(
    upserts: StudentUpserts, batches: Iterable[DataFrame]
) -> DataFrame:
    """Upsert each batch, compact the student table and return yearly metrics for each step.

    Odd ``phase`` values are merges and even values are compactions.
    """
    table, phase_metrics = upserts.table, []

    def record_metrics(stored_bytes: int, df: DataFrame) -> None:
        agg_exprs = alias_columns(
            row_count=F.count("*"),
            corrected_rows=F.count("id_evento"),
            mean_score=F.avg("proficiencia"),
            stored_bytes=F.lit(stored_bytes).cast("long"),
        )
        by_year = df.groupBy("ano").agg(*agg_exprs)
        phase_metrics.append(
            materialize(
                by_year.select(F.lit(len(phase_metrics) + 1).alias("phase"), "*")
            )
        )

    for batch_id, events in enumerate(batches):
        upserts.process(upserts.prepare(events), batch_id)
        merged_bytes = files.size(table.spark, table.path)
        table.compact(inspect=partial(record_metrics, merged_bytes))
        record_metrics(files.size(table.spark, table.path), table.read())
    return union_all(phase_metrics)
