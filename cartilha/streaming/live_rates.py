"""Municipal literacy rates, updated incrementally from student corrections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.functions.events import EVENT_ORDER_COLUMNS, is_delete, is_valid_event
from cartilha.functions.measures import percent
from cartilha.functions.scores import tested_weight
from cartilha.operators.frames import alias_columns, union_all
from cartilha.operators.joins import broadcast_if_small, is_hot_key
from cartilha.operators.ordering import greatest_per_key
from cartilha.plans.silver.facts import add_student_flags, refine_students
from cartilha.session import run_concurrently
from cartilha.sources.bucketed import BucketedTable
from cartilha.sources.bucketing import is_bucketed, read_bucketed, write_bucketed
from cartilha.sources.corrected import MergeOnReadTable, drop_tombstones
from cartilha.sources.lake import GOLD, Lake
from cartilha.sources.readers import Source
from cartilha.sources.schemas import STUDENT_EVENTS, STUDENT_KEY
from cartilha.sources.scratch import temporary
from cartilha.streaming.consumer import Consumer

MUNICIPALITY_KEY = ["ano", "id_municipio"]
REQUIRED_COLUMNS = [
    *STUDENT_KEY,
    "id_municipio",
    "aluno_valido",
    "alfabetizado",
    "peso_aluno",
]
SUM_COLUMNS = ["students", "valid_students", "weight", "literate_weight"]

# Retracting a floating-point weight would leave a rounding error that depends on batch boundaries.
# Weights are therefore stored as fixed-point integers, with a separate scale and sum for each band
# of 8 binary exponents. This is exact for every finite double.
BAND_BITS = 8
MANTISSA_BITS = 53
# Each task sorts one bucket of the baseline sums, so the bucket count grows with the student count.
STUDENTS_PER_BUCKET = 750_000


def _compute_contributions(students: DataFrame) -> DataFrame:
    """Compute each student's contribution to their municipality's sums."""
    weight = F.coalesce(tested_weight(), F.lit(0.0))
    band = F.coalesce(F.floor(F.log2(weight) / BAND_BITS), F.lit(0))
    # Multiply by the square root twice, since the full scale factor could overflow.
    sqrt_scale = F.pow(2.0, -band * BAND_BITS / 2)
    scaled_weight = (
        (weight * sqrt_scale * sqrt_scale * 2.0**MANTISSA_BITS)
        .cast("long")
        .cast("decimal(38,0)")
    )
    contribution_columns = alias_columns(
        band=band,
        students=F.lit(1),
        valid_students=F.when(F.col("aluno_valido"), 1).otherwise(0),
        weight=scaled_weight,
        literate_weight=F.when(F.col("alfabetizado"), scaled_weight).otherwise(0),
    )
    return students.select(*STUDENT_KEY, "id_municipio", *contribution_columns)


def _negate_contributions(contributions: DataFrame) -> DataFrame:
    return contributions.withColumns({name: -F.col(name) for name in SUM_COLUMNS})


def _sum_by_band(contributions: DataFrame, *keys: str) -> DataFrame:
    return contributions.groupBy(*keys, "band").agg(
        *(F.sum(name).alias(name) for name in SUM_COLUMNS)
    )


def _aggregate_rates(contributions: DataFrame) -> DataFrame:
    """Aggregate per-band sums, student counts and the literacy rate by year and municipality."""
    max_band = F.array_max(F.filter("bands", lambda x: x["weight"] != 0)["band"])

    def sum_across_bands(name: str) -> Column:
        def add_band(acc: Column, x: Column) -> Column:
            scale = F.pow(2.0, BAND_BITS * F.least(x["band"] - max_band, F.lit(0)))
            return acc + x[name].cast("double") * scale

        return F.aggregate("bands", F.lit(0.0), add_band)

    agg_exprs = alias_columns(
        students=F.sum("students"),
        valid_students=F.sum("valid_students"),
        bands=F.sort_array(F.collect_list(F.struct("band", *SUM_COLUMNS))),
    )
    rate = percent(sum_across_bands("literate_weight"), sum_across_bands("weight"))
    band_sums = _sum_by_band(contributions, *MUNICIPALITY_KEY)
    return (
        band_sums.groupBy(*MUNICIPALITY_KEY)
        .agg(*agg_exprs)
        .withColumn("taxa_alfabetizacao", rate)
    )


def _merge_partial_rates(rates: DataFrame) -> DataFrame:
    """Merge partial aggregates by year and municipality, dropping groups with no students."""
    return _aggregate_rates(rates.select(*MUNICIPALITY_KEY, F.inline("bands"))).filter(
        F.col("students") > 0
    )


class LiveRates(Consumer):
    """Incrementally maintains each municipality's weighted literacy rate.

    Each micro-batch retracts the contributions of the rows it replaces and adds the new ones.
    Baseline contributions are bucketed by student key, so a micro-batch scans them once without a
    shuffle.
    """

    feed = STUDENT_EVENTS
    folder = (GOLD, "streaming", "taxa_municipio")

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.students = MergeOnReadTable(
            self.spark, self.path("corrections"), STUDENT_KEY
        )
        self.rates = BucketedTable(self.spark, self.path("rates"), MUNICIPALITY_KEY)
        self._starting = self.path("starting_sums")

    def seed(self, raw: Source) -> None:
        students = refine_students(raw.table("alunos")).select(*REQUIRED_COLUMNS)
        run_concurrently(
            self.spark,
            lambda: self.students.seed(students.limit(0)),
            lambda: self._seed_starting_sums(students),
            lambda: self._seed_rates(students),
        )

    def _seed_starting_sums(self, students: DataFrame) -> None:
        if not is_bucketed(self.spark, self._starting):
            contributions = _compute_contributions(students.dropna(subset=STUDENT_KEY))
            # Pre-aggregate only hot keys. Most students have one row, so summing wastes memory.
            is_hot = is_hot_key(contributions, STUDENT_KEY)
            hot_key_sums = _sum_by_band(
                contributions.filter(is_hot), *STUDENT_KEY, "id_municipio"
            )
            sums = union_all([hot_key_sums, contributions.filter(~is_hot)])
            min_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            num_buckets = max(
                min_buckets, contributions.count() // STUDENTS_PER_BUCKET + 1
            )
            repartitioned = sums.repartition(num_buckets, *STUDENT_KEY)
            write_bucketed(repartitioned, self._starting, STUDENT_KEY, num_buckets)

    def _seed_rates(self, students: DataFrame) -> None:
        if not self.rates.exists:
            with temporary(_aggregate_rates(_compute_contributions(students))) as rates:
                self.rates.create(rates.schema, rates.count(), rates)

    def prepare(self, events: DataFrame) -> DataFrame:
        valid_events = add_student_flags(events.filter(is_valid_event(STUDENT_KEY)))
        return valid_events.select(
            *REQUIRED_COLUMNS, *EVENT_ORDER_COLUMNS, is_delete().alias("deleted")
        )

    def difference(self, changes: DataFrame) -> DataFrame:
        """Compute deltas to the municipal sums from materialized changes, one per student."""
        join_key = list(STUDENT_KEY)
        changed_keys = broadcast_if_small(changes)
        previous = self.students.decisions(changes)
        latest = greatest_per_key(
            union_all([previous, changes]), join_key, EVENT_ORDER_COLUMNS
        )
        baseline = read_bucketed(self.spark, self._starting).join(
            changed_keys, join_key, "left_semi"
        )
        uncorrected = baseline.join(previous, join_key, "left_anti")
        retractions = union_all(
            [uncorrected, _compute_contributions(drop_tombstones(previous))]
        )
        return _aggregate_rates(
            union_all(
                [
                    _negate_contributions(retractions),
                    _compute_contributions(drop_tombstones(latest)),
                ]
            )
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Merge rates first: if the job stops between writes, batch_id prevents double counting.
        with temporary(
            greatest_per_key(batch, STUDENT_KEY, EVENT_ORDER_COLUMNS)
        ) as changes:
            self.rates.merge(self.difference(changes), _merge_partial_rates, batch_id)
            self.students.merge(changes)

    def read(self) -> DataFrame:
        return self.rates.read().drop("bands")
