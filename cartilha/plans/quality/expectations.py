"""Declarative table expectations, evaluated together in as few scans as possible."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.functions.measures import total
from cartilha.operators.frames import explode_records, union_all


class Expectation(ABC):
    """A constraint that every row should satisfy.

    Evaluation has two steps: ``suspect`` flags candidate violations, which are counted per
    ``grain`` group, and ``confirmed`` selects the groups whose candidates are actual violations.
    """

    kind: ClassVar[str]
    column: str

    @property
    def grain(self) -> tuple[str, ...]:
        return ()

    def can_share(self, grain: tuple[str, ...]) -> bool:
        """Return whether this expectation can reuse an aggregation at the given grain."""
        return set(self.grain) <= set(grain)

    @abstractmethod
    def suspect(self) -> Column:
        """Return a row-level predicate that flags candidate violations."""

    def prepare(self, groups: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Enrich the groups with any columns that ``confirmed`` needs from other tables."""
        return groups

    def confirmed(self) -> Column:
        return F.lit(True)

    def describe(self) -> dict:
        return {"expectation": self.kind, **asdict(self)}


@dataclass(frozen=True)
class NotNull(Expectation):
    kind = "not_null"
    column: str

    def suspect(self) -> Column:
        return F.col(self.column).isNull()


@dataclass(frozen=True)
class Between(Expectation):
    """Values must be within the inclusive bounds. Nulls are ignored."""

    kind = "between"
    column: str
    lowest: float
    highest: float

    def suspect(self) -> Column:
        return ~F.col(self.column).between(self.lowest, self.highest)


@dataclass(frozen=True)
class Unique(Expectation):
    """The key must be unique. Nulls compare as equal, but all-null keys are ignored."""

    kind = "unique"
    column = "key"
    key: tuple[str, ...]

    @property
    def grain(self) -> tuple[str, ...]:
        return self.key

    def can_share(self, grain: tuple[str, ...]) -> bool:
        return set(self.key) == set(grain)

    def suspect(self) -> Column:
        return F.expr(" OR ".join(f"{column} IS NOT NULL" for column in self.key))

    def confirmed(self) -> Column:
        return F.col("_rows") > 1


@dataclass(frozen=True)
class ForeignKey(Expectation):
    """Values must exist in the same column of the parent table. Nulls are ignored."""

    kind = "in_parent"
    column: str
    parent: str

    @property
    def grain(self) -> tuple[str, ...]:
        return (self.column,)

    @property
    def _marker(self) -> str:
        return f"_{self.column}_in_{self.parent}"

    def suspect(self) -> Column:
        return F.col(self.column).isNotNull()

    def prepare(self, groups: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
        parent_keys = (
            tables[self.parent]
            .select(self.column, F.lit(True).alias(self._marker))
            .distinct()
        )
        return groups.join(parent_keys, self.column, "left")

    def confirmed(self) -> Column:
        return F.col(self._marker).isNull()


def evaluate_expectations(
    df: DataFrame, suite: Sequence[Expectation], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per expectation with the table's row count and the violation count.

    Expectations with compatible grains share a scan, so the table is read once if the suite has at
    most one unique key and that key includes its foreign key columns.
    """
    by_grain: dict[tuple[str, ...], list[Expectation]] = {}
    for expectation in sorted(suite, key=lambda expectation: -len(expectation.grain)):
        grain = next(filter(expectation.can_share, by_grain), expectation.grain)
        by_grain.setdefault(grain, []).append(expectation)
    return union_all(
        _evaluate_at_grain(df, grain, expectations, tables)
        for grain, expectations in by_grain.items()
    )


def _evaluate_at_grain(
    df: DataFrame,
    grain: tuple[str, ...],
    expectations: Sequence[Expectation],
    tables: Mapping[str, DataFrame],
) -> DataFrame:
    by_count_col = {
        f"_suspects_{index}": expectation
        for index, expectation in enumerate(expectations)
    }
    groups = df.groupBy(*grain).agg(
        F.count("*").alias("_rows"),
        *(
            F.count_if(expectation.suspect()).alias(count_col)
            for count_col, expectation in by_count_col.items()
        ),
    )
    for expectation in expectations:
        groups = expectation.prepare(groups, tables)
    return groups.agg(
        explode_records(
            {
                "expectation": F.lit(expectation.kind),
                "column_name": F.lit(expectation.column),
                "row_count": total("_rows"),
                "unexpected": total(count_col, where=expectation.confirmed()),
            }
            for count_col, expectation in by_count_col.items()
        )
    )
