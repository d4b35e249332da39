"""Column expressions for correction events."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartilha.functions.codes import first_match

# These columns determine the latest event per key, which applies regardless of arrival order.
EVENT_ORDER_COLUMNS = ("publicado_em", "id_evento")


def is_delete() -> Column:
    return F.col("operacao") == "delete"


def _is_known_operation() -> Column:
    return F.col("operacao").isNotNull() & F.col("operacao").isin("upsert", "delete")


def _is_key_complete(key_cols: Sequence[str]) -> Column:
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in key_cols))


def is_valid_event(key_cols: Sequence[str]) -> Column:
    """Check that an event has a known operation and no null key columns. Never returns null."""
    return _is_known_operation() & _is_key_complete(key_cols)


def rejection_reason(key_cols: Sequence[str]) -> Column:
    return first_match(
        {
            "unknown_operation": ~_is_known_operation(),
            "null_in_key": ~_is_key_complete(key_cols),
        }
    )
