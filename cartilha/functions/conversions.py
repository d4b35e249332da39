"""Strict type conversions that return null for invalid values instead of raising or coercing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType, StringType

# Stricter than a plain cast, which also accepts 'NaN', '1d', '0x1p3' and tab or newline padding.
INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def quoted(name: str) -> str:
    """Quote a column or table name as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def is_finite(number: Column) -> Column:
    return F.abs(number) < float("inf")


def safe_cast(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast ``value`` to ``target_type``, returning null if it cannot be represented in that type.

    Codes stored as floats due to schema drift are formatted as integers: 3.0 gives '3', not '3.0'.
    """
    if source_type == target_type:
        return value
    if isinstance(source_type, StringType) and isinstance(target_type, IntegralType):
        return F.when(value.rlike(INTEGER_PATTERN), value.try_cast(target_type))
    if isinstance(source_type, StringType) and isinstance(target_type, FractionalType):
        number = value.try_cast(target_type)
        return F.when(value.rlike(DECIMAL_PATTERN) & is_finite(number), number)
    if isinstance(source_type, FractionalType) and isinstance(target_type, StringType):
        overflow_fallback = F.format_string("%.0f", value.cast("double"))
        digits = F.coalesce(value.try_cast("bigint").cast("string"), overflow_fallback)
        return F.when(value % 1 == 0, digits)
    if isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        return F.when(value % 1 == 0, value.try_cast(target_type))
    return value.try_cast(target_type)
