"""Schema enforcement and schema drift detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from cartilha.functions.conversions import safe_cast, quoted
from cartilha.operators.frames import explode_records


def _get_column_types(schema: StructType) -> dict[str, DataType]:
    return {field.name: field.dataType for field in schema}


def conform_to_schema(
    df: DataFrame, schema: StructType, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Select, order and cast columns to match ``schema``, then append ``extra_columns``.

    Missing columns and values that cannot be cast become null, without dropping rows or raising.
    """
    actual_types = _get_column_types(df.schema)
    if not extra_columns and list(actual_types.items()) == list(
        _get_column_types(schema).items()
    ):
        return df

    def conform_column(field: StructField) -> Column | str:
        name, data_type = field.name, field.dataType
        if name not in actual_types:
            return F.lit(None).cast(data_type).alias(name)
        if actual_types[name] != data_type:
            return safe_cast(F.col(quoted(name)), actual_types[name], data_type).alias(
                name
            )
        return quoted(name)

    return df.select(*map(conform_column, schema), *extra_columns)


def detect_schema_drift(df: DataFrame, declared_schema: StructType) -> DataFrame:
    """Report drift and the values ``conform_to_schema`` would lose, per column of either schema."""
    declared = _get_column_types(declared_schema)
    actual = _get_column_types(df.schema)

    def get_type_name(data_type: DataType | None) -> Column:
        return F.lit(None if data_type is None else data_type.simpleString()).cast(
            "string"
        )

    def build_drift_record(name: str) -> dict[str, Column]:
        value = F.col(quoted(name))
        zero = F.lit(0).cast("long")
        if name not in actual:
            status = "missing"
            non_null_count = zero
            retained_count = zero
        elif name not in declared:
            status = "extra"
            non_null_count = F.count(value)
            retained_count = zero
        else:
            status = "same" if actual[name] == declared[name] else "retyped"
            non_null_count = F.count(value)
            retained_count = F.count(safe_cast(value, actual[name], declared[name]))
        return {
            "column_name": F.lit(name),
            "declared_type": get_type_name(declared.get(name)),
            "found_type": get_type_name(actual.get(name)),
            "status": F.lit(status),
            "filled_values": non_null_count,
            "lost_values": non_null_count - retained_count,
        }

    return df.agg(
        explode_records(build_drift_record(name) for name in declared | actual)
    )
