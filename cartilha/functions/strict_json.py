"""JSON parsing without type coercion. ``from_json`` would coerce the number 12 to '12'."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartilha.functions.conversions import is_finite


def parse_object(text: Column) -> Column:
    """Parse ``text`` into a map of variants, or null unless it is exactly one JSON object.

    The parser stops after the first value and ignores trailing content. To detect that content,
    the text is wrapped in an array with its own hash appended as a sentinel. The sentinel is the
    second element only if nothing follows the object.
    """
    sentinel = F.xxhash64(text)
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )

    def extract_object(parsed: Column) -> Column:
        sentinel_matches = F.try_variant_get(parsed, "$[1]", "bigint") == sentinel
        return F.when(
            sentinel_matches, F.try_variant_get(parsed, "$[0]", "map<string,variant>")
        )

    # Bind the parsed value to a lambda variable so that it is evaluated only once.
    return F.transform(F.array(F.try_parse_json(wrapped_json)), extract_object)[0]


def as_text(variant: Column) -> Column:
    """Return the value if it is a JSON string, else null."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.try_cast("string"))


def as_integer(variant: Column) -> Column:
    """Return the value if it is a 32-bit JSON integer, else null. 2.0 and "2" are not integers."""
    return F.when(F.schema_of_variant(variant) == "BIGINT", variant.try_cast("int"))


def as_number(variant: Column) -> Column:
    """Return the value if it is a finite JSON number, else null."""
    number = variant.try_cast("double")
    is_numeric = F.schema_of_variant(variant).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_numeric & is_finite(number), number)


def is_null_or_absent(variant: Column) -> Column:
    return variant.isNull() | F.is_variant_null(variant)
