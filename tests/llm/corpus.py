"""Small synthetic corpora and helpers for the tests."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row size count kept times copy fingerprint host node block carried score _salt".split()

EDGE_CASE_DOCUMENTS = [
    (9001, None, "a"),
    (9002, "", None),
    (9003, " \t\r\n\x0b\x0c", "b"),
    (9004, "One", "a"),
    (9005, "oNE ", "É"),
    (9006, "naïve Ünïcode 😀 \x00 ÉÉ", ""),
    (None, "a text without an id", "b"),
    (None, None, None),
    (9007, "the very same row twice", "a"),
    (9007, "the very same row twice", "a"),
    (9008, "one id, two texts", "b"),
    (9008, "and this is the other one", "b"),
]


def tokenize(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def generate_words(seed: int, length: int, vocabulary: int = 50_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def replace_random_words(
    words: Sequence[str], seed: int, n_edits: int, choices: int = 10**9
) -> list[str]:
    """Return a copy with random words replaced. A small ``choices`` makes copies share edits."""
    rng, words = random.Random(seed), list(words)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(choices)}"
    return words


def frame(
    spark: SparkSession, rows: Sequence[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame with three partitions and extra columns to expose name collisions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_columns = {
        name: F.lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]
    }
    return spark.createDataFrame(table).withColumns(extra_columns).repartition(3)


def count_rows_by(rows: Iterable, *columns: str) -> Counter:
    return Counter(tuple(row[name] for name in columns) for row in rows)


def connected_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list:
    """Return the smallest non-null id in each row's connected component."""
    components = [{row} for row in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for row in merged:
                components[row] = merged
    return [
        min((ids[n] for n in members if ids[n] is not None), default=None)
        for members in components
    ]
