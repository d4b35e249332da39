"""Order-independent checksums of table contents."""

import hashlib
import json
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.functions.conversions import quoted

HASH_SEEDS = (1, 2)


class Fingerprint(NamedTuple):
    row_count: int
    column_count: int
    checksum: str


def compute_fingerprint(df: DataFrame) -> Fingerprint:
    """Compute the row count, column count and checksum in one scan, without shuffling rows.

    Row hashes are summed, so the checksum ignores row order and file layout but reflects
    duplicates. Spark's hash skips nulls, so each value is hashed with a null indicator.
    """
    columns = sorted(df.dtypes)
    hash_args = ", ".join(
        f"{quoted(name)} IS NULL, {quoted(name)}" for name, _ in columns
    )
    hashes = (
        F.expr(f"xxhash64({seed}, {hash_args})").cast("decimal(38,0)")
        for seed in HASH_SEEDS
    )
    row_count, *hash_sums = df.agg(F.count("*"), *map(F.sum, hashes)).first()
    payload = json.dumps([columns, row_count, hash_sums], default=str)
    return Fingerprint(
        row_count, len(columns), hashlib.sha256(payload.encode()).hexdigest()
    )
