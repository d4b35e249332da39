"""Read and write folders in Spark's native bucketed layout, for shuffle-free joins on the key.

Spark stores a table's bucket spec in the catalog. Here it is stored alongside the data instead, and
a catalog entry exists only while the folder is being written or opened.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cartilha.functions.conversions import quoted
from cartilha.sources import files
from cartilha.sources.catalog import to_sql_string_literal

BUCKET_SPEC_FILE = "_bucketing.json"
MAX_BUCKETS = 100_000


def write_bucketed(
    df: DataFrame,
    path: str,
    key: Sequence[str],
    num_buckets: int | None = None,
    **options: str,
) -> None:
    """Write a DataFrame to a folder, bucketed and sorted by the key.

    The bucket count defaults to the number of shuffle partitions. Each task writes one file per
    bucket it has rows for, so repartition inputs with many small rows by the key first.
    """
    spark = df.sparkSession
    num_buckets = min(
        num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_BUCKETS
    )
    with _external_table(spark) as name:
        writer = (
            df.write.format("parquet")
            .mode("overwrite")
            .bucketBy(num_buckets, *key)
            .sortBy(*key)
        )
        writer.saveAsTable(name, path=files.qualify_path(spark, path), **options)
    spec = {
        "columns": df.schema.toNullable().toDDL(),
        "key": list(key),
        "buckets": num_buckets,
    }
    files.write_json(spark, files.join(path, BUCKET_SPEC_FILE), spec)


def is_bucketed(spark: SparkSession, path: str) -> bool:
    """Return whether ``write_bucketed`` completed at this path."""
    return files.exists(spark, files.join(path, BUCKET_SPEC_FILE))


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    spec = files.read_json(spark, files.join(path, BUCKET_SPEC_FILE))
    key = ", ".join(map(quoted, spec["key"]))
    location = to_sql_string_literal(files.qualify_path(spark, path))
    with _external_table(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({spec['columns']}) USING parquet CLUSTERED BY ({key}) "
            f"SORTED BY ({key}) INTO {spec['buckets']} BUCKETS LOCATION {location}"
        )
        return spark.table(name)


@contextmanager
def _external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. An external table's files are kept."""
    name = f"bucketed_{files.unique_name()}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
