"""The state lookup table, maintained with the jobs rather than extracted from the source."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import STATES
from cartilha.functions.codes import state_code
from cartilha.operators.frames import create_literal_df
from cartilha.operators.joins import broadcast_if_small
from cartilha.sources.readers import FolderSource
from cartilha.sources.schemas import STATE_LOOKUP

log = logging.getLogger(__name__)

STATE_TABLE = "estados"


def read_states(spark: SparkSession, folder: str | None = None) -> DataFrame:
    """Read the ``estados`` table from ``folder``, falling back to the 27 built-in states."""
    if folder is not None:
        source = FolderSource(spark, folder)
        if source.holds(STATE_TABLE):
            states_df = spark.read.schema(STATE_LOOKUP).parquet(
                source.path(STATE_TABLE)
            )
            return broadcast_if_small(states_df)
        log.warning(
            "%s holds no table %s; using the built-in states", folder, STATE_TABLE
        )
    return F.broadcast(create_literal_df(spark, STATES, STATE_LOOKUP))


def with_territory(df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Add ``codigo_uf``, ``sigla_uf`` and ``regiao``, keeping rows with no matching state."""
    return df.withColumn("codigo_uf", state_code()).join(states_df, "codigo_uf", "left")
