import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cartilha.plans.bronze.ingest import ingest
from cartilha.plans.silver.refinery import Refinery
from cartilha.session import session_builder
from cartilha.sources.files import unique_name
from cartilha.sources.lake import Lake
from cartilha.sources.readers import FolderSource
from tests.awkward import generate_edge_case_tables
from tests.builders import build_valid_tables, write_tables

# On tables this small, JIT-optimising generated code takes longer than running it.
SHORT_RUN_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a Spark session in a non-UTC timezone to expose timezone-dependent results."""
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", SHORT_RUN_JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.stage.maxConsecutiveAttempts", "20")
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def sound_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("sound"), **build_valid_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_data(tmp_path) -> Callable[..., str]:
    """Return a factory that writes rows, keyed by table name, to a new folder of raw tables."""
    counter = count()
    return lambda **tables: write_tables(tmp_path / f"data-{next(counter)}", **tables)


@pytest.fixture
def refine(spark, make_data) -> Callable[..., Refinery]:
    return lambda **tables: Refinery.of(spark, make_data(**tables))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"), environment=f"test_{unique_name()}")


@pytest.fixture
def loaded_lake(spark, lake, sound_data) -> Lake:
    ingest(FolderSource(spark, sound_data), lake)
    return lake


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark settings until the end of the test."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
