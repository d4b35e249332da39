"""Registry of named queries: every public function in each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cartilha.plans.analyses import queries as analyses
from cartilha.plans.bronze import queries as bronze
from cartilha.plans.corrections import queries as corrections
from cartilha.plans.estimates import queries as estimates
from cartilha.plans.gold import queries as gold
from cartilha.plans.models import queries as models
from cartilha.plans.privacy import queries as privacy
from cartilha.plans.profiling import queries as profiling
from cartilha.plans.quality import queries as quality
from cartilha.plans.silver import queries as silver
from cartilha.plans.workflow import queries as workflow
from cartilha.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    bronze,
    profiling,
    silver,
    quality,
    gold,
    workflow,
    analyses,
    privacy,
    estimates,
    models,
    corrections,
    streaming,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def get_equivalent_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL over the raw tables, or None if it has none."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
