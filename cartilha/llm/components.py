"""Connected components for graphs of any size, diameter or degree distribution."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.operators.frames import explode_records, alias_columns
from cartilha.operators.joins import look_up
from cartilha.sources.scratch import materialize

MAX_EDGES_PER_TASK = 500_000


def connected_components(
    edges_df: DataFrame, max_links_per_task: int = MAX_EDGES_PER_TASK, level: int = 0
) -> DataFrame:
    """Map each ``node`` in the edges ``a`` - ``b`` to a ``component``, identified by a member node.

    Each node is labelled with whichever of itself and its neighbours comes first in a random order,
    and nodes with the same label are merged. Each pass shrinks the graph by a constant factor (local
    contraction; Łącki, Mirrokni and Włodarczyk, 2018). Passes repeat until the remaining edges
    between merged nodes fit in a single task.
    """
    a, b = F.col("a"), F.col("b")
    min_endpoint = F.least(
        *(
            F.struct(*alias_columns(draw=F.xxhash64(node, F.lit(level)), node=node))
            for node in (a, b)
        )
    )
    endpoints_df = edges_df.select(
        explode_records(
            {"node": endpoint, "first": min_endpoint} for endpoint in (a, b)
        )
    )
    labels_df = materialize(
        endpoints_df.groupBy("node").agg(F.min("first")["node"].alias("component"))
    )

    contracted_df = relabel(relabel(edges_df, "a", labels_df), "b", labels_df).filter(
        a != b
    )
    remaining_df = materialize(
        contracted_df.select(
            *alias_columns(a=F.least(a, b), b=F.greatest(a, b))
        ).distinct()
    )
    num_edges = remaining_df.count()
    if not num_edges:
        return labels_df
    if num_edges <= max_links_per_task:
        components_df = materialize(
            remaining_df.coalesce(1).mapInArrow(
                _compute_local_components, "node long, component long"
            )
        )
    else:
        components_df = connected_components(
            remaining_df, max_links_per_task, level + 1
        )
    return materialize(relabel(labels_df, "component", components_df))


def relabel(df: DataFrame, column: str, components_df: DataFrame) -> DataFrame:
    """Replace the node IDs in ``column`` with component IDs, leaving unmatched nodes unchanged."""
    mapping_df = components_df.select(
        F.col("node").alias(column), F.col("component").alias("_new")
    )
    joined_df = look_up(df, mapping_df, [column])
    return joined_df.withColumn(column, F.coalesce("_new", column)).select(*df.columns)


def find_roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node ID in each node's component, given the edges ``a[i]`` - ``b[i]``."""
    parent = np.arange(num_nodes)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[a] != parent[b]
        a = parent[a][roots_differ]
        b = parent[b][roots_differ]
    return parent


def _compute_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    components = nodes[find_roots(len(nodes), *endpoints.reshape(2, -1))]
    yield pa.record_batch({"node": nodes, "component": components})
