"""Near-duplicate embedding detection: bucket vectors by spherical cap, then verify the candidates.

Pairs are only materialized within a task, as a bounded similarity matrix. Each tile emits a link
count and one edge per vector, so output stays linear even for a huge cluster of near-duplicates.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartilha.llm.arrays import (
    Columns,
    lengths_to_offsets,
    table_to_columns,
    map_batches,
    offsets_to_segment_ids,
    run_offsets,
    make_table_builder,
)
from cartilha.llm.components import connected_components, relabel, find_roots
from cartilha.llm.documents import long_column
from cartilha.llm.spherical_codes import ProductCodes, plan_codes
from cartilha.operators.frames import alias_columns, union_all
from cartilha.operators.joins import look_up
from cartilha.sources.scratch import materialize

THRESHOLD = 0.95
RECALL = 0.995
TILE_VECTORS = 512
VECTORS_PER_TASK = 20_000
VECTORS_PER_BATCH = 2048
SEED = 1


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    tile_vectors: int = TILE_VECTORS,
    seed: int = SEED,
) -> DataFrame:
    """Return each vector's ``n_links``, ``component_id`` (smallest connected id) and ``kept`` flag.

    Two vectors are linked if their cosine similarity, in double precision, is at least
    ``threshold``. A pair exactly at the threshold is found with probability ``recall``, more
    similar pairs with higher probability, and identical vectors always.

    Returns one row per input row; duplicate rows link to each other. Vectors that are null, empty
    or zero, or contain a null or non-finite element, have no links. Vectors of different dimensions
    are never linked. Null ids sort last and are kept only if they have no links.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must be in (0, 1] and the recall in (0, 1)")
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    row_cols = alias_columns(
        vector=F.when(is_valid, vector), row=F.monotonically_increasing_id()
    )
    rows = materialize(embeddings.select(long_column("vec_id"), *row_cols))
    valid_rows = rows.dropna(subset=["vector"])
    node_aggs = alias_columns(node=F.min("row"), copies=F.count("*"))
    nodes = materialize(valid_rows.groupBy("vector").agg(*node_aggs))

    codes = plan_codes(nodes.count(), threshold, recall, seed)
    postings = map_batches(
        nodes, lambda batch: _assign_filters(batch, codes), "node long, filter long"
    )
    tiles = partition_by_tile(nodes, materialize(postings), tile_vectors)
    tile_links = materialize(_verify_tile_pairs(tiles, threshold))
    components = connected_components(tile_links.selectExpr("node as a", "root as b"))
    degrees = materialize(tile_links.groupBy("node").agg(F.sum("links").alias("links")))

    with_degrees = look_up(
        look_up(valid_rows, nodes, ["vector"], "inner"), degrees, ["node"]
    )
    n_links = (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    labeled = materialize(
        relabel(with_degrees.select("vec_id", n_links, "node"), "node", components)
    )
    component_ids = materialize(
        labeled.groupBy("node").agg(F.min("vec_id").alias("component_id"))
    )
    singletons = rows.filter(F.isnull("vector")).selectExpr(
        "vec_id", "0L n_links", "vec_id component_id"
    )
    is_kept = F.coalesce(F.expr("vec_id = component_id"), F.col("n_links") == 0)
    clustered = look_up(labeled, component_ids, ["node"], "inner").drop("node")
    return union_all([clustered, singletons]).withColumn("kept", is_kept)


def partition_by_tile(
    nodes: DataFrame, postings: DataFrame, tile_vectors: int
) -> DataFrame:
    """Replicate ``nodes`` to each tile that needs them and assign tiles to tasks of bounded size.

    ``postings`` maps each ``node`` to every ``filter`` it passes. Filters are joined by id only,
    and vectors are attached only where there are pairs to compare. A large filter is split into
    parts, and a tile is a pair of parts (``low``, ``high``). Nodes that share a filter are compared
    in exactly one tile in which they have no ``earlier`` filter in common.

    Near-duplicates share dozens of filters and usually have the same largest one, their ``home``
    filter. Nodes with the same home are compared there. In other filters they are treated as
    settled (already compared with each other) and are only compared with the remaining, open nodes.
    """
    filter_counts = materialize(postings.groupBy("filter").count().filter("count > 1"))
    rank = F.struct("count", "filter")
    home_filter = F.max(rank).over(Window.partitionBy("node"))["filter"].alias("home")
    shared_postings = look_up(
        postings, filter_counts, ["filter"], "inner", counts=filter_counts
    )
    postings_with_home = materialize(
        shared_postings.select("node", "filter", home_filter)
    )
    filters = materialize(_find_pending_filters(postings_with_home, tile_vectors))
    total_rows = filters.agg(F.sum("rows")).first()[0] or 1

    is_settled = F.col("home") == F.col("settled_in")
    node_hash = F.xxhash64("node")
    open_parts = F.col("open_parts")
    settled_parts = F.col("settled_parts")
    assignment_cols = alias_columns(
        rank=rank,
        part=F.when(
            is_settled, open_parts + F.pmod(node_hash, settled_parts)
        ).otherwise(F.pmod(node_hash, open_parts)),
        partners=F.when(is_settled, open_parts).otherwise(open_parts + settled_parts),
    )
    node_assignments = (
        look_up(postings_with_home, filters, ["filter"], "inner", counts=filter_counts)
        .groupBy("node")
        .agg(F.collect_list(F.struct("filter", *assignment_cols)).alias("places"))
    )
    earlier_filters = F.filter("places", lambda x: x["rank"] > F.col("rank"))["filter"]
    part, other_part = F.col("part"), F.col("other")
    task_id = F.pmod(
        F.xxhash64("filter", "low", "high"),
        F.lit(math.ceil(total_rows / VECTORS_PER_TASK)),
    )
    return (
        node_assignments.join(nodes, "node")
        .select("*", F.inline("places"))
        .withColumn("earlier", earlier_filters)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))
        .withColumns(
            {"low": F.least(part, other_part), "high": F.greatest(part, other_part)}
        )
        .select(
            task_id.alias("task"),
            "filter",
            "low",
            "high",
            "part",
            "earlier",
            *nodes.columns,
        )
    )


def _find_pending_filters(
    postings_with_home: DataFrame, tile_vectors: int
) -> DataFrame:
    """Return the filters with pairs left to compare, their part counts and total tile ``rows``.

    A filter's settled nodes are those with its most common home filter, excluding itself. A filter
    that fits in a single tile is not worth splitting, so all its nodes are treated as open.
    """
    other_home = F.when(F.col("home") != F.col("filter"), F.struct("count", "home"))
    home_counts = postings_with_home.groupBy("filter", "home").count()
    filters = home_counts.groupBy("filter").agg(
        *alias_columns(count=F.sum("count"), most=F.max(other_home))
    )
    settled_group = F.when(F.col("count") > tile_vectors, F.col("most"))
    settled_count = F.coalesce(settled_group["count"], F.lit(0))
    open_count = F.col("count") - settled_count
    open_parts = F.ceil(open_count / tile_vectors)
    settled_parts = F.ceil(settled_count / tile_vectors)
    layout_cols = alias_columns(
        settled_in=settled_group["home"],
        open_parts=open_parts,
        settled_parts=settled_parts,
        rows=F.col("count") * open_parts + open_count * settled_parts,
    )
    return filters.filter("not most.count <=> count").select(
        "filter", "count", *layout_cols
    )


def _to_scaled_matrix(vectors: pa.Array, rows: np.ndarray) -> np.ndarray:
    """Stack equal-length vectors as doubles, scaled by powers of two so squares cannot overflow."""
    offsets = vectors.offsets.to_numpy()
    dim = offsets[rows[0] + 1] - offsets[rows[0]]
    matrix = vectors.values.to_numpy()[offsets[rows, None] + np.arange(dim)].astype(
        float
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True))[1])


def _assign_filters(columns: Columns, codes: ProductCodes) -> Columns:
    dims = columns["vector"].value_lengths().to_numpy()
    nodes = []
    filters = []
    for dim in np.unique(dims):
        dim_rows = np.flatnonzero(dims == dim)
        for batch_rows in np.array_split(
            dim_rows, math.ceil(len(dim_rows) / VECTORS_PER_BATCH)
        ):
            rows, filter_ids = codes.filters(
                _to_scaled_matrix(columns["vector"], batch_rows)
            )
            nodes.append(columns["node"].to_numpy()[batch_rows[rows]])
            filters.append(filter_ids)
    return {"node": np.concatenate(nodes), "filter": np.concatenate(filters)}


def _verify_tile_pairs(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return each linked ``node`` with its number of ``links`` and component ``root``, per tile."""
    schema = "node long, root long, links long"
    build_table = make_table_builder(schema)

    def verify_tiles(table: pa.Table) -> pa.Table:
        columns = table_to_columns(table)
        *tile_keys, part, nodes, copies = (
            columns[name].to_numpy()
            for name in ("filter", "low", "high", "part", "node", "copies")
        )
        order = np.lexsort(tile_keys)
        results = [np.zeros((3, 0), np.int64)]
        for start, end in pairwise(run_offsets(*(key[order] for key in tile_keys))):
            rows = order[start:end]
            matrix = _to_scaled_matrix(columns["vector"], rows)
            dot_products = matrix @ matrix.T
            norms = np.sqrt(dot_products.diagonal())
            is_linked = np.triu(dot_products / np.outer(norms, norms) >= threshold, 1)
            if tile_keys[1][rows[0]] != tile_keys[2][rows[0]]:
                is_linked &= part[rows] != part[rows, None]
            if is_linked.any():
                a, b = np.nonzero(
                    is_linked & ~_shares_earlier_filter(columns["earlier"].take(rows))
                )
                degrees = np.bincount(
                    np.append(a, b), copies[rows[np.append(b, a)]], len(rows)
                )
                roots = nodes[rows[find_roots(len(rows), a, b)]]
                results.append(
                    np.array([nodes[rows], roots, degrees.astype(np.int64)])[
                        :, degrees > 0
                    ]
                )
        return build_table(dict(zip(("node", "root", "links"), np.hstack(results))))

    return tiles.groupBy("task").applyInArrow(verify_tiles, schema)


def _shares_earlier_filter(earlier_filters: pa.Array) -> np.ndarray:
    """Flag pairs that share an earlier filter, so a pair counts only in its first shared filter."""
    filters, col_indices = np.unique(
        earlier_filters.flatten().to_numpy(), return_inverse=True
    )
    membership = np.zeros((len(earlier_filters), len(filters)), np.float32)
    membership[
        offsets_to_segment_ids(
            lengths_to_offsets(earlier_filters.value_lengths().to_numpy())
        ),
        col_indices,
    ] = 1
    return membership @ membership.T > 0
