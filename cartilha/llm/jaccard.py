"""Exact Jaccard self-join on word shingles using grouped prefix filtering.

Shingles are sorted by ascending frequency. Two sets can only meet the threshold if their prefixes
(first few shingles) overlap. Sets with the same prefix and size behave identically in every filter,
so they are grouped and filtered once (Bouros, Ge and Mamoulis, 2012). Candidate group pairs are
expanded to member pairs, which are verified against the full sets.

A million near-duplicates have half a trillion links, but a million are enough to connect them. The
join therefore runs in passes and skips pairs that earlier passes have connected. The last pass
covers all remaining pairs, so the components are exact. Shingles are compared by 64-bit hashes.
"""

from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.llm.arrays import (
    Columns,
    lengths_to_offsets,
    cut_lists,
    offsets_to_segment_ids,
    expand_ranges,
    run_start_mask,
)
from cartilha.llm.blocks import (
    BLOCK_BYTES,
    Block,
    Blocks,
    lookup_frequency_levels,
    read_frequency_levels,
)
from cartilha.llm.components import connected_components, relabel
from cartilha.llm.documents import (
    apply_decisions,
    fingerprint,
    long_column,
    text_column,
)
from cartilha.llm.words import tokenize_texts, compute_window_hashes
from cartilha.operators.frames import alias_columns, union_all
from cartilha.operators.joins import is_broadcastable, look_up, salted_join
from cartilha.sources.scratch import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BITMAP_WORDS = 8
BITMAP_COLUMNS = [f"bits_{n}" for n in range(BITMAP_WORDS)]
# Number of probe cells per shingle in the first pass, and the growth factor for each later pass.
FIRST_PROBES = 16
PROBE_GROWTH = 64
# Large groups and long posting lists are split into parts of about these sizes.
SETS_PER_CELL = 64
CELLS_PER_TILE = 256
_ROW_COLUMNS = ["row", "doc_id", "fingerprint", "size"]


class SimilarityThreshold(NamedTuple):
    """Jaccard threshold stored as a fraction, so that pairs exactly at the threshold are linked."""

    numerator: int
    denominator: int

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return self.denominator * overlap >= self.numerator * (
            size + other_size - overlap
        )

    def prefix_lengths(self, sizes: np.ndarray) -> np.ndarray:
        return sizes + (-sizes * self.numerator // self.denominator) + 1


class _SimilarityJoinInputs(NamedTuple):
    """Precomputed inputs to the similarity join.

    ``alone`` holds documents that cannot match, and ``nodes`` maps the rest to their distinct sets.
    ``members`` assigns each set to a group, and ``postings`` indexes each group by its ``leader``.
    """

    similarity: SimilarityThreshold
    alone: DataFrame
    nodes: DataFrame
    sets: DataFrame
    members: DataFrame
    postings: DataFrame


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id`` (smallest connected id).

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words``
    words yields a single shingle. A text that is null or has no words has no links. ``kept`` is
    true for exactly one row per component, the one with the smallest id.

    Returns one row per input row. Rows that share an id are separate documents, and identical rows
    are duplicates. Null ids sort last; a component with only null ids has a null ``component_id``.
    """
    inputs = _prepare_join_inputs(docs, shingle_words, threshold, block_bytes)
    singletons = inputs.alone
    nodes = inputs.nodes
    components = _compute_components(inputs)
    labeled = materialize(
        relabel(nodes.select(*_ROW_COLUMNS, "node"), "node", components)
    )
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "fingerprint", "row")
    representatives = materialize(
        labeled.groupBy("node").agg(F.min(sort_key).alias("keeper"))
    )
    clustered = look_up(labeled, representatives, ["node"], "inner").select(
        *_ROW_COLUMNS,
        *alias_columns(
            component_id=F.col("keeper.doc_id"), kept=F.expr("keeper.row = row")
        ),
    )
    unmatched = singletons.select(
        *_ROW_COLUMNS, *alias_columns(component_id=F.col("doc_id"), kept=F.lit(True))
    )
    return clustered.union(unmatched).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        "component_id",
        "kept",
        "fingerprint",
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate ``docs`` to one row per connected component, preserving all columns."""
    return apply_decisions(
        docs, jaccard_components(docs, **options), F.col("kept"), "text"
    )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping from documents to sets.

    The first DataFrame has ``set_a``, ``set_b`` and ``similarity``. The second has ``doc_id`` and
    ``set_id`` for every document that could have a link or a duplicate. Set ids are not stable
    across calls. Edge cases are handled as in ``jaccard_components``. Prefer that function for
    large clusters, since the number of pairs is quadratic in the cluster size.
    """
    inputs = _prepare_join_inputs(docs, shingle_words, threshold, block_bytes)
    part_components = inputs.members.select(
        "node", F.xxhash64("leader", "part").alias("component")
    )
    cell_members = materialize(_assign_cells(inputs.members, part_components))
    cross_cell = _find_candidate_cell_pairs(
        materialize(_find_cross_component_postings(cell_members, inputs.postings)),
        2**62,
        inputs.similarity,
    )
    same_cell = cell_members.selectExpr("cell AS a", "cell AS b").distinct()
    links = _verify_pairs(
        _expand_to_member_pairs(
            cross_cell.union(same_cell), cell_members, inputs.similarity
        ),
        inputs,
    )
    pairs = links.withColumnsRenamed({"a": "set_a", "b": "set_b"})
    return pairs, inputs.nodes.select("doc_id", F.col("node").alias("set_id"))


def _prepare_join_inputs(
    docs: DataFrame, shingle_words: int, threshold: float, block_bytes: int
) -> _SimilarityJoinInputs:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    similarity = SimilarityThreshold(
        *Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )
    rows = _shingle_documents(docs, shingle_words, similarity, block_bytes)
    singletons = rows.filter(F.isnull("digest"))
    candidates = rows.dropna(subset=["digest"])
    sets = candidates.select(F.col("row").alias("node"), "size", "shingles", "prefix")

    node_ids = materialize(candidates.groupBy("digest").agg(F.min("row").alias("node")))
    nodes = look_up(candidates, node_ids, ["digest"], "inner")
    distinct_sets = nodes.filter("row = node").select(
        "node", "group", "size", "shared", *BITMAP_COLUMNS
    )
    group_aggs = alias_columns(
        leader=F.min("node"), parts=F.ceil(F.count("*") / SETS_PER_CELL)
    )
    groups = materialize(distinct_sets.groupBy("group").agg(*group_aggs))
    grouped_sets = look_up(distinct_sets, groups, ["group"], "inner").drop("group")
    members = materialize(
        grouped_sets.withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    )

    # Position filter: a match at this shingle can be followed by at most ``reach`` - 1 more.
    posting_cols = alias_columns(
        leader=F.col("node"),
        unshared=F.col("size") - F.col("shared"),
        reach=F.col("shared") - F.col("at"),
        previous=F.get("prefix", F.col("at") - 1),
    )
    postings = materialize(
        look_up(
            sets,
            members.filter("node = leader").select("node", "shared"),
            ["node"],
            "inner",
        )
        .select(
            "node",
            "size",
            "shared",
            F.posexplode("prefix").alias("at", "shingle"),
            "prefix",
        )
        .select("shingle", "size", *posting_cols)
    )
    return _SimilarityJoinInputs(similarity, singletons, nodes, sets, members, postings)


def _shingle_documents(
    docs: DataFrame,
    shingle_words: int,
    similarity: SimilarityThreshold,
    block_bytes: int,
) -> DataFrame:
    """Materialize the ``_compute_join_features`` output with a unique ``row`` id per document."""
    blocks = Blocks(
        docs.select(long_column(), fingerprint("text"), text_column()), block_bytes
    )
    levels = lookup_frequency_levels(
        blocks, lambda block: _build_shingle_sets(block, shingle_words)[0]
    )
    schema = (
        "doc_id long, fingerprint long, size long, shared long, shingles array<long>, "
        f"prefix array<long>, digest binary, group binary, {' long, '.join(BITMAP_COLUMNS)} long"
    )
    features = blocks.map(
        lambda block: _compute_join_features(block, shingle_words, similarity),
        schema,
        levels,
    )
    materialized = materialize(
        features.withColumn("row", F.monotonically_increasing_id())
    )
    blocks.remove()
    return materialized


def _build_shingle_sets(
    block: Block, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, concatenated, and their text indices."""
    words = tokenize_texts(block.columns["text"])
    lengths = np.diff(words.bounds)
    # Zero-pad each text so that a short text still yields one full shingle.
    starts = words.bounds[:-1] + (shingle_words - 1) * np.arange(len(lengths))
    padded = np.zeros(words.bounds[-1] + (shingle_words - 1) * len(lengths), np.uint64)
    padded[expand_ranges(starts, lengths)] = words.hashes()
    counts = np.maximum(lengths - shingle_words + 1, lengths > 0)
    shingles = compute_window_hashes(padded, shingle_words)[
        expand_ranges(starts, counts)
    ]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    text_ids = offsets_to_segment_ids(offsets)
    is_first = run_start_mask(shingles, text_ids)
    return shingles[is_first], text_ids[is_first]


def _compute_join_features(
    block: Block, shingle_words: int, similarity: SimilarityThreshold
) -> Columns:
    """Compute the shingle set, prefix, digests and bitmap of each text.

    Shingles unique to one text sort first and can never match, so they are only counted. A text
    whose prefix contains only unique shingles cannot link, and gets an empty set and a null digest.
    """
    all_shingles, text_ids = _build_shingle_sets(block, shingle_words)
    levels = read_frequency_levels(block, all_shingles)
    n_texts = len(block.columns["text"])
    sizes = np.bincount(text_ids, minlength=n_texts)
    shared_counts = np.bincount(text_ids[levels > 0], minlength=n_texts)
    prefix_lengths = np.clip(
        similarity.prefix_lengths(sizes) - (sizes - shared_counts), 0, shared_counts
    )
    keep_mask = (levels > 0) & (prefix_lengths > 0)[text_ids]
    text_ids = text_ids[keep_mask]
    shingles = all_shingles[keep_mask][np.lexsort((levels[keep_mask], text_ids))].view(
        np.int64
    )
    offsets = lengths_to_offsets(np.bincount(text_ids, minlength=n_texts))

    prefixes = shingles[expand_ranges(offsets[:-1], prefix_lengths)]
    digests = [None] * n_texts
    group_keys = [None] * n_texts
    starts = lengths_to_offsets(sizes)
    for row in np.flatnonzero(prefix_lengths):
        prefix = shingles[offsets[row] :][: prefix_lengths[row]]
        digests[row] = xxhash.xxh3_128_digest(
            all_shingles[starts[row] : starts[row + 1]]
        )
        group_keys[row] = xxhash.xxh3_128_digest(
            np.append(prefix, [sizes[row], shared_counts[row]])
        )
    # Each shingle flips one bit, so Hamming distance is a lower bound on the symmetric difference.
    bitmaps = np.zeros((BITMAP_WORDS, n_texts), np.int64)
    np.bitwise_xor.at(
        bitmaps, ((shingles >> 6) % BITMAP_WORDS, text_ids), 1 << (shingles & 63)
    )
    return {
        "doc_id": block.columns["doc_id"],
        "fingerprint": block.columns["fingerprint"],
        "size": sizes,
        "shared": shared_counts,
        "shingles": cut_lists(shingles, offsets),
        "prefix": cut_lists(prefixes, lengths_to_offsets(prefix_lengths)),
        "digest": digests,
        "group": group_keys,
        **dict(zip(BITMAP_COLUMNS, bitmaps)),
    }


def _compute_components(inputs: _SimilarityJoinInputs) -> DataFrame:
    """Return the connected ``component`` of each ``node``."""
    members = inputs.members
    postings = inputs.postings
    similarity = inputs.similarity
    star_links = _verify_pairs(_build_star_pairs(members, postings, similarity), inputs)
    components = _merge_components(
        members.select("node", F.col("node").alias("component")), star_links
    )
    n_probes, is_complete = FIRST_PROBES, False
    while not is_complete:
        cell_members = materialize(_assign_cells(members, components))
        cell_postings = materialize(
            _find_cross_component_postings(cell_members, postings)
        )
        max_probes = cell_postings.agg(F.max("outsiders")).first()[0]
        is_complete, has_links = not max_probes, False
        while not (is_complete or has_links):
            pairs = _expand_to_member_pairs(
                _find_candidate_cell_pairs(cell_postings, n_probes, similarity),
                cell_members,
                similarity,
            )
            links = _verify_pairs(pairs, inputs)
            is_complete = n_probes >= max_probes
            has_links = not links.isEmpty()
            n_probes = n_probes * PROBE_GROWTH
        if has_links:
            component_links = relabel(relabel(links, "a", components), "b", components)
            components = _merge_components(components, component_links)
    return components


def _merge_components(components: DataFrame, component_links: DataFrame) -> DataFrame:
    return materialize(
        relabel(components, "component", connected_components(component_links))
    )


def _build_star_pairs(
    members: DataFrame, postings: DataFrame, similarity: SimilarityThreshold
) -> DataFrame:
    """Pair each set with one likely match, which connects most of any near-duplicate cluster.

    A member is paired with its group's leader. A leader is paired with the most central group in
    its posting lists, defined as the one with the lowest fraction of unique shingles.
    """
    rank = F.struct(F.col("unshared") / F.col("size"), "leader", "size")
    centres = materialize(postings.groupBy("shingle").agg(F.min(rank).alias("centre")))
    size = F.col("size")
    centre_size = F.col("centre.size")
    leader_pairs = (
        salted_join(postings, centres, ["shingle"], "inner")
        .filter("leader != centre.leader")
        .filter(similarity.reached(F.least(size, centre_size), size, centre_size))
        .groupBy(F.col("leader").alias("a"))
        .agg(F.min("centre")["leader"].alias("b"))
    )
    member_pairs = members.filter("node != leader").select(
        *alias_columns(a=F.col("node"), b=F.col("leader"))
    )
    return union_all([leader_pairs, member_pairs])


def _assign_cells(members: DataFrame, components: DataFrame) -> DataFrame:
    """Assign each set to a ``cell``: a bounded subset of its group within a single component."""
    labeled = look_up(members, components, ["node"], "inner")
    cell = F.struct("leader", "component", "part").alias("cell")
    return labeled.select("node", cell, "size", "shared", *BITMAP_COLUMNS)


def _find_cross_component_postings(
    cell_members: DataFrame, postings: DataFrame
) -> DataFrame:
    """Return the cell postings of shingles that occur in the prefixes of multiple components.

    ``outsiders`` counts a shingle's cells outside its ``largest`` component; every unresolved pair
    includes one. ``all`` and ``any`` are the bitwise AND and OR of the bitmaps of a cell's sets.
    """
    bitmap_aggs = alias_columns(
        all=F.array(*map(F.bit_and, BITMAP_COLUMNS)),
        any=F.array(*map(F.bit_or, BITMAP_COLUMNS)),
    )
    cells = materialize(
        cell_members.groupBy("cell").agg(*bitmap_aggs).select("*", "cell.leader")
    )
    cell_postings = look_up(postings, cells, ["leader"], "inner")
    cell_counts = cell_postings.groupBy("shingle", "cell.component").agg(
        F.count("*").alias("cells")
    )
    shingle_stats = cell_counts.groupBy("shingle").agg(
        F.sum("cells").alias("cells"),
        (F.sum("cells") - F.max("cells")).alias("outsiders"),
        F.max(F.struct("cells", "component"))["component"].alias("largest"),
    )
    return look_up(
        cell_postings,
        materialize(shingle_stats.filter("outsiders > 0")),
        ["shingle"],
        "inner",
    )


def _find_candidate_cell_pairs(
    cell_postings: DataFrame, n_probes: int, similarity: SimilarityThreshold
) -> DataFrame:
    """Return cross-component cell pairs that pass the prefix, length, position and bitmap filters.

    For each shingle, up to about ``n_probes`` cells outside its largest component are joined with
    all its cells. Long posting lists are tiled on both sides to bound the work per task.
    """
    cell_hash = F.xxhash64("cell")
    is_probe = (F.col("cell.component") != F.col("largest")) & (
        F.pmod(cell_hash, "outsiders") < n_probes
    )
    n_tile_rows = F.ceil(F.least("outsiders", F.lit(n_probes)) / CELLS_PER_TILE)
    n_tile_cols = F.ceil(F.col("cells") / CELLS_PER_TILE)

    def assign_tiles(
        df: DataFrame,
        salt_col: str,
        n_salts: Column,
        replica_col: str,
        n_replicas: Column,
    ) -> DataFrame:
        salted = df.withColumn(salt_col, F.pmod(F.xxhash64(cell_hash), n_salts))
        return salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), n_replicas - 1))
        )

    left = assign_tiles(
        cell_postings.filter(is_probe), "y", n_tile_rows, "x", n_tile_cols
    ).alias("a")
    right = assign_tiles(cell_postings, "x", n_tile_cols, "y", n_tile_rows).alias("b")
    min_hamming_distance = sum(
        F.expr(f"bit_count((a.all[{n}] & ~b.any[{n}]) | (b.all[{n}] & ~a.any[{n}]))")
        for n in range(BITMAP_WORDS)
    )
    total_shared = F.expr("a.size - a.unshared + b.size - b.unshared")
    max_overlap = F.least(
        "a.reach", "b.reach", F.floor((total_shared - min_hamming_distance) / 2)
    )
    join_condition = (
        F.expr("a.shingle = b.shingle and a.x = b.x and a.y = b.y")
        & F.expr("a.cell.component != b.cell.component")
        # Skip cells that also share the previous shingle, as they are compared there.
        & F.expr("(a.previous = b.previous) is not true")
        & similarity.reached(max_overlap, F.col("a.size"), F.col("b.size"))
    )
    pair_cols = alias_columns(
        a=F.least("a.cell", "b.cell"), b=F.greatest("a.cell", "b.cell")
    )
    return left.join(right, join_condition).select(*pair_cols).distinct()


def _expand_to_member_pairs(
    cell_pairs: DataFrame, cell_members: DataFrame, similarity: SimilarityThreshold
) -> DataFrame:
    """Expand cell pairs into the pairs of member sets that pass the bitmap filter."""
    pairs = cell_pairs
    for side in ("a", "b"):
        member = F.struct("node", "size", "shared", *BITMAP_COLUMNS).alias(
            f"set_{side}"
        )
        pairs = look_up(
            pairs,
            cell_members.select(F.col("cell").alias(side), member),
            [side],
            "inner",
        )
    hamming_distance = sum(
        F.expr(f"bit_count(set_a.{name} ^ set_b.{name})") for name in BITMAP_COLUMNS
    )
    max_overlap = F.floor(
        (F.col("set_a.shared") + F.col("set_b.shared") - hamming_distance) / 2
    )
    is_candidate = similarity.reached(
        max_overlap, F.col("set_a.size"), F.col("set_b.size")
    )
    unique_pairs = pairs.filter("a != b OR set_a.node < set_b.node")
    return unique_pairs.filter(is_candidate).select(
        *alias_columns(a=F.col("set_a.node"), b=F.col("set_b.node"))
    )


def _verify_pairs(pairs: DataFrame, inputs: _SimilarityJoinInputs) -> DataFrame:
    """Return the pairs ``a``, ``b`` whose full sets meet the threshold, with their ``similarity``."""
    joined = pairs = materialize(pairs)
    if pairs.isEmpty():
        return pairs.withColumn("similarity", F.lit(1.0))
    for side in ("a", "b"):
        full_set = F.struct("size", "shingles").alias(f"set_{side}")
        side_sets = inputs.sets.select(F.col("node").alias(side), full_set)
        if is_broadcastable(pairs):
            side_sets = side_sets.join(F.broadcast(pairs), side, "left_semi")
        # Use a sort-merge join: similar sets compress too well for file size to predict broadcast size.
        side_sets = side_sets.hint("merge")
        key_counts = pairs.groupBy(side).count()
        joined = salted_join(joined, side_sets, [side], "inner", counts=key_counts)
    overlap = F.size(F.array_intersect("set_a.shingles", "set_b.shingles")).cast("long")
    # Materialize first, or the optimizer would recompute the intersection for each use in the filter.
    size_cols = alias_columns(
        overlap=overlap, size=F.col("set_a.size"), other=F.col("set_b.size")
    )
    overlaps = materialize(joined.select("a", "b", *size_cols))
    is_similar = inputs.similarity.reached(
        F.col("overlap"), F.col("size"), F.col("other")
    )
    jaccard = F.expr("overlap / (size + other - overlap)").alias("similarity")
    return overlaps.filter(is_similar).select("a", "b", jaccard)
