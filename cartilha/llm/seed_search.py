"""Seed-and-extend search for near-duplicate passages in text not yet covered by a known span.

A seed is four words followed by two more, either directly or after a one-word gap. An alignment
without a shared seed has at most 3 matches per edit, plus 5. A 50-word alignment at identity 0.8
exceeds that bound, so it shares a seed wherever its edits fall.

Occurrences of a seed are compared in two passes. The first uses 8-bit hashes of the surrounding
words to discard the majority, which share the seed by chance or in boilerplate. The second uses
32-bit hashes and aligns the rest outwards from the seed. Contexts that are mostly runs of one word
would all pass the 8-bit filter. They are smaller when run-length encoded (RLE) with 32-bit hashes,
so they are already aligned in the first pass.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.llm.arrays import (
    MAX_BATCH_ROWS,
    MEGABYTE,
    Columns,
    lengths_to_offsets,
    table_to_columns,
    ranges_to_mask,
    cut_bytes,
    find_candidate_indices,
    merge_ranges,
    offsets_to_segment_ids,
    expand_ranges,
    run_offsets,
    run_start_mask,
    mix64,
    make_table_builder,
)
from cartilha.llm.blocks import Block, Blocks, decode_payloads, pack_entries
from cartilha.llm.seed_filters import (
    NO_SOURCE_WORD,
    NO_WORD,
    RUN_DTYPE,
    Tiles,
    split_into_batches,
)
from cartilha.llm.words import decode_word_columns, compute_window_hashes
from cartilha.operators.frames import union_all
from cartilha.sources.scratch import materialize

HEAD_WORDS, TAIL_WORDS = 4, 2
# Occurrences of a frequent seed are split into parts of this size. Each may supply a source.
PART_ROWS = 2048
# Parts are shuffled in bundles. A tile compares one pair of bundles.
PARTS_PER_BUNDLE = 4
CANDIDATE_PAIRS_PER_BATCH = 500_000
# Number of words compared per step when extending an alignment.
STRIDE_WORDS = 16
# Contexts are shuffled in waves, each capped at the corpus size or this value, whichever is larger.
MIN_WAVE_BYTES = 256 * MEGABYTE
NO_ID = np.iinfo(np.int64).max

SPAN_SCHEMA = "block long, row int, start int, end int, edits int, source_doc_id long"
OCCURRENCE_SCHEMA = (
    "seed long, block long, row int, word int, doc_id long, variant int, uncut boolean"
)
PARTITIONING_SCHEMA = "parts int, first_bundle int, bundles int, partners int"
PLANNED_OCCURRENCE_SCHEMA = (
    f"{OCCURRENCE_SCHEMA}, {PARTITIONING_SCHEMA}, as_runs boolean, context binary"
)
BUNDLED_OCCURRENCE_SCHEMA = f"{OCCURRENCE_SCHEMA}, part long, bundle long"
MATCH_SCHEMA = (
    f"{SPAN_SCHEMA}, seed long, word int, part long, source long, source_word int"
)

# A seed is identified by its shard bits plus 31 key bits. The low bit flags an eligible occurrence.
SEED_KEY_DTYPE = np.dtype([("key", "<u4")])
# Per-block aggregates by seed and variant. ``document`` is -1 if the group spans several documents.
# ``saved_by_runs`` is the number of context bytes that RLE saves over one byte per word.
SUMMARY_DTYPE = np.dtype(
    [("seed", "<u8"), ("variant", "<i4"), ("count", "<i4"), ("saved_by_runs", "<f4")]
    + [("document", "<i8"), ("first_id", "<i8"), ("last_uncut_id", "<i8")]
)
# A group's occurrences are distributed over ``bundles`` bundles starting at ``first_bundle``,
# and compared with every bundle whose index is below ``partners``.
PLAN_DTYPE = np.dtype(
    [
        (name, "<i4")
        for name in ("count", "parts", "first_bundle", "bundles", "partners")
    ]
    + [("as_runs", "?")]
)


def search_uncovered_seeds(
    blocks: Blocks,
    known: DataFrame,
    anchors: DataFrame,
    min_words: int,
    min_identity: float,
) -> DataFrame:
    """Return ``SPAN_SCHEMA`` rows for passages through seeds not covered by the ``known`` spans.

    ``anchors`` lists, by block and row, word ranges known to occur in an earlier document.
    """
    copies = _union_with_labels(spans=known, anchors=anchors)
    candidates = _promising_places(blocks, copies, min_words, min_identity)
    grouped = candidates.groupBy(candidates.drop("other").columns).agg(
        F.collect_list("other").alias("others")
    )
    schema = f"{BUNDLED_OCCURRENCE_SCHEMA}, others array<long>, context binary"
    occurrences = blocks.map(
        lambda block: _attach_contexts(block, 2 * min_words), schema, grouped
    )
    matches = _map_tile_shards(
        occurrences.withColumn("other", F.explode("others")).drop("others"),
        candidates.count(),
        lambda rows: _find_matches(Tiles(rows, np.uint32, min_words, min_identity)),
        MATCH_SCHEMA,
    )
    sort_keys = F.isnull("source_doc_id"), "source_doc_id", "source", "source_word"
    earliest = F.min(F.struct(*sort_keys, "start", "end", "edits")).alias("span")
    spans = matches.groupBy("seed", "block", "row", "word", "part").agg(earliest)
    fields = (f"span.{name}" for name in ("start", "end", "edits", "source_doc_id"))
    return spans.select("block", "row", *fields)


def _promising_places(
    blocks: Blocks, copies: DataFrame, min_words: int, min_identity: float
) -> DataFrame:
    """Return candidate occurrences, with one row per ``other`` bundle that may hold a match."""
    reach, part_rows = 2 * min_words, PART_ROWS
    recurring = blocks.look_up(
        lambda block: _emit_seed_keys(block, reach), _find_recurring_keys, copies
    )
    side_inputs = union_all(
        [copies, _union_with_labels(recurring=materialize(recurring))]
    )
    plans = blocks.look_up(
        lambda block: _summarize_occurrences(block, reach),
        lambda data: _build_plans(data, part_rows),
        side_inputs,
    )
    plans = materialize(plans)
    num_rows = (
        plans.mapInArrow(_count_planned_rows, "rows long").agg(F.sum("rows")).first()[0]
        or 1
    )
    num_waves = math.ceil(num_rows * 2 * reach / max(blocks.bytes, MIN_WAVE_BYTES))
    side_inputs = union_all([side_inputs, _union_with_labels(plans=plans)])

    def filter_shard(rows: pa.Table) -> Columns:
        candidates, is_rle = [], rows["as_runs"]
        if len(plain_rows := rows.filter(pc.invert(is_rle))):
            tiles = Tiles(plain_rows, np.uint8, min_words, min_identity)
            candidates.append(tiles.rows.filter(tiles.promising()))
        if len(rle_rows := rows.filter(is_rle)):
            tiles = Tiles(rle_rows, RUN_DTYPE, min_words, min_identity)
            candidates.append(tiles.rows.take(np.unique(_find_matching_sources(tiles))))
        return table_to_columns(pa.concat_tables(candidates))

    def filter_wave(wave: int) -> DataFrame:
        wave_key = F.pmod("seed", F.lit(num_waves)) + F.col("bundle") + F.col("other")
        occurrences = (
            blocks.map(
                lambda block: _select_wave_occurrences(block, reach, wave, num_waves),
                PLANNED_OCCURRENCE_SCHEMA,
                side_inputs,
            )
            .withColumn(
                "part", F.pmod(F.xxhash64("block", "row", "word"), F.col("parts"))
            )
            .withColumn(
                "bundle", F.col("first_bundle") + F.col("part") % F.col("bundles")
            )
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))
            .filter(wave_key % num_waves == wave)
            .drop("parts", "first_bundle", "bundles", "partners")
        )
        return materialize(
            _map_tile_shards(
                occurrences,
                num_rows / num_waves,
                filter_shard,
                f"{BUNDLED_OCCURRENCE_SCHEMA}, other long",
            )
        )

    return union_all(map(filter_wave, range(num_waves)))


def _map_tile_shards(
    places: DataFrame, rows: float, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Shard by tile and apply ``func`` to each shard. ``rows`` is the total input row count."""
    build_table = make_table_builder(schema)
    num_shards = int(rows // (PARTS_PER_BUNDLE * PART_ROWS)) + 1
    return (
        places.withColumn(
            "tile", F.xxhash64("seed", F.sort_array(F.array("bundle", "other")))
        )
        .withColumn("shard", F.pmod("tile", F.lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(lambda shard: build_table(func(shard)), schema)
    )


def _union_with_labels(**tables: DataFrame) -> DataFrame:
    return union_all(
        df.withColumn("label", F.lit(label)) for label, df in tables.items()
    )


def _filter_by_label(block: Block, label: str) -> Block:
    return block._replace(
        joined=block.joined.filter(pc.equal(block.joined["label"], label))
    )


class _BlockSeeds:
    """Seed hashes for every position in a block: contiguous in row 0 and gapped in row 1."""

    def __init__(self, block: Block, reach: int):
        words = decode_word_columns(block.columns)
        self.words = words.hashes()
        self.bounds = words.bounds
        heads = mix64(compute_window_hashes(self.words, HEAD_WORDS))
        tails = compute_window_hashes(self.words, TAIL_WORDS)
        self.hashes = np.zeros((2, len(self.words)), np.uint64)
        for gap, hashes in enumerate(self.hashes):
            shifted_tails = tails[HEAD_WORDS + gap :]
            np.add(
                heads[: len(shifted_tails)],
                shifted_tails,
                out=hashes[: len(shifted_tails)],
            )
        self.real = self.within(self.bounds[:-1], self.bounds[1:])
        # In a run of one repeated word, the gapped seed duplicates the contiguous one.
        self.real[1] &= self.hashes[0] != self.hashes[1]

        spans = _filter_by_label(block, "spans").joined
        row, start, end, edits = (
            spans[n].to_numpy() for n in ("row", "start", "end", "edits")
        )
        doc_offset = self.bounds[row]
        is_exact = edits == 0
        self.cut = merge_ranges(doc_offset + start, doc_offset + end)
        # In the interior of an exact duplicate, an earlier document has the same seed and context.
        inner_start = doc_offset + np.where(start > 0, start + reach, start)
        inner_end = doc_offset + np.where(
            end < np.diff(self.bounds)[row], end - reach, end
        )
        self.novel = ~ranges_to_mask(
            inner_start[is_exact], inner_end[is_exact], len(self.words)
        )

    def within(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a mask of the seeds fully contained in one of the given ranges."""
        last = HEAD_WORDS + TAIL_WORDS - 1
        return np.stack(
            [
                ranges_to_mask(starts, ends - last - gap, len(self.words))
                for gap in (0, 1)
            ]
        )


def _emit_seed_keys(block: Block, reach: int) -> tuple[np.ndarray, pa.Array]:
    """Emit up to two eligible and two ineligible ``SEED_KEY_DTYPE`` entries per seed.

    A match needs the seed's first occurrence and a later uncovered one. An occurrence that is both
    covered and copied from an earlier document can be neither, so it is ineligible.
    """
    seeds = _BlockSeeds(block, reach)
    anchor_columns = table_to_columns(_filter_by_label(block, "anchors").joined)
    start, _, length = anchor_columns["anchors"].flatten().to_numpy().reshape(-1, 3).T
    row = np.repeat(
        anchor_columns["row"].to_numpy(),
        anchor_columns["anchors"].value_lengths().to_numpy() // 3,
    )
    start = seeds.bounds[row] + start
    eligible = ~(seeds.within(start, start + length) & seeds.within(*seeds.cut))
    keys = seeds.hashes << 1
    keys |= eligible
    keys = keys[seeds.real & (eligible | seeds.novel)]
    keys.sort()
    keys = np.delete(keys, np.flatnonzero(keys[2:] == keys[:-2]))
    return keys, pack_entries(SEED_KEY_DTYPE, key=keys)


def _find_recurring_keys(data: np.ndarray) -> pa.Array:
    """Return the key of each ``SEED_KEY_DTYPE`` entry whose seed has multiple eligible occurrences.

    Other entries get an empty result, apart from occasional false positives.
    """
    keys = data.view(SEED_KEY_DTYPE)["key"]
    sorted_keys = np.sort(keys)
    duplicates = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
    is_recurring = np.zeros(len(keys), bool)
    is_recurring[find_candidate_indices(keys | 1, duplicates[duplicates & 1 == 1])] = (
        True
    )
    return pack_entries(SEED_KEY_DTYPE, is_recurring, key=keys[is_recurring] | 1)


class _SeedOccurrences:
    """Occurrences of potentially recurring seeds, sorted into ``groups`` by seed and variant.

    ``variant`` is the skipped word of a gapped seed, or the word before a contiguous one. If two
    occurrences share it, their match also has an earlier or contiguous seed and is aligned from there.
    """

    def __init__(self, block: Block, reach: int):
        self.seeds = seeds = _BlockSeeds(block, reach)
        # A few unique seeds pass as false positives, but they match nothing later.
        keys = (seeds.hashes.astype(np.uint32).ravel() << 1) | 1
        recurring_idx = find_candidate_indices(
            keys, _filter_by_label(block, "recurring").answers(SEED_KEY_DTYPE)["key"]
        )
        recurring_idx = recurring_idx[(seeds.real & seeds.novel).take(recurring_idx)]
        seed = seeds.hashes.take(recurring_idx)
        is_gapped = recurring_idx >= len(seeds.words)
        pos = recurring_idx - is_gapped * len(seeds.words)
        covered = seeds.within(*seeds.cut)
        row = np.searchsorted(seeds.bounds, pos, "right") - 1
        word = pos - seeds.bounds[row]
        uncovered = ~covered.take(recurring_idx)
        variant = (
            np.where(is_gapped, ~seeds.words[pos + HEAD_WORDS], seeds.words[pos - 1])
            >> 33
        )
        # The alternative seed is unusable if it would start before the text or is already covered.
        no_alternative = (~is_gapped & (word == 0)) | (
            uncovered & covered[0, pos - 1 + is_gapped]
        )
        variant = np.where(no_alternative, -1, variant.astype(np.int32))

        order = _argsort_by_seed_and_variant(seed, variant)
        self.seed = seed[order]
        self.variant = variant[order]
        self.row = row[order]
        self.word = word[order]
        self.uncut = uncovered[order]
        self.groups = run_offsets(self.seed, self.variant)


def _argsort_by_seed_and_variant(seed: np.ndarray, variant: np.ndarray) -> np.ndarray:
    order = np.argsort(np.ascontiguousarray(seed))
    ranks = np.cumsum(run_start_mask(seed[order]))
    return order[np.argsort((ranks << 32) + variant[order], kind="stable")]


def _summarize_occurrences(block: Block, reach: int) -> tuple[np.ndarray, pa.Array]:
    occurrences = _SeedOccurrences(block, reach)
    group_starts = occurrences.groups[:-1]
    doc_id = block.columns["doc_id"].fill_null(NO_ID).to_numpy()[occurrences.row]
    address = block.number * MAX_BATCH_ROWS + occurrences.row.astype(np.int64)
    min_address = np.minimum.reduceat(address, group_starts)
    max_address = np.maximum.reduceat(address, group_starts)
    runs = _WordRuns(
        occurrences.seeds.words,
        occurrences.seeds.bounds,
        occurrences.row,
        occurrences.word,
        reach,
    )
    return occurrences.seed[group_starts], pack_entries(
        SUMMARY_DTYPE,
        seed=occurrences.seed[group_starts],
        variant=occurrences.variant[group_starts],
        count=np.diff(occurrences.groups),
        saved_by_runs=np.add.reduceat(
            2 * reach - runs.counts * RUN_DTYPE.itemsize, group_starts
        ),
        document=np.where(min_address == max_address, min_address, -1),
        first_id=np.minimum.reduceat(doc_id, group_starts),
        last_uncut_id=np.maximum.reduceat(
            np.where(occurrences.uncut, doc_id, -NO_ID - 1), group_starts
        ),
    )


def _build_plans(data: np.ndarray, part_rows: int) -> pa.Array:
    """Build a ``PLAN_DTYPE`` entry for each ``SUMMARY_DTYPE`` entry.

    The count is 0 if the occurrences cannot start a match: either they follow the seed's last
    uncovered occurrence, or all occurrences up to it share one variant or document. The majority
    variant of a frequent seed gets its own bundles, which are never compared with each other.
    """
    summaries = data.view(SUMMARY_DTYPE)
    order = _argsort_by_seed_and_variant(summaries["seed"], summaries["variant"])
    summaries = {
        name: summaries[name][order].astype(np.int64, copy=False)
        for name in SUMMARY_DTYPE.names
    }
    by_seed = run_offsets(summaries["seed"])
    by_variant = run_offsets(summaries["seed"], summaries["variant"])

    def window_agg(
        bounds: np.ndarray, ufunc: np.ufunc, values: np.ndarray
    ) -> np.ndarray:
        return np.repeat(ufunc.reduceat(values, bounds[:-1]), np.diff(bounds))

    needed = summaries["first_id"] <= window_agg(
        by_seed, np.maximum, summaries["last_uncut_id"]
    )
    for values in (summaries["variant"], summaries["document"]):
        min_value = window_agg(by_seed, np.minimum, np.where(needed, values, NO_ID))
        needed &= (min_value < 0) | (
            min_value < window_agg(by_seed, np.maximum, np.where(needed, values, -1))
        )

    count = summaries["count"] * needed
    bundle_rows = PARTS_PER_BUNDLE * part_rows
    total = window_agg(by_seed, np.add, count)
    is_majority = (total > bundle_rows) & (
        2 * window_agg(by_variant, np.add, count) > total
    )
    is_majority &= summaries["variant"] >= 0
    majority_rows = window_agg(by_seed, np.add, count * is_majority)
    majority_bundles, minority_bundles = (
        -(-n // bundle_rows) for n in (majority_rows, total - majority_rows)
    )
    plans = np.empty(len(order), PLAN_DTYPE)
    plans["count"] = count
    plans["parts"] = -(-window_agg(by_seed, np.add, summaries["count"]) // part_rows)
    plans["first_bundle"] = np.where(is_majority, minority_bundles, 0)
    plans["bundles"] = np.where(is_majority, majority_bundles, minority_bundles)
    plans["partners"] = np.where(
        is_majority, minority_bundles, minority_bundles + majority_bundles
    )
    plans["as_runs"] = (
        window_agg(
            by_seed, np.add, summaries["saved_by_runs"] * needed * plans["partners"]
        )
        > 0
    )
    results = np.zeros(len(order), PLAN_DTYPE)
    results[order[needed]] = plans[needed]
    return cut_bytes(results, np.arange(len(order) + 1))


def _count_planned_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        plans = decode_payloads(pa.table(batch)).view(PLAN_DTYPE)
        yield pa.record_batch(
            {"rows": [plans["count"].astype(np.int64) @ plans["partners"]]}
        )


def _select_wave_occurrences(
    block: Block, reach: int, wave: int, num_waves: int
) -> Columns:
    """Return the occurrences a wave needs, with their plans and RLE or 8-bit contexts."""
    occurrences = _SeedOccurrences(block, reach)
    seed = occurrences.seed.view(np.int64)
    group = offsets_to_segment_ids(occurrences.groups)
    plans = _filter_by_label(block, "plans").answers(PLAN_DTYPE)
    is_multi_tile = (plans["first_bundle"] + plans["partners"] > 1)[group]
    idx = np.flatnonzero(
        (plans["count"] > 0)[group] & (is_multi_tile | (seed % num_waves == wave))
    )
    plain_idx, rle_idx = (
        idx[plans["as_runs"][group[idx]] == is_rle] for is_rle in (False, True)
    )
    words, bounds, idx = (
        occurrences.seeds.words,
        occurrences.seeds.bounds,
        np.append(plain_idx, rle_idx),
    )
    row, word, plans = occurrences.row[idx], occurrences.word[idx], plans[group[idx]]
    contexts = [
        _extract_contexts(
            words.astype(np.uint8),
            bounds,
            occurrences.row[plain_idx],
            occurrences.word[plain_idx],
            reach,
        ),
        _WordRuns(
            words, bounds, occurrences.row[rle_idx], occurrences.word[rle_idx], reach
        ).contexts(),
    ]
    return {
        "seed": seed[idx],
        "block": np.full(len(idx), block.number),
        "row": row,
        "word": word,
        "doc_id": block.columns["doc_id"].take(row),
        "variant": occurrences.variant[idx],
        "uncut": occurrences.uncut[idx],
        **{name: plans[name] for name in PLAN_DTYPE.names},
        "context": pa.concat_arrays(contexts),
    }


def _attach_contexts(block: Block, reach: int) -> Columns:
    """Add a context of 32-bit word hashes to each joined occurrence."""
    words = decode_word_columns(block.columns)
    occurrences = table_to_columns(block.joined)
    row = occurrences["row"].to_numpy()
    word = occurrences["word"].to_numpy()
    hashes = words.hashes(np.uint32)
    return {
        **occurrences,
        "context": _extract_contexts(hashes, words.bounds, row, word, reach),
    }


def _extract_contexts(
    hashes: np.ndarray,
    bounds: np.ndarray,
    row: np.ndarray,
    word: np.ndarray,
    reach: int,
) -> pa.Array:
    """Return the word hashes in the window ``[word - reach, word + reach)`` of each occurrence."""
    padded, starts = _pad_word_hashes(hashes, bounds, reach)
    contexts = sliding_window_view(padded, 2 * reach)[starts[row] + word - reach]
    return cut_bytes(contexts.ravel(), np.arange(len(row) + 1) * 2 * reach)


def _pad_word_hashes(
    hashes: np.ndarray, bounds: np.ndarray, reach: int
) -> tuple[np.ndarray, np.ndarray]:
    """Surround each text with ``reach`` ``NO_WORD`` values; return the hashes and text offsets."""
    padded = np.full(len(hashes) + reach * len(bounds), NO_WORD, hashes.dtype)
    starts = bounds[:-1] + reach * np.arange(1, len(bounds))
    in_text = ranges_to_mask(starts, starts + np.diff(bounds), len(padded))
    padded[in_text] = np.maximum(hashes, NO_SOURCE_WORD + 1)
    return padded, starts


class _WordRuns:
    """Run-length encoding of a block's words, with the run ``counts`` of the given contexts."""

    def __init__(
        self,
        words: np.ndarray,
        bounds: np.ndarray,
        row: np.ndarray,
        word: np.ndarray,
        reach: int,
    ):
        self.marks, starts = _pad_word_hashes(words.astype(np.uint32), bounds, reach)
        self.low = starts[row] + word - reach
        self.high = starts[row] + word + reach
        self.edges = run_offsets(self.marks)
        run = np.cumsum(run_start_mask(self.marks), dtype=np.int32)
        self.first = run[self.low] - 1
        self.counts = run[self.high - 1] - self.first

    def contexts(self) -> pa.Array:
        run = expand_ranges(self.first, self.counts)
        offsets = lengths_to_offsets(self.counts)
        start, end = self.edges[run], self.edges[run + 1]
        start[offsets[:-1]], end[offsets[1:] - 1] = self.low, self.high
        runs = np.empty(len(run), RUN_DTYPE)
        runs["mark"], runs["words"] = self.marks[start], end - start
        return cut_bytes(runs, offsets)


def _align_tile_pairs(tiles: Tiles, pairs: np.ndarray, edits: int) -> np.ndarray:
    limits = edits, tiles.min_words, tiles.min_identity
    alignments = (
        _align_contexts(*tiles.contexts[batch.T], *limits)
        for batch in filter(len, split_into_batches(pairs))
    )
    return np.concatenate([np.zeros((0, 3), np.int32), *alignments])


def _find_matching_sources(tiles: Tiles) -> np.ndarray:
    """Pair each uncovered occurrence with the first earlier one per part that yields a passage."""
    part = tiles.rows["part"].to_numpy()
    matched_pairs = [np.zeros((0, 2), np.int64)]
    for pairs in _iter_candidate_pairs(tiles):
        pairs = pairs[np.lexsort((part[pairs[:, 1]], pairs[:, 0]))]
        group_offsets = run_offsets(pairs[:, 0], part[pairs[:, 1]])
        cursor = group_offsets[:-1]
        end = group_offsets[1:]
        step = 1
        while len(cursor):
            lengths = np.minimum(end - cursor, step)
            batch = pairs[expand_ranges(cursor, lengths)]
            group = offsets_to_segment_ids(lengths_to_offsets(lengths))
            match_idx = np.flatnonzero(tiles.look_alike(batch))
            match_idx = match_idx[
                _align_tile_pairs(tiles, batch[match_idx], tiles.max_edits).any(axis=1)
            ]
            matched_pairs.append(batch[match_idx[run_start_mask(group[match_idx])]])
            pending = cursor + lengths < end
            pending[group[match_idx]] = False
            cursor = (cursor + lengths)[pending]
            end = end[pending]
            step = step * 4
    return np.concatenate(matched_pairs)


def _find_matches(tiles: Tiles) -> Columns:
    """Return ``MATCH_SCHEMA`` columns for uncovered occurrences and their matching sources."""
    names = ("seed", "block", "row", "word", "part")
    pairs = _find_matching_sources(tiles)
    seed, block, row, word, part = (tiles.rows[name].to_numpy() for name in names)
    (target, source), (left_words, right_words, edits) = (
        pairs.T,
        _align_tile_pairs(tiles, pairs, 2 * tiles.max_edits).T,
    )
    return {
        "seed": seed[target],
        "block": block[target],
        "row": row[target],
        "word": word[target],
        "start": word[target] - left_words,
        "end": word[target] + right_words,
        "edits": edits,
        "part": part[source],
        "source_doc_id": tiles.rows["doc_id"].combine_chunks().take(source),
        "source": block[source] * MAX_BATCH_ROWS + row[source],
        "source_word": word[source],
    }


def _iter_candidate_pairs(tiles: Tiles) -> Iterator[np.ndarray]:
    """Yield (target, source) index pairs, batched by target to limit memory use."""

    def to_pairs(buffer: dict[int, np.ndarray]) -> np.ndarray:
        targets = np.repeat(list(buffer), list(map(len, buffer.values())))
        return np.column_stack([targets, np.concatenate(list(buffer.values()))])

    buffer, num_pairs = {}, 0
    for target, sources in tiles.candidates():
        buffer[target] = sources
        if (num_pairs := num_pairs + len(sources)) >= CANDIDATE_PAIRS_PER_BATCH:
            yield to_pairs(buffer)
            buffer, num_pairs = {}, 0
    if buffer:
        yield to_pairs(buffer)


def _align_contexts(
    targets: np.ndarray,
    sources: np.ndarray,
    max_edits: int,
    min_words: int,
    min_identity: float,
) -> np.ndarray:
    """Align each pair outwards from the midpoint and return (left words, right words, edits).

    The right side includes the midpoint. Picks the passage that maximizes matches minus edits, or
    returns zeros if there is none.
    """
    middle = targets.shape[1] // 2
    sources = np.maximum(sources, NO_SOURCE_WORD)
    backwards = slice(middle - 1, None, -1)
    left_words, left_matches = _compute_extensions(
        targets[:, backwards], sources[:, backwards], max_edits
    )
    right_words, right_matches = _compute_extensions(
        targets[:, middle:], sources[:, middle:], max_edits
    )
    best_scores = np.zeros(len(targets), np.int32)
    alignments = np.zeros((len(targets), 3), np.int32)
    long_enough = left_words + right_words.max(axis=1, keepdims=True) >= min_words
    for left_edits in np.flatnonzero(long_enough.any(axis=0)).tolist():
        pair = np.flatnonzero(long_enough[:, left_edits])
        edits = np.arange(left_edits, left_edits + max_edits + 1)
        words = left_words[pair, left_edits, None] + right_words[pair]
        matches = left_matches[pair, left_edits, None] + right_matches[pair]
        valid = (words >= min_words) & (
            matches >= min_identity * (matches + edits) - 1e-9
        )
        scores = np.where(valid, matches - edits + 2 * max_edits + 1, 0)
        improved = scores.max(axis=1) > best_scores[pair]
        pair = pair[improved]
        right_edits = scores[improved].argmax(axis=1)
        best_scores[pair] = scores[improved, right_edits]
        alignments[pair] = np.column_stack(
            [
                left_words[pair, left_edits],
                right_words[pair, right_edits],
                edits[right_edits],
            ]
        )
    return alignments


def _compute_extensions(
    targets: np.ndarray, sources: np.ndarray, max_edits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word and match counts of the longest aligned prefix that ends on a match.

    Results are indexed by pair and edit count. Uses the wavefront algorithm of Ukkonen (1985),
    vectorized over all pairs.
    """
    pair = np.arange(len(targets))
    width = targets.shape[1] + 2 * max_edits + STRIDE_WORDS + 2
    padding = (0, 0), (0, width - targets.shape[1])
    target = np.pad(targets, padding, constant_values=NO_WORD).ravel()
    source = np.pad(sources, padding, constant_values=NO_SOURCE_WORD).ravel()
    target_windows, source_windows = (
        sliding_window_view(x, STRIDE_WORDS + 1) for x in (target, source)
    )
    words, matches = np.full((2, len(pair), max_edits + 1), -width, np.int32)
    wavefront = pair[:, None] * width
    for edits in range(max_edits + 1):
        shifts = np.arange(-edits, edits + 1)
        cells = wavefront.reshape(-1)
        matched = target.take(wavefront) == source.take(wavefront + shifts)
        active = np.flatnonzero(matched)
        while len(active):
            pos = cells[active]
            equal = (
                target_windows[pos]
                == source_windows[pos + shifts[active % len(shifts)]]
            )
            equal[:, STRIDE_WORDS] = False
            cells[active] = pos + (steps := equal.argmin(axis=1))
            active = active[steps == STRIDE_WORDS]
        diagonal = 2 * edits - (wavefront * matched)[:, ::-1].argmax(axis=1)
        valid_end = matched[pair, diagonal] | (edits == 0)
        words[valid_end, edits] = (wavefront[pair, diagonal] - pair * width)[valid_end]
        matches[:, edits] = words[:, edits] + np.maximum(shifts[diagonal], 0) - edits

        next_wavefront = np.zeros((len(pair), len(shifts) + 2), np.int64)
        next_wavefront[:, 2:] = wavefront
        wavefront += 1
        for view in (next_wavefront[:, 1:-1], next_wavefront[:, :-2]):
            np.maximum(view, wavefront, out=view)
        wavefront = next_wavefront
    return words, matches
