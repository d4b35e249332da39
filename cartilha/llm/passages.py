"""Remove passages that are exact or near duplicates of text in an earlier document.

Seeds (word n-gram hashes) are joined to their first occurrence in the corpus, so the match count is
linear rather than quadratic in the number of copies. Matches between two documents are chained, the
source words around each chain are fetched, and the chain is aligned.

Short seeds, sampled by hash, find most duplicates. A minimum-length window whose short seeds all
repeat is also used as a seed, so no exact duplicate is missed. This first pass is only an
optimization: any text it does not cover is searched again using every seed (``seed_search``).
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.llm.arrays import (
    MAX_BATCH_ROWS,
    Columns,
    as_schema,
    lengths_to_offsets,
    ranges_to_mask,
    cut_bytes,
    flatten_strings,
    find_candidate_indices,
    offsets_to_segment_ids,
    expand_ranges,
    run_offsets,
    run_start_mask,
)
from cartilha.llm.blocks import (
    BLOCK_BYTES,
    Block,
    Blocks,
    pack_entries,
    lookup_frequency_levels,
    read_frequency_levels,
)
from cartilha.llm.chaining import Anchor, align_chain, build_chains
from cartilha.llm.documents import long_column, text_column
from cartilha.llm.seed_search import NO_ID, SPAN_SCHEMA, search_uncovered_seeds
from cartilha.llm.words import (
    decode_word_columns,
    encode_word_columns,
    compute_window_hashes,
    find_word_offsets,
)
from cartilha.operators.frames import union_all
from cartilha.operators.joins import look_up
from cartilha.sources.scratch import materialize, short_lived_shuffles

# Source words are shuffled in pages, each sent once per block however many chains need it.
PAGE_WORDS = 128
# How far an alignment may extend beyond the outermost seeds of its chain.
MARGIN_WORDS = 96
# Alignment compares words by 32 bits of their hashes.
WORD_HASH_DTYPE = np.uint32

# A document's address is its block number times MAX_BATCH_ROWS, plus its row index.
OCCURRENCE_DTYPE = np.dtype(
    [("seed", "<u8"), ("doc_id", "<i8"), ("address", "<i8"), ("word", "<i4")]
)
FIRST_OCCURRENCE_DTYPE = np.dtype(
    [("seed", "<u8"), ("address", "<i8"), ("word", "<i4")]
)
CHAIN_SCHEMA = "block long, row int, source long, anchors array<int>, pages array<int>"
PAGE_SCHEMA = "source long, page int, source_doc_id long, words binary"
SPAN_FIELDS = ["row", "start", "end", "edits", "source_doc_id"]
PASSAGES_TYPE = "array<struct<start: long, end: long, n_words: long, n_edits: long, source_doc_id: long>>"


class MatchConfig(NamedTuple):
    """Matching thresholds: at least ``min_words`` words and ``min_identity`` alignment identity.

    A passage starts and ends with a matching word. The first pass uses short seeds of
    ``seed_words`` words and samples one in ``seed_spacing`` of them.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 6
    seed_spacing: int = 4


def find_repeated_passages(
    docs: DataFrame, config: MatchConfig = MatchConfig(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each document's repeated ``passages`` and its ``text`` with them removed.

    A passage is kept in the document with the smallest id and removed from all others. Each entry
    has ``start`` and ``end`` character offsets into the original text, word and edit counts, and
    the ``source_doc_id`` it duplicates. Passages may overlap; ``n_removed_words`` counts each word
    once. Matching ignores ASCII case and differences in whitespace between words.
    Exact duplicates are always found. At or above the default length and identity, every passage
    contains a seed regardless of where its edits fall.

    Returns one row per input row. Null texts, short texts and repeats within a single document
    are left unchanged. Null ids sort last. Among rows with the same id, the one read first counts
    as earlier.
    """
    return _remove_passages(
        docs.select(long_column(), text_column()), config, block_bytes
    )


def drop_repeated_passages(
    docs: DataFrame, config: MatchConfig = MatchConfig(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove repeated passages from ``text``, preserving all columns of ``docs``.

    Updates ``n_chars`` if present. Documents that lose all their words are dropped.
    """
    wrapped_df = docs.select(
        long_column(), text_column(), F.struct("*").alias("carried")
    )
    pruned_df = wrapped_df.withColumn(
        "carried", F.col("carried").withField("text", F.lit(""))
    )
    deduped_df = _remove_passages(pruned_df, config, block_bytes)
    changed = F.col("n_removed_words") > 0
    row = F.col("carried").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(changed, length).otherwise(F.col("carried.n_chars"))
        )
    retained_df = deduped_df.filter(
        ~changed | (F.col("n_removed_words") < F.col("n_words"))
    )
    return retained_df.select(row.alias("row")).select("row.*")


def _remove_passages(df: DataFrame, config: MatchConfig, block_bytes: int) -> DataFrame:
    blocks = Blocks(df, block_bytes, _extract_ids_and_words, keep_rows=True)
    with short_lived_shuffles(df.sparkSession):
        chains_df = _find_sampled_chains(blocks, config)
        first_pass_df = _find_first_pass_spans(blocks, chains_df, config)
        anchors_df = chains_df.select("block", "row", "anchors")
        second_pass_df = search_uncovered_seeds(
            blocks, first_pass_df, anchors_df, config.min_words, config.min_identity
        )
        spans_df = union_all([first_pass_df, materialize(second_pass_df)])

    schema = as_schema(
        f"doc_id long, n_words long, n_removed_words long, passages {PASSAGES_TYPE}"
    )
    for field in df.schema[1:]:
        schema = schema.add(field.name, field.dataType)
    return blocks.with_rows().map(_remove_block_spans, schema.toNullable(), spans_df)


def _extract_ids_and_words(columns: Columns) -> Columns:
    """Extract the columns used by the search. The raw text is only needed again for removal."""
    return {"doc_id": columns["doc_id"], **encode_word_columns(columns["text"])}


def _find_sampled_chains(blocks: Blocks, config: MatchConfig) -> DataFrame:
    """Build chains (``CHAIN_SCHEMA``) by matching sampled seeds to their first occurrences."""
    frequency_levels = lookup_frequency_levels(
        blocks, lambda block: _BlockSeeds(block, config).short_hashes
    )
    first_occurrences = blocks.look_up(
        lambda block: _emit_seed_occurrences(block, config),
        _find_first_occurrences,
        frequency_levels,
    )
    return materialize(
        blocks.map(
            lambda block: _build_candidate_chains(block, config),
            CHAIN_SCHEMA,
            first_occurrences,
        )
    )


def _find_first_pass_spans(
    blocks: Blocks, chains_df: DataFrame, config: MatchConfig
) -> DataFrame:
    """Align the chains and return the resulting passage spans (``SPAN_SCHEMA``)."""
    requests_df = chains_df.select(
        "block", "source", F.explode("pages").alias("page")
    ).distinct()
    source_block = F.expr(f"source div {MAX_BATCH_ROWS}").alias("block")
    pages_df = blocks.map(
        _fetch_source_pages,
        PAGE_SCHEMA,
        requests_df.select(source_block, "source", "page").distinct(),
    )
    block_pages_df = look_up(
        requests_df, materialize(pages_df), ["source", "page"], "inner"
    )
    alignment_input_df = union_all([chains_df, block_pages_df])
    return materialize(
        blocks.map(
            lambda block: _build_spans(block, config), SPAN_SCHEMA, alignment_input_df
        )
    )


class _BlockSeeds:
    """The seeds of a block, with positions given as word offsets from the start of the block."""

    def __init__(self, block: Block, config: MatchConfig):
        words = decode_word_columns(block.columns)
        self.word_hashes = words.hashes()
        self.bounds = words.bounds
        self.row = offsets_to_segment_ids(words.bounds)
        hashes = compute_window_hashes(self.word_hashes, config.seed_words)
        within_doc = self._within_one_text(config.seed_words)
        high_bits = (hashes >> 32).astype(np.uint32)
        spacing = config.seed_spacing
        self.short = np.flatnonzero(
            within_doc & (high_bits // spacing * spacing == high_bits)
        )
        self.short_hashes = hashes[self.short]

    def long(
        self, is_repeated: np.ndarray, config: MatchConfig
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return positions and hashes of the minimum-length windows whose short seeds all repeat."""
        width = config.min_words
        is_candidate = self._within_one_text(config.min_words)
        # A window containing a unique short seed cannot be a duplicate.
        unique_positions = self.short[~is_repeated]
        seeds_per_window = max(width - config.seed_words + 1, 0)
        is_candidate &= ~ranges_to_mask(
            unique_positions - seeds_per_window + 1,
            unique_positions + 1,
            len(is_candidate),
        )
        positions = np.flatnonzero(is_candidate)
        run_bounds = run_offsets(positions - np.arange(len(positions)))
        counts = np.diff(run_bounds)
        words = self.word_hashes[
            expand_ranges(positions[run_bounds[:-1]], counts + width - 1)
        ]
        return (
            positions,
            compute_window_hashes(words, width)[
                expand_ranges(lengths_to_offsets(counts + width - 1)[:-1], counts)
            ],
        )

    def _within_one_text(self, width: int) -> np.ndarray:
        end_rows = self.row[width - 1 :]
        return self.row[: len(end_rows)] == end_rows


def _emit_seed_occurrences(
    block: Block, config: MatchConfig
) -> tuple[np.ndarray, pa.Array]:
    """Emit the block's first occurrence of each potentially repeated seed."""
    seeds = _BlockSeeds(block, config)
    is_repeated = read_frequency_levels(block, seeds.short_hashes) > 0
    long_positions, long_hashes = seeds.long(is_repeated, config)
    hashes = np.append(seeds.short_hashes[is_repeated], long_hashes)
    positions = np.append(seeds.short[is_repeated], long_positions)
    doc_ids = block.columns["doc_id"].fill_null(NO_ID).to_numpy()
    first_indices, _ = _argmin_by_hash(hashes, doc_ids[seeds.row[positions]], positions)
    hashes, positions, row = (
        hashes[first_indices],
        positions[first_indices],
        seeds.row[positions[first_indices]],
    )
    location = {
        "address": _encode_row_address(block, row),
        "word": positions - seeds.bounds[row],
    }
    return hashes, pack_entries(
        OCCURRENCE_DTYPE, seed=hashes, doc_id=doc_ids[row], **location
    )


def _encode_row_address(block: Block, rows: np.ndarray) -> np.ndarray:
    return block.number * MAX_BATCH_ROWS + rows.astype(np.int64)


def _argmin_by_hash(
    hashes: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the argmin of ``keys`` per distinct hash (ascending), and each hash's dense rank."""
    order = np.argsort(hashes := np.ascontiguousarray(hashes))
    group_ids = offsets_to_segment_ids(run_offsets(hashes[order]))
    ranks = np.empty_like(group_ids)
    ranks[order] = group_ids
    for key in keys:
        values = key[order]
        is_min = (
            values
            == np.minimum.reduceat(values, run_offsets(group_ids)[:-1])[group_ids]
        )
        order = order[is_min]
        group_ids = group_ids[is_min]
    return order[run_start_mask(group_ids)], ranks


def _find_first_occurrences(data: np.ndarray) -> pa.Array:
    occurrences = data.view(OCCURRENCE_DTYPE)
    first_by_seed, ranks = _argmin_by_hash(
        occurrences["seed"], occurrences["doc_id"], occurrences["address"]
    )
    first_indices = first_by_seed[ranks]
    fields = {
        name: occurrences[name][first_indices] for name in FIRST_OCCURRENCE_DTYPE.names
    }
    return pack_entries(FIRST_OCCURRENCE_DTYPE, **fields)


def _build_anchors(block: Block, seeds: _BlockSeeds, config: MatchConfig) -> np.ndarray:
    """Return sorted anchors as rows of (row, source, target position, source position, length).

    Overlapping or adjacent seeds on the same diagonal are merged into one anchor.
    """
    first_occurrences = block.answers(FIRST_OCCURRENCE_DTYPE)
    short_indices = find_candidate_indices(
        seeds.short_hashes, first_occurrences["seed"]
    )
    is_repeated = np.zeros(len(seeds.short), bool)
    is_repeated[short_indices] = True
    long_positions, long_hashes = seeds.long(is_repeated, config)
    target_pos = np.append(seeds.short[short_indices], long_positions)
    hashes = np.append(seeds.short_hashes[short_indices], long_hashes)
    length = np.repeat(
        [config.seed_words, config.min_words], [len(short_indices), len(long_positions)]
    )
    if not len(first_occurrences):
        return np.zeros((0, 5), np.int64)

    distinct_hashes, ranks = np.unique(hashes, return_inverse=True)
    matches = first_occurrences.take(
        np.searchsorted(first_occurrences["seed"].copy(), distinct_hashes)[ranks],
        mode="clip",
    )
    is_duplicate = (matches["seed"] == hashes) & (
        matches["address"] != _encode_row_address(block, seeds.row[target_pos])
    )
    target_pos, length, source, source_pos = (
        x[is_duplicate]
        for x in (target_pos, length, matches["address"], matches["word"])
    )
    # A seed matches many times in periodic text; the first and last per seed-length bucket suffice.
    order = np.lexsort((target_pos, length, source_pos, source))
    bounds = run_offsets(
        *(
            x[order]
            for x in (
                source,
                source_pos,
                length,
                seeds.row[target_pos],
                target_pos // length,
            )
        )
    )
    order = order[np.union1d(bounds[:-1], bounds[1:] - 1)]

    order = order[
        np.lexsort(
            tuple(
                x[order]
                for x in (
                    target_pos,
                    source_pos - target_pos,
                    source,
                    seeds.row[target_pos],
                )
            )
        )
    ]
    target_pos, length, source, source_pos = (
        x[order] for x in (target_pos, length, source, source_pos)
    )
    # Offset each diagonal past the previous one so a single running maximum covers them all.
    diagonal_offset = np.cumsum(
        run_start_mask(seeds.row[target_pos], source, source_pos - target_pos)
    ) * (len(seeds.row) + 1)
    max_end = np.maximum.accumulate(target_pos + length + diagonal_offset)
    anchor_starts = np.flatnonzero(
        np.append(-1, max_end)[:-1] < target_pos + diagonal_offset
    )
    length = (
        np.maximum.reduceat(target_pos + length, anchor_starts)
        - target_pos[anchor_starts]
    )
    target_pos, source, source_pos = (
        target_pos[anchor_starts],
        source[anchor_starts],
        source_pos[anchor_starts],
    )
    row = seeds.row[target_pos]
    merged = np.column_stack(
        [row, source, target_pos - seeds.bounds[row], source_pos, length]
    )
    return merged[np.lexsort((target_pos, source, row))]


def _build_candidate_chains(block: Block, config: MatchConfig) -> Columns:
    """Return the candidate chains for alignment, with the source pages each one needs."""
    seeds = _BlockSeeds(block, config)
    anchors = _build_anchors(block, seeds, config)
    candidates = []
    bounds = run_offsets(anchors[:, 0], anchors[:, 1])
    # An isolated short seed is usually a chance match or common phrase; defer it to the second pass.
    min_matched = min(config.seed_words + config.seed_spacing + 1, config.min_words)
    meets_threshold = np.diff(lengths_to_offsets(anchors[:, 4])[bounds]) >= min_matched
    for start, end in zip(bounds[:-1][meets_threshold], bounds[1:][meets_threshold]):
        row, source = anchors[start, :2].tolist()
        for chain in build_chains(
            list(map(Anchor._make, anchors[start:end, 2:].tolist()))
        ):
            if (n_matched := sum(anchor.length for anchor in chain)) >= min_matched:
                candidates.append((row, -n_matched, chain, source))

    result = {name: [] for name in ("block", "row", "source", "anchors", "pages")}
    covered = np.zeros(len(seeds.row), bool)
    for row, _, chain, source in sorted(candidates):
        row_covered = covered[seeds.bounds[row] :]
        first = chain[0]
        last = chain[-1]
        if row_covered[first.target : last.target + last.length].all():
            continue
        for anchor in chain:
            if anchor.length >= config.min_words:
                row_covered[anchor.target : anchor.target + anchor.length] = True
        source_start = max(first.source - MARGIN_WORDS, 0)
        source_end = last.source + last.length + MARGIN_WORDS
        pages = list(
            range(source_start // PAGE_WORDS, (source_end - 1) // PAGE_WORDS + 1)
        )
        for name, value in zip(
            result, (block.number, row, source, np.ravel(chain), pages)
        ):
            result[name].append(value)
    return result


def _fetch_source_pages(block: Block) -> Columns:
    words = decode_word_columns(block.columns)
    source = block.joined["source"].to_numpy()
    page = block.joined["page"].to_numpy()
    row = source % MAX_BATCH_ROWS
    starts = words.bounds[row] + page * PAGE_WORDS
    lengths = np.clip(words.bounds[row + 1] - starts, 0, PAGE_WORDS)
    return {
        "source": source,
        "page": page,
        "source_doc_id": block.columns["doc_id"].take(row),
        "words": cut_bytes(
            words.hashes(WORD_HASH_DTYPE)[expand_ranges(starts, lengths)],
            lengths_to_offsets(lengths),
        ),
    }


def _iter_rows(table: pa.Table, *names: str) -> Iterator[tuple]:
    return zip(*(table[name].to_numpy().tolist() for name in names))


def _iter_aligned_passages(block: Block, config: MatchConfig) -> Iterator[tuple]:
    """Yield the row, word range, edit count and source document id of each passage in a block."""
    words = decode_word_columns(block.columns)
    word_hashes = words.hashes(WORD_HASH_DTYPE)
    is_page = pc.field("anchors").is_null()
    page_rows = block.joined.filter(is_page)
    chain_rows = block.joined.filter(~is_page)
    pages = {
        row[:2]: row[2] for row in _iter_rows(page_rows, "source", "page", "words")
    }
    doc_ids = dict(
        zip(
            page_rows["source"].to_numpy().tolist(),
            page_rows["source_doc_id"].to_pylist(),
        )
    )
    for row, address, anchors, page_ids in _iter_rows(
        chain_rows, "row", "source", "anchors", "pages"
    ):
        anchors, page_ids = anchors.reshape(-1, 3).astype(np.int64), page_ids.tolist()
        source = np.frombuffer(
            b"".join(pages[address, page] for page in page_ids), WORD_HASH_DTYPE
        ).tolist()
        start = max(anchors[0, 0] - MARGIN_WORDS, 0)
        end = anchors[-1, 0] + anchors[-1, 2] + MARGIN_WORDS
        target = word_hashes[words.bounds[row] : words.bounds[row + 1]][
            start:end
        ].tolist()
        chain = (anchors - [start, page_ids[0] * PAGE_WORDS, 0]).tolist()
        for alignment in align_chain(chain, target, source, config.min_identity):
            if alignment.end - alignment.start >= config.min_words:
                span = start + alignment.start, start + alignment.end
                yield row, *span, alignment.edits, doc_ids[address]


def _build_spans(block: Block, config: MatchConfig) -> Columns:
    passages = list(_iter_aligned_passages(block, config))
    spans = {name: [span[i] for span in passages] for i, name in enumerate(SPAN_FIELDS)}
    return {"block": np.full(len(passages), block.number), **spans}


def _remove_block_spans(block: Block) -> Columns:
    data, text_starts = flatten_strings(block.columns["text"])
    words, (starts, ends) = decode_word_columns(block.columns), find_word_offsets(
        data, text_starts
    )
    sort_keys = [
        (name, "descending" if name == "end" else "ascending") for name in SPAN_FIELDS
    ]
    spans = zip(
        *block.joined.sort_by(sort_keys).select(SPAN_FIELDS).to_pydict().values()
    )
    passages = [[] for _ in pairwise(words.bounds)]
    removed_word_mask = np.zeros(len(words.codes), bool)
    keep_byte_mask = np.ones(len(data), bool)
    continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)
    for row, start, end, edits, source_doc_id in spans:
        start, end = words.bounds[row] + start, words.bounds[row] + end
        if removed_word_mask[start:end].all():
            continue
        removed_word_mask[start:end] = True
        # Remove the passage's trailing whitespace as well.
        removal_end = (
            starts[end] if end < words.bounds[row + 1] else text_starts[row + 1]
        )
        keep_byte_mask[starts[start] : removal_end] = False
        byte_offsets = np.array([text_starts[row], starts[start], ends[end - 1]])
        doc_start, char_start, char_end = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
        ).tolist()
        passages[row].append(
            (
                char_start - doc_start,
                char_end - doc_start,
                end - start,
                edits,
                source_doc_id,
            )
        )

    texts = [
        data[start:end][keep_byte_mask[start:end]].tobytes() if text.is_valid else None
        for text, (start, end) in zip(block.columns["text"], pairwise(text_starts))
    ]
    return {
        **block.columns,
        "n_words": np.diff(words.bounds),
        "n_removed_words": np.diff(lengths_to_offsets(removed_word_mask)[words.bounds]),
        "passages": passages,
        "text": texts,
    }
