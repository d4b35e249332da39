"""Prefilters that prune pairs of seed occurrences before alignment.

Each filter checks a necessary condition for a passage through the seed, so none has false negatives.
"""

import math
from collections.abc import Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa

from cartilha.llm.arrays import (
    lengths_to_offsets,
    flatten_strings,
    offsets_to_segment_ids,
    expand_ranges,
    run_offsets,
    run_start_mask,
    mix64,
)

# Padding sentinels for the target and the source. They never match a real word or each other.
NO_WORD, NO_SOURCE_WORD = 0, 1
# One run of a run-length encoded context: a word hash and its repeat count.
RUN_DTYPE = np.dtype([("mark", "<u4"), ("words", "<i4")])
PAIRS_PER_BATCH = 2048
POSTINGS_PER_BATCH = 100_000
TARGETS_PER_BATCH = 256
# Score for a matching word. Every word also costs floor(min_identity * MATCH_POINTS).
MATCH_POINTS = 1000
# Skip a target's most frequent trigrams, as long as a passage still needs this many other hits.
RARE_HITS = 3
# Above this many postings, keep a target and all occurrences in them without pairwise checks.
DENSE_POSTINGS_THRESHOLD = 4096


class Tiles:
    """Seed occurrences and their context windows for a set of tiles, in corpus order.

    Each uncovered (``uncut``) occurrence is a target. Its candidate sources are in earlier
    documents of the ``other`` bundle.
    """

    def __init__(
        self,
        rows: pa.Table,
        dtype: type | np.dtype,
        min_words: int,
        min_identity: float,
    ):
        sort_keys = "tile", "doc_id", "block", "row", "word"
        self.rows = rows.sort_by([(name, "ascending") for name in sort_keys])
        data, _ = flatten_strings(self.rows["context"].combine_chunks())
        hashes = data.view(dtype)
        if hashes.dtype == RUN_DTYPE:
            hashes = np.repeat(hashes["mark"], hashes["words"])
        self.contexts = hashes.reshape(len(rows), -1)
        self.middle = self.contexts.shape[1] // 2
        self.min_words = min_words
        self.min_identity = min_identity
        # A passage of twice the minimum length splits in two, one with equal or higher identity.
        self.max_edits = math.floor(self.middle * (1 - min_identity) + 1e-9)

        names = "tile", "block", "row", "variant", "uncut", "bundle", "other"
        tile, block, row, *rest = (self.rows[name].to_numpy() for name in names)
        self.variant, self.uncut, self.bundle, self.other = rest
        self.tile = tile.view(np.uint64)
        self.bits = len(rows).bit_length()
        self.numbers = np.arange(len(rows), dtype=np.uint64)
        self.earlier = np.maximum.accumulate(
            self.numbers * run_start_mask(tile, block, row)
        )

    def promising(self) -> np.ndarray:
        """Return a mask of occurrences that may share a passage, using 8-bit word hashes."""
        min_shared = self._least_shared(3)
        postings = self._triple_postings()
        min_hits = min(min_shared, RARE_HITS)
        occurrences = self._holders(postings)
        idx = np.flatnonzero((postings[1:] ^ postings[:-1]) < 1 << self.bits) + 1
        lengths = _rank_within_runs(idx - np.arange(len(idx))) + 1
        target = occurrences[idx]
        eligible = self.uncut & (self._totals(target) >= min_shared)
        order = np.flatnonzero(eligible[target])
        order = order[np.argsort((target[order] << 32) - lengths[order])]
        order = order[_rank_within_runs(target[order]) >= min_shared - min_hits]
        starts = (idx - lengths)[order]
        lengths = lengths[order]
        target = target[order]

        is_candidate = self._totals(target, lengths) > DENSE_POSTINGS_THRESHOLD
        if (is_dense := is_candidate[target]).any():
            max_lengths = np.zeros(len(postings), np.int64)
            np.maximum.at(max_lengths, starts[is_dense], lengths[is_dense])
            list_starts = np.flatnonzero(max_lengths)
            is_candidate[
                occurrences[expand_ranges(list_starts, max_lengths[list_starts])]
            ] = True
        starts = starts[~is_dense]
        lengths = lengths[~is_dense]
        target = target[~is_dense]

        splits = np.flatnonzero(run_start_mask(target))[
            TARGETS_PER_BATCH::TARGETS_PER_BATCH
        ]
        for batch in np.split(np.arange(len(target)), splits):
            targets = np.repeat(target[batch], lengths[batch])
            pairs = np.sort(
                (targets << 32)
                | occurrences[expand_ranges(starts[batch], lengths[batch])]
            )
            offsets = run_offsets(pairs)
            pairs = np.column_stack(
                np.divmod(pairs[offsets[:-1][np.diff(offsets) >= min_hits]], 1 << 32)
            )
            pairs = pairs[self._meet(*pairs.T)]
            is_candidate[pairs[self.look_alike(pairs)]] = True
        return is_candidate

    def candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each target with its candidate sources, which are in corpus order."""
        is_run_start = np.ones(self.contexts.shape, bool)
        is_run_start[:, 1:] = self.contexts[:, 1:] != self.contexts[:, :-1]
        is_run_start[:, self.middle] = True
        # Any two long runs of a word share enough bigrams, so bigrams cannot prune repetitive text.
        targets = np.flatnonzero(self.uncut)
        target_run_starts = is_run_start[targets]
        in_text = (self.contexts != NO_WORD)[targets]
        is_repetitive = _count_true(in_text & ~target_run_starts) > _count_true(
            target_run_starts
        )
        yield from self._by_words(targets[is_repetitive], is_run_start)
        yield from self._by_word_pairs(targets[~is_repetitive])

    def look_alike(self, pairs: np.ndarray) -> np.ndarray:
        """Check per pair that enough target words occur at nearby positions in the source."""
        masks = []
        for batch in split_into_batches(pairs):
            targets, sources = self.contexts[batch.T]
            words = targets.ravel()
            padded = np.pad(sources.ravel(), self.max_edits)
            matched = np.zeros(len(words), bool)
            for shift in range(2 * self.max_edits + 1):
                matched |= words == padded[shift : shift + len(words)]
            masks.append(
                self._suffice(matched.reshape(targets.shape) & (targets != NO_WORD))
            )
        return np.concatenate(masks)

    def _meet(self, target: np.ndarray | int, source: np.ndarray) -> np.ndarray:
        starts_match = (self.variant[source] != self.variant[target]) | (
            self.variant[target] < 0
        )
        in_other_bundle = self.bundle[source] == self.other[target]
        return (
            starts_match
            & in_other_bundle
            & (self.numbers[source] < self.earlier[target])
        )

    def _least_shared(self, n: int) -> int:
        """Return the minimum number of intact n-grams in a passage; an edit breaks up to ``n``."""
        intact_fraction = 1 - n * (1 - self.min_identity)
        return max(math.ceil(self.min_words * intact_fraction - 1e-9) - (n - 1), 1)

    def _suffice(self, match_mask: np.ndarray) -> np.ndarray:
        """Check per context that a passage crosses the midpoint if all flagged words match."""
        # Transpose to one row per position, so each step is vectorized over all contexts.
        match_mask = np.ascontiguousarray(match_mask.T)
        prefix_sums = np.zeros((len(match_mask) + 1, match_mask.shape[1]), np.int32)
        np.multiply(match_mask, np.int32(MATCH_POINTS), out=prefix_sums[1:])
        prefix_sums[1:] -= math.floor(self.min_identity * MATCH_POINTS)
        for previous, current in pairwise(prefix_sums):
            current += previous
        prefix_min = prefix_sums[: self.middle + 1] + ~match_mask[
            : self.middle + 1
        ] * np.int32(1 << 30)
        for previous, current in pairwise(prefix_min):
            np.minimum(previous, current, out=current)
        end = np.arange(self.middle, 2 * self.middle) + 1
        valid = (
            prefix_sums[self.middle + 1 :]
            >= prefix_min[np.minimum(end - self.min_words, self.middle)]
        )
        return (valid & match_mask[self.middle :]).any(axis=0)

    def _totals(
        self, occurrences: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(occurrences, weights, len(self.numbers))

    def _holders(self, postings: np.ndarray) -> np.ndarray:
        """Extract each posting's occurrence index. The high bits hash the tile and an n-gram."""
        return (postings & ((1 << self.bits) - 1)).view(np.int64)

    def _keys(
        self, features: np.ndarray, rows: np.ndarray | int, bundle: np.ndarray
    ) -> np.ndarray:
        return (
            features + self.tile[rows] + bundle[rows].astype(np.uint64)
        ) << self.bits

    def _triple_postings(self) -> np.ndarray:
        hashes = self.contexts.astype(np.uint32)
        in_text = self.contexts != NO_WORD
        trigrams = (hashes[:, :-2] << 16) | (hashes[:, 1:-1] << 8) | hashes[:, 2:]
        trigrams[:, self.middle :] |= 1 << 24
        postings = trigrams.astype(np.uint64)
        postings <<= self.bits
        postings += ((self.tile << self.bits) | self.numbers)[:, None]
        postings = postings[in_text[:, :-2] & in_text[:, 2:]]
        postings.sort()
        return postings

    def _look_up(
        self, postings: np.ndarray, keys: np.ndarray, target: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the offset and count of each key's postings from documents before its target."""
        (starts, ends), order = np.empty((2, len(keys)), np.int64), np.argsort(keys)
        starts[order] = np.searchsorted(postings, keys[order])
        ends[order] = np.searchsorted(postings, (keys | self.earlier[target])[order])
        return starts, ends - starts

    def _holding(
        self,
        postings: np.ndarray,
        targets: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        min_hits: np.ndarray,
    ) -> Iterator[tuple]:
        """Yield each target with sources in at least ``min_hits[target]`` of its posting ranges."""
        targets, starts, lengths = [
            values[lengths > 0] for values in (targets, starts, lengths)
        ]
        offsets = run_offsets(targets)
        batch_offsets = run_offsets(
            lengths_to_offsets(lengths)[offsets[:-1]] // POSTINGS_PER_BATCH
        )
        for batch in starmap(slice, pairwise(offsets[batch_offsets])):
            target = np.repeat(targets[batch], lengths[batch])
            source = self._holders(
                postings[expand_ranges(starts[batch], lengths[batch])]
            )
            pairs = np.sort(((target << 32) | source)[self._meet(target, source)])
            pair_offsets = run_offsets(pairs)
            pairs = pairs[pair_offsets[:-1]]
            target, source = np.divmod(
                pairs[np.diff(pair_offsets) >= min_hits[pairs >> 32]], 1 << 32
            )
            for start, end in pairwise(run_offsets(target).tolist()):
                yield target.item(start), source[start:end]

    def _by_words(
        self, targets: np.ndarray, is_run_start: np.ndarray
    ) -> Iterator[tuple]:
        """Find sources by each target's rarest words, at least one of which a passage must match."""
        if not len(targets):
            return
        run_starts = np.flatnonzero(is_run_start)
        (occurrence, pos), words = np.divmod(
            run_starts, 2 * self.middle
        ), self.contexts.take(run_starts)
        features = mix64(words.astype(np.uint64) * 2 + (pos >= self.middle))
        postings = (
            self._keys(features, occurrence, self.bundle) | self.numbers[occurrence]
        )
        postings = np.sort(postings[words != NO_WORD])
        is_target = np.isin(occurrence, targets)
        query_keys = self._keys(features, occurrence, self.other)[is_target]
        occurrence = occurrence[is_target]
        (starts, lengths), offsets = self._look_up(
            postings, query_keys, occurrence
        ), run_offsets(occurrence)
        word_freqs = np.repeat(
            lengths.astype(np.int32),
            np.diff(run_starts, append=is_run_start.size)[is_target],
        )
        word_freqs = word_freqs.reshape(len(targets), -1)

        max_freqs = np.zeros(len(targets), np.int64)
        for pending in split_into_batches(np.arange(len(targets))):
            while len(
                pending := pending[
                    self._suffice(word_freqs[pending] > max_freqs[pending, None])
                ]
            ):
                max_freqs[pending] = 4 * max_freqs[pending] + 3
        lengths[lengths > max_freqs[offsets_to_segment_ids(offsets)]] = 0
        min_hits = np.ones(len(self.numbers), np.int64)
        yield from self._holding(postings, occurrence, starts, lengths, min_hits)

    def _by_word_pairs(self, targets: np.ndarray) -> Iterator[tuple]:
        """Yield each target with the sources that share enough bigrams with it."""
        rows = np.flatnonzero(np.isin(self.tile, self.tile[targets]))
        if not len(rows):
            return
        chunks = []
        for batch in split_into_batches(rows):
            features, in_text = _hash_word_pairs(self.contexts[batch])
            keys = self._keys(features, batch[:, None], self.bundle)
            chunks.append((keys | self.numbers[batch, None])[in_text])
        min_shared = self._least_shared(2)
        postings = np.sort(np.concatenate(chunks))

        min_hits = np.full(len(self.numbers), min_shared)
        for batch in split_into_batches(targets):
            features, in_text = _hash_word_pairs(self.contexts[batch])
            query_keys = self._keys(features, batch[:, None], self.other)[in_text]
            target = np.repeat(batch, _count_true(in_text))
            starts, lengths = self._look_up(postings, query_keys, target)
            lengths *= (self._totals(target[lengths > 0]) >= min_shared)[target]
            # Boilerplate bigrams occur in most sources, so treat them as shared by all.
            max_lengths = np.zeros(len(self.numbers), np.int64)
            np.maximum.at(max_lengths, target, lengths)
            frequent = np.flatnonzero(2 * lengths > max_lengths[target])
            frequent = frequent[
                _rank_within_runs(target[frequent]) < min_shared - RARE_HITS
            ]
            lengths[frequent] = 0
            min_hits -= self._totals(target[frequent])
            yield from self._holding(postings, target, starts, lengths, min_hits)


def split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows, len(rows) // PAIRS_PER_BATCH + 1)


def _count_true(rows: np.ndarray) -> np.ndarray:
    return np.bitwise_count(np.packbits(rows, axis=1)).sum(axis=1, dtype=np.int64)


def _rank_within_runs(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based rank of each element within its run of equal keys."""
    idx = np.arange(len(keys))
    return idx - np.maximum.accumulate(idx * run_start_mask(keys))


def _hash_word_pairs(contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's bigram hashes and a mask of those that contain no padding."""
    bigrams = np.sort(
        (contexts[:, :-1].astype(np.uint64) << 32) | contexts[:, 1:], axis=1
    )
    in_text = (bigrams >> 32 != NO_WORD) & (bigrams.astype(np.uint32) != NO_WORD)
    # Rank duplicate bigrams within a context, since each can match only once.
    idx = np.arange(bigrams.size, dtype=np.uint64)
    ranks = (
        idx - np.maximum.accumulate(idx * run_start_mask(bigrams.ravel()))
    ).reshape(bigrams.shape)
    return mix64(mix64(bigrams) + np.minimum(ranks, idx[: bigrams.shape[1]])), in_text
