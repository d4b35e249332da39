"""Chain exact matches between two word sequences and extend the chains into alignments."""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

# Penalty for each word a chain skips in either text, relative to a score of 1 per matched word.
GAP_COST = 0.125
MAX_GAP_EDITS = 24
# Stop extending an alignment after this many consecutive edits without a score improvement.
PATIENCE = 4


class Anchor(NamedTuple):
    """An exact match of ``length`` words starting at the given target and source positions."""

    target: int
    source: int
    length: int


class Alignment(NamedTuple):
    """A target range aligned with a source range."""

    start: int
    end: int
    source_start: int
    source_end: int
    matches: int
    edits: int


class _PrefixMaximum:
    """A Fenwick tree for prefix maximum queries."""

    def __init__(self, size: int, lowest):
        self.lowest = lowest
        self.tree = [lowest] * (size + 1)

    def raise_to(self, index: int, value) -> None:
        while index < len(self.tree) and self.tree[index] < value:
            self.tree[index] = value
            index += index & -index

    def among_first(self, prefix_length: int):
        best = self.lowest
        while prefix_length:
            best = max(best, self.tree[prefix_length])
            prefix_length &= prefix_length - 1
        return best


def build_chains(anchors: Sequence[Anchor]) -> Iterator[list[Anchor]]:
    """Split anchors, sorted by target position, into collinear chains, yielding the best first.

    A chain's score is its matched word count minus ``GAP_COST`` per skipped word. The gap cost
    decomposes into one term per anchor, so the best predecessor is a maximum over the anchors that
    end earlier in both texts. A sweep over the target with a Fenwick tree over the source finds
    all predecessors in O(n log n).
    """
    if len(anchors) == 1:
        yield list(anchors)
        return
    source_ends = sorted({anchor.source + anchor.length for anchor in anchors})
    by_end = sorted(
        range(len(anchors)), key=lambda i: -anchors[i].target - anchors[i].length
    )
    prefix_max = _PrefixMaximum(len(source_ends), (float("-inf"), -1))
    scores, predecessors = [], []
    for anchor in anchors:
        while (
            candidate := anchors[by_end[-1]]
        ).target + candidate.length <= anchor.target:
            i = by_end.pop()
            adjusted_score = scores[i] + GAP_COST * (
                candidate.target + candidate.source + 2 * candidate.length
            )
            prefix_max.raise_to(
                bisect_right(source_ends, candidate.source + candidate.length),
                (adjusted_score, i),
            )
        adjusted_score, i = prefix_max.among_first(
            bisect_right(source_ends, anchor.source)
        )
        prefix_score = adjusted_score - GAP_COST * (anchor.target + anchor.source)
        scores.append(anchor.length + max(prefix_score, 0))
        predecessors.append(i if prefix_score > 0 else -1)

    visited = {-1}
    for i in sorted(range(len(anchors)), key=lambda i: -scores[i]):
        chain = []
        while i not in visited:
            visited.add(i)
            chain.append(anchors[i])
            i = predecessors[i]
        if chain:
            yield chain[::-1]


def align_chain(
    chain: Sequence[Anchor], target: list[int], source: list[int], min_identity: float
) -> list[Alignment]:
    """Return the local alignments around a chain whose identity is at least ``min_identity``.

    The edit penalty is chosen so that an alignment's score is non-negative exactly when it meets
    the threshold. The gap between two anchors is aligned end to end and merged unless its cost
    exceeds the score of either side. The outer ends are then extended while the score improves,
    and further over mostly matching words, as far as the overall identity allows.
    """
    penalty = (
        round(min_identity / (1 - min_identity), 9)
        if min_identity < 1
        else len(target) + 1
    )

    def score(alignment: Alignment) -> float:
        return alignment.matches - penalty * alignment.edits

    stack: list[tuple[Alignment | None, Alignment]] = []
    for start, source_start, length in chain:
        # Anchors come from seed hashes, so compare the actual words to rule out collisions.
        if (
            target[start : start + length]
            != source[source_start : source_start + length]
        ):
            continue
        right = Alignment(
            start, start + length, source_start, source_start + length, length, 0
        )
        gap = _align_gap(stack[-1][1], right, target, source) if stack else None
        while gap and score(gap) + min(score(stack[-1][1]), score(right)) >= 0:
            previous_gap, left = stack.pop()
            gap, right = previous_gap, _merge_alignments(left, gap, right)
        stack.append((gap, right))

    alignments, last_end = [], 0
    for _, alignment in stack:
        if alignment.end > last_end:
            alignment = _extend_alignment(alignment, target, source, penalty, penalty)
            alignments.append(_extend_alignment(alignment, target, source, penalty, 1))
            last_end = alignments[-1].end
    return alignments


def _merge_alignments(*parts: Alignment) -> Alignment:
    matches = sum(part.matches for part in parts)
    edits = sum(part.edits for part in parts)
    first, last = parts[0], parts[-1]
    return Alignment(
        first.start, last.end, first.source_start, last.source_end, matches, edits
    )


def _align_gap(
    left: Alignment, right: Alignment, target: list[int], source: list[int]
) -> Alignment | None:
    """Align a gap with the fewest edits, or return None if it needs more than ``MAX_GAP_EDITS``."""
    length = right.start - left.end
    source_length = right.source_start - left.source_end
    spans = range(left.end, right.start), range(left.source_end, right.source_start)
    for edits, wavefront in zip(
        range(MAX_GAP_EDITS + 1), _iter_wavefronts(target, source, *spans)
    ):
        if wavefront.get(source_length - length) == length:
            matches = max(length, source_length) - edits
            source_span = left.source_end, right.source_start
            return Alignment(left.end, right.start, *source_span, matches, edits)
    return None


def _extend_alignment(
    alignment: Alignment,
    target: list[int],
    source: list[int],
    penalty: float,
    edit_cost: float,
) -> Alignment:
    """Extend both ends of an alignment, maximizing the score at ``edit_cost`` per edit.

    An extension is accepted only if the overall score at ``penalty`` per edit stays non-negative.
    """

    def may_resume(offset: int, span: range, source_span: range) -> bool:
        """Check whether a mismatch is soon followed by enough consecutive matches to outweigh it."""
        min_matches = int(edit_cost) + 1
        lookahead = slice(offset, offset + PATIENCE * min_matches + 1)
        target_words = [target[i] for i in span[lookahead]]
        source_words = [source[i] for i in source_span[lookahead]]
        return not set(_iter_ngrams(target_words, min_matches)).isdisjoint(
            _iter_ngrams(source_words, min_matches)
        )

    def find_best_extension(
        base_score: float, *spans: range
    ) -> tuple[int, int, int, int]:
        best, best_score = (0, 0, 0, 0), 0.0
        for edits, wavefront in zip(count(), _iter_wavefronts(target, source, *spans)):
            for diagonal, offset in wavefront.items():
                matches = offset + max(diagonal, 0) - edits
                score = matches - edit_cost * edits
                if score > best_score and base_score + matches >= penalty * edits:
                    best = (offset, offset + diagonal, matches, edits)
                    best_score = score
            if edits >= best[3] + PATIENCE or not (
                edits or may_resume(wavefront[0], *spans)
            ):
                break
        return best

    start, end, source_start, source_end, _, _ = alignment
    left_spans = range(start - 1, -1, -1), range(source_start - 1, -1, -1)
    right_spans = range(end, len(target)), range(source_end, len(source))
    base_score = alignment.matches - penalty * alignment.edits
    left_length, source_left_length, *left_counts = find_best_extension(
        base_score, *left_spans
    )
    right_length, source_right_length, *right_counts = find_best_extension(
        base_score + left_counts[0] - penalty * left_counts[1], *right_spans
    )
    return _merge_alignments(
        Alignment(
            start - left_length,
            start,
            source_start - source_left_length,
            source_start,
            *left_counts,
        ),
        alignment,
        Alignment(
            end,
            end + right_length,
            source_end,
            source_end + source_right_length,
            *right_counts,
        ),
    )


def _iter_ngrams(words: list[int], n: int) -> Iterator[tuple[int, ...]]:
    return zip(*[words[i:] for i in range(min(n, len(words) + 1))])


def _iter_wavefronts(
    target: list[int], source: list[int], span: range, source_span: range
) -> Iterator[dict[int, int]]:
    """Yield the furthest ``span`` offset on each diagonal for 0, 1, 2... edits (Ukkonen, 1985)."""
    wavefront = {0: 0}
    length = len(span)
    source_length = len(source_span)
    step = span.step
    start = span.start
    source_start = source_span.start
    stop = start + step * length
    source_stop = source_start + step * source_length
    while wavefront:
        for diagonal, offset in wavefront.items():
            pos = start + step * offset
            source_pos = source_start + step * (offset + diagonal)
            while (
                pos != stop
                and source_pos != source_stop
                and target[pos] == source[source_pos]
            ):
                pos, source_pos = pos + step, source_pos + step
                wavefront[diagonal] += 1
        yield wavefront
        previous_wavefront, wavefront = wavefront, {}
        for diagonal, offset in previous_wavefront.items():
            target_has_next = offset < length
            source_has_next = offset + diagonal < source_length
            if (
                target_has_next
                and source_has_next
                and wavefront.get(diagonal, -1) <= offset
            ):
                wavefront[diagonal] = offset + 1
            if target_has_next and wavefront.get(diagonal - 1, -1) <= offset:
                wavefront[diagonal - 1] = offset + 1
            if source_has_next and wavefront.get(diagonal + 1, -1) < offset:
                wavefront[diagonal + 1] = offset
