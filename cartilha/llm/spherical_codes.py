"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a vector passes it if their inner product exceeds the cap height. A
code's directions are all concatenations of one codeword from each of a few small random codebooks.
There are millions of directions, but inner products are additive across blocks, so list decoding
finds the few that a vector passes without enumerating the rest.
"""

import math
from typing import NamedTuple

import numpy as np

from cartilha.llm.arrays import mix64

# Total dimensions split across a code's blocks, independent of the input dimension.
CODE_DIMENSION = 64
MAX_CODEWORDS = 256
FILTERS_PER_CODE = 3.0
# Expected number of unrelated vectors per filter. Kept low so that most filters produce no pairs.
OCCUPANCY = 0.05
TRIAL_PAIRS = 1000
TRIAL_CODES = 4


class ProductCodes(NamedTuple):
    """A set of ``codes`` independent codes, each with ``blocks`` codebooks of size ``codewords``."""

    blocks: int
    codewords: int
    height: float
    codes: int
    seed: int

    def filters(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and the IDs of the filters they pass. IDs differ by input dimension."""
        rows, filter_ids = zip(
            *(self.decode(vectors, code) for code in range(self.codes))
        )
        return np.concatenate(rows), np.concatenate(filter_ids)

    def decode(self, vectors: np.ndarray, code: int) -> tuple[np.ndarray, np.ndarray]:
        rows, directions = list_decode(self.block_scores(vectors, code), self.height)
        salt = np.uint64(vectors.shape[1] << 32 | code)
        return rows, mix64(mix64(directions + np.uint64(1)) + salt).view(np.int64)

    def block_scores(self, vectors: np.ndarray, code: int) -> np.ndarray:
        """Randomly project onto the sphere; return inner products by block, vector and codeword."""
        rng = np.random.default_rng([self.seed, code])
        block_dim = CODE_DIMENSION // self.blocks
        codebooks = rng.normal(size=(self.blocks, block_dim, self.codewords))
        codebooks /= np.linalg.norm(codebooks, axis=1, keepdims=True) * math.sqrt(
            self.blocks
        )
        # Orthonormalize: stretching some directions would concentrate unrelated vectors in their caps.
        projection = orthonormalize(
            rng.normal(size=(vectors.shape[1], self.blocks * block_dim))
        )
        projected = l2_normalize(vectors @ projection).reshape(
            len(vectors), self.blocks, block_dim
        )
        return projected.swapaxes(0, 1) @ codebooks


def plan_codes(
    num_vectors: int, threshold: float, recall: float, seed: int
) -> ProductCodes:
    """Choose codes so that a pair at the threshold shares a filter with probability ``recall``.

    Caps shrink as the table grows, to keep random collisions per vector constant. Per-code recall
    is estimated on synthetic pairs; the random projection makes it independent of the data.
    """
    cap_fraction = OCCUPANCY / max(num_vectors, 1)
    num_directions = FILTERS_PER_CODE / cap_fraction
    num_blocks = max(math.ceil(math.log(num_directions, MAX_CODEWORDS)), 2)
    height = compute_cap_height(cap_fraction, CODE_DIMENSION // num_blocks * num_blocks)
    trial = ProductCodes(
        num_blocks,
        math.ceil(num_directions ** (1 / num_blocks)),
        height,
        TRIAL_CODES,
        seed,
    )

    left, orthogonal = np.random.default_rng(seed).normal(size=(2, TRIAL_PAIRS, 128))
    left = l2_normalize(left)
    orthogonal = l2_normalize(
        orthogonal - left * (left * orthogonal).sum(1, keepdims=True)
    )
    right = threshold * left + math.sqrt(1 - threshold**2) * orthogonal
    num_hits = 0
    for code in range(TRIAL_CODES):
        left_filters, right_filters = (
            set(zip(*trial.decode(side, code))) for side in (left, right)
        )
        num_hits += len({row for row, _ in left_filters & right_filters})
    miss_rate = 1 - (num_hits + 1) / (TRIAL_PAIRS * TRIAL_CODES + 2)
    return trial._replace(codes=math.ceil(math.log(1 - recall, miss_rate)))


def list_decode(scores: np.ndarray, height: float) -> tuple[np.ndarray, np.ndarray]:
    """Return every row and direction (one codeword per block) scoring at least ``height`` in total.

    A prefix is pruned once even the best scores of the remaining blocks cannot reach ``height``.
    """
    _, num_vectors, num_codewords = scores.shape
    max_scores = scores.max(2)
    upper_bounds = max_scores[::-1].cumsum(0)[::-1] - max_scores
    rows = np.arange(num_vectors)
    partial_sums = np.zeros(num_vectors)
    directions = np.zeros(num_vectors, np.uint64)
    for block, max_remaining in zip(scores, upper_bounds):
        parent, codeword = np.nonzero(
            block[rows] >= (height - partial_sums - max_remaining[rows])[:, None]
        )
        rows = rows[parent]
        partial_sums = partial_sums[parent] + block[rows, codeword]
        directions = directions[parent] * np.uint64(num_codewords) + codeword.astype(
            np.uint64
        )
    return rows, directions


def compute_cap_height(cap_fraction: float, dimension: int) -> float:
    """Return the inner-product threshold of a cap covering ``cap_fraction`` of the unit sphere."""
    heights = np.linspace(1, -1, 20_001)
    area = np.cumsum((1 - heights**2) ** ((dimension - 3) / 2))
    return float(np.interp(cap_fraction, area / area[-1], heights))


def orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Orthonormalize the columns of a matrix, or its rows if it has fewer rows than columns."""
    return (
        np.linalg.qr(matrix).Q
        if len(matrix) >= len(matrix.T)
        else orthonormalize(matrix.T).T
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
