"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

Each filter is a direction and matches the vectors whose cosine similarity to it reaches a fixed
threshold, the cap height. The directions are all combinations of one short codeword per block of
coordinates. There are millions, but each cosine is a sum over the blocks, so a vector's matching
filters can be enumerated from a few thousand block scores.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from indexloom.llm.arrays import Ragged

DIMENSIONS = 64
_TRIAL_PAIRS = 2000


@dataclass(frozen=True)
class CapFilters:
    """A filter family defined by a product code, a cap height and a number of random rotations."""

    codewords: np.ndarray
    height: float
    rotations: int
    seed: int

    @classmethod
    def design(
        cls,
        min_cosine: float,
        miss_rate: float,
        blocks: int = 2,
        block_words: int = 2048,
        seed: int = 0,
    ) -> "CapFilters":
        """Build filters with a false-negative rate of ``miss_rate`` for pairs at ``min_cosine``.

        The height is set so that half of all vectors match a filter in each rotation. Rotations are
        random, so the collision probability depends only on a pair's angle, and sampled pairs give
        the number of rotations needed. Increasing ``blocks`` or ``block_words`` yields more
        filters, each with fewer false positives.
        """
        rng = np.random.default_rng(seed)
        codewords = l2_normalize(
            rng.normal(size=(blocks, block_words, DIMENSIONS // blocks))
        )
        code = cls((codewords / math.sqrt(blocks)).astype(np.float32), 0.0, 1, seed)
        first, orthogonal = l2_normalize(rng.normal(size=(2, _TRIAL_PAIRS, DIMENSIONS)))
        orthogonal = l2_normalize(
            orthogonal - first * np.vecdot(orthogonal, first)[:, None]
        )
        second = min_cosine * first + math.sqrt(1 - min_cosine**2) * orthogonal

        code = replace(
            code, height=float(np.median(code._scores(first).max(axis=2).sum(axis=0)))
        )
        decoded = (code.list_decode(points) for points in (first, second))
        collisions = np.intersect1d(
            *(hits.values * _TRIAL_PAIRS + hits.owners for hits in decoded)
        )
        collision_rate = len(np.unique(collisions % _TRIAL_PAIRS)) / _TRIAL_PAIRS
        if collision_rate < 0.01:
            raise ValueError(f"A cosine of {min_cosine} needs a code with fewer words.")
        return replace(
            code, rotations=math.ceil(math.log(miss_rate) / math.log1p(-collision_rate))
        )

    def frames(self, dimensions: int) -> np.ndarray:
        """Return one random projection into code space per rotation, roughly preserving angles."""
        rng = np.random.default_rng([self.seed, dimensions])
        shape = (
            self.rotations,
            max(dimensions, DIMENSIONS),
            min(dimensions, DIMENSIONS),
        )
        projections = np.linalg.qr(rng.normal(size=shape)).Q
        return projections if dimensions >= DIMENSIONS else projections.mT

    def passed(
        self, vectors: np.ndarray, projections: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of vector indices and filter ids, with one entry per match."""
        decoded = [
            self.list_decode(l2_normalize(vectors @ matrix)) for matrix in projections
        ]
        filter_ids = [
            hits.values * self.rotations + i for i, hits in enumerate(decoded)
        ]
        return np.concatenate([hits.owners for hits in decoded]), np.concatenate(
            filter_ids
        )

    def list_decode(self, points: np.ndarray) -> Ragged:
        """Return all directions within the cap of each unit vector in code space.

        Candidates are extended block by block and pruned as soon as they cannot reach the cap
        height, even with the best codewords of the remaining blocks.
        """
        scores = self._scores(points)
        max_scores = scores.max(axis=2)
        initial_slack = max_scores.sum(axis=0) - self.height
        point_ids, slack = np.arange(len(points)), initial_slack
        directions = np.zeros(len(points), np.int64)
        for block, block_max in zip(scores, max_scores):
            is_candidate = block >= (block_max - initial_slack)[:, None]
            rows, word_ids = np.divmod(np.flatnonzero(is_candidate), block.shape[1])
            candidates = Ragged(
                word_ids, np.bincount(rows, minlength=len(points))
            ).take(point_ids)
            parents = candidates.owners
            point_ids = point_ids[parents]
            slack = slack[parents] - (
                block_max[point_ids] - block[point_ids, candidates.values]
            )
            directions = directions[parents] * block.shape[1] + candidates.values
            point_ids, directions, slack = (
                x[slack >= 0] for x in (point_ids, directions, slack)
            )
        return Ragged(directions, np.bincount(point_ids, minlength=len(points)))

    def _scores(self, points: np.ndarray) -> np.ndarray:
        """Return each codeword's cosine contribution, indexed by (block, point, codeword)."""
        subvectors = points.astype(np.float32).reshape(
            len(points), len(self.codewords), -1
        )
        return subvectors.swapaxes(0, 1) @ self.codewords.mT


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize non-zero vectors to unit length, prescaling to avoid overflow when squaring."""
    scaled = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)
