"""Spherical-cap filters from random product codes.

See Becker, Ducas, Gama and Laarhoven, "New directions in nearest neighbor searching" (2016). A
filter is a direction that matches unit vectors whose inner product with it is at least `cap`. A
code's directions are all concatenations of one short codeword per coordinate block, so a vector's
matching filters can be listed without scanning the rest.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from stockwright.llm.columnar import Ragged

_MIN_WIDTH = 24
_MAX_WORDS = 512
# Directions within a code share codewords, so their filters overlap. Many sparse codes therefore
# reach a given recall with fewer filters per vector than a few dense codes.
_FILTERS_PER_CODE = 0.25
_TRIAL_PAIRS = 2000
_TRIAL_CODES = 16
SKETCH_BITS = 128


@dataclass(frozen=True)
class CapFilters:
    """`codes` independent product codes, each with `words ** blocks` directions."""

    dimension: int
    blocks: int
    words: int
    cap: float
    codes: int
    seed: int

    @classmethod
    def design(
        cls,
        dimension: int,
        cap_fraction: float,
        threshold: float,
        recall: float,
        seed: int,
    ) -> "CapFilters":
        """Build filters that each cover `cap_fraction` of the sphere and together reach `recall`.

        The number of codes is calibrated on sample pairs with similarity exactly `threshold`.
        Decoding starts with a random rotation, so the calibration holds for any data.
        """
        cap_fraction = min(cap_fraction, 1 / 16)
        num_directions = _FILTERS_PER_CODE / cap_fraction
        blocks = max(2, math.ceil(math.log(num_directions, _MAX_WORDS)))
        words = math.ceil(num_directions ** (1 / blocks))
        trial = cls(dimension, blocks, words, 0.0, _TRIAL_CODES, seed)
        trial = replace(
            trial,
            dimension=trial.width,
            cap=_compute_cap_threshold(cap_fraction, trial.width),
        )
        left, right = map(
            trial.decode, _sample_pairs_at_cosine(threshold, trial.width, seed)
        )
        hits = np.intersect1d(
            *(side.owners * trial.size + side.values for side in (left, right))
        )
        hit_rate = len(np.unique(hits // trial.words**blocks)) / (
            _TRIAL_PAIRS * _TRIAL_CODES
        )
        codes = math.log(1 - recall) / math.log(1 - min(max(hit_rate, 1e-3), 0.9))
        return replace(trial, dimension=dimension, codes=math.ceil(codes))

    @property
    def width(self) -> int:
        """The dimension after padding to a multiple of the block count."""
        return -(-max(self.dimension, _MIN_WIDTH) // self.blocks) * self.blocks

    @property
    def size(self) -> int:
        return self.codes * self.words**self.blocks

    @cached_property
    def _rotation(self) -> np.ndarray:
        rng = np.random.default_rng([self.seed, 3])
        return np.linalg.qr(rng.normal(size=(self.width, self.dimension)))[0]

    def scores(self, unit_vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the inner products with each code's codewords, indexed by (block, vector, word).

        Vectors are randomly rotated once, then each code permutes the coordinates into new blocks.
        """
        rotated = self._rotation @ unit_vectors.T / math.sqrt(self.blocks)
        for code_index in range(self.codes):
            rng = np.random.default_rng([self.seed, 0, code_index])
            coordinates = rng.permutation(self.width).reshape(self.blocks, -1)
            codewords = l2_normalize(
                rng.normal(size=(self.blocks, self.words, coordinates.shape[1]))
            )
            yield rotated[coordinates].mT @ codewords.mT

    def decode(self, unit_vectors: np.ndarray) -> Ragged:
        """Return the IDs of all matching filters for each unit vector, in ascending order."""
        row_indices, filter_ids = [], []
        for code_index, scores in enumerate(self.scores(unit_vectors)):
            rows, directions = _list_decode(scores, self.cap)
            row_indices.append(rows)
            filter_ids.append(code_index * self.words**self.blocks + directions)
        row_indices = np.concatenate(row_indices)
        sorted_ids = np.concatenate(filter_ids)[np.argsort(row_indices, kind="stable")]
        return Ragged.of_lengths(
            sorted_ids, np.bincount(row_indices, minlength=len(unit_vectors))
        )

    def sketches(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Compute SimHash sketches from `SKETCH_BITS` random hyperplanes, packed into bytes."""
        planes = np.random.default_rng([self.seed, 1]).normal(
            size=(self.dimension, SKETCH_BITS)
        )
        return np.packbits(unit_vectors @ planes > 0, axis=1)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize non-zero vectors to unit length without intermediate overflow or underflow."""
    scaled = rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to roughly unit length, using a power of two to avoid rounding error."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


def max_hamming_distance(threshold: float, miss_rate: float) -> int:
    """Return the Hamming distance exceeded by at most `miss_rate` of pairs at the threshold."""
    flip_prob = math.acos(threshold) / math.pi
    pmf = [
        math.comb(SKETCH_BITS, k) * flip_prob**k * (1 - flip_prob) ** (SKETCH_BITS - k)
        for k in range(SKETCH_BITS + 1)
    ]
    return int(np.searchsorted(np.cumsum(pmf), 1 - miss_rate))


def _list_decode(scores: np.ndarray, cap: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the (vector, direction) pairs whose per-block scores sum to at least `cap`.

    `scores` is indexed by (block, vector, word). A prefix is extended only if the best remaining
    codewords would let it reach `cap`, so every visited prefix leads to a result.
    """
    max_scores = scores.max(axis=2)
    suffix_bounds = np.cumsum(max_scores[::-1], axis=0)[::-1] - max_scores
    rows = np.arange(scores.shape[1])
    directions = np.zeros(len(rows), np.int64)
    sums = np.zeros(len(rows))
    for block_scores, suffix_bound in zip(scores, suffix_bounds):
        extended = sums[:, None] + block_scores[rows]
        prefixes, words = np.nonzero(extended + suffix_bound[rows, None] >= cap)
        rows = rows[prefixes]
        sums = extended[prefixes, words]
        directions = directions[prefixes] * scores.shape[2] + words
    return rows, directions


def _compute_cap_threshold(cap_fraction: float, width: int) -> float:
    """Return the inner product threshold of a cap covering `cap_fraction` of the unit sphere."""
    heights = np.linspace(1, -1, 20_001)
    mass = np.cumsum((1 - heights**2) ** ((width - 3) / 2))
    return float(heights[np.searchsorted(mass, cap_fraction * mass[-1])])


def _sample_pairs_at_cosine(
    cosine: float, width: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    base, orthogonal = l2_normalize(
        np.random.default_rng([seed, 2]).normal(size=(2, _TRIAL_PAIRS, width))
    )
    orthogonal = l2_normalize(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )
    return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal
