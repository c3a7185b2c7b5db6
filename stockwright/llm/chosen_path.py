"""Random trees for the chosen-path similarity join.

See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each node
samples 1 / threshold MinHash functions on average. For each one, a set descends to the child keyed
by its MinHash value. Two sets at the threshold therefore share one child per shared node on
average, while less similar sets diverge quickly. A set's nodes depend only on its signature.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from stockwright.llm.columnar import Ragged, mix64, concat_ranges

# Maximum false negative rate of signature screening for pairs at the threshold.
_SCREENING_MISS_RATE = 1e-4


@dataclass(frozen=True)
class Forest:
    """A forest with enough independent trees to reach the target `recall`.

    `recall` holds in the worst case: a pair exactly at `threshold` whose nodes stay large down
    to `max_depth`. Node sizes are checked every `stride` levels, and nearly all nodes are small at
    the first check; `recall_at(stride)` gives the much higher recall for pairs in those nodes. A
    node is small if at most `leaf_size` of its members still need to be compared.
    """

    threshold: float = 0.75
    recall: float = 0.95
    hashes: int = 128
    leaf_size: int = 256
    stride: int = 4
    max_depth: int = 16
    seed: int = 1

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1 - _SCREENING_MISS_RATE):
            raise ValueError("threshold must be in (0, 1] and recall in (0, 0.9999)")

    @cached_property
    def _agreement_odds(self) -> np.ndarray:
        """The binomial PMF of the number of matching MinHash values for a pair at the threshold."""
        p, n = self.threshold, self.hashes
        pmf = [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        return np.array(pmf)

    @cached_property
    def min_agreement(self) -> int:
        """The minimum number of matching MinHash values required to compare the full sets."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_odds), _SCREENING_MISS_RATE)
        )

    @cached_property
    def trees(self) -> int:
        num_trees = 1
        while self.recall_at(self.max_depth, num_trees) < self.recall:
            num_trees += 1
        return num_trees

    def recall_at(self, depth: int, num_trees: int | None = None) -> float:
        """Return the recall for pairs exactly at the threshold.

        This is the probability that such a pair shares a node at `depth` and passes screening.
        """
        min_children, extra_child_prob = divmod(1 / self.threshold, 1)
        agreement = np.linspace(0, 1, self.hashes + 1)
        miss_prob = np.zeros_like(agreement)
        for _ in range(depth):
            child_miss_prob = 1 - agreement * (1 - miss_prob)
            miss_prob = child_miss_prob**min_children * (
                1 - extra_child_prob + extra_child_prob * child_miss_prob
            )
        hit_prob = self._agreement_odds * (1 - miss_prob ** (num_trees or self.trees))
        return float(hit_prob[self.min_agreement :].sum())

    def _random(self, stream_id: int, count: int) -> np.ndarray:
        return np.random.SeedSequence([self.seed, stream_id]).generate_state(
            count, np.uint64
        )

    def signatures(self, sets: Ragged) -> np.ndarray:
        """Compute a MinHash signature for each set of hashes, keeping 16 bits per permutation."""
        tokens = (sets.values >> 32).astype(np.uint32)
        is_nonempty = sets.lengths > 0
        starts = sets.offsets[:-1][is_nonempty]
        permuted = np.empty_like(tokens)
        min_hashes = [
            np.minimum.reduceat(np.multiply(tokens, factor, out=permuted), starts)
            for factor in self._random(0, self.hashes).astype(np.uint32) | 1
        ]
        signatures = np.zeros((len(sets), self.hashes), np.uint16)
        signatures[is_nonempty] = np.stack(min_hashes, axis=1)
        return signatures

    def roots(self, num_sets: int) -> Ragged:
        """Return each set's starting nodes: the root of every tree."""
        nodes = np.tile(self._random(1, self.trees), num_sets)
        return Ragged.of_lengths(nodes, np.full(num_sets, self.trees))

    def descend(
        self, signatures: np.ndarray, nodes: Ragged
    ) -> tuple[np.ndarray, np.ndarray]:
        """Descend `stride` levels from each set's nodes; return (start indices, descendant IDs)."""
        set_indices, node_ids = nodes.owners, nodes.values
        start_indices = np.arange(len(node_ids))
        for _ in range(self.stride):
            fan_out = (1 / self.threshold + (node_ids & 0xFFFF) / 0x10000).astype(
                np.int64
            )
            start_indices = np.repeat(start_indices, fan_out)
            selections = mix64(
                np.repeat(node_ids, fan_out) + concat_ranges(1, fan_out).view(np.uint64)
            )
            min_hashes = signatures[
                set_indices[start_indices], selections % self.hashes
            ]
            node_ids = mix64(selections ^ min_hashes)
        return start_indices, node_ids
