"""Vectorized byte-pair encoding (BPE) that applies merges to a batch of words in rank order.

A standard encoder repeatedly scans each word for its best pair. This one keeps an inverted index
of each pair's positions across all words. Every merge is applied once, at all of its positions,
and only the two pairs adjacent to each position are reindexed.
"""

import heapq
from collections.abc import Mapping
from itertools import pairwise

import numpy as np

from stockwright.llm.columnar import Ragged

# Placeholder token for positions consumed by a merge and for the position past the last word.
_SENTINEL = -1


class Merges:
    """BPE merge rules derived from a vocabulary in which each token's id is its rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._parts = {
            rank: _find_merge_pair(token, ranks)
            for token, rank in ranks.items()
            if len(token) > 1
        }
        pairs = np.array(list(self._parts.values()), np.int64).reshape(-1, 2)
        keys = np.r_[_pair_keys(*pairs.T), np.iinfo(np.int64).max]
        order = np.argsort(keys)
        self._keys, self._ranks = (
            keys[order],
            np.array([*self._parts, _SENTINEL])[order],
        )

    def replay(self, words: Ragged) -> Ragged:
        """Encode the bytes of each word into token ids."""
        sentinel_pos = len(words.values)
        tokens = np.r_[self._byte_tokens[words.values], np.int32(_SENTINEL)]
        prev_pos = np.arange(-1, sentinel_pos, dtype=np.int32)
        next_pos = prev_pos + 2
        prev_pos[words.offsets] = next_pos[words.offsets - 1] = next_pos[
            sentinel_pos
        ] = sentinel_pos
        positions_by_rank: dict[int, list[np.ndarray]] = {}
        rank_heap: list[int] = []

        def index_pairs(positions: np.ndarray) -> None:
            keys = _pair_keys(tokens[positions], tokens[next_pos[positions]])
            slots = np.searchsorted(self._keys, keys)
            has_merge = self._keys[slots] == keys
            order = np.argsort(slots[has_merge])
            ranks = self._ranks[slots[has_merge][order]]
            positions = positions[has_merge][order]
            starts = np.flatnonzero(np.diff(ranks, prepend=_SENTINEL)).tolist()
            for rank, (start, end) in zip(
                ranks[starts].tolist(), pairwise([*starts, len(ranks)])
            ):
                if rank not in positions_by_rank:
                    heapq.heappush(rank_heap, rank)
                positions_by_rank.setdefault(rank, []).append(positions[start:end])

        index_pairs(np.arange(sentinel_pos, dtype=np.int32))
        while rank_heap:
            rank = heapq.heappop(rank_heap)
            left, right = self._parts[rank]
            left_pos = np.concatenate(positions_by_rank.pop(rank))
            left_pos = left_pos[
                (tokens[left_pos] == left) & (tokens[next_pos[left_pos]] == right)
            ]
            if not len(left_pos):
                continue
            if left == right:
                left_pos = _drop_overlaps(np.sort(left_pos), next_pos)
            right_pos = next_pos[left_pos]
            tokens[left_pos], tokens[right_pos] = rank, _SENTINEL
            next_pos[left_pos] = next_pos[right_pos]
            prev_pos[next_pos[left_pos]] = left_pos
            predecessors = prev_pos[left_pos]
            index_pairs(
                np.concatenate([predecessors[tokens[predecessors] != rank], left_pos])
            )
        return Ragged(tokens[:-1], words.offsets).where(tokens[:-1] != _SENTINEL)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlaps(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of identical tokens, starting with the leftmost."""
    indices = np.arange(len(positions))
    continues_run = np.r_[False, next_pos[positions[:-1]] == positions[1:]]
    run_starts = np.maximum.accumulate(np.where(continues_run, 0, indices))
    return positions[(indices - run_starts) % 2 == 0]


def _find_merge_pair(token: bytes, ranks: Mapping[bytes, int]) -> tuple[int, int]:
    """Find the only pair that can form `token` by applying all lower-ranked merges to its bytes."""
    token_rank = ranks[token]
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, i = min(
            (ranks.get(a + b, token_rank), i)
            for i, (a, b) in enumerate(pairwise(parts))
        )
        if rank >= token_rank:
            raise ValueError(
                f"token {token_rank} is not a merge of two tokens of lower rank"
            )
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return ranks[parts[0]], ranks[parts[1]]
