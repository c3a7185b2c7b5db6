"""Parallel execution of a deterministic finite-state transducer over a long input.

The input is split into chunks that are processed in lockstep. Each chunk produces a transition map
from entry state to exit state, and a prefix scan that composes these maps gives the actual entry
state of every chunk. See Ladner and Fischer, "Parallel Prefix Computation" (1980). Each map covers
only the possible exit states of the previous chunk, so the cost does not depend on the
transducer's total number of states.
"""

from typing import Protocol

import numpy as np

from stockwright.llm.columnar import concat_ranges

CHUNK_SYMBOLS = 64


class Transducer(Protocol):
    """A transducer with initial state 0 and a padding symbol, `idle`, that never changes state."""

    idle: int

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and the output for each (state, symbol) pair."""


def transduce(
    transducer: Transducer, symbols: np.ndarray, reset_mask: np.ndarray
) -> np.ndarray:
    """Return the output for each symbol. `reset_mask` marks symbols known to lead to state 0."""
    if not len(symbols):
        return np.zeros(0, np.int16)
    lengths = np.diff(_find_chunk_boundaries(reset_mask))
    is_input = np.arange(lengths.max()) < lengths[:, None]
    chunks = np.full(is_input.shape, transducer.idle, symbols.dtype)
    chunks[is_input] = symbols

    # A lane packs (chunk index, entry state) into an int64. Iterate until no new lane is reachable.
    lanes = np.zeros(0, np.int64)
    successors = []
    outputs = []
    frontier = np.arange(len(chunks)) << 32
    while len(frontier):
        exit_states, emitted = _run(
            transducer, frontier & 0xFFFFFFFF, chunks[frontier >> 32]
        )
        reached = ((frontier >> 32) + 1) << 32 | exit_states
        lanes = np.r_[lanes, frontier]
        successors.append(reached)
        outputs.append(emitted)
        frontier = np.setdiff1d(
            reached[(exit_states > 0) & (reached >> 32 < len(chunks))], lanes
        )

    order = np.argsort(lanes)
    chunk_ids = lanes[order] >> 32
    lane_counts = np.bincount(lanes >> 32)
    columns = concat_ranges(0, lane_counts)
    targets = np.searchsorted(lanes[order], np.concatenate(successors)[order])
    transitions = np.zeros((len(chunks), lane_counts.max()), np.int64)
    transitions[chunk_ids, columns] = np.r_[columns, 0][targets]
    entry_columns = np.r_[0, compose_prefixes(transitions)[:-1, 0]]
    return np.concatenate(outputs)[order[columns == entry_columns[chunk_ids]]][is_input]


def compose_prefixes(transitions: np.ndarray) -> np.ndarray:
    """Return an inclusive prefix scan: row `i` composes transition maps 0 to `i` in order."""
    composed, stride = transitions.copy(), 1
    while stride < len(transitions):
        composed[stride:] = np.take_along_axis(
            composed[stride:], composed[:-stride], axis=1
        )
        stride *= 2
    return composed


def _find_chunk_boundaries(reset_mask: np.ndarray) -> np.ndarray:
    """Snap evenly spaced boundaries back to nearby resets, so most chunks have one entry state."""
    grid = np.arange(0, len(reset_mask), CHUNK_SYMBOLS)
    reset_offsets = np.r_[0, np.flatnonzero(reset_mask) + 1]
    nearest = reset_offsets[np.searchsorted(reset_offsets, grid, "right") - 1]
    return np.r_[
        np.where(grid - nearest < CHUNK_SYMBOLS // 2, nearest, grid), len(reset_mask)
    ]


def _run(
    transducer: Transducer, states: np.ndarray, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    symbols_by_step = np.ascontiguousarray(chunks.T)
    outputs = np.empty(symbols_by_step.shape, np.int16)
    for step, symbols in enumerate(symbols_by_step):
        states, outputs[step] = transducer.step(states, symbols)
    return states, outputs.T
