"""Deterministic transducers for word-level BPE pre-tokenization and token counting."""

from collections.abc import Sequence
from enum import IntEnum
from itertools import pairwise

import numpy as np

# The pre-tokens that `PreTokenizerTransducer` matches. Whitespace is never part of a pre-token.
PIECE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

Kind = IntEnum("Kind", "SPACE DIGIT OTHER QUOTE LETTER STMD RV L E IDLE", start=0)
# Character classes needed to match the pattern's contractions.
CONTRACTION_KINDS = {
    "'": Kind.QUOTE,
    "stmd": Kind.STMD,
    "rv": Kind.RV,
    "l": Kind.L,
    "e": Kind.E,
}
# `PreTokenizerTransducer` flags: a pre-token or gap starts at the current or previous character.
CUT_HERE, CUT_BEFORE = 1, 2
# End-of-word marker, added to the last byte of a pre-token.
WORD_END = 256

_Place = IntEnum("_Place", "BETWEEN LETTERS OTHERS QUOTE WANTS_E WANTS_L", start=0)


def _split_step(state: _Place, kind: Kind) -> tuple[_Place, int]:
    if kind == Kind.IDLE:
        return state, 0
    if state in (_Place.WANTS_E, _Place.WANTS_L):
        if kind == (Kind.E if state == _Place.WANTS_E else Kind.L):
            return _Place.BETWEEN, 0
        # Not a contraction: the letter after the apostrophe started a regular word.
        state, split_flags = _split_step(_Place.LETTERS, kind)
        return state, split_flags | CUT_BEFORE
    after_quote = {
        Kind.STMD: _Place.BETWEEN,
        Kind.RV: _Place.WANTS_E,
        Kind.L: _Place.WANTS_L,
    }
    if state == _Place.QUOTE and kind in after_quote:
        return after_quote[kind], 0
    if kind >= Kind.LETTER:
        return _Place.LETTERS, 0 if state == _Place.LETTERS else CUT_HERE
    if kind in (Kind.SPACE, Kind.DIGIT):
        return _Place.BETWEEN, CUT_HERE
    if state in (_Place.OTHERS, _Place.QUOTE):
        return _Place.OTHERS, 0
    return _Place.QUOTE if kind == Kind.QUOTE else _Place.OTHERS, CUT_HERE


class PreTokenizerTransducer:
    """Reads each character's `Kind` and flags where the `PIECE_PATTERN` pre-tokens start."""

    idle = Kind.IDLE

    def __init__(self):
        transitions = [_split_step(state, kind) for state in _Place for kind in Kind]
        self._places, self._cuts = np.array(transitions).T.copy()

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        transitions = states * len(Kind) + symbols
        return self._places.take(transitions), self._cuts.take(transitions)


class TokenCountTransducer:
    """Reads pre-token bytes and outputs the number of tokens emitted by each transition.

    A state is the suffix of the current pre-token whose tokenization may still change. Tokens are
    emitted once no continuation can change them, and the rest are flushed at `WORD_END`. The full
    automaton would be huge, so transitions are compiled lazily and cached in a lookup table.
    In strings, each symbol is represented as `chr(symbol)`.
    """

    idle = 2 * WORD_END

    def __init__(self, merges: Sequence[tuple[str, str]]):
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        tokens = [left + right for left, right in merges]
        self._beginnings = {
            token[:end] for token in tokens for end in range(1, len(token))
        }
        self.forget()

    def __len__(self) -> int:
        return len(self._table)

    def forget(self) -> None:
        """Clear the cache of compiled transitions."""
        self._pending, self._states = [""], {"": 0}
        self._known_ends: dict[str, int] = {}
        self._table = _IntHashTable()

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        transitions = states << 10 | symbols
        entries = self._table.get(transitions)
        if len(cache_misses := np.flatnonzero(entries < 0)):
            new_keys, inverse = np.unique(
                transitions[cache_misses], return_inverse=True
            )
            compiled = np.array(
                [self._compile(key >> 10, key & 0x3FF) for key in new_keys.tolist()]
            )
            self._table.put(new_keys, compiled)
            entries[cache_misses] = compiled[inverse]
        return entries >> 16, entries & 0xFFFF

    def _compile(self, state: int, symbol: int) -> int:
        if symbol == self.idle:
            return state << 16
        word = self._pending[state] + chr(symbol)
        stable_ends = self._token_ends(word)
        # A token extending past the word can only start where the remaining suffix is a token
        # prefix. The tokens before a token boundary depend only on the text before that boundary.
        for start in range(len(word)):
            if stable_ends and word[start:] in self._beginnings:
                stable_ends &= self._token_ends(word[:start])
        pending = word[stable_ends.bit_length() :]
        if pending not in self._states:
            self._states[pending] = len(self._pending)
            self._pending.append(pending)
        return self._states[pending] << 16 | stable_ends.bit_count()

    def _token_ends(self, word: str) -> int:
        """Return a bitmask of the positions where the word's BPE tokens end."""
        if word not in self._known_ends:
            tokens = list(word)
            no_merge_rank = len(self._ranks)
            while ranks := [
                self._ranks.get(pair, no_merge_rank) for pair in pairwise(tokens)
            ]:
                if (min_rank := min(ranks)) == no_merge_rank:
                    break
                merge_index = ranks.index(min_rank)
                tokens[merge_index] += tokens.pop(merge_index + 1)
            end_mask = 0
            for token in reversed(tokens):
                end_mask = (end_mask << 1 | 1) << len(token) - 1
            self._known_ends[word] = end_mask
        return self._known_ends[word]


class _IntHashTable:
    """A hash table of non-negative integers with vectorized lookups and inserts."""

    def __init__(self, bits: int = 12):
        self._bits, self._size = bits, 0
        self._keys, self._values = np.full((2, 1 << bits), -1)

    def __len__(self) -> int:
        return self._size

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or -1 if the key is missing."""
        return self._values.take(self._slots(keys))

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. Keys must be distinct and not already in the table."""
        if 3 * (self._size + len(keys)) > len(self._keys):
            occupied = self._keys >= 0
            keys = np.r_[self._keys[occupied], keys]
            values = np.r_[self._values[occupied], values]
            self._bits, self._size = (3 * len(keys)).bit_length(), 0
            self._keys, self._values = np.full((2, 1 << self._bits), -1)
        self._size += len(keys)
        while len(keys):
            slots = self._slots(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot by linear probing, or the first empty slot if the key is missing."""
        slot_mask = len(self._keys) - 1
        slots = keys * 0x2545F4914F6CDD1D >> 64 - self._bits & slot_mask
        stored_keys = self._keys.take(slots)
        collisions = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(collisions):
            slots[collisions] = slots[collisions] + 1 & slot_mask
            stored_keys = self._keys[slots[collisions]]
            collisions = collisions[
                (stored_keys != keys[collisions]) & (stored_keys >= 0)
            ]
        return slots
