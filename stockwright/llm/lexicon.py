"""A cache of word encodings, so that each distinct word is encoded only once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockwright.llm.columnar import Ragged, concat_by_offsets

# Token ids are stored as raw bytes of this dtype, which training loaders can memory-map directly.
ID_TYPE = np.dtype("<u4")
# Lookup time is proportional to the cache size, so use large batches to amortize it.
LOOKUP_BYTES = 1 << 24

Encoder = Callable[[pa.Array], pa.Array]


class Lexicon:
    """A caching word-level encoder. Evicts the newest entries once it exceeds `max_bytes`."""

    def __init__(self, max_bytes: int = 1 << 25):
        self._max_bytes = max_bytes
        self._words = self._ids = pa.array([], pa.binary())

    def encode(
        self, texts: Ragged, is_word_start: np.ndarray, encoder: Encoder
    ) -> pa.Array:
        """Return each text's token ids, starting a word at each byte marked in `is_word_start`."""
        is_word_start[texts.offsets[:-1][texts.lengths > 0]] = True
        starts = np.flatnonzero(is_word_start)
        words = Ragged(texts.values, np.r_[starts, len(texts.values)]).to_binary()
        words = words.dictionary_encode()
        token_ids = self._look_up(words.dictionary, encoder).take(words.indices)
        return concat_by_offsets(token_ids, np.searchsorted(starts, texts.offsets))

    def _look_up(self, unique_words: pa.Array, encoder: Encoder) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        # Building the hash table on the queried words is cheaper than on the whole cache.
        query_indices = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[query_indices[query_indices >= 0]] = np.flatnonzero(
            query_indices >= 0
        )
        if len(misses := unique_words.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
            self._ids = pa.concat_arrays([self._ids, encoder(misses)])
            self._words = pa.concat_arrays([self._words, misses])
        return self._ids.take(cache_indices)
