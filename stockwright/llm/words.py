"""Vectorized 64-bit hashing of words and word shingles over batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockwright.llm.columnar import Ragged, byte_windows, mix64, concat_ranges

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Spans:
    """Byte spans in a batch of texts, stored as start offsets (grouped by text) and sizes."""

    data: np.ndarray
    starts: Ragged
    sizes: np.ndarray

    @classmethod
    def between(cls, texts: Ragged, is_separator: np.ndarray) -> "Spans":
        """Split each text into maximal spans of non-separator bytes."""
        in_span = ~is_separator
        is_boundary = np.ones(len(in_span) + 1, bool)
        is_boundary[1:-1] = in_span[1:] != in_span[:-1]
        is_boundary[texts.offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & in_span)
        sizes = np.flatnonzero(is_boundary[1:] & in_span) + 1 - starts
        return cls(
            texts.values, Ragged(starts, np.searchsorted(starts, texts.offsets)), sizes
        )

    def hashes(self) -> Ragged:
        """Hash the full contents of each span in 8-byte chunks."""
        counts = (self.sizes + 7) // 8
        chunk_offsets = 8 * concat_ranges(0, counts)
        remaining = np.repeat(self.sizes, counts) - chunk_offsets
        chunks = byte_windows(self.data)[
            np.repeat(self.starts.values, counts) + chunk_offsets
        ]
        chunks = mix64(
            chunks & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        ) + remaining.view(np.uint64)
        by_span = Ragged.of_lengths(mix64(chunks), counts)
        return Ragged(
            by_span.reduce(np.add, by_span.values, np.uint64), self.starts.offsets
        )


def word_spans(texts: Ragged) -> Spans:
    """Split texts into word spans on ASCII spaces, tabs, line breaks and form feeds."""
    data = texts.values
    return Spans.between(texts, (data == 0x20) | ((data >= 0x09) & (data <= 0x0D)))


def hash_shingles(words: Ragged, width: int) -> Ragged:
    """Hash each `width`-word shingle. A non-empty text with fewer words yields one shingle."""
    lengths = words.lengths
    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    # Zero padding between rows fills short shingles and stops shingles from spanning rows.
    starts = words.offsets[:-1] + width * np.arange(len(words))
    size = len(words.values) + width * len(words)
    padded = np.zeros(size + width, np.uint64)
    padded[concat_ranges(starts, lengths)] = words.values
    rolling_hashes = np.zeros(size, np.uint64)
    for offset in range(width):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += padded[offset : offset + size]
    return Ragged.of_lengths(
        mix64(rolling_hashes[concat_ranges(starts, counts)]), counts
    )


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted, distinct shingle hashes of each text after ASCII lowercasing."""
    lowercased = Ragged.of_bytes(pc.ascii_lower(texts))
    return hash_shingles(word_spans(lowercased).hashes(), width).distinct()
