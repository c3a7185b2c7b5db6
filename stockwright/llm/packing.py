"""Pack tokenized documents into training sequences using bounded-space online bin packing.

Each partition keeps a fixed number of windows (bins) open. Each document chunk goes into the
best-fitting open window. If none fits, the fullest is emitted and a new one is opened. Windows
still open at the end are the leftovers, which are merged across partitions. Only leftovers are
shuffled. See Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First".
"""

import bisect
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from stockwright.llm.columnar import Ragged, slices
from stockwright.llm.lexicon import ID_TYPE, LOOKUP_BYTES, Lexicon
from stockwright.sources.scratch import materialize

_PLACEMENT_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in ("id", "start", "length", "doc_tokens")),
        ("ids", pa.binary()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("leftover", pa.bool_()),
    ]
)
# A sequence id is the partition id followed by a counter of this many bits. The upper half of the
# counter's range is reserved for the merge group (`lot`) of leftovers with the same id.
_COUNTER_BITS = 33
_ENCODE_BATCH_BYTES = 1 << 14


@dataclass(order=True)
class PackingWindow:
    """A sequence being packed, with its remaining capacity and its (chunk, offset) pairs."""

    room: int
    sequence_id: int
    pieces: list[tuple[object, int]] = field(default_factory=list, compare=False)


class BestFitPacker:
    """Best-fit bin packer that keeps at most `limit` windows open, sorted fullest first."""

    def __init__(self, capacity: int, limit: int, first_id: int):
        self.open: list[PackingWindow] = []
        self._capacity = capacity
        self._limit = limit
        self._ids = count(first_id)

    def place(self, chunk: object, length: int) -> list[PackingWindow]:
        """Add a chunk to the best-fitting window and return any window closed as a result."""
        best_index = bisect.bisect_left(
            self.open, length, key=lambda window: window.room
        )
        fits = best_index < len(self.open)
        window = (
            self.open.pop(best_index)
            if fits
            else PackingWindow(self._capacity, next(self._ids))
        )
        window.pieces.append((chunk, self._capacity - window.room))
        window.room -= length
        if not window.room:
            return [window]
        closed = [self.open.pop(0)] if len(self.open) == self._limit else []
        bisect.insort(self.open, window)
        return closed


class TextEncoder:
    """Encode texts into token ids using a `tokenizers` file, without adding special tokens."""

    def __init__(self, tokenizer_file: str | Path):
        self._tokenizer = Tokenizer.from_file(str(tokenizer_file))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Models with an end-of-word suffix drop whitespace, so words can be encoded independently.
        self._is_word_level = bool(
            getattr(self._tokenizer.model, "end_of_word_suffix", None)
        )
        if self._is_word_level:
            self._lexicon = Lexicon()
            pre_tokens = self._tokenizer.pre_tokenizer.pre_tokenize_str("a.a,")
            self._splits_off_stops = len(pre_tokens) == 4
            self._tokenizer.add_special_tokens(["\n"])

    def __call__(self, texts: pa.Array) -> pa.Array:
        if not self._is_word_level:
            return self._encode(texts.fill_null("").to_pylist()).to_binary()
        data = Ragged.of_bytes(texts)
        is_word_start = (data.values == ord(" ")) | (data.values == ord("\n"))
        normalized = np.where(is_word_start, np.uint8(ord(" ")), data.values)
        if self._splits_off_stops:
            punct_pos = np.flatnonzero(
                (normalized == ord(".")) | (normalized == ord(","))
            )
            is_word_start[punct_pos] = (normalized[punct_pos - 1] >= ord("a")) & (
                normalized[punct_pos - 1] <= ord("z")
            )
        return self._lexicon.encode(
            Ragged(normalized, data.offsets), is_word_start, self._encode_words
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, delimited by newlines, which never occur within a word."""
        batches = slices(words.cast(pa.string()), _ENCODE_BATCH_BYTES)
        joined_batches = (["\n".join([*batch.to_pylist(), ""])] for batch in batches)
        ids = np.concatenate([self._encode(texts).values for texts in joined_batches])
        is_newline = ids == self._tokenizer.token_to_id("\n")
        return (
            Ragged(ids, np.r_[0, np.flatnonzero(is_newline) + 1])
            .where(~is_newline)
            .to_binary()
        )

    def _encode(self, texts: list[str]) -> Ragged:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        rows = [encoding.ids for encoding in encoded]
        ids = np.fromiter(chain.from_iterable(rows), ID_TYPE)
        return Ragged.of_lengths(ids, list(map(len, rows)))


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    eos_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    open_windows: int = 256,
    merge_windows: int = 256,
    store_as: Callable[[Column], Column] = lambda ids: ids,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per chunk.

    The output columns are the integer id, start, length, doc_tokens, ids, sequence_id and offset.

    Each text is tokenized in full and terminated with `eos_id`. A document is split only if it
    exceeds `capacity`, into full sequences and a remainder. A sequence's chunks are contiguous from
    offset 0. ids holds little-endian unsigned 32-bit integers, transformed by `store_as` before
    they are written. Leftovers are repacked, longest chunk first, in groups that fill about
    `merge_windows` windows.

    A null text is treated as empty and produces only `eos_id`. Duplicate rows and rows with a null
    id are packed normally. Ties between windows go to the oldest. Other columns are ignored, and
    empty input returns an empty result. The layout depends on the partitioning of `docs`.
    """
    if min(capacity, open_windows, merge_windows) < 1:
        raise ValueError("capacity, open_windows and merge_windows must be at least 1")
    encoder = docs.sparkSession.sparkContext.broadcast(TextEncoder(tokenizer_file))
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(
            capacity, open_windows, TaskContext.get().partitionId() << _COUNTER_BITS
        )
        for batch in batches:
            encoded = (
                encoder.value(texts) for texts in slices(batch["text"], LOOKUP_BYTES)
            )
            documents = chain.from_iterable(part.to_pylist() for part in encoded)
            closed = []
            for doc_id, ids in zip(batch["id"].to_pylist(), documents):
                for chunk in _split_document(doc_id, ids + eos_bytes, capacity):
                    closed += packer.place(chunk, chunk["length"])
            yield pa.RecordBatch.from_pylist(
                _rows(closed, leftover=False), _PLACEMENT_SCHEMA
            )
        yield pa.RecordBatch.from_pylist(
            _rows(packer.open, leftover=True), _PLACEMENT_SCHEMA
        )

    def merge_leftovers(key: tuple, chunks: pa.Table) -> pa.Table:
        first_id = (key[0].as_py() << _COUNTER_BITS) + (1 << _COUNTER_BITS - 1)
        packer = BestFitPacker(capacity, len(chunks), first_id)
        order = [
            ("length", "descending"),
            ("sequence_id", "ascending"),
            ("offset", "ascending"),
        ]
        rows = chunks.sort_by(order).to_pylist()
        closed = [window for row in rows for window in packer.place(row, row["length"])]
        return pa.Table.from_pylist(_rows(closed + packer.open), chunks.schema)

    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")
    )
    packed = texts.mapInArrow(pack_partition, from_arrow_schema(_PLACEMENT_SCHEMA))
    packed = materialize(packed.withColumn("ids", store_as(F.col("ids"))))
    leftovers = packed.where("leftover")
    num_groups = 1 + (leftovers.agg(F.sum("length")).first()[0] or 0) // (
        capacity * merge_windows
    )
    bucketed = leftovers.withColumn(
        "lot", F.pmod(F.xxhash64("sequence_id"), F.lit(num_groups))
    )
    merged = (
        bucketed.groupBy("lot")
        .applyInArrow(merge_leftovers, bucketed.schema)
        .drop("lot")
    )
    chunks = packed.where("NOT leftover").unionByName(merged)
    return chunks.drop("leftover").withColumnRenamed("id", id_col)


def assemble_sequences(
    chunks: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks into one (sequence_id, n_tokens, ids) row per sequence.

    Each sequence is padded to `capacity` unless its length is a power of two.
    """
    ordered_ids = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.aggregate(ordered_ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
    )
    padding = F.lit(np.array([pad_id], ID_TYPE).tobytes())
    padded = F.rpad("ids", capacity * ID_TYPE.itemsize, padding)
    is_power_of_two = F.bit_count("n_tokens") == 1
    return sequences.withColumn(
        "ids", F.when(is_power_of_two, F.col("ids")).otherwise(padded)
    )


def _split_document(doc_id: int | None, ids: bytes, capacity: int) -> Iterator[dict]:
    bytes_per_token = ID_TYPE.itemsize
    n_tokens = len(ids) // bytes_per_token
    for start in range(0, n_tokens, capacity):
        length = min(capacity, n_tokens - start)
        chunk = ids[bytes_per_token * start : bytes_per_token * (start + length)]
        yield {
            "id": doc_id,
            "start": start,
            "length": length,
            "doc_tokens": n_tokens,
            "ids": chunk,
        }


def _rows(windows: list[PackingWindow], **extra_fields) -> list[dict]:
    return [
        chunk | extra_fields | {"sequence_id": window.sequence_id, "offset": offset}
        for window in windows
        for chunk, offset in window.pieces
    ]
