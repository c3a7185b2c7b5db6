"""Byte-level BPE encoding and decoding from a merge ranks file.

Each task collects the distinct words in its partition, applies the merges to all uncached words
in one batch, and assembles its documents from the result. No text or tokens are shuffled.
"""

import base64
import re
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from stockwright.llm.columnar import (
    Ragged,
    concat_by_offsets,
    map_slices,
    lengths_to_offsets,
    slices,
    make_struct_array,
)
from stockwright.llm.frames import with_struct_fields
from stockwright.llm.lexicon import ID_TYPE, LOOKUP_BYTES, Lexicon
from stockwright.llm.merge_replay import Merges

# Splits text into separately encoded pieces. L, N and S are letters, numbers and whitespace.
_PRETOKENIZE_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)


@cache
def split_pattern() -> re.Pattern:
    """Compile the pre-tokenization regex using tiktoken's Unicode character classes.

    Python uses a different Unicode version and would split thousands of letters differently.
    """
    all_chars = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}

    def expand_char_class(name: str) -> str:
        matcher = tiktoken.Encoding(
            name, pat_str=name, mergeable_ranks=byte_ranks, special_tokens={}
        )
        matched_chars = bytes(matcher.encode_ordinary(all_chars)).decode()
        code_points = np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")
        runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
        return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)

    classes = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
    return re.compile(
        _PRETOKENIZE_PATTERN.format(
            **{key: expand_char_class(name) for key, name in classes.items()}
        )
    )


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a file with one Base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


class ByteEncoder:
    """Encodes text columns, caching encoded words across calls."""

    def __init__(self, ranks: dict[bytes, int]):
        self._merges = Merges(ranks)
        self._split = split_pattern()
        self._lexicon = Lexicon()

    def __call__(self, texts: pa.Array) -> pa.Array:
        data = Ragged.of_bytes(texts)
        # A space next to a visible ASCII character always starts a piece, so splitting is safe.
        is_visible = np.pad((data.values > 0x20) & (data.values < 0x7F), 1)
        starts_word = (data.values == 0x20) & (is_visible[:-2] | is_visible[2:])
        return self._lexicon.encode(data, starts_word, self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        word_pieces = [
            self._split.findall(word) for word in words.cast(pa.string()).to_pylist()
        ]
        word_pieces = pa.array(word_pieces, pa.list_(pa.string()))
        pieces = word_pieces.flatten().dictionary_encode()
        tokens = self._merges.replay(Ragged.of_bytes(pieces.dictionary))
        ids = Ragged(tokens.values.astype(ID_TYPE), tokens.offsets).to_binary()
        return concat_by_offsets(
            ids.take(pieces.indices), lengths_to_offsets(word_pieces.value_lengths())
        )


class ByteDecoder:
    """Decodes token ID columns, returning null for rows with null, truncated or unknown IDs."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._unknown = max(tokens_by_rank) + 1
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(self._unknown + 1)), pa.binary()
        )

    def __call__(self, column: pa.Array) -> pa.Array:
        data = Ragged.of_bytes(column)
        is_complete = data.lengths % ID_TYPE.itemsize == 0
        if not is_complete.all():
            data = data.where(is_complete[data.owners])
        ids = Ragged(data.values.view(ID_TYPE), data.offsets // ID_TYPE.itemsize)
        tokens = self._tokens.take(np.minimum(ids.values, self._unknown))
        in_vocabulary = ids.count(np.asarray(tokens.is_null())) == 0
        is_valid = is_complete & in_vocabulary & np.asarray(column.is_valid())
        return pc.if_else(is_valid, concat_by_offsets(tokens, ids.offsets), None)


def encode_texts(
    docs: DataFrame,
    ranks_file: str | Path,
    text_col: str = "text",
    ids_col: str = "ids",
) -> DataFrame:
    """Add the token IDs of each full text, packed as little-endian unsigned 32-bit integers.

    No special tokens are used, and ties between pairs merge leftmost first. Null or empty text
    produces no IDs. Every row is encoded, including duplicates, and the input may be empty. Other
    columns pass through, including nulls, but an existing `ids_col` is overwritten.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(
        ByteEncoder(read_ranks(ranks_file))
    )
    ids = map_slices(
        text_col,
        lambda texts: encoder.value(texts),
        "binary",
        LOOKUP_BYTES,
        only_once=True,
    )
    return docs.withColumn(ids_col, ids)


def decode_ids(
    encoded_df: DataFrame,
    ranks_file: str | Path,
    ids_col: str = "ids",
    bytes_col: str = "decoded",
) -> DataFrame:
    """Add the bytes decoded from the token IDs. A text fragment may not be valid UTF-8 by itself.

    The result is null if the IDs are null or truncated, or any is out of vocabulary. Rows and
    other columns are handled as in `encode_texts`.
    """
    decoder = encoded_df.sparkSession.sparkContext.broadcast(
        ByteDecoder(read_ranks(ranks_file))
    )
    decoded = map_slices(ids_col, lambda ids: decoder.value(ids), "binary")
    return encoded_df.withColumn(bytes_col, decoded)


def encode_and_decode(
    docs: DataFrame, ranks_file: str | Path, text_col: str = "text"
) -> DataFrame:
    """Add `ids` and `decoded` using a single Python worker per task.

    Equivalent to `encode_texts` followed by `decode_ids`.
    """
    ranks = read_ranks(ranks_file)
    codec = docs.sparkSession.sparkContext.broadcast(
        (ByteEncoder(ranks), ByteDecoder(ranks))
    )

    def round_trip(texts: pa.Array) -> pa.StructArray:
        encode, decode = codec.value
        ids = encode(texts)
        return make_struct_array(
            ids=ids, decoded=pa.concat_arrays(list(map(decode, slices(ids))))
        )

    schema = "struct<ids: binary, decoded: binary>"
    return with_struct_fields(
        docs, map_slices(text_col, round_trip, schema, LOOKUP_BYTES)
    )
