"""Count tokens exactly, without materializing them, by compiling a tokenizer to transducers."""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockwright.llm.chunk_scan import transduce
from stockwright.llm.columnar import Ragged, map_slices, lengths_to_offsets
from stockwright.llm.transducers import (
    CONTRACTION_KINDS,
    CUT_BEFORE,
    CUT_HERE,
    PIECE_PATTERN,
    WORD_END,
    TokenCountTransducer,
    Kind,
    PreTokenizerTransducer,
)

# Normalizer and pre-tokenizer settings that a tokenizer file must have to be compiled.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": PIECE_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
# Text with only Latin letters and common punctuation can be normalized by lowercasing alone.
_NON_LATIN_PATTERN = r"[^\x{0}-\x{2FF}\x{2010}-\x{205E}]"
_UNSEEN = 255


class TokenCounter:
    """Token counter for a lowercased, byte-level BPE `tokenizers` file with an end-of-word suffix.

    Each character is classified once (letter, digit, space or other) using the file's own
    pre-tokenizer, so the counts follow its Unicode version.
    """

    def __init__(self, tokenizer_file: str | Path, max_transitions: int = 600_000):
        config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        _require_supported(config)
        tokenizer = Tokenizer.from_file(str(tokenizer_file))
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._specials = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        self._splitter = PreTokenizerTransducer()
        self._counter = TokenCountTransducer(_merges(config["model"]))
        self._max_transitions = max_transitions
        self._kinds = np.full(0x110000, _UNSEEN, np.uint8)
        for characters, kind in CONTRACTION_KINDS.items():
            self._kinds[list(map(ord, characters))] = kind

    def __call__(self, texts: pa.Array) -> pa.Array:
        if len(self._counter) > self._max_transitions:
            self._counter.forget()
        texts = texts.fill_null("")
        non_latin_mask = pc.match_substring_regex(texts, _NON_LATIN_PATTERN).to_pylist()
        normalized, special_counts = [], []
        for text, has_non_latin in zip(texts.to_pylist(), non_latin_mask):
            text, n_special = self._specials.subn(" ", text)
            normalized.append(
                self._normalizer.normalize_str(text) if has_non_latin else text.lower()
            )
            special_counts.append(n_special)
        symbols = self._symbols(normalized)
        token_counts = transduce(
            self._counter, symbols.values, symbols.values >= WORD_END
        )
        return pa.array(
            symbols.reduce(np.add, token_counts) + np.array(special_counts, np.int64)
        )

    def _symbols(self, texts: list[str]) -> Ragged:
        """Return each text's pre-token bytes, adding `WORD_END` to each pre-token's last byte."""
        joined_text = " ".join([*texts, ""])
        kinds = self._kinds_of(np.frombuffer(joined_text.encode("utf-32-le"), "<u4"))
        is_space = kinds == Kind.SPACE
        split_flags = np.pad(transduce(self._splitter, kinds, is_space), (0, 2))
        is_pre_token_end = (
            split_flags[1:-1] & CUT_HERE | split_flags[2:] & CUT_BEFORE
        ) > 0

        data = np.frombuffer(joined_text.encode(), np.uint8)
        char_offsets = np.r_[np.flatnonzero(data & 0xC0 != 0x80), len(data)]
        symbols = data.astype(np.int16)
        symbols[char_offsets[1:][is_pre_token_end] - 1] += WORD_END
        by_text = Ragged(
            symbols, char_offsets[lengths_to_offsets([len(text) + 1 for text in texts])]
        )
        return by_text.where(np.repeat(~is_space, np.diff(char_offsets)))

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        kinds = self._kinds.take(code_points)
        if not len(unseen := np.unique(code_points[kinds == _UNSEEN])):
            return kinds
        self._kinds[unseen] = [
            self._kind_of(chr(code_point)) for code_point in unseen.tolist()
        ]
        return self._kinds.take(code_points)

    def _kind_of(self, character: str) -> Kind:
        count_when_doubled, count_after_letter = (
            len(self._pre_tokenizer.pre_tokenize_str(prefix + character))
            for prefix in (character, "a")
        )
        if count_when_doubled != 1:
            return Kind.DIGIT if count_when_doubled else Kind.SPACE
        return Kind.LETTER if count_after_letter == 1 else Kind.OTHER


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | Path,
    text_col: str = "text",
    limit: int = 2048,
) -> DataFrame:
    """Add n_bytes (UTF-8), n_tokens and over_limit columns, without truncating the text.

    No BOS or EOS token is added, and a special token in the text counts as one token. over_limit is
    true only when the count exceeds `limit`. Null text is treated as empty. Duplicate rows are each
    counted, and empty input is supported. Other columns pass through, nulls included, unless an
    output column of the same name overwrites them.
    """
    counter = docs.sparkSession.sparkContext.broadcast(TokenCounter(tokenizer_file))
    n_tokens = map_slices(text_col, lambda texts: counter.value(texts), "long")
    n_bytes = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    return docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": n_tokens, "over_limit": n_tokens > limit}
    )


def _require_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    if not (
        (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and [step["type"] for step in pre_tokenizers] == ["Split", "ByteLevel"]
        and pre_tokenizers[0] == _SPLIT
        and not (
            pre_tokenizers[1]["add_prefix_space"] or pre_tokenizers[1]["use_regex"]
        )
        and model.get("end_of_word_suffix")
        and not any(map(model.get, unsupported_options))
        and not any(t["normalized"] or t["single_word"] for t in config["added_tokens"])
    ):
        raise ValueError(
            "only lower-cased, byte-level BPE with word ends can be compiled"
        )


def _merges(model: dict) -> list[tuple[str, str]]:
    """Convert the model's BPE merges to `TokenCountTransducer` symbols."""
    # The file stores printable bytes as themselves and maps the rest, in order, to U+0100 onwards.
    unprintable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(unprintable, 256))
    suffix = model["end_of_word_suffix"]

    def to_symbols(token: str) -> str:
        raw = token.removesuffix(suffix).translate(byte_decoder)
        return (
            raw[:-1] + chr(ord(raw[-1]) + WORD_END) if token.endswith(suffix) else raw
        )

    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return [(to_symbols(left), to_symbols(right)) for left, right in pairs]
