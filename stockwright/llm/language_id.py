"""Language identification with bit-sliced Bloom filters of byte n-grams.

Each language has a Bloom filter. All filters use the same slots, so one byte stores a slot's bit
for eight languages. ANDing an n-gram's slots gives a bitmask of the languages that contain it. The
predicted language is the one with the highest hit rate after correcting for false positives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwright.llm.columnar import (
    Ragged,
    byte_windows,
    map_slices,
    slices,
    make_struct_array,
)
from stockwright.llm.frames import with_struct_fields
from stockwright.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256
GRAM_BYTES = (3, 5)

_SLOT_BITS = 21
_SLOTS = 1 << _SLOT_BITS
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPACE = 0x20
_LETTERS_ONLY = np.array(
    [byte if byte >= 0x80 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters, ordered from the most to the least common language.

    The filter for `languages[i]` is stored in bit `i % 8` of `slices[i // 8]`.
    """

    languages: tuple[str, ...]
    slices: np.ndarray

    @cached_property
    def false_positive_rates(self) -> np.ndarray:
        """The probability, per language, that both slots of an unseen n-gram are set."""
        set_bits = [
            np.bincount(masks, minlength=256) @ _BYTE_TO_BITS for masks in self.slices
        ]
        return (np.ravel(set_bits)[: len(self.languages)] / _SLOTS) ** 2

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Return the n-gram hit rate for each (text, language), corrected for false positives."""
        hits = np.zeros((len(texts), len(self.slices), 8))
        totals = np.zeros(len(texts))
        for ngrams in _gram_keys(texts):
            slot1 = ngrams.values >> _SLOT_BITS
            slot2 = ngrams.values & (_SLOTS - 1)
            offsets = 256 * ngrams.owners
            for slice_index, masks in enumerate(self.slices):
                hist = np.bincount(
                    offsets + (masks[slot1] & masks[slot2]), None, 256 * len(texts)
                )
                hits[:, slice_index] += hist.reshape(-1, 256) @ _BYTE_TO_BITS
            totals += ngrams.lengths
        hit_counts = hits.reshape(len(texts), 8 * len(self.slices))[
            :, : len(self.languages)
        ]
        fp_rates = self.false_positive_rates
        hit_rates = hit_counts / np.maximum(totals, 1)[:, None]
        return np.clip((hit_rates - fp_rates) / (1 - fp_rates), 0, 1)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        # Append a zero column for `UNDETERMINED`. It comes last, so it never wins a tie.
        scores = np.pad(self.shares(texts), [(0, 0), (0, 1)])
        best_index = np.where(has_letter, scores.argmax(axis=1), len(self.languages))
        return make_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(best_index),
            score=scores[np.arange(len(texts)), best_index],
        )


def fit_language_filters(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    docs_per_language: int = 5000,
    max_grams: int = 500_000,
    min_relative_rate: float = 0.2,
) -> LanguageFilters:
    """Fit each language's filter on a hash sample of about `docs_per_language` full documents.

    An n-gram is included if its relative frequency in the language is at least 1 / `max_grams`,
    which bounds the filter's fill ratio. It is excluded if that frequency is below
    `min_relative_rate` times its frequency in another language, which removes noise from quotations
    and mislabeled documents. Rows with a null language or text are ignored, and duplicate texts
    count once.
    """
    labeled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    doc_counts = labeled.dropna(subset="lang").groupBy("lang").count()
    doc_counts = (
        doc_counts.orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} values")
    languages = tuple(name for name, _ in doc_counts)
    bit_slices = np.zeros((-(-len(languages) // 8), _SLOTS), np.uint8)
    if not languages:
        return LanguageFilters(languages, bit_slices)

    lang_index = (F.array_position(F.lit(list(languages)), F.col("lang")) - 1).cast(
        "int"
    )
    doc_count = F.lit([count for _, count in doc_counts])[lang_index]
    sample = labeled.dropna().where(
        F.pmod(F.xxhash64("text"), doc_count) < docs_per_language
    )
    ngram_counts = materialize(
        sample.select(lang_index.alias("language"), "text")
        .distinct()
        .mapInArrow(_count_grams, "language int, gram long, count long")
        .groupBy("language", "gram")
        .agg(F.sum("count").alias("count"))
    )
    totals = ngram_counts.groupBy("language").agg(F.sum("count").alias("total"))
    rate = F.col("count") / F.col("total")
    selected_ngrams = (
        ngram_counts.join(F.broadcast(totals), "language")
        .where(rate * max_grams >= 1)
        .withColumn("highest", F.max(rate).over(Window.partitionBy("gram")))
        .where(rate >= min_relative_rate * F.col("highest"))
    )
    slots = F.array(F.shiftright("gram", _SLOT_BITS), F.col("gram") % _SLOTS)
    masks = (
        selected_ngrams.select("language", F.explode(slots).alias("slot"))
        .groupBy(F.shiftright("language", 3).alias("slice"), F.col("slot").cast("int"))
        .agg(F.expr("bit_or(shiftleft(1, language % 8))").alias("mask"))
        .toArrow()
    )
    bit_slices[masks["slice"].to_numpy(), masks["slot"].to_numpy()] = masks[
        "mask"
    ].to_numpy()
    return LanguageFilters(languages, bit_slices)


def predict_language(
    spark: SparkSession, text: Column | str, filters: LanguageFilters
) -> Column:
    """Return a struct of lang_pred and score, the text's n-gram hit rate for that language.

    The result is `UNDETERMINED` with score 0 if the text is null or has no letters, or if `filters`
    has no languages. Ties are broken by most training documents, then alphabetically. Texts are
    never truncated.
    """
    broadcast_filters = spark.sparkContext.broadcast(filters)
    return_type = "struct<lang_pred: string, score: double>"
    return map_slices(
        text, lambda texts: broadcast_filters.value.predict(texts), return_type
    )


def identify_languages(
    docs: DataFrame, filters: LanguageFilters, text_col: str = "text"
) -> DataFrame:
    """Add the `predict_language` fields to every row, including duplicates. `docs` may be empty.

    Other columns are preserved, including nulls, unless replaced by an output of the same name.
    """
    return with_struct_fields(
        docs, predict_language(docs.sparkSession, text_col, filters)
    )


def _gram_keys(texts: pa.Array) -> Iterator[Ragged]:
    """Yield n-gram hashes for each length in `GRAM_BYTES`. Each hash packs two slot indices."""
    lowercased = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    padded = Ragged.of_bytes(pc.binary_join_element_wise("", lowercased, "", " "))
    letters = Ragged(_LETTERS_ONLY[padded.values], padded.offsets)
    letters = letters.where((letters.values != _SPACE) | letters.changes())
    windows = byte_windows(letters.values)
    for size in GRAM_BYTES:
        in_bounds = np.ones(len(windows), bool)
        for offset_from_end in range(1, size):
            in_bounds[np.maximum(letters.offsets[1:] - offset_from_end, 0)] = False
        keys = (windows & np.uint64((1 << 8 * size) - 1)) * _HASH_MULTIPLIER >> (
            64 - 2 * _SLOT_BITS
        )
        yield Ragged(keys.view(np.int64), letters.offsets).where(in_bounds)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            for texts in slices(
                batch["text"].filter(pc.equal(batch["language"], language))
            ):
                keys = np.concatenate([ngrams.values for ngrams in _gram_keys(texts)])
                ngrams, counts = np.unique(keys, return_counts=True)
                languages = pa.repeat(language, len(ngrams))
                yield pa.record_batch(
                    {"language": languages, "gram": ngrams, "count": counts}
                )
