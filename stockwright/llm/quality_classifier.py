"""Document quality scoring with an interpretable additive model trained on text statistics."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from stockwright.llm.columnar import Ragged, map_slices
from stockwright.llm.words import Spans, hash_shingles, word_spans

# The fraction of a text's bytes in each of these classes is used as a feature.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+<=>@\\^_`{|}~",
    "line_breaks": b"\n",
    "beyond_ascii": bytes(range(0x80, 0x100)),
}
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_BYTE_CLASSES.values(), 1)
                if byte in chars
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)

# Column order of `extract_text_features`. Model terms refer to features by their index here.
FEATURES = (
    *_BYTE_CLASSES,
    "log_words",
    "mean_word_bytes",
    "short_words",
    "long_words",
    "distinct_words",
    "stuttered_words",
    "distinct_triples",
    "distinct_lines",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text. All features are 0 for a null or empty text."""
    data = Ragged.of_bytes(texts)
    spans = word_spans(data)
    words = spans.hashes()
    trigrams = hash_shingles(words, 3)
    lines = Spans.between(data, data.values == ord("\n")).hashes()
    byte_classes = Ragged(_BYTE_TO_CLASS[data.values], data.offsets)
    byte_classes = byte_classes.where(byte_classes.values > 0)

    def normalize(counts: np.ndarray, rows: Ragged) -> np.ndarray:
        return counts / np.maximum(rows.lengths, 1)

    columns = {
        name: normalize(byte_classes.count(byte_classes.values == class_id), data)
        for class_id, name in enumerate(_BYTE_CLASSES, 1)
    } | {
        "log_words": np.log1p(words.lengths),
        "mean_word_bytes": normalize(words.reduce(np.add, spans.sizes), words),
        "short_words": normalize(
            words.count((spans.sizes == 2) | (spans.sizes == 3)), words
        ),
        "long_words": normalize(words.count(spans.sizes > 12), words),
        "distinct_words": normalize(words.distinct().lengths, words),
        "stuttered_words": normalize(words.count(~words.changes()), words),
        "distinct_triples": normalize(trigrams.distinct().lengths, trigrams),
        "distinct_lines": normalize(lines.distinct().lengths, lines),
    }
    return np.stack([columns[name] for name in FEATURES], axis=1)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_training_rows: int = 30_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train a model on the full texts of at most `max_training_rows` labelled documents.

    Documents are sampled by id hash, and the sample limit also bounds how much data is broadcast
    and collected. Null ids and labels other than 0 and 1 are ignored, conflicting labels are
    averaged, and duplicate documents count once. With no training data, every text scores 0.5.
    """
    sampled_labels = (
        labels.select(
            F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")
        )
        .where(F.col("id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_training_rows)
    )
    features = map_slices("text", _extract_feature_lists, "array<double>").alias(
        "features"
    )
    sample = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(sampled_labels), "id")
        .select("id", "label", features)
        .groupBy("id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("id")
    )
    matrix = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(matrix, sample["label"].to_numpy(), boosting)


def predict_quality(text: Column | str, model: AdditiveModel) -> Column:
    """Predict the probability of label 1 from the full text alone, treating null as empty."""
    return map_slices(
        text,
        lambda texts: pa.array(model.predict(extract_text_features(texts))),
        "double",
    )


def score_quality(
    docs: DataFrame,
    model: AdditiveModel,
    text_col: str = "text",
    min_score: float = 0.3,
) -> DataFrame:
    """Add the columns score (from `predict_quality`) and predicted (1 if >= `min_score`, else 0).

    Every row is scored, including duplicates, and the input may be empty. Other columns pass
    through, including nulls, unless overwritten by an output column with the same name.
    """
    score = predict_quality(text_col, model)
    return docs.withColumns(
        {"score": score, "predicted": (score >= min_score).cast("int")}
    )


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    values = extract_text_features(texts).ravel()
    return pa.ListArray.from_arrays(np.arange(len(texts) + 1) * len(FEATURES), values)
