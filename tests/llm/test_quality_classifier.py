import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockwright.llm import quality_classifier, queries
from stockwright.llm.additive_model import BoostingConfig, fit_additive_model
from stockwright.llm.frames import read_table
from stockwright.llm.quality_classifier import (
    FEATURES,
    fit_quality_model,
    score_quality,
    extract_text_features,
)
from tests.llm.texts import EDGE_CASE_TEXTS, generate_junk_text, generate_prose
from tests.tables import tuples

LABELS_SCHEMA = "doc_id long, quality int"


def test_held_out_accuracy_on_sample(spark, sample_dir):
    held_out_df = queries.quality_scores(spark, sample_dir).where("held_out")
    labelled_df = held_out_df.join(read_table(spark, sample_dir, "labels"), "doc_id")
    positive_rate_by_label = dict(
        labelled_df.groupBy("quality").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[0] < 0.1 and positive_rate_by_label[1] > 0.97


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped_quality = F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    baseline = queries.train_quality_model(docs_df, labels_df)
    retrained = queries.train_quality_model(
        docs_df, labels_df.withColumn("quality", flipped_quality)
    )
    features = extract_text_features(
        pa.array([generate_prose(1), generate_junk_text(1)])
    )
    assert baseline.predict(features).tolist() == retrained.predict(features).tolist()


def test_features_match_hand_computed_values():
    (row,) = extract_text_features(pa.array(["Go go go!\nab ab\nab ab"]))
    expected = {
        "capitals": 1 / 21,
        "line_breaks": 2 / 21,
        "mean_word_bytes": 15 / 7,
        "distinct_words": 4 / 7,
        "stuttered_words": 3 / 7,
        "distinct_triples": 4 / 5,
        "distinct_lines": 2 / 3,
    }
    assert {name: row[FEATURES.index(name)] for name in expected} == pytest.approx(
        expected
    )


def test_features_do_not_depend_on_neighbouring_rows():
    unbatched_features = [
        extract_text_features(pa.array([text], pa.string()))[0]
        for text in EDGE_CASE_TEXTS
    ]
    assert np.array_equal(
        extract_text_features(pa.array(EDGE_CASE_TEXTS)), unbatched_features
    )


def test_pairwise_interaction_is_needed_to_learn_xor():
    features = np.random.default_rng(0).uniform(-1, 1, size=(4000, 4))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(float)

    def evaluate_accuracy(pairs):
        model = fit_additive_model(
            features[:3000], labels[:3000], BoostingConfig(pairs=pairs)
        )
        assert [term for term in model.tables if len(term) == 2] == [(1, 3)] * pairs
        return np.mean(model.predict(features[3000:]).round() == labels[3000:])

    assert evaluate_accuracy(pairs=0) < 0.6 and evaluate_accuracy(pairs=1) > 0.97


def test_edge_case_rows_and_labels(table, odd_docs, odd_rows, with_clashes):
    label_rows = [
        (0, 0),
        (3, None),
        (4, 1),
        (4, 0),
        (4, 1),
        (None, 1),
        (6, 0),
        (7, 9),
        (15, 1),
        (99, 1),
    ]
    model = fit_quality_model(odd_docs, with_clashes(table(label_rows, LABELS_SCHEMA)))
    scored_rows = tuples(score_quality(odd_docs, model), "doc_id", "score", "predicted")
    scores = {doc_id: score for doc_id, score, _ in scored_rows}
    assert len(scored_rows) == len(odd_rows)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, score, predicted in scored_rows
    )
    assert scores[0] == scores[1] < 0.3 < scores[4] == scores[None]


def test_enforces_max_training_rows_with_duplicate_doc_ids(table, monkeypatch):
    monkeypatch.setattr(
        quality_classifier, "fit_additive_model", lambda rows, *_: len(rows)
    )
    docs_df = table((n % 50, generate_prose(n, words=9)) for n in range(400))
    labels_df = table(((n, n % 2) for n in range(50)), LABELS_SCHEMA)
    assert fit_quality_model(docs_df, labels_df, max_training_rows=20) == 20


def test_empty_inputs_and_score_at_threshold(table):
    model = fit_quality_model(table([]), table([], LABELS_SCHEMA))
    assert score_quality(table([]), model).collect() == []
    assert tuples(score_quality(table([(1, "a")]), model, min_score=0.5)) == [
        (1, "a", 0.5, 1)
    ]
