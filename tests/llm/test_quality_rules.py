import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockwright.llm import queries
from stockwright.llm.frames import read_table
from stockwright.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from stockwright.llm.quality_rules import apply_quality_rules, measure
from stockwright.llm.statements import TEXT_MEASURES
from tests.llm.texts import generate_junk_text, generate_prose
from tests.tables import assert_same_rows, tuples

COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def test_sample_metrics_match_sql_and_predictions_match_labels(
    spark, sample_dir, by_sql
):
    result_df = queries.quality_rules(spark, sample_dir)
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    assert_same_rows(
        result_df.select(COLUMNS), by_sql(TEXT_MEASURES, documents=docs_df)
    )
    assert result_df.where("base_failed AND kept").isEmpty()
    is_correct = (F.col("kept") == (F.col("quality") == 1)).cast("int")
    base_passed_df = result_df.where("NOT base_failed").join(labels_df, "doc_id")
    assert base_passed_df.agg(F.avg(is_correct)).first()[0] > 0.98


def test_edge_case_rows(odd_docs, by_sql):
    result_df = apply_quality_rules(odd_docs)
    expected = by_sql(TEXT_MEASURES, documents=odd_docs.select("doc_id", "text"))
    assert_same_rows(result_df.select(COLUMNS), expected)
    assert tuples(result_df.select("words", "lines").distinct()) == [(None, "extra")]
    assert result_df.where("quality_probability BETWEEN 0 AND 1").count() == len(
        expected
    )


def test_repeated_word_counts_match_hand_computed_values(table):
    texts = [
        "a b c x a b c",
        "a a a a",
        "a a a",
        "a b c d y b c d z a b c",
        "A b c a b c",
    ]
    metrics_df = measure(table(enumerate(texts)))
    assert tuples(metrics_df, "doc_id", "n_repeat_words") == list(
        enumerate([6, 4, 0, 10, 0])
    )


def test_keeps_good_text_that_fails_one_weak_rule(table):
    texts = [generate_prose(seed) for seed in range(300)] + [
        generate_junk_text(seed) for seed in range(60)
    ]
    unpunctuated = [generate_prose(seed).replace(".", "") for seed in range(20)]
    result_df = apply_quality_rules(table(enumerate(texts + unpunctuated)))
    assert tuples(result_df.where("NOT kept"), "doc_id") == [
        (n,) for n in range(300, 360)
    ]
    assert set(tuples(result_df.where("doc_id >= 360"), "objections")) == {
        ("sentences",)
    }


def test_label_model_recovers_rule_accuracies_without_ground_truth():
    rng, vote_counts = random.Random(0), Counter()
    accuracy_on_good = (0.99, 0.95, 0.8, 0.9, 0.97)
    accuracy_on_bad = (0.9, 0.6, 0.8, 0.7, 0.4)
    for _ in range(50_000):
        true_label, accuracies = (
            (GOOD, accuracy_on_good) if rng.random() < 0.6 else (BAD, accuracy_on_bad)
        )
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        vote_counts[
            tuple(ABSTAIN if rng.random() < 0.1 else vote for vote in votes)
        ] += 1
    model = fit_label_model(vote_counts, rules=5, prior_weight=0)
    assert model.good_share == pytest.approx(0.6, abs=0.01)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.01)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.01)

    model_with_prior = fit_label_model(vote_counts, rules=5)
    assert (
        np.argsort(model_with_prior.accuracy_on_good).tolist()
        == np.argsort(accuracy_on_good).tolist()
    )
    assert (
        np.argsort(model_with_prior.accuracy_on_bad).tolist()
        == np.argsort(accuracy_on_bad).tolist()
    )


def test_metrics_plan_has_no_python_udfs(spark, sample_dir, capsys):
    measure(read_table(spark, sample_dir, "documents")).explain()
    assert "Python" not in capsys.readouterr().out


def test_empty_input(table):
    assert apply_quality_rules(table([])).count() == 0
