import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockwright.llm import queries
from stockwright.llm.frames import read_table
from stockwright.llm.language_id import (
    LanguageFilters,
    fit_language_filters,
    identify_languages,
)
from tests.llm.texts import LANGUAGES, generate_prose
from tests.tables import tuples

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture
def filters(table):
    rows = [
        (lang, generate_prose(seed, language=lang))
        for lang in LANGUAGES
        for seed in range(30)
    ]
    noisy_rows = [
        ("aa", generate_prose(99, language="bb")),
        (None, generate_prose(98)),
        ("aa", None),
    ]
    return fit_language_filters(table(rows + noisy_rows, LABELLED_SCHEMA))


def test_held_out_accuracy_on_sample(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    held_out_df = queries.document_languages(spark, sample_dir).where("held_out")
    is_correct = (F.col("lang") == F.col("lang_pred")).cast("int")
    count, accuracy = (
        held_out_df.join(docs_df, "doc_id").agg(F.count("*"), F.avg(is_correct)).first()
    )
    assert count > 200 and accuracy > 0.97


def test_held_out_rows_do_not_leak_into_training(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    corrupted_lang = F.expr("if(crc32(string(doc_id)) % 4 = 2, 'x', lang)")
    baseline, retrained = map(
        queries.learn_languages, (docs_df, docs_df.withColumn("lang", corrupted_lang))
    )
    assert baseline.languages == retrained.languages and np.array_equal(
        baseline.slices, retrained.slices
    )


def test_classifies_short_texts_and_scores_unknown_language_low(filters):
    texts = [
        generate_prose("new", words=4, language=lang).upper() for lang in LANGUAGES
    ]
    predictions = filters.predict(
        pa.array([*texts, "which hedgehog whistled"])
    ).to_pylist()
    assert [row["lang_pred"] for row in predictions[:3]] == list(LANGUAGES)
    assert predictions[3]["score"] < 0.1 and predictions[0]["score"] > 0.9
    assert filters.shares(pa.array([generate_prose("new", language="bb")]))[0, 0] < 0.2


def test_edge_case_rows(odd_docs, odd_rows, filters):
    predictions_df = identify_languages(odd_docs, filters)
    undetermined = tuples(predictions_df.where("lang_pred = 'und'"), "doc_id", "score")
    assert undetermined == [(0, 0.0), (1, 0.0), (2, 0.0), (6, 0.0)]
    assert predictions_df.where("score BETWEEN 0 AND 1").count() == len(odd_rows)
    assert tuples(predictions_df.where("doc_id = 3"), "lang_pred", "score") == [
        ("aa", 0.0)
    ]


def test_supports_multi_byte_language_bitmask(table):
    texts = {
        f"l{n:02}": " ".join(chr(0x3B1 + n) * size for size in range(1, 9))
        for n in range(17)
    }
    filters = fit_language_filters(table(texts.items(), LABELLED_SCHEMA))
    assert filters.predict(pa.array(texts.values())).field(
        "lang_pred"
    ).to_pylist() == list(texts)


def test_corrects_for_false_positives_in_saturated_filter(filters):
    noise = (np.random.default_rng(0).random(filters.slices.shape) < 0.8).astype(
        np.uint8
    )
    saturated_filters = LanguageFilters(
        filters.languages, filters.slices & 0xFE | noise
    )
    unknown_text = "".join(np.random.default_rng(1).choice(list("dhjw "), 4000))
    hit_rates = saturated_filters.shares(
        pa.array([generate_prose(1, words=400, language="bb") + unknown_text])
    )[0]
    assert saturated_filters.false_positive_rates[0] == pytest.approx(0.64, abs=0.01)
    assert hit_rates[0] < 0.2 < hit_rates[1] < 0.64


def test_empty_inputs(table):
    empty_filters = fit_language_filters(table([], LABELLED_SCHEMA))
    assert identify_languages(table([]), empty_filters).collect() == []
    assert tuples(identify_languages(table([(1, "text")]), empty_filters)) == [
        (1, "text", "und", 0.0)
    ]
