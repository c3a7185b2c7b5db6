import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stockwright.sources.scratch import materialize
from tests.llm.texts import LANGUAGES, edited, generate_junk_text, generate_prose
from tests.tables import tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture
def folder_with(table, tmp_path):
    def write_inputs(docs_df, labels):
        docs_df.write.parquet(str(tmp_path / "documents.parquet"))
        table(labels, LABELS_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))
        return str(tmp_path)

    return write_inputs


def test_each_stage_drops_expected_rows(spark, table, folder_with, with_clashes):
    languages = list(LANGUAGES) * 30
    clean = [
        (n, generate_prose(n, language=lang), lang) for n, lang in enumerate(languages)
    ]
    clean += [
        (90, generate_prose(90), None),
        (91, generate_prose(91, words=110_000), "aa"),
        (None, generate_prose(92), "aa"),
    ]
    unknown_language = [
        (100, None, "aa"),
        (101, "", None),
        (102, "1 2", "bb"),
        (103, "hedgehog", None),
    ]
    low_quality = [(200 + n, generate_junk_text(n), "aa") for n in range(1000, 1060)]
    duplicates = [
        (300, clean[0][1], "aa"),
        (301, edited(clean[1][1], 0, edits=1), "bb"),
        clean[2],
    ]
    labels = [(row[0], 1) for row in clean] + [(row[0], 0) for row in low_quality[:48]]
    docs_df = with_clashes(
        table(clean + unknown_language + low_quality + duplicates, DOCUMENTS_SCHEMA)
    )
    input_dir = folder_with(docs_df, labels)
    columns = docs_df.columns

    expected_by_stage = [clean + low_quality + duplicates, clean + duplicates, clean]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs_df = materialize(stage(spark, docs_df, input_dir))
        assert docs_df.columns == columns
        assert tuples(docs_df, "doc_id") == tuples(
            table(expected, DOCUMENTS_SCHEMA), "doc_id"
        )
    chunks_df = corpus_pipeline.run(spark, input_dir)
    assert tuples(chunks_df.where("start = 0"), "doc_id") == tuples(docs_df, "doc_id")


@pytest.mark.parametrize(
    ("name", "gone"),
    [
        ("language_id", {0, 1, 2, 6}),
        ("quality_classifier", {0, 1}),
        ("near_duplicates", {5}),
        ("packing", set()),
    ],
)
def test_each_stage_handles_edge_case_rows(
    spark, odd_docs, odd_rows, folder_with, name, gone
):
    # Replicate excerpts under many IDs so every kind of text appears in the training folds.
    replica_ids = F.expr("explode(sequence(doc_id + 100, 2000, 100))")
    excerpts_df = odd_docs.withColumn("doc_id", replica_ids).withColumn(
        "text", F.expr("left(text, 999)")
    )
    docs_df = odd_docs.union(excerpts_df).withColumn("lang", F.lit("aa"))
    labels = [(doc_id, int(doc_id % 100 > 1)) for doc_id in range(2000)]
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs_df, folder_with(docs_df, labels)
    )
    remaining_ids = {
        doc_id
        for (doc_id,) in tuples(result_df.where("coalesce(doc_id, 0) < 100"), "doc_id")
    }
    assert remaining_ids == {doc_id for doc_id, _ in odd_rows} - gone


def test_empty_inputs(spark, table, folder_with):
    assert (
        corpus_pipeline.run(
            spark, folder_with(table([], DOCUMENTS_SCHEMA), [])
        ).collect()
        == []
    )
