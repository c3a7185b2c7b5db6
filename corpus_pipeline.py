"""Turn raw documents into training sequences: filter by language and quality, deduplicate, pack.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. The
first three only filter rows and pass all columns through unchanged, including extra columns of
any name. Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from stockwright.llm.frames import prepare_session, read_table
from stockwright.llm.language_id import predict_language
from stockwright.llm.near_duplicates import drop_near_duplicates
from stockwright.llm.quality_classifier import predict_quality
from stockwright.llm.queries import (
    learn_languages,
    train_quality_model,
    build_packing_plan,
)
from stockwright.sources.scratch import materialize, release

MIN_LANGUAGE_SCORE = 0.5
MIN_QUALITY_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose n-gram coverage in some language is at least `MIN_LANGUAGE_SCORE`.

    Texts that are null, empty or have no letters score 0 and are dropped. All rows are dropped if
    no document has a lang label to train on. Nulls in other columns, including lang, do not cause
    a row to be dropped.
    """
    prepare_session(spark)
    prediction = predict_language(spark, "text", learn_languages(docs))
    return docs.where(prediction["score"] >= MIN_LANGUAGE_SCORE)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a model on the `labels` table and keep documents scoring at least `MIN_QUALITY_SCORE`.

    Null text is scored as an empty string. All documents are kept if there are no usable labels.
    """
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(predict_quality("text", model) >= MIN_QUALITY_SCORE)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id in each near-duplicate cluster and deduplicate repeated rows."""
    prepare_session(spark)
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a 2,048-token sequence."""
    prepare_session(spark)
    return build_packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if stage_index:
            release(previous_docs)
    return docs
