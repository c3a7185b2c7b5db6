"""Queries that run each corpus operator on a full input table with its production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.llm.additive_model import AdditiveModel
from stockwright.llm.byte_bpe import encode_and_decode
from stockwright.llm.embedding_duplicates import group_similar_vectors
from stockwright.llm.frames import read_table, tokenizer_file
from stockwright.llm.language_id import (
    LanguageFilters,
    fit_language_filters,
    identify_languages,
)
from stockwright.llm.lexicon import ID_TYPE
from stockwright.llm.license_scan import scan_licenses
from stockwright.llm.near_duplicates import group_near_duplicates
from stockwright.llm.packing import pack_documents
from stockwright.llm.quality_classifier import fit_quality_model, score_quality
from stockwright.llm.quality_rules import apply_quality_rules
from stockwright.llm.token_counts import count_tokens
from stockwright.llm.warc import build_page_index, read_archives, write_archives
from stockwright.sources.files import TemporaryFolder
from stockwright.sources.scratch import get_checkpoint_dir

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
END_OF_DOCUMENT = 1


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by five-word shingle Jaccard similarity >= 0.75, keeping one per cluster."""
    return group_near_duplicates(_read_texts(spark, data_dir))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text metrics and flag the documents to keep by a weighted vote of quality rules."""
    return apply_quality_rules(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_probability",
        "objections",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to temporary WARC archives, read them back and return the page index."""
    temp_dir = TemporaryFolder(spark, get_checkpoint_dir(spark))
    archive_dir = f"{temp_dir.path}/archives"
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    index = build_page_index(read_archives(spark, archive_dir))
    temp_dir.remove()
    return index.drop("url")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on `labels.quality`, using a 20% holdout."""
    docs = _read_texts(spark, data_dir)
    scored = score_quality(
        docs, train_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id", _is_quality_holdout().alias("held_out"), "score", "predicted"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit language filters with a 25% holdout and predict every document's language."""
    docs = read_table(spark, data_dir, "documents")
    predicted = identify_languages(docs, learn_languages(docs))
    return predicted.select(
        "doc_id", _is_language_holdout().alias("held_out"), "lang_pred", "score"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences, with a checksum for each segment."""
    return build_packing_plan(_read_texts(spark, data_dir), tokenizer_dir)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licenses it mentions."""
    return scan_licenses(_read_texts(spark, data_dir))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents over 2,048 tokens."""
    tokenizer_path = tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    return count_tokens(_read_texts(spark, data_dir), tokenizer_path).drop("text")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip every document through byte-level BPE and hash the token ids and decoded text."""
    ranks_path = tokenizer_file(BYTE_RANKS, tokenizer_dir)
    return encode_and_decode(_read_texts(spark, data_dir), ranks_path).select(
        "doc_id",
        (F.length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings by cosine similarity >= 0.9, keeping one per cluster."""
    return group_similar_vectors(read_table(spark, data_dir, "embeddings"))


def learn_languages(docs: DataFrame) -> LanguageFilters:
    """Fit language filters on the training split of the documents."""
    return fit_language_filters(docs.where(~_is_language_holdout()))


def train_quality_model(docs: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Fit a quality model on the training split of the labels."""
    return fit_quality_model(docs, labels.where(~_is_quality_holdout()))


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the packed document segments, with token ids replaced by their CRC-32 checksum."""
    tokenizer_path = tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    segments = pack_documents(docs, tokenizer_path, END_OF_DOCUMENT, store_as=F.crc32)
    return segments.withColumnRenamed("ids", "ids_crc32").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _is_language_holdout() -> Column:
    return _in_fold(2, folds=4)


def _is_quality_holdout() -> Column:
    return _in_fold(0, folds=5)
