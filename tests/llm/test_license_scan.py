import random
import re
from itertools import pairwise, product

import pytest

from stockwright.llm import queries
from stockwright.llm.frames import read_table
from stockwright.llm.license_scan import scan_licenses, extract_bigrams
from stockwright.llm.statements import LICENSE_PHRASES
from tests.llm.texts import generate_prose
from tests.tables import assert_same_rows, tuples

COLUMNS = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]


def test_sample_matches_sql_and_adds_template_labels(spark, sample_dir, by_sql):
    labelled_df = queries.license_labels(spark, sample_dir)
    docs_df = read_table(spark, sample_dir, "documents")
    assert_same_rows(
        labelled_df.select(COLUMNS), by_sql(LICENSE_PHRASES, documents=docs_df)
    )
    mit_doc_ids = tuples(docs_df.where("text LIKE '%MIT License%'"), "doc_id")
    assert (
        tuples(labelled_df.where("labels LIKE '%mit%'"), "doc_id") == mit_doc_ids != []
    )


def test_edge_case_rows(table, odd_rows, with_clashes, by_sql):
    texts = [
        "CC-BY cc cc by, All\nRIGHTS (reserved)",
        "écc by ALL RİGHTS RESERVED cc\u00a0by cc",
    ]
    docs_df = table([*odd_rows, *enumerate(texts, 100)])
    labelled_df = scan_licenses(with_clashes(docs_df))
    assert_same_rows(
        labelled_df.select(COLUMNS), by_sql(LICENSE_PHRASES, documents=docs_df)
    )
    assert tuples(labelled_df.where("score > 0"), *COLUMNS, "labels") == [
        (100, 8, 3, 0, 5, "cc-by,reserved", "cc-by,reserved")
    ]
    assert tuples(labelled_df.select("row", "places").distinct()) == [(None, "extra")]


def test_detects_notices_despite_line_breaks_and_small_edits(table):
    edited_notice = (
        "# Permission is hereby granted, free of charge, to anyone\n"
        "# obtaining a copy of this software and associated\n# documentation files"
    )
    texts = [
        f"{generate_prose(1, words=53)}\n{edited_notice}\n{generate_prose(2)}",
        "See the GNU Lesser General Public License.",
        "Er kommt mit. Licensed under the Apache License, Version 2.0.",
    ]
    labelled_df = scan_licenses(table(enumerate(texts)))
    assert_same_rows(
        labelled_df.select("doc_id", "labels", "score"),
        [(0, "mit", 16 / 19), (1, "gpl,lgpl", 1.0), (2, "apache-2.0", 1.0)],
    )


@pytest.mark.parametrize("percent", [40, 60])
def test_block_filters_have_no_false_negatives(table, percent):
    rng, stride = random.Random(percent), 8

    def generate_words(count):
        return " ".join(rng.choices("abcdefgh", [9, 6, 4, 3, 2, 1, 1, 1], k=count))

    templates = [(f"t{n}", generate_words(rng.randint(4, 12))) for n in range(9)]
    texts = [generate_words(rng.randint(0, 50)) for _ in range(300)]
    expected = []
    for doc_id, text in enumerate(texts):
        words = re.findall(r"\w", text)
        blocks = [
            words[start : start + 2 * stride] for start in range(0, len(words), stride)
        ]
        matches = []
        for (label, notice), block in product(templates, blocks):
            template_bigrams = extract_bigrams(notice)
            overlap = len(template_bigrams.intersection(map(" ".join, pairwise(block))))
            if 100 * overlap >= percent * len(template_bigrams):
                matches.append((label, overlap / len(template_bigrams)))
        labels = ",".join(sorted({label for label, _ in matches}))
        expected.append(
            (doc_id, labels, max((score for _, score in matches), default=0.0))
        )
    labelled_df = scan_licenses(
        table(enumerate(texts)),
        templates=templates,
        containment=percent / 100,
        stride=stride,
    )
    assert_same_rows(labelled_df.select("doc_id", "labels", "score"), expected)
    assert len({labels for _, labels, _ in expected}) > 20


def test_empty_input(table):
    assert scan_licenses(table([])).count() == 0
