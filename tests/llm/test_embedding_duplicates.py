import math
from itertools import product

import numpy as np
import pytest

from stockwright.llm import embedding_duplicates, queries
from stockwright.llm.cap_filters import CapFilters, l2_normalize
from stockwright.llm.embedding_duplicates import group_similar_vectors
from stockwright.llm.frames import read_table
from stockwright.llm.statements import SIMILAR_VECTOR_GROUPS
from tests.tables import assert_same_rows, tuples

SCHEMA = "vec_id long, embedding array<double>"


def make_similar_vectors(centres, cosine, rng):
    noise = rng.normal(size=centres.shape)
    noise = l2_normalize(noise - centres * (centres * noise).sum(axis=1, keepdims=True))
    return cosine * centres + math.sqrt(1 - cosine**2) * noise


@pytest.fixture
def verified(monkeypatch):
    """Record how many candidate vectors each search sends to tiles for verification."""
    counts = []
    original_verify = embedding_duplicates._verify

    def verify_spy(candidates_df, threshold):
        counts.append(candidates_df.count())
        return original_verify(candidates_df, threshold)

    monkeypatch.setattr(embedding_duplicates, "_verify", verify_spy)
    return counts


def test_sample_matches_brute_force(spark, sample_dir, by_sql):
    expected = by_sql(
        SIMILAR_VECTOR_GROUPS, embeddings=read_table(spark, sample_dir, "embeddings")
    )
    assert_same_rows(queries.embedding_duplicates(spark, sample_dir), expected)


@pytest.mark.parametrize("block_rows", [16, 256])
def test_tight_and_loose_clusters_match_brute_force(table, by_sql, block_rows):
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.normal(size=(200, 32)))
    cluster_specs = [
        (0, 80, 0.995),
        (0, 25, 0.93),
        (1, 30, 0.95),
        (2, 20, 1),
        (2, 3, 0.92),
    ]
    clusters = [
        make_similar_vectors(base_vectors[[centre] * size], cosine, rng)
        for centre, size, cosine in cluster_specs
    ]
    vectors_df = table(
        enumerate(rng.permutation(np.vstack([base_vectors, *clusters])).tolist()),
        SCHEMA,
    )
    result_df = group_similar_vectors(
        vectors_df, recall=0.999999, block_rows=block_rows
    )
    assert_same_rows(result_df, by_sql(SIMILAR_VECTOR_GROUPS, embeddings=vectors_df))


def test_high_recall_and_no_false_positives_near_threshold(table):
    rng = np.random.default_rng(1)
    centres = l2_normalize(rng.normal(size=(1500, 64)))
    vectors = [
        centres,
        make_similar_vectors(centres[:1000], 0.900001, rng),
        make_similar_vectors(centres[1000:], 0.899999, rng),
    ]
    result_df = group_similar_vectors(
        table(enumerate(np.vstack(vectors).tolist()), SCHEMA)
    )
    duplicates = tuples(result_df.where("NOT kept"), "vec_id", "component_id")
    assert set(duplicates) <= {(1500 + n, n) for n in range(1000)}
    assert len(duplicates) >= 990


def test_large_tight_cluster_skips_pairwise_verification(table, verified):
    rng = np.random.default_rng(2)
    vectors = make_similar_vectors(l2_normalize(np.ones((1200, 64))), 0.997, rng)
    result_df = group_similar_vectors(table(enumerate(vectors.tolist()), SCHEMA))
    assert tuples(result_df.groupBy("n_links", "component_id").count()) == [
        (1199, 0, 1200)
    ]
    assert verified == [0]


def test_pair_sharing_many_filters_is_verified_once(table, verified):
    centres = np.eye(256)[:20]
    vectors = np.vstack(
        [centres, make_similar_vectors(centres, 0.99, np.random.default_rng(3))]
    )
    result_df = group_similar_vectors(table(enumerate(vectors.tolist()), SCHEMA))
    assert tuples(result_df) == [(n, 1, n % 20, n < 20) for n in range(40)]
    assert verified == [40]


def test_edge_case_rows(table, with_clashes):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors, 100),
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 1e299]),
        (3, [1e-320, 0.0]),
        (4, [-1.0, 0.0]),
        (5, [1.0, 0.0, 0.0, 0.0]),
        (6, [9.0, 3.0, 3.0, 1.0]),
        (None, [1.0, 0.0]),
    ]
    assert_same_rows(
        group_similar_vectors(with_clashes(table(rows, SCHEMA))),
        [
            *((n, 0, n, True) for n in range(100, 112)),
            *[(1, 3, 1, True)] * 2,
            (2, 3, 1, False),
            (3, 3, 1, False),
            (4, 0, 4, True),
            (5, 1, 5, True),
            (6, 1, 5, False),
            (None, 0, None, True),
        ],
    )


def test_duplicate_id_with_different_dimensions(table):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0, 0.0]), (2, [1.0, 0.1])]
    result_df = group_similar_vectors(table(rows, SCHEMA))
    assert tuples(result_df) == [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False)]


def test_empty_input(table):
    assert group_similar_vectors(table([], SCHEMA)).count() == 0


def test_list_decoding_finds_exactly_the_directions_above_cap_threshold():
    filters = CapFilters(dimension=30, blocks=3, words=5, cap=0.3, codes=2, seed=0)
    directions = np.array(
        [
            sum(block[:, word] for block, word in zip(code, words))
            for code in filters.scores(np.eye(30))
            for words in product(range(5), repeat=3)
        ]
    )
    assert np.linalg.norm(directions, axis=1) == pytest.approx(1)
    vectors = l2_normalize(np.random.default_rng(0).normal(size=(50, 30)))
    expected = [
        np.flatnonzero(directions @ vector >= 0.3).tolist() for vector in vectors
    ]
    assert [row.tolist() for row in filters.decode(vectors)] == expected
    assert sum(map(len, expected)) > 100
