import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stockwright.llm import queries
from stockwright.llm.chunk_scan import transduce
from stockwright.llm.frames import read_table, tokenizer_file
from stockwright.llm.token_counts import TokenCounter, count_tokens
from tests.tables import assert_same_rows, tuples

TOKENIZER_FILE = tokenizer_file(queries.WORD_TOKENIZER)
FRAGMENTS = [*"'stredmvlA1.!é\u0301Σ🙂 \n", "<|endoftext|>", "the", "ing", "a" * 23]


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(str(TOKENIZER_FILE))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(TOKENIZER_FILE, max_transitions=3000)


def expected_rows(rows, library_count):
    counts = [
        (doc_id, len((text or "").encode()), library_count(text))
        for doc_id, text in rows
    ]
    return [(*row, row[-1] > 2048) for row in counts]


def test_sample_counts_match_reference_tokenizer(spark, sample_dir, library_count):
    rows = tuples(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    assert_same_rows(
        queries.token_counts(spark, sample_dir), expected_rows(rows, library_count)
    )


def test_edge_case_rows(odd_docs, odd_rows, library_count):
    counts_df = count_tokens(odd_docs, TOKENIZER_FILE).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit"
    )
    assert_same_rows(counts_df, expected_rows(odd_rows, library_count))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=90).map("".join))
)
def test_counts_match_reference_for_arbitrary_text(counter, library_count, texts):
    assert counter(pa.array(texts, pa.string())).to_pylist() == list(
        map(library_count, texts)
    )


def test_counts_match_reference_for_characters_that_skip_normalization(
    counter, library_count
):
    texts = [
        f"a{c}{c} {c}'s" for c in map(chr, [*range(0x300), *range(0x2010, 0x205F)])
    ]
    assert counter(pa.array(texts)).to_pylist() == list(map(library_count, texts))


def test_transduce_propagates_state_that_never_resets():
    class SumModuloSeven:
        idle = 0

        def step(self, states, symbols):
            return (states + symbols) % 7, (states + symbols) % 7

    symbols = np.random.default_rng(0).integers(7, size=5000)
    outputs = transduce(SumModuloSeven(), symbols, np.zeros(5000, bool))
    assert np.array_equal(outputs, symbols.cumsum() % 7)


def test_token_limit_boundary_and_empty_input(table):
    counts_df = count_tokens(table([(1, "a b"), (2, "a b c")]), TOKENIZER_FILE, limit=2)
    assert tuples(counts_df, "doc_id", "over_limit") == [(1, False), (2, True)]
    assert count_tokens(table([]), TOKENIZER_FILE).collect() == []


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        TokenCounter(tokenizer_file("byte_bpe_50k.json"))
