import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stockwright.llm import queries
from stockwright.llm.frames import read_table, tokenizer_file
from stockwright.llm.packing import (
    BestFitPacker,
    TextEncoder,
    assemble_sequences,
    pack_documents,
)
from tests.llm.texts import generate_prose
from tests.tables import assert_same_rows, tuples

TOKENIZER_FILE = tokenizer_file(queries.WORD_TOKENIZER)


def expected_pieces(rows, capacity, tokenizer_path=TOKENIZER_FILE):
    """Yield (doc_id, start, length, doc_tokens, ids) per chunk using the reference tokenizer."""
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), capacity):
            chunk = ids[start : start + capacity]
            yield doc_id, start, len(chunk), len(ids), chunk.tobytes()


def check_contiguous_lengths(chunks_df):
    """Assert that chunks have no overlaps or gaps, and return the length of each sequence."""
    end_offsets = Counter()
    for sequence_id, offset, length in tuples(
        chunks_df, "sequence_id", "offset", "length"
    ):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    return list(end_offsets.values())


def test_sample_is_packed_losslessly_with_high_utilization(spark, sample_dir):
    chunks_df = queries.packed_sequences(spark, sample_dir)
    rows = tuples(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    assert_same_rows(
        chunks_df.select("doc_id", "start", "length", "doc_tokens", "ids_crc32"),
        [
            (*metadata, zlib.crc32(ids))
            for *metadata, ids in expected_pieces(rows, 2048)
        ],
    )
    lengths = check_contiguous_lengths(chunks_df)
    assert max(lengths) == 2048 and np.mean(lengths) > 0.99 * 2048


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_rows(odd_docs, odd_rows, name):
    tokenizer_path = tokenizer_file(name)
    chunks_df = pack_documents(
        odd_docs, tokenizer_path, 1, capacity=500, open_windows=2, merge_windows=2
    )
    assert_same_rows(
        chunks_df.select("doc_id", "start", "length", "doc_tokens", "ids"),
        expected_pieces(odd_rows, 500, tokenizer_path),
    )
    assert max(check_contiguous_lengths(chunks_df)) == 500


@pytest.fixture(scope="module")
def encoders():
    return TextEncoder(TOKENIZER_FILE), Tokenizer.from_file(str(TOKENIZER_FILE))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text("'stA1.,é\u0301 \n\t", max_size=40)))
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, reference_tokenizer = encoders
    actual = encoder(pa.array(texts, pa.string())).to_pylist()
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in actual] == expected


def test_merges_partial_sequences_across_partitions(table):
    docs_df = table((n, "a b c") for n in range(64)).repartition(16)
    assert check_contiguous_lengths(
        pack_documents(docs_df, TOKENIZER_FILE, 1, capacity=128)
    ) == [128, 128]


def test_best_fit_matches_hand_computed_packing():
    packer, closed_windows = BestFitPacker(capacity=10, limit=2, first_id=0), []
    for length in [6, 7, 2, 10, 5, 4, 5, 8, 8, 1]:
        closed_windows += packer.place(length, length)
        assert len(packer.open) <= 2
    assert [window.pieces for window in closed_windows + packer.open] == [
        [(10, 0)],
        [(7, 0), (2, 7)],
        [(6, 0), (4, 6)],
        [(5, 0), (5, 5)],
        [(8, 0), (1, 8)],
        [(8, 0)],
    ]
    assert [window.sequence_id for window in packer.open] == [4, 5]


def test_pads_sequences_unless_length_is_power_of_two(table):
    docs_df = table((n, generate_prose(n, words=1 + n % 9)) for n in range(60))
    chunks_df = pack_documents(docs_df, TOKENIZER_FILE, 1, capacity=20, open_windows=1)
    ids_by_sequence = defaultdict(bytes)
    for sequence_id, _, ids in tuples(chunks_df, "sequence_id", "offset", "ids"):
        ids_by_sequence[sequence_id] += ids
    lengths = {len(ids) // 4 for ids in ids_by_sequence.values()}
    assert 16 in lengths and 19 in lengths
    assert dict(
        tuples(assemble_sequences(chunks_df, capacity=20), "sequence_id", "ids")
    ) == {
        sequence_id: ids if len(ids).bit_count() == 1 else ids.ljust(80, b"\0")
        for sequence_id, ids in ids_by_sequence.items()
    }


def test_empty_input(table):
    assert pack_documents(table([]), TOKENIZER_FILE, 1).collect() == []
