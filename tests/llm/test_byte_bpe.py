from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from stockwright.llm import queries
from stockwright.llm.byte_bpe import (
    ByteEncoder,
    decode_ids,
    encode_and_decode,
    encode_texts,
    read_ranks,
)
from stockwright.llm.columnar import Ragged
from stockwright.llm.frames import read_table, tokenizer_file
from stockwright.llm.lexicon import Lexicon
from stockwright.llm.merge_replay import Merges
from tests.tables import assert_same_rows, tuples

TOKENIZER_FILE = tokenizer_file(queries.BYTE_RANKS)
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
FRAGMENTS = [*"'stre1.é日🙂 \n\t\u00a0\x1c", "  ", "the", "aaaaa", "....", "ha"]


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def make_reference_encoder(path):
    ranks = read_ranks(path)
    encoding = tiktoken.Encoding(
        "own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: pack_token_ids(encoding.encode_ordinary(text or ""))


@pytest.fixture(scope="module", params=[queries.BYTE_RANKS, "byte_bpe_50k.tiktoken"])
def encoders(request):
    path = tokenizer_file(request.param)
    return ByteEncoder(read_ranks(path)), make_reference_encoder(path)


def test_sample_matches_tiktoken_and_is_encoded_once(spark, sample_dir, capsys):
    encode = make_reference_encoder(TOKENIZER_FILE)
    expected = []
    for doc_id, text in tuples(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        digests = (sha256(data).hexdigest() for data in (encode(text), text.encode()))
        expected.append((doc_id, len(encode(text)) // 4, *digests))
    result_df = queries.bpe_round_trip(spark, sample_dir)
    assert_same_rows(result_df, expected)
    result_df.explain()
    assert capsys.readouterr().out.count("(text#") == 1


@pytest.fixture(params=["at once", "in two steps"])
def round_trip(request):
    if request.param == "at once":
        return lambda df: encode_and_decode(df, TOKENIZER_FILE)
    return lambda df: decode_ids(encode_texts(df, TOKENIZER_FILE), TOKENIZER_FILE)


def test_edge_case_rows_round_trip(odd_docs, odd_rows, round_trip):
    encode = make_reference_encoder(TOKENIZER_FILE)
    assert_same_rows(
        round_trip(odd_docs).select("doc_id", "ids", "decoded"),
        [(doc_id, encode(text), (text or "").encode()) for doc_id, text in odd_rows],
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join))
)
def test_encoding_matches_tiktoken_for_arbitrary_text(encoders, texts):
    encoder, reference_encoder = encoders
    assert encoder(pa.array(texts, pa.string())).to_pylist() == list(
        map(reference_encoder, texts)
    )


def test_encoding_matches_tiktoken_for_first_two_unicode_planes(encoders):
    encoder, reference_encoder = encoders
    texts = [f"{c}'s  {c}" for c in map(chr, [*range(0xD800), *range(0xE000, 0x20000)])]
    assert encoder(pa.array(texts)).to_pylist() == list(map(reference_encoder, texts))


def test_invalid_token_ids_decode_to_null(table):
    valid_ids = make_reference_encoder(TOKENIZER_FILE)("fine")
    rows = enumerate(
        [valid_ids[:-1], valid_ids, None, pack_token_ids([1, 2**32 - 1]), b""]
    )
    decoded_df = decode_ids(table(rows, "doc_id long, ids binary"), TOKENIZER_FILE)
    assert tuples(decoded_df, "doc_id", "decoded") == list(
        enumerate([None, b"fine", None, None, b""])
    )


def test_lexicon_is_correct_after_cache_eviction():
    def to_uppercase(words):
        return pa.array([word.upper() for word in words.to_pylist()])

    lexicon = Lexicon(max_bytes=60)
    for text in [b"a bb ccc a", b"dddd a bb eeeee ffffff", b"ccc g a", b"eeeee"] * 2:
        data = Ragged.of_bytes(pa.array([text]))
        assert lexicon.encode(
            data, data.values == ord(" "), to_uppercase
        ).to_pylist() == [text.upper()]


def test_rejects_ranks_with_invalid_merge_order():
    with pytest.raises(ValueError, match="token 256"):
        Merges({bytes([byte]): byte for byte in range(256)} | {b"abc": 256, b"ab": 257})


def test_empty_input(table, round_trip):
    assert round_trip(table([])).collect() == []
