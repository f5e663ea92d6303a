import os
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, generate_text, table, with_conflicting_columns
from viewmill.llm.byte_bpe import (
    SPLIT_PATTERN,
    Codec,
    decode,
    encode,
    read_ranks,
    build_sentencepiece_model,
    stand_ins,
)
from viewmill.llm.queries import (
    RANK_FILE,
    read_corpus_table,
    token_digests,
    load_tokenizer_model,
)

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def model() -> bytes:
    return load_tokenizer_model()


@pytest.fixture(scope="module")
def codec(model) -> Codec:
    return Codec(model, masks=stand_ins())


@pytest.fixture(scope="module")
def expected():
    ranks = read_ranks(Path(os.environ["TOKENIZER_DIR"]) / RANK_FILE)
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(deadline=None, max_examples=300)
@given(
    st.text(
        st.characters(exclude_categories=("Cs",))
        | st.sampled_from(" \n\t'se1\x1c\u00a0")
    )
)
def test_encoding_matches_tiktoken_and_round_trips(codec, expected, text):
    token_ids = codec.encode(pa.array([text]))
    assert token_ids.to_pylist() == [expected(text)] and codec.decode(
        token_ids
    ).to_pylist() == [text.encode()]


def test_latest_unicode_characters_match_tiktoken(codec, expected):
    texts = [
        f"the{character}'s {character}12 é{character}{character}."
        for character in map(chr, stand_ins())
    ]
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == [
        expected(text) for text in texts
    ]


def test_merges_follow_rank_order_and_skip_in_vocabulary_pre_tokens():
    codec = Codec(
        build_sentencepiece_model(
            SINGLE_BYTE_RANKS | {b"bc": 256, b"ab": 257, b"aa": 258, b"xyz": 259}
        )
    )
    token_ids = codec.encode(pa.array(["abc", "aaa", "xyz", "xyzz"]))
    assert token_ids.to_pylist() == [[97, 256], [258, 97], [259], [120, 121, 122, 122]]


@pytest.mark.parametrize("ranks", [{b"a": 0}, SINGLE_BYTE_RANKS | {b"ab": 300}])
def test_rejects_invalid_vocabulary(ranks):
    with pytest.raises(ValueError):
        build_sentencepiece_model(ranks)


def test_edge_case_rows_round_trip(spark, model, expected):
    texts = [
        None,
        "",
        "  \n",
        "<|endoftext|><unk>▁\x00",
        "a" * 5000,
        generate_text(1, 250_000),
        "same",
        "same",
    ]
    docs = with_conflicting_columns(
        documents(spark, enumerate(texts)), "token_ids", "computed"
    )
    actual = decode(encode(docs, model), model).orderBy("doc_id").collect()
    assert [(row.token_ids, row.decoded, row.computed) for row in actual] == [
        (expected(text or ""), (text or "").encode(), "mine") for text in texts
    ]
    assert decode(encode(documents(spark, []), model), model).collect() == []


def test_unknown_ids_decode_to_null(spark, model):
    tokens_df = table(
        spark, "token_ids array<int>", [(None,), ([-1],), ([10**6],), ([None],)]
    )
    assert [row.decoded for row in decode(tokens_df, model).collect()] == [
        b"",
        None,
        None,
        None,
    ]


def test_sample_corpus_digests_match_reference(spark, sample_dir, expected):
    docs = read_corpus_table(spark, sample_dir, "documents")
    for row in token_digests(spark, sample_dir).join(docs, "doc_id").collect():
        token_ids = expected(row.text)
        assert (row.n_tokens, row.ids_sha256) == (
            len(token_ids),
            sha256(",".join(map(str, token_ids)).encode()).hexdigest(),
        )
        assert row.decoded_sha256 == sha256(row.text.encode()).hexdigest()
