"""Test byte-pair encoding against tiktoken on whole texts, and check that decoding round-trips."""

import hashlib
import os
import random

import pytest
import tiktoken

from kerbside.llm import bpe
from kerbside.llm.queries import (
    bpe_round_trip,
    load_multilingual_vocabulary,
    read_table,
)
from tests.llm.corpora import documents, generate_text
from tests.support import assert_rows, make_df, to_sorted_tuples

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
TINY_VOCABULARY = bpe.Vocabulary(
    BYTE_RANKS | {b"bc": 256, b"ab": 257, b" a": 258, b" abc": 259}
)
requires_vocabulary = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)


def build_reference_encoder(vocabulary):
    encoding_kwargs = {
        "pat_str": vocabulary.pattern,
        "mergeable_ranks": vocabulary.ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("whole", **encoding_kwargs).encode_ordinary


def test_merges_lowest_rank_first_within_word_boundaries(spark):
    encoded_df = bpe.encode(
        documents(spark, [(1, "abc abc"), (2, "a b"), (3, None)]), TINY_VOCABULARY
    )
    assert_rows(encoded_df, [(1, [97, 256, 259]), (2, [97, 32, 98]), (3, [])])


@requires_vocabulary
def test_token_ids_match_tiktoken_and_round_trip(spark):
    rng = random.Random(6)
    vocabulary = load_multilingual_vocabulary()
    texts = [
        None,
        "",
        " ",
        "a  b \n\n  c\t\r\n",
        "It's I'LL they're",
        "<|endoftext|>",
        "\0\x1c\x85\xa0 \u2028 x",
    ]
    texts += [
        "日本語 １２３ ½ e\u0301 🚕🚕 \ufffd",
        "ab" * 20_000,
        generate_text(rng, 150_000, "cc"),
    ]
    texts += [
        "".join(rng.choices([*"ab1's \n.é漢\x1f\u3000", "  "], k=60))
        for _ in range(100)
    ]
    rows = [*enumerate(texts), (None, "no id"), (1, "same id"), (1, "same id")]
    encode = build_reference_encoder(vocabulary)
    decoded_df = bpe.decode(
        bpe.encode(documents(spark, rows), vocabulary, block_words=2000), vocabulary
    )
    assert_rows(
        decoded_df,
        [(doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in rows],
    )


def test_decode_handles_null_empty_and_invalid_token_ids(spark):
    cases = [
        (None, b""),
        ([], b""),
        ([257, 200], b"ab\xc8"),
        ([97, None], None),
        ([97, 999], None),
        ([-1], None),
    ]
    token_ids_df = make_df(
        spark,
        "token_ids array<bigint>, decoded binary",
        [(ids, b"?") for ids, _ in cases],
    )
    assert_rows(bpe.decode(token_ids_df, TINY_VOCABULARY), cases)


@requires_vocabulary
def test_round_trip_query_returns_token_id_and_text_digests(spark, export):
    encode = build_reference_encoder(load_multilingual_vocabulary())
    expected = []
    for doc_id, text in to_sorted_tuples(
        read_table(spark, export, "documents").select("doc_id", "text")
    ):
        ids = encode(text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_rows(bpe_round_trip(spark, export), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        bpe.decode(
            bpe.encode(documents(spark, []), TINY_VOCABULARY), TINY_VOCABULARY
        ).collect()
        == []
    )


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})
