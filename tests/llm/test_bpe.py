"""Tests comparing the BPE transducer with tiktoken, and streaming with whole-text decoding."""

import os
import sys
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ranktide.llm import bpe
from ranktide.llm.transducer import MergeTransducer, Utf8StreamDecoder
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

FRAGMENTS = [
    *"ab'sS1٣-=_ \n\t\r\x1c\x85 é語😀",
    "ing",
    " the",
    "'ll",
    "<|endoftext|>",
    "=" * 70,
]
TEXT_PARTS = st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")
BYTES = [*"aé語😀".encode(), 0xC0, 0xED, 0xA0, 0xFF]


def build_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module", params=["byte_bpe_50k", "byte_bpe_multi_50k"])
def tokenizer(request):
    return bpe.Tokenizer.from_file(
        Path(os.environ["TOKENIZER_DIR"], f"{request.param}.tiktoken")
    )


@pytest.fixture(scope="module")
def library(tokenizer):
    return build_tiktoken_encoding(tokenizer.ranks)


@settings(deadline=None, max_examples=300)
@given(text=st.lists(TEXT_PARTS, max_size=60).map("".join))
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, library, text):
    token_ids = tokenizer.encode(text)
    assert token_ids.tolist() == library.encode_ordinary(text)
    assert "".join(tokenizer.decode_stream(token_ids, step=1)) == text


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken(kind):
    ranks = {bytes([byte]): byte for byte in range(256)}
    reference = tiktoken.Encoding(
        "own", pat_str=kind, mergeable_ranks=ranks, special_tokens={}
    )
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    matched = bytes(bpe.Tokenizer(ranks, kind).encode(text).tolist()).decode()
    assert not set(matched) ^ set(reference.decode(reference.encode_ordinary(text)))


@pytest.mark.parametrize(
    "text", ["a\u088f's é", "\ufeff1\U00011de0'll \U000323b0't \uffff"]
)
def test_characters_newer_than_tiktoken_split_like_symbols(tokenizer, library, text):
    token_ids = tokenizer.encode(text)
    assert token_ids.tolist() == library.encode_ordinary(text)
    assert "".join(tokenizer.decode_stream(token_ids)) == text


@settings(deadline=None, max_examples=100)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", min_size=1),
)
def test_arbitrary_ranks_match_tiktoken_despite_arc_eviction(merges, text):
    tokens = [bytes([byte]) for byte in range(256)] + [
        merge.encode() for merge in merges
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    transducer = MergeTransducer(ranks, max_arcs=5)
    assert transducer.encode(text.encode()) == build_tiktoken_encoding(
        ranks
    ).encode_ordinary(text)
    assert transducer.arcs <= 5


@pytest.mark.parametrize(
    "piece",
    [b"a" * 3000, b"-" * 3000, generate_text(1, 900).replace(" ", "").encode()],
    ids=len,
)
def test_tokens_are_emitted_after_bounded_lookahead(tokenizer, piece):
    transducer = MergeTransducer(tokenizer.ranks)
    pending = b""
    max_token_length = max(map(len, tokenizer.ranks))
    for byte in piece:
        _, pending = transducer.read(bytes([byte]), pending)
        assert len(pending) <= 3 * max_token_length


@given(st.lists(st.lists(st.sampled_from(BYTES), max_size=4).map(bytes)))
def test_stream_decoding_is_independent_of_chunk_boundaries(parts):
    decoder = Utf8StreamDecoder()
    decoded = "".join(map(decoder.feed, parts)) + decoder.close()
    assert decoded == b"".join(parts).decode(errors="replace")


def test_multibyte_character_is_buffered_until_complete(tokenizer):
    token_ids = np.array([tokenizer.ranks[bytes([byte])] for byte in "😀".encode()])
    assert list(tokenizer.decode_stream(token_ids, step=1)) == ["", "", "", "😀", ""]


def test_dataframe_encoding_round_trips(spark, tokenizer, library):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 60_000)]
    encoded_df = bpe.encode(documents(spark, enumerate(texts)), tokenizer)
    assert [row.token_ids for row in sorted(encoded_df.collect())] == [
        library.encode_ordinary(text or "") for text in texts
    ]
    decoded_rows = sorted(bpe.decode(encoded_df, tokenizer).collect())
    assert [row.text for row in decoded_rows] == [text or "" for text in texts]


def test_null_and_unknown_ids_decode_to_replacement_character(spark, tokenizer):
    rows = [
        (1, None),
        (2, [tokenizer.ranks[b"a"], None, -1, 10**6, tokenizer.ranks[b"\xc3"]]),
    ]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "doc_id long, token_ids array<int>"), tokenizer
    )
    assert sorted(decoded_df.collect()) == [(1, ""), (2, "a" + "�" * 4)]
