"""Test BPE encoding against tiktoken and streaming decoding against Python's UTF-8 decoder."""

import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.bpe import (
    SPLIT_PATTERN,
    Codec,
    decode_ids,
    encode_texts,
    parse_ranks,
)
from tallyhouse.llm.jobs import token_round_trip
from tallyhouse.llm.recipe import BYTE_RANKS
from tallyhouse.llm.transducer import Transducer
from tallyhouse.llm.utf8 import Utf8StreamDecoder
from tallyhouse.llm.vocabulary import EncodingCache, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    prose,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

BYTES = {bytes([byte]): byte for byte in range(256)}
BOUNDARY_BYTES = b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff"
deterministic_settings = settings(
    database=None, derandomize=True, deadline=None, max_examples=300
)


def load_ranks(name: str) -> dict[bytes, int]:
    return parse_ranks(Path(get_tokenizer_path(name)).read_bytes())


def make_tiktoken_encoder(ranks: dict[bytes, int]):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize("name", [BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_encoding_matches_tiktoken_and_round_trips(name):
    codec = Codec(load_ranks(name))
    reference_encode = make_tiktoken_encoder(load_ranks(name))
    fragments = st.sampled_from(
        [*" \n\t\x1c\x85\xa0-=0é語", "the", "ing", "'s", "'LL", "=" * 70]
    )

    @deterministic_settings
    @given(
        st.lists(
            fragments | st.characters(exclude_categories=["Cs", "Cn"]), max_size=60
        ).map("".join)
    )
    def check_round_trip(text):
        (ids,) = codec.encode([text]).to_pylist()
        assert ids == reference_encode(text)
        assert "".join(codec.decode_stream([token_id] for token_id in ids)) == text

    check_round_trip()


@pytest.mark.parametrize("seed", range(8))
def test_random_vocabularies_match_tiktoken_with_arc_eviction(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(60)
    )
    ranks = BYTES | {token: 256 + rank for rank, token in enumerate(tokens)}
    transducer = Transducer(ranks, max_arcs=50)
    reference_encode = make_tiktoken_encoder(ranks)
    for size in range(1, 120):
        piece = bytes(rng.choices(b"abc", k=size % 40 + 1))
        assert np.frombuffer(
            transducer.encode(piece), np.int32
        ).tolist() == reference_encode(piece.decode())


def test_lookahead_is_bounded_for_long_input():
    ranks = load_ranks(BYTE_RANKS)
    transducer = Transducer(ranks)
    state = b""
    max_lookahead = 0
    for byte in prose(0, 4000).replace(" ", "").encode() + b"a" * 5000 + b"-" * 5000:
        _, state = transducer.step(state, byte)
        max_lookahead = max(max_lookahead, len(state))
    assert max_lookahead <= 2 * max(map(len, ranks))


@deterministic_settings
@given(st.lists(st.lists(st.sampled_from(BOUNDARY_BYTES), max_size=4).map(bytes)))
def test_streaming_decode_matches_builtin_for_invalid_utf8(chunks):
    decoder = Utf8StreamDecoder()
    assert "".join(map(decoder.feed, chunks)) + decoder.close() == b"".join(
        chunks
    ).decode(errors="replace")


def test_emits_character_on_its_final_byte():
    assert list(Codec(BYTES).decode_stream([byte] for byte in "a🙂".encode())) == [
        "a",
        "",
        "",
        "",
        "🙂",
        "",
    ]


def test_cache_returns_correct_encodings_at_capacity():
    cache = EncodingCache(lambda words: [word.encode() for word in words], capacity=4)
    for words in (list("abcdef"), list("fagh"), ["b", "x" * 50]):
        assert cache.encode(words) == [word.encode() for word in words]


def test_edge_case_rows_round_trip_and_are_encoded_once(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, prose(0, 400_000)]
    ranks_path = get_tokenizer_path(BYTE_RANKS)
    decoded_df = decode_ids(
        encode_texts(
            add_conflicting_columns(documents(spark, texts)).coalesce(2), ranks_path
        ),
        ranks_path,
    )
    assert get_physical_plan(decoded_df).count("encode(") == 1
    reference_encode = make_tiktoken_encoder(load_ranks(BYTE_RANKS))
    assert collect_sorted_rows(decoded_df, "doc_id", "token_ids", "decoded") == [
        (doc_id, reference_encode(text or ""), text or "")
        for doc_id, text in enumerate(texts)
    ]
    assert_conflicting_columns_preserved(decoded_df.filter("doc_id < 3"))


def test_null_and_unknown_ids_decode_to_replacement_character(spark):
    tokens_df = spark.createDataFrame(
        [(None,), ([],), ([64, None, -7, 10**6, 65],)], "token_ids array<int>"
    ).coalesce(1)
    assert collect_sorted_rows(
        decode_ids(tokens_df, get_tokenizer_path(BYTE_RANKS)), "decoded"
    ) == [("",), ("",), ("a���b",)]


def test_sample_digests_match_reference(spark, sample_dir):
    reference_encode = make_tiktoken_encoder(load_ranks(BYTE_RANKS))
    expected = []
    for doc_id, text in collect_sorted_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    ):
        ids = np.array(reference_encode(text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(ids).hexdigest(),
                sha256(text.encode()).hexdigest(),
            )
        )
    assert collect_sorted_rows(token_round_trip(spark, sample_dir)) == expected
