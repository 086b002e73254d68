"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
import random
import struct
from itertools import product

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from dinelink.llm import bpe, queries
from dinelink.llm.pre_tokens import splitter_for
from dinelink.llm.vocabulary import SPLIT_PATTERN, read_ranks
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support.comparing import collect_sorted_tuples
from tests.support.plans import get_plan_text
from tests.support.rows import make_df


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


RANKS = read_ranks()
ENCODER = bpe.Encoder(RANKS, splitter_for())
EXPECTED = make_tiktoken_encoder(RANKS)


def test_rank_queue_orders_by_rank_then_position():
    rng = random.Random(1)
    queue = bpe.RankQueue(300_000)
    ranks = [0, 63, 64, 4095, 4096, 299_999, *rng.choices(range(300_000), k=50)]
    entries = [
        (rng.choice(ranks), position) for position in rng.sample(range(1000), 500)
    ]
    for entry in entries:
        queue.push(*entry)
    assert list(queue.drain()) == sorted(entries)
    assert list(queue.drain()) == []


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.text(
        st.sampled_from(" \n\t\r\x1c\x85\xa0'stl1")
        | st.characters(exclude_categories=["Cs"])
    )
)
def test_token_ids_match_tiktoken_for_arbitrary_text(text):
    assert ENCODER.encode_all(pa.array([text])).to_pylist() == [EXPECTED(text)]


def test_token_ids_match_tiktoken_for_recent_and_unassigned_code_points(spark):
    code_points = [*range(0xD800), *range(0xE000, 0x40000)]
    texts = [
        "".join(f"{chr(code)}'s 1{chr(code)}" for code in code_points[start::100])
        for start in range(100)
    ]
    encoded = bpe.encode(documents(spark, enumerate(texts)))
    assert [row.token_ids for row in encoded.collect()] == list(map(EXPECTED, texts))


@pytest.mark.parametrize("seed", range(5))
def test_merge_can_enable_lower_rank_merge(seed):
    rng = random.Random(seed)
    multibyte_tokens = [
        bytes(letters)
        for size in (2, 3, 4, 5)
        for letters in product(b"ab", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(multibyte_tokens, 40)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = ["".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(200)]
    encoded = bpe.Encoder(ranks, splitter_for()).encode_all(pa.array(texts))
    assert encoded.to_pylist() == list(map(make_tiktoken_encoder(ranks), texts))


@pytest.mark.parametrize(
    "there_and_back", [lambda docs: bpe.decode(bpe.encode(docs)), bpe.round_trip]
)
def test_round_trip_handles_edge_case_rows(spark, there_and_back):
    long_texts = [
        "a" * 100_001,
        generate_text(1, 30_000).replace(" ", ""),
        generate_text(2, 250_000),
    ]
    texts = [None, "", " ", "<|endoftext|>", "it's 寿司 🍣\r\n\0", *long_texts]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    result = there_and_back(with_conflicting_columns(documents(spark, rows)))
    expected = [
        (doc_id, EXPECTED(text or ""), (text or "").encode(), "own")
        for doc_id, text in rows
    ]
    assert (
        list(
            map(
                tuple,
                result.select("doc_id", "token_ids", "decoded", "score").collect(),
            )
        )
        == expected
    )


def test_unknown_ids_decode_to_null(spark):
    id_lists = [[RANKS[b"\xe5"]], [], None, [1, None], [-1], [len(RANKS)]]
    decoded = bpe.decode(
        make_df(spark, "number int, token_ids array<long>", enumerate(id_lists))
    )
    assert [
        value for _, value in collect_sorted_tuples(decoded, "number", "decoded")
    ] == [b"\xe5", b"", None, None, None, None]


def test_empty_input_returns_no_rows(spark):
    assert bpe.decode(bpe.encode(documents(spark, []))).collect() == []


def test_rejects_vocabulary_with_missing_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="lacks a token"):
        read_ranks(str(tmp_path / "ranks"))


def test_round_trip_query_hashes_token_ids_and_text(spark, sample_dir):
    def compute_expected_summary(text):
        ids = EXPECTED(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    rows = collect_sorted_tuples(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, *compute_expected_summary(text or "")) for doc_id, text in rows
    ]
    result = queries.token_round_trip(spark, sample_dir)
    assert get_plan_text(result).count("by_slices(") == 1
    assert collect_sorted_tuples(result) == expected
