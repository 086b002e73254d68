"""Tests for secret scanning. All keys, tokens and passwords here are fake."""

import base64
import hashlib
import random
import string

import pytest

from dinelink.llm import queries
from dinelink.llm.secret_scan import find_secrets
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support.comparing import collect_sorted_tuples

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00000000"


@pytest.fixture
def scan(spark):
    def find_spans(*texts):
        result_df = find_secrets(
            with_conflicting_columns(documents(spark, enumerate(texts)))
        )
        return [
            list(map(tuple, spans))
            for _, spans in collect_sorted_tuples(result_df, "doc_id", "secrets")
        ]

    return find_spans


def test_known_patterns_match_from_minimum_length(scan):
    cases = {
        "PassWord = 'made-up-word'": [("assign", 0, 24)],
        "password = 'made-up-wor'": [],
        '{"apikey":"made.up/value"}': [("assign", 2, 24)],
        "to\N{KELVIN SIGN}en=made-up-value": [],
        "token=secret: made-up-value": [],
        FAKE_ACCESS_KEY: [("access", 0, 18)],
        FAKE_ACCESS_KEY[:-1]: [],
        "🍣 0123456789abcdef": [("hex", 2, 18)],
        "0123456789abcde": [],
        "token=0123456789abcdef": [("assign", 0, 22), ("hex", 6, 22)],
    }
    assert scan(*cases) == list(cases.values())


@pytest.mark.parametrize(
    "alphabet",
    [string.ascii_letters + string.digits, string.ascii_lowercase + string.digits],
)
def test_detects_random_strings_without_known_pattern(scan, alphabet):
    rng = random.Random(1)
    keys = ["".join(rng.choices(alphabet, k=rng.randint(24, 60))) for _ in range(300)]
    results = scan(*(f"use {key} to sign in" for key in keys))
    assert (
        sum(spans == [("random", 4, 4 + len(key))] for key, spans in zip(keys, results))
        >= 291
    )


def test_digests_identifiers_and_words_are_not_flagged(scan):
    digest = hashlib.sha256(b"made up")
    non_secrets = [
        digest.hexdigest().upper(),
        "sha256-" + base64.b64encode(digest.digest()).decode(),
        "123e4567-e89b-12d3-a456-426614174000",
        "AbstractSingletonProxyFactoryBean",
        "parseHTTPResponseHeadersV2",
        "MAX_QP_WR_SGE_CNT_X86_64",
        "/usr/lib/x86_64-linux-gnu/libz",
        "Donaudampfschifffahrtsgesellschaft",
        "2025-06-16/2025-06-17/0001",
    ]
    assert scan(*non_secrets) == [[]] * len(non_secrets)


def test_random_string_inside_known_pattern_is_reported_once(scan):
    assert scan("secret: q7Zp2Xv9Lk4Rw8Ty3Nb6Jh5") == [[("assign", 0, 31)]]


def test_handles_edge_case_rows(spark, scan):
    long_text = "word " * 400_000 + FAKE_ACCESS_KEY
    expected = [
        [],
        [],
        [("access", 2_000_000, 2_000_018)],
        [],
        [("random", 0, 300_000)],
    ]
    assert scan(None, "", long_text, "z" * 300_000, "q7Z" * 100_000) == expected
    assert scan() == []
    duplicates_df = find_secrets(documents(spark, [(None, FAKE_ACCESS_KEY)] * 2))
    assert (
        collect_sorted_tuples(duplicates_df, "doc_id", "secrets")
        == [(None, [("access", 0, 18)])] * 2
    )


def test_query_lists_and_hashes_spans(spark, tmp_path):
    text = "token=0123456789abcdef and q7Zp2Xv9Lk4Rw8Ty3Nb6Jh5"
    documents(spark, [(1, text), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    pattern_spans = "assign:0:22,hex:6:22"
    assert collect_sorted_tuples(queries.secret_spans(spark, str(tmp_path))) == [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(pattern_spans.encode()).hexdigest(),
            f"{pattern_spans},random:27:50",
            1,
        ),
        (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "", 0),
    ]
