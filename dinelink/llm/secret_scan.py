"""Detect credentials in text using regex patterns and token efficiency.

Patterns only detect secrets with a known format. A tokenizer trained on natural language and code compresses random
strings poorly: it averages three to five characters per token on prose, but only one or two on a key. Long strings
with few characters per token are therefore also reported, unless they match a known digest or identifier format.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from dinelink.llm.batches import apply_sliced_udf
from dinelink.llm.vocabulary import read_ranks

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

# Known secret formats: a value assigned to a credential-like name, a cloud access key id, and a long hex string.
_ASSIGNMENT_PATTERN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
_MIN_ASSIGNED_LENGTH = 12
_ACCESS_KEY_PATTERN = re.compile("AKIA[A-Z0-9]{14,}")
_HEX_PATTERN = re.compile("[0-9a-f]{16,}")

# Strings that may tokenize poorly but are not secrets.
_ALLOWLIST_PATTERN = re.compile(
    r"""
      (?:[0-9a-fA-F]{8}){4,8} | [0-9a-fA-F]{96} | [0-9a-fA-F]{128}     # digests, from MD5 to SHA-512
    | (?:md5|sha1|sha256|sha384|sha512)-.*                            # integrity values, which name their digest
    | [0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}            # UUIDs
    | [_/+-]*+(?:(?:(?>[A-Z]?[a-z]++(?:[A-Z][a-z]{2,})*+|[A-Z]++)[0-9]*+|[0-9]++)(?:[_/+-]++|$))*+
                                                                      # words, numbers, identifiers and paths of them
    """,
    re.VERBOSE,
)

# Pre-tokenization pattern for candidates. The bounded quantifiers keep the runtime linear in candidate length.
_CANDIDATE_SPLIT_PATTERN = "[A-Za-z]{1,256}|[0-9]{1,256}|[^A-Za-z0-9]{1,256}"

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def find_secrets(
    docs: DataFrame,
    ranks_path: str | None = None,
    text_col: str = "text",
    min_length: int = 20,
    max_chars_per_token: float = 2.0,
) -> DataFrame:
    """Add or replace a `secrets` column with the spans detected in each row's full text.

    Each span has a `kind` from `KINDS`, a `start` and an exclusive `end`, in code points. Spans are sorted by start,
    then kind; spans of the same kind don't overlap. An assignment span includes the variable name. A 'random' span
    is a string of at least `min_length` base64 characters that fails the token efficiency check and is not contained
    in another span.

    Null or empty text has no secrets. Other columns and duplicate rows are preserved, and no shuffle is needed.
    """
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    secrets = apply_sliced_udf(
        text_col,
        "array<struct<kind:string,start:bigint,end:bigint>>",
        lambda: _SecretScanner(
            broadcast_ranks.value, min_length, max_chars_per_token
        ).scan_all,
    )
    return docs.withColumn("secrets", secrets)


class _SecretScanner:
    def __init__(
        self, ranks: dict[bytes, int], min_length: int, max_chars_per_token: float
    ):
        self._encoding = tiktoken.Encoding(
            "scan",
            pat_str=_CANDIDATE_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._candidate = re.compile(f"([A-Za-z0-9+/_-]{{{min_length},}})={{0,2}}")
        self._max_chars_per_token = max_chars_per_token

    def scan_all(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self._scan, texts.to_pylist()), _SPANS_TYPE)

    def _scan(self, text: str) -> list[tuple[str, int, int]]:
        matches = sorted(
            [*_find_pattern_matches(text), *self._random_strings(text)],
            key=lambda span: span[1],
        )
        spans, max_end = [], 0
        for kind, start, end in matches:
            if kind != "random" or end > max_end:
                spans.append((kind, start, end))
            max_end = max(max_end, end)
        return spans

    def _random_strings(self, text: str) -> Iterator[tuple[str, int, int]]:
        for match in self._candidate.finditer(text):
            candidate = match[1]
            if _ALLOWLIST_PATTERN.fullmatch(candidate):
                continue
            if (
                len(candidate) / len(self._encoding.encode_ordinary(candidate))
                <= self._max_chars_per_token
            ):
                yield "random", *match.span()


def _find_pattern_matches(text: str) -> Iterator[tuple[str, int, int]]:
    for match in _ASSIGNMENT_PATTERN.finditer(text):
        if len(match[2]) >= _MIN_ASSIGNED_LENGTH:
            yield "assign", *match.span()
    for kind, pattern in (("access", _ACCESS_KEY_PATTERN), ("hex", _HEX_PATTERN)):
        for match in pattern.finditer(text):
            yield kind, *match.span()
