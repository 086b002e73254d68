"""Byte-level BPE vocabularies in the tiktoken format: one line per token, with its base64-encoded bytes and rank."""

import base64
import os

DEFAULT_FILE = "byte_bpe_multi_50k.tiktoken"

# The pre-tokenization pattern used by these vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Vocabularies are broadcast, so their file size is capped.
MAX_FILE_BYTES = 64 << 20


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read the token-to-rank mapping from `path`, defaulting to `DEFAULT_FILE` in the TOKENIZER_DIR directory."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    if os.path.getsize(path) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    with open(path, "rb") as vocab_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, vocab_file))
        }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} lacks a token for some byte, so it can't encode every text"
        )
    return ranks
