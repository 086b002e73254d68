"""Byte-level BPE encoding and decoding that produces the same token ids as tiktoken.

The symbols of a pre-token form a linked list. Each mergeable adjacent pair goes into a bucket queue keyed by rank,
and a three-level bitmap over the buckets finds the lowest rank in three find-first-set steps. No step scans the
pre-token, so a run of a million letters costs about as much per byte as a word does. Pre-tokens are independent,
so many share one queue, which amortizes the search for each rank.

The operators work row by row without a shuffle.
"""

from collections.abc import Callable, Iterator
from itertools import accumulate, chain, filterfalse, pairwise
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dinelink.llm.batches import apply_sliced_udf, counts_to_offsets, pack_arrays
from dinelink.llm.pre_tokens import PreTokenizer, splitter_for
from dinelink.llm.vocabulary import SPLIT_PATTERN, read_ranks

# Each task caches token ids by pre-token and clears the cache once its pre-tokens exceed this many bytes.
_MAX_CACHE_BYTES = 6 << 20


def encode(
    docs: DataFrame,
    ranks_path: str | None = None,
    text: str = "text",
    split_pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Encode each row's full text into a `token_ids` column, replacing any existing column of that name.

    Null or empty text yields an empty array. Special token strings are encoded as ordinary text. Other columns and
    duplicate rows are preserved.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    splitter = splitter_for(split_pattern)
    ids = apply_sliced_udf(
        text, "array<int>", lambda: Encoder(ranks.value, splitter).encode_all
    )
    return docs.withColumn("token_ids", ids)


def decode(
    docs: DataFrame, ranks_path: str | None = None, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode each row's token ids into a `decoded` column, replacing any existing column of that name.

    The output is binary because a truncated id list may end mid-character. An empty list yields empty bytes. A null
    list, or one containing a null or unknown id, yields null.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    return docs.withColumn(
        "decoded",
        apply_sliced_udf(token_ids, "binary", lambda: Decoder(ranks.value).decode_all),
    )


def round_trip(
    docs: DataFrame,
    ranks_path: str | None = None,
    text: str = "text",
    pack_ids: bool = False,
) -> DataFrame:
    """Encode and then decode, using one Python worker per task instead of two.

    With `pack_ids`, `token_ids` is binary in the training file format: little-endian 32-bit integers.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    splitter = splitter_for(SPLIT_PATTERN)
    field_names = ["token_ids", "decoded"]

    def make_transform() -> Callable[[pa.Array], pa.Array]:
        encoder = Encoder(ranks.value, splitter)
        decoder = Decoder(ranks.value)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder.encode_all(texts)
            output_ids = (
                pack_arrays(
                    ids.flatten().to_numpy().astype("<u4"),
                    ids.value_lengths().to_numpy(),
                )
                if pack_ids
                else ids
            )
            return pa.StructArray.from_arrays(
                [output_ids, decoder.decode_all(ids)], field_names
            )

        return encode_and_decode

    result = apply_sliced_udf(
        text,
        f"token_ids {'binary' if pack_ids else 'array<int>'}, decoded binary",
        make_transform,
    )
    return docs.withColumns({name: result[name] for name in field_names})


class RankQueue:
    """A bucket queue of positions by merge rank. Leaf bits mark non-empty buckets; parent bits mark non-zero words."""

    def __init__(self, rank_count: int):
        self._buckets: list[list[int]] = [[] for _ in range(rank_count)]
        self._leaves = [0] * (rank_count // 64 + 1)
        self._branches = [0] * (rank_count // 4096 + 1)
        self._root = 0
        self._lowest_rank = rank_count

    def push(self, rank: int, position: int) -> None:
        bucket = self._buckets[rank]
        if not bucket:
            self._flip(rank)
            self._lowest_rank = min(self._lowest_rank, rank)
        bucket.append(position)

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop (rank, position) pairs, lowest first, until empty. Other ranks may be pushed during iteration."""
        while self._root:
            branch = _lowest_set_bit(self._root)
            leaf = branch * 64 + _lowest_set_bit(self._branches[branch])
            rank = self._lowest_rank = leaf * 64 + _lowest_set_bit(self._leaves[leaf])
            bucket = self._buckets[rank]
            bucket.sort(reverse=True)
            while bucket and rank == self._lowest_rank:
                yield rank, bucket.pop()
            if not bucket:
                self._flip(rank)

    def _flip(self, rank: int) -> None:
        """Toggle a bucket's bit, propagating to the parent whenever a word changes between zero and non-zero."""
        index = rank
        for words in (self._leaves, self._branches):
            bit, index = 1 << (index & 63), index >> 6
            words[index] ^= bit
            if words[index] & ~bit:
                return
        self._root ^= 1 << index


class Encoder:
    """Encodes texts within a single task."""

    def __init__(self, ranks: dict[bytes, int], splitter: PreTokenizer):
        self._ranks = ranks
        self._splitter = splitter
        self._queue = RankQueue(max(ranks.values()) + 1)
        self._packed_ids: dict[str, bytes] = {}
        self._remembered_bytes = 0

    def encode_all(self, texts: pa.Array) -> pa.Array:
        if self._remembered_bytes > _MAX_CACHE_BYTES:
            self._packed_ids, self._remembered_bytes = {}, 0
        pre_tokenized = self._splitter.split_all(texts)
        uncached = list(
            set(
                filterfalse(
                    self._packed_ids.__contains__, chain.from_iterable(pre_tokenized)
                )
            )
        )
        pieces = list(map(str.encode, uncached))
        self._packed_ids.update(zip(uncached, self._merged(pieces)))
        self._remembered_bytes += sum(map(len, pieces))

        encoded = [
            b"".join(map(self._packed_ids.__getitem__, pre_tokens))
            for pre_tokens in pre_tokenized
        ]
        offsets = counts_to_offsets(np.array([len(ids) // 4 for ids in encoded]))
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(encoded), "<i4")
        )

    def _merged(self, pieces: list[bytes]) -> Iterator[bytes]:
        """Yield each piece's packed ids. A piece in the vocabulary maps to its own id, regardless of the merges."""
        data = b"".join(pieces)
        boundaries = [0, *accumulate(map(len, pieces))]
        next_pos = self._part_ends(data, boundaries)
        get_rank = self._ranks.get
        for piece, (start, end) in zip(pieces, pairwise(boundaries)):
            if piece in self._ranks:
                next_pos[start] = end
            ids = []
            while start < end:
                ids.append(get_rank(data[start : next_pos[start]]))
                start = next_pos[start]
            yield pack(f"<{len(ids)}i", *ids)

    def _part_ends(self, data: bytes, boundaries: list[int]) -> list[int]:
        """Merge the leftmost lowest-ranked pair, never across `boundaries`, until no mergeable pair remains.

        Symbols are indexed by start offset, and the result holds their end offsets. `pair_rank` holds the rank of
        each symbol merged with the next; a queue entry that differs from it is stale.
        """
        get_rank, push = self._ranks.get, self._queue.push
        prev_pos = list(range(-1, len(data) + 1))
        next_pos = prev_pos[2:]
        is_boundary = bytearray(len(data) + 1)
        for boundary in boundaries:
            is_boundary[boundary] = True
        pair_rank = [
            None if is_boundary[end] else get_rank(data[end - 1 : end + 1])
            for end in next_pos
        ]
        for start, rank in enumerate(pair_rank):
            if rank is not None:
                push(rank, start)

        for rank, start in self._queue.drain():
            if pair_rank[start] != rank:
                continue
            right_start = next_pos[start]
            end = next_pos[start] = next_pos[right_start]
            prev_pos[end] = start
            pair_rank[right_start] = None
            rank = pair_rank[start] = (
                None if is_boundary[end] else get_rank(data[start : next_pos[end]])
            )
            if rank is not None:
                push(rank, start)
            if not is_boundary[start]:
                prev_start = prev_pos[start]
                rank = pair_rank[prev_start] = get_rank(data[prev_start:end])
                if rank is not None:
                    push(rank, prev_start)
        return next_pos


class Decoder:
    """Decodes lists of token ids within a single task."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )

    def decode_all(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        offsets = counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )


def _lowest_set_bit(word: int) -> int:
    return (word & -word).bit_length() - 1
