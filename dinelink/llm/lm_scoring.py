"""Score documents with a causal self-attention model trained on the corpus itself.

The model is trained on every training token. The corpus is split by hash into a few shards (`portions`). For each
shard, every task trains a copy of the weights on its partition, and the copies are averaged, weighted by token count.
Only bounded data is collected or broadcast: the weights, vocabulary counts and the most frequent words.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, pmod, struct, xxhash64

from dinelink.llm import unigram
from dinelink.llm.attention import AttentionModel, ModelShape
from dinelink.llm.batches import (
    apply_sliced_udf,
    counts_to_offsets,
    sum_segments,
    iter_slices,
    unpack_arrays,
)
from dinelink.llm.vocabulary import read_ranks
from dinelink.llm.words import split_words

_TEXT_SLICE_BYTES = 8 << 20
_WORD_PIECE_PATTERN = "(?s).[^ ]{0,255}"


def score_documents(
    docs: DataFrame,
    held_out: Column,
    ranks_path: str | None = None,
    shape: ModelShape = ModelShape(),
    portions: int = 3,
    epochs: int = 1,
    learning_rate: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Train on rows where `held_out` is false or null, then score the full text of every row.

    Each output row has `doc_id`, `held_out`, and two log10 probabilities of its lowercased words and end token:

    - `score`: from the attention model, over `n_subwords` tokens;
    - `base_score`: from an add-one smoothed unigram model trained on `train_tokens` words and end tokens. It covers
      `n_tokens` tokens, of which `n_known` are in the vocabulary.

    Null or empty text is a single end token. Duplicate rows each count and get the same scores, ids may be null, and
    other columns are ignored. Without training rows, all subwords are equally likely.
    """
    tokenizer = SubwordTokenizer(read_ranks(ranks_path))
    docs = docs.select(
        struct("doc_id", xxhash64("text").alias("text_hash")).alias("document"),
        coalesce(held_out, lit(False)).alias("held_out"),
        "text",
    )
    unigram_model = unigram.train(docs.filter(~col("held_out")))
    tokenized = docs.select(
        struct("document", "held_out").alias("kept"),
        _tokenize_with_unigram_stats("text", unigram_model, tokenizer).alias("read"),
    )
    token_stats = unigram.materialize_with_row_ids(tokenized.select("kept", "read.*"))
    encoded = token_stats.select("kept.*", "ids")
    train_df = encoded.filter(~col("held_out"))

    token_counts = _count_tokens(train_df, tokenizer)
    weights = shape.initial_weights(seed)
    for shard in list(range(portions)) * epochs:
        shard_df = train_df.filter(
            pmod(xxhash64(lit(seed), "document"), lit(portions)) == shard
        )
        weights = _train_epoch(
            shard_df,
            tokenizer.id_type,
            partial(AttentionModel, shape, token_counts, weights),
            learning_rate,
        )
    scores = _score_encoded_documents(
        encoded,
        tokenizer.id_type,
        partial(AttentionModel, shape, token_counts, weights),
    )

    return (
        unigram_model.score_tallies(token_stats)
        .join(scores, "document")
        .withColumn("train_tokens", lit(unigram_model.tokens).cast("long"))
        .select(
            "document.doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            *scores.columns[1:],
        )
    )


class SubwordTokenizer:
    """Encodes text as packed subword ids. Each word is ASCII-lowercased and prefixed with a space."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self.size = max(ranks.values()) + 1
        self.id_type = "<u2" if self.size <= 1 << 16 else "<u4"

    def encode(self, text: Column | str) -> Column:
        encoder_factory = self.word_encoder()

        def encode_texts(
            encode_words: Callable[[pa.Array], pa.Array], texts: pa.Array
        ) -> pa.Array:
            words = split_words(pc.ascii_lower(texts))
            return _concat_binary_segments(
                encode_words(words.distinct).take(words.codes), words.counts
            )

        return apply_sliced_udf(
            text,
            "binary",
            lambda: partial(encode_texts, encoder_factory()),
            _TEXT_SLICE_BYTES,
        )

    def word_encoder(self) -> Callable[[], Callable[[pa.Array], pa.Array]]:
        """Return a factory, called once per task, for an encoder that maps each lowercased word to its packed ids."""
        ranks = SparkSession.active().sparkContext.broadcast(self._ranks)
        vocab_size = self.size
        id_type = self.id_type
        starts_word = np.zeros(vocab_size, bool)
        starts_word[
            [rank for token, rank in self._ranks.items() if token.startswith(b" ")]
        ] = True

        def create_encoder() -> Callable[[pa.Array], pa.Array]:
            # This special token never occurs in a word. Without one, tiktoken would search for an empty token at every byte.
            encoding = tiktoken.Encoding(
                "words",
                pat_str=_WORD_PIECE_PATTERN,
                mergeable_ranks=ranks.value,
                special_tokens={"\n": vocab_size},
            )
            return partial(_encode_words, encoding, starts_word, id_type)

        return create_encoder


def _encode_words(
    encoding: tiktoken.Encoding, starts_word: np.ndarray, id_type: str, words: pa.Array
) -> pa.Array:
    """Tokenize all words in one call and split the ids by word. Only a word's first token starts with a space."""
    padded = pa.concat_arrays([pa.array([""], words.type), words])
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(padded)], padded), pa.scalar(" ", words.type)
    )
    ids = encoding.encode_to_numpy(joined[0].as_py(), allowed_special="all").astype(
        id_type
    )
    return _split_at_offsets(
        pa.py_buffer(ids),
        np.append(np.flatnonzero(starts_word[ids]), len(ids)) * ids.itemsize,
    )


def _tokenize_with_unigram_stats(
    text: str, model: unigram.UnigramModel, tokenizer: SubwordTokenizer
) -> Column:
    """Compute a text's subword `ids` and unigram statistics (`tally`) from a single word split and lookup.

    Frequent words are tokenized in advance, so tasks only need to tokenize the rest.
    """
    frequent_words = model.frequent().withColumn("ids", tokenizer.encode("word"))
    broadcast_vocab = frequent_words.sparkSession.sparkContext.broadcast(
        frequent_words.toArrow().combine_chunks()
    )
    encoder_factory = tokenizer.word_encoder()

    def tokenize_batch(
        encode_words: Callable[[pa.Array], pa.Array], texts: pa.Array
    ) -> pa.Array:
        vocab = broadcast_vocab.value
        words = split_words(pc.ascii_lower(texts))
        vocab_indices = unigram.lookup_word_indices(vocab, words)
        token_stats = unigram.compute_token_stats(vocab, words, vocab_indices)

        rare_indices = np.flatnonzero(vocab_indices[:-1] < 0)
        vocab_indices[rare_indices] = len(vocab) + np.arange(len(rare_indices))
        ids = pa.concat_arrays(
            [
                *vocab["ids"].cast(pa.binary()).chunks,
                encode_words(words.distinct.take(rare_indices)),
            ]
        )
        ids_per_word = ids.take(vocab_indices[:-1]).take(words.codes)
        return pa.StructArray.from_arrays(
            [_concat_binary_segments(ids_per_word, words.counts), token_stats],
            ["ids", "tally"],
        )

    data_type = f"struct<ids:binary,tally:{unigram.TOKEN_STATS_TYPE}>"
    return apply_sliced_udf(
        text,
        data_type,
        lambda: partial(tokenize_batch, encoder_factory()),
        _TEXT_SLICE_BYTES,
    )


def _concat_binary_segments(values: pa.Array, counts: np.ndarray) -> pa.Array:
    """Concatenate consecutive binary values in groups sized by `counts`. `values` must not be a sliced array."""
    return _split_at_offsets(
        values.buffers()[2],
        counts_to_offsets(sum_segments(pc.binary_length(values).to_numpy(), counts)),
    )


def _split_at_offsets(data: pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Split `data` at `offsets` into a binary array without copying."""
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data]
    )


def _count_tokens(train_df: DataFrame, tokenizer: SubwordTokenizer) -> np.ndarray:
    """Return the count of each token id, followed by the number of texts."""
    size = tokenizer.size + 1
    id_type = tokenizer.id_type

    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(size)
        for tokens, lengths in _iter_token_ids(batches, id_type):
            counts += np.bincount(tokens, minlength=size)
            counts[-1] += len(lengths)
        return counts

    return _sum_over_partitions(train_df.select("ids"), count_partition, size)


def _train_epoch(
    df: DataFrame,
    id_type: str,
    model_factory: Callable[[], AttentionModel],
    learning_rate: float,
) -> np.ndarray:
    """Train for one pass over `df` and return the updated weights."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        model = model_factory()
        n_tokens = model.train(
            (
                batch
                for texts in _iter_token_ids(batches, id_type)
                for batch in model.windows(*texts)
            ),
            learning_rate,
        )
        return np.append(model.weights.astype(float), 1) * n_tokens

    initial_weights = model_factory().weights
    sums = _sum_over_partitions(
        df.select("ids"), train_partition, len(initial_weights) + 1
    )
    return (
        (sums[:-1] / sums[-1]).astype(initial_weights.dtype)
        if sums[-1]
        else initial_weights
    )


def _score_encoded_documents(
    encoded: DataFrame, id_type: str, model_factory: Callable[[], AttentionModel]
) -> DataFrame:
    """Return `score` and `n_subwords` for each distinct `document`."""

    def score_batch(model: AttentionModel, ids: pa.Array) -> pa.Array:
        return pa.array(model.log10_probabilities(*unpack_arrays(ids, id_type)))

    scored = encoded.withColumn(
        "score",
        apply_sliced_udf(
            "ids", "double", lambda: partial(score_batch, model_factory())
        ),
    )
    n_subwords = (length("ids") / np.dtype(id_type).itemsize + 1).cast("long")
    return scored.groupBy("document").agg(
        F.max("score").alias("score"), F.max(n_subwords).alias("n_subwords")
    )


def _iter_token_ids(
    batches: Iterator[pa.RecordBatch], id_type: str
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        unpack_arrays(ids, id_type)
        for batch in batches
        for ids in iter_slices(batch["ids"])
    )


def _sum_over_partitions(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int
) -> np.ndarray:
    """Apply `func` to each partition and sum the resulting vectors element-wise in Spark."""

    def emit_nonzero_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = func(batches)
        yield pa.record_batch(
            {"entry": np.flatnonzero(vector), "value": vector[vector != 0]}
        )

    sums = (
        df.mapInArrow(emit_nonzero_entries, "entry long, value double")
        .groupBy("entry")
        .agg(F.sum("value").alias("value"))
    )
    collected = sums.toArrow()
    return np.bincount(
        collected["entry"].to_numpy(), collected["value"].to_numpy(), size
    )
