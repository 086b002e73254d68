"""A single-layer causal self-attention model over subword ids, small enough to score every token in a corpus.

Each text is split into overlapping windows. A window predicts only its last `stride` tokens and uses the earlier
ones as context, so every token is predicted exactly once. The softmax is class-factored: the model predicts a
token's frequency class, and corpus counts give the token's probability within that class.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np

from dinelink.llm.batches import counts_to_offsets, concat_ranges, sum_segments

_WINDOWS_PER_BATCH = 128
_MAX_ATTENTION_SCORE = 30

# Above this attention row sum, the effect of clipping scores at the lower bound is within rounding error.
_MIN_SAFE_ATTENTION = 1e-3

_CACHE_LINE_BYTES = 64
_TILED_WINDOWS = 16

# Attention score penalty per token of distance, which biases an untrained model towards recent tokens.
RECENCY_SLOPE = 0.25


@dataclass(frozen=True)
class ModelShape:
    """Model dimensions. Tokens outside the `embeddings` / 2 most frequent share the remaining embeddings."""

    width: int = 16
    window: int = 32
    stride: int = 24
    classes: int = 32
    embeddings: int = 2048

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window or self.width % 2:
            raise ValueError(
                "the stride must be between 1 and the window, and the width even"
            )

    def parts(self, weights: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat weight vector into named parameter views."""
        shapes = self._shapes()
        chunks = np.split(
            weights, np.cumsum([math.prod(shape) for shape in shapes.values()])[:-1]
        )
        return {
            name: chunk.reshape(shape)
            for (name, shape), chunk in zip(shapes.items(), chunks)
        }

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return random weights with a zero output layer, so initial predictions depend only on token frequency."""
        size = sum(map(math.prod, self._shapes().values()))
        weights = (
            np.random.default_rng(seed)
            .normal(0, self.width**-0.5, size)
            .astype(np.float32)
        )
        self.parts(weights)["output"][:] = 0
        return weights

    def _shapes(self) -> dict[str, tuple[int, int]]:
        # With a single head, the query and key projections can be fused into one matrix.
        return {
            "token": (self.embeddings, self.width),
            "position": (self.window, self.width),
            "query_key": (self.width, self.width),
            "value": (self.width, self.width),
            "output": (self.width, self.classes),
        }


class TokenWindows(NamedTuple):
    """A batch of windows: input tokens, target tokens, and a mask of the non-padding targets."""

    inputs: np.ndarray
    targets: np.ndarray
    counted: np.ndarray


class _ActivationBuffers:
    """Preallocated activation buffers for a batch, indexed by window and token. `keys` is `embedded` transposed.

    `attention` is unnormalized, and `scale` holds the reciprocals of its row sums. Later activations reuse the
    memory of earlier ones unless the backward pass needs them all.
    """

    def __init__(
        self, shape: ModelShape, dtype: np.dtype, num_windows: int, for_gradient: bool
    ):
        def allocate_shared(*sizes: tuple[int, int]) -> list[np.ndarray]:
            buffer = _copy_aligned(
                np.empty(num_windows * max(map(math.prod, sizes)), dtype)
            )
            return [
                buffer[: num_windows * math.prod(size)].reshape(num_windows, *size)
                for size in sizes
            ]

        def allocate_separate(*sizes: tuple[int, int]) -> list[np.ndarray]:
            return [allocate_shared(size)[0] for size in sizes]

        input_shape = (shape.window, shape.width)
        hidden_shape = (shape.stride, shape.width)
        scores_shape = (shape.stride, shape.window)
        logits_shape = (shape.stride, shape.classes)
        allocate = allocate_separate if for_gradient else allocate_shared
        self.embedded, self.predicting = allocate_separate(input_shape, hidden_shape)
        self.keys, self.scale, self.hidden = allocate(
            input_shape[::-1], hidden_shape, hidden_shape
        )
        self.queries, self.context = allocate(hidden_shape, hidden_shape)
        if for_gradient:
            (self.attention,) = allocate_separate(scores_shape)
            self.class_odds, self.d_scores, self.d_values = allocate_shared(
                logits_shape, scores_shape, input_shape
            )
            self.spare, self.spare_by_key, self.spare_by_class = allocate_shared(
                hidden_shape, scores_shape, logits_shape
            )
        else:
            self.attention, self.class_odds = allocate_shared(
                scores_shape, logits_shape
            )
        self._ones = np.ones((2, max(shape.width, shape.window, shape.classes)), dtype)
        self._beside_zeros = np.zeros((2, num_windows * shape.stride), dtype)

    def row_sums(self, vectors: np.ndarray) -> np.ndarray:
        """Sum each token's vector using matmul, which is several times faster than NumPy's sum over a short axis."""
        return vectors.reshape(-1, vectors.shape[2]) @ self._ones[0, : vectors.shape[2]]

    def spread(self, per_token: np.ndarray, out: np.ndarray) -> np.ndarray:
        """Broadcast each token's scalar across its row. The inner dimension is 2 because NumPy skips BLAS for 1."""
        self._beside_zeros[0] = per_token
        return _project_vectors(
            self._beside_zeros.T, self._ones[:, : out.shape[2]], out
        )


class AttentionModel:
    """A causal language model. `token_counts` holds each id's training count, with the end-of-text token last."""

    def __init__(
        self, shape: ModelShape, token_counts: np.ndarray, weights: np.ndarray
    ):
        self.shape = shape
        self.weights = _copy_aligned(weights)
        self._parts = shape.parts(self.weights)
        self._end = len(token_counts) - 1
        self._overlap = shape.window - shape.stride
        distances = np.subtract.outer(
            np.arange(self._overlap, shape.window), np.arange(shape.window)
        )
        self._causal_mask = _tile_factors(
            (distances >= 0) * np.exp(-RECENCY_SLOPE * np.abs(distances)), weights.dtype
        )
        self._gradient = _copy_aligned(np.zeros_like(weights))
        self._gradient_parts = shape.parts(self._gradient)
        self._class_cells = np.arange(_WINDOWS_PER_BATCH * shape.stride) * shape.classes
        self._workspace = lru_cache(maxsize=2)(
            partial(_ActivationBuffers, shape, weights.dtype)
        )

        probs = (token_counts + 1) / (token_counts + 1).sum()
        by_frequency = np.argsort(-probs, kind="stable")
        rank = np.argsort(by_frequency)
        half = shape.embeddings // 2
        self._embedding_of = _downcast_unsigned(
            np.where(rank < half, rank, half + rank % half)
        )
        self._class_of = _downcast_unsigned(
            ((np.cumsum(probs[by_frequency])[rank] - probs) * shape.classes).astype(
                np.intp
            )
        )
        class_priors = np.bincount(self._class_of, probs, shape.classes)
        self._class_share = _tile_factors(
            np.tile(class_priors, (shape.stride, 1)), weights.dtype
        )
        self._log_share_of_class = np.log10(probs / class_priors[self._class_of])

    def log10_probabilities(self, tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return each text's log10 probability, end token included. `tokens` concatenates texts of length `counts`."""
        per_window = [
            self._log10_probabilities(windows)
            for windows in self.windows(tokens, counts)
        ]
        return sum_segments(
            np.concatenate(per_window), counts // self.shape.stride + 1, np.float64
        )

    def train(self, batches: Iterable[TokenWindows], learning_rate: float) -> int:
        """Take one Adam step per batch and return the number of tokens trained on."""
        moment1, moment2, scratch = (
            _copy_aligned(np.zeros_like(self.weights)) for _ in range(3)
        )
        num_tokens = 0
        for step, windows in enumerate(batches, start=1):
            gradient = self.gradient(windows)
            # The epsilon keeps the moments of unused embeddings from decaying into slow subnormal numbers.
            gradient += 1e-15
            moment1 += np.multiply(
                np.subtract(gradient, moment1, out=scratch), 0.1, out=scratch
            )
            gradient *= gradient
            moment2 += np.multiply(
                np.subtract(gradient, moment2, out=scratch), 0.01, out=scratch
            )
            update = np.multiply(
                moment1,
                learning_rate * math.sqrt(1 - 0.99**step) / (1 - 0.9**step),
                out=gradient,
            )
            update /= np.add(np.sqrt(moment2, out=scratch), 1e-5, out=scratch)
            self.weights -= update
            num_tokens += np.count_nonzero(windows.counted)
        return num_tokens

    def windows(self, tokens: np.ndarray, counts: np.ndarray) -> Iterator[TokenWindows]:
        """Yield batches of sliding windows, padding each text with end tokens on both sides."""
        stride = self.shape.stride
        left_pad = self._overlap + 1
        window_counts = counts // stride + 1
        text_starts = counts_to_offsets(left_pad + window_counts * stride)
        padded = np.full(text_starts[-1], self._end, np.min_scalar_type(self._end))
        run_lengths = np.column_stack(
            [np.full_like(counts, left_pad), counts, window_counts * stride - counts]
        )
        padded[
            np.tile([False, True, False], len(counts)).repeat(run_lengths.ravel())
        ] = tokens

        window_offsets = concat_ranges(np.zeros_like(counts), window_counts) * stride
        starts = np.repeat(text_starts[:-1], window_counts) + window_offsets
        remaining = np.repeat(counts + 1, window_counts) - window_offsets
        spans = np.lib.stride_tricks.sliding_window_view(padded, self.shape.window + 1)
        for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
            batch_slice = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            batch = spans[starts[batch_slice]]
            yield TokenWindows(
                batch[:, :-1],
                batch[:, left_pad:],
                np.arange(stride) < remaining[batch_slice, None],
            )

    def gradient(self, windows: TokenWindows) -> np.ndarray:
        """Return the flat weight gradient of the mean negative log-likelihood (in nats) of non-padding tokens.

        The next call overwrites the returned buffer.
        """
        params = self._parts
        grads = self._gradient_parts
        width = self.shape.width
        embedding_ids = self._embedding_of.take(windows.inputs).astype(np.intp)
        loss_weights = windows.counted.ravel().astype(self.weights.dtype) / int(
            np.count_nonzero(windows.counted)
        )
        target_indices = self._target_cells(windows)
        buffers = self._forward(embedding_ids, for_gradient=True)
        hidden = buffers.hidden
        context = buffers.context
        d_logits = buffers.class_odds

        d_logits *= buffers.spread(
            loss_weights / buffers.row_sums(d_logits), buffers.spare_by_class
        )
        np.subtract.at(d_logits.ravel(), target_indices, loss_weights)
        _sum_outer_products(hidden, d_logits, grads["output"])
        d_sum = np.subtract(1, np.square(hidden, out=hidden), out=hidden)
        d_sum *= _project_vectors(d_logits, params["output"].T.copy(), buffers.spare)
        _sum_outer_products(context, d_sum, grads["value"])

        d_context = np.multiply(
            buffers.scale,
            _project_vectors(d_sum, params["value"].T.copy(), buffers.spare),
            out=buffers.scale,
        )
        context *= d_context
        expected = buffers.spread(buffers.row_sums(context), buffers.spare_by_key)
        d_scores = np.matmul(d_context, buffers.keys, out=buffers.d_scores)
        d_scores -= expected
        d_scores *= buffers.attention
        d_queries = np.matmul(d_scores, buffers.embedded, out=context)
        d_embedded = np.matmul(d_scores.mT, buffers.queries, out=buffers.embedded)
        d_embedded += np.matmul(buffers.attention.mT, d_context, out=buffers.d_values)
        _sum_outer_products(buffers.predicting, d_queries, grads["query_key"])
        grads["query_key"] /= width

        d_sum += _project_vectors(
            d_queries, params["query_key"].T.copy() / width, buffers.predicting
        )
        d_embedded[:, self._overlap :] += d_sum
        d_embedded.sum(axis=0, out=grads["position"])
        grads["token"][:] = 0
        for sums, terms in zip(
            _view_as_complex(grads["token"]), _view_as_complex(d_embedded)
        ):
            np.add.at(sums, embedding_ids.ravel(), terms)
        return self._gradient

    def _log10_probabilities(self, windows: TokenWindows) -> np.ndarray:
        buffers = self._forward(
            self._embedding_of.take(windows.inputs), for_gradient=False
        )
        class_probs = buffers.class_odds.take(
            self._target_cells(windows)
        ) / buffers.row_sums(buffers.class_odds)
        log_probs = np.log10(class_probs).reshape(
            windows.targets.shape
        ) + self._log_share_of_class.take(windows.targets)
        return (log_probs * windows.counted).sum(axis=1)

    def _forward(
        self, embedding_ids: np.ndarray, for_gradient: bool
    ) -> _ActivationBuffers:
        """Run the forward pass. Each class's probability is proportional to its corpus prior times exp(logit)."""
        params = self._parts
        buffers = self._workspace(len(embedding_ids), for_gradient)
        # Indices are always in range; "clip" only avoids the temporary copy `take` makes in its default mode.
        embedded = params["token"].take(
            embedding_ids, axis=0, out=buffers.embedded, mode="clip"
        )
        embedded += params["position"]
        buffers.keys[:], buffers.predicting[:] = (
            embedded.mT,
            embedded[:, self._overlap :],
        )
        # Without scaling, attention saturates on a few tokens before the model has learned which ones matter.
        _project_vectors(
            buffers.predicting, params["query_key"] / self.shape.width, buffers.queries
        )

        sums = self._attend(buffers)
        context = np.matmul(buffers.attention, embedded, out=buffers.context)
        context *= buffers.spread(1 / sums, buffers.scale)

        hidden = _project_vectors(context, params["value"], buffers.hidden)
        hidden += buffers.predicting
        logits = _project_vectors(
            np.tanh(hidden, out=hidden), params["output"], buffers.class_odds
        )
        _exp_multiply_inplace(logits, self._class_share)
        return buffers

    def _attend(self, buffers: _ActivationBuffers, limited: bool = False) -> np.ndarray:
        """Compute unnormalized attention and return its row sums. Clip scores only if that affects the result."""
        scores = np.matmul(buffers.queries, buffers.keys, out=buffers.attention)
        limited = limited or scores.max() > _MAX_ATTENTION_SCORE
        if limited:
            scores.clip(-_MAX_ATTENTION_SCORE, _MAX_ATTENTION_SCORE, out=scores)
        sums = buffers.row_sums(_exp_multiply_inplace(scores, self._causal_mask))
        return (
            sums
            if limited or sums.min() > _MIN_SAFE_ATTENTION
            else self._attend(buffers, limited=True)
        )

    def _target_cells(self, windows: TokenWindows) -> np.ndarray:
        """Return the index of each target's class in the flattened `class_odds`."""
        return (
            self._class_cells[: windows.targets.size]
            + self._class_of.take(windows.targets).ravel()
        )


def _project_vectors(
    vectors: np.ndarray, matrix: np.ndarray, out: np.ndarray
) -> np.ndarray:
    """Multiply each token's vector by `matrix`."""
    np.matmul(
        vectors.reshape(-1, len(matrix)), matrix, out=out.reshape(-1, out.shape[2])
    )
    return out


def _exp_multiply_inplace(values: np.ndarray, tiled_factors: np.ndarray) -> np.ndarray:
    """Exponentiate `values` in place and multiply by factors shared across windows."""
    factors = tiled_factors[: math.gcd(len(values), len(tiled_factors))]
    groups = np.exp(values, out=values).reshape(-1, *factors.shape)
    groups *= factors
    return values


def _tile_factors(factors: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Tile one window's factors across enough windows for NumPy to multiply by them without a temporary copy."""
    return _copy_aligned(np.tile(factors.astype(dtype), (_TILED_WINDOWS, 1, 1)))


def _sum_outer_products(left: np.ndarray, right: np.ndarray, out: np.ndarray) -> None:
    """Sum the per-token outer products of `left` and `right` into `out`."""
    (_split_into_blocks(left).mT @ _split_into_blocks(right)).sum(axis=0, out=out)


def _split_into_blocks(vectors: np.ndarray) -> np.ndarray:
    """Group windows into blocks small enough for BLAS to multiply without a temporary copy."""
    return vectors.reshape(math.gcd(len(vectors), 16), -1, vectors.shape[2])


def _copy_aligned(values: np.ndarray) -> np.ndarray:
    """Return a cache-line-aligned copy, so no SIMD access spans two cache lines."""
    buffer = np.empty(values.nbytes + _CACHE_LINE_BYTES, np.uint8)
    aligned = np.ndarray(
        values.shape, values.dtype.type, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES
    )
    aligned[:] = values
    return aligned


def _downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast to the smallest dtype that fits all values, which must be non-negative."""
    return values.astype(np.min_scalar_type(values.max()))


def _view_as_complex(values: np.ndarray) -> np.ndarray:
    """View pairs of vector components as complex numbers to halve the number of scatter-adds."""
    return (
        values.reshape(-1, values.shape[-1])
        .view(np.result_type(values, np.complex64))
        .T
    )
