"""Language identification by multinomial naive Bayes over hashed character n-grams.

In addition to the trained languages, the model has a background class with a near-uniform distribution over the hash
buckets. Unknown scripts and random characters fit that class best and therefore score low. Without it, naive Bayes
would assign near-certain probability to the closest language, however poor the fit.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dinelink.llm.batches import apply_sliced_udf, find_run_starts, iter_slices

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4

# The model is collected and broadcast. With one row of buckets per language, it takes at most 128 MiB.
MAX_LANGUAGES = 256
_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS

# Even background text shares some n-grams with the trained languages: spaces, digits and punctuation.
_SMOOTHING_WEIGHT = 0.05

_SLICE_BYTES = 1 << 17
_CHARACTERS_PER_STEP = 1 << 18
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model holding the sorted `languages` and the natural logs of their priors and bucket probabilities.

    Both arrays have an extra final entry for the background class.
    """

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return the most probable language of the full text as `lang_pred` and its posterior probability as `score`.

        Ties go to the first language. Text in an unknown language gets the closest match, with a score near 0. The
        result is `UNDETERMINED` with score 0 if the text is null or has no letters, or if the model has no
        languages. Reads only the text column and requires no shuffle.
        """
        model = SparkSession.active().sparkContext.broadcast(
            (self.languages, self.log_priors, self.log_probabilities)
        )
        return apply_sliced_udf(
            text,
            "struct<lang_pred:string,score:double>",
            lambda: partial(_predict, *model.value),
            _SLICE_BYTES,
        )


def train(docs: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Train on the n-gram counts of all rows with non-null `text` and `lang`, including duplicate rows.

    Counts are pre-aggregated per partition, so a dominant language does not cause skew.
    """
    labels = [
        row["lang"]
        for row in docs.select("lang")
        .dropna()
        .distinct()
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    ]
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    counts = _count_ngrams(docs.select("text", "lang").dropna(), labels)
    has_texts = counts[:, -1] > 0
    ngram_counts = counts[has_texts, :-1]
    text_counts = counts[has_texts, -1].astype(float)

    probabilities = (ngram_counts + smoothing) / (ngram_counts + smoothing).sum(
        axis=1, keepdims=True
    )
    log_probabilities = np.log(probabilities)
    # Penalize unseen n-grams equally in all languages; smoothing alone would favor the one with the least data.
    log_probabilities[:, ~ngram_counts.any(axis=0)] = log_probabilities.min(initial=0)

    mean_probabilities = probabilities.sum(axis=0) / max(len(probabilities), 1)
    log_background = np.log(
        _SMOOTHING_WEIGHT * mean_probabilities + (1 - _SMOOTHING_WEIGHT) / _BUCKETS
    )
    languages = list(compress(labels, has_texts))
    text_counts = np.append(text_counts, 1)
    return LanguageModel(
        languages,
        np.log(text_counts / text_counts.sum()),
        np.vstack([log_probabilities, log_background]),
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language has a probability above `min_score`."""
    return docs.filter(model.predict("text")["score"] > min_score)


def _count_ngrams(labeled_docs: DataFrame, labels: list[str]) -> np.ndarray:
    """Return a matrix with one row per label: its n-gram count per bucket, followed by its text count."""
    width = _BUCKETS + 1

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_label = defaultdict(partial(np.zeros, width, np.int64))
        for batch in batches:
            for label in batch["lang"].unique().to_pylist():
                for texts in iter_slices(
                    batch["text"].filter(pc.equal(batch["lang"], label)), _SLICE_BYTES
                ):
                    counts_by_label[label][-1] += len(texts)
                    for cells in _cells(texts):
                        counts_by_label[label] += np.bincount(
                            cells & (_BUCKETS - 1), minlength=width
                        )
        for label, row in counts_by_label.items():
            yield pa.record_batch(
                {
                    "cell": labels.index(label) * width + np.flatnonzero(row),
                    "count": row[row > 0],
                }
            )

    partial_counts = labeled_docs.mapInArrow(count_partition, "cell long, count long")
    totals = (
        partial_counts.groupBy(col("cell").cast("int"))
        .agg(F.sum("count").cast("float").alias("count"))
        .toArrow()
    )
    counts = np.zeros((len(labels), width), np.float32)
    counts.ravel()[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _predict(
    languages: list[str],
    log_priors: np.ndarray,
    log_probabilities: np.ndarray,
    texts: pa.Array,
) -> pa.Array:
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    has_letter = np.array(
        [
            match is not None
            for match in map(regex.compile(_LETTER_PATTERN).search, texts.to_pylist())
        ]
    )
    if languages and has_letter.any():
        log_joint = (
            _log_likelihoods(log_probabilities, texts.filter(has_letter)) + log_priors
        )
        odds = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
        predictions[has_letter] = np.array(languages, object)[
            log_joint[:, :-1].argmax(axis=1)
        ]
        scores[has_letter] = odds[:, :-1].max(axis=1) / odds.sum(axis=1)
    return pa.StructArray.from_arrays(
        [pa.array(predictions, pa.string()), scores], ["lang_pred", "score"]
    )


def _log_likelihoods(log_probabilities: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return text-by-language log-likelihoods: the sparse n-gram count matrix times the model's log probabilities."""
    log_likelihoods = np.zeros((len(texts), len(log_probabilities)))
    for cells in map(np.sort, _cells(texts)):
        run_starts = find_run_starts(cells)
        counts = np.diff(run_starts, append=len(cells)).astype(np.float32)
        rows, buckets = cells[run_starts] >> _BUCKET_BITS, (
            cells[run_starts] & (_BUCKETS - 1)
        ).astype(np.intp)
        row_starts = find_run_starts(rows)
        sums = [
            np.add.reduceat(weights[buckets] * counts, row_starts, dtype=float)
            for weights in log_probabilities
        ]
        log_likelihoods[rows[row_starts]] += np.stack(sums, axis=1)
    return log_likelihoods


def _cells(texts: pa.Array) -> Iterator[np.ndarray]:
    """Encode each n-gram of the lowercased texts as a matrix cell: text index in the high bits, bucket in the low bits.

    The digits 0-9 are normalized to one character so that long numbers don't look like foreign words. Cells are
    yielded in chunks, so a very long text needs little memory beyond its characters.
    """
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    all_characters = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    all_rows = np.repeat(
        np.arange(len(padded), dtype=np.uint32) << _BUCKET_BITS, list(map(len, padded))
    )

    for start in range(0, len(all_characters), _CHARACTERS_PER_STEP):
        chunk = slice(start, start + _CHARACTERS_PER_STEP + MAX_NGRAM_LENGTH - 1)
        characters = all_characters[chunk].copy()
        rows = all_rows[chunk]
        characters[(characters >= ord("0")) & (characters <= ord("9"))] = ord("0")
        hashes = np.zeros(len(characters) + 1, np.uint32)
        cells = []
        for offset in range(MAX_NGRAM_LENGTH):
            hashes = (
                hashes[:-1] ^ (hashes[:-1] >> 15) ^ characters[offset:]
            ) * np.uint32(0x9E3779B1)
            within_text = rows[: len(hashes)] == rows[offset:]
            within_text[_CHARACTERS_PER_STEP:] = False
            cells.append((rows[offset:] | (hashes >> (32 - _BUCKET_BITS)))[within_text])
        yield np.concatenate(cells)
