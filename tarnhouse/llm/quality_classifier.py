"""A quality classifier based on learned subword embeddings.

Based on Joulin et al., "Bag of tricks for efficient text classification" (2017). Every word and each of its
character n-grams is hashed to a row of an embedding table. A text is represented by the mean of its embeddings,
which a softmax layer maps to the two class probabilities. Mean pooling ignores word order, so consecutive
repeats of a word are replaced with a special repeat token.

Training uses stochastic gradient descent (SGD) in NumPy. In each epoch, every task starts from the same weights
and trains on its own shard of the labelled sample, and the resulting weights are averaged.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, pmod, xxhash64
from xxhash import xxh3_64_intdigest

from tarnhouse.llm.arrays import run_start_mask
from tarnhouse.llm.labels import sample_labelled_docs
from tarnhouse.llm.texts import Words, code_points, apply_text_udf
from tarnhouse.runtime.scratch import materialize_with_metrics, release

MAX_TRAINING_ROWS = 12_000
ROWS_PER_SHARD = 1_000

NGRAM_LENGTHS = (2, 3, 4)

# Small shards get multiple passes per epoch, so that small training sets still receive enough SGD updates.
MIN_STEPS_PER_EPOCH = 2_000

# Executors average the weights in this many slices, so the driver only collects one copy of the model.
_N_SLICES = 32
_SLICES = "slice BIGINT, weights BINARY"

_REPEAT_TOKEN = "〃〃〃〃".encode()
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier, with one ``embeddings`` row per hash bucket and the softmax ``output`` weights.

    The number of buckets must be a power of two.
    """

    embeddings: np.ndarray
    output: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability of label 1, computed from each row's full ``text``.

        Null text is treated as empty. Every text includes an end-of-text token, which alone determines the score
        of an empty text. Scores depend only on the text, so identical texts get identical scores. An existing
        ``score`` column is replaced.
        """
        # The output layer is linear, so apply it once to the embedding table instead of to every mean embedding.
        margins = (self.embeddings @ (self.output[1] - self.output[0])).astype(
            np.float64
        )
        margins_bc = docs.sparkSession.sparkContext.broadcast(margins)
        return docs.withColumn(
            "score",
            apply_text_udf(
                lambda texts: _score_texts(texts, margins_bc.value), "DOUBLE"
            ),
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    bucket_bits: int = 17,
    dimensions: int = 8,
    epochs: int = 3,
    learning_rate: float = 0.3,
    max_rows: int = MAX_TRAINING_ROWS,
) -> QualityModel:
    """Train a quality classifier on at most ``max_rows`` documents that have a ``label``.

    The result is independent of input partitioning and row order. Without labels, every score is 0.5.
    """
    sample, metrics = materialize_with_metrics(
        sample_labelled_docs(docs, labels, max_rows), "sample", rows=count("*")
    )
    n_shards = math.ceil(metrics["rows"] / ROWS_PER_SHARD)
    training_df = sample.withColumn("draw", xxhash64("text"))
    initial_output = np.random.default_rng(0).normal(
        scale=dimensions**-0.5, size=(2, dimensions)
    )
    weights = np.concatenate(
        [np.zeros((2**bucket_bits, dimensions)), initial_output]
    ).astype(np.float32)
    for epoch in range(epochs if n_shards else 0):
        weights_bc = docs.sparkSession.sparkContext.broadcast(weights)
        rates = learning_rate * (1 - epoch / epochs), learning_rate * (
            1 - (epoch + 1) / epochs
        )
        shard_weights = training_df.repartitionById(
            n_shards, pmod("draw", lit(n_shards)).cast("int")
        ).mapInArrow(
            partial(_train_shard, shared=weights_bc, rates=rates, seed=epoch), _SLICES
        )
        averaged_slices = sorted(
            shard_weights.groupBy("slice")
            .applyInArrow(_average_weights, _SLICES)
            .collect()
        )
        weights = np.frombuffer(
            b"".join(row.weights for row in averaged_slices), np.float32
        ).reshape(weights.shape)
        weights_bc.destroy()
    release(sample)
    return QualityModel(weights[:-2], weights[-2:])


def _tokenize(texts: pa.Array) -> Words:
    words = Words.of(texts)
    is_run_start = run_start_mask(words.codes)
    is_run_start[words.offsets[:-1][words.counts > 0]] = True
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([_REPEAT_TOKEN], words.vocabulary.type)]
    )
    return Words(
        np.where(is_run_start, words.codes, len(words.vocabulary)),
        words.offsets,
        vocabulary,
    )


def _hash_subwords(
    vocabulary: pa.Array, n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (vocabulary indices, hash buckets) arrays, first for whole words and then for each n-gram length.

    Words are padded with a space on each side to mark word boundaries in the n-grams.
    """
    words = vocabulary.to_numpy(zero_copy_only=False).tolist()
    bucket_shift = np.uint64(65 - n_buckets.bit_length())
    yield np.arange(len(words)), np.fromiter(
        map(xxh3_64_intdigest, words), np.uint64, len(words)
    ) >> bucket_shift

    chars = code_points(b" ".join([b"", *words, b""]).decode(errors="replace"))
    word_ids = np.cumsum(chars == ord(" ")) - 1
    hashes = chars * _HASH_MULTIPLIER
    for length in range(2, max(NGRAM_LENGTHS) + 1):
        hashes = (hashes[:-1] + chars[length - 1 :]) * _HASH_MULTIPLIER
        if length in NGRAM_LENGTHS:
            within_word = np.flatnonzero(
                word_ids[: len(hashes)] == word_ids[length - 2 : -1]
            )
            yield word_ids[within_word], hashes[within_word] >> bucket_shift


def _score_texts(texts: pa.Array, margins: np.ndarray) -> pa.Array:
    words = _tokenize(texts)
    sums, counts = np.zeros((2, len(words.vocabulary)))
    for word_ids, buckets in _hash_subwords(words.vocabulary, len(margins)):
        sums += np.bincount(word_ids, margins[buckets.view(np.int64)], len(sums))
        counts += np.bincount(word_ids, minlength=len(counts))
    mean_margins = (words.total(sums) + margins[0]) / (words.total(counts) + 1)
    return pa.array((1 + np.tanh(mean_margins / 2)) / 2)


def _bag_of_ngrams(text: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one text's word and n-gram buckets with their relative frequencies. End-of-text maps to bucket 0."""
    words = _tokenize(text)
    word_ids, buckets = map(
        np.concatenate, zip(*_hash_subwords(words.vocabulary, n_buckets), strict=True)
    )
    unique_buckets, inverse = np.unique(
        np.append(buckets.astype(np.int32), np.int32(0)), return_inverse=True
    )
    counts = np.bincount(
        inverse,
        np.append(
            np.bincount(words.codes, minlength=len(words.vocabulary))[word_ids], 1
        ),
    )
    return unique_buckets, (counts / counts.sum()).astype(np.float32)


def _train_shard(
    batches: Iterator[pa.RecordBatch],
    shared: Broadcast,
    rates: tuple[float, float],
    seed: int,
) -> Iterator[pa.RecordBatch]:
    """Run one SGD epoch on one shard, decaying the learning rate linearly from ``rates[0]`` to ``rates[1]``."""
    weights = shared.value.copy()
    embeddings, output = weights[:-2], weights[-2:]
    examples = [
        (
            batch["draw"][row].as_py(),
            batch["label"][row].as_py(),
            _bag_of_ngrams(batch["text"][row : row + 1], len(embeddings)),
        )
        for batch in batches
        for row in range(len(batch))
    ]
    if not examples:
        return
    _, labels, bags = zip(
        *sorted(examples, key=lambda example: example[:2]), strict=True
    )
    targets = np.eye(2, dtype=np.float32)[list(labels)]

    rng = np.random.default_rng(seed)
    order = np.concatenate(
        [
            rng.permutation(len(bags))
            for _ in range(math.ceil(MIN_STEPS_PER_EPOCH / len(bags)))
        ]
    )
    for row, rate in zip(
        order.tolist(),
        np.linspace(*rates, len(order), endpoint=False).tolist(),
        strict=True,
    ):
        buckets, frequencies = bags[row]
        vectors = embeddings.take(buckets, axis=0)
        mean = frequencies @ vectors
        logits = output @ mean
        exp_logits = np.exp(logits - logits.max())
        error = rate * (targets[row] - exp_logits / exp_logits.sum())
        # Normalize the update so that the mean embedding moves equally far for long and short texts.
        vectors += np.outer(frequencies / (frequencies @ frequencies), error @ output)
        embeddings[buckets] = vectors
        output += np.outer(error, mean) / (1 + mean @ mean)
    slices = [part.tobytes() for part in np.array_split(weights, _N_SLICES)]
    yield pa.record_batch({"slice": np.arange(_N_SLICES), "weights": slices})


def _average_weights(copies: pa.Table) -> pa.Table:
    """Average one weight slice across shards, summing in sorted order so that the result is deterministic."""
    mean = sum(
        np.frombuffer(part, np.float32)
        for part in sorted(copies["weights"].to_pylist())
    ) / len(copies)
    return pa.table({"slice": copies["slice"][:1], "weights": [mean.tobytes()]})
