"""Text quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad click prediction: a view from the trenches" (2013).
Training runs on shards of the examples in parallel, and shard states are averaged between rounds.

Tokens are words, runs of symbols and line breaks. N-grams are built from both the tokens and their
shapes (case, digits, and whether a token repeats a neighbour), so all-caps text and repetition are
detected even in unseen words. A feature's value is its count divided by the text's token count.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from xxhash import xxh32_intdigest

from avaluo.llm.arrays import (
    HASH_MULTIPLIER,
    Tokens,
    in_word,
    mix_hashes,
    offsets_to_segment_ids,
    sigmoid,
    tokenize,
)
from avaluo.llm.batches import (
    iter_slices,
    temp_column_name,
    text_or_empty,
    with_kernel_columns,
)
from avaluo.llm.examples import labelled_sample
from avaluo.sources.storage import materialize

_SHAPE_TESTS = (pc.utf8_is_lower, pc.utf8_is_upper, pc.utf8_is_title, pc.utf8_is_digit)


def _token_class(character: str) -> int:
    if character.isspace():
        return 3 if character == "\n" else 0
    return 1 if in_word(character) else 2


def _hash_words_and_shapes(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    vocabulary = pc.utf8_lower(tokens.distinct).cast(pa.large_binary()).to_numpy(False)
    word_hashes = np.fromiter(
        map(xxh32_intdigest, vocabulary), np.uint32, len(vocabulary)
    )
    shapes = np.minimum(pc.utf8_length(tokens.distinct).to_numpy(), 3).astype(np.uint32)
    for predicate in _SHAPE_TESTS:
        shapes = 2 * shapes + predicate(tokens.distinct).to_numpy(False)
    word_hashes = word_hashes[tokens.index]
    shapes = shapes[tokens.index]
    previous = _lag_within_text(word_hashes, tokens.bounds)
    is_repeat = (word_hashes == previous) | (
        word_hashes == _lag_within_text(previous, tokens.bounds)
    )
    return word_hashes, mix_hashes(2 * shapes + is_repeat)


def _lag_within_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the previous token's value for each token, or 0 at the start of a text."""
    lagged = np.append(np.uint32(0), values)
    lagged[offsets] = 0
    return lagged[:-1]


@dataclass(frozen=True)
class NgramSpace:
    """Feature space of n-grams up to ``order`` tokens, hashed into ``buckets``, plus a bias term."""

    order: int = 2
    buckets: int = 2**18

    def ngrams(self, tokens: Tokens) -> Iterator[np.ndarray]:
        """Yield, per n-gram type and order, the bucket of the n-gram ending at each token."""
        for unigrams in _hash_words_and_shapes(tokens):
            hashes = unigrams
            yield hashes % self.buckets
            for _ in range(1, self.order):
                hashes = mix_hashes(
                    _lag_within_text(hashes, tokens.bounds) * HASH_MULTIPLIER + unigrams
                )
                yield hashes % self.buckets

    def vectors(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's sparse feature vector as bucket indices and values."""
        tokens = tokenize(texts, _token_class)
        ngrams = np.stack(list(self.ngrams(tokens)))
        for start, end in itertools.pairwise(tokens.bounds.tolist()):
            buckets, counts = np.unique(ngrams[:, start:end], return_counts=True)
            yield np.append(buckets, self.buckets), np.append(
                counts / max(end - start, 1), 1.0
            )


@dataclass(frozen=True)
class FtrlParams:
    """FTRL-Proximal learning-rate schedule (``alpha``, ``beta``) and L1/L2 penalties."""

    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 0.001
    l2: float = 0.001

    def weights(self, linear: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Compute regularised weights from the accumulated linear terms and squared gradients."""
        thresholded = np.sign(linear) * np.maximum(np.abs(linear) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )

    def update(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Train on one example, updating both rows of ``state`` in place at ``indices`` only."""
        linear = state[0][indices]
        grad_sq_sum = state[1][indices]
        weights = self.weights(linear, grad_sq_sum)
        gradient = (sigmoid(weights @ values) - label) * values
        new_grad_sq_sum = grad_sq_sum + gradient**2
        sigma = (np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum)) / self.alpha
        state[0][indices], state[1][indices] = (
            linear + gradient - sigma * weights,
            new_grad_sq_sum,
        )


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model with one weight per bucket of ``space``."""

    space: NgramSpace
    weights: np.ndarray

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        tokens = tokenize(texts, _token_class)
        token_weights = sum(
            self.weights.take(buckets) for buckets in self.space.ngrams(tokens)
        )
        totals = np.bincount(
            offsets_to_segment_ids(tokens.bounds), token_weights, len(texts)
        )
        return [
            sigmoid(self.weights[-1] + totals / np.maximum(np.diff(tokens.bounds), 1))
        ]


def _train_and_average_shards(
    sharded_df: DataFrame,
    initial_state: np.ndarray,
    space: NgramSpace,
    ftrl: FtrlParams,
    epochs: int,
) -> np.ndarray:
    """Train each shard from ``initial_state`` and return the mean of the resulting states."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        state = initial_state.copy()
        batches = iter_slices(shard["text"].cast(pa.large_string()).combine_chunks())
        vectors = itertools.chain.from_iterable(map(space.vectors, batches))
        for vector, label in list(zip(vectors, shard["label"].to_pylist())) * epochs:
            ftrl.update(state, *vector, label)
        return pa.table({"shard": shard["shard"][:1], "state": [state.tobytes()]})

    states_df = sharded_df.groupBy("shard").applyInArrow(
        train_shard, "shard bigint, state binary"
    )
    rows = sorted(states_df.collect())
    return sum(np.frombuffer(row.state, initial_state.dtype) for row in rows).reshape(
        2, -1
    ) / len(rows)


def fit_quality(
    df: DataFrame,
    labels_df: DataFrame,
    label: str = "quality",
    text: str = "text",
    key: str = "doc_id",
    space: NgramSpace = NgramSpace(),
    ftrl: FtrlParams = FtrlParams(),
    max_examples: int = 16_000,
    shard_examples: int = 2000,
    rounds: int = 2,
    epochs: int = 2,
) -> QualityModel:
    """Train a quality classifier on a ``labelled_sample`` of at most ``max_examples`` rows.

    Each of the ``rounds`` makes ``epochs`` passes over every shard of about ``shard_examples`` rows.
    Shard assignment and ordering depend only on the keys, so the model is deterministic across
    clusters and task retries. With no training examples, every text scores 0.5.
    """
    sample_df = materialize(
        labelled_sample(df, labels_df, label, max_examples, text, key)
    )
    state = np.zeros((2, space.buckets + 1), np.float32)
    if num_shards := math.ceil(sample_df.count() / shard_examples):
        key_hash = xxhash64("key")
        sharded_df = sample_df.withColumns(
            {"draw": key_hash, "shard": pmod(key_hash, lit(num_shards))}
        )
        for _ in range(rounds):
            state = _train_and_average_shards(sharded_df, state, space, ftrl, epochs)
    return QualityModel(space, ftrl.weights(*state))


def with_quality(df: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add a ``quality_score`` column with the probability of label 1, without a shuffle.

    A text without tokens, such as a null or empty one, is scored by the bias alone.
    """
    return with_kernel_columns(df, text_or_empty(text), model, "quality_score double")


def drop_low_quality(
    df: DataFrame, model: QualityModel, text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose ``with_quality`` score is at least ``threshold``. Columns are unchanged."""
    score_col = temp_column_name()
    scored_df = with_kernel_columns(
        df, text_or_empty(text), model, f"{score_col} double"
    )
    return scored_df.filter(col(score_col) >= threshold).drop(score_col)
