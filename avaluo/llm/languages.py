"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its character n-grams, its prefixes and suffixes, and its membership in each
language's lexicon of frequent words. Learned transitions disambiguate a word from its context, and
forward-backward computes per-word language probabilities (Lafferty et al., 2001).

Training needs only one label per document: code-switched sequences are generated by concatenating
runs of words from documents in different languages.
"""

import itertools
import unicodedata
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    desc,
    explode,
    isnotnull,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from avaluo.llm.arrays import (
    code_points,
    mix_hashes,
    sizes_to_offsets,
    offsets_to_segment_ids,
    rolling_hashes,
    tokenize,
)
from avaluo.llm.batches import text_or_empty, with_kernel_columns
from avaluo.operators.lookup import Lookup
from avaluo.sources.storage import materialize

UNDETERMINED = "und"
NGRAM_SIZES = (1, 2, 3)
# Words are padded, so the n-grams already cover shorter affixes.
AFFIX_SIZES = (3, 4)
RUN_WORDS, RUN_CHARACTERS = 24, 1000
RUNS_PER_SEQUENCE, RUNS_PER_STEP = 4, 256
_BATCH_BYTES_BY_LANGUAGES = 20 * 2**20


def _is_word_character(character: str) -> bool:
    return unicodedata.category(character)[0] in "LM"


def forward_backward(
    potentials: np.ndarray,
    word_ids: np.ndarray,
    offsets: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-word marginal label probabilities and expected transition counts.

    Word ``w`` has potentials ``potentials[word_ids[w]]``, and ``offsets`` delimits the sequences.
    Sequences are packed by time step, longest first, so each step is a single matrix product.
    """
    lengths = np.diff(offsets)
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    time_steps = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
    step_offsets = sizes_to_offsets(np.bincount(time_steps))
    packed_positions = step_offsets[time_steps] + np.repeat(ranks, lengths)
    packed_word_ids = np.empty_like(word_ids)
    packed_word_ids[packed_positions] = word_ids
    bounds = step_offsets.tolist()
    steps = [
        (slice(a, a + c - b), slice(b, c))
        for a, b, c in zip(bounds, bounds[1:], bounds[2:])
    ]
    ones = np.ones_like(transitions)

    beliefs = potentials.take(packed_word_ids, axis=0)
    beliefs /= beliefs.dot(ones)
    predicted = np.ones_like(beliefs)
    for prev, curr in steps:
        joint = beliefs[prev].dot(transitions, out=predicted[curr]) * beliefs[curr]
        np.divide(joint, joint.dot(ones), out=beliefs[curr])
    transition_stats = np.zeros_like(transitions)
    for prev, curr in reversed(steps):
        prev_beliefs = beliefs[prev]
        correction = beliefs[curr] / predicted[curr]
        transition_stats += prev_beliefs.T.dot(correction)
        prev_beliefs *= correction.dot(transitions.T)
    return beliefs.take(packed_positions, axis=0), transition_stats * transitions


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, column, num_groups) for column in values.T]
    )


@dataclass(frozen=True)
class LanguageModel:
    """CRF parameters: ``weights`` indexed by feature bucket and language, and ``transitions``.

    For each word in ``lexicon``, ``memberships`` holds a hash of the languages in which it is
    frequent. Its last entry is for out-of-vocabulary words.
    """

    languages: list[str]
    lexicon: pa.Array
    memberships: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def _features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-position n-gram buckets, per-word feature buckets, and word offsets."""
        words = pc.utf8_lower(words)
        padding = " " * (max(NGRAM_SIZES) - 1)
        codes = code_points(
            padding.join(["", *words.to_numpy(False), " " * max(AFFIX_SIZES)])
        )
        lengths = pc.utf8_length(words).to_numpy()
        offsets = sizes_to_offsets(lengths + len(padding))
        ngrams = [rolling_hashes(codes, size)[: offsets[-1]] for size in NGRAM_SIZES]
        word_features = [
            self.memberships[pc.index_in(words, self.lexicon).fill_null(-1).to_numpy()]
        ]
        for size in AFFIX_SIZES:
            hashes = rolling_hashes(codes, size)
            has_affix = lengths >= size
            word_features.append(
                mix_hashes(hashes[offsets[:-1] + len(padding)] * has_affix + 1)
            )
            word_features.append(mix_hashes(hashes[offsets[1:] - size] * has_affix + 2))
        return (
            np.stack(ngrams) % len(self.weights),
            np.stack(word_features) % len(self.weights),
            offsets,
        )

    def _potentials(
        self, ngrams: np.ndarray, word_features: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        position_scores = sum(self.weights.take(buckets, axis=0) for buckets in ngrams)
        scores = np.add.reduceat(position_scores, offsets[:-1]).astype(np.float64)
        scores += sum(self.weights.take(buckets, axis=0) for buckets in word_features)
        return np.exp(scores - scores.max(axis=1, keepdims=True))

    def gradients(
        self, runs: pa.Array, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return weight and transition log-likelihood gradients for concatenated, labelled runs."""
        tokens = tokenize(runs, _is_word_character)
        ngrams, word_features, word_offsets = features = self._features(tokens.distinct)
        sequence_offsets = np.append(
            tokens.bounds[:-1:RUNS_PER_SEQUENCE], tokens.bounds[-1]
        )
        potentials = self._potentials(*features)
        transitions = np.exp(self.transitions)
        marginals, expected_transitions = forward_backward(
            potentials, tokens.index, sequence_offsets, transitions
        )

        targets = np.eye(len(self.languages))[
            labels[offsets_to_segment_ids(tokens.bounds)]
        ]
        same_sequence = np.diff(offsets_to_segment_ids(sequence_offsets)) == 0
        errors = _sum_by_group(tokens.index, targets - marginals, len(tokens.distinct))
        word_ids = [
            *[offsets_to_segment_ids(word_offsets)] * len(ngrams),
            *[np.arange(len(errors))] * len(word_features),
        ]
        return (
            _sum_by_group(
                np.append(ngrams, word_features),
                errors[np.concatenate(word_ids)],
                len(self.weights),
            ),
            targets[:-1][same_sequence].T @ targets[1:][same_sequence]
            - expected_transitions,
        )

    def __call__(self, texts: pa.Array) -> list:
        has_letters = np.array(
            [any(map(str.isalpha, text)) for text in texts.to_pylist()]
        )
        tokens = tokenize(pc.if_else(has_letters, texts, ""), _is_word_character)
        potentials = self._potentials(*self._features(tokens.distinct))
        transitions = np.exp(self.transitions)
        marginals, _ = forward_backward(
            potentials, tokens.index, tokens.bounds, transitions
        )

        word_counts = np.maximum(np.diff(tokens.bounds), 1)[:, None]
        shares = (
            _sum_by_group(offsets_to_segment_ids(tokens.bounds), marginals, len(texts))
            / word_counts
        ).round(6)
        labels = marginals.argmax(axis=1)
        names = np.array(self.languages, object)
        boundaries = np.union1d(np.flatnonzero(np.diff(labels)) + 1, tokens.bounds)
        segment_languages = pa.array(names[labels[boundaries[:-1]]], pa.string())
        language = np.where(has_letters, names[shares.argmax(axis=1)], UNDETERMINED)
        share = np.where(language == UNDETERMINED, 0.0, shares.max(axis=1))
        return [
            language,
            share,
            tokens.spans(boundaries[:-1], boundaries[1:], language=segment_languages),
        ]


def _sample_by_language(labelled_df: DataFrame, max_documents: int) -> DataFrame:
    """Return ``language`` and ``words`` for about ``max_documents`` texts, balanced by language."""
    language_counts = Lookup.of(labelled_df.groupBy("language").count(), ["language"])
    quota = max_documents / max(language_counts.table.count(), 1)
    hash_bucket = pmod(xxhash64("key", "text"), col("count"))
    sample_df = (
        language_counts.join(labelled_df)
        .filter(hash_bucket < quota)
        .select("language", "text")
        .distinct()
    )
    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}]+"), 0)
    return materialize(sample_df.select("language", words.alias("words")))


def _build_lexicon(sample_df: DataFrame, size: int) -> dict[str, int]:
    """Map each language's ``size`` most frequent words to a hash of the languages that list them."""
    grouped_words = sample_df.select(
        "language", explode("words").alias("word")
    ).groupBy("word", "language")
    rank = row_number().over(
        Window.partitionBy("language").orderBy(desc("count"), "word")
    )
    ranked_df = (
        grouped_words.count()
        .filter(length("word") <= RUN_CHARACTERS)
        .withColumn("rank", rank)
    )
    top_words = sorted(ranked_df.filter(col("rank") <= size).collect())
    return {
        word: zlib.crc32(" ".join(row.language for row in group).encode())
        for word, group in itertools.groupby(top_words, lambda row: row.word)
    }


def _sample_word_runs(sample_df: DataFrame, max_runs: int) -> list[Row]:
    """Collect up to ``max_runs`` word runs from across the texts, in deterministic hash order."""
    starts = sequence(lit(1), F.size("words"), lit(RUN_WORDS))
    chunks = transform(
        starts, lambda start: array_join(F.slice("words", start, RUN_WORDS), " ")
    )
    runs_df = sample_df.filter(F.size("words") > 0).select(
        "language", explode(chunks).alias("run")
    )
    truncated_df = runs_df.withColumn("run", left("run", lit(RUN_CHARACTERS)))
    return truncated_df.orderBy(xxhash64("run"), "language").limit(max_runs).collect()


def _iter_training_batches(
    runs: list[Row], languages: list[str], steps: int
) -> Iterator[tuple]:
    """Yield batches of runs, randomly truncated so that a language switch can follow any word."""
    rng = np.random.default_rng(0)
    for _ in range(steps if runs else 0):
        batch = [runs[index] for index in rng.integers(len(runs), size=RUNS_PER_STEP)]
        sizes = rng.integers(1, RUN_WORDS, RUNS_PER_STEP, endpoint=True)
        texts = [" ".join(row.run.split(" ")[:size]) for row, size in zip(batch, sizes)]
        yield pa.array(texts), np.array(
            [languages.index(row.language) for row in batch]
        )


def fit_languages(
    df: DataFrame,
    label: str = "lang",
    text: str = "text",
    key: str = "doc_id",
    max_documents: int = 2000,
    max_runs: int = 12_000,
    lexicon_size: int = 500,
    num_buckets: int = 2**16,
    steps: int = 60,
) -> LanguageModel:
    """Train a language identification model on a bounded sample of rows with a non-null ``label``.

    Spark samples about ``max_documents`` texts, builds a lexicon of the ``lexicon_size`` most
    frequent words per language, and extracts up to ``max_runs`` word runs. Only the lexicon and
    runs are collected to the driver, which performs ``steps`` Adagrad updates. If there are no
    runs, the model always predicts ``und``.
    """
    columns = {
        "key": col(key),
        "language": col(label).cast("string"),
        "text": text_or_empty(text),
    }
    labelled_df = df.select(*(column.alias(name) for name, column in columns.items()))
    sample_df = _sample_by_language(
        labelled_df.filter(isnotnull("language")), max_documents
    )
    lexicon = _build_lexicon(sample_df, lexicon_size)
    runs = _sample_word_runs(sample_df, max_runs)
    languages = sorted({row.language for row in runs}) or [UNDETERMINED]
    model = LanguageModel(
        languages,
        pa.array(lexicon.keys(), pa.large_string()),
        np.array([*lexicon.values(), 0], np.uint32),
        np.zeros((num_buckets, len(languages)), np.float32),
        np.zeros((len(languages), len(languages))),
    )
    parameters = (model.weights, model.transitions)
    learning_rates = (0.15, 0.5)
    grad_sq_sums = [np.full_like(param, 0.01) for param in parameters]
    for batch in _iter_training_batches(runs, languages, steps):
        for param, lr, grad_sq_sum, grad in zip(
            parameters, learning_rates, grad_sq_sums, model.gradients(*batch)
        ):
            grad_sq_sum += grad**2
            param += lr * grad / np.sqrt(grad_sq_sum)
    return model


def with_languages(
    df: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the predicted ``language``, its expected ``language_share`` of words, and ``segments``.

    Each segment is a run of words in one ``language``, with ``start`` and ``end`` code point
    offsets. Each text is decoded as a single sequence, and ties go to the language that sorts
    first. Texts that are null or contain no letters get ``und``, a share of 0 and no segments.
    No shuffle is required.
    """
    segments_field = "segments array<struct<start: int, end: int, language: string>>"
    schema = f"language string, language_share double, {segments_field}"
    batch_bytes = _BATCH_BYTES_BY_LANGUAGES // max(len(model.languages), 4)
    return with_kernel_columns(df, text_or_empty(text), model, schema, batch_bytes)
