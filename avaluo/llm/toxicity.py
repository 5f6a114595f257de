"""Toxicity scoring by k-nearest neighbours, returning the labelled neighbours as evidence.

Texts are encoded as TF-IDF vectors, and a block-max index runs an exact top-k search by cosine
similarity. With the full vocabulary, neighbours match on language and topic rather than tone, so
feature selection keeps only the terms that are significantly more frequent in toxic examples (Yang
and Pedersen, 1997). Texts with none of those terms fall back to a full-vocabulary search. Votes are
weighted by cosine similarity and converted to a probability by Platt scaling, which is fitted on
held-out examples.
"""

import itertools
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode_outer,
    isnotnull,
    log,
    size,
    when,
    xxhash64,
)

from avaluo.llm.arrays import (
    in_word,
    sizes_to_offsets,
    offsets_to_segment_ids,
    records,
    sigmoid,
    tokenize,
)
from avaluo.llm.batches import (
    release_memory,
    iter_slices,
    text_or_empty,
    with_kernel_columns,
)
from avaluo.llm.block_max import BlockMaxIndex
from avaluo.llm.examples import labelled_sample
from avaluo.llm.full_scan import FullScanIndex
from avaluo.sources.storage import materialize

# Critical value of the likelihood-ratio test (G-test) at p = 1e-5.
SIGNIFICANCE_THRESHOLD = 19.5
# Weight of the non-toxic prior, so that a few low-similarity neighbours cannot dominate the score.
PRIOR_WEIGHT = 2.0
# One in this many examples is held out of the toxic-term index for calibration.
CALIBRATION_ONE_IN = 5
# A cosine similarity of 1, with tolerance for weights stored in single precision.
EXACT_MATCH_COSINE = 1 - 1e-7


def _term_counts(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary (all terms by default) and per-text term IDs, counts and offsets."""
    tokens = tokenize(texts, in_word)
    words = pc.utf8_lower(tokens.distinct)
    vocabulary = words.unique() if vocabulary is None else vocabulary
    term_ids = pc.index_in(words, vocabulary).fill_null(-1).to_numpy()[tokens.index]
    doc_term_keys, counts = np.unique(
        (offsets_to_segment_ids(tokens.bounds) << 32 | term_ids)[term_ids >= 0],
        return_counts=True,
    )
    offsets = np.searchsorted(doc_term_keys >> 32, np.arange(len(texts) + 1))
    return vocabulary, doc_term_keys & 0xFFFFFFFF, counts, offsets


def _distinct_terms(texts: pa.Array) -> list[pa.Array]:
    vocabulary, term_ids, _, offsets = _term_counts(texts)
    return [
        pa.ListArray.from_arrays(offsets.astype(np.int32), vocabulary.take(term_ids))
    ]


@dataclass(frozen=True)
class TermSpace:
    """A vocabulary with the inverse document frequency of each term."""

    vocabulary: pa.Array
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalised ``(1 + ln count) * idf`` vectors as (term IDs, weights, offsets)."""
        _, term_ids, counts, offsets = _term_counts(texts, self.vocabulary)
        weights = (1 + np.log(counts)) * self.idf[term_ids]
        doc_ids = offsets_to_segment_ids(offsets)
        return (
            term_ids,
            weights / np.sqrt(np.bincount(doc_ids, weights**2))[doc_ids],
            offsets,
        )


def _aggregate_votes(
    hits: list[tuple[np.ndarray, np.ndarray]], keys: pa.Array, labels: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    row_ids, cosines = map(np.concatenate, zip(*hits))
    offsets = sizes_to_offsets([len(neighbour_ids) for neighbour_ids, _ in hits])
    labels = labels[row_ids]
    toxic_weight = np.bincount(
        offsets_to_segment_ids(offsets), cosines * labels, len(hits)
    )
    total_weight = np.bincount(offsets_to_segment_ids(offsets), cosines, len(hits))
    evidence = records(offsets, key=keys.take(row_ids), label=labels, cosine=cosines)
    return toxic_weight / (total_weight + PRIOR_WEIGHT), evidence


@dataclass(frozen=True)
class FullVocabularyIndex:
    """An index over all terms. Only the first ``voters`` examples are candidate neighbours."""

    space: TermSpace
    index: FullScanIndex
    keys: pa.Array
    labels: np.ndarray
    voters: int

    def poll(self, texts: pa.Array, num_neighbours: int) -> tuple[np.ndarray, pa.Array]:
        """Return votes and evidence. Exact matches override the vote with their maximum label."""
        raw_hits = self.index.nearest(
            *self.space.vectors(texts), num_neighbours, self.voters
        )
        hits = [(row_ids, np.minimum(cosines, 1)) for row_ids, cosines in raw_hits]
        votes, evidence = _aggregate_votes(hits, self.keys, self.labels)
        for idx, (row_ids, cosines) in enumerate(hits):
            if len(exact_matches := row_ids[cosines >= EXACT_MATCH_COSINE]):
                votes[idx] = self.labels[exact_matches].max()
        return votes, evidence


@dataclass(frozen=True)
class ExampleIndex:
    """An index of labelled examples that scores a text by a vote of its nearest ``neighbours``."""

    space: TermSpace
    index: BlockMaxIndex
    keys: pa.Array
    labels: np.ndarray
    neighbours: int
    fallback: FullVocabularyIndex

    def poll(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each text's weighted fraction of toxic votes, with its neighbours as evidence."""
        term_ids, weights, offsets = self.space.vectors(texts)
        no_hits = term_ids[:0], weights[:0]
        hits = [
            (
                self.index.nearest(
                    term_ids[start:end], weights[start:end], self.neighbours
                )
                if start < end
                else no_hits
            )
            for start, end in itertools.pairwise(offsets.tolist())
        ]
        votes, evidence = _aggregate_votes(hits, self.keys, self.labels)
        unmatched = np.flatnonzero(np.diff(offsets) == 0)
        if len(unmatched) == 0:
            return votes, evidence
        votes[unmatched], fallback_evidence = self.fallback.poll(
            texts.take(unmatched), self.neighbours
        )
        indices = np.arange(len(texts))
        indices[unmatched] = len(texts) + np.arange(len(unmatched))
        return votes, pa.concat_arrays([evidence, fallback_evidence]).take(indices)


@dataclass(frozen=True)
class ToxicityModel:
    """An example index and the Platt scaling coefficients that map votes to toxicity log-odds."""

    examples: ExampleIndex
    slope: float
    intercept: float

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        votes, evidence = self.examples.poll(texts)
        return sigmoid(self.slope * votes + self.intercept), evidence


def _compute_term_stats(examples_df: DataFrame) -> DataFrame:
    return (
        with_kernel_columns(
            examples_df, col("text"), _distinct_terms, "terms array<string>"
        )
        .select(explode_outer("terms").alias("term"), "label")
        .groupBy("term")
        .agg(count("*").alias("texts"), F.sum("label").alias("toxic"))
    )


def _build_term_space(examples_df: DataFrame, max_terms: int) -> TermSpace:
    num_docs, toxic_rate = examples_df.agg(count("*"), avg("label")).first()
    doc_freq = col("texts")
    toxic_freq = col("toxic")
    toxic_rate = toxic_rate or 0.0

    def compute_llr_term(observed: Column, rate: float) -> Column:
        return when(
            observed > 0, observed * log(observed / (doc_freq * rate))
        ).otherwise(0.0)

    selected_terms = (
        _compute_term_stats(examples_df)
        .withColumn(
            "statistic",
            2
            * (
                compute_llr_term(toxic_freq, toxic_rate)
                + compute_llr_term(doc_freq - toxic_freq, 1 - toxic_rate)
            ),
        )
        .filter(
            isnotnull("term")
            & (toxic_freq > doc_freq * toxic_rate)
            & (col("statistic") >= SIGNIFICANCE_THRESHOLD)
        )
        .orderBy(desc("statistic"), "term")
        .limit(max_terms)
        .collect()
    )
    idf = (
        np.log((1 + num_docs) / (1 + np.array([row.texts for row in selected_terms])))
        + 1
    )
    return TermSpace(
        pa.array([row.term for row in selected_terms], pa.large_string()), idf
    )


def _build_full_term_space(examples_df: DataFrame) -> TermSpace:
    term_stats = (
        _compute_term_stats(examples_df)
        .select("term", "texts")
        .toArrow()
        .drop_null()
        .sort_by("term")
    )
    idf = np.log((1 + examples_df.count()) / (1 + term_stats["texts"].to_numpy())) + 1
    return TermSpace(term_stats["term"].cast(pa.large_string()).combine_chunks(), idf)


def _build_full_vocabulary_index(
    examples_df: DataFrame, is_holdout: Column
) -> FullVocabularyIndex:
    space = _build_full_term_space(examples_df)

    def vectorise(texts: pa.Array) -> list[pa.Array]:
        term_ids, weights, offsets = space.vectors(texts)
        return [
            records(
                offsets,
                weight=weights.astype(np.float32),
                term=term_ids.astype(np.int32),
            )
        ]

    vector_schema = "vector array<struct<weight: float, term: int>>"
    table = (
        with_kernel_columns(examples_df, col("text"), vectorise, vector_schema)
        .select(col("key").cast("string"), "label", "vector", is_holdout.alias("last"))
        .toArrow()
        .sort_by([("last", "ascending"), ("key", "ascending")])
    )
    release_memory()
    weights, term_ids = (
        field.to_numpy() for field in pc.list_flatten(table["vector"]).flatten()
    )
    offsets = sizes_to_offsets(pc.list_value_length(table["vector"]).to_numpy())
    index = FullScanIndex(term_ids, weights, offsets, len(space.idf))
    keys = table["key"].combine_chunks()
    labels = table["label"].to_numpy()
    return FullVocabularyIndex(space, index, keys, labels, len(keys))


def _build_example_index(
    examples_df: DataFrame,
    space: TermSpace,
    num_neighbours: int,
    fallback: FullVocabularyIndex,
) -> ExampleIndex:
    def vectorise(texts: pa.Array) -> list[pa.Array]:
        term_ids, weights, offsets = space.vectors(texts)
        return [records(offsets, weight=weights, term=term_ids)]

    vector_schema = "vector array<struct<weight: double, term: bigint>>"
    table = (
        with_kernel_columns(examples_df, col("text"), vectorise, vector_schema)
        .filter(size("vector") > 0)
        .selectExpr(
            "string(key) AS key",
            "label",
            "vector",
            "array_max(vector).term AS heaviest",
        )
        .toArrow()
        .sort_by([("heaviest", "ascending"), ("key", "ascending")])
    )
    vectors = table["vector"].combine_chunks()
    weights, term_ids = (field.to_numpy() for field in vectors.flatten().flatten())
    row_ids = pc.list_parent_indices(vectors).to_numpy()
    index = BlockMaxIndex(row_ids, term_ids, weights, len(space.idf))
    keys = table["key"].combine_chunks()
    labels = table["label"].to_numpy()
    return ExampleIndex(space, index, keys, labels, num_neighbours, fallback)


def _fit_platt_scaling(
    votes: np.ndarray, labels: np.ndarray, num_iterations: int = 50
) -> list[float]:
    """Fit the slope and intercept by Newton's method, adding a pseudo-example at each extreme."""
    votes = np.append(votes, [0, 1])
    labels = np.append(labels, [0, 1])
    num_positive = labels.sum()
    num_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    design = np.column_stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    for _ in range(num_iterations):
        probabilities = sigmoid(design @ coefficients)
        hessian = (
            design.T * (probabilities * (1 - probabilities))
        ) @ design + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (probabilities - targets))
        coefficients -= step / max(1, np.abs(step).max())
    return coefficients.tolist()


def fit_toxicity(
    df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "toxic",
    text_col: str = "text",
    key_col: str = "doc_id",
    num_neighbours: int = 15,
    max_examples: int = 20_000,
    max_terms: int = 8192,
) -> ToxicityModel:
    """Fit and calibrate a toxicity model on a ``labelled_sample`` of at most ``max_examples`` rows.

    The model stores the examples with their full vocabulary and selects at most ``max_terms`` toxic
    terms. Examples are deduplicated by text and labelled toxic if any duplicate is. With no
    examples, every text scores 1/3.
    """
    sample_df = materialize(
        labelled_sample(df, labels_df, label_col, max_examples, text_col, key_col)
        .groupBy("text")
        .agg(F.min("key").alias("key"), F.max("label").alias("label"))
    )
    is_holdout = xxhash64("text") % CALIBRATION_ONE_IN == 0
    train_df = sample_df.filter(~is_holdout)
    full_index = _build_full_vocabulary_index(sample_df, is_holdout)
    release_memory()
    # Exclude holdout examples from the search until after calibration, as they would self-match.
    train_fallback = replace(full_index, voters=train_df.count())
    example_index = _build_example_index(
        train_df, _build_term_space(train_df, max_terms), num_neighbours, train_fallback
    )
    # Score the small holdout set on the driver to avoid a second copy of the indexes per executor.
    holdout = (
        sample_df.filter(is_holdout).select("text", "label").toArrow().sort_by("text")
    )
    batch_votes = [
        example_index.poll(batch)[0]
        for batch in iter_slices(holdout["text"].combine_chunks())
    ]
    votes = np.concatenate([[], *batch_votes])
    labels = holdout["label"].to_numpy()
    return ToxicityModel(
        replace(example_index, fallback=full_index), *_fit_platt_scaling(votes, labels)
    )


def with_toxicity(
    df: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 and its ``evidence``, without a shuffle.

    The evidence lists the ``key`` (as a string), ``label`` and ``cosine`` of the nearest examples,
    by descending similarity with ties in the index's fixed order. A text that shares no terms with
    any example, such as a null or empty text, has no evidence and is scored as a vote of 0.
    """
    schema = "toxicity double, evidence array<struct<key: string, label: int, cosine: double>>"
    return with_kernel_columns(df, text_or_empty(text_col), model, schema)
