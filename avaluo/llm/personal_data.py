"""Finding and masking personal data by weak supervision, with built-in functions only.

Nobody labels spans by hand. Regex, gazetteer and context labelers vote on every candidate of the
corpus; expectation-maximisation estimates from their agreements how far each can be trusted; and
the resulting probabilities train a span classifier that also sees a span's shape and neighbours.
After Dawid and Skene (1979) and Ratner et al., "Data programming" (2016).

Texts stay in the JVM and are never shuffled: fitting reads them once and aggregates counts, and
applying the model is a projection.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    concat,
    exp,
    flatten,
    inline,
    isnotnull,
    length,
    lit,
    log2,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    row_number,
    size,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from avaluo.functions.columns import literal_array
from avaluo.llm.arrays import sigmoid
from avaluo.llm.batches import temp_column_name, text_or_empty
from avaluo.llm.personal_rules import KINDS, LABELERS, PersonalDataKind
from avaluo.llm.spans import let, matches, merge_spans, replace_spans
from avaluo.sources.storage import materialize

CONTEXT_CHARACTERS = 40
FEATURE_BUCKETS = 2**14
# Until other labelers confirm or contradict it, a labeler counts as right in 18 of 20 votes.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.9, 20
# No labeler is taken to be worse than chance, or infallible.
RELIABILITY_RANGE = (0.55, 0.99)
# The chance that a candidate is personal when no labeler has an opinion.
BASE_RATE = 0.2


def _features(kind: PersonalDataKind, span: Column, votes: Column) -> Column:
    """The classifier's hashed view of a candidate: its votes, its shape and its neighbours."""
    shape = span["value"]
    for pattern, symbol in ((r"\p{Lu}++", "A"), (r"\p{Ll}++", "a"), ("[0-9]++", "9")):
        shape = regexp_replace(shape, pattern, symbol)
    traits = array(
        lit(""),
        regexp_replace(shape, "[Aa9]{4,}+", "x"),
        ceil(log2(length(span["value"]))).cast("string"),
        regexp_extract(lower(span["before"]), r"(?U)(\w++)\W*+\z", 1),
        regexp_extract(span["before"], r"(?U)\W++\z", 0),
        regexp_extract(lower(span["after"]), r"(?U)\w++", 0),
    )
    hashes = concat(
        transform(votes, lambda vote, labeler: F.hash(labeler, vote)),
        transform(traits, lambda trait, place: F.hash(lit(kind.name), place, trait)),
    )
    return transform(hashes, lambda value: pmod(value, lit(FEATURE_BUCKETS)))


def _find_candidates(kind: PersonalDataKind, text: Column, searched: Column) -> Column:
    def describe(span: Column) -> Column:
        verdict = (
            kind.valid(span["value"]) if kind.certain else lit(None).cast("boolean")
        )
        return let(
            array(*(labeler(kind, span) for labeler in LABELERS.values())),
            lambda votes: struct(
                span["start"].alias("start"),
                span["end"].alias("end"),
                lit(kind.name).alias("kind"),
                verdict.alias("verdict"),
                votes.alias("votes"),
                _features(kind, span, votes).alias("features"),
            ),
        )

    return when(
        searched, transform(matches(text, kind.pattern, CONTEXT_CHARACTERS), describe)
    )


def candidates(text: str) -> Column:
    """Every candidate span of a text, by kind and then by start, with its votes and features.

    ``verdict`` is null unless the span's kind is decided by its format alone.
    """

    def search(whole: Column, has_digit: Column) -> Column:
        has = {
            "digit": has_digit,
            "at": whole.contains("@"),
            "plus": has_digit & whole.contains("+"),
            "nothing": lit(True),
        }
        by_kind = array(
            *(_find_candidates(kind, whole, has[kind.needs]) for kind in KINDS)
        )
        return flatten(F.filter(by_kind, isnotnull))

    def with_digit_test(whole: Column) -> Column:
        return let(whole.rlike("[0-9]"), lambda has_digit: search(whole, has_digit))

    return let(text_or_empty(text), with_digit_test)


def _log_odds(chance: np.ndarray | float) -> np.ndarray:
    return np.log(chance / (1 - chance))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, steps: int = 200
) -> np.ndarray:
    """How often each labeler is right, given how many candidates got each pattern of ``votes``.

    The expectation step weighs the votes into a chance of being personal; the maximisation step
    counts how often each labeler sides with it. A lone vote says nothing about its labeler.
    """
    cast = (votes != 0) * (counts * (np.count_nonzero(votes, axis=1) > 1))[:, None]
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(steps):
        personal = sigmoid(votes @ _log_odds(reliabilities))[:, None]
        right = (cast * np.where(votes > 0, personal, 1 - personal)).sum(axis=0)
        shares = (right + PRIOR_RELIABILITY * PRIOR_VOTES) / (
            cast.sum(axis=0) + PRIOR_VOTES
        )
        reliabilities = shares.clip(*RELIABILITY_RANGE)
    return reliabilities


def _fit_classifier(
    features: np.ndarray, targets: np.ndarray, penalty: float = 0.02, steps: int = 400
) -> np.ndarray:
    """Logistic regression on probabilistic labels, by Adagrad."""
    weights = np.zeros(FEATURE_BUCKETS)
    squares = np.ones(FEATURE_BUCKETS)
    for _ in range(steps if len(targets) else 0):
        errors = np.repeat(
            sigmoid(weights[features].sum(axis=1)) - targets, features.shape[1]
        )
        gradient = (
            np.bincount(features.ravel(), errors, FEATURE_BUCKETS) + penalty * weights
        )
        squares += gradient**2
        weights -= 0.5 * gradient / np.sqrt(squares)
    return weights


@dataclass(frozen=True)
class PersonalDataModel:
    """The estimated reliability of each labeler, and the span classifier's weight per bucket."""

    reliabilities: dict[str, float]
    weights: list[float]


def fit_personal_data(
    rows: DataFrame, text: str = "text", examples_per_pattern: int = 100
) -> PersonalDataModel:
    """Learn from the unlabelled texts what to call personal.

    Reliabilities are estimated from all candidates, counted by their pattern of votes, of which
    there are at most 384. The classifier learns from at most ``examples_per_pattern`` distinct
    candidates of each kind and pattern, so rare patterns are not drowned by common ones. Without
    any candidate the model accepts only the spans that are certain.
    """
    found = rows.select(inline(candidates(text)))
    examples = materialize(found.groupBy("kind", "votes", "features").count())
    tallies = sorted(
        examples.groupBy("votes").agg(F.sum("count").alias("total")).collect()
    )
    drawn = Window.partitionBy("kind", "votes").orderBy(xxhash64("features"))
    ranked = examples.withColumn("rank", row_number().over(drawn))
    sample = sorted(ranked.filter(col("rank") <= examples_per_pattern).collect())

    def votes_of(table: list) -> np.ndarray:
        return np.array([row.votes for row in table]).reshape(-1, len(LABELERS))

    reliabilities = estimate_reliabilities(
        votes_of(tallies), np.array([t.total for t in tallies])
    )
    targets = sigmoid(
        _log_odds(BASE_RATE) + votes_of(sample) @ _log_odds(reliabilities)
    )
    weights = _fit_classifier(np.array([row.features for row in sample]), targets)
    return PersonalDataModel(
        dict(zip(LABELERS, reliabilities.tolist())), weights.round(3).tolist()
    )


def detect_personal_spans(
    text: str, model: PersonalDataModel, threshold: float = 0.5
) -> Column:
    """The personal data in a text, by kind in the order of ``KINDS`` and then by start.

    Each span has ``start``, ``end``, ``kind``, the classifier's ``score`` and whether it is
    ``certain``. Valid e-mail and IP addresses, cards and international phone numbers are certain
    and always returned; other spans need a score above ``threshold``. Spans of different kinds may
    overlap. A null or empty text has none.
    """
    weights = literal_array(model.weights, "double")

    def scored(span: Column) -> Column:
        margin = aggregate(
            span["features"], lit(0.0), lambda total, at: total + weights[at]
        )
        score = 1 / (1 + exp(-margin))
        accepted = struct(
            *(span[name].alias(name) for name in ("start", "end", "kind")),
            score.alias("score"),
            span["verdict"].isNotNull().alias("certain"),
        )
        return when(coalesce(span["verdict"], score > threshold), accepted)

    return F.filter(transform(candidates(text), scored), isnotnull)


def with_personal_data(
    rows: DataFrame,
    model: PersonalDataModel,
    text: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """The rows with their ``personal_spans`` in the column ``personal_data``."""
    return rows.withColumn(
        "personal_data", detect_personal_spans(text, model, threshold)
    )


def mask_personal_data(
    rows: DataFrame,
    model: PersonalDataModel,
    text: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """The rows with each personal span of their text replaced by its kind, as in ``[EMAIL]``.

    Overlapping spans become one, named after the first. Other texts, null ones too, are unchanged.
    """
    spans = temp_column_name()
    masked = replace_spans(
        text_or_empty(text),
        merge_spans(col(spans)),
        lambda span: concat(lit("["), upper(span["kind"]), lit("]")),
    )
    return (
        rows.withColumn(spans, detect_personal_spans(text, model, threshold))
        .withColumn(text, when(size(spans) > 0, masked).otherwise(col(text)))
        .drop(spans)
    )
