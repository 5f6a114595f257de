"""Detect and remove benchmark contamination in training texts.

Texts and benchmark items are compared word by word. A word is a run of digits, ASCII letters and
non-ASCII characters, with A to Z lowercased. The items are indexed in a generalised suffix
automaton, and each text is streamed through it while tracking the longest match length. A match
counts as a *window* once it reaches a minimum length or covers a minimum fraction of its item.

The corpus is not shuffled. Each automaton indexes about ``MatchLimits.shard_bytes`` of items and
uses roughly 50 times that in memory. Larger benchmarks take one pass over the corpus per shard.
"""

import itertools
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from avaluo.llm.arrays import Tokens, offsets_to_segment_ids, records, tokenize
from avaluo.llm.batches import temp_column_name, text_or_empty, with_kernel_columns
from avaluo.llm.spans import merge_spans, replace_spans
from avaluo.llm.suffix_automaton import SuffixAutomaton
from avaluo.sources.storage import materialize

_FINDINGS_FIELDS = {
    "n_words": "bigint",
    "item_ids": "array<string>",
    "word_spans": "array<struct<start: int, end: int>>",
    "spans": "array<struct<start: int, end: int>>",
}
_FINDINGS_TYPE = f"struct<{', '.join(map(': '.join, _FINDINGS_FIELDS.items()))}>"


@dataclass(frozen=True)
class MatchLimits:
    """Match thresholds: at least ``words`` words, or ``item_coverage`` of the item's words."""

    words: int = 10
    item_coverage: float = 1.0
    shard_bytes: int = 4 * 2**20

    def window(self, item_words: int) -> int:
        """Return the window size, in words, for an item of the given length."""
        return max(1, min(self.words, math.ceil(self.item_coverage * item_words)))


def _tokenize_words(texts: pa.Array) -> Tokens:
    return tokenize(
        pc.ascii_lower(texts), lambda char: char.isalnum() or not char.isascii()
    )


class WindowMatcher:
    """A suffix automaton over benchmark items, annotated with the windows ending at each state."""

    def __init__(self, ids: list[str], texts: pa.Array, limits: MatchLimits):
        tokens = _tokenize_words(texts)
        items = [
            tokens.index[a:b].tolist() for a, b in itertools.pairwise(tokens.bounds)
        ]
        self.vocabulary = tokens.distinct
        self.automaton = automaton = SuffixAutomaton(items)
        self.pairs = pc.unique(self._pairs(tokens.index))
        # Size of the shortest window containing each word; the last entry is for unknown words.
        self.shortest = np.full(
            len(self.vocabulary) + 1, np.iinfo(np.int32).max, np.int32
        )

        ids_by_state = defaultdict(lambda: defaultdict(set))
        for item_id, word_ids in zip(ids, items):
            size = limits.window(len(word_ids))
            self.shortest[word_ids] = np.minimum(self.shortest[word_ids], size)
            for state, length in automaton.stream(word_ids, size):
                if length == size:
                    ids_by_state[state][size].add(item_id)
        self.windows = [()] * len(automaton.link)
        for state in sorted(
            range(1, len(automaton.link)), key=automaton.longest.__getitem__
        ):
            state_windows = tuple(
                (size, frozenset(item_ids))
                for size, item_ids in ids_by_state.pop(state, {}).items()
            )
            self.windows[state] = state_windows + self.windows[automaton.link[state]]

    def _pairs(self, word_ids: np.ndarray) -> np.ndarray:
        return (
            word_ids[:-1].astype(np.int64) * (len(self.vocabulary) + 1) + word_ids[1:]
        )

    def _stretches(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return candidate ranges to scan. A match cannot span a bigram that occurs in no item."""
        is_boundary = np.ones(len(word_ids) + 1, bool)
        is_boundary[1:-1] = ~pc.is_in(self._pairs(word_ids), self.pairs).to_numpy(
            zero_copy_only=False
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fits_window = np.minimum.reduceat(
            self.shortest[word_ids], boundaries[:-1]
        ) <= np.diff(boundaries)
        return zip(
            boundaries[:-1][fits_window].tolist(), boundaries[1:][fits_window].tolist()
        )

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        tokens = _tokenize_words(texts)
        vocab_ids = pc.index_in(tokens.distinct, self.vocabulary).fill_null(
            len(self.vocabulary)
        )
        word_ids = vocab_ids.to_numpy()[tokens.index]
        word_spans = []
        id_sets_by_text = [set() for _ in range(len(texts))]
        for range_start, range_end in self._stretches(word_ids, tokens.bounds):
            text_id_sets = id_sets_by_text[
                tokens.bounds.searchsorted(range_start, "right") - 1
            ]
            matches = self.automaton.stream(word_ids[range_start:range_end].tolist())
            for end, (state, length) in enumerate(matches, range_start + 1):
                for size, item_ids in self.windows[state]:
                    if size <= length:
                        text_id_sets.add(item_ids)
                        _merge_span(word_spans, end - size, end)

        starts, ends = np.array(word_spans, np.int64).reshape(-1, 2).T
        span_offsets = np.searchsorted(starts, tokens.bounds)
        text_starts = tokens.bounds[offsets_to_segment_ids(span_offsets)]
        findings = [
            np.diff(tokens.bounds),
            pa.array(
                [sorted(set().union(*id_sets)) for id_sets in id_sets_by_text],
                pa.list_(pa.string()),
            ),
            records(span_offsets, start=starts - text_starts, end=ends - text_starts),
            tokens.spans(starts, ends),
        ]
        return [pa.StructArray.from_arrays(findings, list(_FINDINGS_FIELDS))]

    def try_cutting(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's findings and whether removing their spans creates a new match."""
        [findings] = self(texts)
        texts_with_spans = zip(texts, findings.field("spans").to_pylist())
        cleaned_texts = [
            _remove_spans(text.as_py(), spans) if spans else ""
            for text, spans in texts_with_spans
        ]
        [new_findings] = self(pa.array(cleaned_texts, pa.large_string()))
        return [
            findings,
            pc.greater(pc.list_value_length(new_findings.field("spans")), 0),
        ]


def _remove_spans(text: str, spans: list[dict[str, int]]) -> str:
    boundaries = [
        0,
        *(span[field] for span in spans for field in ("start", "end")),
        len(text),
    ]
    return "".join(text[start:end] for start, end in itertools.batched(boundaries, 2))


def _merge_span(spans: list[tuple[int, int]], start: int, end: int) -> None:
    """Append a span in place, merging overlaps. It must not end before any existing span ends."""
    while spans and spans[-1][1] > start:
        start = min(start, spans.pop()[0])
    spans.append((start, end))


def _shard_items(items_df: DataFrame, limits: MatchLimits) -> list[DataFrame]:
    distinct_df = (
        items_df.select(text_or_empty("item_id"), text_or_empty("text"))
        .toDF("id", "text")
        .distinct()
    )
    total_bytes = distinct_df.agg(
        F.sum(octet_length("id") + octet_length("text"))
    ).first()[0]
    num_shards = math.ceil((total_bytes or 1) / limits.shard_bytes)
    shard_id = pmod(xxhash64("id", "text"), lit(num_shards))
    return [distinct_df.filter(shard_id == shard) for shard in range(num_shards)]


def _build_matcher(shard_df: DataFrame, limits: MatchLimits) -> WindowMatcher:
    table = shard_df.toArrow()
    return WindowMatcher(
        table["id"].to_pylist(), table["text"].combine_chunks(), limits
    )


def _with_findings(
    df: DataFrame,
    texts: Column,
    shards: list[DataFrame],
    limits: MatchLimits,
    output: str,
) -> DataFrame:
    """Add a ``_FINDINGS_FIELDS`` struct column with the matches merged across all item shards."""
    matchers = (_build_matcher(shard_df, limits) for shard_df in shards)
    shard_col = temp_column_name()
    df = with_kernel_columns(df, texts, next(matchers), f"{output} {_FINDINGS_TYPE}")
    for matcher in matchers:
        concatenated = {
            name: concat(f"{output}.{name}", f"{shard_col}.{name}")
            for name in _FINDINGS_FIELDS
        }
        merged_findings = struct(
            f"{output}.n_words",
            sort_array(array_distinct(concatenated["item_ids"])).alias("item_ids"),
            *(
                merge_spans(concatenated[name]).alias(name)
                for name in ("word_spans", "spans")
            ),
        )
        df = with_kernel_columns(
            materialize(df), texts, matcher, f"{shard_col} {_FINDINGS_TYPE}"
        )
        df = df.withColumn(output, merged_findings).drop(shard_col)
    return df


def _count_matched_words(findings_col: str) -> Column:
    spans = col(findings_col)["word_spans"]
    matched_count = aggregate(
        spans, lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return matched_count.cast("bigint")


def with_contamination(
    df: DataFrame,
    items_df: DataFrame,
    text: str = "text",
    limits: MatchLimits = MatchLimits(),
) -> DataFrame:
    """Add columns describing each text's overlap with ``items_df`` (``item_id``, ``text``).

    ``n_words`` is the text's word count and ``n_hit`` is the number of words in matched windows.
    ``spans`` gives their code point offsets, and ``item_ids`` lists the distinct IDs of the matched
    items as sorted strings. Null or empty texts and items have no words, and a null ID is treated
    as an empty string. If there are no items, nothing matches.
    """
    findings_col = temp_column_name()
    findings_df = _with_findings(
        df, text_or_empty(text), _shard_items(items_df, limits), limits, findings_col
    )
    columns = {
        name: col(findings_col)[name] for name in ("n_words", "item_ids", "spans")
    }
    return findings_df.withColumns(
        columns | {"n_hit": _count_matched_words(findings_col)}
    ).drop(findings_col)


def decontaminate(
    df: DataFrame,
    items_df: DataFrame,
    text: str = "text",
    limits: MatchLimits = MatchLimits(),
    max_coverage: float = 0.5,
) -> DataFrame:
    """Remove every window that matches ``items_df`` from the text column.

    A row is dropped if more than ``max_coverage`` of its words match, or if removing the matches
    creates a new one, so the result contains no matching windows. Rows without a match, including
    those with null or empty text, are unchanged.
    """
    findings_col = temp_column_name()
    recheck_col = temp_column_name()
    spans = col(findings_col)["spans"]
    has_matches = F.size(spans) > 0
    cleaned_text = replace_spans(text_or_empty(text), spans, lambda span: lit(""))

    def remove_matches(findings_df: DataFrame) -> DataFrame:
        filtered_df = findings_df.filter(
            _count_matched_words(findings_col)
            <= max_coverage * col(findings_col)["n_words"]
        )
        return filtered_df.withColumn(
            text, when(has_matches, cleaned_text).otherwise(col(text))
        )

    # Two scans in one stage would need two Python workers per task. With one shard, the matcher
    # rechecks its own output instead; with several, the cleaned text must be materialized first.
    shards = _shard_items(items_df, limits)
    if len(shards) == 1:
        schema = f"{findings_col} {_FINDINGS_TYPE}, {recheck_col} boolean"
        checked_df = with_kernel_columns(
            df,
            text_or_empty(text),
            _build_matcher(shards[0], limits).try_cutting,
            schema,
        )
        return remove_matches(checked_df.filter(~col(recheck_col))).drop(
            findings_col, recheck_col
        )
    cleaned_df = materialize(
        remove_matches(
            _with_findings(df, text_or_empty(text), shards, limits, findings_col)
        )
    )
    changed_text = when(has_matches, col(text)).otherwise("")
    rechecked_df = _with_findings(cleaned_df, changed_text, shards, limits, recheck_col)
    return rechecked_df.filter(_count_matched_words(recheck_col) == 0).drop(
        findings_col, recheck_col
    )
