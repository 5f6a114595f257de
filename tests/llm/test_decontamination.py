import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from avaluo.llm.decontamination import (
    MatchLimits,
    WindowMatcher,
    decontaminate,
    with_contamination,
)
from avaluo.llm.suffix_automaton import SuffixAutomaton
from avaluo.operators.lookup import create_local_dataframe
from tests.llm.corpus import (
    assert_other_columns_preserved,
    documents,
    collect_sorted,
    prose,
)


def benchmark(spark, items):
    return create_local_dataframe(spark, items, "item_id bigint, text string")


def tokenize_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def find_reference_matches(
    text, items, limits: MatchLimits
) -> tuple[set[int], list[str]]:
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item_words = tokenize_words(item)
        size = limits.window(len(item_words))
        windows = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        }
        for i in range(len(words)):
            if tuple(words[i : i + size]) in windows:
                matched_positions.update(range(i, i + size))
                matched_ids.add("" if item_id is None else str(item_id))
    return matched_positions, sorted(matched_ids)


@settings(deadline=None)
@given(st.lists(st.text("abc", max_size=10), max_size=4), st.text("abcd", max_size=25))
def test_suffix_automaton_tracks_longest_match(items, text):
    automaton = SuffixAutomaton(item.encode() for item in items)
    for end, (_, length) in enumerate(automaton.stream(text.encode()), 1):
        match_starts = [
            start
            for start in range(end)
            if any(text[start:end] in item for item in items)
        ]
        assert length == end - min(match_starts, default=end)


texts = st.lists(st.sampled_from(["a ", "B, ", "b\n", "é_", "É "]), max_size=14).map(
    "".join
)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(texts, max_size=4),
    st.lists(texts, min_size=1, max_size=4),
    st.floats(0.3, 1),
)
def test_window_matcher_agrees_with_brute_force(items, corpus, coverage):
    limits = MatchLimits(words=4, item_coverage=coverage)
    ids = [str(n) for n in range(len(items))]
    [matches] = WindowMatcher(ids, pa.array(items, pa.string()), limits)(
        pa.array(corpus)
    )
    for text, row in zip(corpus, matches.to_pylist()):
        positions = [
            i for span in row["word_spans"] for i in range(span["start"], span["end"])
        ]
        expected_positions, expected_ids = find_reference_matches(
            text, zip(ids, items), limits
        )
        assert (positions, row["item_ids"]) == (
            sorted(expected_positions),
            expected_ids,
        )
        matched_text = " ".join(
            text[span["start"] : span["end"]] for span in row["spans"]
        )
        assert tokenize_words(matched_text) == [
            tokenize_words(text)[i] for i in positions
        ]


def test_edge_case_rows_with_sharded_benchmark(spark, odd_docs):
    passages = [
        " ".join(prose(5).split()[start : start + 14]) for start in (0, 9, 23, 40)
    ]
    items = [
        *enumerate(passages, 8),
        (8, passages[0]),
        (None, "WORD"),
        (1, None),
        (2, "..."),
    ]
    unsharded_rows = collect_sorted(
        with_contamination(odd_docs, benchmark(spark, items))
    )
    assert_other_columns_preserved(unsharded_rows, "spans")
    for row in unsharded_rows:
        expected_positions, expected_ids = find_reference_matches(
            row["text"], items, MatchLimits()
        )
        assert row["n_words"] == len(tokenize_words(row["text"]))
        assert (row["n_hit"], row["item_ids"]) == (
            len(expected_positions),
            expected_ids,
        )
    sharded_df = with_contamination(
        odd_docs, benchmark(spark, items), limits=MatchLimits(shard_bytes=130)
    )
    assert collect_sorted(sharded_df) == unsharded_rows


def test_empty_tables(spark, odd_docs):
    empty_benchmark_df = benchmark(spark, [])
    assert_other_columns_preserved(
        collect_sorted(decontaminate(odd_docs, empty_benchmark_df))
    )
    assert with_contamination(odd_docs.limit(0), empty_benchmark_df).collect() == []


@pytest.mark.parametrize(
    "limits", [MatchLimits(), MatchLimits(shard_bytes=60)], ids=["whole", "sharded"]
)
def test_decontaminate_removes_all_matching_windows(spark, limits):
    item = prose(1, 12, "bb")
    other_item = prose(2, 12, "cc")
    clean_text = prose(3)
    words = item.split()
    nested_text = " ".join([clean_text, *words[:6], other_item, *words[6:]])
    docs_df = documents(
        spark, [f"{clean_text} «: {item}. {clean_text}", item, nested_text, clean_text]
    )
    result_df = decontaminate(
        docs_df, benchmark(spark, [(1, item), (2, other_item)]), limits=limits
    )
    assert dict(result_df.collect()) == {
        0: f"{clean_text} «: . {clean_text}",
        3: clean_text,
    }


def test_decontaminate_plan_has_one_python_eval_and_no_shuffle(spark, tmp_path, capsys):
    documents(spark, [prose(1)]).write.parquet(path := str(tmp_path / "documents"))
    decontaminate(spark.read.parquet(path), benchmark(spark, [(1, prose(2))])).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
