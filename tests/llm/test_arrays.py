import itertools
import subprocess
import sys

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from avaluo.llm.arrays import in_word, rolling_hashes, tokenize
from avaluo.llm.batches import iter_slices, text_or_empty, with_kernel_columns
from avaluo.llm.bpe import Codec
from avaluo.llm.decontamination import WindowMatcher
from avaluo.llm.languages import LanguageModel
from avaluo.llm.main_text import extract_main_text
from avaluo.llm.quality import QualityModel
from avaluo.llm.toxicity import ToxicityModel
from tests.llm.corpus import documents
from tests.support import get_physical_plan


@settings(deadline=None)
@given(st.lists(st.text(max_size=20), min_size=1, max_size=5))
def test_tokens_and_spans_match_naive_scan(texts):
    tokens = tokenize(pa.array(["skipped", *texts])[1:], in_word)
    positions = np.arange(len(tokens.index))
    spans = tokens.spans(positions, positions + 1).to_pylist()
    words = tokens.distinct.take(tokens.index).to_pylist()
    for text, text_spans, (start, end) in zip(
        texts, spans, itertools.pairwise(tokens.bounds)
    ):
        expected = [
            "".join(chars)
            for is_word, chars in itertools.groupby(text, in_word)
            if is_word
        ]
        assert (
            words[start:end]
            == expected
            == [text[s["start"] : s["end"]] for s in text_spans]
        )


@settings(deadline=None)
@given(st.binary(max_size=40), st.integers(1, 17))
def test_rolling_hash_depends_only_on_its_window(data, width):
    symbols = np.frombuffer(data, np.uint8)
    windows = [symbols[start : start + width] for start in range(len(data) - width + 1)]
    expected = [rolling_hashes(window, width)[0] for window in windows]
    assert rolling_hashes(symbols, width).tolist() == expected


def test_slices_are_bounded_and_preserve_all_texts():
    texts = ["abc", "", "de", "f" * 51, "g", ""]
    slices = [text_slice.to_pylist() for text_slice in iter_slices(pa.array(texts), 4)]
    assert slices == [["abc", "", "de"], ["f" * 51], ["g", ""]]


def test_filter_on_output_column_evaluates_kernel_once(spark):
    def compute_lengths(texts):
        return [[len(text) for text in texts.to_pylist()]]

    df = with_kernel_columns(
        documents(spark, ["a", None]),
        text_or_empty("text"),
        compute_lengths,
        "size int",
    )
    assert get_physical_plan(df.filter("size > 0")).count("ArrowEvalPython") == 1


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    result_df = with_kernel_columns(
        df, text_or_empty("text"), lambda texts: [texts.to_pylist()], "seen string"
    )
    assert result_df.first().seen == "a\ufffdb"


def test_task_code_unpickles_without_package_installed(tmp_path):
    task_objects = [
        Codec,
        WindowMatcher,
        LanguageModel,
        QualityModel,
        ToxicityModel,
        extract_main_text,
    ]
    program = "import pickle, sys; sys.modules['avaluo'] = None; pickle.load(sys.stdin.buffer)"
    payload = cloudpickle.dumps(task_objects)
    subprocess.run(
        [sys.executable, "-c", program], input=payload, cwd=tmp_path, check=True
    )
