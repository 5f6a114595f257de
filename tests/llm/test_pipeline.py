import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from avaluo.llm.jobs import default_tokenizer_path
from avaluo.operators.lookup import create_local_dataframe
from tests.llm.corpus import CONFLICTING_COLUMNS, prose
from tests.llm.test_quality import make_low_quality_text

BENCHMARK_ITEM = prose(900, 15)
# The email address is synthetic test data.
INJECTED_DOCS = [
    (100, prose(1)),
    (101, f"{prose(101)} {BENCHMARK_ITEM} {prose(102)}"),
    (102, BENCHMARK_ITEM),
    (103, f"{prose(103)} someone@example.org"),
    (104, prose(104, 30_000)),
    (104, prose(104, 30_000)),
    (None, prose(105)),
    (106, None),
    (107, ""),
]


def write_input_tables(spark, input_dir, doc_rows, label_rows, benchmark_rows) -> str:
    extra_columns_ddl = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    rows = [
        (doc_id, text, len(text or ""), *[None] * len(CONFLICTING_COLUMNS))
        for doc_id, text in doc_rows
    ]
    tables = {
        "documents": (
            rows,
            f"doc_id bigint, text string, n_chars bigint, {extra_columns_ddl}",
        ),
        "labels": (label_rows, "doc_id bigint, quality int"),
        "benchmark": (benchmark_rows, "item_id bigint, text string"),
    }
    for name, table in tables.items():
        create_local_dataframe(spark, *table).coalesce(1).write.parquet(
            f"{input_dir}/{name}.parquet"
        )
    return str(input_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> dict[str, pd.DataFrame]:
    doc_rows = [
        (seed, prose(seed) if seed % 3 else make_low_quality_text(seed))
        for seed in range(90)
    ]
    label_rows = [(seed, int(seed % 3 > 0)) for seed in range(90)]
    input_dir = write_input_tables(
        spark,
        tmp_path_factory.mktemp("in"),
        doc_rows + INJECTED_DOCS,
        label_rows,
        [(1, BENCHMARK_ITEM)],
    )
    output_dir = tmp_path_factory.mktemp("stages")
    corpus_pipeline.run(spark, input_dir, str(output_dir))
    return {
        name: pd.read_parquet(output_dir / name)
        .fillna({"doc_id": -1})
        .set_index("doc_id")
        for name, _ in corpus_pipeline.STAGES
    }


def test_removes_low_quality_and_duplicate_documents(stages):
    expected_ids = {seed for seed in range(90) if seed % 3} | {
        -1,
        100,
        101,
        102,
        103,
        104,
    }
    assert set(stages["quality"].index) - {106, 107} == expected_ids
    assert stages["near_duplicates"].index.is_unique
    assert set(stages["near_duplicates"].index) == set(stages["quality"].index) - {
        100,
        107,
    }


def test_modifies_only_injected_contamination_and_emails(stages):
    expected_df = stages["near_duplicates"].drop(102)
    cleaned_texts = {101: f"{prose(101)}  {prose(102)}", 103: f"{prose(103)} [EMAIL]"}
    for doc_id, text in cleaned_texts.items():
        expected_df.loc[doc_id, ["text", "n_chars"]] = text, len(text)
    pd.testing.assert_frame_equal(
        stages["personal_data"].sort_index(), expected_df.sort_index()
    )


def test_tokenizes_cleaned_texts(stages):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    expected = stages["personal_data"].text.map(
        lambda text: tokenizer.encode(text or "").ids
    )
    actual = stages["tokens"].token_ids.map(
        lambda ids: np.frombuffer(ids, "<u4").tolist()
    )
    assert actual.to_dict() == expected.to_dict()


def test_empty_tables_produce_no_documents(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(spark, tmp_path, [], [], [])
        ).collect()
        == []
    )
