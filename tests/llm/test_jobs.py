import hashlib
import html
import re
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from avaluo.llm import jobs, jobs_sql
from avaluo.llm.simhash import simhash
from tests.llm.test_personal_data import find_reference_high_confidence_spans
from tests.llm.test_simhash import find_reference_component_roots
from tests.support import assert_same_table


@pytest.fixture(scope="module")
def docs(small_dir):
    return pd.read_parquet(f"{small_dir}/documents.parquet")


def join_with_documents(runner, job, docs) -> pd.DataFrame:
    result_df = runner.result(job)
    assert sorted(result_df.doc_id) == sorted(docs.doc_id)
    return result_df.merge(docs, on="doc_id")


def compute_hash_folds(df: pd.DataFrame, num_folds: int) -> pd.Series:
    return df.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds)


@pytest.mark.jobs([jobs.contamination_report])
def test_contamination_report_matches_reference_sql(small, small_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.sql(f"CREATE VIEW {name} AS FROM '{small_dir}/{name}.parquet'")
    expected = connection.sql(jobs_sql.CONTAMINATION_REPORT).to_arrow_table()
    assert_same_table(small.arrow(jobs.contamination_report), expected)
    assert any(expected["contaminated"].to_pylist())


@pytest.mark.jobs([jobs.personal_data_report])
def test_personal_data_report_includes_high_confidence_and_additional_spans(
    small, docs
):
    result_df = join_with_documents(small, jobs.personal_data_report, docs)
    for row in result_df.itertuples():
        spans = find_reference_high_confidence_spans(row.text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
    assert (
        result_df.spans.str.contains("secret").any()
        and (result_df.spans == "").mean() > 0.9
    )


@pytest.mark.parametrize(
    "job, label, fold, folds, least",
    [
        (jobs.quality_scores, "quality", 1, 3, 0.95),
        (jobs.toxicity_scores, "toxic", 0, 5, 0.8),
    ],
)
def test_held_out_balanced_accuracy_meets_threshold(
    small, small_dir, docs, job, label, fold, folds, least
):
    result_df = join_with_documents(small, job, docs)
    assert result_df.held_out.equals(compute_hash_folds(result_df, folds) == fold)
    assert (
        result_df.score.between(0, 1).all()
        and (result_df.predicted == (result_df.score >= 0.5)).all()
    )
    held_out_df = result_df[result_df.held_out].merge(
        pd.read_parquet(f"{small_dir}/labels.parquet")
    )
    assert (held_out_df.predicted == held_out_df[label]).groupby(
        held_out_df[label]
    ).mean().mean() >= least


@pytest.mark.jobs([jobs.language_predictions])
def test_held_out_language_accuracy_meets_threshold(small, docs):
    result_df = join_with_documents(small, jobs.language_predictions, docs)
    assert result_df.held_out.equals(compute_hash_folds(result_df, 3) == 1)
    assert (result_df.lang_pred == result_df.lang)[result_df.held_out].mean() > 0.98


@pytest.mark.jobs([jobs.near_duplicate_groups])
def test_near_duplicate_groups_match_brute_force(small, docs):
    result_df = join_with_documents(small, jobs.near_duplicate_groups, docs)
    hashes = np.array([simhash(text.encode(), 3) for text in result_df.text]).view(
        np.uint64
    )
    assert result_df.fingerprint.tolist() == [f"{value:016x}" for value in hashes]
    edges = result_df.doc_id.to_numpy()[
        np.argwhere(np.bitwise_count(hashes[:, None] ^ hashes) <= 2)
    ]
    assert result_df.component_id.equals(
        result_df.doc_id.map(find_reference_component_roots(edges.tolist()))
    )


@pytest.mark.jobs([jobs.token_digests])
def test_token_digests_match_reference_tokenizer(small, docs):
    result_df = join_with_documents(small, jobs.token_digests, docs)
    tokenizer = Tokenizer.from_file(jobs.default_tokenizer_path())
    encodings = tokenizer.encode_batch_fast(
        result_df.text.tolist(), add_special_tokens=False
    )
    for row, encoding in zip(result_df.itertuples(), encodings):
        decoded = tokenizer.decode(encoding.ids, skip_special_tokens=False)
        assert (
            row.ids_sha256 == hashlib.sha256(np.array(encoding.ids, "<u4")).hexdigest()
        )
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


@pytest.mark.jobs([jobs.page_texts])
def test_page_texts_match_article_content(small, small_dir):
    pages_df = pd.read_parquet(f"{small_dir}/pages.parquet")
    for row in pages_df.merge(small.result(jobs.page_texts), how="left").itertuples():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", row.html, re.S)[1]
        )
        lines = (" ".join(html.unescape(block).split()) for block in blocks)
        assert (row.text, row.n_chars) == (
            "\n".join(filter(None, lines)),
            len(row.text),
        )
