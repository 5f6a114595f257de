"""Tests for the outputs that preparation, encoding and blending jobs write for downstream jobs."""

import shutil

import numpy as np
import pandas as pd
import pytest

from avaluo.plans import encoding, evaluation, preparation
from avaluo.sources.saved_models import load_model
from avaluo.sources.tables import read_scoring_listings
from avaluo.streaming import revisions
from tests.support import read_predictions


def part(result: pd.DataFrame, split: str) -> pd.DataFrame:
    return (
        result[result.split == split].drop(columns="split").set_index("id").sort_index()
    )


@pytest.mark.parametrize(
    ("job", "folder"),
    [
        (preparation.prepare_standard, "."),
        (preparation.prepare_compact, "."),
        (preparation.prepare_rebased, "."),
        (preparation.prepare_log, "log"),
    ],
)
def test_written_feature_tables_match_job_result(odd, job, folder):
    train_df = odd.written(job, f"{folder}/train").set_index("id").sort_index()
    expected = part(odd.result(job), "train")
    pd.testing.assert_frame_equal(train_df[expected.columns], expected)

    test_df = odd.written(job, f"{folder}/test")
    assert sorted(test_df.id) == sorted(odd.listings("test").id)
    assert not any("precio" in name for name in test_df.columns)


@pytest.mark.jobs([preparation.prepare_analysis])
def test_analysis_reports_row_count_after_each_filter(odd):
    row_counts = (
        odd.written(preparation.prepare_analysis, "reports/rows_left")
        .set_index("step")
        .n_rows
    )
    steps = [
        "reading",
        "missing category",
        "missing covered area",
        "no area",
        "outliers",
    ]
    assert (row_counts[steps].diff().dropna() < 0).all()
    assert row_counts["reading"] == len(odd.listings("train"))
    assert row_counts["outliers"] == len(odd.result(preparation.prepare_analysis))


@pytest.mark.parametrize(
    "job",
    [
        encoding.target_encode,
        encoding.prior_mean_encode,
        encoding.label_encode,
        encoding.count_encode,
        encoding.binary_encode,
    ],
)
def test_saved_encoder_reproduces_encodings(spark, odd, job):
    expected = part(odd.result(job), "test")
    encoder = load_model(spark, str(odd.out(job) / "encoder"))
    actual = encoder.transform(read_scoring_listings(spark, odd.data_dir)).select(
        "id", *expected.columns
    )
    pd.testing.assert_frame_equal(
        actual.toPandas().set_index("id").sort_index(), expected
    )


@pytest.mark.jobs([evaluation.blend_estimates])
@pytest.mark.parametrize("suffix", ["", "_equal"])
def test_written_blends_exclude_null_predictions(odd, suffix):
    blends = (
        odd.result(evaluation.blend_estimates)
        .set_index("id")
        .sort_index()[f"target{suffix}"]
    )
    written = read_predictions(
        odd.out(evaluation.blend_estimates) / f"predictions{suffix}"
    )
    assert blends.isna().any()
    np.testing.assert_allclose(written, blends.dropna())


def test_rerun_raises_when_input_table_has_changed(spark, odd_dir, tiny_dir, tmp_path):
    job_dirs = str(shutil.copytree(odd_dir, tmp_path / "data")), str(tmp_path / "out")
    preparation.prepare_log(spark, *job_dirs)
    shutil.copyfile(
        f"{tiny_dir}/listings_train.parquet", tmp_path / "data/listings_train.parquet"
    )
    for job in (preparation.prepare_log, revisions.upsert_listing_feed):
        with pytest.raises(ValueError, match="listings_train has changed"):
            job(spark, *job_dirs)
