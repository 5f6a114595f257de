"""Tests for tree-based jobs: result completeness, holdout accuracy and written outputs."""

import json
import shutil

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import GBTRegressor
from avaluo.plans import (
    feature_ranking,
    imputation,
    recipes,
    tree_valuation,
)
from avaluo.plans.preparation_sql import PREPARE_LOG, PREPARE_STANDARD
from avaluo.schema import AREA_COLUMNS, FLAG_COLUMNS, NEARBY_FACILITY_COLUMNS
from avaluo.sources.saved_models import load_model
from avaluo.sources.tables import read_scoring_listings
from tests.support import TINY_MODELS, hash_ids


def holdout(runs, hash_threshold: str) -> tuple[pd.Series, float]:
    """Return holdout prices indexed by id, and the mean price of the remaining training rows."""
    train_df = runs.listings("train")
    is_holdout = hash_ids(train_df.id) < hash_threshold
    return (
        train_df[is_holdout].set_index("id").precio.sort_index(),
        train_df.precio[~is_holdout].mean(),
    )


def get_split_prices(
    result: pd.DataFrame, split: str, column: str = "target"
) -> pd.Series:
    return result[result.split == split].set_index("id")[column].sort_index()


def relative_mae(predicted: pd.Series, actual: pd.Series, baseline: float) -> float:
    assert predicted.index.tolist() == actual.index.tolist()
    return (predicted - actual).abs().mean() / (baseline - actual).abs().mean()


@pytest.mark.parametrize(
    ("job", "column", "forest_weight"),
    [
        (tree_valuation.value_with_blend, "target", 0.4),
        (tree_valuation.value_with_blend, "target_equal", 0.5),
        (tree_valuation.value_with_compact_blend, "target", 0.5),
    ],
)
def test_blend_is_weighted_average_of_two_distinct_models(
    small, job, column, forest_weight
):
    result = small.result(job)
    blended = forest_weight * result.forest + (1 - forest_weight) * result.boosting
    np.testing.assert_allclose(result[column], blended)
    assert (result.forest != result.boosting).mean() > 0.9


@pytest.mark.parametrize(
    "job",
    [
        tree_valuation.value_with_boosting,
        tree_valuation.value_with_stacking,
    ],
)
def test_saved_model_reproduces_predictions(spark, odd, job):
    expected = get_split_prices(odd.result(job), "test")
    model = load_model(spark, str(odd.out(job) / "model"))
    actual = (
        model.transform(read_scoring_listings(spark, odd.data_dir))
        .select("id", "target")
        .toPandas()
    )
    pd.testing.assert_series_equal(actual.set_index("id").target.sort_index(), expected)


@pytest.mark.parametrize("job", [tree_valuation.value_with_stacking])
def test_holdout_predictions_have_no_target_leakage(spark, odd, job, tmp_path):
    modified_dir = shutil.copytree(odd.data_dir, tmp_path / "data")
    doubled_price_sql = "if(md5(id::VARCHAR) < '3333', 2 * precio, precio) AS precio"
    modified_listings = odd.sql(
        f"SELECT * REPLACE ({doubled_price_sql}) FROM listings_train ORDER BY hash(id)"
    )
    modified_listings.to_parquet(str(modified_dir / "listings_train.parquet"))

    before = odd.result(job)
    after = job(spark, str(modified_dir), size=TINY_MODELS).toPandas()
    pd.testing.assert_series_equal(
        get_split_prices(after, "holdout"), get_split_prices(before, "holdout")
    )
    assert not get_split_prices(after, "test").equals(get_split_prices(before, "test"))


@pytest.mark.jobs([tree_valuation.decision_tree_baseline])
def test_single_tree_predicts_leaf_means(small):
    result = small.result(tree_valuation.decision_tree_baseline)
    train_df = result[result.split == "fit"].merge(small.listings("train"), on="id")
    leaf_means = train_df.groupby("target").precio.mean()
    np.testing.assert_allclose(leaf_means, leaf_means.index)
    assert get_split_prices(result, "holdout").isin(leaf_means.index).all()
    assert (
        relative_mae(get_split_prices(result, "holdout"), *holdout(small, "4")) <= 3 / 4
    )


@pytest.mark.jobs([feature_ranking.forest_feature_importance])
def test_forest_importance(small):
    result = small.result(feature_ranking.forest_feature_importance)
    feature_sets = {
        "standard": recipes.STANDARD_FEATURES,
        "compact": recipes.COMPACT_FEATURES,
    }
    for name, features in feature_sets.items():
        importances = (
            result[result.feature_set == name]
            .sort_values("rank")
            .set_index("feature")
            .importance
        )
        assert sorted(importances.index) == sorted(features)
        assert (
            importances.is_monotonic_decreasing
            and importances.sum() == pytest.approx(1)
        )
        assert (
            importances[list(AREA_COLUMNS)].sum()
            > importances.reindex([*NEARBY_FACILITY_COLUMNS, "dia", "mes"]).sum()
        )


@pytest.mark.jobs([feature_ranking.boosting_split_importance])
def test_split_importance(small):
    result = small.result(feature_ranking.boosting_split_importance).set_index(
        "feature"
    )
    assert sorted(result.index) == sorted(recipes.REBASED_FEATURES)
    assert result.gain_share.sum() == pytest.approx(1) and result.splits["ciudad"] > 0
    assert (
        result.gain_share[[*AREA_COLUMNS, "metros"]].sum()
        > result.gain_share[list(FLAG_COLUMNS)].sum()
    )


@pytest.mark.jobs([feature_ranking.select_features_by_importance])
def test_feature_selection(small):
    job = feature_ranking.select_features_by_importance
    result = small.result(job)
    selected = set(result.feature[result.selected])
    assert result.selected.equals(result.importance >= 1 / 18)
    assert selected & set(AREA_COLUMNS) and not selected & {"dia", "mes"}
    reduced_df = small.written(job, "train")
    assert set(reduced_df.columns) == {"id", "precio", *selected}
    assert len(reduced_df) == small.sql(PREPARE_STANDARD).df().split.eq("train").sum()


@pytest.fixture
def patios(spark):
    # Synthetic interaction effect: a patio raises log price for large homes and lowers it equally
    # for small ones, so alone it is less predictive than any of 600 tokens that only proxy area.
    features_df = spark.range(6000).selectExpr(
        "id", "id % 2 AS large", "id >= 3000 AS patio"
    )
    return features_df.selectExpr(
        "id",
        "concat('w', id % 600, 'x', IF(patio, ' patio', '')) AS titulo",
        "50D + 100 * large AS metros",
        "13D + 2 * large + IF(patio, large - 0.5D, 0D) AS logprecio",
    )


@pytest.mark.jobs([imputation.fill_areas_by_model])
@pytest.mark.parametrize("area", AREA_COLUMNS)
def test_area_imputation_outperforms_property_type_mean(small, area):
    train_df = small.listings("train").set_index("id").sort_index()
    train_df = train_df.dropna(subset=["tipodepropiedad", area])
    log_areas = np.log1p(train_df[area])
    is_holdout = hash_ids(train_df.index.to_series()) < "3333"
    means = train_df.tipodepropiedad[is_holdout].map(
        log_areas[~is_holdout].groupby(train_df.tipodepropiedad).mean()
    )
    result = small.result(imputation.fill_areas_by_model)
    predicted = np.log1p(
        get_split_prices(result[result.column_name == area], "holdout", "area")
    )
    assert relative_mae(predicted, log_areas[is_holdout], means) <= 0.8


@pytest.mark.jobs([imputation.fill_areas_by_model])
@pytest.mark.parametrize("split", ["train", "test"])
def test_area_imputation_fills_only_nulls(odd, split):
    raw_df = odd.listings(split).set_index("id").sort_index()
    imputed_df = (
        odd.written(imputation.fill_areas_by_model, split).set_index("id").sort_index()
    )
    result = odd.result(imputation.fill_areas_by_model)
    for area in AREA_COLUMNS:
        estimates = get_split_prices(result[result.column_name == area], split, "area")
        assert estimates.index.equals(
            raw_df.index[raw_df[area].isna() & raw_df.tipodepropiedad.notna()]
        )
        pd.testing.assert_series_equal(imputed_df[area], raw_df[area].fillna(estimates))
    assert (result.area[result.id == -2] == 0).all()


@pytest.mark.jobs([imputation.prepare_log_modelled_areas])
def test_log_tables_keep_imputed_areas_in_square_metres(odd):
    raw_df = odd.listings("test").set_index("id").sort_index()
    result = odd.result(imputation.prepare_log_modelled_areas)
    covered_areas = get_split_prices(result, "test", "metroscubiertos")
    pd.testing.assert_series_equal(
        raw_df.metroscubiertos.fillna(covered_areas), covered_areas
    )
    assert (
        covered_areas[
            raw_df.metroscubiertos.isna() & raw_df.tipodepropiedad.eq("Casa")
        ].median()
        > 30
    )
    train_df = result[(result.split == "train") & (result.metros > 0)]
    np.testing.assert_allclose(
        train_df.metros * np.expm1(train_df.logpreciomt2), train_df.precio
    )


@pytest.mark.jobs([imputation.area_fill_correlations])
def test_area_imputation_preserves_price_correlation(small):
    result = small.result(imputation.area_fill_correlations)
    train_df = small.listings("train").query("tipodepropiedad != 'Terreno'")
    assert len(result) == 2 * train_df.tipodepropiedad.nunique()
    complete_df = result[result.n_filled == 0]
    np.testing.assert_array_equal(complete_df.r_before, complete_df.r_after)
    houses_df = train_df[train_df.tipodepropiedad == "Casa"]
    for row in result[result.tipodepropiedad == "Casa"].itertuples():
        areas = houses_df[row.column_name]
        assert (row.n_known, row.n_filled) == (areas.count(), areas.isna().sum())
        assert row.r_before == pytest.approx(
            np.log1p(areas).corr(houses_df.precio), abs=1e-6
        )
        assert row.r_after >= 0.95 * row.r_before


@pytest.fixture
def wordy(patios, monkeypatch):
    """Return synthetic listings with 9,001 terms, too many for a dense document-term matrix."""
    monkeypatch.setattr(
        GBTRegressor, "fit", lambda *_: pytest.fail("absent terms take memory")
    )
    title_sql = "concat(titulo, ' v', id, 'x u', id % 2400, 'x') AS titulo"
    return patios.selectExpr("id", title_sql, "metros", "logprecio")
