"""Tests comparing linear valuation jobs with NumPy solutions on the full design matrix."""

import numpy as np
import pandas as pd
import pytest

from avaluo.plans import linear_valuation as jobs
from avaluo.plans.listings_sql import build_fences_sql
from avaluo.plans.preparation_sql import AGE_AND_AREA_CTES, PREPARE_STANDARD
from avaluo.plans.recipes import STANDARD_FEATURES
from avaluo.schema import CATEGORICAL_COLUMNS, FLAG_COLUMNS, MEASURE_COLUMNS
from tests.support import hash_ids, assign_folds, read_predictions, rms


def ridge(x, y, alpha):
    """Fit ridge regression by least squares on centred data plus one penalty row per feature."""
    x, y = np.asarray(x, float), np.asarray(y, float)
    augmented_x = np.vstack([x - x.mean(axis=0), np.sqrt(alpha) * np.eye(x.shape[1])])
    augmented_y = np.concatenate([y - y.mean(), np.zeros(x.shape[1])])
    coefficients = np.linalg.lstsq(augmented_x, augmented_y)[0]
    return coefficients, y.mean() - x.mean(axis=0) @ coefficients


def load_unit_price_splits(runs):
    positive_area_sql = "measured WHERE split = 'train' AND metros > 0"
    train_sql = f"FROM ({build_fences_sql(positive_area_sql, 'precio_mt2')}) WHERE inside OR tipodepropiedad IS NULL"
    test_sql = f"{AGE_AND_AREA_CTES} FROM measured WHERE split = 'test' ORDER BY id"
    return runs.sql(f"{AGE_AND_AREA_CTES} {train_sql}").df(), runs.sql(test_sql).df()


def build_log_linear_inputs(runs):
    train_df, test_df = load_unit_price_splits(runs)
    combined_df = pd.concat([train_df, test_df], keys=["fit", "test"])
    columns = {}
    for name in [*MEASURE_COLUMNS, *FLAG_COLUMNS]:
        x = combined_df[name].astype(float)
        deviations = x["fit"] - x["fit"].mean()
        if (deviations**3).mean() > 0.75 * (deviations**2).mean() ** 1.5:
            x = np.log1p(x.where(x > -1))
        columns[name] = x.fillna(x["fit"].mean())
    for name in CATEGORICAL_COLUMNS:
        columns |= {
            f"{name}={value}": combined_df[name] == value
            for value in train_df[name].dropna().unique()
        }
    design_matrix = pd.DataFrame(columns).astype(float)
    return (
        train_df,
        design_matrix.loc["fit"],
        np.log1p(train_df.precio_mt2),
        test_df,
        design_matrix.loc["test"],
    )


def fit_label_encoded_baseline(runs):
    df = runs.sql(PREPARE_STANDARD).df()
    for name in CATEGORICAL_COLUMNS:
        categories = sorted(df[name][df.split == "train"].unique())
        df[name] = pd.Index(categories).get_indexer(df[name])
    df.loc[(df.split == "train") & (hash_ids(df.id) < "4"), "split"] = "holdout"
    train_df = df[df.split == "train"]
    return df, *ridge(train_df[list(jobs.LEAST_SQUARES_FEATURES)], train_df.precio, 0)


@pytest.mark.jobs([jobs.value_with_ridge])
def test_ridge_prices(runs):
    _, x, y, test_df, test_x = build_log_linear_inputs(runs)
    coefficients, intercept = ridge(x, y, 5)
    expected = test_df.metros * np.expm1(test_x @ coefficients + intercept)

    prices = runs.result(jobs.value_with_ridge).sort_values("id")
    assert prices.id.tolist() == test_df.id.tolist()
    np.testing.assert_allclose(prices.metros, test_df.metros)
    np.testing.assert_allclose(prices.target, expected, rtol=1e-8)
    written = read_predictions(runs.out(jobs.value_with_ridge) / "predictions")
    np.testing.assert_allclose(written, prices.target)


@pytest.mark.jobs([jobs.ridge_alpha_sweep])
def test_ridge_sweep(runs):
    train_df, x, y, _, _ = build_log_linear_inputs(runs)
    fold = assign_folds(train_df.id, 5).where(hash_ids(train_df.id) >= "4")
    sweep = runs.result(jobs.ridge_alpha_sweep)
    assert len(sweep) == 30
    for row in sweep[sweep.alpha.isin([0.05, 5])].itertuples():
        validation_mask = fold == row.fold
        train_mask = fold.notna() & (fold != row.fold)
        coefficients, intercept = ridge(x[train_mask], y[train_mask], row.alpha)
        assert row.n_rows == validation_mask.sum()
        errors = x[validation_mask] @ coefficients + intercept - y[validation_mask]
        assert row.rmse == pytest.approx(rms(errors), rel=1e-8)
    np.testing.assert_allclose(
        sweep.mean_rmse, sweep.groupby("alpha").rmse.transform("mean")
    )
    assert set(sweep.alpha[sweep.best]) == {sweep.alpha[sweep.mean_rmse.idxmin()]}


@pytest.mark.jobs([jobs.lasso_coefficients])
def test_lasso_satisfies_kkt_conditions(runs):
    train_df, x, y, _, _ = build_log_linear_inputs(runs)
    x = x[hash_ids(train_df.id) >= "4"]
    y = y[hash_ids(train_df.id) >= "4"]
    result = runs.result(jobs.lasso_coefficients).set_index("feature")
    assert sorted(result.index) == sorted([*x.columns, "intercept"])
    (alpha,) = set(result.alpha)

    weights = result.coefficient[x.columns]
    residuals = y - x @ weights - result.coefficient["intercept"]
    negative_gradient = x.T @ residuals / len(x)
    assert abs(residuals.mean()) < 1e-9
    assert (negative_gradient[weights == 0].abs() <= alpha * 1.001).all()
    nonzero_mask = weights != 0
    np.testing.assert_allclose(
        negative_gradient[nonzero_mask],
        alpha * np.sign(weights[nonzero_mask]),
        rtol=0.02,
    )

    assert result.kept.equals(result.coefficient != 0)
    extreme_labels = (
        result.drop("intercept")
        .sort_values(["coefficient", "feature"])
        .extreme.tolist()
    )
    assert (
        extreme_labels
        == ["low"] * 10 + [None] * (len(extreme_labels) - 20) + ["high"] * 10
    )
    counts = runs.written(jobs.lasso_coefficients, "reports/predictors").iloc[0]
    assert (counts.n_kept, counts.n_eliminated) == (
        (weights != 0).sum(),
        (weights == 0).sum(),
    )


@pytest.mark.jobs([jobs.least_squares_coefficients])
def test_least_squares_coefficients(runs):
    _, coefficients, intercept = fit_label_encoded_baseline(runs)
    actual = (
        runs.result(jobs.least_squares_coefficients).set_index("feature").coefficient
    )
    expected = [*coefficients, intercept]
    actual_ordered = actual[[*jobs.LEAST_SQUARES_FEATURES, "intercept"]]
    np.testing.assert_allclose(actual_ordered, expected, rtol=1e-7, atol=1e-6)


@pytest.mark.jobs([jobs.value_with_least_squares])
def test_least_squares_prices(runs):
    df, coefficients, intercept = fit_label_encoded_baseline(runs)
    df = df[df.split != "train"].set_index(["split", "id"]).sort_index()
    expected = df[list(jobs.LEAST_SQUARES_FEATURES)] @ coefficients + intercept
    prices = (
        runs.result(jobs.value_with_least_squares)
        .set_index(["split", "id"])
        .sort_index()
    )
    pd.testing.assert_series_equal(
        prices.target, expected, rtol=1e-7, check_names=False
    )
    predictions_dir = runs.out(jobs.value_with_least_squares) / "predictions"
    written = read_predictions(predictions_dir, header=False)
    np.testing.assert_allclose(written, expected["test"], rtol=1e-7)


@pytest.mark.jobs([jobs.linear_svr_coefficients])
def test_svr_objective_is_near_minimum(runs):
    df = runs.sql(PREPARE_STANDARD).df()
    df = df[(df.split == "train") & (hash_ids(df.id) >= "4")].copy()
    for name in CATEGORICAL_COLUMNS:
        grouped = df.groupby(name).precio
        prior = df.precio.mean()
        weight = (1 / (1 + np.exp(1 - grouped.transform("size")))).where(
            grouped.transform("size") > 1, 0
        )
        df[name] = weight * grouped.transform("mean") + (1 - weight) * prior
    features = [*STANDARD_FEATURES, "intercept"]
    x = df.assign(intercept=1)[features].to_numpy(float)
    y = df.precio.to_numpy()

    def objective(weights):
        return np.abs(y - x @ weights).sum() + weights @ weights / 2

    reference_coefs = np.zeros(len(features))
    for _ in range(400):
        sqrt_weights = np.abs(y - x @ reference_coefs).clip(min=1e-2) ** -0.5
        augmented_x = np.vstack([x * sqrt_weights[:, None], np.eye(len(features))])
        reference_coefs = np.linalg.lstsq(
            augmented_x, np.concatenate([y * sqrt_weights, np.zeros(len(features))])
        )[0]

    result = (
        runs.result(jobs.linear_svr_coefficients).set_index("feature").loc[features]
    )
    np.testing.assert_allclose(
        result.objective, objective(result.coefficient.to_numpy())
    )
    assert result.objective.iloc[0] <= 1.002 * objective(reference_coefs)


@pytest.mark.jobs([jobs.value_with_age_curves])
def test_age_curves(runs):
    train_df, test_df = load_unit_price_splits(runs)
    train_df = train_df.dropna(subset="tipodepropiedad").copy()
    mode_age = train_df.antiguedad.mode().min()
    for df in (train_df, test_df):
        df["age"] = df.antiguedad.fillna(mode_age)
        df["band"] = np.digitize(df.age, [10, 40])
    expected = pd.Series(np.nan, test_df.index)
    for (property_type, band), group_df in train_df.groupby(
        ["tipodepropiedad", "band"]
    ):
        medians = group_df.groupby("age").precio_mt2.median()
        coefficients, intercept = ridge(
            medians.index.to_numpy()[:, None] ** [1, 2, 3], medians, 1
        )
        ages = test_df.age[
            (test_df.tipodepropiedad == property_type) & (test_df.band == band)
        ]
        expected[ages.index] = (
            ages.to_numpy()[:, None] ** [1, 2, 3] @ coefficients + intercept
        )

    prices = runs.result(jobs.value_with_age_curves).sort_values("id")
    assert prices.fallback.tolist() == expected.isna().tolist()
    np.testing.assert_allclose(
        prices.unit_price, expected.fillna(expected.median()), rtol=1e-7
    )
    np.testing.assert_allclose(
        prices.target, prices.unit_price * test_df.metros.to_numpy()
    )
