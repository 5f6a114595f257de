"""Tests for approximation, sampling and multi-report jobs, and for the CLI."""

import math

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from avaluo.plans import comparables, exploration, market, profiling
from avaluo.plans.comparables_sql import ENCODED_LISTINGS
from avaluo.schema import NUMERIC_COLUMNS
from tests.support import assert_same_table


def assert_near_quantile(
    estimate: float, values: pd.Series, probability: float
) -> None:
    sorted_values = np.sort(values)
    last_index = len(values) - 1
    low = math.floor((probability - 0.005) * last_index)
    high = math.ceil((probability + 0.005) * last_index)
    assert sorted_values[low] <= estimate <= sorted_values[high]


@pytest.mark.jobs([profiling.approx_numeric_quantiles])
def test_approximate_quantiles(runs):
    result = runs.result(profiling.approx_numeric_quantiles)
    train = runs.listings("train")
    assert len(result) == 5 * len(NUMERIC_COLUMNS)
    for row in result.itertuples():
        non_null_values = train[row.column_name].dropna()
        assert row.n_values == len(non_null_values)
        if len(non_null_values):
            assert_near_quantile(row.value, non_null_values, row.percent / 100)
        else:
            assert math.isnan(row.value)


@pytest.mark.jobs([market.approx_price_fences])
def test_outlier_counts_are_exact_for_approximate_iqr_bounds(runs):
    train = runs.listings("train")
    area = train.metrostotales.fillna(train.metroscubiertos).replace(0, np.nan)
    unit_prices_by_type = dict(
        list((train.precio / area).dropna().groupby(train.tipodepropiedad))
    )
    result = runs.result(market.approx_price_fences)
    assert sorted(result.tipodepropiedad) == sorted(unit_prices_by_type)
    for row in result.itertuples():
        unit_prices = unit_prices_by_type[row.tipodepropiedad]
        assert_near_quantile(row.q1, unit_prices, 0.25)
        assert_near_quantile(row.q3, unit_prices, 0.75)
        assert row.upper_fence == row.q3 + 1.5 * (row.q3 - row.q1)
        assert (
            row.n_rows - row.n_outliers
            == unit_prices.between(row.lower_fence, row.upper_fence).sum()
        )


@pytest.mark.jobs([profiling.approx_distinct_by_state])
def test_approximate_distinct_counts(runs):
    listings_by_state = runs.listings("listings").groupby("provincia")
    result = runs.result(profiling.approx_distinct_by_state)
    assert len(result) == 4 * len(listings_by_state)
    for row in result.itertuples():
        column_values = listings_by_state.get_group(row.provincia)[row.column_name]
        assert row.n_values == column_values.count()
        assert row.n_distinct == pytest.approx(column_values.nunique(), rel=0.03)


@pytest.mark.jobs([comparables.approx_comparables])
def test_approximate_comparables_have_high_recall(runs):
    encoded = runs.sql(ENCODED_LISTINGS).df().set_index(["split", "id"])
    points = encoded[list(comparables.ENCODED_FEATURES)].astype(float)
    scaled = (points - points.loc["train"].mean()) / points.loc["train"].std(
        ddof=0
    ).replace(0, 1)
    reference = scaled.loc["train"]
    queries = scaled.loc["test"]

    result = runs.result(comparables.approx_comparables).sort_values("rank")
    assert (
        len(result)
        == 9 * len(queries)
        == len(result.drop_duplicates(["id", "comparable_id"]))
    )
    assert (
        result.precio.tolist() == encoded.label["train"][result.comparable_id].tolist()
    )
    n_true_neighbours = 0
    for query_id, matches in result.groupby("id"):
        distances = np.linalg.norm(
            reference.to_numpy() - queries.loc[query_id].to_numpy(), axis=1
        )
        true_distances = distances[reference.index.get_indexer(matches.comparable_id)]
        np.testing.assert_allclose(matches.distance, true_distances, atol=1e-9)
        n_true_neighbours += (
            true_distances <= np.partition(distances, 8)[8] + 1e-9
        ).sum()
    assert n_true_neighbours >= 0.95 * len(result)


@pytest.mark.jobs([market.sample_listings])
def test_sample_contains_about_five_percent_of_each_large_group(small):
    sample = small.result(market.sample_listings)
    train = small.listings("train")
    assert len(sample.merge(train)) == len(sample) == sample.id.nunique()
    for _, group in train.groupby("tipodepropiedad"):
        n_sampled = group.id.isin(sample.id).sum()
        if len(group) >= 500:
            assert (
                abs(n_sampled - 0.05 * len(group)) <= 5 * (0.0475 * len(group)) ** 0.5
            )


@pytest.mark.jobs([exploration.exploration_report])
def test_exploration_manifest_matches_written_tables(odd):
    manifest = odd.result(exploration.exploration_report)
    assert manifest.section.nunique() == 5
    for row in manifest.itertuples():
        table = odd.written(exploration.exploration_report, f"reports/{row.report}")
        assert (len(table), ", ".join(table.columns)) == (row.n_rows, row.columns)


@pytest.mark.parametrize(
    "job",
    [
        profiling.null_profile,
        profiling.distinct_counts,
        profiling.describe_numeric,
        profiling.skew_profile,
        market.correlation_matrix,
        market.price_correlates,
    ],
)
def test_exploration_shares_scans_without_changing_results(odd, job):
    odd.arrow(exploration.exploration_report)
    report_table = pq.read_table(
        odd.out(exploration.exploration_report) / "reports" / job.__name__
    )
    standalone_table = odd.arrow(job)
    if "split" in standalone_table.column_names:
        standalone_table = standalone_table.filter(
            pc.field("split") == "train"
        ).drop_columns("split")
    assert_same_table(report_table, standalone_table)
