"""Tests for the physical plan properties that determine job scalability."""

import re
import subprocess
import sys

import pytest

from avaluo.kernels import products, search
from avaluo.operators.splits import holdout_split
from avaluo.plans import market, profiling, recipes
from avaluo.sources.tables import listings
from avaluo.streaming.tables import latest
from tests.support import get_physical_plan


@pytest.mark.parametrize("recipe", [recipes.standard, recipes.rebased, recipes.logged])
def test_listing_preprocessing_avoids_shuffles_and_python_udfs(spark, tiny_dir, recipe):
    train_df, test_df = listings(spark, tiny_dir)
    model = recipe().fit(train_df)
    for df in (model.training_rows(train_df), model.transform(test_df)):
        plan = get_physical_plan(df)
        assert plan.count("FileScan") == 1 and "descripcion" not in plan
        assert not re.search(r" Exchange |Python|NestedLoop", plan)


def test_holdout_split_hashes_each_key_once_without_base_conversion(spark):
    for df in holdout_split(spark.range(100), "id", 0.2):
        plan = get_physical_plan(df)
        assert plan.count("md5(") == 1 and "conv(" not in plan


def test_exact_quantiles_avoid_collecting_groups_and_prune_columns(spark, tiny_dir):
    plan = get_physical_plan(market.typical_unit_price(spark, tiny_dir))
    assert not re.search(r"percentile|collect_list|SinglePartition|titulo|fecha", plan)
    assert plan.count("partial_count") == plan.count(
        "FileScan"
    ), "rows are counted before shuffles"
    assert "PushedFilters: [IsNotNull(tipodepropiedad)" in plan


@pytest.mark.parametrize(
    "profile",
    [profiling.category_counts, profiling.distinct_counts, market.correlation_matrix],
)
def test_multi_column_profile_uses_single_scan(spark, tiny_dir, profile):
    assert get_physical_plan(profile(spark, tiny_dir)).count("FileScan") == 1


def test_hot_key_versions_are_pruned_before_shuffle(spark):
    versions_df = spark.range(100).selectExpr("id DIV 50 AS key", "id AS version")
    plan = get_physical_plan(latest(versions_df, ["key"], ["version"]))
    assert re.search(r"WindowGroupLimit.*Partial", plan)
