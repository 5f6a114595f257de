"""Jobs that rank features by their importance in the price models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from avaluo.models.importance import (
    select_important_features,
    impurity_importance,
    split_importance,
)
from avaluo.models.trees import ModelSize, TreeLearner, TreeModel
from avaluo.operators.relational import union_with_tag
from avaluo.plans import presets, recipes
from avaluo.plans.tree_valuation import build_boosting_recipe
from avaluo.schema import ID, PRICE
from avaluo.session import parallel_map
from avaluo.sources.outputs import Outputs
from avaluo.sources.storage import materialize
from avaluo.sources.tables import read_training_listings


def _load_encoded_standard_features(spark: SparkSession, data_dir: str) -> DataFrame:
    features_df = materialize(
        recipes.standard().prepare(read_training_listings(spark, data_dir))
    )
    return recipes.build_price_encoder().fit(features_df).transform(features_df)


def forest_feature_importance(
    spark: SparkSession, data_dir: str, size: ModelSize = presets.QUICK_SIZE
) -> DataFrame:
    """Rank features by random forest importance for the standard and compact feature sets."""
    standard_df = _load_encoded_standard_features(spark, data_dir)
    feature_sets = {
        "standard": (standard_df, recipes.STANDARD_FEATURES),
        "compact": (recipes.with_age_class(standard_df), recipes.COMPACT_FEATURES),
    }

    def rank_features(name: str) -> DataFrame:
        features_df, feature_columns = feature_sets[name]
        model = TreeLearner(
            presets.TUNED_FOREST.within(size), feature_columns, PRICE
        ).fit(features_df)
        return impurity_importance(spark, model)

    return union_with_tag(
        dict(zip(feature_sets, parallel_map(spark, rank_features, feature_sets))),
        "feature_set",
    )


def boosting_split_importance(
    spark: SparkSession, data_dir: str, size: ModelSize = presets.QUICK_SIZE
) -> DataFrame:
    """Return each feature's split count and share of total gain in the gradient boosting model."""
    (model,) = (
        build_boosting_recipe(size)
        .fit(read_training_listings(spark, data_dir))
        .find(TreeModel)
    )
    return split_importance(spark, model).select(
        "feature", "splits", "gain_share", "rank"
    )


def select_features_by_importance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: ModelSize = presets.QUICK_SIZE,
) -> DataFrame:
    """Flag features of at least average importance and write ``train`` with only those features."""
    features_df = _load_encoded_standard_features(spark, data_dir)
    params = presets.RANDOMIZED_TREES.within(size)
    model = TreeLearner(params, recipes.STANDARD_FEATURES, PRICE).fit(features_df)
    importances = materialize(impurity_importance(spark, model))
    selected = select_important_features(importances)
    Outputs(spark, out_dir).table("train", features_df.select(ID, *selected, PRICE))
    return importances.select(
        "feature", "importance", col("feature").isin(selected).alias("selected")
    )
