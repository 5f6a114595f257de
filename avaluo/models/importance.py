"""Feature importance for fitted tree models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit

from avaluo.models.trees import TreeModel
from avaluo.operators.lookup import create_local_dataframe
from avaluo.operators.relational import top_k
from avaluo.sources.storage import make_unique_path


def impurity_importance(spark: SparkSession, model: TreeModel) -> DataFrame:
    """Return each ``feature`` with its share of the total squared error reduction and ``rank``."""
    importance_df = split_importance(spark, model).selectExpr(
        "feature", "gain_share AS importance"
    )
    return top_k(importance_df, [desc("importance"), "feature"], len(model.space.names))


def select_important_features(importance_df: DataFrame) -> list[str]:
    """Return the features with at least average ``impurity_importance``, most important first."""
    ranked_rows = importance_df.orderBy("rank").collect()
    return [
        row.feature for row in ranked_rows if row.importance >= 1 / len(ranked_rows)
    ]


def split_importance(spark: SparkSession, model: TreeModel) -> DataFrame:
    """Rank each ``feature`` of an ensemble by ``splits``, with its ``gain_share`` and ``cover``.

    ``cover`` is the total row count of the nodes that split on the feature. The metrics are
    aggregated from the node table that Spark writes when it saves the model.
    """
    model_path = make_unique_path(spark, "nodes")
    model.trees.save(model_path)
    splits_df = (
        spark.read.parquet(f"{model_path}/data")
        .filter("nodeData.leftChild >= 0")
        .selectExpr(
            "nodeData.split.featureIndex AS place",
            "nodeData.rawCount AS n_rows",
            "nodeData.gain * nodeData.impurityStats[0] AS gain",
        )
    )
    features_df = create_local_dataframe(
        spark, enumerate(model.space.names), "place int, feature string"
    )
    total_gain = splits_df.agg(F.sum("gain")).first()[0] or 1.0
    importance_df = (
        features_df.join(splits_df, "place", "left")
        .groupBy("place", "feature")
        .agg(
            count("gain").alias("splits"),
            coalesce(F.sum("gain") / total_gain, lit(0.0)).alias("gain_share"),
            coalesce(F.sum("n_rows"), lit(0)).alias("cover"),
        )
        .withColumn("is_term", col("place") >= len(model.space.numeric))
    )
    sort_order = [desc("splits"), "feature", "is_term"]
    return top_k(importance_df.drop("place"), sort_order, len(model.space.names))
