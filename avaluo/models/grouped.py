"""Per-group gradient-boosted tree models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from avaluo.models.features import FeatureSpace
from avaluo.models.trees import Boosting, repartition_evenly
from avaluo.operators.cleaning import drop_incomplete
from avaluo.operators.lookup import Lookup, create_local_dataframe
from avaluo.operators.stages import Learner, Stage
from avaluo.session import parallel_map
from avaluo.sources.storage import make_unique_path


@dataclass(eq=False)
class GroupModels(Stage):
    """Adds the group model's prediction as ``output``, or ``default`` if the group has no model.

    Catalyst inlines the prediction columns into the branches of one ``CASE`` expression, so all
    groups are scored in a single pass and each row is evaluated only by its own group's model.
    """

    space: FeatureSpace
    groups: Lookup
    models: Sequence[GBTRegressionModel]
    output: str
    default: float

    def _transform(self, df: DataFrame) -> DataFrame:
        scored_df = self.space.with_vector(self.groups.join(df))
        prediction = when(isnull("_group"), self.default)
        for group_id, model in enumerate(self.models):
            scored_df = model.transform(scored_df)
            prediction = prediction.when(
                col("_group") == group_id, col(model.getPredictionCol())
            )
        temp_cols = [
            "_group",
            "_features",
            *(model.getPredictionCol() for model in self.models),
        ]
        return scored_df.withColumn(self.output, prediction).drop(*temp_cols)


@dataclass(eq=False)
class GroupedBoosting(Learner):
    """Fits gradient-boosted trees for every group with at least two labelled rows.

    Each fit runs as its own distributed job, so heavily skewed groups are supported. The result
    holds one model per group, so the number of groups should not grow with the row count.
    """

    settings: Boosting
    features: Sequence[str]
    label: str
    by: Sequence[str]
    output: str = "target"
    default: float = 0.0
    key: str = "id"

    def _fit(self, df: DataFrame) -> GroupModels:
        spark = df.sparkSession
        space = FeatureSpace.of(df, self.features)
        labelled_df = drop_incomplete(df, [*self.by, self.label])
        counts_df = labelled_df.groupBy(*self.by).count().filter("count > 1")
        group_counts = sorted(
            counts_df.collect(), key=lambda group: (-group["count"], *group)
        )
        lookup_rows = [
            (*group[:-1], group_id) for group_id, group in enumerate(group_counts)
        ]
        schema = counts_df.withColumnRenamed("count", "_group").schema
        group_lookup = Lookup(
            create_local_dataframe(spark, lookup_rows, schema),
            list(self.by),
            small=True,
        )

        # Partition by group on write so that each fit reads only its own partition.
        label = col(self.label).cast("double").alias("_label")
        projected_df = group_lookup.join(labelled_df, "inner").select(
            self.key, *space.numeric, label, "_group"
        )
        staging_path = make_unique_path(spark, "groups")
        projected_df.write.partitionBy("_group").parquet(staging_path)
        staged_df = space.with_vector(
            spark.read.schema(projected_df.schema).parquet(staging_path)
        )
        train_df = staged_df.select("_group", self.key, "_features", "_label")

        def fit_group(group_id: int) -> GBTRegressionModel:
            num_rows = group_counts[group_id]["count"]
            group_df = repartition_evenly(
                train_df.filter(f"_group = {group_id}"), self.key, num_rows
            )
            return (
                self.settings.estimator()
                .setPredictionCol(f"_prediction_{group_id}")
                .fit(group_df)
            )

        models = parallel_map(spark, fit_group, range(len(group_counts)))
        return GroupModels(space, group_lookup, models, self.output, self.default)
