"""Adaptive boosting for regression: AdaBoost.R2 with linear loss (Drucker, 1997)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from avaluo.models.features import FeatureSpace
from avaluo.models.trees import Tree, build_training_matrix
from avaluo.operators.stages import Learner, Stage
from avaluo.sources.storage import materialize

CHECKPOINT_INTERVAL = 5


@dataclass(eq=False)
class WeightedMedian(Stage):
    """Adds the weighted median of several trees' predictions as ``output``."""

    space: FeatureSpace
    trees: Sequence[Model]
    weights: Sequence[float]
    output: str

    def _transform(self, df: DataFrame) -> DataFrame:
        df = self.space.with_vector(df)
        prediction_cols = [f"_vote_{idx}" for idx in range(len(self.trees))]
        for tree, prediction_col in zip(self.trees, prediction_cols):
            df = tree.transform(df).withColumnRenamed("_prediction", prediction_col)
        weighted_structs = ", ".join(
            f"named_struct('value', {prediction_col}, 'weight', {weight}D)"
            for prediction_col, weight in zip(prediction_cols, self.weights)
        )
        median = expr(f"""aggregate(
                sort_array(array({weighted_structs})),
                named_struct('value', double(NULL), 'weight', 0D),
                (passed, vote) -> IF(
                    passed.weight >= {sum(self.weights) / 2}D,
                    passed,
                    named_struct('value', vote.value, 'weight', passed.weight + vote.weight)),
                passed -> passed.value)""")
        return df.withColumn(self.output, median).drop("_features", *prediction_cols)


@dataclass(eq=False)
class AdaptiveBoosting(Learner):
    """Fits shallow trees sequentially, upweighting the rows with larger errors at each iteration.

    Training stops early when a tree has zero error or its weighted mean loss reaches 0.5.
    """

    features: Sequence[str]
    label: str
    trees: int = 50
    depth: int = 3
    rate: float = 1.0
    output: str = "target"
    key: str = "id"

    def _fit(self, df: DataFrame) -> WeightedMedian:
        space = FeatureSpace.of(df, self.features)
        train_df = build_training_matrix(df, space, self.label, self.key).selectExpr(
            "*", "1D AS _weight"
        )
        estimator = Tree(self.depth).estimator().setWeightCol("_weight")
        trees, weights = [], []
        while len(trees) < self.trees:
            if len(trees) % CHECKPOINT_INTERVAL == 0:
                train_df = materialize(train_df)
            tree = estimator.fit(train_df)
            scored_df = tree.transform(train_df).selectExpr(
                "*", "abs(_prediction - _label) AS _error"
            )
            max_error, mean_error, mean_weight = scored_df.selectExpr(
                "max(_error)", "sum(_weight * _error) / sum(_weight)", "avg(_weight)"
            ).first()
            loss = mean_error / max_error if max_error else 0.0
            if loss == 0 or (loss >= 0.5 and not trees):
                return WeightedMedian(
                    space, [*trees, tree], [*weights, 1.0], self.output
                )
            if loss >= 0.5:
                break
            beta = loss / (1 - loss)
            trees.append(tree)
            weights.append(-self.rate * math.log(beta))
            updated_weight = (
                f"_weight * pow({beta}D, {self.rate}D * (1 - _error / {max_error}D))"
            )
            rescaled_weight = f"{updated_weight} / {mean_weight}D AS _weight"
            train_df = scored_df.selectExpr("_features", "_label", rescaled_weight)
        return WeightedMedian(space, trees, weights, self.output)
