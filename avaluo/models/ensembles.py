"""Model ensembles using blending and stacking."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from avaluo.functions.columns import quoted
from avaluo.functions.numbers import total
from avaluo.operators.splits import holdout_split
from avaluo.operators.stages import FittedRecipe, Learner, Stage
from avaluo.session import parallel_map


def blend(
    rows: DataFrame, weights: Mapping[str, float], output: str = "target"
) -> DataFrame:
    """Add the weighted sum of prediction columns as ``output``, or null if any of them is null."""
    return rows.withColumn(
        output, total(weight * col(name) for name, weight in weights.items())
    )


@dataclass(eq=False)
class IsolatedModel(Stage):
    """Adds a model's ``target`` as ``output`` and restores the original input columns.

    This lets models with different preprocessing score the same rows in one pass, without a join.
    """

    model: Transformer
    output: str

    def _transform(self, rows: DataFrame) -> DataFrame:
        backup_cols = {quoted(name): quoted(f"_kept_{name}") for name in rows.columns}
        input_df = rows.selectExpr(
            "*", *(f"{name} AS {backup}" for name, backup in backup_cols.items())
        )
        restore_exprs = (f"{backup} AS {name}" for name, backup in backup_cols.items())
        return self.model.transform(input_df).selectExpr(
            *restore_exprs, f"target AS {quoted(self.output)}"
        )


@dataclass(eq=False)
class Stacking(Learner):
    """Stacked generalization (Wolpert, 1992).

    A ``meta_share`` fraction of the rows is held out, and the base models are trained on the rest.
    ``meta`` is trained on their holdout predictions, in one column named after each base model.
    No model is refitted on the full dataset.
    """

    bases: Mapping[str, Estimator]
    meta: Estimator
    meta_share: float = 0.3
    key: str = "id"
    seed: int = 1

    def _fit(self, rows: DataFrame) -> FittedRecipe:
        train_df, holdout_df = holdout_split(rows, self.key, self.meta_share, self.seed)

        def fit_base(name: str) -> IsolatedModel:
            return IsolatedModel(self.bases[name].fit(train_df), name)

        base_models = FittedRecipe(
            parallel_map(rows.sparkSession, fit_base, self.bases)
        )
        return FittedRecipe(
            [base_models, self.meta.fit(base_models.transform(holdout_df))]
        )
