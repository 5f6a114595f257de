"""Pipeline stages and estimators for building recipes.

Stages are Spark ML transformers and learners are Spark ML estimators, so they also work in a
standard ``Pipeline``. ``Recipe`` adds support for training-only steps, such as outlier removal,
which are skipped during scoring.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame

from avaluo.session import parallel_map
from avaluo.sources.storage import materialize


@dataclass(eq=False)
class Stage(Transformer):
    """Base transformer whose state is stored entirely in its dataclass fields."""

    def __post_init__(self):
        Transformer.__init__(self)

    def training_rows(self, df: DataFrame) -> DataFrame:
        """Transform training data for downstream steps. May drop rows, unlike ``transform``."""
        return self.transform(df)


@dataclass(eq=False)
class Learner(Estimator):
    """Base estimator configured by its dataclass fields; ``fit`` returns a ``Stage``."""

    def __post_init__(self):
        Estimator.__init__(self)


@dataclass(eq=False)
class FunctionStage(Stage):
    """Wraps a stateless ``function(df, **arguments)`` as a stage."""

    function: Callable[..., DataFrame]
    arguments: dict

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.function(df, **self.arguments)


def step(function: Callable[..., DataFrame], **kwargs) -> FunctionStage:
    """Create a stage that calls ``function(df, **kwargs)``."""
    return FunctionStage(function, kwargs)


@dataclass(eq=False)
class TrainingOnlyStage(Stage):
    """A stage that is skipped when scoring, because it drops rows or needs the label."""

    stage: Transformer

    def _transform(self, df: DataFrame) -> DataFrame:
        return df

    def training_rows(self, df: DataFrame) -> DataFrame:
        return self.stage.transform(df)


def make_training_stage(
    function: Callable[..., DataFrame], **kwargs
) -> TrainingOnlyStage:
    """Create a stage that calls ``function(df, **kwargs)`` on training data only."""
    return TrainingOnlyStage(FunctionStage(function, kwargs))


class CheckpointMarker(Stage):
    """Marks where a recipe checkpoints its data during fitting, for reuse by later learners."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return df


@dataclass(eq=False)
class FittedRecipe(Stage):
    """Fitted stages applied in order."""

    stages: Sequence[Transformer]

    def _transform(self, df: DataFrame) -> DataFrame:
        for stage in self.stages:
            df = stage.transform(df)
        return df

    def training_rows(self, df: DataFrame) -> DataFrame:
        for stage in self.stages:
            df = _transform_training_rows(stage, df)
        return df

    def find[Kind](self, stage_type: type[Kind]) -> list[Kind]:
        """Return all stages of the given type in order, including those in nested recipes."""
        matches = []
        for stage in self.stages:
            if isinstance(stage, stage_type):
                matches.append(stage)
            elif isinstance(stage, FittedRecipe):
                matches.extend(stage.find(stage_type))
        return matches


@dataclass(eq=False)
class Recipe(Learner):
    """A pipeline that fits each learner on the training data output by the preceding steps."""

    steps: Sequence[Transformer | Estimator]

    def _fit(self, df: DataFrame) -> FittedRecipe:
        fitted_stages = []
        for stage in self.steps:
            if fitted_stages:
                df = _transform_training_rows(fitted_stages[-1], df)
            if isinstance(stage, CheckpointMarker):
                df = materialize(df)
            fitted_stages.append(
                stage.fit(df) if isinstance(stage, Estimator) else stage
            )
        return FittedRecipe(fitted_stages)

    def prepare(self, df: DataFrame) -> DataFrame:
        """Fit the recipe and return the transformed training data, discarding the fitted recipe."""
        return self.fit(df).training_rows(df)

    def then(self, *steps: Transformer | Estimator) -> "Recipe":
        """Return a new recipe with ``steps`` appended."""
        return Recipe([*self.steps, *steps])


@dataclass(eq=False)
class ParallelEstimators(Learner):
    """Fits learners concurrently on the same data; the fitted models are applied in order."""

    learners: Sequence[Estimator]

    def _fit(self, df: DataFrame) -> FittedRecipe:
        models = parallel_map(
            df.sparkSession, lambda learner: learner.fit(df), self.learners
        )
        return FittedRecipe(models)


def _transform_training_rows(stage: Transformer, df: DataFrame) -> DataFrame:
    return stage.training_rows(df) if isinstance(stage, Stage) else stage.transform(df)
