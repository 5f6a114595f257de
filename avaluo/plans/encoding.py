"""Jobs that encode the categorical columns: property type, city and state.

Each job fits an encoder on the training listings and returns the encoded train and test rows,
tagged by ``split``. The fitted ``encoder`` is saved for reuse on new listings via ``load_model``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, isnotnull, lit

from avaluo.operators.encoders import (
    BinaryEncoder,
    CountEncoder,
    LabelEncoder,
    OneHotEncoder,
    PriorMeanEncoder,
    TargetEncoder,
)
from avaluo.operators.relational import union_with_tag
from avaluo.operators.stages import Learner, Stage
from avaluo.schema import CATEGORICAL_COLUMNS, ID, PRICE
from avaluo.sources.outputs import Outputs
from avaluo.sources.tables import listings


def _fit_transform(
    estimator: Learner, data_dir: str, out: Outputs
) -> tuple[Stage, DataFrame]:
    train, test = listings(out.spark, data_dir)
    encoder = estimator.fit(train)
    out.model("encoder", encoder)
    combined = union_with_tag({"train": train, "test": test}).select(
        "split", ID, *CATEGORICAL_COLUMNS
    )
    return encoder, encoder.transform(combined)


def _encode(estimator: Learner, data_dir: str, out: Outputs) -> DataFrame:
    return _fit_transform(estimator, data_dir, out)[1].drop(*CATEGORICAL_COLUMNS)


def target_encode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode each category as its mean price, shrunk toward the global mean."""
    return _encode(
        TargetEncoder(CATEGORICAL_COLUMNS, PRICE, "_target"),
        data_dir,
        Outputs(spark, out_dir),
    )


def prior_mean_encode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode each category as its mean price, smoothed with a global mean prior of weight 1."""
    return _encode(
        PriorMeanEncoder(CATEGORICAL_COLUMNS, PRICE, "_cb"),
        data_dir,
        Outputs(spark, out_dir),
    )


def label_encode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode each category as an integer that is consistent across the train and test sets."""
    return _encode(
        LabelEncoder(CATEGORICAL_COLUMNS, "_code"), data_dir, Outputs(spark, out_dir)
    )


def count_encode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode each category as its row count in the training set."""
    return _encode(
        CountEncoder(CATEGORICAL_COLUMNS, "_count"), data_dir, Outputs(spark, out_dir)
    )


def binary_encode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Binary-encode each category, using fewer columns than one-hot encoding.

    Returns bit strings. The ``encoded`` table also has one 0/1 column per bit.
    """
    out = Outputs(spark, out_dir)
    encoded = out.table(
        "encoded", _encode(BinaryEncoder(CATEGORICAL_COLUMNS), data_dir, out)
    )
    return encoded.select(
        "split", ID, *(f"{name}_bits" for name in CATEGORICAL_COLUMNS)
    )


def one_hot_encode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """One-hot encode the categories to a fixed width, with a null indicator for each column.

    The result is sparse: one row per non-zero indicator, with its ``position``.
    """
    encoder, encoded = _fit_transform(
        OneHotEncoder(CATEGORICAL_COLUMNS), data_dir, Outputs(spark, out_dir)
    )
    indicators = [
        expr(
            f"struct('{name}' AS column_name, {name} AS value, {name}_position AS position)"
        )
        for name in CATEGORICAL_COLUMNS
    ]
    return encoded.select(
        "split", ID, inline(array(*indicators)), lit(encoder.width).alias("width")
    ).filter(isnotnull("position"))
