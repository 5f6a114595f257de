"""Deterministic holdout splits, cross-validation folds and sampling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from avaluo.functions.draws import (
    hash_uniform,
    hash_uniform_below,
    hash_fold,
    seeded_hash_uniform,
)


def holdout_split(
    df: DataFrame, key: str, fraction: float, seed: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split into training and holdout sets, holding out about ``fraction`` of the rows.

    The holdout for a larger fraction is a superset of that for a smaller one. Each seed gives an
    independent split.
    """
    is_holdout = (
        hash_uniform_below(key, fraction)
        if seed is None
        else seeded_hash_uniform(key, seed) < fraction
    )
    return df.filter(~is_holdout), df.filter(is_holdout)


def with_fold(df: DataFrame, key: str, num_folds: int) -> DataFrame:
    """Add a cross-validation ``fold`` from 0 to ``num_folds - 1``."""
    return df.withColumn("fold", hash_fold(key, num_folds))


def assign_splits(
    df: DataFrame, key: str, fraction: float, num_folds: int
) -> DataFrame:
    """Return each key's uniform hash ``u``, ``split`` and ``fold`` (null for holdout rows)."""
    is_holdout = col("u") < fraction
    return df.select(key, hash_uniform(key).alias("u")).withColumns(
        {
            "split": when(is_holdout, "holdout").otherwise("fit"),
            "fold": when(~is_holdout, hash_fold(key, num_folds)),
        }
    )


def sample_rows(df: DataFrame, key: str, fraction: float, seed: int = 0) -> DataFrame:
    """Sample each row with probability ``fraction``, using a seeded hash of its key."""
    return df.filter(seeded_hash_uniform(key, seed) < fraction)
