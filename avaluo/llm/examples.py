"""Select labelled training examples for text classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from avaluo.llm.batches import text_or_empty


def in_fold(key: str, fold: int, num_folds: int) -> Column:
    """Check whether ``crc32(string(key)) % num_folds == fold``. Null keys belong to no fold."""
    return (crc32(col(key).cast("string").cast("binary")) % num_folds).eqNullSafe(fold)


def labelled_sample(
    df: DataFrame, labels_df: DataFrame, label: str, limit: int, text: str, key: str
) -> DataFrame:
    """Sample up to ``limit`` rows by key hash, returning ``key``, ``label`` and ``text``.

    Null keys and labels other than 0 and 1 are ignored. Duplicate keys resolve to the maximum label
    and the first text in sort order. Only the sampled texts are shuffled.
    """
    keyed_labels_df = labels_df.select(
        col(key).alias("key"), col(label).cast("int").alias("label")
    )
    texts_df = df.select(col(key).alias("key"), text_or_empty(text).alias("text"))
    sampled_labels_df = (
        keyed_labels_df.filter(col("label").isin(0, 1))
        .groupBy("key")
        .agg(F.max("label").alias("label"))
        .join(texts_df.select("key").distinct(), "key", "left_semi")
        .orderBy(xxhash64("key"), "key")
        .limit(limit)
    )
    labelled_df = texts_df.join(broadcast(sampled_labels_df), "key")
    return labelled_df.groupBy("key", "label").agg(F.min("text").alias("text"))
