"""Readers for the input tables, each stored in the data directory as ``NAME.parquet``.

Tables are read with an explicit schema. NaN and infinite values are converted to null on read, so
null is the only kind of missing value that downstream operators need to handle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from avaluo import schema
from avaluo.functions.columns import quoted


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""

    def build_column_expr(name: str, dtype: str) -> str:
        if dtype not in ("double", "float"):
            return name
        return f"IF(abs({name}) < double('Infinity'), {name}, NULL) AS {name}"

    return df.selectExpr(
        *(build_column_expr(quoted(name), dtype) for name, dtype in df.dtypes)
    )


def read_table(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    """Read a Parquet file or directory with the declared schema."""
    return nullify_non_finite(spark.read.schema(declared).parquet(path))


def read_training_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training listings, which include an asking price."""
    return read_table(
        spark, table_path(data_dir, "listings_train"), schema.LISTING_SCHEMA
    )


def read_scoring_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unpriced listings to be scored."""
    return read_table(
        spark, table_path(data_dir, "listings_test"), schema.UNPRICED_LISTING_SCHEMA
    )


def listings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the training and scoring listings."""
    return read_training_listings(spark, data_dir), read_scoring_listings(
        spark, data_dir
    )


def read_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unparsed records of exported CSV files."""
    return read_table(
        spark, table_path(data_dir, "listing_csv"), schema.CSV_RECORD_SCHEMA
    )


def price_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read external models' price estimates for the training listings."""
    return read_table(
        spark, table_path(data_dir, "price_estimates"), schema.ESTIMATE_SCHEMA
    )


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stop words, which carry no information about a property."""
    return read_table(
        spark, table_path(data_dir, "stop_words"), schema.STOP_WORD_SCHEMA
    )
