"""Jobs that profile the columns of a listings export: nulls, distributions and cardinality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, posexplode

from avaluo.operators import profiles
from avaluo.operators.drift import category_drift, numeric_drift
from avaluo.operators.encoders import value_counts
from avaluo.operators.quantiles import sketch_columns
from avaluo.operators.relational import union_with_tag, union_all
from avaluo.schema import (
    ADDRESS,
    CATEGORICAL_COLUMNS,
    CITY,
    COORDINATE_COLUMNS,
    COVERED_AREA,
    DATE,
    FLAG_COLUMNS,
    MEASURE_COLUMNS,
    NUMERIC_COLUMNS,
    PRICE,
    STATE,
    TITLE,
    TOTAL_AREA,
    TYPE,
    ZONE,
)
from avaluo.sources.tables import listings, read_training_listings


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column in both the training and scoring listings."""
    train_profile, test_profile = map(profiles.null_profile, listings(spark, data_dir))
    return union_with_tag({"train": train_profile, "test": test_profile})


def null_pairs_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count individual and pairwise nulls in the measures by property type, to guide imputation."""
    return profiles.count_null_pairs(
        read_training_listings(spark, data_dir), MEASURE_COLUMNS, by=[TYPE]
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per numeric column."""
    return profiles.describe(read_training_listings(spark, data_dir), NUMERIC_COLUMNS)


def price_tail_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far the extreme prices lie beyond the 1st and 99th percentiles."""
    profile = profiles.profile_tails(read_training_listings(spark, data_dir), PRICE)
    return profile.withColumnsRenamed(
        {"min_value": "min_price", "max_value": "max_price"}
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings for each property type, city and state."""
    return value_counts(read_training_listings(spark, data_dir), CATEGORICAL_COLUMNS)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts per column, to size encoders and detect constant columns."""
    return profiles.count_distinct_values(read_training_listings(spark, data_dir))


def skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag numeric columns that need a log transform, and report skewness before and after it."""
    return profiles.profile_skewness(
        read_training_listings(spark, data_dir), NUMERIC_COLUMNS
    )


def price_histogram(spark: SparkSession, data_dir: str, bins: int = 80) -> DataFrame:
    """Compute a histogram of asking prices with equal-width bins."""
    return profiles.histogram(read_training_listings(spark, data_dir), PRICE, bins)


def area_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare total and covered area by property type across all listings, before cleaning."""
    all_listings = union_all(listings(spark, data_dir))
    return profiles.compare_columns(all_listings, TOTAL_AREA, COVERED_AREA, by=[TYPE])


def approx_numeric_quantiles(
    spark: SparkSession, data_dir: str, percents: tuple[int, ...] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Compute approximate percentiles of every numeric column in a single scan."""
    probabilities = [percent / 100 for percent in percents]
    quantiles_df = sketch_columns(
        read_training_listings(spark, data_dir), NUMERIC_COLUMNS, probabilities
    )
    exploded_df = quantiles_df.select(
        "*", posexplode(lit(list(percents))).alias("place", "percent")
    )
    return exploded_df.selectExpr(
        "column_name", "percent", "n_values", "quantiles[place] AS value"
    )


def approx_distinct_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct cities, zones, addresses and titles per state."""
    all_listings = union_all(listings(spark, data_dir))
    return profiles.approximate_distinct_counts(
        all_listings, [CITY, ZONE, ADDRESS, TITLE], by=[STATE]
    )


def scoring_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-column distribution drift between the training and scoring listings."""
    epoch_seconds = expr(f"CAST({DATE} - TIMESTAMP_NTZ '1970-01-01' AS decimal(20, 6))")
    train, test = (
        df.withColumn(DATE, epoch_seconds) for df in listings(spark, data_dir)
    )
    drift_by_kind = {
        "category": category_drift(
            train, test, [*CATEGORICAL_COLUMNS, ZONE, *FLAG_COLUMNS]
        ),
        "number": numeric_drift(
            train, test, [*MEASURE_COLUMNS, *COORDINATE_COLUMNS, DATE]
        ),
    }
    metric_columns = ["n_train", "n_test", "n_unseen", "distance"]
    return union_with_tag(drift_by_kind, "kind").select(
        "column_name", "kind", *metric_columns
    )
