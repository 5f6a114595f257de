"""Market analysis jobs: prices by property type, location, year and age, and price correlations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
)

from avaluo.functions.dates import epoch_nanos
from avaluo.functions.text import flags_to_terms
from avaluo.operators import correlations, profiles
from avaluo.operators.cleaning import drop_incomplete, fill_from_column
from avaluo.operators.fences import OutlierFilter
from avaluo.operators.quantiles import exact_quantiles
from avaluo.operators.relational import union_with_tag, top_k, with_rank
from avaluo.operators.splits import sample_rows
from avaluo.plans import recipes
from avaluo.plans.recipes import AREA, PRICE_PER_AREA, PRICE_PER_TOTAL_AREA
from avaluo.schema import (
    AGE,
    CATEGORICAL_COLUMNS,
    CITY,
    COVERED_AREA,
    DATE,
    FLAG_COLUMNS,
    GARAGES,
    ID,
    NUMERIC_COLUMNS,
    NUMERIC_PREDICTORS,
    PRICE,
    STATE,
    TOTAL_AREA,
    TYPE,
    ZONE,
)
from avaluo.sources.storage import materialize
from avaluo.sources.tables import read_training_listings

MAIN_BUILT_TYPES = ("Casa", "Casa en condominio", "Apartamento", "Local Comercial")


def _compute_unit_prices(df: DataFrame) -> DataFrame:
    known_type_df = drop_incomplete(df, [TYPE])
    return recipes.with_price_per_total_area(known_type_df).select(
        TYPE, PRICE_PER_TOTAL_AREA
    )


def typical_unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median price per square metre by property type, excluding incomplete rows and outliers."""
    prices = _compute_unit_prices(
        drop_incomplete(read_training_listings(spark, data_dir), CATEGORICAL_COLUMNS)
    )
    inliers = OutlierFilter(PRICE_PER_TOTAL_AREA, by=[TYPE]).fit(prices).inliers(prices)
    medians = exact_quantiles(
        inliers, PRICE_PER_TOTAL_AREA, {"median_unit_price": 0.5}, by=[TYPE]
    )
    row_counts = prices.groupBy(TYPE).agg(count("*").alias("rows_before"))
    return row_counts.join(medians, TYPE, "left").selectExpr(
        TYPE, "rows_before", "coalesce(n_values, 0) AS rows_kept", "median_unit_price"
    )


def price_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the states by mean asking price."""
    stats = profiles.compute_group_stats(
        read_training_listings(spark, data_dir),
        [STATE],
        {"mean_price": PRICE},
        {"median_price": PRICE},
    )
    ranked_df = with_rank(stats, [desc("mean_price"), STATE])
    return ranked_df.withColumn("rank", col("rank").cast("int"))


def type_city_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listing count, mean garages, and mean and median price by property type and city."""
    return profiles.compute_group_stats(
        read_training_listings(spark, data_dir),
        by=[TYPE, CITY],
        means={"mean_garages": GARAGES, "mean_price": PRICE},
        medians={"median_price": PRICE},
    )


def price_by_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median price for each combination of amenities and nearby facilities."""
    amenities = array_join(flags_to_terms(FLAG_COLUMNS), " ")
    df = read_training_listings(spark, data_dir).withColumn("amenities", amenities)
    return profiles.compute_group_stats(
        df, ["amenities"], {"mean_price": PRICE}, {"median_price": PRICE}
    )


def zones_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings and distinct zones per city, and flag the top ten cities by listing count."""
    city_counts = materialize(
        drop_incomplete(read_training_listings(spark, data_dir), [CITY])
        .groupBy(CITY)
        .agg(count("*").alias("n_rows"), count_distinct(ZONE).alias("n_zones"))
    )
    top_cities = top_k(city_counts, [desc("n_rows"), CITY], 10).select(CITY, "rank")
    joined_df = city_counts.join(broadcast(top_cities), CITY, "left")
    return joined_df.withColumn("top_ten", isnotnull("rank")).drop("rank")


def price_box_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price quartiles, whiskers and outlier counts by year to show price inflation."""
    df = recipes.with_calendar(read_training_listings(spark, data_dir))
    return profiles.compute_box_plot_stats(df, PRICE, by=["anio"])


def unit_price_box_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unit-price box plot statistics by property type, before and after outlier removal."""
    prices = _compute_unit_prices(read_training_listings(spark, data_dir))
    outlier_filter = OutlierFilter(PRICE_PER_TOTAL_AREA, by=[TYPE]).fit(prices)
    inlier_stats = profiles.compute_box_plot_stats(
        outlier_filter.inliers(prices), PRICE_PER_TOTAL_AREA, by=[TYPE]
    )
    combined_df = union_with_tag(
        {"before": outlier_filter.boxes(prices), "after": inlier_stats}, "stage"
    )
    return combined_df.select(TYPE, "stage", *profiles.BOX_PLOT_COLUMNS)


def approx_price_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unit-price IQR fences by type from approximate quartiles, with exact outlier counts."""
    prices = _compute_unit_prices(read_training_listings(spark, data_dir))
    outlier_filter = OutlierFilter(
        PRICE_PER_TOTAL_AREA, by=[TYPE], approximate=True
    ).fit(prices)
    return outlier_filter.boxes(prices).select(
        TYPE, "n_rows", "q1", "q3", "lower_fence", "upper_fence", "n_outliers"
    )


def age_trend_by_type(spark: SparkSession, data_dir: str, years: int = 10) -> DataFrame:
    """Fit a linear trend of mean unit price by age, up to ``years``, for each main building type."""
    prices = (
        read_training_listings(spark, data_dir)
        .filter(col(TYPE).isin(*MAIN_BUILT_TYPES))
        .transform(
            fill_from_column, {TOTAL_AREA: COVERED_AREA, COVERED_AREA: TOTAL_AREA}
        )
        .transform(recipes.with_area)
        .filter(col(AREA) > 0)
        .transform(recipes.with_price_per_area)
        .transform(recipes.with_rebased_age)
    )
    inliers = OutlierFilter(PRICE_PER_AREA, by=[TYPE]).fit(prices).inliers(prices)
    recent_builds = inliers.filter(col(AGE) <= years)
    mean_prices = recent_builds.groupBy(TYPE, AGE).agg(
        avg(PRICE_PER_AREA).alias("mean_unit_price")
    )
    return profiles.fit_trend_line(mean_prices, AGE, "mean_unit_price", by=[TYPE])


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric columns, including timestamp and year-month."""
    df = recipes.with_year_month(read_training_listings(spark, data_dir))
    return correlations.correlation_matrix(
        df.withColumn("ts", epoch_nanos(DATE)), [*NUMERIC_COLUMNS, "ts", "anio_mes"]
    )


def price_correlates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank numeric predictors by absolute correlation with price, and flag strong correlations."""
    df = read_training_listings(spark, data_dir)
    return correlations.target_correlation(df, NUMERIC_PREDICTORS, PRICE)


def segment_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate predictors with price by type, overall and where total area equals covered area."""
    equal_areas = col(TOTAL_AREA) == col(COVERED_AREA)
    correlation_df = correlations.segment_correlation(
        read_training_listings(spark, data_dir),
        NUMERIC_PREDICTORS,
        PRICE,
        [TYPE],
        equal_areas,
    )
    return correlation_df.withColumnsRenamed(
        {"n_segment": "n_equal", "r_segment": "r_equal"}
    )


def sample_listings(
    spark: SparkSession, data_dir: str, share: float = 0.05
) -> DataFrame:
    """Draw a reproducible random sample of listings for plotting price against area."""
    sample_df = sample_rows(read_training_listings(spark, data_dir), ID, share)
    return sample_df.select(ID, COVERED_AREA, PRICE)
