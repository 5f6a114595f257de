"""Jobs that build feature tables.

Each writes ``train`` and ``test`` tables for downstream jobs and returns their union, tagged with a
``split`` column. All estimators are fitted on training listings; no scoring listing is dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from avaluo.functions.numbers import convert_currency
from avaluo.operators.cleaning import (
    drop_incomplete,
    drop_invalid_unless_exempt,
    raise_to,
)
from avaluo.operators.relational import union_with_tag
from avaluo.operators.stages import FittedRecipe, Recipe, ParallelEstimators
from avaluo.plans import recipes
from avaluo.plans.recipes import (
    AREA,
    LOG_PRICE,
    LOG_PRICE_PER_AREA,
    PRICE_PER_AREA,
    PRICE_PER_TOTAL_AREA,
)
from avaluo.schema import (
    CATEGORICAL_COLUMNS,
    COVERED_AREA,
    DATE,
    FLAG_COLUMNS,
    ID,
    MEASURE_COLUMNS,
    PRICE,
    TOTAL_AREA,
    TYPE,
    ZONE,
)
from avaluo.session import run_concurrently
from avaluo.sources.outputs import Outputs
from avaluo.sources.tables import listings, read_training_listings

LOG_COLUMNS = (
    *(f"{name}_bits" for name in CATEGORICAL_COLUMNS),
    *(*MEASURE_COLUMNS, ZONE, DATE, *FLAG_COLUMNS, AREA),
    *(PRICE, LOG_PRICE, LOG_PRICE_PER_AREA),
)


def write_feature_tables(
    fitted_recipe: FittedRecipe, train: DataFrame, test: DataFrame, outputs: Outputs
) -> DataFrame:
    """Apply the fitted recipe to ``train`` and ``test``, write both and return their union."""
    tables = run_concurrently(
        outputs.spark,
        lambda: outputs.table("train", fitted_recipe.training_rows(train)),
        lambda: outputs.table("test", fitted_recipe.transform(test)),
    )
    return union_with_tag(dict(zip(("train", "test"), tables)))


def load_or_build_feature_tables(
    stage_name: str, recipe: Recipe, train: DataFrame, test: DataFrame, outputs: Outputs
) -> tuple[DataFrame, DataFrame]:
    """Load feature tables from a stage subdirectory, building them and their ``model`` if missing."""

    def build_stage(stage_outputs: Outputs) -> None:
        fitted_recipe = recipe.fit(train)
        run_concurrently(
            outputs.spark,
            lambda: write_feature_tables(fitted_recipe, train, test, stage_outputs),
            lambda: stage_outputs.model("model", fitted_recipe),
        )

    stage = outputs.stage(stage_name, build_stage)
    return stage.read("train"), stage.read("test")


def _prepare_feature_tables(
    recipe: Recipe, spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    train, test = listings(spark, data_dir)
    return write_feature_tables(recipe.fit(train), train, test, Outputs(spark, out_dir))


def fill_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute all missing categories and measures using typical values from similar listings.

    Keeps outliers and adds no derived features; drops only training listings missing a category.
    """
    imputed_df = _prepare_feature_tables(recipes.fills(), spark, data_dir, out_dir)
    return imputed_df.select("split", ID, *CATEGORICAL_COLUMNS, *MEASURE_COLUMNS)


def prepare_standard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the standard feature tables: impute nulls, remove outliers and fix inconsistent areas."""
    features_df = _prepare_feature_tables(recipes.standard(), spark, data_dir, out_dir)
    return features_df.select("split", ID, *recipes.STANDARD_FEATURES, PRICE)


def prepare_compact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the compact feature tables: sum amenities, bucket ages and reduce dates to the year."""
    features_df = _prepare_feature_tables(recipes.compact(), spark, data_dir, out_dir)
    return features_df.select("split", ID, *recipes.COMPACT_FEATURES, PRICE)


def prepare_rebased(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build feature tables with ages rebased to a reference year and areas imputed by property type."""
    features_df = _prepare_feature_tables(recipes.rebased(), spark, data_dir, out_dir)
    return features_df.select(
        "split", ID, *recipes.REBASED_FEATURES, PRICE, PRICE_PER_AREA
    )


def prepare_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the final model's first stage: log-transform areas and label, binary-encode categories.

    The tables are written to ``log`` and also include the title, coordinates and one column per bit.
    ``prepare_text`` reuses them when given the same ``out_dir``.
    """
    outputs = Outputs(spark, out_dir)
    outputs.depend_on(data_dir, "listings_train", "listings_test")
    train, test = load_or_build_feature_tables(
        "log", recipes.logged(), *listings(spark, data_dir), outputs
    )
    return union_with_tag({"train": train, "test": test}).select(
        "split", ID, *LOG_COLUMNS
    )


def prepare_analysis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the cleaned table for market analysis, with dollar and per-square-metre prices.

    Writes ``analysis`` and reports the row count after each filtering step.
    """
    outputs = Outputs(spark, out_dir)
    raw_df = read_training_listings(spark, data_dir).select(
        ID, *CATEGORICAL_COLUMNS, *MEASURE_COLUMNS, DATE, *FLAG_COLUMNS, PRICE
    )
    valid_categories_df = drop_incomplete(raw_df, CATEGORICAL_COLUMNS)
    valid_area_df = drop_invalid_unless_exempt(
        valid_categories_df, COVERED_AREA, TYPE, recipes.LAND_TYPES
    )
    valid_unit_price_df = drop_incomplete(
        recipes.with_price_per_total_area(valid_area_df), [PRICE_PER_TOTAL_AREA]
    )
    cleaning_model = ParallelEstimators(
        [recipes.build_outlier_filter_recipe(), recipes.build_imputation_recipe()]
    ).fit(valid_area_df)
    analysis_df = outputs.table(
        "analysis",
        cleaning_model.training_rows(valid_area_df)
        .transform(raise_to, TOTAL_AREA, COVERED_AREA)
        .withColumn("precio_dolar", convert_currency(PRICE, recipes.PESOS_PER_DOLLAR))
        .transform(recipes.with_price_per_total_area)
        .transform(recipes.with_extras),
    )

    dfs_by_step = {
        "reading": raw_df,
        "missing category": valid_categories_df,
        "missing covered area": valid_area_df,
        "no area": valid_unit_price_df,
        "outliers": analysis_df,
    }
    row_counts = {
        step: df.agg(count("*").alias("n_rows")) for step, df in dfs_by_step.items()
    }
    outputs.report("rows_left", union_with_tag(row_counts, "step"))
    return analysis_df
