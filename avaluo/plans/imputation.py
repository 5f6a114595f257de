"""Jobs that impute missing ages and areas from similar listings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expm1,
    isnotnull,
    isnull,
    log1p,
    when,
)

from avaluo.functions.numbers import correlation
from avaluo.models.grouped import GroupedBoosting
from avaluo.models.trees import ModelSize
from avaluo.operators.cleaning import drop_incomplete
from avaluo.operators.correlations import DECIMALS
from avaluo.operators.imputers import MeanImputer
from avaluo.operators.metrics import compute_regression_metrics
from avaluo.operators.relational import union_with_tag, filter_by_tag
from avaluo.operators.splits import holdout_split
from avaluo.operators.stages import FittedRecipe, Recipe, ParallelEstimators, step
from avaluo.plans import presets, recipes
from avaluo.plans.preparation import LOG_COLUMNS, write_feature_tables
from avaluo.schema import (
    AGE,
    AREA_COLUMNS,
    BATHROOMS,
    CITY,
    FLAG_COLUMNS,
    GARAGES,
    ID,
    PRICE,
    ROOMS,
    STATE,
    TYPE,
)
from avaluo.session import run_concurrently
from avaluo.sources.outputs import Outputs
from avaluo.sources.tables import listings, read_training_listings

_AREA_PREDICTORS = (AGE, ROOMS, GARAGES, BATHROOMS, *FLAG_COLUMNS)


def fill_age_by_group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages with the mean by property type and city, falling back to type and state.

    ``source`` records where each age came from: ``given``, ``city``, ``state`` or ``none``.
    """
    train, test = listings(spark, data_dir)
    levels = {"city": CITY, "state": STATE}
    fitted = Recipe(
        [MeanImputer([AGE], by=[TYPE, geo_column]) for geo_column in levels.values()]
    ).fit(train)

    combined = union_with_tag({"train": train, "test": test})
    combined = combined.withColumn("source", when(isnotnull(AGE), "given"))
    for level, imputer in zip(levels, fitted.stages):
        source = coalesce("source", when(isnotnull(AGE), level))
        combined = imputer.transform(combined).withColumn("source", source)
    return combined.select("split", ID, AGE, "source").fillna({"source": "none"})


def fill_areas_by_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: ModelSize = presets.QUICK_SEARCH_SIZE,
) -> DataFrame:
    """Impute missing covered and total areas with boosted trees per property type.

    Returns an estimate for each missing area, and for each observed area in a 20% holdout of the
    training listings. Writes the imputed ``train`` and ``test`` tables and the imputation
    ``model``, and reports the holdout error.
    """
    out = Outputs(spark, out_dir, model_size=size)
    train, test = listings(spark, data_dir)
    fit_df, holdout_df = holdout_split(train, ID, presets.HOLDOUT_20_PERCENT)
    models = _fit_area_models(fit_df, size)
    predictions = models.transform(
        union_with_tag({"train": train, "test": test, "holdout": holdout_df})
    )
    area_predictions = _unpivot_areas(predictions, "split", ID).filter(
        "(split = 'holdout') = isnotnull(known)"
    )
    estimates, *_ = run_concurrently(
        spark,
        lambda: out.table(
            "estimates", area_predictions.withColumn("log_area", log1p("known"))
        ),
        lambda: out.table(
            "train", _fill_missing_areas(filter_by_tag(predictions, "train"))
        ),
        lambda: out.table(
            "test", _fill_missing_areas(filter_by_tag(predictions, "test")).drop(PRICE)
        ),
        lambda: out.model("model", FittedRecipe([models, step(_fill_missing_areas)])),
    )
    group_columns = [TYPE, "column_name"]
    scores = compute_regression_metrics(
        filter_by_tag(estimates, "holdout"), "log_area", "target", by=group_columns
    )
    out.report("holdout_scores", scores.select(*group_columns, "n_rows", "rmse"))
    return estimates.select("split", ID, "column_name", expm1("target").alias("area"))


def prepare_log_modelled_areas(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: ModelSize = presets.QUICK_SEARCH_SIZE,
) -> DataFrame:
    """Build the ``prepare_log`` tables with missing areas predicted rather than set to 0.

    Areas stay in square metres, so the label is a true log price per square metre.
    """
    out = Outputs(spark, out_dir)
    raw_train, raw_test = listings(spark, data_dir)
    land_rules = recipes.build_land_rules_recipe().fit(raw_train)
    train = land_rules.transform(raw_train)
    test = land_rules.transform(raw_test)
    imputer = FittedRecipe([_fit_area_models(train, size), step(_fill_missing_areas)])
    train = out.table("filled", imputer.transform(train))
    test = imputer.transform(test)
    prepared = write_feature_tables(
        recipes.logged(log_areas=False).fit(train), train, test, out
    )
    return prepared.select("split", ID, *LOG_COLUMNS)


def area_fill_correlations(
    spark: SparkSession, data_dir: str, size: ModelSize = presets.QUICK_SEARCH_SIZE
) -> DataFrame:
    """Correlate log areas with price per property type, before and after model-based imputation.

    Generic land is excluded because it is imputed by rule. Price is never used for imputation.
    """
    train = read_training_listings(spark, data_dir).filter(
        col(TYPE) != recipes.GENERIC_LAND_TYPE
    )
    areas = _unpivot_areas(_fit_area_models(train, size).transform(train), PRICE)
    observed_log_area = log1p("known")
    imputed_log_area = when(isnull("known"), col("target")).otherwise(observed_log_area)
    return areas.groupBy(TYPE, "column_name").agg(
        count("known").alias("n_known"),
        count_if(isnull("known")).alias("n_filled"),
        F.round(correlation(observed_log_area, PRICE), DECIMALS).alias("r_before"),
        F.round(correlation(imputed_log_area, PRICE), DECIMALS).alias("r_after"),
    )


def _fit_area_models(rows: DataFrame, size: ModelSize) -> FittedRecipe:
    """Fit models per property type that predict ln(1 + area) as ``estimated_<area>``.

    Each model uses the other area column as a feature.
    """
    params = presets.AREA_BOOSTING.within(size)
    estimators = [
        GroupedBoosting(
            params,
            [*_AREA_PREDICTORS, other_area],
            f"log_{area}",
            [TYPE],
            f"estimated_{area}",
        )
        for area, other_area in zip(AREA_COLUMNS, reversed(AREA_COLUMNS))
    ]
    labels = {f"log_{area}": log1p(area) for area in AREA_COLUMNS}
    return ParallelEstimators(estimators).fit(rows.withColumns(labels))


def _fill_missing_areas(rows: DataFrame) -> DataFrame:
    def impute_area(area: str) -> Column:
        return coalesce(area, when(isnotnull(TYPE), expm1(f"estimated_{area}")))

    estimate_columns = (f"estimated_{area}" for area in AREA_COLUMNS)
    return rows.withColumns({area: impute_area(area) for area in AREA_COLUMNS}).drop(
        *estimate_columns
    )


def _unpivot_areas(rows: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Unpivot to one row per listing and area column, dropping listings with no property type.

    Each row has the ``column_name``, observed area (``known``) and predicted log area (``target``).
    """
    stack_args = ", ".join(
        f"'{area}', {area}, estimated_{area}" for area in AREA_COLUMNS
    )
    stack_expr = (
        f"stack({len(AREA_COLUMNS)}, {stack_args}) AS (column_name, known, target)"
    )
    return drop_incomplete(rows, [TYPE]).selectExpr(
        *passthrough_columns, TYPE, stack_expr
    )
