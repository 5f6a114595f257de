"""Jobs that price or classify listings using k-nearest neighbours (k-NN).

Neighbours are ranked by Euclidean distance, with features standardized on the reference set.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number

from avaluo.models.neighbours import nearest, predict, predictions_by_k
from avaluo.operators import metrics
from avaluo.operators.cleaning import drop_incomplete, fill_constant, fill_from_column
from avaluo.operators.encoders import LabelEncoder
from avaluo.operators.imputers import MeanImputer, ModeImputer
from avaluo.operators.lookup import Lookup
from avaluo.operators.relational import join_features, top_k
from avaluo.operators.scaling import Standardizer
from avaluo.operators.splits import holdout_split
from avaluo.operators.stages import (
    Recipe,
    ParallelEstimators,
    step,
    make_training_stage,
)
from avaluo.plans import presets, recipes
from avaluo.plans.recipes import REBASED_NUMERIC_FEATURES
from avaluo.schema import (
    CATEGORICAL_COLUMNS,
    COVERED_AREA,
    FLAG_COLUMNS,
    ID,
    MEASURE_COLUMNS,
    PRICE,
    TOTAL_AREA,
    TYPE,
    ZONE,
)
from avaluo.sources.outputs import Outputs
from avaluo.sources.storage import materialize
from avaluo.sources.tables import listings, read_training_listings

ENCODED_FEATURES = (*CATEGORICAL_COLUMNS, *MEASURE_COLUMNS, ZONE, "anio", *FLAG_COLUMNS)
MOST_COMMON_TYPE = "Casa"
MAX_K = 9


def _build_encoding_recipe() -> Recipe:
    """Build a recipe that maps all listings to one feature space with label-encoded categories.

    Listings with a null zone are dropped from the training output.
    """
    zone_recipe = Recipe(
        [make_training_stage(drop_incomplete, columns=[ZONE]), MeanImputer([ZONE])]
    )
    return Recipe(
        [
            ParallelEstimators([LabelEncoder(CATEGORICAL_COLUMNS), zone_recipe]),
            step(fill_from_column, sources={TOTAL_AREA: COVERED_AREA}),
            step(fill_constant, columns=MEASURE_COLUMNS),
            step(recipes.with_calendar),
        ]
    )


def _typed() -> Recipe:
    """Extend the rebased recipe to ensure a non-null type and zone, for per-type searches."""
    return recipes.rebased().then(
        make_training_stage(drop_incomplete, columns=[TYPE]),
        step(fill_constant, columns=[TYPE], value=MOST_COMMON_TYPE),
        ModeImputer([ZONE]),
        step(fill_constant, columns=[ZONE]),
    )


def _find_labelled_neighbours(
    reference_df: DataFrame,
    query_df: DataFrame,
    features: Sequence[str],
    label: str,
    k: int,
    by: Sequence[str] = (),
    **accuracy: float,
) -> DataFrame:
    """Find each query row's nearest neighbours, with query and neighbour labels where present."""
    scaler = Standardizer(features, by).fit(reference_df)
    selected_columns = (ID, *by, *features, label)
    scaled_dfs = [
        scaler.transform(
            df.select(*(name for name in selected_columns if name in df.columns))
        )
        for df in (reference_df, query_df)
    ]
    return nearest(*scaled_dfs, features, k, ID, by, **accuracy)


def _find_comparables(
    train: DataFrame, test: DataFrame, k: int, **accuracy: float
) -> DataFrame:
    fitted_recipe = _build_encoding_recipe().fit(train)
    reference_df = fitted_recipe.training_rows(train)
    query_df = fitted_recipe.transform(test)
    return _find_labelled_neighbours(
        reference_df, query_df, ENCODED_FEATURES, PRICE, k, **accuracy
    )


def _flag_best_k(scores: DataFrame, error_col: str, largest_k: int) -> DataFrame:
    ranked_df = top_k(scores, [error_col, "k"], largest_k)
    return ranked_df.withColumn("best", col("rank") == 1).drop("rank")


def value_with_neighbours(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each scoring listing's price by a vote of its two nearest training listings.

    If the two prices differ, the tie is broken in favour of the lower one.
    """
    outputs, (train, test) = Outputs(spark, out_dir), listings(spark, data_dir)
    neighbour_pairs = (
        _find_comparables(train, test, k=2)
        .groupBy(ID)
        .agg(
            expr("max(neighbour_id) FILTER (WHERE rank = 1) AS first_id"),
            expr("max(neighbour_id) FILTER (WHERE rank = 2) AS second_id"),
            F.min(f"neighbour_{PRICE}").alias("target"),
        )
    )
    prices = outputs.table(
        "prices", join_features(test.select(ID), neighbour_pairs, ID)
    )
    outputs.predictions(prices)
    return prices


def approx_comparables(
    spark: SparkSession,
    data_dir: str,
    count: int = 9,
    reach: float = 0.6,
    recall: float = 0.93,
) -> DataFrame:
    """Find comparable training listings for each scoring listing using approximate k-NN.

    This is cheaper than an exact search. Returned distances are exact, and any missed listing is
    at least ``reach`` times as far away as the farthest one returned. ``reach`` is increased until
    the target ``recall`` is met on a sample of the listings.
    """
    comparables = _find_comparables(
        *listings(spark, data_dir), count, reach=reach, recall=recall
    )
    return comparables.selectExpr(
        ID,
        "rank",
        "neighbour_id AS comparable_id",
        "distance",
        f"neighbour_{PRICE} AS {PRICE}",
    )


def neighbour_k_sweep(
    spark: SparkSession, data_dir: str, largest_k: int = MAX_K
) -> DataFrame:
    """Compute the holdout price error for each k from 2 to ``largest_k`` and flag the best."""
    splits = holdout_split(
        _build_encoding_recipe().prepare(read_training_listings(spark, data_dir)),
        ID,
        presets.HOLDOUT_20_PERCENT,
    )
    predictions = predictions_by_k(
        _find_labelled_neighbours(*splits, ENCODED_FEATURES, PRICE, largest_k), PRICE
    )
    scores = metrics.compute_regression_metrics(
        predictions.filter("k >= 2"), PRICE, "prediction", by=["k"]
    )
    holdout_scores = scores.selectExpr("k", "n_rows AS n_holdout", "rmsle", "miss_rate")
    return _flag_best_k(holdout_scores, "rmsle", largest_k)


def _sweep_by_type(df: DataFrame) -> DataFrame:
    splits = holdout_split(df, ID, presets.HOLDOUT_20_PERCENT)
    neighbours = _find_labelled_neighbours(
        *splits, REBASED_NUMERIC_FEATURES, PRICE, MAX_K, by=[TYPE]
    )
    predictions = predictions_by_k(neighbours, PRICE)
    scores = metrics.compute_regression_metrics(
        predictions, PRICE, "prediction", by=[TYPE, "k"]
    )
    rank = row_number().over(Window.partitionBy(TYPE).orderBy(F.round("rmsle", 9), "k"))
    holdout_scores = scores.selectExpr(TYPE, "k", "n_rows AS n_holdout", "rmsle")
    return holdout_scores.withColumn("best", rank == 1)


def neighbour_k_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the number of neighbours separately for each property type."""
    return _sweep_by_type(
        materialize(_typed().prepare(read_training_listings(spark, data_dir)))
    )


def value_with_type_neighbours(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each listing's price from neighbours of the same type, using that type's best k.

    Listings whose type has no training rows get no price.
    """
    outputs, (train, test) = Outputs(spark, out_dir), listings(spark, data_dir)
    fitted_recipe = _typed().fit(train)
    reference_df = materialize(fitted_recipe.training_rows(train))
    query_df = fitted_recipe.transform(test)
    best_k_by_type = Lookup.of(
        _sweep_by_type(reference_df).filter("best").selectExpr(TYPE, "k AS _k"), [TYPE]
    )
    # Search cost grows with k, so cap it at the largest k selected for any type.
    max_best_k = best_k_by_type.table.agg(F.max("_k")).first()[0] or 1
    neighbours = _find_labelled_neighbours(
        reference_df, query_df, REBASED_NUMERIC_FEATURES, PRICE, max_best_k, by=[TYPE]
    )
    predictions = best_k_by_type.join(predictions_by_k(neighbours, PRICE)).filter(
        "k = coalesce(_k, 1)"
    )
    prices = outputs.table(
        "prices", predictions.selectExpr(ID, TYPE, "k", "prediction AS target")
    )
    outputs.predictions(prices)
    return prices


def _find_type_neighbours(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    df = fill_constant(
        drop_incomplete(read_training_listings(spark, data_dir), [TYPE]),
        MEASURE_COLUMNS,
    )
    return _find_labelled_neighbours(
        *holdout_split(df, ID, presets.HOLDOUT_20_PERCENT), MEASURE_COLUMNS, TYPE, k
    )


def neighbour_confusion_matrix(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Predict holdout property types from the measure columns and return the confusion matrix."""
    predictions = predict(_find_type_neighbours(spark, data_dir, k), TYPE)
    return metrics.confusion_matrix(predictions, TYPE, "prediction")


def neighbour_class_report(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Compute the k-NN classifier's precision, recall and F1 for each property type."""
    predictions = predict(_find_type_neighbours(spark, data_dir, k), TYPE)
    return metrics.classification_report(
        predictions, TYPE, "prediction"
    ).withColumnRenamed("class", TYPE)


def neighbour_class_k_sweep(
    spark: SparkSession, data_dir: str, largest_k: int = 39
) -> DataFrame:
    """Compute the k-NN property type classifier's error rate for each k up to ``largest_k``."""
    predictions = predictions_by_k(
        _find_type_neighbours(spark, data_dir, largest_k), TYPE
    )
    errors = metrics.error_rates(predictions, TYPE, "prediction", by=["k"])
    return _flag_best_k(errors, "n_wrong", largest_k)
