"""Preprocessing recipes for listing analysis and modeling.

Each builder returns a ``Recipe``. Once fitted on training listings, its ``training_rows`` are the
cleaned training table, and its ``transform`` prepares listings for scoring without dropping rows.
The order of the steps affects the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, log1p, try_add, year

from avaluo.functions.dates import date_parts, epoch_nanos, rebase_age, year_month
from avaluo.functions.numbers import bucketize, restore_price, total, unit_price
from avaluo.functions.text import category_terms
from avaluo.operators.cleaning import (
    cast_features,
    drop_incomplete,
    exclude_categories,
    fill_by_rule,
    fill_constant,
    fill_from_column,
    log_transform,
    raise_to,
)
from avaluo.operators.encoders import BinaryEncoder, TargetEncoder
from avaluo.operators.fences import OutlierFilter
from avaluo.operators.imputers import (
    MeanImputer,
    ModeImputer,
    NullRateImputer,
    GroupPresenceFlagger,
)
from avaluo.operators.relational import keep_rows, select_features
from avaluo.operators.scaling import SkewLogTransformer
from avaluo.operators.stages import (
    Recipe,
    ParallelEstimators,
    CheckpointMarker,
    step,
    make_training_stage,
)
from avaluo.schema import (
    ADDRESS,
    AGE,
    AMENITY_COLUMNS,
    AREA_COLUMNS,
    BATHROOMS,
    CATEGORICAL_COLUMNS,
    CITY,
    COORDINATE_COLUMNS,
    COVERED_AREA,
    DATE,
    DESCRIPTION,
    FLAG_COLUMNS,
    GARAGES,
    MEASURE_COLUMNS,
    PRICE,
    ROOMS,
    NEARBY_FACILITY_COLUMNS,
    TITLE,
    TOTAL_AREA,
    TYPE,
    ZONE,
)

# Business rules of the listings market.
BASE_YEAR = 2016
PESOS_PER_DOLLAR = 19.54
GENERIC_LAND_TYPE = "Terreno"
LAND_TYPES = ("Terreno", "Terreno comercial", "Lote")
TYPES_EXCLUDED_FROM_TRAINING = ("Garage", "Hospedaje")
AGE_CLASS_LIMITS = (20, 40, 60)
AGE_BAND_STARTS = (10, 40)
UNBUILT_NULL_RATE_THRESHOLD = 0.4

# Derived columns.
AREA = "metros"
PRICE_PER_TOTAL_AREA = "precio_m2"
PRICE_PER_AREA = "precio_mt2"
LOG_PRICE = "logprecio"
LOG_PRICE_PER_AREA = "logpreciomt2"

# Feature columns produced by each recipe.
CATEGORY_BIT_PATTERNS = tuple(f"{name}_bit_*" for name in CATEGORICAL_COLUMNS)
STANDARD_NUMERIC_FEATURES = (
    *MEASURE_COLUMNS,
    *FLAG_COLUMNS,
    "extras",
    "dia",
    "mes",
    "anio",
)
STANDARD_FEATURES = (*CATEGORICAL_COLUMNS, *STANDARD_NUMERIC_FEATURES)
COMPACT_FEATURES = (
    *CATEGORICAL_COLUMNS,
    AGE,
    ROOMS,
    BATHROOMS,
    *AREA_COLUMNS,
    *NEARBY_FACILITY_COLUMNS,
    "extras",
    "anio",
)
REBASED_NUMERIC_FEATURES = (
    *MEASURE_COLUMNS,
    ZONE,
    *FLAG_COLUMNS,
    "anio",
    "habitable",
    AREA,
)
REBASED_FEATURES = (*CATEGORICAL_COLUMNS, *REBASED_NUMERIC_FEATURES)
LOG_FEATURES = (*CATEGORY_BIT_PATTERNS, *MEASURE_COLUMNS, *FLAG_COLUMNS, ZONE, AREA)
LINEAR_FEATURES = (*MEASURE_COLUMNS, *FLAG_COLUMNS)

TEXT_COLUMNS = (TITLE, DESCRIPTION, ADDRESS)


def with_price_per_total_area(rows: DataFrame) -> DataFrame:
    """Add price divided by total area, falling back to covered area when total area is null."""
    area = coalesce(TOTAL_AREA, COVERED_AREA)
    return rows.withColumn(PRICE_PER_TOTAL_AREA, unit_price(PRICE, area))


def with_area(rows: DataFrame, absolute: bool = False) -> DataFrame:
    """Add the sum of covered and total area."""
    return rows.withColumn(
        AREA, F.abs(total(AREA_COLUMNS)) if absolute else total(AREA_COLUMNS)
    )


def with_price_per_area(rows: DataFrame) -> DataFrame:
    """Add price divided by the sum of covered and total area."""
    return rows.withColumn(PRICE_PER_AREA, unit_price(PRICE, AREA))


def with_log_labels(rows: DataFrame) -> DataFrame:
    """Add log1p labels for price and price per area, so that errors are relative."""
    return rows.withColumns(
        {LOG_PRICE: log1p(PRICE), LOG_PRICE_PER_AREA: log1p(unit_price(PRICE, AREA))}
    )


def with_restored_prices(
    rows: DataFrame, columns: tuple[str, ...] = ("target",)
) -> DataFrame:
    """Convert predictions of log price per area back to prices."""
    return rows.withColumns({name: restore_price(AREA, name) for name in columns})


def with_extras(rows: DataFrame) -> DataFrame:
    """Add the combined count of garages and amenities."""
    return rows.withColumn("extras", try_add(GARAGES, total(AMENITY_COLUMNS)))


def with_calendar(rows: DataFrame) -> DataFrame:
    """Add the day, month and year of publication."""
    return rows.withColumns(dict(zip(("dia", "mes", "anio"), date_parts(DATE))))


def with_year_month(rows: DataFrame) -> DataFrame:
    """Add the publication year and month as a single numeric column."""
    return rows.withColumn("anio_mes", year_month(DATE))


def with_epoch_date(rows: DataFrame) -> DataFrame:
    """Convert the publication date to epoch nanoseconds."""
    return rows.withColumn(DATE, epoch_nanos(DATE))


def with_rebased_age(rows: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Rebase ages to ``base_year`` for comparison across years, and add the publication year."""
    return rows.withColumns({AGE: rebase_age(AGE, DATE, base_year), "anio": year(DATE)})


def with_age_class(rows: DataFrame) -> DataFrame:
    """Bucketize age into classes 1 to 4."""
    return rows.withColumn(AGE, bucketize(AGE, AGE_CLASS_LIMITS))


def with_age_band(rows: DataFrame) -> DataFrame:
    """Add the building's age band: new (1), established (2) or old (3)."""
    return rows.withColumn("age_band", bucketize(AGE, AGE_BAND_STARTS, closed="left"))


def with_category_terms(rows: DataFrame, with_null: bool = False) -> DataFrame:
    """Collect the categorical values into ``terms``, which models one-hot encode."""
    return rows.withColumn("terms", category_terms(CATEGORICAL_COLUMNS, with_null))


def build_price_encoder() -> TargetEncoder:
    """Build a target encoder that replaces each category with its smoothed mean price."""
    return TargetEncoder(CATEGORICAL_COLUMNS, PRICE)


def build_imputation_recipe() -> Recipe:
    """Impute missing measures, using modes by property type and, where possible, city."""
    return Recipe(
        [
            step(fill_from_column, sources={TOTAL_AREA: COVERED_AREA}),
            ModeImputer([BATHROOMS, ROOMS, GARAGES], by=[TYPE, CITY]),
            ModeImputer([BATHROOMS, ROOMS], by=[TYPE]),
            step(fill_constant, columns=MEASURE_COLUMNS),
        ]
    )


def fills() -> Recipe:
    """Impute all missing categories and measures, fitting only on rows with no null categories."""
    drop_null_categories = make_training_stage(
        drop_incomplete, columns=CATEGORICAL_COLUMNS
    )
    return Recipe(
        [
            drop_null_categories,
            ParallelEstimators(
                [ModeImputer(CATEGORICAL_COLUMNS), build_imputation_recipe()]
            ),
        ]
    )


def build_outlier_filter_recipe() -> Recipe:
    """Drop training rows that have no area or are unit-price outliers for their property type."""
    return Recipe(
        [
            make_training_stage(with_price_per_total_area),
            OutlierFilter(PRICE_PER_TOTAL_AREA, by=[TYPE]),
            make_training_stage(select_features, drop=[PRICE_PER_TOTAL_AREA]),
        ]
    )


def standard() -> Recipe:
    """Impute nulls, drop unit-price outliers by type, correct areas and derive features."""
    drop_null_categories = make_training_stage(
        drop_incomplete, columns=CATEGORICAL_COLUMNS
    )
    return Recipe(
        [
            drop_null_categories,
            ParallelEstimators([build_outlier_filter_recipe(), fills()]),
        ]
    ).then(
        step(raise_to, column=TOTAL_AREA, floor=COVERED_AREA),
        step(cast_features, columns=MEASURE_COLUMNS),
        step(with_extras),
        step(with_calendar),
        step(select_features, drop=[*TEXT_COLUMNS, ZONE, *COORDINATE_COLUMNS, DATE]),
    )


def compact() -> Recipe:
    """Extend the standard recipe by bucketizing age and dropping the least predictive features."""
    return standard().then(
        step(with_age_class),
        step(select_features, drop=[GARAGES, *AMENITY_COLUMNS, "dia", "mes"]),
    )


def _build_age_and_area_recipe() -> Recipe:
    """Rebase ages, impute areas by per-type null rate and add price per area to training rows."""
    return Recipe(
        [
            step(with_rebased_age),
            NullRateImputer(
                COVERED_AREA, TOTAL_AREA, by=[TYPE], share=UNBUILT_NULL_RATE_THRESHOLD
            ),
            step(fill_constant, columns=AREA_COLUMNS),
            step(with_area),
            make_training_stage(with_price_per_area),
        ]
    )


def rebased() -> Recipe:
    """Rebase ages, impute areas by per-type null rate, flag habitable types and keep the zone."""
    outlier_recipe = _build_age_and_area_recipe().then(
        make_training_stage(
            exclude_categories, category=TYPE, excluded=TYPES_EXCLUDED_FROM_TRAINING
        ),
        OutlierFilter(PRICE_PER_AREA, by=[TYPE]),
    )
    habitable_flagger = GroupPresenceFlagger(
        [BATHROOMS, ROOMS], by=[TYPE], output="habitable"
    )
    return Recipe(
        [
            step(select_features, drop=[*TEXT_COLUMNS, *COORDINATE_COLUMNS]),
            ParallelEstimators([outlier_recipe, habitable_flagger]),
            step(fill_constant, columns=MEASURE_COLUMNS),
            step(select_features, drop=[DATE]),
        ]
    )


def build_unit_price_recipe() -> Recipe:
    """Prepare ages and areas as in ``rebased``, leaving other nulls for the model to impute."""
    return _build_age_and_area_recipe().then(
        step(select_features, drop=[*TEXT_COLUMNS, ZONE, *COORDINATE_COLUMNS, DATE]),
        make_training_stage(keep_rows, condition=f"{AREA} > 0"),
        OutlierFilter(PRICE_PER_AREA, by=[TYPE]),
    )


def build_linear_features_recipe() -> Recipe:
    """Log-transform skewed features, mean-impute nulls and add category terms for linear models."""
    return build_unit_price_recipe().then(
        make_training_stage(with_log_labels),
        CheckpointMarker(),
        SkewLogTransformer(LINEAR_FEATURES),
        MeanImputer(LINEAR_FEATURES),
        step(with_category_terms),
    )


def build_land_rules_recipe() -> Recipe:
    """For land, zero building measures if covered area is null; zero-fill if total area is null."""
    is_unbuilt_land = f"{TYPE} = '{GENERIC_LAND_TYPE}' AND {COVERED_AREA} IS NULL"
    is_land_without_total_area = (
        f"{TYPE} = '{GENERIC_LAND_TYPE}' AND {TOTAL_AREA} IS NULL"
    )
    building_columns = [AGE, ROOMS, GARAGES, BATHROOMS]
    return Recipe(
        [
            step(
                fill_by_rule,
                condition=is_unbuilt_land,
                columns=[*building_columns, COVERED_AREA],
                overwrite=True,
            ),
            step(
                fill_by_rule,
                condition=is_land_without_total_area,
                columns=[*building_columns, TOTAL_AREA],
            ),
        ]
    )


def build_log_label_recipe(log_areas: bool = True) -> Recipe:
    """Apply the land rules, add the log price per area label and drop its outliers.

    With ``log_areas``, ``metros`` is a sum of logarithms rather than of square metres. Converting a
    prediction back to a price multiplies by that same sum.
    """
    return build_land_rules_recipe().then(
        make_training_stage(drop_incomplete, columns=[TYPE]),
        step(log_transform, columns=AREA_COLUMNS if log_areas else ()),
        step(fill_constant, columns=[ROOMS, GARAGES, BATHROOMS, *AREA_COLUMNS]),
        step(with_area, absolute=True),
        make_training_stage(with_log_labels),
        OutlierFilter(LOG_PRICE_PER_AREA, keep_missing=True),
    )


def logged(log_areas: bool = True) -> Recipe:
    """Extend ``build_log_label_recipe`` with an epoch date and binary-encoded categories.

    The encoder is fitted on data that still includes the outliers.
    """
    return Recipe(
        [
            make_training_stage(drop_incomplete, columns=[TYPE]),
            ParallelEstimators(
                [build_log_label_recipe(log_areas), BinaryEncoder(CATEGORICAL_COLUMNS)]
            ),
            step(with_epoch_date),
            step(select_features, drop=[DESCRIPTION, ADDRESS, *CATEGORICAL_COLUMNS]),
        ]
    )
