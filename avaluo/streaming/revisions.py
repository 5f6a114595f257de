"""Streaming jobs in which a listing's latest version replaces its earlier ones.

Each job processes all available events and returns its output table. Rerunning with the same
``out_dir`` resumes from the checkpoint, unless the training listings have changed. Events are ordered
by version, not arrival, so duplicates, late events and batch sizes do not affect the result.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from avaluo.models.trees import ModelSize
from avaluo.operators.encoders import LEVEL_KEYS, label_totals
from avaluo.operators.lookup import Lookup, create_local_dataframe
from avaluo.operators.relational import drop_rows, union_all
from avaluo.plans import presets, recipes
from avaluo.plans.tree_valuation import build_boosting_recipe
from avaluo.schema import (
    CATEGORICAL_COLUMNS,
    FEED_EVENT_SCHEMA,
    ID,
    LISTING_SCHEMA,
    PRICE,
)
from avaluo.sources.outputs import Outputs
from avaluo.sources.storage import materialize
from avaluo.sources.tables import read_training_listings
from avaluo.streaming.feed import (
    DEFAULT_NUM_BATCHES,
    VERSION_COLUMNS,
    for_each_batch,
    read_feed,
)
from avaluo.streaming.tables import KeyedTable, BatchTableStore, latest


def _is_priced() -> Column:
    return col(PRICE) > 0


def _with_initial_version(train_df: DataFrame) -> DataFrame:
    """Add null version columns to the training listings so that any event supersedes them."""
    null_versions = {
        name: lit(None).cast(FEED_EVENT_SCHEMA[name].dataType)
        for name in VERSION_COLUMNS
    }
    return train_df.withColumns(null_versions)


def stream_value_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: ModelSize = presets.QUICK_SIZE,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Score new and revised listings and upsert the latest prediction for each into ``valuations``.

    The boosted model is fitted once, on the training listings, and reloaded from ``model``.
    """
    outputs = Outputs(spark, out_dir)
    train_df = read_training_listings(spark, data_dir)
    outputs.depend_on(data_dir, "listings_train", size=size)
    model = outputs.fitted_once("model", build_boosting_recipe(size), train_df)
    events = read_feed(data_dir, outputs, batches).drop(PRICE)
    predictions = model.transform(events).select(ID, *VERSION_COLUMNS, "target")
    empty_df = create_local_dataframe(spark, [], predictions.schema)
    valuations = KeyedTable(
        empty_df, outputs.path("valuations"), [ID], VERSION_COLUMNS, train_df.count()
    )
    for_each_batch(predictions, valuations.merge, outputs)
    return valuations.read().select(ID, "event_id", "target")


def upsert_listing_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Upsert the feed into ``listings``, a stored copy of the training table used for retraining.

    Events without a positive price are written to ``quarantine`` instead. The ``change`` column
    indicates whether a listing was ``kept``, ``updated`` or ``inserted``.
    """
    outputs = Outputs(spark, out_dir)
    train_df = read_training_listings(spark, data_dir)
    outputs.depend_on(data_dir, "listings_train")
    listings_table = KeyedTable(
        _with_initial_version(train_df),
        outputs.path("listings"),
        [ID],
        VERSION_COLUMNS,
        train_df.count(),
    )
    quarantine = BatchTableStore(spark, outputs.path("quarantine"))

    def merge_batch(events: DataFrame, batch_number: int) -> None:
        quarantine.write(batch_number, lambda: drop_rows(events, _is_priced()))
        listings_table.merge(events.filter(_is_priced()), batch_number)

    for_each_batch(read_feed(data_dir, outputs, batches), merge_batch, outputs)

    change_type = when(isnull("event_id"), "kept").when(col("is_initial"), "updated")
    merged_df = listings_table.read().withColumn(
        "change", change_type.otherwise("inserted")
    )
    return merged_df.select(*LISTING_SCHEMA.names, "event_id", "change")


def _aggregate_price_totals(df: DataFrame, sign: int = 1) -> DataFrame:
    """Count rows and sum prices per category value, using decimals so retractions are exact."""
    decimal_df = df.withColumn(PRICE, col(PRICE).cast("decimal(38, 10)"))
    totals = label_totals(decimal_df, CATEGORICAL_COLUMNS, PRICE)
    return (
        totals
        if sign > 0
        else totals.selectExpr(*LEVEL_KEYS, "-n_rows AS n_rows", "-total AS total")
    )


def _compute_target_encoding(totals: DataFrame) -> DataFrame:
    return (
        recipes.build_price_encoder()
        .from_totals(Lookup.of(totals, LEVEL_KEYS))
        .levels.table
    )


def stream_target_encoding(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Incrementally update the target ``encoder`` as listings arrive or change price or category.

    Each batch retracts the superseded versions from the stored totals and adds the new ones.
    """
    outputs = Outputs(spark, out_dir)
    columns = [ID, *CATEGORICAL_COLUMNS, PRICE, *VERSION_COLUMNS]
    train_df = _with_initial_version(read_training_listings(spark, data_dir)).select(
        *columns
    )
    outputs.depend_on(data_dir, "listings_train")
    listings_table = KeyedTable(
        train_df, outputs.path("listings"), [ID], VERSION_COLUMNS, train_df.count()
    )
    encoder_store = BatchTableStore(spark, outputs.path("encoder"))
    encoder_store.write(
        0,
        lambda: _compute_target_encoding(
            _aggregate_price_totals(listings_table.read(before=1))
        ),
    )

    def compute_updated_encoding(events: DataFrame, batch_number: int) -> DataFrame:
        previous_df = materialize(
            listings_table.lookup(events, before=batch_number).select(*columns)
        )
        latest_df = latest(previous_df.unionByName(events), [ID], VERSION_COLUMNS)
        partial_totals = [
            encoder_store.last(before=batch_number),
            _aggregate_price_totals(previous_df, -1),
            _aggregate_price_totals(latest_df),
        ]
        totals = (
            union_all(partial_totals)
            .groupBy(*LEVEL_KEYS)
            .agg(F.sum("n_rows").alias("n_rows"), F.sum("total").alias("total"))
        )
        return _compute_target_encoding(totals.filter("n_rows > 0"))

    def merge_batch(events: DataFrame, batch_number: int) -> None:
        encoder_store.write(
            batch_number, lambda: compute_updated_encoding(events, batch_number)
        )
        listings_table.merge(events, batch_number)

    feed_df = (
        read_feed(data_dir, outputs, batches).filter(_is_priced()).select(*columns)
    )
    for_each_batch(feed_df, merge_batch, outputs)
    return (
        encoder_store.last()
        .filter(isnotnull("value"))
        .select(*LEVEL_KEYS, "n_rows", "encoded")
    )
