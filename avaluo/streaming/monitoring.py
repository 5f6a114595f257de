"""Streaming jobs that treat every version of a listing as a separate event.

Each job processes all available events and returns its output table. Rerunning with the same
``out_dir`` resumes from the checkpoint. Events are deduplicated by event id. Late events are always
accepted, so there is no watermark and the ids stay in Spark's state store indefinitely.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, isnull, when

from avaluo.functions.dates import year_month
from avaluo.operators.fences import OutlierFilter
from avaluo.operators.lookup import create_local_dataframe
from avaluo.plans import recipes
from avaluo.plans.recipes import PRICE_PER_TOTAL_AREA
from avaluo.schema import (
    CATEGORICAL_COLUMNS,
    COVERED_AREA,
    ID,
    MEASURE_COLUMNS,
    PRICE,
    STATE,
    TOTAL_AREA,
    TYPE,
)
from avaluo.sources.outputs import Outputs
from avaluo.sources.storage import materialize
from avaluo.sources.tables import read_training_listings
from avaluo.streaming.feed import (
    DEFAULT_NUM_BATCHES,
    append_to_table,
    for_each_batch,
    read_feed,
)
from avaluo.streaming.tables import KeyedTable


def stream_fill_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Impute nulls in incoming listings with the training modes and append to ``filled``."""
    outputs = Outputs(spark, out_dir)
    outputs.depend_on(data_dir, "listings_train")
    imputer = outputs.fitted_once(
        "fills", recipes.fills(), read_training_listings(spark, data_dir)
    )
    events = read_feed(data_dir, outputs, batches).select(
        "event_id", ID, *CATEGORICAL_COLUMNS, *MEASURE_COLUMNS
    )
    return append_to_table(
        imputer.transform(events.dropDuplicates(["event_id"])), "filled", outputs
    )


def stream_price_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Append incoming listings whose unit price is missing or an outlier to ``alerts``.

    Outlier fences are fitted per property type on the training listings; the feed never updates them.
    """
    outputs = Outputs(spark, out_dir)
    outputs.depend_on(data_dir, "listings_train")
    train_df = recipes.with_price_per_total_area(
        read_training_listings(spark, data_dir)
    )
    outlier_model = outputs.fitted_once(
        "fences", OutlierFilter(PRICE_PER_TOTAL_AREA, by=[TYPE]), train_df
    )
    classified_df = outlier_model.judge(
        recipes.with_price_per_total_area(read_feed(data_dir, outputs, batches))
    )
    alerts = classified_df.filter("verdict != 'inside'").selectExpr(
        *("event_id", ID, TYPE, f"{PRICE_PER_TOTAL_AREA} AS unit_price"),
        *("lower_fence", "upper_fence", "verdict AS reason"),
    )
    return append_to_table(alerts.dropDuplicates(["event_id"]), "alerts", outputs)


def stream_monthly_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Maintain event counts, mean prices and missing-area counts by month and state in ``monthly``."""
    outputs = Outputs(spark, out_dir)
    group_keys = ["anio_mes", STATE]
    monthly_df = (
        read_feed(data_dir, outputs, batches)
        .filter(isnotnull(STATE))
        .select(
            "event_id",
            year_month("sent_at").alias("anio_mes"),
            STATE,
            when(col(PRICE) > 0, col(PRICE)).alias(PRICE),
            (isnull(COVERED_AREA) | isnull(TOTAL_AREA)).alias("lacks_area"),
        )
        .dropDuplicates(["event_id"])
        .groupBy(*group_keys)
        .agg(
            count("*").alias("n_events"),
            count(PRICE).alias("n_priced"),
            avg(PRICE).alias("mean_price"),
            count_if("lacks_area").alias("n_missing_area"),
        )
    )
    # The event count increases monotonically, so it can serve as the version column.
    empty_df = create_local_dataframe(spark, [], monthly_df.schema)
    table = KeyedTable(
        empty_df, outputs.path("monthly"), group_keys, version=["n_events"]
    )
    # Spark's state advances only if the batch is computed, so materialize it even on a replay.
    for_each_batch(
        monthly_df,
        lambda batch_df, batch_number: table.merge(materialize(batch_df), batch_number),
        outputs,
    )
    return table.read().select(*monthly_df.columns)
