"""Jobs that import and export listings as CSV."""

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, max_by, struct, when

from avaluo.operators.lookup import create_local_dataframe
from avaluo.operators.relational import (
    ensure_min_partitions,
    union_with_tag,
    filter_by_tag,
)
from avaluo.schema import (
    ID,
    LISTING_SCHEMA,
    PRICE,
    STOP_WORD_SCHEMA,
    UNPRICED_LISTING_SCHEMA,
)
from avaluo.sources import tables
from avaluo.sources.csv_files import read_typed_csv, write_csv
from avaluo.sources.csv_records import (
    infer_types,
    is_priced_file,
    parse_listings,
    read_records,
)
from avaluo.sources.outputs import Outputs
from avaluo.sources.storage import exists


def ingest_listings_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load exported CSV records into typed tables and quarantine invalid records.

    Writes the train and test tables, and ``quarantine`` with the raw text and status of each
    invalid record. Returns every record's status and parsed values. Duplicate ids are retained;
    use ``import_listing_exports`` to build tables for model training.
    """
    out = Outputs(spark, out_dir)
    is_valid = col("status") == "ok"
    parsed = parse_listings(
        ensure_min_partitions(tables.read_csv_records(spark, data_dir))
    )
    records = out.table(
        "records", parsed.withColumn("csv_text", when(~is_valid, col("csv_text")))
    )

    is_valid_train = is_valid & is_priced_file()
    is_valid_test = is_valid & ~is_priced_file()
    out.table(
        "listings_train.parquet",
        records.filter(is_valid_train).select(*LISTING_SCHEMA.names),
    )
    out.table(
        "listings_test.parquet",
        records.filter(is_valid_test).select(*UNPRICED_LISTING_SCHEMA.names),
    )
    out.table("quarantine", records.filter(~is_valid).drop(*LISTING_SCHEMA.names))
    return records.drop("csv_text")


def read_exported_records(
    spark: SparkSession, data_dir: str, files: str | Sequence[str] | None
) -> DataFrame:
    """Read CSV records from ``files`` if given, otherwise from ``listing_csv`` in ``data_dir``."""
    return ensure_min_partitions(
        read_records(spark, files)
        if files
        else tables.read_csv_records(spark, data_dir)
    )


def validate_and_deduplicate_listings(records: DataFrame, out: Outputs) -> DataFrame:
    """Return the last valid record per ``split`` and id, with the valid count in ``n_records``.

    Malformed records and training records without a positive price are written to ``quarantine``
    with a ``reason``. Duplicate ids are reported along with the id of the retained record.
    """
    reason = when(col("status") != "ok", col("status")).when(
        col(PRICE) <= 0, "bad_price"
    )
    is_rejected = isnotnull("reason")
    validated = parse_listings(records).withColumn("reason", reason).drop("status")
    rejected_text = when(is_rejected, col("csv_text"))
    validated = out.table("records", validated.withColumn("csv_text", rejected_text))
    out.table("quarantine", validated.filter(is_rejected).drop(*LISTING_SCHEMA.names))

    value_columns = [name for name in LISTING_SCHEMA.names if name != ID]
    split = when(is_priced_file(), "train").otherwise("test").alias("split")
    deduplicated = (
        validated.filter(~is_rejected)
        .groupBy(split, ID)
        .agg(
            F.max("record_id").alias("record_id"),
            count("*").alias("n_records"),
            max_by(struct(*value_columns), "record_id").alias("listing"),
        )
    )
    accepted = out.table(
        "accepted", deduplicated.select("*", "listing.*").drop("listing")
    )
    out.report("repeated_ids", accepted.filter("n_records > 1").drop(*value_columns))
    return accepted


def import_listing_exports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: str | Sequence[str] | None = None,
) -> DataFrame:
    """Import CSV exports into a data directory for the modelling jobs, with one row per listing.

    ``files`` are paths or glob patterns of whole CSV files with columns in listing schema order;
    files whose name starts with ``train`` have a trailing price column. If ``files`` is omitted,
    records are read from ``listing_csv``. Stop words are read from ``data_dir``, falling back to
    Spark's default Spanish list.
    """
    out = Outputs(spark, out_dir)
    accepted = validate_and_deduplicate_listings(
        read_exported_records(spark, data_dir, files), out
    )
    out.table(
        "listings_train.parquet",
        filter_by_tag(accepted, "train").select(*LISTING_SCHEMA.names),
    )
    out.table(
        "listings_test.parquet",
        filter_by_tag(accepted, "test").select(*UNPRICED_LISTING_SCHEMA.names),
    )
    if exists(spark, tables.table_path(data_dir, "stop_words")):
        stop_words = tables.stop_words(spark, data_dir)
    else:
        stop_words = create_local_dataframe(
            spark,
            zip(StopWordsRemover.loadDefaultStopWords("spanish")),
            STOP_WORD_SCHEMA,
        )
    out.table("stop_words.parquet", stop_words.distinct())
    return accepted


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each exported CSV file, for exports that come without a schema."""
    return infer_types(ensure_min_partitions(tables.read_csv_records(spark, data_dir)))


def export_listings_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the train and test listings as CSV for tools that cannot read Parquet.

    Writes ``train.csv`` and ``test.csv``, then reads them back and returns their union.
    """
    out = Outputs(spark, out_dir)
    exported = {}
    for split, df in zip(("train", "test"), tables.listings(spark, data_dir)):
        write_csv(df, out.path(f"{split}.csv"))
        exported[split] = read_typed_csv(spark, out.path(f"{split}.csv"), df.schema)
    return union_with_tag(exported)
