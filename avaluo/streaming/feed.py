"""Helpers to read the listing feed as a stream and process all available data."""

import math
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from avaluo.operators.relational import drop_by_keys
from avaluo.schema import FEED_EVENT_SCHEMA
from avaluo.sources.outputs import Outputs
from avaluo.sources.storage import (
    list_completed_dirs,
    is_directory,
    fingerprint_path,
    write_once,
)
from avaluo.sources.tables import nullify_non_finite, table_path

DEFAULT_NUM_BATCHES = 3
MAX_FILES_PER_BATCH = 1_000

# A listing's current version is the event that sorts highest on these columns.
VERSION_COLUMNS = ("sent_at", "event_id")

_ROCKSDB_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_stream_start_lock = threading.Lock()


def read_feed(
    data_dir: str, outputs: Outputs, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Stream ``listing_feed``, splitting the backlog into roughly ``batches`` or more micro-batches.

    A directory source is read in place, so later runs pick up newly added files. For a single-file
    source, the new events in each version of the file are first split into staging files.
    """
    spark = outputs.spark
    source_path = table_path(data_dir, "listing_feed")
    read_parquet = spark.read.schema(FEED_EVENT_SCHEMA).parquet
    if not is_directory(spark, source_path):
        staging_dir = outputs.path("deliveries")
        events = read_parquet(source_path)
        if staged_paths := list_completed_dirs(spark, staging_dir).values():
            events = drop_by_keys(events, read_parquet(*staged_paths), "event_id")
        write_once(
            spark,
            f"{staging_dir}/{fingerprint_path(spark, source_path)}",
            partial(_split_into_files, events, batches),
        )
        source_path = f"{staging_dir}/*"
    files_per_batch = min(
        math.ceil(len(read_parquet(source_path).inputFiles()) / batches),
        MAX_FILES_PER_BATCH,
    )
    reader = spark.readStream.schema(FEED_EVENT_SCHEMA).option(
        "maxFilesPerTrigger", max(files_per_batch, 1)
    )
    return nullify_non_finite(reader.parquet(source_path))


def _split_into_files(events: DataFrame, pieces: int, folder: str) -> None:
    events.write.option(
        "maxRecordsPerFile", math.ceil(events.count() / pieces)
    ).parquet(folder)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams started in this context, unless configured otherwise.

    Spark's default store keeps all state on the executor heap, which the event ids would outgrow.
    """
    with _stream_start_lock:
        unset_keys = [key for key in _ROCKSDB_CONF if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, _ROCKSDB_CONF[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def _process_available_data(writer: DataStreamWriter, outputs: Outputs) -> None:
    """Process all data that has arrived since the checkpoint under ``outputs``, then stop."""
    writer = writer.option("checkpointLocation", outputs.path("checkpoint")).trigger(
        availableNow=True
    )
    with _use_rocksdb_state_store(outputs.spark):
        query = writer.start()
    query.awaitTermination()


def append_to_table(stream_df: DataFrame, name: str, outputs: Outputs) -> DataFrame:
    """Append a stream's rows to a Parquet table exactly once, and return the whole table."""
    _process_available_data(
        stream_df.writeStream.format("parquet").option("path", outputs.path(name)),
        outputs,
    )
    return outputs.spark.read.schema(stream_df.schema).parquet(outputs.path(name))


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    outputs: Outputs,
) -> None:
    """Call ``process_batch`` with each micro-batch of new or updated rows and its 1-based number.

    A restart may replay the last batch with the same number, so the callback must be idempotent.
    """
    writer = stream_df.writeStream.outputMode("update")
    _process_available_data(
        writer.foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, batch_id + 1)
        ),
        outputs,
    )
