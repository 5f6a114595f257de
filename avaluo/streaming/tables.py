"""Parquet tables that streaming jobs update without rewriting or deleting files.

Each batch is written once, to a directory named after its batch number. Replaying a batch is a
no-op, and readers never see a partially written batch.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    isnull,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from avaluo.operators.lookup import create_local_dataframe
from avaluo.sources.storage import (
    record_or_verify_dependencies,
    list_completed_dirs,
    materialize,
    list_directory,
    write_once,
)

COMPACTION_INTERVAL = 16
BUCKET_ROWS = 1_000_000
MAX_BUCKETS = 4_096


def latest(df: DataFrame, keys: Sequence[str], version: Sequence[str]) -> DataFrame:
    """Return the row with the highest version for each key, treating null as the lowest.

    Spark keeps only the top row per key before the shuffle, so frequently updated keys are cheap.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc_nulls_last, version))
    ranked_df = df.withColumn("_age", row_number().over(window))
    return ranked_df.filter("_age = 1").drop("_age")


class BatchTableStore:
    """A directory of Parquet tables, indexed by batch number."""

    def __init__(
        self, spark: SparkSession, folder: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.folder = folder
        self.partition_by = list(partition_by)

    def write(self, batch_number: int, build_df: Callable[[], DataFrame]) -> None:
        """Write the result of ``build_df()``, unless this batch has already been written."""

        def write_parquet(path: str) -> None:
            build_df().write.parquet(path, partitionBy=self.partition_by or None)

        write_once(self.spark, f"{self.folder}/{batch_number:08}", write_parquet)

    def paths(self, before: float = math.inf) -> dict[int, str]:
        """Return the paths of completed batches numbered below ``before``, by batch number."""
        completed_dirs = list_completed_dirs(self.spark, self.folder).items()
        return {int(name): path for name, path in completed_dirs if int(name) < before}

    def last(self, before: float = math.inf) -> DataFrame:
        """Read the latest completed batch numbered below ``before``."""
        paths = self.paths(before)
        return self.spark.read.parquet(paths[max(paths)])


class KeyedTable:
    """A merge-on-read table with one current row per key, stored as a snapshot plus later changes.

    Keys are hashed into buckets. A merge reads only the keys and versions of the affected buckets,
    and writes only inserted or updated rows. Every ``COMPACTION_INTERVAL`` merges, the changed
    buckets are compacted into a new snapshot; a retention policy can then delete their older
    directories. The ``is_initial`` column indicates whether a key was in the initial snapshot.
    """

    def __init__(
        self,
        initial: DataFrame,
        folder: str,
        keys: Sequence[str],
        version: Sequence[str],
        expected_rows: int = 0,
    ):
        """Open the table, or create it from ``initial`` with enough buckets for ``expected_rows``."""
        self.spark = initial.sparkSession
        self.columns = initial.columns
        self.keys = list(keys)
        self.version = list(version)
        self.buckets = min(expected_rows // BUCKET_ROWS + 1, MAX_BUCKETS)
        record_or_verify_dependencies(self.spark, folder, buckets=self.buckets)
        snapshot_df = initial.withColumn("is_initial", lit(True))
        self.schema = snapshot_df.schema
        self.snapshots = BatchTableStore(self.spark, f"{folder}/snapshots", ["bucket"])
        self.changes = BatchTableStore(self.spark, f"{folder}/changes", ["bucket"])
        self.snapshots.write(0, lambda: self._bucketed(snapshot_df))

    def merge(self, batch_df: DataFrame, batch_number: int) -> None:
        """Upsert a batch, ignoring rows that are not newer than the stored version."""
        self.changes.write(
            batch_number, lambda: self._bucketed(self._winners(batch_df, batch_number))
        )
        if batch_number % COMPACTION_INTERVAL == 0:
            changed_buckets = self._folders(batch_number + 1)[1].keys()
            self.snapshots.write(
                batch_number,
                lambda: self._bucketed(self._read(batch_number + 1, changed_buckets)),
            )

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the current rows, or the table as it was prior to batch ``before``.

        The snapshot is scanned once and anti-joined to the changed keys, with no shuffle if they are few.
        """
        return self._read(before, range(self.buckets))

    def lookup(self, df: DataFrame, before: float = math.inf) -> DataFrame:
        """Return the rows of ``read`` that match the keys in ``df``, scanning only their buckets."""
        keys, bucket_ids = df.select(*self.keys), {0}
        if self.buckets > 1:
            bucket_ids = {
                bucket for (bucket,) in keys.select(self._bucket()).distinct().collect()
            }
        return self._read(before, bucket_ids).join(
            keys.distinct(), self.keys, "left_semi"
        )

    def _winners(self, batch_df: DataFrame, batch_number: int) -> DataFrame:
        incoming_df = materialize(
            latest(batch_df.select(*self.columns), self.keys, self.version)
        )
        version = struct(*self.version)
        existing_df = self.lookup(incoming_df, batch_number).select(
            *self.keys, "is_initial", version.alias("_held")
        )
        is_newer = isnull("_held") | (version > col("_held"))
        return (
            incoming_df.join(existing_df, self.keys, "left")
            .filter(is_newer)
            .fillna({"is_initial": False})
        )

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self.keys), lit(self.buckets))

    def _bucketed(self, df: DataFrame) -> DataFrame:
        bucketed_df = df.select(*self.schema.names, self._bucket().alias("bucket"))
        return (
            bucketed_df.hint("rebalance", "bucket") if self.buckets > 1 else bucketed_df
        )

    def _folders(self, before: float) -> tuple[dict[int, str], dict[int, list[str]]]:
        """Return each bucket's latest snapshot directory and subsequent change directories."""

        def list_bucket_dirs(
            batch_paths: dict[int, str], after: int
        ) -> list[tuple[int, str]]:
            return [
                (int(name.removeprefix("bucket=")), f"{path}/{name}")
                for batch_number, path in sorted(batch_paths.items())
                if batch_number > after
                for name in list_directory(self.spark, path, "bucket=*")
            ]

        snapshots = self.snapshots.paths(before)
        changes = defaultdict(list)
        for bucket, folder in list_bucket_dirs(
            self.changes.paths(before), after=max(snapshots)
        ):
            changes[bucket].append(folder)
        return dict(list_bucket_dirs(snapshots, after=-1)), changes

    def _read(self, before: float, buckets: Collection[int]) -> DataFrame:
        snapshots, changes = self._folders(before)
        read_parquet = self.spark.read.schema(self.schema).parquet
        snapshot_paths = [
            snapshots[bucket] for bucket in buckets if bucket in snapshots
        ]
        snapshot_df = (
            read_parquet(*snapshot_paths)
            if snapshot_paths
            else create_local_dataframe(self.spark, [], self.schema)
        )
        change_paths = [
            folder for bucket in buckets for folder in changes.get(bucket, [])
        ]
        if not change_paths:
            return snapshot_df
        changes_df = read_parquet(*change_paths)
        unchanged_df = snapshot_df.join(changes_df, self.keys, "left_anti").select(
            *self.schema.names
        )
        return unchanged_df.unionByName(latest(changes_df, self.keys, self.version))
