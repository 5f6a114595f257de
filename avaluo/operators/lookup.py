"""Broadcast and salted joins for looking up fitted statistics at any table size or key skew."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from avaluo.functions.columns import quoted
from avaluo.sources.storage import materialize

BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 32 * 2**20
MAX_HOT_KEYS = 1000
ROWS_PER_SALT = 500


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join, salting hot keys to distribute their rows across tasks.

    Key frequencies in ``df`` are counted first. The top ``MAX_HOT_KEYS`` keys get one salt per
    ``ROWS_PER_SALT`` rows, capped at the shuffle partition count, and only their ``lookup_df`` rows
    are replicated. Streaming input cannot be counted in advance, so it uses an unsalted join.
    """
    if df.isStreaming:
        return df.join(lookup_df, list(keys), how)
    key_hash = xxhash64(
        *(col(quoted(key)).cast(lookup_df.schema[key].dataType) for key in keys)
    )
    n_partitions = lit(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    hot_keys_df = (
        df.groupBy(key_hash.alias("_digest"))
        .count()
        .where(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"), "_digest")
        .limit(MAX_HOT_KEYS)
        .withColumn("_salts", least(ceil(col("count") / ROWS_PER_SALT), n_partitions))
        .drop("count")
    )

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = input_df.withColumn("_digest", key_hash).join(
            broadcast(hot_keys_df), "_digest", "left"
        )
        return joined_df.withColumn("_salt", salt).drop("_digest", "_salts")

    # Every salt matches the same lookup rows. Use the partition ID: unlike a random value it is
    # stable across task retries, and unlike a row hash it also distributes duplicate rows.
    n_salts = coalesce("_salts", lit(1))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), n_salts - 1)))
    salted_df = add_salt(df, spark_partition_id() % n_salts)
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table and its join ``keys``.

    A ``small`` table is broadcast, which avoids a shuffle and is unaffected by key skew. A larger
    table is checkpointed and joined with ``salted_join``.
    """

    table: DataFrame
    keys: list[str]
    small: bool

    @classmethod
    def of(cls, df: DataFrame, keys: Iterable[str]) -> "Lookup":
        """Materialize ``df`` and choose a join strategy based on its size.

        If ``keys`` is empty, ``df`` must have exactly one row.
        """
        keys = list(keys)
        head = df.limit(BROADCAST_ROWS + 1).toArrow()
        if not keys and head.num_rows != 1:
            raise ValueError("a lookup without keys must have exactly one row")
        if not keys or (
            head.num_rows <= BROADCAST_ROWS and head.nbytes <= BROADCAST_BYTES
        ):
            return cls(df.sparkSession.createDataFrame(head, df.schema), keys, True)
        return cls(materialize(df), keys, False)

    def narrowed(self, df: DataFrame, keys: Iterable[str] | None = None) -> "Lookup":
        """Create a lookup from a filter or projection of this table without rechecking its size."""
        return Lookup(df, self.keys if keys is None else list(keys), self.small)

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df`` to the lookup table, keeping input columns first. Null keys never match.

        ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        """
        if not self.keys:
            field_values = zip(self.table.schema, self.table.first())
            return df.withColumns(
                {
                    field.name: lit(value).cast(field.dataType)
                    for field, value in field_values
                }
            )
        if self.small:
            joined_df = df.join(broadcast(self.table), self.keys, how)
        else:
            joined_df = salted_join(df, self.table, self.keys, how)
        return joined_df.selectExpr(
            *map(quoted, dict.fromkeys([*df.columns, *joined_df.columns]))
        )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect rows that determine a model's size, raising if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def create_local_dataframe(
    spark: SparkSession, records: Iterable[Sequence], columns: StructType | str
) -> DataFrame:
    """Create a small DataFrame (e.g. model coefficients) that needs no Python worker to read."""
    schema = StructType.fromDDL(columns) if isinstance(columns, str) else columns
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )
