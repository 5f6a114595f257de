"""Categorical feature encoders.

Each encoder aggregates all its columns in a single scan and stores one lookup table keyed by
``column_name`` and ``value``, regardless of cardinality. Strings are compared exactly and sorted by
code point. Output names are the input name plus ``suffix``; an empty suffix overwrites the input.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    expr,
    isnull,
    lit,
    try_divide,
    when,
)

from avaluo.functions.columns import quoted
from avaluo.operators.lookup import Lookup, collect_bounded
from avaluo.operators.relational import unpivot_columns, with_rank
from avaluo.operators.stages import Learner, Stage

LEVEL_KEYS = ["column_name", "value"]
MAX_INDICATOR_COLUMNS = 4_096


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows (``n_rows``) per ``column_name`` and non-null ``value``."""
    values_df = unpivot_columns(df, columns, dtype="string").dropna()
    return values_df.groupBy(*LEVEL_KEYS).agg(count("*").alias("n_rows"))


def label_totals(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Count (``n_rows``) and sum (``total``) labels per column and category, including null."""
    values_df = unpivot_columns(df, columns, keep=[label], dtype="string")
    return values_df.groupBy(*LEVEL_KEYS).agg(
        count(label).alias("n_rows"), F.sum(label).alias("total")
    )


@dataclass(eq=False)
class Encoding(Stage):
    """Maps each category to its ``encoded`` value, or to ``default`` if it is null or unseen."""

    columns: Sequence[str]
    suffix: str
    levels: Lookup
    default: float | None

    def _transform(self, df: DataFrame) -> DataFrame:
        for name in self.columns:
            levels_df = self.levels.table.filter(col("column_name") == name)
            lookup_df = levels_df.selectExpr("value AS _level", "encoded AS _encoded")
            keyed_df = df.withColumn("_level", col(name).cast("string"))
            df = (
                self.levels.narrowed(lookup_df, ["_level"])
                .join(keyed_df)
                .withColumn(name + self.suffix, coalesce("_encoded", lit(self.default)))
                .drop("_level", "_encoded")
            )
        return df


@dataclass(eq=False)
class TargetEncoder(Learner):
    """Encodes each category as its smoothed mean label (Micci-Barreca, 2001).

    Rarer categories are shrunk more strongly toward the global mean. Nulls, unseen categories and
    categories seen only once get the global mean.
    """

    columns: Sequence[str]
    label: str
    suffix: str = ""

    def _fit(self, df: DataFrame) -> Encoding:
        return self.from_totals(
            Lookup.of(label_totals(df, self.columns, self.label), LEVEL_KEYS)
        )

    def from_totals(self, totals: Lookup) -> Encoding:
        """Build the encoding from ``label_totals`` output, possibly maintained incrementally."""
        total = col("total").cast("double")
        n_rows = col("n_rows")
        prior = totals.table.agg(try_divide(F.sum(total), F.sum(n_rows))).first()[0]
        prior_expr = lit(prior).cast("double")
        encoded = when(n_rows > 1, self._smooth(total, n_rows, prior_expr)).otherwise(
            prior_expr
        )
        levels = totals.narrowed(totals.table.withColumn("encoded", encoded))
        return Encoding(self.columns, self.suffix, levels, prior)

    def _smooth(self, total: Column, n_rows: Column, prior: Column) -> Column:
        weight = 1 / (1 + exp(1 - n_rows))
        return weight * (total / n_rows) + (1 - weight) * prior


class PriorMeanEncoder(TargetEncoder):
    """Target encoder that smooths with one pseudo-observation equal to the global mean.

    This is the target statistic of Prokhorenkova et al. (2018), computed over the full dataset.
    """

    def _smooth(self, total: Column, n_rows: Column, prior: Column) -> Column:
        return (total + prior) / (n_rows + 1)


@dataclass(eq=False)
class CountEncoder(Learner):
    """Encodes each category as its training row count, or 0 if it is null or unseen."""

    columns: Sequence[str]
    suffix: str = ""

    def _fit(self, df: DataFrame) -> Encoding:
        counts_df = value_counts(df, self.columns).withColumnRenamed(
            "n_rows", "encoded"
        )
        return Encoding(self.columns, self.suffix, Lookup.of(counts_df, LEVEL_KEYS), 0)


@dataclass(eq=False)
class OrdinalEncoding(Encoding):
    """Maps categories to consecutive integers. ``sizes`` holds each column's cardinality."""

    sizes: dict[str, int]


@dataclass(eq=False)
class LabelEncoder(Learner):
    """Encodes each category as its 0-based index in sorted order, or -1 if it is null or unseen."""

    columns: Sequence[str]
    suffix: str = ""

    def _fit(self, df: DataFrame) -> OrdinalEncoding:
        ranked_df = with_rank(
            value_counts(df, self.columns).select(*LEVEL_KEYS), LEVEL_KEYS
        )
        rank_ranges = (
            ranked_df.groupBy("column_name").agg(F.min("rank"), count("*")).collect()
        )
        first_rank = coalesce(
            *(
                when(col("column_name") == name, start)
                for name, start, _ in rank_ranges
            ),
            lit(0),
        )
        codes_df = ranked_df.select(
            *LEVEL_KEYS, (col("rank") - first_rank).cast("int").alias("encoded")
        )
        sizes = dict.fromkeys(self.columns, 0) | {
            name: size for name, _, size in rank_ranges
        }
        return OrdinalEncoding(
            self.columns, self.suffix, Lookup.of(codes_df, LEVEL_KEYS), -1, sizes
        )


@dataclass(eq=False)
class BinaryEncoderModel(Stage):
    """Adds a ``COLUMN_bits`` string and 0/1 ``COLUMN_bit_N`` columns, bit 0 most significant."""

    codes: OrdinalEncoding

    def _transform(self, df: DataFrame) -> DataFrame:
        bit_columns = {}
        for name, size in self.codes.sizes.items():
            ordinal_sql = f"{quoted(name + self.codes.suffix)} + 1"
            n_bits = max(size.bit_length(), 1)
            bit_columns[f"{name}_bits"] = expr(
                f"lpad(bin({ordinal_sql}), {n_bits}, '0')"
            )
            for index in range(n_bits):
                bit_sql = f"int(getbit({ordinal_sql}, {n_bits - 1 - index}))"
                bit_columns[f"{name}_bit_{index}"] = expr(bit_sql)
        temp_columns = [name + self.codes.suffix for name in self.codes.columns]
        return self.codes.transform(df).withColumns(bit_columns).drop(*temp_columns)


@dataclass(eq=False)
class BinaryEncoder(Learner):
    """Encodes each category as the binary digits of its 1-based index in sorted order.

    Nulls and unseen categories are encoded as all zeros.
    """

    columns: Sequence[str]

    def _fit(self, df: DataFrame) -> BinaryEncoderModel:
        return BinaryEncoderModel(LabelEncoder(self.columns, "__code").fit(df))


@dataclass(eq=False)
class OneHotEncoderModel(Stage):
    """Sparse one-hot encoding that adds ``COLUMN_position``, the index of the active indicator.

    Indices run consecutively across columns: each column's sorted categories, then one for null if
    ``with_null`` is set. An unseen category has no active indicator, so its position is null.
    """

    codes: OrdinalEncoding
    with_null: bool

    @property
    def width(self) -> int:
        """The total number of indicators."""
        return sum(size + self.with_null for size in self.codes.sizes.values())

    def _transform(self, df: DataFrame) -> DataFrame:
        sizes = self.codes.sizes
        offsets = itertools.accumulate(
            (n + self.with_null for n in sizes.values()), initial=0
        )
        positions = {}
        for (name, size), offset in zip(sizes.items(), offsets):
            code = col(name + self.codes.suffix)
            position = when(code >= 0, code + offset)
            if self.with_null:
                position = position.when(isnull(name), offset + size)
            positions[name + self.codes.suffix] = position
        return self.codes.transform(df).withColumns(positions)

    def as_columns(self, df: DataFrame) -> DataFrame:
        """Add a 0/1 column per indicator, named ``COLUMN=value`` or ``COLUMN_missing``."""
        levels_df = self.codes.levels.table.select(*LEVEL_KEYS)
        levels = sorted(
            collect_bounded(levels_df, MAX_INDICATOR_COLUMNS, "indicator columns")
        )
        indicators = []
        for name in self.codes.columns:
            categories = {
                f"{name}={value}": value for column, value in levels if column == name
            }
            categories |= {f"{name}_missing": None} if self.with_null else {}
            text = col(name).cast("string")
            indicators += [
                text.eqNullSafe(v).cast("int").alias(n) for n, v in categories.items()
            ]
        return df.select("*", *indicators)


@dataclass(eq=False)
class OneHotEncoder(Learner):
    """One-hot encodes every training category, without dropping a reference level."""

    columns: Sequence[str]
    with_null: bool = True

    def _fit(self, df: DataFrame) -> OneHotEncoderModel:
        return OneHotEncoderModel(
            LabelEncoder(self.columns, "_position").fit(df), self.with_null
        )
