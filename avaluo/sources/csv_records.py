"""Validate and parse raw CSV records stored one per row in ``csv_text``."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_and,
    coalesce,
    col,
    count_if,
    expr,
    get,
    isnull,
    lit,
    min_by,
    posexplode,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
)

from avaluo.functions import csv_fields
from avaluo.functions.columns import column
from avaluo.operators.lookup import Lookup
from avaluo.operators.relational import with_rank
from avaluo.schema import (
    DATE,
    FLAG_COLUMNS,
    ID,
    LISTING_SCHEMA,
    PRICE,
    UNPRICED_LISTING_SCHEMA,
)
from avaluo.sources.storage import materialize

_PARSERS = {
    StringType: column,
    LongType: csv_fields.parse_whole,
    DoubleType: csv_fields.parse_decimal,
    IntegerType: csv_fields.parse_flag,
    TimestampNTZType: csv_fields.parse_date,
}


def read_records(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read CSV files as raw records, with ``record_id`` ordered by path and position in the file.

    Records may span lines, so one task loads each whole file: export large tables as many files.
    """
    files = spark.read.format("binaryFile").load(
        paths if isinstance(paths, str) else list(paths)
    )
    file_ranks = Lookup.of(with_rank(files.select("path"), ["path"]), ["path"])
    texts = posexplode(csv_fields.split_file(col("content").cast("string")))
    records = file_ranks.join(files).select(
        "path", "rank", texts.alias("place", "csv_text")
    )
    return records.selectExpr(
        "shiftleft(rank, 32) + place AS record_id",
        "substring_index(path, '/', -1) AS file_name",
        "csv_text",
    )


def is_priced_file() -> Column:
    """Return whether the record comes from a training export, whose last column is the price."""
    return col("file_name").startswith("train")


def parse_listings(records: DataFrame) -> DataFrame:
    """Parse non-header records into typed listing columns with a validation ``status``.

    ``bad_shape`` means malformed quoting or a wrong field count. ``bad_value`` means a required
    field is missing or a value cannot be parsed. Listing columns are null unless ``ok``.
    """
    df = records.filter(~col("csv_text").startswith(f"{ID},"))
    df = df.withColumn("_fields", csv_fields.split_record("csv_text"))
    df = df.withColumn("_texts", _map_fields("_fields", _extract_field_text))
    df = df.withColumn("_typed", _map_fields("_texts", _parse_field_value))

    expected_field_count = when(is_priced_file(), len(LISTING_SCHEMA)).otherwise(
        len(UNPRICED_LISTING_SCHEMA)
    )
    parse_failures = [
        f"(_typed.{name} IS NULL AND _texts.{name} IS NOT NULL)"
        for name in LISTING_SCHEMA.names
    ]
    missing_required = [f"_typed.{name} IS NULL" for name in (ID, DATE, *FLAG_COLUMNS)]
    status = (
        when(~array_size("_fields").eqNullSafe(expected_field_count), "bad_shape")
        .when(
            expr(
                f"exists(array({', '.join(parse_failures + missing_required)}), bad -> bad)"
            ),
            "bad_value",
        )
        .when(is_priced_file() & isnull(f"_typed.{PRICE}"), "bad_value")
        .otherwise("ok")
    )
    validated_df = df.withColumn("status", status)
    listing_exprs = [
        f"IF(status = 'ok', _typed.{name}, NULL) AS {name}"
        for name in LISTING_SCHEMA.names
    ]
    return validated_df.selectExpr(*records.columns, "status", *listing_exprs)


def _map_fields(
    source: str, convert: Callable[[Column, StructField], Column]
) -> Column:
    """Build a struct by applying ``convert(source, field)`` to every listing field.

    Wrapping the expressions in a lambda excludes them from codegen, which would otherwise produce
    code too large for the JVM to compile.
    """

    def build_struct(value: Column) -> Column:
        return struct(
            *(convert(value, field).alias(field.name) for field in LISTING_SCHEMA)
        )

    return transform(array(source), build_struct)[0]


def _extract_field_text(fields: Column, field: StructField) -> Column:
    text = get(fields, LISTING_SCHEMA.names.index(field.name))
    null_values = (
        ["", csv_fields.NOT_A_NUMBER]
        if isinstance(field.dataType, NumericType)
        else [""]
    )
    return when(~text.isin(null_values), text)


def _parse_field_value(texts: Column, field: StructField) -> Column:
    return _PARSERS[type(field.dataType)](texts[field.name])


def infer_types(records: DataFrame) -> DataFrame:
    """Return the name, non-null count and narrowest type of each column, by file and position.

    A file's first record is its header. Records with a different field count are ignored.
    """
    header_df = records.groupBy("file_name").agg(
        F.min("record_id").alias("header_id"),
        array_size(csv_fields.split_record(min_by("csv_text", "record_id"))).alias(
            "width"
        ),
    )
    headers = Lookup.of(materialize(header_df), ["file_name"])
    fields = (
        headers.join(records)
        .withColumn("fields", csv_fields.split_record("csv_text"))
        .select(
            "file_name",
            (col("record_id") == col("header_id")).alias("is_header"),
            expr(
                "posexplode(IF(array_size(fields) = width, fields, NULL)) AS (place, text)"
            ),
        )
    )
    is_value = ~col("is_header") & ~col("text").isin("", csv_fields.NOT_A_NUMBER)
    type_checks = {
        "bigint": csv_fields.is_integer("text"),
        "double": csv_fields.is_decimal("text"),
        "timestamp": csv_fields.parse_date("text").isNotNull(),
    }
    candidate_types = [
        when(bool_and(when(is_value, check)), name)
        for name, check in type_checks.items()
    ]
    return fields.groupBy("file_name", (col("place") + 1).alias("position")).agg(
        F.max(when(col("is_header"), col("text"))).alias("column_name"),
        count_if(is_value).alias("n_values"),
        coalesce(*candidate_types, lit("string")).alias("inferred_type"),
    )
