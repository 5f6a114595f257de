"""Read and write CSV files whose text fields may contain quotes and line breaks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, regexp_replace
from pyspark.sql.types import IntegralType, StringType, StructType

from avaluo.sources.tables import nullify_non_finite, read_table

# Multiline CSV files are not splittable, so each file is read by a single task.
MAX_ROWS_PER_FILE = 100_000
LINE_SEPARATOR = "\n"

# Quotes are escaped by doubling them, and leading and trailing whitespace is preserved.
_DIALECT_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With an unused null sentinel, only unquoted empty fields are null and "" stays an empty string.
_READ_OPTIONS = {**_DIALECT_OPTIONS, "multiLine": True, "nullValue": "\uffff"}


def read_typed_csv(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    """Read CSV files with headers and cast to the ``declared`` schema, matching columns by name.

    Integers may be written as ``3.0``. A value that cannot be cast fails the job; see
    ``read_csv_records`` for a load that quarantines bad records. Records may span lines, so each
    file is read by a single task: export large tables as multiple files.
    """
    raw_df = spark.read.csv(path, header=True, enforceSchema=False, **_READ_OPTIONS)
    typed_columns = []
    for field in declared:
        text = col(field.name)
        if not isinstance(field.dataType, StringType):
            text = nullif(text, lit(""))
        if isinstance(field.dataType, IntegralType):
            text = regexp_replace(text, r"\.0+\z", "")
        typed_columns.append(text.cast(field.dataType).alias(field.name))
    return nullify_non_finite(raw_df.select(*typed_columns))


def read_inferred_csv(
    spark: SparkSession,
    path: str,
    column_names: Sequence[str] | None = None,
    line_sep: str | None = None,
) -> DataFrame:
    """Read CSV files with schema inference, expecting a header unless ``column_names`` is given.

    Without ``line_sep``, the separator is detected from a file's first line break, even a quoted
    one. Set it explicitly for headerless files whose fields may contain line breaks.
    """
    df = spark.read.csv(
        path,
        header=column_names is None,
        inferSchema=True,
        multiLine=True,
        lineSep=line_sep,
        **_DIALECT_OPTIONS,
    )
    return nullify_non_finite(df if column_names is None else df.toDF(*column_names))


def read_csv_or_parquet(
    spark: SparkSession, path: str, declared: StructType
) -> DataFrame:
    """Read ``path`` as CSV if it ends in ``.csv``, and as Parquet otherwise."""
    reader = read_typed_csv if path.rstrip("/").endswith(".csv") else read_table
    return reader(spark, path, declared)


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write CSV to a new directory in this module's dialect, capped by ``MAX_ROWS_PER_FILE``."""
    writer = df.write.options(
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS", **_DIALECT_OPTIONS
    )
    writer.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).csv(
        path, header=header, lineSep=LINE_SEPARATOR
    )
