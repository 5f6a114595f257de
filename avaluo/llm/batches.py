"""Helpers for applying a kernel to a text column in size-bounded Arrow batches."""

import itertools
import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 2 * 2**20


def text_or_empty(col_name: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def iter_slices(values: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of a string or binary array, at most one value over ``batch_bytes``."""
    sizes = pc.binary_length(values).to_numpy()
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // batch_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, end in itertools.pairwise([*starts, len(values)]):
        yield values[start:end]


def release_memory() -> None:
    """Release unused memory held by the Arrow and C library allocators back to the OS.

    Neither allocator reuses memory freed by the other, and Python workers outlive their tasks.
    Without this, a worker would retain the sum of both peaks across all operators it has run.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def with_kernel_columns(
    df: DataFrame,
    input_col: Column,
    kernel: Callable[[pa.Array], Sequence],
    output_ddl: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the ``output_ddl`` columns by applying ``kernel`` to ``input_col``, which must be non-null.

    The kernel returns one array or list per output column. Only ``input_col`` leaves the JVM.
    """
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_schema(schema))

    def apply_kernel(values: pa.Array) -> pa.Array:
        results = zip(kernel(values), fields, strict=True)
        arrays = [pa.array(result, field.type) for result, field in results]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(apply_kernel, iter_slices(batch, batch_bytes))
            release_memory()

    # The explode blocks predicate pushdown, which would otherwise evaluate the kernel twice.
    result_col = temp_column_name()
    result_df = df.withColumn(
        result_col, explode(array(arrow_udf(process_batches, schema)(input_col)))
    )
    return result_df.withColumns(
        {name: col(result_col)[name] for name in schema.names}
    ).drop(result_col)
