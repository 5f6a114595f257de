"""Shared DuckDB SQL fragments for the jobs' reference queries."""

from avaluo.schema import (
    CATEGORICAL_COLUMNS,
    COORDINATE_COLUMNS,
    FLAG_COLUMNS,
    MEASURE_COLUMNS,
    NUMERIC_COLUMNS,
    PRICE,
)

CATEGORY_LIST = ", ".join(CATEGORICAL_COLUMNS)
MEASURE_LIST = ", ".join(MEASURE_COLUMNS)
FLAG_LIST = ", ".join(FLAG_COLUMNS)
HAS_CATEGORIES = " AND ".join(f"{name} IS NOT NULL" for name in CATEGORICAL_COLUMNS)
UNIT_PRICE = "precio / nullif(coalesce(metrostotales, metroscubiertos), 0)"
KEY_DIGEST = "md5(id::VARCHAR)"


def format_each(template: str, names, separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in the template and join the results."""
    return separator.join(template.format(name) for name in names)


def build_finite_values_sql(table: str, *extra_columns: str) -> str:
    """Build a query that replaces NaN and infinite values in a listings table with null."""
    columns = (*MEASURE_COLUMNS, *COORDINATE_COLUMNS, *extra_columns)
    return f"SELECT * REPLACE ({format_each('if(isfinite({0}), {0}, NULL) AS {0}', columns)}) FROM {table}"


def build_fences_sql(table: str, column: str, group_by: str = "tipodepropiedad") -> str:
    """Build a query that adds per-group quartiles, IQR fences and an ``inside`` flag for inliers."""
    return f"""
    SELECT *,
           q1 - 1.5 * (q3 - q1) AS lower_fence,
           q3 + 1.5 * (q3 - q1) AS upper_fence,
           {column} BETWEEN lower_fence AND upper_fence AS inside
    FROM (SELECT *,
                 quantile_cont({column}, 0.25) OVER (PARTITION BY {group_by}) AS q1,
                 quantile_cont({column}, 0.75) OVER (PARTITION BY {group_by}) AS q3
          FROM {table})"""


LISTINGS_CTES = f"""
WITH train AS ({build_finite_values_sql("listings_train", PRICE)}),
test AS ({build_finite_values_sql("listings_test")}),
listings AS (
    SELECT 'train' AS split, * FROM train UNION ALL BY NAME SELECT 'test' AS split, * FROM test
)"""

NUMERIC_VALUES_CTES = f"""{LISTINGS_CTES},
numbers AS ({
    format_each("SELECT *, '{0}' AS column_name, {0}::DOUBLE AS x FROM train", NUMERIC_COLUMNS, " UNION ALL ")
})"""
