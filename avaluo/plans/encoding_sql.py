"""DuckDB SQL equivalents of the jobs in ``encoding``."""

from avaluo.plans.listings_sql import LISTINGS_CTES, format_each
from avaluo.schema import CATEGORICAL_COLUMNS

_LEVEL_JOIN_TEMPLATE = """
LEFT JOIN (
    SELECT {0}, count(*) AS n, sum(precio) AS total, row_number() OVER (ORDER BY {0}) AS ordinal
    FROM train WHERE {0} IS NOT NULL GROUP BY {0}
) {0}_level USING ({0})"""

# All listings, left-joined to the per-category statistics of the training set.
LISTINGS_WITH_LEVELS = (
    f"listings {format_each(_LEVEL_JOIN_TEMPLATE, CATEGORICAL_COLUMNS, ' ')}"
)

_PRIOR_MEAN = "(SELECT avg(precio) FROM train)"


def _encoded(template: str) -> str:
    return f"{LISTINGS_CTES} SELECT split, id, {format_each(template, CATEGORICAL_COLUMNS)} FROM {LISTINGS_WITH_LEVELS}"


TARGET_ENCODE = _encoded(f"""
    {_PRIOR_MEAN} + if({{0}}_level.n > 1,
        ({{0}}_level.total / {{0}}_level.n - {_PRIOR_MEAN}) / (1 + exp(1 - {{0}}_level.n)), 0
    ) AS {{0}}_target""")

PRIOR_MEAN_ENCODE = _encoded(f"""
    if({{0}}_level.n > 1, ({{0}}_level.total + {_PRIOR_MEAN}) / ({{0}}_level.n + 1), {_PRIOR_MEAN})
    AS {{0}}_cb""")

LABEL_ENCODE = _encoded("(coalesce({0}_level.ordinal, 0) - 1)::INT AS {0}_code")

COUNT_ENCODE = _encoded("coalesce({0}_level.n, 0) AS {0}_count")

BINARY_ENCODE = _encoded("""
    lpad(bin(coalesce({0}_level.ordinal, 0)),
         length(bin((SELECT count(DISTINCT {0}) FROM train)))::INT, '0') AS {0}_bits""")

_UNPIVOT_TEMPLATE = "SELECT split, id, '{0}' AS column_name, {0} AS value FROM listings"

ONE_HOT_ENCODE = f"""{LISTINGS_CTES},
held AS ({format_each(_UNPIVOT_TEMPLATE, CATEGORICAL_COLUMNS, " UNION ALL ")}),
indicators AS (
    SELECT *, count(*) OVER ()::INT AS width, (row_number() OVER (
        ORDER BY list_position({list(CATEGORICAL_COLUMNS)}, column_name), value NULLS LAST
    ) - 1)::INT AS position
    FROM (SELECT column_name, value FROM held WHERE split = 'train'
          UNION SELECT unnest({list(CATEGORICAL_COLUMNS)}), NULL)
)
SELECT held.*, position, width
FROM held JOIN indicators
  ON held.column_name = indicators.column_name AND held.value IS NOT DISTINCT FROM indicators.value
"""
