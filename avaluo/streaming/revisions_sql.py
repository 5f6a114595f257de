"""DuckDB SQL equivalents of the final output of the streaming jobs in ``revisions``."""

from avaluo.plans.listings_sql import format_each
from avaluo.schema import CATEGORICAL_COLUMNS
from avaluo.streaming.monitoring_sql import EVENTS_CTES

_MERGED_CTE = f"""{EVENTS_CTES},
merged AS (
    SELECT * EXCLUDE (sent_at)
    FROM (FROM train UNION ALL BY NAME FROM events WHERE precio > 0)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC NULLS LAST, event_id DESC) = 1
)"""

UPSERT_LISTING_FEED = f"""{_MERGED_CTE}
SELECT *, CASE WHEN event_id IS NULL THEN 'kept' WHEN id IN (SELECT id FROM train) THEN 'updated'
               ELSE 'inserted' END AS change
FROM merged"""

_COLUMN_VALUES_SQL = "SELECT '{0}' AS column_name, {0} AS value, precio FROM merged"
_PRIOR_MEAN_SQL = "(SELECT avg(precio) FROM merged)"

STREAM_TARGET_ENCODING = f"""{_MERGED_CTE}
SELECT column_name, value, count(*) AS n_rows,
       {_PRIOR_MEAN_SQL} + if(n_rows > 1, (avg(precio) - {_PRIOR_MEAN_SQL}) / (1 + exp(1 - n_rows)), 0) AS encoded
FROM ({format_each(_COLUMN_VALUES_SQL, CATEGORICAL_COLUMNS, " UNION ALL ")})
WHERE value IS NOT NULL GROUP BY column_name, value"""
