"""DuckDB SQL equivalents of the final output of the streaming jobs in ``monitoring``."""

from avaluo.plans.listings_sql import (
    CATEGORY_LIST,
    HAS_CATEGORIES,
    LISTINGS_CTES,
    MEASURE_LIST,
    UNIT_PRICE,
    build_finite_values_sql,
    build_fences_sql,
)
from avaluo.plans.preparation_sql import IMPUTED_CTES
from avaluo.schema import PRICE

EVENTS_CTES = f"{LISTINGS_CTES}, events AS (SELECT DISTINCT * FROM ({build_finite_values_sql('listing_feed', PRICE)}))"

STREAM_FILL_LISTINGS = f"""{EVENTS_CTES},
unfilled AS (
    SELECT 'train' AS split, * FROM train WHERE {HAS_CATEGORIES}
    UNION ALL BY NAME SELECT 'feed' AS split, * FROM events
), {IMPUTED_CTES}
SELECT event_id, id, {CATEGORY_LIST}, {MEASURE_LIST} FROM filled WHERE split = 'feed'"""

STREAM_PRICE_ALERTS = f"""{EVENTS_CTES},
prices AS (SELECT tipodepropiedad, {UNIT_PRICE} AS x FROM train WHERE x IS NOT NULL),
fences AS (
    SELECT DISTINCT tipodepropiedad, lower_fence, upper_fence FROM ({build_fences_sql("prices", "x")})
)
SELECT event_id, id, tipodepropiedad, {UNIT_PRICE} AS unit_price, lower_fence, upper_fence,
       CASE WHEN unit_price IS NULL THEN 'missing' WHEN unit_price < lower_fence THEN 'low'
            WHEN unit_price > upper_fence THEN 'high' END AS reason
FROM events JOIN fences USING (tipodepropiedad) WHERE reason IS NOT NULL"""

STREAM_MONTHLY_PRICES = f"""{EVENTS_CTES}
SELECT (100 * year(sent_at) + month(sent_at))::INT AS anio_mes, provincia, count(*) AS n_events,
       count(*) FILTER (precio > 0) AS n_priced, avg(precio) FILTER (precio > 0) AS mean_price,
       count(*) FILTER (metroscubiertos IS NULL OR metrostotales IS NULL) AS n_missing_area
FROM events WHERE provincia IS NOT NULL GROUP BY ALL"""
