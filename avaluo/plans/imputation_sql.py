"""DuckDB SQL equivalents of the jobs in ``imputation``."""

from avaluo.plans.listings_sql import LISTINGS_CTES

FILL_AGE_BY_GROUP_MEAN = f"""{LISTINGS_CTES},
by_city AS (
    SELECT *, coalesce(antiguedad, if(tipodepropiedad || ciudad IS NULL, NULL,
        avg(antiguedad) FILTER (split = 'train') OVER (PARTITION BY tipodepropiedad, ciudad)
    )) AS city_age
    FROM listings
),
by_state AS (
    SELECT *, coalesce(city_age, if(tipodepropiedad || provincia IS NULL, NULL,
        avg(city_age) FILTER (split = 'train') OVER (PARTITION BY tipodepropiedad, provincia)
    )) AS state_age
    FROM by_city
)
SELECT split, id, state_age AS antiguedad,
       CASE WHEN by_state.antiguedad IS NOT NULL THEN 'given' WHEN city_age IS NOT NULL THEN 'city'
            WHEN state_age IS NOT NULL THEN 'state' ELSE 'none' END AS source
FROM by_state"""
