"""DuckDB reference queries for the jobs in ``market``."""

from avaluo.plans.listings_sql import (
    HAS_CATEGORIES,
    LISTINGS_CTES,
    NUMERIC_VALUES_CTES,
    UNIT_PRICE,
    format_each,
    build_fences_sql,
)
from avaluo.schema import FLAG_COLUMNS


def _build_correlation_sql(x: str, y: str, condition: str = "true") -> str:
    pair_filter = f"FILTER ({condition} AND {x} IS NOT NULL AND {y} IS NOT NULL)"
    has_variance = f"min({x}) {pair_filter} < max({x}) {pair_filter} AND min({y}) {pair_filter} < max({y}) {pair_filter}"
    return f"if({has_variance}, round(corr({x}, {y}) {pair_filter}, 6), NULL)"


_BOX_PLOT_AGGREGATES = """
    count(*) AS n_rows, q1, quantile_cont(x, 0.5) AS median, q3,
    min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers"""

TYPICAL_UNIT_PRICE = f"""{LISTINGS_CTES},
prices AS (SELECT tipodepropiedad, {UNIT_PRICE} AS x FROM train WHERE {HAS_CATEGORIES})
SELECT tipodepropiedad, count(*) AS rows_before, count(*) FILTER (inside) AS rows_kept,
       quantile_cont(x, 0.5) FILTER (inside) AS median_unit_price
FROM ({build_fences_sql("prices", "x")}) GROUP BY ALL"""

PRICE_BY_STATE = f"""{LISTINGS_CTES}
SELECT provincia, count(*) AS n_rows, avg(precio) AS mean_price, median(precio) AS median_price,
       row_number() OVER (ORDER BY mean_price DESC, provincia)::INT AS rank
FROM train WHERE provincia IS NOT NULL GROUP BY provincia"""

TYPE_CITY_STATS = f"""{LISTINGS_CTES}
SELECT tipodepropiedad, ciudad, count(*) AS n_rows, avg(garages) AS mean_garages,
       avg(precio) AS mean_price, median(precio) AS median_price
FROM train WHERE tipodepropiedad IS NOT NULL AND ciudad IS NOT NULL GROUP BY ALL"""

PRICE_BY_AMENITIES = f"""{LISTINGS_CTES}
SELECT concat_ws(' ', {format_each("if({0} = 1, '{0}', NULL)", FLAG_COLUMNS)}) AS amenities,
       count(*) AS n_rows, avg(precio) AS mean_price, median(precio) AS median_price
FROM train GROUP BY ALL"""

ZONES_PER_CITY = f"""{LISTINGS_CTES}
SELECT ciudad, count(*) AS n_rows, count(DISTINCT idzona) AS n_zones,
       row_number() OVER (ORDER BY n_rows DESC, ciudad) <= 10 AS top_ten
FROM train WHERE ciudad IS NOT NULL GROUP BY ciudad"""

PRICE_BOX_BY_YEAR = f"""{LISTINGS_CTES},
prices AS (SELECT year(fecha)::INT AS anio, precio AS x FROM train)
SELECT anio, {_BOX_PLOT_AGGREGATES} FROM ({build_fences_sql("prices", "x", "anio")}) GROUP BY ALL"""

UNIT_PRICE_BOX_BY_TYPE = f"""{LISTINGS_CTES},
prices AS (
    SELECT tipodepropiedad, {UNIT_PRICE} AS x FROM train
    WHERE tipodepropiedad IS NOT NULL AND x IS NOT NULL
),
staged AS (
    SELECT tipodepropiedad, 'before' AS stage, x FROM prices
    UNION ALL SELECT tipodepropiedad, 'after', x FROM ({build_fences_sql("prices", "x")}) WHERE inside
)
SELECT tipodepropiedad, stage, {_BOX_PLOT_AGGREGATES}
FROM ({build_fences_sql("staged", "x", "tipodepropiedad, stage")}) GROUP BY ALL"""

AGE_TREND_BY_TYPE = f"""{LISTINGS_CTES},
prices AS (
    SELECT tipodepropiedad, antiguedad + 2016 - year(fecha) AS age,
           coalesce(metrostotales, metroscubiertos) + coalesce(metroscubiertos, metrostotales) AS m,
           precio / m AS x
    FROM train
    WHERE tipodepropiedad IN ('Casa', 'Casa en condominio', 'Apartamento', 'Local Comercial')
      AND m > 0
),
points AS (
    SELECT tipodepropiedad, age, avg(x) AS y FROM ({build_fences_sql("prices", "x")})
    WHERE inside AND age <= 10 GROUP BY ALL
)
SELECT tipodepropiedad, count(*) AS n_points,
       if(n_points > 1, regr_slope(y, age), NULL) AS slope,
       if(n_points > 1, regr_intercept(y, age), NULL) AS intercept
FROM points GROUP BY tipodepropiedad"""

CORRELATION_MATRIX = f"""{NUMERIC_VALUES_CTES},
dated AS (
    SELECT id, column_name, x FROM numbers
    UNION ALL SELECT id, 'ts', epoch_ns(fecha)::DOUBLE FROM train
    UNION ALL SELECT id, 'anio_mes', 100 * year(fecha) + month(fecha) FROM train
)
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.x + b.x) AS n_pairs,
       {_build_correlation_sql("a.x", "b.x")} AS r
FROM dated a JOIN dated b ON a.id = b.id AND a.column_name <= b.column_name
GROUP BY ALL"""

PRICE_CORRELATES = f"""{NUMERIC_VALUES_CTES}
SELECT column_name, {_build_correlation_sql("x", "precio")} AS r, coalesce(abs(r) >= 0.5, false) AS strong,
       row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, column_name)::INT AS rank
FROM numbers WHERE column_name != 'precio' GROUP BY column_name"""

SEGMENT_CORRELATION = f"""{NUMERIC_VALUES_CTES}
SELECT tipodepropiedad, column_name, count(x) AS n_pairs, {_build_correlation_sql("x", "precio")} AS r,
       count(x) FILTER (metrostotales = metroscubiertos) AS n_equal,
       {_build_correlation_sql("x", "precio", "metrostotales = metroscubiertos")} AS r_equal,
       r - r_equal AS change
FROM numbers WHERE column_name != 'precio' AND tipodepropiedad IS NOT NULL
GROUP BY tipodepropiedad, column_name"""
