"""DuckDB reference queries for the jobs in ``profiling``."""

from avaluo.plans.listings_sql import LISTINGS_CTES, NUMERIC_VALUES_CTES, format_each
from avaluo.schema import (
    CATEGORICAL_COLUMNS,
    COORDINATE_COLUMNS,
    FLAG_COLUMNS,
    LISTING_SCHEMA,
    MEASURE_COLUMNS,
    ZONE,
)

_NULL_COUNT_TEMPLATE = """
    SELECT split, '{0}' AS column_name, count(*) AS n_rows, count(*) - count({0}) AS n_null
    FROM listings GROUP BY split"""

NULL_PROFILE = f"""{LISTINGS_CTES}
SELECT *, floor(10000 * n_null / n_rows + 0.5) / 100 AS "percent"
FROM ({format_each(_NULL_COUNT_TEMPLATE, LISTING_SCHEMA.names, " UNION ALL ")})
WHERE (split, column_name) != ('test', 'precio')"""

NULL_PAIRS_BY_TYPE = f"""{NUMERIC_VALUES_CTES},
measures AS (SELECT * FROM numbers WHERE column_name IN {MEASURE_COLUMNS})
SELECT a.tipodepropiedad, a.column_name AS column_a, b.column_name AS column_b,
       count(*) AS n_rows, count(*) FILTER (a.x IS NULL AND b.x IS NULL) AS n_both_null
FROM measures a JOIN measures b ON a.id = b.id AND a.column_name <= b.column_name
WHERE a.tipodepropiedad IS NOT NULL
GROUP BY ALL"""

DESCRIBE_NUMERIC = f"""{NUMERIC_VALUES_CTES}
SELECT column_name, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS stddev,
       min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM numbers GROUP BY column_name"""

PRICE_TAIL_PROFILE = f"""{LISTINGS_CTES},
tails AS (
    SELECT precio, round(quantile_cont(precio, 0.01) OVER (), 6) AS p01,
           round(quantile_cont(precio, 0.99) OVER (), 6) AS p99
    FROM train
)
SELECT p01, p99, min(precio) AS min_price, max(precio) AS max_price,
       p01 / min_price AS low_ratio, max_price / p99 AS high_ratio,
       count(*) FILTER (precio < p01) AS n_below, count(*) FILTER (precio > p99) AS n_above
FROM tails GROUP BY p01, p99"""

_UNPIVOT_TEMPLATE = "SELECT '{0}' AS column_name, {0} AS value FROM train"

CATEGORY_COUNTS = f"""{LISTINGS_CTES}
SELECT column_name, value, count(*) AS n_rows
FROM ({format_each(_UNPIVOT_TEMPLATE, CATEGORICAL_COLUMNS, " UNION ALL ")})
WHERE value IS NOT NULL GROUP BY ALL"""

_DISTINCT_COUNT_TEMPLATE = (
    "SELECT '{0}' AS column_name, count(DISTINCT {0}) AS n_distinct FROM train"
)

DISTINCT_COUNTS = f"{LISTINGS_CTES} {format_each(_DISTINCT_COUNT_TEMPLATE, LISTING_SCHEMA.names, ' UNION ALL ')}"

SKEW_PROFILE = f"""{NUMERIC_VALUES_CTES},
deviations AS (
    SELECT column_name, x, if(x > -1, ln(1 + x), NULL) AS y,
           x - avg(x) OVER own AS dx, y - avg(y) OVER own AS dy
    FROM numbers WINDOW own AS (PARTITION BY column_name)
)
SELECT column_name,
       if(min(x) < max(x), avg(dx ^ 3) / avg(dx ^ 2) ^ 1.5, NULL) AS skewness,
       coalesce(skewness > 0.75, false) AS needs_log,
       if(needs_log AND min(y) < max(y), avg(dy ^ 3) / avg(dy ^ 2) ^ 1.5, NULL) AS log_skewness
FROM deviations GROUP BY column_name"""

PRICE_HISTOGRAM = f"""{LISTINGS_CTES},
binned AS (
    SELECT min(precio) OVER () AS lo, max(precio) OVER () AS hi,
           if(hi = lo, 0, least(floor(80 * (precio - lo) / (hi - lo)), 79)) AS bin
    FROM train
),
bins AS (SELECT lo, hi, unnest(range(80))::INT AS bin FROM (SELECT DISTINCT lo, hi FROM binned))
SELECT bin, lo + bin * (hi - lo) / 80 AS lower_edge, lo + (bin + 1) * (hi - lo) / 80 AS upper_edge,
       (SELECT count(*) FROM binned WHERE binned.bin = bins.bin) AS n_rows
FROM bins"""

AREA_AGREEMENT = f"""{LISTINGS_CTES}
SELECT tipodepropiedad, count(*) AS n_rows,
       count(*) FILTER (metrostotales < metroscubiertos) AS n_less,
       count(*) FILTER (metrostotales = metroscubiertos) AS n_equal,
       count(*) FILTER (metrostotales > metroscubiertos) AS n_greater,
       count(*) FILTER (metrostotales + metroscubiertos IS NULL) AS n_missing
FROM listings WHERE tipodepropiedad IS NOT NULL GROUP BY ALL"""

_UNPIVOT_CATEGORICAL_TEMPLATE = (
    "SELECT split, '{0}', 'category', {0}::VARCHAR, NULL FROM listings"
)
_UNPIVOT_NUMERIC_TEMPLATE = "SELECT split, '{0}', 'number', NULL, {0} FROM listings"

SCORING_DRIFT = f"""{LISTINGS_CTES},
cells(split, column_name, kind, label, x) AS (
    {format_each(_UNPIVOT_CATEGORICAL_TEMPLATE, (*CATEGORICAL_COLUMNS, ZONE, *FLAG_COLUMNS), " UNION ALL ")}
    UNION ALL {format_each(_UNPIVOT_NUMERIC_TEMPLATE, (*MEASURE_COLUMNS, *COORDINATE_COLUMNS), " UNION ALL ")}
    UNION ALL SELECT split, 'fecha', 'number', NULL, epoch_us(fecha) FROM listings
), counts AS (
    SELECT column_name, kind, x,
           count(coalesce(label, x::VARCHAR)) FILTER (split = 'train') AS a,
           count(coalesce(label, x::VARCHAR)) FILTER (split = 'test') AS b
    FROM cells GROUP BY column_name, kind, label, x
), shares AS (
    SELECT *, sum(a) OVER whole AS n_a, sum(b) OVER whole AS n_b,
           abs(sum(a) OVER rising / n_a - sum(b) OVER rising / n_b) AS gap,
           x BETWEEN min(if(a > 0, x, NULL)) OVER whole
               AND max(if(a > 0, x, NULL)) OVER whole AS seen
    FROM counts
    WINDOW whole AS (PARTITION BY column_name), rising AS (PARTITION BY column_name ORDER BY x)
)
SELECT column_name, kind, n_a::BIGINT AS n_train, n_b::BIGINT AS n_test,
       sum(if(a > 0 OR seen, 0, b))::BIGINT AS n_unseen,
       CASE WHEN n_a * n_b = 0 THEN NULL WHEN kind = 'number' THEN max(gap)
            ELSE sum(abs(a / n_a - b / n_b)) / 2 END AS distance
FROM shares GROUP BY column_name, kind, n_a, n_b"""
