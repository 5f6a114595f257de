"""DuckDB SQL equivalents of the jobs in ``linear_valuation`` that do not require a solver."""

from avaluo.plans.listings_sql import KEY_DIGEST, LISTINGS_CTES


def _build_area_regression_cte(table: str) -> str:
    return f"""
line AS (
    SELECT avg(area) AS mean_area, avg(precio) AS mean_price,
           if(min(area) < max(area), regr_slope(precio, area), 0) AS slope
    FROM (SELECT precio, coalesce(metroscubiertos, avg(metroscubiertos) OVER (), 0) AS area
          FROM {table})
)"""


_LINEAR_PREDICTION = (
    "(SELECT mean_price + slope * coalesce(metroscubiertos - mean_area, 0) FROM line)"
)

VALUE_WITH_AREA_LINE = f"""{LISTINGS_CTES}, {_build_area_regression_cte("train")}
SELECT id, {_LINEAR_PREDICTION} AS target FROM test"""

BASELINE_SCORES = f"""{LISTINGS_CTES},
divided AS (SELECT *, if({KEY_DIGEST} < '4', 'holdout', 'fit') AS split FROM train),
{_build_area_regression_cte("divided WHERE split = 'fit'")},
predictions AS (
    SELECT 'one' AS model, split, precio, 1::DOUBLE AS p FROM divided
    UNION ALL SELECT 'mean', split, precio, (SELECT mean_price FROM line) FROM divided
    UNION ALL SELECT 'area_line', split, precio, {_LINEAR_PREDICTION} FROM divided
)
SELECT model, split, count(*) AS n_rows, avg(abs(p - precio)) AS mae,
       sqrt(avg(if(p > -1, (ln(1 + precio) - ln(1 + p)) ^ 2, NULL))) AS rmsle,
       count(*) FILTER (p <= -1) AS n_skipped
FROM predictions GROUP BY ALL"""
