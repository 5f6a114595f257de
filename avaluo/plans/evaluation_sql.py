"""DuckDB SQL equivalents of the jobs in ``evaluation``."""

from avaluo.plans.listings_sql import KEY_DIGEST

HOLDOUT_SPLIT = f"""
SELECT id, ('0x' || {KEY_DIGEST}[:8])::BIGINT / 2 ^ 32 AS u,
       if(u < 0.25, 'holdout', 'fit') AS split,
       if(u < 0.25, NULL, ('0x' || {KEY_DIGEST}[25:])::BIGINT % 5)::INT AS fold
FROM listings_train"""

_ESTIMATES_CTES = """
WITH estimates AS (
    SELECT model, id, avg(DISTINCT target) AS estimate
    FROM price_estimates WHERE isfinite(target) GROUP BY ALL
),
errors AS (
    SELECT model, id, precio, estimate, precio - estimate AS residual,
           if(estimate > -1, abs(ln(1 + precio) - ln(1 + estimate)), NULL) AS log_error
    FROM estimates LEFT JOIN listings_train USING (id)
)"""

ESTIMATE_SCORES = f"""{_ESTIMATES_CTES},
scores AS (
    SELECT model, count(precio) AS n_scored, count(*) - count(precio) AS n_unmatched,
           avg(abs(residual)) AS mae, sqrt(avg(residual ^ 2)) AS rmse,
           sqrt(avg(log_error ^ 2)) AS rmsle, count(precio) - count(log_error) AS n_skipped,
           100 - 100 * avg(abs(residual) / precio) AS accuracy
    FROM errors GROUP BY model
)
SELECT *, 100 * (accuracy / (SELECT nullif(accuracy, 0) FROM scores WHERE model = 'linear') - 1)
          AS gain_percent
FROM scores"""

RESIDUAL_OUTLIERS = f"""{_ESTIMATES_CTES}
SELECT *, sqrt(avg(residual ^ 2) OVER (PARTITION BY model)) AS model_rmse
FROM errors QUALIFY abs(residual) > model_rmse"""

RESIDUAL_HISTOGRAM = f"""{_ESTIMATES_CTES},
binned AS (
    SELECT model, min(residual) OVER own AS lo, max(residual) OVER own AS hi,
           if(hi = lo, 0, least(floor(50 * (residual - lo) / (hi - lo)), 49)) AS bin
    FROM errors WHERE residual IS NOT NULL WINDOW own AS (PARTITION BY model)
),
bins AS (SELECT *, unnest(range(50))::INT AS bin FROM (SELECT DISTINCT model, lo, hi FROM binned))
SELECT model, bin, lo + bin * (hi - lo) / 50 AS lower_edge,
       (SELECT count(*) FROM binned b WHERE (b.model, b.bin) = (bins.model, bins.bin)) AS n_rows
FROM bins"""

BLEND_ESTIMATES = f"""{_ESTIMATES_CTES}
SELECT id, max(estimate) FILTER (model = 'forest') AS forest,
       max(estimate) FILTER (model = 'boosting') AS boosting,
       0.4 * forest + 0.6 * boosting AS target, (forest + boosting) / 2 AS target_equal
FROM estimates WHERE model IN ('forest', 'boosting') GROUP BY id"""

LISTINGS_WITHOUT_ESTIMATES = """
SELECT id, tipodepropiedad, ciudad, fecha, precio
FROM listings_train ANTI JOIN price_estimates USING (id)"""
