"""DuckDB reference queries for the jobs in ``preparation``."""

from avaluo.plans.listings_sql import (
    CATEGORY_LIST,
    FLAG_LIST,
    HAS_CATEGORIES,
    LISTINGS_CTES,
    MEASURE_LIST,
    format_each,
    build_fences_sql,
)
from avaluo.schema import (
    BATHROOMS,
    CATEGORICAL_COLUMNS,
    GARAGES,
    MEASURE_COLUMNS,
    ROOMS,
)


def _build_modes_sql(table: str, group_by: str) -> str:
    return f"""
    SELECT {group_by}, {{0}} AS mode FROM {table} WHERE {{0}} IS NOT NULL GROUP BY {group_by}, {{0}}
    QUALIFY row_number() OVER (PARTITION BY {group_by} ORDER BY count(*) DESC, {{0}}) = 1"""


def _build_imputation_sql(table: str, columns: tuple[str, ...], group_by: str) -> str:
    modes_template = _build_modes_sql(
        f"(SELECT * FROM {table} WHERE split = 'train')", group_by
    )
    joins = format_each(
        f"LEFT JOIN ({modes_template}) {{0}}_modes USING ({group_by})", columns, " "
    )
    imputed_columns = format_each("coalesce(own.{0}, {0}_modes.mode) AS {0}", columns)
    return f"SELECT own.* REPLACE ({imputed_columns}) FROM {table} own {joins}"


_GLOBAL_MODE_FILL_TEMPLATE = """coalesce({0}, (
    SELECT {0} FROM unfilled WHERE split = 'train' GROUP BY {0} ORDER BY count(*) DESC, {0} LIMIT 1
)) AS {0}"""

# Defines the "filled" CTE by imputing "unfilled" with statistics from its "train" split.
IMPUTED_CTES = f"""
placed AS (
    SELECT * REPLACE (
        coalesce(metrostotales, metroscubiertos) AS metrostotales, {format_each(_GLOBAL_MODE_FILL_TEMPLATE, CATEGORICAL_COLUMNS)}
    ) FROM unfilled
),
by_city AS ({_build_imputation_sql("placed", (BATHROOMS, ROOMS, GARAGES), "tipodepropiedad, ciudad")}),
by_type AS ({_build_imputation_sql("by_city", (BATHROOMS, ROOMS), "tipodepropiedad")}),
filled AS (SELECT * REPLACE ({format_each("coalesce({0}, 0) AS {0}", MEASURE_COLUMNS)}) FROM by_type)"""

_CLEANED_CTES = f"""{IMPUTED_CTES},
priced AS (SELECT *, precio / nullif(metrostotales, 0) AS x FROM filled),
repaired AS (
    SELECT * REPLACE (greatest(metrostotales, metroscubiertos) AS metrostotales)
    FROM ({build_fences_sql("priced", "x")}) WHERE split = 'test' OR inside
)"""

_UNIMPUTED_CTES = f"""{LISTINGS_CTES},
unfilled AS (SELECT * FROM listings WHERE split = 'test' OR ({HAS_CATEGORIES}))"""

FILL_LISTINGS = f"""{_UNIMPUTED_CTES}, {IMPUTED_CTES}
SELECT split, id, {CATEGORY_LIST}, {MEASURE_LIST} FROM filled"""

STANDARD_CTES = f"""{_UNIMPUTED_CTES}, {_CLEANED_CTES},
standard AS (
    SELECT split, id, {CATEGORY_LIST}, {format_each("trunc({0})::INT AS {0}", MEASURE_COLUMNS)}, {FLAG_LIST},
           trunc(garages)::INT + piscina + usosmultiples + gimnasio AS extras,
           day(fecha)::INT AS dia, month(fecha)::INT AS mes, year(fecha)::INT AS anio, precio
    FROM repaired
)"""

PREPARE_STANDARD = f"{STANDARD_CTES} SELECT * FROM standard"

PREPARE_COMPACT = f"""{STANDARD_CTES}
SELECT * EXCLUDE (garages, gimnasio, usosmultiples, piscina, dia, mes) REPLACE (
    CASE WHEN antiguedad <= 20 THEN 1 WHEN antiguedad <= 40 THEN 2 WHEN antiguedad <= 60 THEN 3
         ELSE 4 END AS antiguedad
) FROM standard"""

PREPARE_ANALYSIS = f"""{LISTINGS_CTES},
unfilled AS (
    SELECT 'train' AS split, * FROM train
    WHERE {HAS_CATEGORIES} AND (
        metroscubiertos IS NOT NULL OR tipodepropiedad IN ('Terreno', 'Terreno comercial', 'Lote'))
), {_CLEANED_CTES}
SELECT id, {CATEGORY_LIST}, {MEASURE_LIST}, fecha, {FLAG_LIST}, precio,
       precio / 19.54 AS precio_dolar, precio / nullif(metrostotales, 0) AS precio_m2,
       garages + piscina + usosmultiples + gimnasio AS extras
FROM repaired"""

# Listings with rebased ages and areas imputed according to each type's covered-area null rate.
AGE_AND_AREA_CTES = f"""{LISTINGS_CTES},
habits AS (
    SELECT tipodepropiedad, 5 * count(*) FILTER (metroscubiertos IS NULL) >= 2 * count(*) AS unbuilt
    FROM train GROUP BY ALL
),
measured AS (
    SELECT *, metroscubiertos + metrostotales AS metros, precio / nullif(metros, 0) AS precio_mt2
    FROM (
        SELECT listings.* REPLACE (
            antiguedad + 2016 - year(fecha) AS antiguedad,
            coalesce(metroscubiertos, if(unbuilt, 0, metrostotales), 0) AS metroscubiertos,
            coalesce(metrostotales, if(unbuilt, 0, metroscubiertos), 0) AS metrostotales
        ) FROM listings LEFT JOIN habits USING (tipodepropiedad)
    )
)"""

_GROUP_PRESENCE_TEMPLATE = """
    SELECT tipodepropiedad FROM train GROUP BY tipodepropiedad, {0}
    QUALIFY {0} IS NOT NULL AND count(*) = max(count(*)) OVER (PARTITION BY tipodepropiedad)"""

REBASED_CTES = f"""{AGE_AND_AREA_CTES},
dwellings AS ({format_each(_GROUP_PRESENCE_TEMPLATE, (BATHROOMS, ROOMS), " UNION ")}),
rebased AS (
    SELECT split, id, {CATEGORY_LIST}, {format_each("coalesce({0}, 0) AS {0}", MEASURE_COLUMNS)}, idzona,
           {FLAG_LIST}, year(fecha)::INT AS anio,
           coalesce(tipodepropiedad IN (FROM dwellings), false) AS habitable,
           metros, precio, precio_mt2
    FROM ({build_fences_sql("measured", "precio_mt2")})
    WHERE split = 'test' OR tipodepropiedad IS NULL
       OR (inside AND tipodepropiedad NOT IN ('Garage', 'Hospedaje'))
)"""

PREPARE_REBASED = f"{REBASED_CTES} SELECT * FROM rebased"

_BINARY_ENCODING_TEMPLATE = """lpad(
    bin(coalesce(list_position((SELECT list_sort(list_distinct(list({0}))) FROM typed), {0}), 0)),
    length(bin((SELECT count(DISTINCT {0}) FROM typed)))::INT, '0') AS {0}_bits"""

LOG_TRANSFORMED_CTES = f"""{LISTINGS_CTES},
typed AS (SELECT * FROM train WHERE tipodepropiedad IS NOT NULL),
ruled AS (
    SELECT * REPLACE (
        if(bare OR (land AND metrostotales IS NULL AND antiguedad IS NULL), 0, antiguedad)
            AS antiguedad,
        {format_each("if(bare, 0, coalesce({0}, 0)) AS {0}", (ROOMS, GARAGES, BATHROOMS))},
        if(metroscubiertos > -1, ln(1 + metroscubiertos), 0) AS metroscubiertos,
        if(metrostotales > -1, ln(1 + metrostotales), 0) AS metrostotales
    ) FROM (
        SELECT *, tipodepropiedad = 'Terreno' AS land, land AND metroscubiertos IS NULL AS bare
        FROM listings WHERE split = 'test' OR tipodepropiedad IS NOT NULL
    )
),
labelled AS (
    SELECT split, id, titulo, {format_each(_BINARY_ENCODING_TEMPLATE, CATEGORICAL_COLUMNS)}, {MEASURE_LIST}, idzona,
           epoch_ns(fecha) AS fecha, {FLAG_LIST}, abs(metroscubiertos + metrostotales) AS metros,
           precio, ln(1 + precio) AS logprecio, ln(1 + precio / nullif(metros, 0)) AS logpreciomt2
    FROM ruled
),
logged AS (
    SELECT * EXCLUDE (q1, q3, lower_fence, upper_fence, inside)
    FROM ({build_fences_sql("labelled", "logpreciomt2", "split")}) WHERE inside IS NOT false
)"""

PREPARE_LOG = f"{LOG_TRANSFORMED_CTES} SELECT * EXCLUDE (titulo) FROM logged"
