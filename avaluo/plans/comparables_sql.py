"""DuckDB SQL equivalents of the jobs in ``comparables``.

These queries compare every pair of rows, so they are only suitable for small test tables.
"""

from collections.abc import Sequence

from avaluo.plans.comparables import ENCODED_FEATURES
from avaluo.plans.encoding_sql import LISTINGS_WITH_LEVELS
from avaluo.plans.listings_sql import FLAG_LIST, KEY_DIGEST, LISTINGS_CTES, format_each
from avaluo.plans.preparation_sql import REBASED_CTES
from avaluo.plans.recipes import REBASED_NUMERIC_FEATURES
from avaluo.schema import CATEGORICAL_COLUMNS, MEASURE_COLUMNS

_IN_FIT_SPLIT = f"{KEY_DIGEST} >= '3333'"


def _votes(
    source: str, train_condition: str, features: Sequence[str], max_k: int
) -> str:
    """Build a k-NN query that returns the k-th neighbour and majority vote per non-training row.

    The query covers every k up to ``max_k``. ``source`` must have ``id``, ``label`` and ``kind``
    columns; the neighbour search is partitioned by ``kind``.
    """
    train_window = f"FILTER ({train_condition}) OVER (PARTITION BY kind)"
    scale = f"if(min({{0}}) {train_window} < max({{0}}) {train_window}, stddev_pop({{0}}) {train_window}, 1)"
    squared_distance = format_each("(q.{0} - n.{0}) * (q.{0} - n.{0})", features, " + ")
    return f"""
    WITH scaled AS MATERIALIZED (
        SELECT id, kind, label, {train_condition} AS known,
               {format_each(f"({{0}} - avg({{0}}) {train_window}) / {scale} AS {{0}}", features)}
        FROM {source}
    ),
    closest AS (
        SELECT q.id, q.kind, q.label, min({{
            'distance': round(sqrt({squared_distance}), 9),
            'id': n.id, 'label': n.label
        }}, {max_k}) AS found
        FROM (FROM scaled WHERE NOT known) q JOIN (FROM scaled WHERE known) n USING (kind)
        GROUP BY ALL
    ),
    ballots AS (
        SELECT id, kind, label, k, found[k].id AS neighbour_id, unnest(found[:k]).label AS vote
        FROM (SELECT *, generate_subscripts(found, 1)::INT AS k FROM closest)
    )
    SELECT * FROM ballots GROUP BY id, kind, label, k, neighbour_id, vote
    QUALIFY row_number() OVER (PARTITION BY id, k ORDER BY count(*) DESC, vote) = 1"""


_RMSLE = "sqrt(avg((ln(1 + label) - ln(1 + vote)) ^ 2))"

_ENCODED_CTES = f"""{LISTINGS_CTES},
coded AS (
    SELECT split, id, 0 AS kind, precio AS label,
           {format_each("coalesce({0}_level.ordinal, 0) - 1 AS {0}", CATEGORICAL_COLUMNS)},
           {format_each("coalesce({0}, 0) AS {0}", MEASURE_COLUMNS[:-1])},
           coalesce(metrostotales, metroscubiertos, 0) AS metrostotales,
           coalesce(idzona, (SELECT avg(idzona) FROM train)) AS idzona,
           year(fecha) AS anio, {FLAG_LIST}
    FROM {LISTINGS_WITH_LEVELS} WHERE split = 'test' OR idzona IS NOT NULL
)"""

ENCODED_LISTINGS = f"{_ENCODED_CTES} SELECT * FROM coded"

VALUE_WITH_NEIGHBOURS = f"""{_ENCODED_CTES}
SELECT id, max(neighbour_id) FILTER (k = 1) AS first_id,
       max(neighbour_id) FILTER (k = 2) AS second_id, arg_max(vote, k) AS target
FROM ({_votes("coded", "split = 'train'", ENCODED_FEATURES, 2)}) GROUP BY id"""

NEIGHBOUR_K_SWEEP = f"""{_ENCODED_CTES}
SELECT k, count(*) AS n_holdout, {_RMSLE} AS rmsle, avg((vote != label)::INT) AS miss_rate,
       row_number() OVER (ORDER BY rmsle, k) = 1 AS best
FROM ({_votes("coded WHERE split = 'train'", _IN_FIT_SPLIT, ENCODED_FEATURES, 9)})
WHERE k >= 2 GROUP BY k"""

_BY_TYPE_CTES = f"""{REBASED_CTES},
with_type AS (FROM rebased WHERE split = 'test' OR tipodepropiedad IS NOT NULL),
typed AS (
    SELECT * REPLACE (habitable::INT AS habitable, coalesce(idzona, (
               SELECT idzona FROM with_type WHERE split = 'train' AND idzona IS NOT NULL
               GROUP BY idzona ORDER BY count(*) DESC, idzona LIMIT 1
           )) AS idzona),
           coalesce(tipodepropiedad, 'Casa') AS kind, precio AS label
    FROM with_type
),
sweep AS (
    SELECT kind, k, count(*) AS n_holdout, {_RMSLE} AS rmsle,
           row_number() OVER (PARTITION BY kind ORDER BY round(rmsle, 9), k) = 1 AS best
    FROM ({_votes("typed WHERE split = 'train'", _IN_FIT_SPLIT, REBASED_NUMERIC_FEATURES, 9)})
    GROUP BY kind, k
)"""

NEIGHBOUR_K_BY_TYPE = (
    f"{_BY_TYPE_CTES} SELECT * RENAME (kind AS tipodepropiedad) FROM sweep"
)

VALUE_WITH_TYPE_NEIGHBOURS = f"""{_BY_TYPE_CTES}
SELECT id, kind AS tipodepropiedad, k, vote AS target
FROM ({_votes("typed", "split = 'train'", REBASED_NUMERIC_FEATURES, 9)}) votes
WHERE k = coalesce((SELECT k FROM sweep WHERE best AND sweep.kind = votes.kind), 1)"""


def _build_classification_ctes(max_k: int) -> str:
    return f"""{LISTINGS_CTES},
measures AS (
    SELECT id, 0 AS kind, tipodepropiedad AS label, {format_each("coalesce({0}, 0) AS {0}", MEASURE_COLUMNS)}
    FROM train WHERE tipodepropiedad IS NOT NULL
),
votes AS ({_votes("measures", _IN_FIT_SPLIT, MEASURE_COLUMNS, max_k)}),
verdicts AS (SELECT label AS actual, arg_max(vote, k) AS predicted FROM votes GROUP BY id, label)"""


NEIGHBOUR_CONFUSION_MATRIX = f"""{_build_classification_ctes(5)}
SELECT actual, predicted, count(*) AS n_rows FROM verdicts GROUP BY ALL"""

NEIGHBOUR_CLASS_REPORT = f"""{_build_classification_ctes(10)}
SELECT kind AS tipodepropiedad, count(*) FILTER (actual = kind) AS support,
       coalesce(avg((actual = kind)::INT) FILTER (predicted = kind), 0) AS "precision",
       coalesce(avg((predicted = kind)::INT) FILTER (actual = kind), 0) AS recall,
       coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1
FROM (SELECT *, unnest(list_distinct([actual, predicted])) AS kind FROM verdicts) GROUP BY kind"""

NEIGHBOUR_CLASS_K_SWEEP = f"""{_build_classification_ctes(39)}
SELECT k, count(*) FILTER (vote != label) AS n_wrong, n_wrong / count(*) AS error_rate,
       row_number() OVER (ORDER BY n_wrong, k) = 1 AS best
FROM votes GROUP BY k"""
