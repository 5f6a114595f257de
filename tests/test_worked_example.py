"""Test jobs against manually calculated results for eight synthetic listings."""

from datetime import datetime
from math import log, sqrt

import pytest

from avaluo import schema
from avaluo.plans import evaluation, market, preparation, profiling
from tests.odd_tables import listing, write_table
from tests.support import JobRuns

TRAIN = [
    listing(1),
    listing(
        2, metrostotales=None, banos=None, antiguedad=None, piscina=1, precio=1.1e6
    ),
    listing(
        3,
        metroscubiertos=150.5,
        metrostotales=100,
        antiguedad=41,
        fecha=datetime(2014, 2, 3),
    ),
    listing(
        4,
        metrostotales=100,
        ciudad="Sol",
        garages=None,
        habitaciones=None,
        precio=1.3e6,
    ),
    listing(5, precio=12e6),
    listing(
        6,
        tipodepropiedad="Terreno",
        metroscubiertos=None,
        metrostotales=500,
        precio=0.4e6,
    )
    | {"habitaciones": None, "banos": None},
    listing(7, tipodepropiedad=None),
]
TEST = [
    listing(8, tipodepropiedad=None, ciudad="Nueva", banos=None)
    | {"metroscubiertos": None, "metrostotales": 80}
]
ESTIMATES = [(1, 1.0e6), (1, 1.2e6), (1, 1.2e6), (2, 1.8e6), (3, None), (99, 5.0)]

# Map each job to (key columns, columns to check, expected values by key).
EXPECTED_PREPARATION_RESULTS = {
    # Houses cost 10,000 to 13,000 per square metre; listing 5 is an outlier at 100,000.
    preparation.prepare_standard: (
        "id",
        "antiguedad habitaciones garages banos metroscubiertos metrostotales extras mes",
        {
            1: (5, 3, 1, 2, 100, 120, 1, 6),
            2: (0, 3, 1, 2, 100, 100, 2, 6),
            3: (41, 3, 1, 2, 150, 150, 1, 2),
            4: (5, 3, 0, 2, 100, 100, 0, 6),
            6: (5, 0, 1, 0, 0, 500, 1, 6),
            8: (5, 3, 1, 2, 0, 80, 1, 6),
        },
    ),
    preparation.prepare_compact: (
        "id",
        "antiguedad extras",
        {1: (1, 1), 2: (1, 2), 3: (3, 1), 4: (1, 0), 6: (1, 1), 8: (1, 1)},
    ),
    preparation.prepare_rebased: (
        "id",
        "antiguedad habitable metros",
        {
            1: (5, True, 220),
            2: (0, True, 200),
            3: (43, True, 250.5),
            4: (5, True, 200),
            6: (5, False, 500),
            7: (5, False, 220),
            8: (5, False, 160),
        },
    ),
    # Label outlier bounds are about 10.97 and 13.02; listing 6 has 11.07, listing 5 has 14.06.
    preparation.prepare_log: (
        "id",
        "tipodepropiedad_bits ciudad_bits metros",
        {
            1: ("01", "01", log(101 * 121)),
            2: ("01", "01", log(101)),
            3: ("01", "01", log(151.5 * 101)),
            4: ("01", "10", log(101 * 101)),
            6: ("10", "01", log(501)),
            8: ("00", "00", log(81)),
        },
    ),
    preparation.prepare_analysis: (
        "id",
        "precio_m2 extras",
        {
            1: (10_000, 1),
            2: (11_000, 2),
            3: (1.2e6 / 150.5, 1),
            4: (13_000, 0),
            6: (800, 1),
        },
    ),
    evaluation.residual_outliers: (
        "id",
        "residual model_rmse",
        {2: (-700_000, 500_000)},
    ),
}
EXPECTED_PROFILING_RESULTS = {
    profiling.null_profile: (
        ["split", "column_name"],
        "n_rows n_null percent",
        {("train", "banos"): (7, 2, 28.57), ("test", "ciudad"): (1, 0, 0)},
    ),
    profiling.null_pairs_by_type: (
        ["tipodepropiedad", "column_a", "column_b"],
        "n_rows n_both_null",
        {
            ("Terreno", "banos", "habitaciones"): (1, 1),
            ("Casa", "banos", "habitaciones"): (5, 0),
        },
    ),
    profiling.describe_numeric: (
        "column_name",
        "n_values mean q1 median q3",
        {
            "precio": (7, 18.4e6 / 7, 1.15e6, 1.2e6, 1.25e6),
            "antiguedad": (6, 11, 5, 5, 5),
        },
    ),
    profiling.price_tail_profile: (
        "n_below",
        "p01 p99 n_above",
        {1: (442_000, 11_358_000, 1)},
    ),
    profiling.skew_profile: (
        "column_name",
        "skewness needs_log",
        {"piscina": (5 / sqrt(6), True)},
    ),
    profiling.price_histogram: (
        "bin",
        "lower_edge n_rows",
        {0: (400_000, 1), 1: (545_000, 0), 5: (1_125_000, 3), 79: (11_855_000, 1)},
    ),
    profiling.area_agreement: (
        "tipodepropiedad",
        "n_less n_equal n_greater n_missing",
        {"Casa": (1, 1, 2, 1), "Terreno": (0, 0, 0, 1)},
    ),
    profiling.category_counts: (
        "value",
        "n_rows",
        {"Casa": (5,), "Alba": (6,), "Norte": (7,)},
    ),
    profiling.distinct_counts: (
        "column_name",
        "n_distinct",
        {"metrostotales": (3,), "lat": (0,)},
    ),
    profiling.scoring_drift: (
        "column_name",
        "n_train n_unseen distance",
        {
            "metrostotales": (6, 1, 1),
            "antiguedad": (6, 0, 1 / 6),
            "ciudad": (7, 1, 1),
            "piscina": (7, 0, 1 / 7),
        },
    ),
    market.price_box_by_year: (
        "anio",
        "q1 q3 whisker_low whisker_high n_outliers",
        {2016: (1.125e6, 1.275e6, 1.1e6, 1.3e6, 2)},
    ),
}


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("example")
    write_table(data_dir / "listings_train.parquet", TRAIN, schema.LISTING_SCHEMA)
    write_table(
        data_dir / "listings_test.parquet", TEST, schema.UNPRICED_LISTING_SCHEMA
    )
    estimates = [
        {"id": key, "model": "m", "target": target} for key, target in ESTIMATES
    ]
    write_table(data_dir / "price_estimates.parquet", estimates, schema.ESTIMATE_SCHEMA)
    with JobRuns(spark, str(data_dir), data_dir / "out") as runs:
        for job in EXPECTED_PREPARATION_RESULTS | EXPECTED_PROFILING_RESULTS:
            runs.start(job)
        yield runs


@pytest.mark.parametrize(
    "case", list(EXPECTED_PREPARATION_RESULTS | EXPECTED_PROFILING_RESULTS)
)
def test_job_matches_manually_calculated_result(example, case):
    key, columns, expected = (
        EXPECTED_PREPARATION_RESULTS | EXPECTED_PROFILING_RESULTS
    )[case]
    actual = example.result(case).set_index(key)[columns.split()]
    if case in EXPECTED_PREPARATION_RESULTS:
        assert sorted(actual.index) == list(expected)
    for row_key, expected_row in expected.items():
        assert actual.loc[row_key].tolist() == pytest.approx(expected_row)
