"""The first look at a new listings export."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from avaluo.operators import profiles
from avaluo.operators.correlations import target_correlation_from_matrix
from avaluo.operators.lookup import create_local_dataframe
from avaluo.plans import market, profiling
from avaluo.schema import NUMERIC_COLUMNS, NUMERIC_PREDICTORS, PRICE
from avaluo.session import parallel_map
from avaluo.sources.outputs import Outputs
from avaluo.sources.storage import materialize
from avaluo.sources.tables import read_training_listings

# The jobs whose results make up each section; a report is stored under its job's name.
SECTIONS = {
    "gaps": [profiling.null_profile, profiling.null_pairs_by_type],
    "distributions": [
        profiling.describe_numeric,
        profiling.skew_profile,
        profiling.price_histogram,
        profiling.price_tail_profile,
    ],
    "counts": [
        profiling.category_counts,
        profiling.distinct_counts,
        market.zones_per_city,
    ],
    "prices": [market.price_by_state, market.type_city_stats, market.price_box_by_year],
    "correlations": [market.correlation_matrix, market.price_correlates],
}


def _profile_with_shared_scans(
    spark: SparkSession, data_dir: str
) -> dict[Callable, DataFrame]:
    """The results of the jobs that read most columns, two from each scan.

    Titles and descriptions, which are most of the table's bytes, are thus read only once.
    """
    rows = read_training_listings(spark, data_dir)
    summaries = [
        profiles.compute_column_counts(rows),
        profiles.compute_column_moments(rows, NUMERIC_COLUMNS),
        market.correlation_matrix(spark, data_dir),
    ]
    counts, moments, matrix = parallel_map(spark, materialize, summaries)
    names = create_local_dataframe(
        spark, [(name,) for name in rows.columns], "column_name string"
    )
    every_column = names.join(counts, "column_name", "left").fillna(0)
    return {
        profiling.null_profile: profiles.compute_null_percentages(every_column),
        profiling.distinct_counts: counts.select("column_name", "n_distinct"),
        profiling.describe_numeric: profiles.with_quartiles(
            moments, rows, NUMERIC_COLUMNS
        ),
        profiling.skew_profile: profiles.recommend_log_transform(moments),
        market.correlation_matrix: matrix,
        market.price_correlates: target_correlation_from_matrix(
            matrix, NUMERIC_PREDICTORS, PRICE
        ),
    }


def exploration_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile the training listings in one run: gaps, distributions, counts, prices, correlations.

    Writes each table under ``reports`` and returns the table of contents.
    """
    out = Outputs(spark, out_dir)
    shared = _profile_with_shared_scans(spark, data_dir)

    def write(entry: tuple[str, Callable]) -> tuple:
        section, job = entry
        table = out.report(
            job.__name__, shared[job] if job in shared else job(spark, data_dir)
        )
        return section, job.__name__, table.count(), ", ".join(table.columns)

    entries = [(section, job) for section, jobs in SECTIONS.items() for job in jobs]
    contents = parallel_map(spark, write, entries)
    layout = "section string, report string, n_rows bigint, columns string"
    return create_local_dataframe(spark, contents, layout)
