"""Test helpers for caching job runs and comparing tables."""

import hashlib
import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from avaluo.models.trees import ModelSize
from avaluo.plans.listings_sql import LISTINGS_CTES

TINY_MODELS = ModelSize(
    boosted_trees=3, boosted_depth=3, forest_trees=3, forest_depth=3
)

TABLES = (
    "listings_train",
    "listings_test",
    "listing_feed",
    "listing_csv",
    "price_estimates",
    "stop_words",
)


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table found in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


class JobRuns(ThreadPoolExecutor):
    """Runs each job at most once on a data directory and exposes its result and output files."""

    def __init__(self, spark, data_dir: str, output_dir: Path, **options):
        super().__init__(max_workers=4)
        self.spark = spark
        self.data_dir = data_dir
        self.folder = output_dir
        self.options = options
        self.sql = connect(data_dir).sql
        self._started = {}

    def start(self, job):
        if job not in self._started:
            available_options = {"out_dir": str(self.out(job)), **self.options}
            supported_names = (
                available_options.keys() & inspect.signature(job).parameters
            )
            options = {name: available_options[name] for name in supported_names}
            self._started[job] = self.submit(
                lambda: job(self.spark, self.data_dir, **options).toArrow()
            )
        return self._started[job]

    def arrow(self, job) -> pa.Table:
        return self.start(job).result()

    def result(self, job) -> pd.DataFrame:
        return self.arrow(job).to_pandas()

    def out(self, job) -> Path:
        return self.folder / job.__name__

    def written(self, job, name: str) -> pd.DataFrame:
        self.arrow(job)
        return pd.read_parquet(self.out(job) / name)

    def listings(self, split: str) -> pd.DataFrame:
        return self.sql(f"{LISTINGS_CTES} FROM {split}").df()

    def __exit__(self, *exc_info):
        self.shutdown(cancel_futures=True)


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    non_float_cols = [f.name for f in actual.schema if not pa.types.is_floating(f.type)]
    sort_keys = [
        (name, "ascending")
        for name in dict.fromkeys([*non_float_cols, *actual.column_names])
    ]
    pd.testing.assert_frame_equal(
        actual.sort_by(sort_keys).to_pandas(),
        expected.sort_by(sort_keys).to_pandas(),
        rtol=tolerance,
        atol=tolerance,
    )


def values(df, column) -> list:
    """Collect a column or expression from a small DataFrame into a list, preserving row order."""
    return [row[0] for row in df.select(column).collect()]


def collect_by_key(df, key: str, column: str) -> dict:
    return {row[key]: row[column] for row in df.collect()}


def hash_ids(ids: pd.Series) -> pd.Series:
    return ids.map(lambda key: hashlib.md5(str(key).encode()).hexdigest())


def assign_folds(ids: pd.Series, num_folds: int) -> pd.Series:
    return hash_ids(ids).map(lambda digest: int(digest[-8:], 16) % num_folds)


def read_predictions(predictions_dir: Path, header: bool = True) -> pd.Series:
    """Read predicted prices from a directory of CSV files, indexed by id."""
    options = {} if header else {"header": None, "names": ["id", "target"]}
    parts = [
        pd.read_csv(path, **options)
        for path in predictions_dir.glob("*.csv")
        if path.stat().st_size
    ]
    assert all(list(part.columns) == ["id", "target"] for part in parts)
    return (
        pd.concat([part for part in parts if len(part)])
        .set_index("id")
        .target.sort_index()
    )


def rms(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
