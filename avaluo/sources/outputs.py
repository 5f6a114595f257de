"""Manage the output directory for a job's tables, reports, models and predictions."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from avaluo.operators.stages import Learner, Stage
from avaluo.schema import ID
from avaluo.sources.csv_files import write_csv
from avaluo.sources.saved_models import load_model, save_model
from avaluo.sources.storage import (
    record_or_verify_dependencies,
    make_unique_path,
    fingerprint_path,
    write_once,
)
from avaluo.sources.tables import table_path

MAX_LOGGED_ROWS = 60

log = logging.getLogger(__name__)


class Outputs:
    """Writes job outputs under ``folder``, or a new directory in shared storage if it is ``None``.

    Writing to an existing output fails: results are never overwritten. Each metadata entry in
    ``notes``, such as the model size, is added as a column to every stored report.
    """

    def __init__(self, spark: SparkSession, folder: str | None, **notes: object):
        self.spark, self.notes = spark, notes
        self.folder = folder or make_unique_path(spark, "outputs")

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back to avoid recomputation."""
        log.info("writing %s", self.path(name))
        df.write.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read an output table written by this run or an earlier one."""
        return self.spark.read.parquet(self.path(name))

    def depend_on(self, data_dir: str, *tables: str, **parameters: object) -> None:
        """Record the input tables and parameters, and fail if they differ from an earlier run's."""
        fingerprints = {
            name: fingerprint_path(self.spark, table_path(data_dir, name))
            for name in tables
        }
        record_or_verify_dependencies(
            self.spark, self.folder, **fingerprints, **parameters
        )

    def stage(self, name: str, build: Callable[["Outputs"], object]) -> "Outputs":
        """Run ``build`` in a subdirectory unless already completed, and return its ``Outputs``."""
        make_outputs = partial(Outputs, self.spark, **self.notes)
        return make_outputs(
            write_once(
                self.spark,
                self.path(name),
                lambda stage_dir: build(make_outputs(stage_dir)),
            )
        )

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table under ``reports`` and log its first rows."""
        metadata_columns = {
            column: lit(str(value)) for column, value in self.notes.items()
        }
        report_df = self.table(f"reports/{name}", df.withColumns(metadata_columns))
        if log.isEnabledFor(logging.INFO):
            log.info(
                "%s\n%s",
                name,
                report_df.limit(MAX_LOGGED_ROWS).toPandas().to_string(index=False),
            )
        return report_df.drop(*metadata_columns)

    def predictions(
        self,
        df: DataFrame,
        prediction_column: str = "target",
        name: str = "predictions",
        header: bool = True,
    ) -> None:
        """Write non-null predictions as CSV files with columns ``id,target``."""
        predictions_df = df.select(ID, col(prediction_column).alias("target")).dropna()
        write_csv(predictions_df, self.path(name), header)

    def model(self, name: str, model: object) -> None:
        """Save a fitted stage, fitted recipe or model settings for use with ``load_model``."""
        save_model(self.spark, model, self.path(name))

    def fitted_once(self, name: str, learner: Learner, train_df: DataFrame) -> Stage:
        """Load the named model, fitting and saving it first if no earlier run has done so."""
        model_dir = write_once(
            self.spark,
            self.path(name),
            lambda path: save_model(self.spark, learner.fit(train_df), path),
        )
        return load_model(self.spark, model_dir)
