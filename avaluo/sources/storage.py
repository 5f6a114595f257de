"""Shared storage that is accessible to all executors and survives executor loss.

These helpers never delete or overwrite a caller-supplied path.
"""

import atexit
import hashlib
import itertools
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, lit, xxhash64

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
FINISHED_MARKER = "_FINISHED"

_setup_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    If the setting is missing, a local session uses a temporary directory that is removed on process
    exit, and a cluster session raises an error.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
            sc.setCheckpointDir(configured_dir or _create_temp_dir(sc.master))
        return sc.getCheckpointDir()


def _create_temp_dir(master: str) -> str:
    if not re.fullmatch(r"local(-cluster)?(\[.*\])?", master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="avaluo-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory, truncating its lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize as Parquet, which is much smaller than a checkpoint and allows column pruning."""
    path = make_unique_path(rows.sparkSession, "rows")
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory. The path must exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def list_directory(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the names matching a glob pattern, or an empty list if the directory is missing."""
    fs, glob_path = _get_filesystem_and_path(spark, f"{directory}/{pattern}")
    return [status.getPath().getName() for status in fs.globStatus(glob_path) or []]


def fingerprint_path(spark: SparkSession, path: str) -> str:
    """Hash the names, sizes and modification times of files at ``path`` without reading them."""
    files = spark.read.format("binaryFile").load(path)
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files.agg(F.hex(coalesce(digest, lit(0)))).first()[0]


def record_or_verify_dependencies(
    spark: SparkSession, directory: str, **dependencies: object
) -> None:
    """Record a directory's dependencies, or fail if an earlier run recorded different values.

    Each dependency is stored as an empty file with a digest in its name to prevent partial writes.
    """
    for name, value in dependencies.items():
        marker = f"{name}-{hashlib.sha256(repr(value).encode()).hexdigest()[:16]}"
        existing_markers = list_directory(
            spark, f"{directory}/_depends_on", f"{name}-*"
        )
        if not existing_markers:
            fs, marker_path = _get_filesystem_and_path(
                spark, f"{directory}/_depends_on/{marker}"
            )
            fs.create(marker_path, False).close()
        elif existing_markers != [marker]:
            raise ValueError(
                f"{name} has changed since {directory} was begun; use a new folder"
            )


def write_once(spark: SparkSession, path: str, write: Callable[[str], object]) -> str:
    """Call ``write(directory)`` unless an earlier run completed it, and return that directory.

    The first attempt writes to ``path``. Partial output from a failed run is left in place, and
    retries write to ``path.retry-1`` and so on. A marker file written last signals completion, so
    this needs no atomic rename and is safe on object stores.
    """
    for attempt in itertools.count():
        directory = f"{path}.retry-{attempt}" if attempt else path
        fs, marker_path = _get_filesystem_and_path(
            spark, f"{directory}/{FINISHED_MARKER}"
        )
        if not exists(spark, directory):
            write(directory)
            fs.create(marker_path, False).close()
        if fs.exists(marker_path):
            return directory


def list_completed_dirs(spark: SparkSession, parent: str) -> dict[str, str]:
    """Return directories under ``parent`` completed by ``write_once``, keyed by requested name."""
    fs, glob_path = _get_filesystem_and_path(spark, f"{parent}/*/{FINISHED_MARKER}")
    markers = fs.globStatus(glob_path) or []
    names = [marker.getPath().getParent().getName() for marker in markers]
    return {name.partition(".retry-")[0]: f"{parent}/{name}" for name in names}
