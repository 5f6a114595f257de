"""Save and load fitted stages.

A saved model is a directory containing a JSON manifest of the stage's fields, a Parquet table for
each lookup and a Spark ML directory for each tree model. Nothing is pickled, and a manifest can
only reference classes and functions from this package or Spark ML.
"""

import importlib
import json
from collections.abc import Callable
from dataclasses import fields, is_dataclass

from pyspark.ml.util import MLWritable
from pyspark.sql import SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from avaluo.operators.lookup import Lookup
from avaluo.operators.stages import Stage
from avaluo.session import run_concurrently

_TRUSTED_MODULES = ("avaluo.", "pyspark.ml.")


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Save a fitted stage, fitted recipe or model settings to a new directory."""
    pending_writes = []
    manifest = json.dumps(_serialize(model, path, pending_writes))
    run_concurrently(spark, *pending_writes)
    spark.range(1, numPartitions=1).select(lit(manifest)).write.text(f"{path}/manifest")


def load_model(spark: SparkSession, path: str) -> Stage:
    """Load the stage or recipe that ``save_model`` saved at ``path``."""
    manifest = spark.read.text(f"{path}/manifest").first()[0]
    return _deserialize(json.loads(manifest), spark, path)


def _serialize(value, path: str, pending_writes: list[Callable[[], None]]):
    """Return ``value`` in JSON-serializable form, queuing artifact writes in ``pending_writes``."""
    if isinstance(value, Lookup):
        subdir = f"lookup-{len(pending_writes)}"
        pending_writes.append(lambda: value.table.write.parquet(f"{path}/{subdir}"))
        return {
            "lookup": subdir,
            "keys": value.keys,
            "schema": value.table.schema.jsonValue(),
        }
    if isinstance(value, MLWritable):
        subdir = f"model-{len(pending_writes)}"
        pending_writes.append(lambda: value.save(f"{path}/{subdir}"))
        return {"model": subdir, "class": _get_qualified_name(type(value))}
    if is_dataclass(value):
        state = {field.name: getattr(value, field.name) for field in fields(value)}
        return {
            "class": _get_qualified_name(type(value)),
            "state": _serialize(state, path, pending_writes),
        }
    if callable(value):
        return {"function": _get_qualified_name(value)}
    if isinstance(value, dict):
        return {
            "entries": {
                key: _serialize(item, path, pending_writes)
                for key, item in value.items()
            }
        }
    if isinstance(value, (list, tuple)):
        return [_serialize(item, path, pending_writes) for item in value]
    return value


def _deserialize(serialized, spark: SparkSession, path: str):
    match serialized:
        case {"lookup": subdir, "keys": keys, "schema": schema}:
            table = spark.read.schema(StructType.fromJson(schema)).parquet(
                f"{path}/{subdir}"
            )
            return Lookup.of(table, keys)
        case {"model": subdir, "class": name}:
            return _import_by_name(name).load(f"{path}/{subdir}")
        case {"class": name, "state": state}:
            return _import_by_name(name)(**_deserialize(state, spark, path))
        case {"function": name}:
            return _import_by_name(name)
        case {"entries": entries}:
            return {
                key: _deserialize(item, spark, path) for key, item in entries.items()
            }
        case list():
            return [_deserialize(item, spark, path) for item in serialized]
    return serialized


def _get_qualified_name(obj) -> str:
    name = f"{obj.__module__}:{obj.__qualname__}"
    if not name.startswith(_TRUSTED_MODULES) or "<" in name:
        raise ValueError(
            f"cannot save {name}: only this package's top-level code can be loaded"
        )
    return name


def _import_by_name(name: str):
    if not name.startswith(_TRUSTED_MODULES):
        raise ValueError(
            f"refusing to load {name}: it is not part of this package or Spark ML"
        )
    module, _, attribute = name.partition(":")
    return getattr(importlib.import_module(module), attribute)
