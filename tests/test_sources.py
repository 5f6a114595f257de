"""Tests for shared storage, model persistence, and CSV reading and writing."""

import json
from datetime import datetime
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.types import StructType

from avaluo import schema
from avaluo.operators.lookup import create_local_dataframe
from avaluo.operators.stages import step
from avaluo.plans import ingestion
from avaluo.plans.listings_sql import LISTINGS_CTES
from avaluo.sources import storage
from avaluo.sources.csv_files import (
    LINE_SEPARATOR,
    read_csv_or_parquet,
    read_inferred_csv,
    read_typed_csv,
    write_csv,
)
from avaluo.sources.csv_records import infer_types, parse_listings
from avaluo.sources.outputs import Outputs
from avaluo.sources.saved_models import load_model, save_model
from tests.odd_tables import csv_line, listing
from tests.support import assert_same_table, collect_by_key


def test_checkpoints_use_configured_directory(spark):
    assert spark.conf.get("spark.checkpoint.dir") in storage.make_unique_path(
        spark, "test"
    )
    assert (
        b"ReliableCheckpointRDD"
        in storage.materialize(spark.range(3)).rdd.toDebugString()
    )


def test_cluster_requires_checkpoint_directory():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_interrupted_write_retries_in_new_directory(spark, tmp_path):
    calls = []

    def write(output_dir: str) -> None:
        calls.append(output_dir)
        spark.range(1).write.parquet(output_dir)
        if len(calls) == 1:
            raise InterruptedError

    path = str(tmp_path / "stage")
    with pytest.raises(InterruptedError):
        storage.write_once(spark, path, write)
    assert storage.list_completed_dirs(spark, str(tmp_path)) == {}
    assert storage.write_once(spark, path, write) == storage.write_once(
        spark, path, write
    )
    assert calls == [path, f"{path}.retry-1"] and (tmp_path / "stage").exists()
    assert storage.list_completed_dirs(spark, str(tmp_path)) == {"stage": calls[1]}


def test_outputs_are_never_overwritten(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    outputs.table("rows", spark.range(3))
    with pytest.raises(AnalysisException, match="already exists"):
        outputs.table("rows", spark.range(1))
    assert outputs.read("rows").count() == 3


def test_model_persistence_rejects_untrusted_functions(spark, tmp_path):
    with pytest.raises(ValueError, match="cannot save"):
        save_model(spark, step(lambda df: df), str(tmp_path / "lambda"))
    # Simulate a tampered manifest.
    (tmp_path / "manifest").write_text(json.dumps({"function": "os:getcwd"}))
    with pytest.raises(ValueError, match="refusing to load"):
        load_model(spark, str(tmp_path))


def test_typed_csv_resolves_columns_by_name(spark, tmp_path):
    path = tmp_path / "rows.csv"
    lines = [
        "note,x,id,fecha",
        '" a ""b"",\n\\",NaN,7.0,2016-01-02',
        ",1.5,8,2016-01-02 03:04:05",
    ]
    path.write_text("\n".join(lines))
    csv_schema = StructType.fromDDL(
        "id bigint, x double, fecha timestamp_ntz, note string"
    )
    assert [
        tuple(row)
        for row in read_csv_or_parquet(spark, str(path), csv_schema).collect()
    ] == [
        (7, None, datetime(2016, 1, 2), ' a "b",\n\\'),
        (8, 1.5, datetime(2016, 1, 2, 3, 4, 5), None),
    ]
    with pytest.raises(PySparkException, match="1.5"):
        read_typed_csv(spark, str(path), StructType.fromDDL("id int, x int")).where(
            "id = 8"
        ).head()


def test_inferred_csv_with_and_without_a_header(spark, tmp_path):
    path = tmp_path / "rows.csv"
    path.write_text("1,2.5,a\n3,4,b\n")
    df = read_inferred_csv(spark, str(path), ["n", "x", "kind"])
    assert df.dtypes == [("n", "int"), ("x", "double"), ("kind", "string")]
    assert df.count() == 2
    assert read_inferred_csv(spark, str(path)).columns == ["1", "2.5", "a"]


@pytest.mark.jobs([ingestion.export_listings_csv])
def test_listings_csv_export_round_trips(runs):
    expected = runs.sql(f"{LISTINGS_CTES} FROM listings")
    assert_same_table(
        runs.arrow(ingestion.export_listings_csv), expected.to_arrow_table(), 0
    )


def make_csv_record(**overrides) -> str:
    row = listing(1, **overrides)
    return csv_line(row[name] for name in schema.LISTING_SCHEMA.names)


def test_parse_listings_assigns_status_to_each_record(spark):
    # Synthetic records, including deliberately malformed ones.
    cases = [
        (
            "train_1",
            make_csv_record(
                titulo=' a,"b"\n\\', idzona="7.0", lat="NaN", piscina="1.0"
            ),
            "ok",
        ),
        ("test_1", make_csv_record().rpartition(",")[0], "ok"),
        ("test_1", make_csv_record(), "bad_shape"),
        ("train_1", make_csv_record()[:30], "bad_shape"),
        ("train_1", make_csv_record().replace("Alba", '"Alba'), "bad_shape"),
        ("train_1", "", "bad_shape"),
        ("train_1", make_csv_record(id=None), "bad_value"),
        ("train_1", make_csv_record(precio="NaN"), "bad_value"),
        ("train_1", make_csv_record(banos="dos"), "bad_value"),
        ("train_1", make_csv_record(piscina=2), "bad_value"),
        ("train_1", make_csv_record(fecha="2015-02-30"), "bad_value"),
    ]
    records = [
        (record_id, name, text) for record_id, (name, text, _) in enumerate(cases)
    ]
    records.append((99, "train_1", csv_line(schema.LISTING_SCHEMA.names)))
    parsed = parse_listings(
        create_local_dataframe(spark, records, schema.CSV_RECORD_SCHEMA)
    ).collect()

    assert [row.status for row in parsed] == [status for *_, status in cases]
    listings = [
        {name: row[name] for name in schema.LISTING_SCHEMA.names} for row in parsed
    ]
    assert listings[:2] == [
        listing(1, titulo=' a,"b"\n\\', piscina=1),
        listing(1, precio=None),
    ]
    assert all(value is None for row in listings[2:] for value in row.values())


@pytest.mark.jobs([ingestion.ingest_listings_csv])
def test_ingestion_routes_each_record_to_exactly_one_table(runs):
    job = ingestion.ingest_listings_csv
    result = runs.result(job).set_index("record_id").sort_index()
    source = (
        runs.sql("FROM listing_csv WHERE csv_text NOT LIKE 'id,%'")
        .df()
        .set_index("record_id")
    )
    assert result.index.tolist() == sorted(source.index)

    quarantine = runs.written(job, "quarantine").set_index("record_id").sort_index()
    assert quarantine.status.equals(result.status[result.status != "ok"])
    assert quarantine.csv_text.equals(source.csv_text[quarantine.index])
    loaded = [
        runs.written(job, f"listings_{split}.parquet") for split in ("train", "test")
    ]
    assert list(loaded[0].columns) == schema.LISTING_SCHEMA.names
    assert list(loaded[1].columns) == schema.UNPRICED_LISTING_SCHEMA.names
    assert sorted(pd.concat(table.id for table in loaded)) == sorted(result.id.dropna())


def test_infer_types_selects_narrowest_compatible_type(spark):
    lines = ['n,x,when,word,"a,b",long', "1,2,2016-01-01,7,,1234567890123456789"]
    lines += ["-3,2.5,2016-01-01 10:00:00, 8,NaN,1"] * 2 + [
        "too,short",
        'no,no,no,no,no,"open',
    ]
    records = [(record_id, "f", line) for record_id, line in enumerate(lines)]
    records.append((9, "only header", "id"))
    types_df = infer_types(
        create_local_dataframe(spark, reversed(records), schema.CSV_RECORD_SCHEMA)
    )
    assert collect_by_key(types_df, "column_name", "inferred_type") == {
        "n": "bigint",
        "x": "double",
        "when": "timestamp",
        "word": "string",
        "a,b": "string",
        "long": "double",
        "id": "string",
    }
    counts = collect_by_key(types_df.where("file_name = 'f'"), "position", "n_values")
    assert counts == {1: 3, 2: 3, 3: 3, 4: 3, 5: 0, 6: 3}


def test_write_csv_splits_large_partition_into_multiple_files(spark, tmp_path):
    df = spark.range(200_001, numPartitions=1).selectExpr("id", "'two\\nlines' AS text")
    write_csv(df, str(tmp_path / "out"))
    reloaded_df = read_typed_csv(spark, str(tmp_path / "out"), df.schema)
    assert len(reloaded_df.inputFiles()) == 3
    assert reloaded_df.where("text = 'two\\nlines'").distinct().count() == 200_001


def test_inferred_csv_reads_large_export_into_multiple_partitions(spark, tmp_path):
    write_csv(
        spark.range(200_001, numPartitions=1), str(tmp_path / "out"), header=False
    )
    reloaded_df = read_inferred_csv(spark, str(tmp_path / "out"), ["id"])
    assert reloaded_df.rdd.getNumPartitions() > 1 and reloaded_df.dtypes == [
        ("id", "int")
    ]
    assert reloaded_df.distinct().count() == 200_001


@pytest.mark.parametrize("inner", ["\r\n", "\r"])
def test_headerless_csv_round_trips_with_quoted_line_breaks(spark, tmp_path, inner):
    records = [(1, f"a{inner}b", 10), (2, "c\nd", 20), (3, "e", 30)]
    output_dir = str(tmp_path / "csv")
    df = create_local_dataframe(
        spark, records, "id int, text string, size int"
    ).coalesce(1)
    write_csv(df, output_dir, header=False)
    assert (
        read_inferred_csv(spark, output_dir, df.columns, LINE_SEPARATOR).collect()
        == records
    )
