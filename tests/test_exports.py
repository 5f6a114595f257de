"""Tests for importing CSV exports into a data directory and scoring them with a saved model."""

import json

import numpy as np
import pandas as pd
import pytest

from avaluo import schema
from avaluo.plans import ingestion
from tests.odd_tables import csv_line


def write_csv_export(path, rows, export_schema, extra_lines=()) -> None:
    lines = [csv_line(row[name] for name in export_schema.names) for row in rows]
    path.write_bytes(
        "\r\n".join(
            ["\ufeff" + csv_line(export_schema.names), *extra_lines, *lines, ""]
        ).encode()
    )


@pytest.mark.jobs([ingestion.import_listing_exports, ingestion.ingest_listings_csv])
def test_import_keeps_latest_valid_record_per_listing(small):
    records = small.result(ingestion.ingest_listings_csv).sort_values("record_id")
    valid_df = records[(records.status == "ok") & ~(records.precio <= 0)]
    latest_df = valid_df.groupby(
        [valid_df.file_name.str.startswith("train"), "id"]
    ).tail(1)
    imported_df = small.result(ingestion.import_listing_exports).sort_values(
        "record_id"
    )
    columns = ["record_id", *schema.LISTING_SCHEMA.names]
    pd.testing.assert_frame_equal(
        *(df[columns].reset_index(drop=True) for df in (imported_df, latest_df)),
        check_dtype=False
    )
    quarantined_df = small.written(ingestion.import_listing_exports, "quarantine")
    assert imported_df.n_records.sum() + len(quarantined_df) == len(records)
