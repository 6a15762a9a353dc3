"""Tests for ingestion from a landing directory. All input files, including corrupt ones, are synthetic."""

import pytest

from ratemart.feeds import VOLUME
from ratemart.functions.dates import select_dates
from ratemart.plans.custom_feeds import ingest_custom_feeds, read_custom_feed
from ratemart.sources.manifest import list_files
from tests.export_builders import (
    csv_bytes,
    drop,
    parquet_bytes,
    volume_record,
    xlsx_bytes,
)
from tests.helpers import assert_same_rows, parse_date, to_tuples

VOLUME_FILE = csv_bytes(
    VOLUME.headers,
    volume_record(),
    volume_record(),
    volume_record("junk", unloaded="many"),
)


def test_custom_feed_creates_table_and_enforces_schema_on_append(
    spark, warehouse, tmp_path
):
    def ingest_files(files):
        manifest_df = list_files(spark, drop(tmp_path, files))
        return ingest_custom_feeds(
            warehouse, manifest_df, {"班次": "shifts", "班": "other"}
        ).drop("table_name", "error")

    ingest_files(
        {
            "班次 1.csv": csv_bytes(["a.b", "A b", "load_id"], [1, "NaN", 3]),
            "班.csv": csv_bytes(["x", " x"]),
        }
    )
    second_batch = {
        "班次 2.parquet": parquet_bytes(["load_id", "a-b", "A_b"], [True, 2.5, "text"]),
        "班次 3.xlsx": xlsx_bytes(["a_b", "new"], [1, 2]),
        "班次 4.csv": b"",
        "roster.csv": b"x",
    }
    for files in (second_batch, {}):
        assert_same_rows(
            ingest_files(files),
            [
                ("班.csv", "bad_header", None, None, 0, 0),
                ("班次 1.csv", "created", None, None, 1, 2),
                ("班次 2.parquet", "appended", None, None, 1, 3),
                ("班次 3.xlsx", "mismatch", ["A_b", "load_id"], ["new"], 0, 0),
                ("班次 4.csv", "unreadable", None, None, 0, 0),
            ],
        )
    stored_df = read_custom_feed(warehouse, "shifts").drop("file_path")
    assert_same_rows(stored_df, [("1", "NaN", "3"), ("2.5", "text", "True")])
