"""Test helpers for comparing results and building small feeds. All rows built with them are synthetic."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratemart.feeds import DAMAGE, LIGHT, VOLUME, RawFeeds

_COMMON_FIELDS = {
    "biz_date": "2024-03-01",
    "province": "East",
    "center_code": "001",
    "center": "A",
}
_LOAD_METADATA = {"loaded_at": datetime(2024, 3, 2, 6)}


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def parse_date(text: str) -> date:
    return date.fromisoformat(text)


def damage_row(**overrides) -> dict:
    defaults = {
        "reporting_center": "X",
        "severity": LIGHT,
        "bagged": "是",
        "product_type": "标准件",
        "repacked": "否",
    }
    return {
        **dict.fromkeys(DAMAGE.columns),
        **_COMMON_FIELDS,
        **defaults,
        **_LOAD_METADATA,
        **overrides,
    }


def volume_row(**overrides) -> dict:
    return {
        **_COMMON_FIELDS,
        "dest_center": "X",
        "unloaded": 1000,
        **_LOAD_METADATA,
        **overrides,
    }


def damage_frame(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_dataframe(spark, rows, f"{DAMAGE.schema}, loaded_at timestamp_ntz")


def volume_frame(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_dataframe(spark, rows, f"{VOLUME.schema}, loaded_at timestamp_ntz")


def raw_feeds(
    spark: SparkSession, damage: Iterable[dict] = (), volume: Iterable[dict] = ()
) -> RawFeeds:
    return RawFeeds(damage_frame(spark, damage), volume_frame(spark, volume))


def create_dataframe(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow. Its data is held in the JVM, so using it starts no Python workers."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in `input_dir` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(input_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def to_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, including duplicates. Floats may differ only by rounding error."""
    actual_rows, expected_rows = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not _rows_equal(left, right)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(expected_rows)} rows differ, first {mismatches[0]}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result: DataFrame, sql: str, input_dir: str) -> None:
    expected = run_sql(sql, input_dir)
    assert result.columns == expected.column_names
    actual = result.toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def _sort_key(row: tuple) -> tuple:
    return tuple((value is not None, _normalize_sort_value(value)) for value in row)


def _normalize_sort_value(value: object) -> object:
    if isinstance(value, float):
        return math.inf if math.isnan(value) else round(value, 6)
    return 0 if value is None else value


def _rows_equal(left: tuple, right: tuple) -> bool:
    return len(left) == len(right) and all(map(_values_equal, left, right))


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
