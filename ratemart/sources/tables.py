"""Read and write large, single-schema CSV and Parquet tables using Spark's built-in splittable formats."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratemart.feeds import Feed
from ratemart.functions.dates import utc_timestamp_to_ntz
from ratemart.functions.text import quoted
from ratemart.operators.columns import flatten_to_text, project_rename
from ratemart.session import materialize, scratch_path, session_settings
from ratemart.sources.storage import open_folder, qualify_path

# Follow RFC 4180; Spark's defaults would treat backslashes as escapes and trim surrounding whitespace.
_CSV_DIALECT_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_WRITE_OPTIONS = {
    "emptyValue": "",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_ROWS_PER_CSV_FILE = 200_000
_LEGACY_CHARSET_SETTINGS = {"spark.sql.legacy.javaCharsets": "true"}
_PARQUET_TIMESTAMP_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}
_MICROS_PER_TICK = {"s": 1_000_000, "ms": 1_000, "us": 1}


def write_csv(
    rows: DataFrame,
    folder: str,
    encoding: str = "UTF-8",
    rows_per_file: int = _ROWS_PER_CSV_FILE,
) -> None:
    """Write CSV files to a new folder, each with a header line, even if there are no rows.

    Nulls, NaNs and empty strings are written as empty fields; all other values round-trip unchanged. Any Java
    charset is supported, such as GB18030 for Chinese editions of Excel.

    Multiline CSV isn't splittable, so each file must be read by a single task. Output files are therefore
    limited to `rows_per_file` rows.
    """
    options = {
        **_CSV_DIALECT_OPTIONS,
        **_CSV_WRITE_OPTIONS,
        "encoding": encoding,
        "maxRecordsPerFile": rows_per_file,
    }
    with session_settings(rows.sparkSession, _LEGACY_CHARSET_SETTINGS):
        flatten_to_text(rows).write.options(**options).csv(folder)


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read CSV files with the same header, inferring the schema if none is given.

    The query fails if a header or value doesn't match the schema. Non-UTF-8 files are materialized
    eagerly, because Spark supports most charsets only while a legacy session setting is enabled.
    """
    reader = spark.read.options(
        **_CSV_DIALECT_OPTIONS,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        encoding=encoding,
    )
    with session_settings(spark, _LEGACY_CHARSET_SETTINGS):
        df = reader.csv(path, schema=schema, inferSchema=schema is None)
        return df if encoding.upper() == "UTF-8" else materialize(df)


def export_feed_csv(
    raw_df: DataFrame, feed: Feed, folder: str, encoding: str = "UTF-8"
) -> None:
    """Write a raw feed as CSV using its source column headers."""
    write_csv(
        project_rename(raw_df, dict(zip(feed.columns, feed.headers))), folder, encoding
    )


def scan_feed_csv(
    spark: SparkSession, path: str, feed: Feed, encoding: str = "UTF-8"
) -> DataFrame:
    """Read CSV files written by `export_feed_csv`."""
    schema = ", ".join(f"{quoted(field.header)} {field.dtype}" for field in feed.fields)
    return scan_csv(spark, path, schema, encoding).toDF(*feed.columns)


def write_parquet(rows: DataFrame, folder: str) -> None:
    """Write Parquet files to a new folder, storing timestamps as TIMESTAMP_MICROS instead of the deprecated INT96."""
    with session_settings(rows.sparkSession, _PARQUET_TIMESTAMP_SETTINGS):
        rows.write.parquet(folder)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet files with the same schema, including pandas temporal types that Spark doesn't support.

    Unsupported columns are read as their underlying integers and converted at microsecond precision:
    nanosecond timestamps to timestamps, durations to intervals, and times of day to strings.
    """
    source = open_folder(qualify_path(spark, path))
    arrow_schema = pq.ParquetDataset(source.root, filesystem=source.filesystem).schema
    unsupported = [
        field for field in arrow_schema if _is_unsupported_time_type(field.type)
    ]
    if not unsupported:
        return spark.read.parquet(path)
    read_fields = [
        (
            field.name,
            f"int{field.type.bit_width}" if field in unsupported else field.type,
        )
        for field in arrow_schema
    ]
    df = spark.read.schema(_to_spark_schema(spark, pa.schema(read_fields))).parquet(
        path
    )
    return df.withColumns(
        {
            field.name: _from_ticks(F.col(quoted(field.name)), field.type)
            for field in unsupported
        }
    )


def _is_unsupported_time_type(dtype: pa.DataType) -> bool:
    return (
        pa.types.is_time(dtype)
        or pa.types.is_duration(dtype)
        or pa.types.is_timestamp(dtype)
        and dtype.unit == "ns"
    )


def _to_spark_schema(spark: SparkSession, schema: pa.Schema) -> StructType:
    """Convert an Arrow schema by writing an empty Parquet file and letting Spark infer its schema."""
    sample_uri = qualify_path(spark, scratch_path(spark, "schema"))
    with open_folder(sample_uri).drafts() as temp_dir, open_folder(sample_uri).create(
        "empty.parquet", temp_dir
    ) as stream:
        pq.write_table(schema.empty_table(), stream)
    return spark.read.parquet(sample_uri).schema


def _from_ticks(ticks: Column, dtype: pa.DataType) -> Column:
    if dtype.unit == "ns":
        micros = F.call_function("div", ticks - F.pmod(ticks, 1000), F.lit(1000))
    else:
        micros = ticks.cast("bigint") * _MICROS_PER_TICK[dtype.unit]
    if pa.types.is_duration(dtype):
        return micros * F.expr("INTERVAL '0.000001' SECOND")
    timestamp = F.timestamp_micros(micros)
    if pa.types.is_time(dtype):
        return F.substring_index(
            utc_timestamp_to_ntz(timestamp).cast("string"), " ", -1
        )
    return timestamp if dtype.tz else utc_timestamp_to_ntz(timestamp)
