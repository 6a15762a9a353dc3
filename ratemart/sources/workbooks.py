"""Read and write DataFrames as folders of Excel workbooks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratemart.feeds import Field
from ratemart.operators.columns import flatten_to_text
from ratemart.session import materialize
from ratemart.sources import xlsx
from ratemart.sources.exports import bind_rows_to_schema
from ratemart.sources.headers import expected_names, rejection_reason
from ratemart.sources.manifest import find_files
from ratemart.sources.staging import stage_files
from ratemart.sources.storage import open_folder, qualify_path, ship_package
from ratemart.sources.tasks import map_files

# Hash partitioning is slightly uneven, so leave headroom in each sheet when splitting a large group.
_TARGET_FILL_RATIO = 0.98


def write_xlsx(
    rows: DataFrame,
    folder: str,
    *,
    split_by: str | None = None,
    sheet_rows: int = xlsx.MAX_SHEET_ROWS,
) -> DataFrame:
    """Write rows to single-sheet workbooks in a new or empty folder, with one workbook per value of `split_by`.

    Groups that exceed the sheet limit are split across tasks into multiple workbooks, each with a header
    row. Workbooks are committed only after all of them have been written, so a failed write leaves the
    folder empty. Returns the `file_path`, `row_count` and `size_bytes` of each workbook.
    """
    if not 2 <= sheet_rows <= xlsx.MAX_SHEET_ROWS:
        raise ValueError(
            f"a sheet holds 2 to {xlsx.MAX_SHEET_ROWS} rows, counting the header"
        )
    uri = qualify_path(rows.sparkSession, folder)
    open_folder(uri).make()
    if not open_folder(uri).is_empty():
        raise FileExistsError(f"{folder} is not empty")

    def commit_workbook(workbook: dict) -> dict:
        open_folder(uri).rename(
            f"{temp_dir}/{workbook['file_path']}", workbook["file_path"]
        )
        return {"size_bytes": open_folder(uri).size(workbook["file_path"])}

    with open_folder(uri).drafts() as temp_dir:
        written_files = _write_temp_workbooks(rows, uri, temp_dir, split_by, sheet_rows)
        return materialize(
            map_files(written_files, commit_workbook, "size_bytes bigint")
        )


def scan_xlsx(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the first sheet of a workbook, or of every workbook in a folder, matching columns by header.

    Without a schema, all columns are strings named after the first workbook's header. The query fails if
    a workbook is unreadable or has mismatched columns, so the result is never silently incomplete.
    """
    staged = stage_files(find_files(spark, path, "xlsx").files)
    if schema is None:
        first_file = staged.files.orderBy("file_path").first()
        if first_file is None or first_file.error:
            raise ValueError(f"no readable workbook to take the columns from in {path}")
        fields = [Field(name, name) for name in first_file.names]
    else:
        columns = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        fields = [
            Field(column.name, column.name, column.dataType.simpleString())
            for column in columns
        ]

    reason = rejection_reason(
        expected_names((field.header for field in fields), str.strip)
    )
    if (
        rejected_file := staged.files.filter(reason.isNotNull())
        .select("file_path", reason)
        .first()
    ):
        raise ValueError(": ".join(rejected_file))
    positional_fields = [
        field._replace(name=f"value_{index}") for index, field in enumerate(fields)
    ]
    df = bind_rows_to_schema(staged, positional_fields)
    return df.drop("file_path", "sheet_row").toDF(*(field.name for field in fields))


def _write_temp_workbooks(
    rows: DataFrame, uri: str, temp_dir: str, split_by: str | None, sheet_rows: int
) -> DataFrame:
    """Write all workbooks to `temp_dir`. A retried task writes the same rows to the same file names."""
    header = rows.columns

    def write_workbook(file_path: str, records: Iterator[tuple]) -> pa.RecordBatch:
        with open_folder(uri).create(f"{temp_dir}/{file_path}", temp_dir) as stream:
            row_count = xlsx.write_rows(stream, header, records, sheet_rows)
        return pa.record_batch({"file_path": [file_path], "row_count": [row_count]})

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for record in zip(*(column.to_pylist() for column in batch.columns))
        )
        for name, group in groupby(records, key=itemgetter(0)):
            remaining = (record[1:] for record in group)
            for index, first in enumerate(remaining):
                yield write_workbook(
                    f"{name}-{index + 1}.xlsx" if index else f"{name}.xlsx",
                    chain([first], remaining),
                )

    ship_package(rows.sparkSession)
    partitioned_df = _partition_by_workbook(rows, split_by, capacity=sheet_rows - 1)
    written_files = materialize(
        partitioned_df.mapInArrow(write_partition, "file_path string, row_count bigint")
    )
    if split_by or not written_files.isEmpty():
        return written_files
    return rows.sparkSession.createDataFrame(
        pa.table(write_workbook("rows-0001.xlsx", iter(())))
    )


def _partition_by_workbook(
    rows: DataFrame, split_by: str | None, capacity: int
) -> DataFrame:
    """Prepend each row's target workbook name, then repartition by that name and sort within partitions."""
    cell_cols = [f"cell_{index}" for index in range(len(rows.columns))]
    stem = (
        _file_stem(F.col(cell_cols[rows.columns.index(split_by)]))
        if split_by
        else F.lit("rows")
    )
    labelled_df = flatten_to_text(rows).toDF(*cell_cols).withColumn("stem", stem)

    row_count = F.count("*")
    part_count = F.when(row_count <= capacity, 1).otherwise(
        F.ceil(row_count / (capacity * _TARGET_FILL_RATIO))
    )
    groups = materialize(labelled_df.groupBy("stem").agg(part_count.alias("parts")))
    part = F.format_string(
        "%s-%04d", "stem", F.pmod(F.xxhash64(*cell_cols), "parts") + 1
    ).alias("part")
    return (
        labelled_df.join(groups, "stem")
        .select(part, *cell_cols)
        .repartition("part")
        .sortWithinPartitions("part", *cell_cols)
    )


def _file_stem(group_key: Column) -> Column:
    """Build a safe, readable file stem. A hash suffix distinguishes keys that differ only in case or punctuation."""
    label = group_key.cast("string")
    sanitized = F.left(F.regexp_replace(label, r"[^\p{L}\p{N}]+", ""), F.lit(40))
    return F.coalesce(
        F.concat(sanitized, F.lit("~"), F.left(F.sha2(label, 256), F.lit(12))),
        F.lit("unknown"),
    )
