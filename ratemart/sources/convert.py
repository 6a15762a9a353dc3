"""Bulk conversion between xlsx, CSV and Parquet, with one target file per source file.

For CSV and Parquet, Spark parses, infers types for and encodes each source's rows in parallel. The rows are then
repartitioned by file and sorted, since a target file can have only one writer. Spark has no xlsx data source, so
conversions to or from xlsx run as one task per file.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, pairwise
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemart.functions.text import csv_record
from ratemart.session import materialize
from ratemart.sources import formats
from ratemart.sources.formats import FORMATS, UTF_8, RowBlock, TabularData
from ratemart.sources.inspection import (
    NULL_MARKERS,
    infer_staged_types,
    compute_file_metrics,
)
from ratemart.sources.manifest import find_files, list_files
from ratemart.sources.sheet_conversion import convert_sheet
from ratemart.sources.staging import StagedFiles, stage_files
from ratemart.sources.storage import Destination, open_folder, qualify_path
from ratemart.sources.tasks import map_files, repartition_by_size

_METRICS_SCHEMA = "row_count bigint, column_count int, filled_cells bigint"
_INFERRED_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
}


def convert_files(
    spark: SparkSession,
    path: str,
    source_format: str = "xlsx",
    target_format: str = "parquet",
    *,
    target_folder: str | None = None,
    source_encodings: Sequence[str] = (UTF_8,),
    target_encoding: str = UTF_8,
) -> DataFrame:
    """Convert one file, or a directory's top-level `source_format` files, preserving stems, headers and row order.

    Targets are written next to their sources or to `target_folder`. The job is idempotent: existing targets are never
    overwritten, and a target becomes visible only when complete. CSV sources are read with the first of
    `source_encodings` that decodes the whole file, and CSV targets are written in `target_encoding`. CSV to Parquet
    conversion uses the types inferred by `infer_csv_types`. Rows over the sheet limit go to additional workbooks.

    Returns one row per source with its `target_path` and a `status`: `converted`, `exists` or `unreadable`. New
    targets are read back to compute `row_count`, `column_count` and `filled_cells`. Failures include a `reason`, and
    converted CSV files include their `source_encoding`.
    """
    if not {source_format, target_format} <= set(FORMATS):
        raise ValueError(
            f"can't convert {source_format} to {target_format}: the formats are {', '.join(FORMATS)}"
        )
    if source_format == target_format == "parquet" and target_folder:
        raise ValueError("Parquet to Parquet is a plain copy, not a conversion")

    sources, folder, listing = find_files(spark, path, source_format)
    if target_folder:
        open_folder(folder := qualify_path(spark, target_folder)).make()
        listing = list_files(spark, folder)
    sources = sources.withColumn(
        "target_path", F.concat("stem", F.lit(f".{target_format}"))
    )
    existing_targets = listing.select(F.col("file_path").alias("target_path"))
    pending = sources.join(existing_targets, "target_path", "left_anti")

    with open_folder(folder).drafts() as temp_dir:
        destination = Destination(folder, temp_dir, target_format, target_encoding)
        if "xlsx" in (source_format, target_format):
            convert = partial(convert_sheet, destination, source_encodings)
            results = materialize(
                map_files(
                    repartition_by_size(pending),
                    convert,
                    f"error string, encoding string, {_METRICS_SCHEMA}",
                )
            )
        else:
            staged = stage_files(pending, encodings=source_encodings)
            _write_in_order(_encode_rows(staged, target_format), destination)
            results = _with_file_metrics(staged.files, destination)

    results = results.withColumn(
        "status", F.when(F.col("error").isNull(), "converted").otherwise("unreadable")
    )
    skipped = sources.join(existing_targets, "target_path", "left_semi").withColumn(
        "status", F.lit("exists")
    )
    return results.unionByName(skipped, allowMissingColumns=True).select(
        *(
            "file_path",
            "target_path",
            "status",
            "row_count",
            "column_count",
            "filled_cells",
        ),
        F.col("error").alias("reason"),
        F.col("encoding").alias("source_encoding"),
    )


def _with_file_metrics(results: DataFrame, destination: Destination) -> DataFrame:
    written_paths = results.filter(F.col("error").isNull()).select(
        F.col("target_path").alias("file_path")
    )
    targets = list_files(results.sparkSession, destination.folder).join(
        written_paths, "file_path", "left_semi"
    )
    metrics = compute_file_metrics(targets, destination.encoding).withColumnRenamed(
        "file_path", "target_path"
    )
    return results.drop("row_count").join(metrics, "target_path", "left")


def _encode_rows(staged: StagedFiles, target_format: str) -> DataFrame:
    """Encode each row as a `payload` (a CSV line or cells for Parquet). Row 1 has the header and `target` metadata."""
    files = staged.files.filter(F.col("error").isNull())
    rows = staged.cells()
    if target_format == "csv":
        header = csv_record(F.slice("header", 1, F.col("header_width")))
        payload = csv_record(F.col("cells"))
        types = F.array().cast("array<string>")
    else:
        ordered_types = F.array_sort(
            F.collect_list(F.struct("column_no", "inferred_type"))
        )["inferred_type"]
        files = files.join(
            infer_staged_types(staged)
            .groupBy("file_path")
            .agg(ordered_types.alias("types")),
            "file_path",
            "left",
        )
        header = F.col("header")
        types = F.coalesce("types", F.array())
        payload = F.transform(
            "cells", lambda field: F.when(~field.isin(*NULL_MARKERS), field)
        )
    target = F.struct("target_path", types.alias("types")).alias("target")
    header_rows = files.select(
        "file_path", F.lit(1).alias("sheet_row"), header.alias("payload"), target
    )
    return header_rows.unionByName(
        rows.select("file_path", "sheet_row", payload.alias("payload")),
        allowMissingColumns=True,
    )


def _write_in_order(df: DataFrame, destination: Destination) -> None:
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, file_batches in groupby(
            chain.from_iterable(map(_split_batch_by_file, batches)),
            key=lambda batch: batch["file_path"][0],
        ):
            first_batch = next(file_batches)
            target, payloads = first_batch["target"][0].as_py(), (
                batch["payload"] for batch in chain([first_batch], file_batches)
            )
            with destination.create(target["target_path"]) as stream:
                if destination.file_format == "csv":
                    lines = (
                        "".join(payload.to_numpy(zero_copy_only=False))
                        for payload in payloads
                    )
                    formats.write_text(stream, lines, destination.encoding)
                else:
                    _write_parquet(
                        stream,
                        payloads,
                        [_INFERRED_TYPES[name] for name in target["types"]],
                    )
        yield from ()

    ordered = df.repartition("file_path").sortWithinPartitions("file_path", "sheet_row")
    ordered.mapInArrow(write_partition, "done int").write.save(
        format="noop", mode="append"
    )


def _split_batch_by_file(batch: pa.RecordBatch) -> Iterable[pa.RecordBatch]:
    header_indices = pc.indices_nonzero(batch["target"].is_valid()).to_pylist()
    return (
        batch[start:end]
        for start, end in pairwise(sorted({0, *header_indices, len(batch)}))
    )


def _write_parquet(
    stream: BinaryIO, payloads: Iterator[pa.ListArray], types: list[pa.DataType]
) -> None:
    def to_block(records: pa.ListArray) -> RowBlock:
        padded = pc.list_slice(records, 0, len(types), return_fixed_size_list=True)
        columns = (pc.list_element(padded, i) for i in range(len(types)))
        # Arrow cannot parse integers with a leading plus sign.
        normalized = [
            pc.utf8_ltrim(column, "+") if dtype == pa.int64() else column
            for column, dtype in zip(columns, types)
        ]
        return RowBlock(range(len(records)), normalized)

    first = next(payloads)
    formats.encode_parquet(
        stream,
        TabularData(
            first[0].as_py(), map(to_block, filter(len, chain([first[1:]], payloads)))
        ),
        types,
    )
