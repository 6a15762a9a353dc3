"""Helpers for processing whole files in Spark tasks."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratemart.sources.storage import open_folder, ship_package

_BYTES_PER_TASK = 32 * 2**20


def repartition_by_size(files: DataFrame) -> DataFrame:
    """Repartition a file listing based on total file size, which Spark can't estimate from the listing's rows."""
    file_count, total_bytes = files.agg(F.count("*"), F.sum("size_bytes")).first()
    num_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism,
        (total_bytes or 0) // _BYTES_PER_TASK,
    )
    return files.repartition(max(1, min(file_count, num_partitions)))


def iter_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row of a file listing as a dict. Runs on executors."""
    for batch in batches:
        yield from batch.to_pylist()


def open_file(file: dict) -> BinaryIO:
    """Open a listed file as a binary stream, using its inline content if present. Runs on executors."""
    return (
        io.BytesIO(file["content"])
        if "content" in file
        else open_folder(file["folder"]).open(file["file_path"])
    )


def map_files(
    files: DataFrame, func: Callable[[dict], dict], result_ddl: str
) -> DataFrame:
    """Apply `func` to each file on the executors, append its results as the `result_ddl` columns and drop `content`."""
    schema = StructType(
        [*files.drop("content").schema, *StructType.fromDDL(result_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [file | func(file) for file in batch.to_pylist()], arrow_schema
            )

    ship_package(files.sparkSession)
    return files.mapInArrow(process_batches, schema)
