"""File manifests: DataFrames that list the files in a drop folder.

Every file job takes a manifest with `file_path` (relative to the folder), `size_bytes` and `arrived_at`, plus either
the `folder` to read from or the file's `content`. Files can then be selected with a filter or a join, and only the
selected files are opened.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ratemart.feeds import FEEDS
from ratemart.session import materialize
from ratemart.sources.formats import FORMATS
from ratemart.sources.storage import FileEntry, open_folder, qualify_path, ship_package
from ratemart.sources.tasks import iter_files

# Maps file name substrings to feed names. The first match takes precedence.
FEED_MARKERS = {feed.marker: feed.name for feed in FEEDS}

_LISTING_BATCH_SIZE = 10_000
_ENTRY_SCHEMA = pa.schema(
    zip(
        FileEntry._fields,
        (pa.string(), pa.bool_(), pa.int64(), pa.timestamp("us", "UTC")),
    )
)


class FoundFiles(NamedTuple):
    """The matching `files`, their parent `folder`, and that folder's unfiltered `listing`."""

    files: DataFrame
    folder: str
    listing: DataFrame


def list_files(
    spark: SparkSession, folder: str, *, recursive: bool = False
) -> DataFrame:
    """List the files currently in `folder`, including the empty and hidden files that Spark's file index skips.

    Folders at the same depth are listed in parallel, and file metadata lookups are distributed across all tasks.
    """
    uri = qualify_path(spark, folder)
    ship_package(spark)
    levels = [
        _list_level(
            spark.range(1, numPartitions=1).select(F.lit("").alias("subfolder")), uri
        )
    ]
    while recursive:
        subfolders = (
            levels[-1]
            .where("is_folder")
            .select(F.concat("file_path", F.lit("/")).alias("subfolder"))
        )
        if not (count := subfolders.count()):
            break
        levels.append(
            _list_level(
                subfolders.repartition(
                    min(count, spark.sparkContext.defaultParallelism)
                ),
                uri,
            )
        )
    files = reduce(DataFrame.union, levels).where(
        ~F.col("is_folder") & F.col("size_bytes").isNotNull()
    )
    return files.drop("is_folder").withColumn("folder", F.lit(uri))


def find_files(spark: SparkSession, path: str, file_format: str) -> FoundFiles:
    """Find the files of the given format at `path`, which may be a single file or a folder."""
    uri = qualify_path(spark, path)
    parent, _, name = uri.rpartition("/")
    if not open_folder(uri).is_file():
        listing = list_files(spark, uri)
        return FoundFiles(table_files(listing, file_format), uri, listing)
    if not name.endswith(f".{file_format}"):
        raise ValueError(f"{path} is not a .{file_format} file")
    listing = list_files(spark, parent)
    return FoundFiles(
        table_files(listing.where(F.col("file_path") == name)), parent, listing
    )


def files_from_archive(archive: DataFrame) -> DataFrame:
    """Convert an archive table with one row per file (`file_path`, `arrived_at`, `content`) to a manifest."""
    size = F.octet_length("content").cast("bigint").alias("size_bytes")
    return archive.select("file_path", size, "arrived_at", "content")


def classify_files(
    files: DataFrame, markers: Mapping[str, str] = FEED_MARKERS
) -> DataFrame:
    """Add `file_format`, `stem` and `feed` columns, derived from the file name only. Matching is case-sensitive.

    All three are null for files in subfolders or with an unsupported extension.
    `feed` is also null if the name contains no marker.
    """
    name = F.col("file_path")
    extension = F.substring_index(name, ".", -1)
    is_table = ~name.contains("/") & name.contains(".") & extension.isin(*FORMATS)
    feed = F.coalesce(
        *(
            F.when(name.contains(marker), feed_name)
            for marker, feed_name in markers.items()
        )
    )
    return files.withColumns(
        {
            "file_format": F.when(is_table, extension),
            "stem": F.when(
                is_table, F.left(name, F.length(name) - F.length(extension) - 1)
            ),
            "feed": F.when(is_table, feed),
        }
    )


def table_files(files: DataFrame, *formats: str) -> DataFrame:
    """Return the top-level files in `formats` (all supported formats by default), classified by feed."""
    return classify_files(files).where(F.col("file_format").isin(*(formats or FORMATS)))


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List the table files in a drop folder with their size and feed, without opening them."""
    return table_files(list_files(spark, folder)).select(
        "file_path", "file_format", "stem", "size_bytes", "feed"
    )


def _list_level(subfolders: DataFrame, uri: str) -> DataFrame:
    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _as_batches(
            entry
            for row in iter_files(batches)
            for entry in open_folder(uri).entries(row["subfolder"])
        )

    def fetch_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (FileEntry(**row) for row in iter_files(batches))
        return _as_batches(
            open_folder(uri).describe(e.file_path) if e.size_bytes is None else e
            for e in entries
        )

    schema = from_arrow_schema(_ENTRY_SCHEMA)
    return materialize(
        subfolders.mapInArrow(list_entries, schema)
        .repartition("file_path")
        .mapInArrow(fetch_metadata, schema)
    )


def _as_batches(entries: Iterable[FileEntry]) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(list(zip(*batch)), schema=_ENTRY_SCHEMA)
        for batch in batched(entries, _LISTING_BATCH_SIZE)
    )
