"""Profiling for files with an unknown schema: type inference, size metrics and duplicate detection."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemart.feeds import MISSING_MARKER
from ratemart.functions.text import (
    DECIMAL_NUMBER,
    TRUE_OR_FALSE,
    WHOLE_NUMBER,
    clean_name,
)
from ratemart.session import materialize
from ratemart.sources.formats import UTF_8
from ratemart.sources.headers import expected_feed_names, rejection_reason
from ratemart.sources.manifest import table_files
from ratemart.sources.staging import StagedFiles, stage_files, inspect_files
from ratemart.sources.tasks import map_files, open_file, repartition_by_size

# Strings treated as null in CSV files of unknown origin.
NULL_MARKERS = ("", "NaN", "nan", "NULL", "null", "None", "NA", "N/A", "n/a")


def infer_csv_types(files: DataFrame) -> DataFrame:
    """Infer each readable CSV file's column types without sampling, and report each column's `missing_count`.

    Integer columns are `bigint` if no value is missing and `double` otherwise. All-null columns are also `double`.
    Dates and times stay `string`, as does every column of a file with no rows.
    """
    return infer_staged_types(stage_files(table_files(files, "csv")))


def infer_staged_types(staged: StagedFiles) -> DataFrame:
    """Infer column types for files that are already staged. See `infer_csv_types` for the rules."""
    field = F.col("field")
    column_stats = (
        staged.cells()
        .select("file_path", F.posexplode("cells").alias("place", "field"))
        .filter(~field.isin(*NULL_MARKERS))
        .groupBy("file_path", "place")
        .agg(
            F.count("*").alias("present"),
            F.every(
                F.when(field.rlike(WHOLE_NUMBER), field.try_cast("bigint")).isNotNull()
            ).alias("whole"),
            F.every(field.rlike(DECIMAL_NUMBER)).alias("numeric"),
            F.every(field.rlike(TRUE_OR_FALSE)).alias("logical"),
        )
    )
    missing_count = F.col("row_count") - F.zeroifnull("present")
    inferred_type = (
        F.when(F.col("row_count") == 0, "string")
        .when(F.col("whole") & (missing_count == 0), "bigint")
        .when(F.col("numeric") | F.col("present").isNull(), "double")
        .when(F.col("logical"), "boolean")
        .otherwise("string")
    )
    columns = staged.files.select(
        "file_path", "row_count", F.posexplode("header").alias("place", "header")
    )
    return columns.join(column_stats, ["file_path", "place"], "left").select(
        "file_path",
        (F.col("place") + 1).alias("column_no"),
        "header",
        inferred_type.alias("inferred_type"),
        missing_count.alias("missing_count"),
    )


def filled_cells(cells: Column) -> Column:
    """Count the cells in a row that aren't null, empty or NaN."""
    return F.size(F.filter(cells, lambda cell: ~cell.isin("", MISSING_MARKER)))


def compute_file_metrics(files: DataFrame, encoding: str = UTF_8) -> DataFrame:
    """Compute `row_count`, `column_count` and `filled_cells` for each readable file."""
    staged = stage_files(table_files(files), encodings=[encoding])
    filled_counts = (
        staged.cells()
        .groupBy("file_path")
        .agg(F.sum(filled_cells(F.col("cells"))).alias("filled_cells"))
    )
    readable_files = staged.files.filter(F.col("error").isNull())
    sizes = readable_files.select(
        "file_path", "row_count", F.size("header").alias("column_count")
    )
    return sizes.join(filled_counts, "file_path", "left").fillna(0)


def csv_fields(files: DataFrame, encodings: Sequence[str] = (UTF_8,)) -> DataFrame:
    """Explode readable CSV files into fields: `row_no` (0 for the header), `column_no` and nullable `field_text`."""
    staged = stage_files(table_files(files, "csv"), encodings=encodings)
    headers = staged.files.select(
        "file_path", F.lit(1), F.slice("header", 1, F.col("header_width"))
    )
    fields = (
        staged.cells()
        .union(headers)
        .select("*", F.posexplode("cells").alias("place", "field"))
    )
    return fields.select(
        "file_path",
        (F.col("sheet_row") - 1).alias("row_no"),
        (F.col("place") + 1).alias("column_no"),
        F.nullif("field", F.lit("")).alias("field_text"),
    )


def database_columns(files: DataFrame) -> DataFrame:
    """Return the target PostgreSQL name and type for each column of each readable Parquet file."""
    inspected = inspect_files(table_files(files, "parquet"), clean_name)
    columns = inspected.select("*", F.posexplode("names").alias("place", "column_name"))
    return columns.select(
        F.col("file_path").alias("source"),
        (F.col("place") + 1).alias("column_no"),
        "column_name",
        F.get("database_types", "place").alias("database_type"),
    )


def find_duplicate_exports(files: DataFrame) -> DataFrame:
    """Find exports that are byte-identical to another file in the same feed, with their duplicated `row_count`.

    Loads are tracked by file name, so a renamed copy is loaded again. The original is the earliest file to arrive,
    with ties broken by shortest name. Duplicates that load no rows are harmless and are excluded.
    """
    exports = table_files(files).filter(F.col("feed").isNotNull())
    digests = materialize(
        map_files(repartition_by_size(exports), _hash_file, "digest binary")
    )
    earliest = F.min(F.struct("arrived_at", F.length("file_path"), "file_path"))[
        "file_path"
    ]
    originals = digests.groupBy("feed", "digest").agg(
        earliest.alias("original_path"), F.count("*").alias("files")
    )
    originals = materialize(originals.filter(F.col("files") > 1))
    duplicated = exports.join(
        originals, F.col("file_path") == F.col("original_path"), "left_semi"
    )
    loadable = inspect_files(duplicated, clean_name).filter(
        rejection_reason(expected_feed_names(clean_name)).isNull()
    )
    return (
        digests.join(originals, ["feed", "digest"])
        .join(
            loadable.select(F.col("file_path").alias("original_path"), "row_count"),
            "original_path",
        )
        .filter(
            (F.col("file_path") != F.col("original_path")) & (F.col("row_count") > 0)
        )
        .select("file_path", "feed", "original_path", "row_count")
    )


def _hash_file(file: dict) -> dict:
    with open_file(file) as stream:
        return {"digest": hashlib.file_digest(stream, "sha256").digest()}
