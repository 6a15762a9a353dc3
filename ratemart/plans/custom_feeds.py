"""Ingest feeds with no declared schema, inferring each raw table's columns from its first file.

All values are stored as strings, so no data is lost when a later file has different types. As with the declared
feeds, each load gets an ID and is committed through a ledger, but custom feeds use a separate ledger table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratemart.functions.text import clean_name, quoted
from ratemart.plans.ingest import unseen_files
from ratemart.session import materialize, run_concurrently
from ratemart.sources.inspection import filled_cells
from ratemart.sources.manifest import classify_files
from ratemart.sources.staging import StagedFiles, stage_files
from ratemart.sources.storage import passing_scratch
from ratemart.warehouse import Warehouse

LEDGER_TABLE = "custom_file_loads"

_LEDGER_SCHEMA = (
    "file_path string, table_name string, status string, missing_columns array<string>, extra_columns array<string>, "
    "rows_loaded bigint, filled_cells bigint, error string, version bigint, load_id int"
)
_LOADED_STATUSES = ("created", "appended")
_METADATA_COLUMNS = ("file_path", "load_id")


def ingest_custom_feeds(
    warehouse: Warehouse, files: DataFrame, rules: Mapping[str, str]
) -> DataFrame:
    """Load each new file into the target table of the first rule that matches a substring of its name.

    Files are ordered by `arrived_at`, then by path. Each gets a status: `unreadable`, `bad_header` (blank or duplicate
    column names), `created` (defined its table), `appended` (by column name) or `mismatch`. A mismatched file is
    rejected entirely, with `missing_columns` (only in the table) and `extra_columns` (only in the file) recorded.
    Rejected files are retried once they change. Returns the latest ledger entry for every file that matches a rule.
    """
    warehouse.create(LEDGER_TABLE, StructType.fromDDL(_LEDGER_SCHEMA), ["load_id"])
    routed_files = classify_files(files, rules).dropna(subset="feed")
    routed_files = routed_files.withColumn(
        "version", F.xxhash64("size_bytes", "arrived_at")
    )
    with passing_scratch(warehouse.spark):
        pending_files = materialize(
            unseen_files(routed_files, warehouse.read(LEDGER_TABLE), _LOADED_STATUSES)
        )
        if not pending_files.isEmpty():
            staged = stage_files(pending_files, clean_name)
            load_id = _next_load_id(warehouse)
            ledger_entries = []

            def load(table: str) -> None:
                ledger_entries.append(_load_table(warehouse, staged, table, load_id))

            run_concurrently(
                warehouse.spark,
                *(partial(load, table) for table in set(rules.values())),
            )
            warehouse.overwrite_partitions(
                LEDGER_TABLE, reduce(DataFrame.unionByName, ledger_entries), ["load_id"]
            )

    ledger = warehouse.read(LEDGER_TABLE).join(routed_files, "file_path", "left_semi")
    latest_entries = ledger.groupBy("file_path").agg(
        F.max_by(F.struct("*"), "load_id").alias("latest")
    )
    return latest_entries.select("latest.*").drop("version", "load_id")


def read_custom_feed(warehouse: Warehouse, table: str) -> DataFrame:
    """Return the committed rows of a custom feed table, each with its source `file_path`."""
    committed_loads = warehouse.read(LEDGER_TABLE).filter(
        F.col("status").isin(*_LOADED_STATUSES) & (F.col("table_name") == table)
    )
    return (
        warehouse.read(table)
        .join(committed_loads, list(_METADATA_COLUMNS), "left_semi")
        .drop("load_id")
    )


def _next_load_id(warehouse: Warehouse) -> int:
    return (
        max(map(int, warehouse.partition_values(LEDGER_TABLE, "load_id")), default=0)
        + 1
    )


def _load_table(
    warehouse: Warehouse, staged: StagedFiles, table: str, load_id: int
) -> DataFrame:
    """Load the files that match the table's schema, and return ledger entries for all of its staged files."""
    header = F.col("names")
    has_valid_header = (F.size(header) > 0) & (
        F.size(F.array_except(header, F.lit([""]))) == F.size(header)
    )
    files = staged.files.filter(F.col("feed") == table)
    first_file = (
        files.filter(has_valid_header)
        .orderBy("arrived_at", "file_path")
        .select("file_path", "names")
        .first()
    )
    if first_file:
        columns = ", ".join(
            f"{quoted(name)} string"
            for name in _disambiguate_column_names(first_file.names)
        )
        warehouse.create(
            table,
            StructType.fromDDL(f"file_path string, {columns}, load_id int"),
            ["load_id"],
        )
    columns = (
        warehouse.read(table).drop(*_METADATA_COLUMNS).columns
        if warehouse.exists(table)
        else []
    )
    expected_names = [column.partition(" ")[0] for column in columns]

    is_first_load = (
        warehouse.read(LEDGER_TABLE)
        .filter(
            (F.col("table_name") == table) & F.col("status").isin(*_LOADED_STATUSES)
        )
        .isEmpty()
    )
    schema_diff = {
        "missing_columns": F.array_except(F.lit(expected_names), header),
        "extra_columns": F.array_except(header, F.lit(expected_names)),
    }
    status = (
        F.when(F.col("error").isNotNull(), "unreadable")
        .when(~has_valid_header, "bad_header")
        .when(F.size(F.concat(*schema_diff.values())) > 0, "mismatch")
        .when(
            F.lit(is_first_load)
            & (F.col("file_path") == F.lit(first_file and first_file.file_path)),
            "created",
        )
        .otherwise("appended")
    )
    status_df = files.withColumn("status", status)
    status_df = status_df.withColumns(
        {name: F.when(status == "mismatch", expr) for name, expr in schema_diff.items()}
    )
    ledger_entries = status_df.select(
        "file_path",
        F.col("feed").alias("table_name"),
        "status",
        *schema_diff,
        "error",
        "version",
    )

    warehouse.drop_partitions(table, "load_id", [load_id])
    if not first_file:
        return ledger_entries.withColumns(
            {
                "rows_loaded": F.lit(0),
                "filled_cells": F.lit(0),
                "load_id": F.lit(load_id),
            }
        )
    column_indices = F.transform(
        F.lit(expected_names),
        lambda name: F.array_position(header, name).cast("int") - 1,
    ).alias("places")
    accepted_df = staged.cells(table).join(
        status_df.filter(status.isin(*_LOADED_STATUSES)).select(
            "file_path", column_indices
        ),
        "file_path",
    )
    value_columns = (
        F.get("cells", F.col("places")[i]).alias(column)
        for i, column in enumerate(columns)
    )
    aligned_df = accepted_df.select(
        "file_path", *value_columns, F.lit(load_id).alias("load_id")
    )
    warehouse.overwrite_partitions(table, aligned_df, ["load_id"])

    filled_cell_count = F.sum(filled_cells(F.array(*map(quoted, columns)))).alias(
        "filled_cells"
    )
    loaded_df = warehouse.read(table).filter(F.col("load_id") == load_id)
    file_stats = loaded_df.groupBy("file_path").agg(
        F.count("*").alias("rows_loaded"), filled_cell_count
    )
    return (
        ledger_entries.join(file_stats, "file_path", "left")
        .fillna(0)
        .withColumn("load_id", F.lit(load_id))
    )


def _disambiguate_column_names(names: Sequence[str]) -> list[str]:
    """Suffix names that collide in the case-insensitive catalog with a space and a number; clean names have no spaces."""
    used_names = [*_METADATA_COLUMNS, *map(str.lower, names)]
    first_indices = (
        used_names.index(name.lower()) - len(_METADATA_COLUMNS) for name in names
    )
    return [
        name if first_index == i else f"{name} {i + 1}"
        for i, (name, first_index) in enumerate(zip(names, first_indices))
    ]
