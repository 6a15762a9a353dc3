"""The warehouse: a catalog database of Parquet tables, and the write operations that jobs use on them.

All writes use Spark's built-in table commands, and all except `append` are safe to retry.
Only one job at a time may write to a given table, and only one at a time may call `publish`.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Container, Iterable, Mapping, Sequence
from datetime import date
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratemart.functions.text import quoted
from ratemart.operators.columns import align_columns
from ratemart.operators.joins import join_null_safe
from ratemart.session import (
    ROWS_PER_TASK,
    bounded_tasks,
    run_concurrently,
    scratch_path,
)

DATE_COLUMN = "biz_date"

# Each open Parquet file holds its own write buffers in memory.
OPEN_FILES_PER_TASK = 16

_ACTIVE_SLOTS = "live_slots"
_SLICE, _IS_STORED = "_date_slice", "_is_stored"
_HOT_KEY_SAMPLE_FRACTION = 0.001
_MONTH = "biz_month"
_MONTH_OF_DATE = f"coalesce(100 * year({DATE_COLUMN}) + month({DATE_COLUMN}), 0)"
# Without this table option, overwriting one partition would delete all the others.
_DYNAMIC_OVERWRITE_OPTION = "('partitionOverwriteMode' = 'dynamic')"


def distinct_dates(df: DataFrame, column: str = DATE_COLUMN) -> list[date]:
    """Return a column's distinct dates in ascending order. Dates have low cardinality, so they are safe to collect."""
    return sorted(df.agg(F.collect_set(column)).first()[0])


class Warehouse:
    """A catalog database, created on first use. Its tables can be queried as `<name>.<table>` in plain SQL."""

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = spark
        self.name = name
        location_clause = f" LOCATION {_sql_literal(location)}" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(name)}{location_clause}")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory."""
        return cls(
            spark, f"ratemart_{uuid.uuid4().hex}", scratch_path(spark, "warehouse")
        )

    def qualified(self, table: str) -> str:
        return f"{quoted(self.name)}.{quoted(table)}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def read(self, table: str) -> DataFrame:
        """Refresh and read a table, so that writes from other sessions and streams are visible."""
        self.spark.catalog.refreshTable(self.qualified(table))
        return self.spark.table(self.qualified(table))

    def read_dated(self, table: str) -> DataFrame:
        """Read a table partitioned by business date, moving that column from last to first."""
        df = self.read(table)
        return df.select(DATE_COLUMN, *map(quoted, df.drop(DATE_COLUMN).columns))

    def partition_values(
        self, table: str, column: str, **partition_spec: object
    ) -> set[str]:
        """Return a partition column's values from the catalog as strings, filtered by `partition_spec`."""
        return {
            partition[column] for partition in self._partitions(table, partition_spec)
        }

    def stored_dates(self, table: str, **partition_spec: object) -> list[date]:
        """Return the business dates of a table's partitions in ascending order."""
        return sorted(
            map(
                date.fromisoformat,
                self.partition_values(table, DATE_COLUMN, **partition_spec),
            )
        )

    def create(
        self, table: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        """Create the table if it does not exist."""
        partition_clause = (
            f" PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
            if partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} ({schema.toNullable().toDDL()}) "
            f"USING parquet OPTIONS {_DYNAMIC_OVERWRITE_OPTION}{partition_clause}"
        )

    def create_view(self, view: str, query: str) -> None:
        """Create the view if it does not exist."""
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.qualified(view)} AS {query}")

    def append(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append rows, matching columns by name. Raise `ColumnMismatchError` if the columns differ from the table's."""
        self.create(table, df.schema, partition_by)
        self._insert(table, df.hint("rebalance", *partition_by), overwrite=False)

    def append_new(
        self, table: str, df: DataFrame, key: str, *, distinct: bool = False
    ) -> None:
        """Append rows whose `key` is not yet in their date partition. Only that column of those partitions is scanned.

        With `distinct`, identical rows are deduplicated.
        Partitions are registered in the catalog first, so a retry sees any data written by a failed attempt.
        """
        self.create(table, df.schema, [DATE_COLUMN])
        if affected_dates := distinct_dates(df):
            partitions = " ".join(
                _partition_clause({DATE_COLUMN: day}) for day in affected_dates
            )
            self.spark.sql(
                f"ALTER TABLE {self.qualified(table)} ADD IF NOT EXISTS {partitions}"
            )
            existing_df = self.read(table).filter(
                F.col(DATE_COLUMN).isin(affected_dates)
            )
            if distinct:
                self._append_distinct(table, df, existing_df, key)
            else:
                self.append(
                    table,
                    df.join(existing_df, [DATE_COLUMN, key], "left_anti"),
                    [DATE_COLUMN],
                )

    def overwrite_partitions(
        self, table: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Overwrite only the partitions present in `df`, committing once all tasks have succeeded.

        Rebalancing writes a small partition as one file and splits a large one across many tasks.
        """
        self.create(table, df.schema, partition_by)
        self.spark.sql(
            f"ALTER TABLE {self.qualified(table)} SET SERDEPROPERTIES {_DYNAMIC_OVERWRITE_OPTION}"
        )
        self._insert(table, df.hint("rebalance", *partition_by), overwrite=True)

    def drop_partitions(
        self, table: str, column: str, values: Iterable[object]
    ) -> None:
        """Drop the partitions whose value for `column` is in `values`."""
        clauses = [
            _partition_clause(partition)
            for value in values
            for partition in self._partitions(table, {column: value})
        ]
        if clauses:
            self.spark.sql(
                f"ALTER TABLE {self.qualified(table)} DROP {', '.join(clauses)}"
            )

    def replace_dates(self, table: str, df: DataFrame, dates: Container[date]) -> None:
        """Overwrite the date partitions present in `df`, and drop those in `dates` for which it has no rows."""
        existing_dates = {day for day in self.stored_dates(table) if day in dates}
        stale_dates = (
            existing_dates.difference(distinct_dates(df)) if existing_dates else set()
        )
        self.overwrite_partitions(table, df, [DATE_COLUMN])
        self.drop_partitions(table, DATE_COLUMN, sorted(stale_dates))

    def merge(
        self,
        table: str,
        df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        partition_by: Sequence[str] = (DATE_COLUMN,),
    ) -> None:
        """Overwrite the partitions present in `df` with `combine(existing rows of those partitions, df)`."""
        self.create(table, df.schema, partition_by)
        if affected := _distinct_partitions(df, partition_by):
            existing_df = self.read(table).filter(
                _partition_name(partition_by).isin(affected)
            )
            self.overwrite_partitions(table, combine(existing_df, df), partition_by)

    def delete(self, table: str, keys: DataFrame, partition_by: Sequence[str]) -> None:
        """Delete the rows that match a row in `keys`, rewriting only the affected partitions."""
        existing = self.read(table)
        if affected := _distinct_partitions(
            existing.join(keys, keys.columns, "left_semi"), partition_by
        ):
            remaining = existing.filter(
                _partition_name(partition_by).isin(affected)
            ).join(keys, keys.columns, "left_anti")
            empty_partitions = set(affected).difference(
                _distinct_partitions(remaining, partition_by)
            )
            self.overwrite_partitions(table, remaining, partition_by)
            if clauses := [
                _partition_clause(dict(zip(partition_by, name.split("/"))))
                for name in empty_partitions
            ]:
                self.spark.sql(
                    f"ALTER TABLE {self.qualified(table)} DROP {', '.join(clauses)}"
                )

    def upsert(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        date_column: str = DATE_COLUMN,
    ) -> None:
        """Insert `df`, replacing existing rows with the same keys. Key comparison is null-safe."""

        def apply_updates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return join_null_safe(
                existing_df, updates_df.select(*keys), keys, "left_anti"
            ).unionByName(updates_df)

        self.merge(table, df, apply_updates, [date_column])

    def replace_table(self, table: str, df: DataFrame) -> None:
        """Drop and recreate a table from `df`, for tables whose schema changes between runs.

        The new data is written to a staging table first, and the old table is kept as a backup until the swap
        completes, so a failure cannot lose it.
        """
        target, staging, backup = (
            self.qualified(table + suffix) for suffix in ("", "_next", "_previous")
        )
        df.write.saveAsTable(staging, format="parquet", mode="overwrite")
        if self.exists(table):
            self.spark.sql(f"DROP TABLE IF EXISTS {backup}")
            self.spark.sql(f"ALTER TABLE {target} RENAME TO {backup}")
        self.spark.sql(f"ALTER TABLE {staging} RENAME TO {target}")
        self.spark.sql(f"DROP TABLE IF EXISTS {backup}")

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        """Atomically replace all rows of one or more tables, preserving their schemas.

        A published table is a view over one of the two slots of `<table>_slots`; the single-row view
        `live_slots` records which is active. New rows are written to the inactive slots, and redefining
        `live_slots` then switches every table in a single catalog update. If a run fails, readers still
        see the previous version, and the next run overwrites any partial output.
        """
        active = self._live_slots()
        staged = {table: 1 - active.get(table, 1) for table in tables}
        run_concurrently(
            self.spark,
            *(
                partial(self.stage, table, df, staged[table])
                for table, df in tables.items()
            ),
        )

        columns = ", ".join(
            f"{slot} AS {quoted(table)}" for table, slot in {**active, **staged}.items()
        )
        pointer_view = self.qualified(_ACTIVE_SLOTS)
        self.spark.sql(
            f"{'ALTER' if active else 'CREATE'} VIEW {pointer_view} AS SELECT {columns}"
        )
        for table in tables:
            self.create_view(
                table,
                self._slot_query(
                    table, f"(SELECT {quoted(table)} FROM {pointer_view})"
                ),
            )

    def stage(self, table: str, df: DataFrame, slot: int) -> None:
        """Write `df` to a published table's inactive slot, which is not yet visible to readers.

        Rows with a business date are sorted by it within each file, and partitioned by month unless the table
        was created without month partitions.
        """
        slots_table = _slots_table(table)
        month_columns = []
        if DATE_COLUMN in df.columns:
            if not self.exists(slots_table) or self._has_months(table):
                df = df.withColumn(_MONTH, F.expr(_MONTH_OF_DATE))
                month_columns = [_MONTH]
            df = df.sortWithinPartitions(*month_columns, DATE_COLUMN)
        self.create(
            slots_table,
            df.withColumn("slot", F.lit(slot)).schema,
            ["slot", *month_columns],
        )
        self.drop_partitions(slots_table, "slot", [slot])
        # Unless the slot is a static partition, the writer re-sorts by the partition columns and loses the date order.
        partition_spec = ", ".join([f"slot = {slot}", *month_columns])
        self.spark.sql(
            f"INSERT OVERWRITE IDENTIFIER({{target}}) PARTITION ({partition_spec}) SELECT * FROM {{rows}}",
            target=self.qualified(slots_table),
            rows=align_columns(df, table, self.read(slots_table).drop("slot").columns),
        )

    def read_published(
        self, *tables: str, since: date | None = None
    ) -> list[DataFrame]:
        """Read a consistent snapshot of published tables, optionally from `since` on. It survives the next publish."""
        active = self._live_slots()
        unpublished = [table for table in tables if table not in active]
        if unpublished:
            raise LookupError(
                f"{unpublished} have not been published in {self.name}; run the stage that builds them"
            )
        return [
            self.spark.sql(self._slot_query(table, active[table], since))
            for table in tables
        ]

    def _append_distinct(
        self, table: str, df: DataFrame, existing_df: DataFrame, key: str
    ) -> None:
        """Deduplicate, exclude existing keys and limit the output file count in one shuffle by date and key bucket.

        Rows are pre-deduplicated map-side only if a hot key has enough rows to skew its bucket.
        """
        key_counts = (
            df.select(key)
            .sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
            .groupBy(key)
            .agg(F.count("*").alias("_rows"))
        )
        if not key_counts.filter(
            F.col("_rows") > _HOT_KEY_SAMPLE_FRACTION * ROWS_PER_TASK / 4
        ).isEmpty():
            df = df.distinct()
        existing_keys = (
            existing_df.select(DATE_COLUMN, key)
            .filter(F.col(key).isNotNull())
            .withColumn(_IS_STORED, F.lit(True))
        )
        combined_df = df.withColumn(_IS_STORED, F.lit(False)).unionByName(
            existing_keys, allowMissingColumns=True
        )
        max_rows_per_date, total_rows = (
            combined_df.groupBy(DATE_COLUMN)
            .count()
            .agg(F.max("count"), F.sum("count"))
            .first()
        )
        new_df = (
            combined_df.withColumn(
                _SLICE,
                F.pmod(F.xxhash64(key), F.lit(max_rows_per_date // ROWS_PER_TASK + 1)),
            )
            .repartition(DATE_COLUMN, _SLICE)
            .distinct()
            .withColumn(
                _IS_STORED,
                F.bool_or(_IS_STORED).over(
                    Window.partitionBy(DATE_COLUMN, _SLICE, key)
                ),
            )
            .filter(~F.col(_IS_STORED))
        )
        with bounded_tasks(df.sparkSession, total_rows):
            self._insert(
                table, new_df.drop(_SLICE, _IS_STORED), overwrite=False, is_sorted=True
            )

    def _slot_query(
        self, table: str, slot: int | str, since: date | None = None
    ) -> str:
        hidden_columns = ["slot"]
        conditions = [f"slot = {slot}"]
        if since:
            conditions.append(f"{DATE_COLUMN} >= DATE {_sql_literal(since)}")
        if self._has_months(table):
            hidden_columns.append(_MONTH)
            # Always true, but lets the optimizer prune month partitions when a reader filters on a single date.
            conditions.append(f"{_MONTH} = {_MONTH_OF_DATE}")
            if since:
                conditions.append(f"{_MONTH} >= {since:%Y%m}")
        source = self.qualified(_slots_table(table))
        return f"SELECT * EXCEPT ({', '.join(hidden_columns)}) FROM {source} WHERE {' AND '.join(conditions)}"

    def _has_months(self, table: str) -> bool:
        return _MONTH in self.read(_slots_table(table)).columns

    def _partitions(
        self, table: str, partition_spec: Mapping[str, object]
    ) -> list[dict[str, str]]:
        if not self.exists(table):
            return []
        clause = _partition_clause(partition_spec) if partition_spec else ""
        partitions = self.spark.sql(
            f"SHOW PARTITIONS {self.qualified(table)} {clause}"
        ).collect()
        return [
            dict(
                map(unquote, segment.split("=", 1))
                for segment in row.partition.split("/")
            )
            for row in partitions
        ]

    def _live_slots(self) -> dict[str, int]:
        return (
            self.read(_ACTIVE_SLOTS).first().asDict()
            if self.exists(_ACTIVE_SLOTS)
            else {}
        )

    def _insert(
        self, table: str, df: DataFrame, *, overwrite: bool, is_sorted: bool = False
    ) -> None:
        aligned_df = align_columns(
            df, table, self.spark.table(self.qualified(table)).columns
        )
        # Sorting by partition would buffer all of a task's rows, and a few compressed megabytes can hold millions.
        with bounded_tasks(
            df.sparkSession, open_files=0 if is_sorted else OPEN_FILES_PER_TASK
        ):
            aligned_df.write.insertInto(self.qualified(table), overwrite=overwrite)


def _partition_name(partition_by: Sequence[str]) -> Column:
    return F.concat_ws("/", *partition_by)


def _distinct_partitions(df: DataFrame, partition_by: Sequence[str]) -> list[str]:
    return [
        name
        for (name,) in df.select(*partition_by)
        .distinct()
        .select(_partition_name(partition_by))
        .collect()
    ]


def _slots_table(table: str) -> str:
    return f"{table}_slots"


def _partition_clause(partition: Mapping[str, object]) -> str:
    return (
        "PARTITION ("
        + ", ".join(
            f"{quoted(name)} = {_sql_literal(value)}"
            for name, value in partition.items()
        )
        + ")"
    )


def _sql_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
