"""Shared helpers for the streaming jobs: sources, sinks, checkpointing and query termination."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ratemart.feeds import Feed
from ratemart.session import bounded_tasks, cached, session_settings
from ratemart.warehouse import DATE_COLUMN, Warehouse

log = logging.getLogger(__name__)

# By default, a file source ignores files that are a week older than the newest one it has seen.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries that resume from `checkpoint_root`, a directory on shared storage.

    With a trigger `interval` such as "1 minute", queries run until stopped; without one they process the available
    data and terminate. `state_partitions` is fixed when a query first starts and defaults to the session's
    number of shuffle partitions. Likewise, `key_buckets` must not change for an existing table.
    """

    checkpoint_root: str
    interval: str | None = None
    state_partitions: int | None = None
    key_buckets: int = 8

    def checkpoint(self, query_name: str) -> str:
        return f"{self.checkpoint_root}/{query_name}"

    def append(
        self,
        df: DataFrame,
        warehouse: Warehouse,
        table: str,
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Append a stream to a dedicated table. The file sink's metadata log guarantees exactly-once writes."""
        target = warehouse.qualified(table)
        return self._start(
            df,
            table,
            lambda writer: writer.toTable(target, "parquet", "append"),
            settings,
        )

    def append_new(
        self, df: DataFrame, warehouse: Warehouse, table: str, key: str
    ) -> StreamingQuery:
        """Append distinct rows whose `key` is not yet in the table, so replaying a batch is idempotent."""
        warehouse.create(table, df.schema, [DATE_COLUMN])

        def write_batch(batch_df: DataFrame, _: int) -> None:
            with cached(batch_df) as cached_df:
                warehouse.append_new(table, cached_df, key, distinct=True)

        # A query keeps the session settings it was started with.
        with bounded_tasks(df.sparkSession):
            return self.for_each_batch(df, table, write_batch)

    def upsert(
        self,
        df: DataFrame,
        warehouse: Warehouse,
        table: str,
        keys: Sequence[str],
        date_column: str = DATE_COLUMN,
    ) -> StreamingQuery:
        """Upsert an aggregation's updated groups. They hold totals, not deltas, so replaying a batch is idempotent."""
        warehouse.create(table, df.schema, [date_column])

        def write_batch(updates_df: DataFrame, _: int) -> None:
            with cached(updates_df):
                warehouse.upsert(table, updates_df, keys, date_column)

        return self.for_each_batch(df, table, write_batch)

    def accumulate(
        self,
        df: DataFrame,
        warehouse: Warehouse,
        table: str,
        keys: Sequence[str],
        aggregate: Callable[[DataFrame], DataFrame],
    ) -> StreamingQuery:
        """Maintain running totals in a table without streaming state. `aggregate` must be able to sum its own output.

        Each batch's totals are added to the stored ones. Each date is split into `key_buckets` partitions, and only the
        affected ones are rewritten. They record the ID of the batch that wrote them, so replays do not double count.
        """
        partition_by = [DATE_COLUMN, "key_bucket"]

        def add_metadata(totals_df: DataFrame, batch_id: int) -> DataFrame:
            bucket = F.pmod(F.hash(*keys), F.lit(self.key_buckets))
            return totals_df.withColumns(
                {"batch_id": F.lit(batch_id).cast("bigint"), "key_bucket": bucket}
            )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            def merge_totals(existing: DataFrame, updates: DataFrame) -> DataFrame:
                applied = (
                    existing.filter(F.col("batch_id") == batch_id)
                    .select(*partition_by)
                    .distinct()
                )
                return add_metadata(
                    aggregate(
                        existing.unionByName(
                            updates.join(applied, partition_by, "left_anti")
                        )
                    ),
                    batch_id,
                )

            with cached(add_metadata(aggregate(batch_df), batch_id)) as updates:
                warehouse.merge(table, updates, merge_totals, partition_by)

        warehouse.create(table, add_metadata(aggregate(df), 0).schema, partition_by)
        return self.for_each_batch(df, table, write_batch)

    def for_each_batch(
        self,
        df: DataFrame,
        query_name: str,
        write_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Pass each micro-batch's new or updated rows and its ID to `write_batch`, which must be idempotent."""
        return self._start(
            df,
            query_name,
            lambda writer: writer.outputMode("update")
            .foreachBatch(write_batch)
            .start(),
            {"spark.sql.streaming.noDataMicroBatches.enabled": "false"},
        )

    def _start(
        self,
        df: DataFrame,
        query_name: str,
        start_query: Callable[[DataStreamWriter], StreamingQuery],
        settings: Mapping[str, str] | None,
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        shuffle_settings = (
            {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        with session_settings(
            df.sparkSession,
            {**_ROCKSDB_STATE_SETTINGS, **shuffle_settings, **(settings or {})},
        ):
            return start_query(
                df.writeStream.option(
                    "checkpointLocation", self.checkpoint(query_name)
                ).trigger(**trigger)
            )


def read_feed_stream(
    spark: SparkSession, input_dir: str, feed: Feed, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream a feed's raw rows, including `loaded_at`, from Parquet files arriving in a directory."""
    rate_limit = {"maxBytesPerTrigger": bytes_per_batch} if bytes_per_batch else {}
    reader = spark.readStream.schema(f"{feed.schema}, loaded_at timestamp_ntz")
    return reader.options(**_MAX_FILE_AGE_OPTIONS, **rate_limit).parquet(input_dir)


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
    batches = (batch for query in queries for batch in query.recentProgress)
    if dropped_count := sum(
        state.numRowsDroppedByWatermark
        for batch in batches
        for state in batch.stateOperators
    ):
        log.warning(
            "%d group(s) of rows arrived behind the watermark: the input is not in load order",
            dropped_count,
        )
