"""Poll a drop folder and ingest export files as they arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.streaming import StreamingQuery

from ratemart.feeds import FEEDS, Feed
from ratemart.functions.text import clean_name
from ratemart.plans.ingest import load_files
from ratemart.sources.manifest import list_files
from ratemart.sources.staging import HeaderRule
from ratemart.sources.storage import passing_scratch
from ratemart.streaming.runner import StreamRunner
from ratemart.warehouse import Warehouse


def stream_exports(
    runner: StreamRunner,
    warehouse: Warehouse,
    folder: str,
    feeds: Sequence[Feed] = FEEDS,
    header_rule: HeaderRule = clean_name,
) -> StreamingQuery:
    """Load each new export of `feeds` into its raw table, exactly once across stops and restarts.

    On each trigger, tasks list the folder and `load_files` opens only files that its ledger shows are new or changed.
    The ledger acts as the checkpoint: it records rejected files with the reason and makes replays idempotent.

    Spark's file source would miss exports: it skips empty files and names starting with `_` or `.`, never rereads
    a file picked up while partially copied, and can't list Chinese file names unless the JVM has a UTF-8 locale.
    """
    spark = warehouse.spark

    def load_new_files(*_: object) -> None:
        with passing_scratch(spark):
            load_files(warehouse, list_files(spark, folder), feeds, header_rule)

    triggers = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return runner.for_each_batch(triggers, "exports", load_new_files)
