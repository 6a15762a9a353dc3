"""End-to-end warehouse refresh: from export files to raw tables, detail, summaries, marts and reports."""

from __future__ import annotations

import logging
import warnings
from collections.abc import Callable, Iterable
from datetime import date
from functools import partial
from threading import Lock

from pyspark.sql import functions as F

from ratemart.feeds import RawFeeds
from ratemart.functions.dates import DateRange, select_dates
from ratemart.plans import stages
from ratemart.plans.ingest import finished_loads, load_files, read_raw_feeds
from ratemart.session import run_concurrently
from ratemart.sources.manifest import list_files
from ratemart.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGES = ("clean", "summarize", "marts", "reports")
JOURNAL_TABLE = "refresh_steps"

_UPSTREAM_STAGES = {"marts": "summarize", "reports": "marts"}


class StaleInputWarning(UserWarning):
    """A stage is about to read upstream tables that this run doesn't refresh."""


def daily_refresh(
    warehouse: Warehouse,
    export_dir: str,
    as_of: date | None = None,
    start: date | None = None,
    end: date | None = None,
    *,
    days: int = 1,
    skip: Iterable[str] = (),
    run_id: str | None = None,
    report_since: date | None = None,
) -> int:
    """Load new export files from `export_dir`, then call `run_stages` on the raw tables.

    Only the date `days` before `as_of` (yesterday by default) is cleaned, unless `start` and `end` request a backfill.
    Loading is part of the `clean` stage and is skipped with it. Returns the number of stages that ran.
    """
    skip = _validate_stage_names(skip)
    dates = select_dates(start, end, as_of=as_of, days=days)
    raw = None
    if "clean" not in skip:
        load_files(warehouse, list_files(warehouse.spark, export_dir))
        raw = read_raw_feeds(warehouse, dates)
    return run_stages(
        warehouse, raw, dates, skip=skip, run_id=run_id, report_since=report_since
    )


def run_stages(
    warehouse: Warehouse,
    raw: RawFeeds | None,
    dates: DateRange,
    *,
    skip: Iterable[str] = (),
    run_id: str | None = None,
    report_since: date | None = None,
) -> int:
    """Clean the raw feeds for `dates`, rebuild summaries, marts and reports, and return the number of stages that ran.

    Stages in `skip` leave their tables unchanged; `raw` is required only for `clean`. A failure stops the
    run without rolling back earlier writes, and rerunning is always safe. With a `run_id`, each completed
    step is recorded in the warehouse, and a rerun with the same id executes only the pending steps, unless the
    dates differ or files have been loaded since. Reports cover all dates, or those from `report_since` onward.
    """
    skip = _validate_stage_names(skip)
    for stage, upstream in _UPSTREAM_STAGES.items():
        if upstream in skip and stage not in skip:
            warnings.warn(
                f"{stage} runs without {upstream}, so it may use stale tables",
                StaleInputWarning,
                stacklevel=2,
            )

    steps = {
        "clean": {
            stages.DAMAGE_DETAIL: lambda: stages.refresh_damage_detail(
                warehouse, raw.damage, dates
            ),
            stages.VOLUME_DETAIL: lambda: stages.refresh_volume_detail(
                warehouse, raw.volume, dates
            ),
        },
        "summarize": {"summaries": lambda: stages.refresh_summaries(warehouse)},
        "marts": {"marts": lambda: stages.refresh_marts(warehouse)},
        "reports": {"reports": lambda: stages.refresh_reports(warehouse, report_since)},
    }
    journal = _RunJournal(warehouse, run_id, dates)
    stages_run = 0
    for stage in STAGES:
        pending_steps = {
            step: refresh
            for step, refresh in steps[stage].items()
            if step not in journal.finished
        }
        if stage in skip or not pending_steps:
            log.info("leaving the tables of the %s stage untouched", stage)
            continue
        run_concurrently(
            warehouse.spark,
            *(
                partial(journal.run, step, refresh)
                for step, refresh in pending_steps.items()
            ),
        )
        stages_run += 1
    log.info("%d stage(s) ran", stages_run)
    return stages_run


def _validate_stage_names(names: Iterable[str]) -> set[str]:
    names = set(names)
    if unknown := sorted(names.difference(STAGES)):
        raise ValueError(
            f"unknown stage(s) {unknown}; the stages are {', '.join(STAGES)}"
        )
    return names


class _RunJournal:
    """Tracks a run's completed steps. They are persisted only if the run has an id."""

    def __init__(self, warehouse: Warehouse, run_id: str | None, dates: DateRange):
        if run_id is not None:
            run_id = f"{run_id}: {dates.start} to {dates.end} after load {max(finished_loads(warehouse), default=0)}"
        self._warehouse = warehouse
        self._run_id = run_id
        self._one_writer = Lock()
        self.finished: list[str] = []
        if run_id is not None and warehouse.exists(JOURNAL_TABLE):
            entries_df = warehouse.read(JOURNAL_TABLE).filter(F.col("run_id") == run_id)
            self.finished = entries_df.agg(F.collect_set("step")).first()[0]

    def run(self, step: str, refresh: Callable[[], object]) -> None:
        log.info("refreshing %s", step)
        refresh()
        if self._run_id is not None:
            entry_sql = "SELECT :run_id AS run_id, :step AS step, current_timestamp() AS finished_at"
            with self._one_writer:
                self._warehouse.append(
                    JOURNAL_TABLE,
                    self._warehouse.spark.sql(
                        entry_sql, dict(run_id=self._run_id, step=step)
                    ),
                )
