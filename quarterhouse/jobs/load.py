"""Orchestrate the full load: bronze, silver, gold, history, compaction and the SQL views."""

from __future__ import annotations

import logging
from collections.abc import Callable
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from quarterhouse.jobs.clean import load_silver_calendar, load_silver_listings
from quarterhouse.jobs.file_log import FileLog
from quarterhouse.jobs.histories import load_histories
from quarterhouse.jobs.ingest import ingest, utc_now
from quarterhouse.jobs.maintenance import compact_gold, was_written_clustered
from quarterhouse.jobs.serving import register_views
from quarterhouse.jobs.star import build_star
from quarterhouse.jobs.task_log import QualityMetric, TaskOutcome, TaskLog
from quarterhouse.operators.unions import union_strict
from quarterhouse.plans import tables
from quarterhouse.plans.warehouse import Warehouse
from quarterhouse.session import map_in_parallel
from quarterhouse.sources.landing import Delivery

log = logging.getLogger(__name__)

# Each stage depends on all tasks of the previous stage; tasks within a stage run in parallel.
# History tables are written compacted and clustered, so maintenance only handles the fact tables.
STAGES = (
    ("ingest",),
    ("silver_listings", "silver_calendar"),
    ("gold",),
    ("history", "maintenance"),
)

TABLES_BY_TASK = {
    "ingest": tables.BRONZE_SPECS,
    "silver_listings": (tables.SILVER_LISTINGS,),
    "silver_calendar": (tables.SILVER_CALENDAR,),
    "gold": tables.STAR_SCHEMA_SPECS,
    "history": tables.HISTORY_SPECS,
}


class TaskFailedError(RuntimeError):
    """Raised when a load task fails. Downstream stages are not started."""

    def __init__(self, outcome: TaskOutcome):
        self.outcome = outcome
        super().__init__(
            f"Task {outcome.task} failed in run {outcome.run}: {outcome.error}"
        )


def load_warehouse(
    landing_dir: str,
    manifest: DataFrame,
    warehouse_dir: str,
    wave_files: int | None = None,
) -> Warehouse:
    """Load the manifest's files in batches of at most `wave_files`, and register the views."""
    warehouse = Warehouse(manifest.sparkSession, warehouse_dir)
    run_tasks(warehouse, landing_dir, manifest, wave_files)
    register_views(warehouse)
    return warehouse


def run_tasks(
    warehouse: Warehouse,
    landing_dir: str,
    manifest: DataFrame,
    wave_files: int | None = None,
) -> None:
    """Run the `STAGES` in order, recording each task's outcome and data quality metrics.

    If the last load did not finish and none of the landed files has changed since, its completed
    tasks are skipped. Otherwise all tasks run, though an unfinished ingest keeps the files it has
    already loaded.
    """
    pending = Delivery.expected(manifest, landing_dir, wave_files)
    tasks = _build_tasks(warehouse, pending)
    fingerprint = pending.fingerprint
    task_log = TaskLog(warehouse)

    last_outcome = max(task_log.outcomes(), default=None)
    run = task_log.next_run()
    finished_tasks = task_log.finished_tasks()
    if (
        last_outcome
        and last_outcome.load_id.endswith(fingerprint)
        and finished_tasks.keys() != tasks.keys()
    ):
        load_id = last_outcome.load_id
    else:
        load_id, finished_tasks = f"{run}-{fingerprint}", {}

    def run_task(task: str) -> None:
        log.info("Run %d starts task %s", run, task)
        try:
            metrics = tasks[task](load_id)
        except Exception as error:
            outcome = TaskOutcome(
                run, utc_now(), load_id, task, f"{type(error).__name__}: {error}"
            )
            task_log.record(outcome)
            raise TaskFailedError(outcome) from error
        task_log.record(TaskOutcome(run, utc_now(), load_id, task), metrics or ())

    for stage in STAGES:
        map_in_parallel(
            warehouse.spark,
            run_task,
            [task for task in stage if task not in finished_tasks],
        )


def is_loaded(warehouse: Warehouse) -> bool:
    """Return whether the latest load completed all its tasks and no ingest is unfinished."""
    all_tasks_finished = TaskLog(warehouse).finished_tasks().keys() == set(
        chain(*STAGES)
    )
    return all_tasks_finished and not FileLog(warehouse).is_unfinished


def get_table_status(warehouse: Warehouse) -> DataFrame:
    """Return each stored table's row count and the run that completed its task in the latest load."""
    finished_tasks = TaskLog(warehouse).finished_tasks()
    return union_strict(
        warehouse.read(spec).agg(
            lit(spec.name).alias("table_name"),
            count("*").alias("row_count"),
            lit(finished_tasks.get(task)).cast("int").alias("finished_in_run"),
        )
        for task, specs in TABLES_BY_TASK.items()
        for spec in specs
        if warehouse.table(spec).exists()
    )


def get_load_metrics(warehouse: Warehouse) -> DataFrame:
    """Return the latest load's quality metrics. Use `TaskLog.figures` to include earlier loads."""
    task_log = TaskLog(warehouse)
    is_latest = col("load_id") == task_log.outcomes()[-1].load_id
    return task_log.figures().where(is_latest).drop("run", "load_id")


def _build_tasks(
    warehouse: Warehouse, pending: Delivery
) -> dict[str, Callable[[str], list[QualityMetric] | None]]:
    """Return the tasks by name. They share only stored tables, so a run can resume at any task."""
    read = warehouse.read
    return {
        "ingest": lambda load_id: ingest(warehouse, pending, load_id),
        "silver_listings": lambda _: load_silver_listings(warehouse),
        "silver_calendar": lambda _: load_silver_calendar(warehouse),
        "gold": lambda _: build_star(warehouse, read(tables.BRONZE_NEIGHBOURHOODS)),
        "history": lambda _: load_histories(warehouse),
        "maintenance": lambda _: _compact_facts(warehouse),
    }


def _compact_facts(warehouse: Warehouse) -> None:
    """Compact the fact tables, skipping those unchanged since the gold task wrote them clustered."""
    specs_to_check = [
        spec
        for spec in tables.FACT_SPECS
        if not was_written_clustered(warehouse.table(spec))
    ]
    compact_gold(warehouse, specs_to_check)
