"""Persistent log of task outcomes and data quality metrics for each load run."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from quarterhouse.functions.measures import ratio
from quarterhouse.plans.warehouse import Warehouse
from quarterhouse.sources.folder import Folder

_METRICS_SCHEMA = (
    "run int, load_id string, figures array<struct<table_name: string, quarter_label: string, "
    "metric: string, metric_value: bigint, total_rows: bigint>>"
)


@dataclass(frozen=True, order=True)
class TaskOutcome:
    """The result of a task. Runs are numbered from 1, and a resumed run reuses the original `load_id`."""

    run: int
    ended_at: str
    load_id: str
    task: str
    error: str | None = None


@dataclass(frozen=True)
class QualityMetric:
    """A data quality metric that counts `metric_value` matching rows out of `total_rows`."""

    table_name: str
    quarter_label: str | None
    metric: str
    metric_value: int
    total_rows: int


class TaskLog:
    """Stores one JSON line per task outcome or update in the warehouse's `task_log` directory."""

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._folder = Folder(warehouse.spark, f"{warehouse.path}/task_log")

    def record(
        self, outcome: TaskOutcome, metrics: Sequence[QualityMetric] = ()
    ) -> None:
        self._write(f"run-{outcome.run}-{outcome.task}.json", asdict(outcome), metrics)

    def record_update(self, update_id: str, metrics: Sequence[QualityMetric]) -> None:
        """Record an update's metrics as a separate run, unless an earlier attempt already did."""
        if not self._folder.exists(file_name := f"{update_id}.json"):
            self._write(
                file_name, {"run": self.next_run(), "load_id": update_id}, metrics
            )

    def next_run(self) -> int:
        return max((entry["run"] for entry in self._entries("*.json")), default=0) + 1

    def outcomes(self) -> list[TaskOutcome]:
        """Return the task outcomes of all loads, oldest first."""
        entries = self._entries("run-*.json")
        return sorted(
            TaskOutcome(*(entry[field.name] for field in fields(TaskOutcome)))
            for entry in entries
        )

    def figures(self) -> DataFrame:
        """Return every recorded `QualityMetric` with its `run`, `load_id` and `metric_percent`."""
        entries = self._spark.read.json(
            self._folder.path, _METRICS_SCHEMA, pathGlobFilter="*.json"
        )
        percent = ratio(100 * col("metric_value"), "total_rows").alias("metric_percent")
        return entries.select("run", "load_id", inline("figures")).select("*", percent)

    def finished_tasks(self) -> dict[str, int]:
        """Map each successful task of the latest load to the run that completed it."""
        outcomes = self.outcomes()
        latest_outcomes = [
            outcome for outcome in outcomes if outcome.load_id == outcomes[-1].load_id
        ]
        return {
            outcome.task: outcome.run
            for outcome in latest_outcomes
            if outcome.error is None
        }

    def _write(
        self, file_name: str, entry: dict, metrics: Sequence[QualityMetric]
    ) -> None:
        self._folder.write_line(
            file_name, json.dumps({**entry, "figures": [*map(asdict, metrics)]})
        )

    def _entries(self, pattern: str) -> Iterator[dict]:
        return (
            json.loads(self._folder.read_line(file_name))
            for file_name in self._folder.glob(pattern)
        )
