"""Capture Spark execution metrics for a block of code from the event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    """Physical plans and aggregated task metrics for all executed queries."""

    plans: list[dict] = field(default_factory=list)
    shuffled: int = 0
    written: int = 0
    most_rows_in_a_task: int = 0
    most_memory_in_a_task: int = 0

    @property
    def nodes(self) -> list[dict]:
        """Return the operators of all plans as a flat list."""
        nodes = list(self.plans)
        for node in nodes:
            nodes.extend(node["children"])
        return nodes

    def scans(self, table: str) -> int:
        """Count the operators that scan the table's files."""
        locations = (node["metadata"].get("Location", "") for node in self.nodes)
        return sum(f"{table}.parquet" in location for location in locations)


@contextmanager
def recording(spark: SparkSession, folder: Path) -> Iterator[ExecutionMetrics]:
    """Log Spark events to a new ``folder``. The yielded metrics are populated on exit."""
    folder.mkdir(parents=True)
    jvm = spark._jvm
    sc = spark._jsc.sc()
    metrics = ExecutionMetrics()
    conf = sc.getConf()
    for option in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(option, "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    with (folder / "events").open(encoding="utf-8") as event_log:
        for event in map(json.loads, event_log):
            if event["Event"].endswith("SQLExecutionStart"):
                metrics.plans.append(event["sparkPlanInfo"])
            elif task_metrics := event.get("Task Metrics"):
                metrics.shuffled += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                metrics.written += task_metrics["Output Metrics"]["Records Written"]
                records_read = task_metrics["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                metrics.most_rows_in_a_task = max(
                    metrics.most_rows_in_a_task, records_read
                )
                peak_memory = task_metrics["Peak Execution Memory"]
                metrics.most_memory_in_a_task = max(
                    metrics.most_memory_in_a_task, peak_memory
                )
