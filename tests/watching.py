"""Collect Spark execution metrics from an event log scoped to a code block, covering both writes and queries."""

from __future__ import annotations

import json
import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

EVENT_LOG_SETTINGS = {
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
    "spark.eventLog.excludedPatterns": "SparkListenerTaskStart,SparkListenerTaskEnd,SparkListenerStageSubmitted,"
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
}


@dataclass
class ExecutionMetrics:
    """Physical plan operators for each query, and metrics aggregated across all queries."""

    plans: list[list[str]] = field(default_factory=list)
    jobs: int = 0
    shuffled_rows: int = 0
    written_rows: int = 0
    most_stage_memory: int = 0
    most_stage_tasks: int = 0
    most_hashed_bytes: int = 0

    def operators(self, pattern: str) -> list[str]:
        """Return the operators whose name matches the regex, including their arguments."""
        return [
            operator
            for plan in self.plans
            for operator in plan
            if re.search(pattern, operator.partition(":")[0])
        ]


@contextmanager
def watched(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Capture execution metrics for the block. The yielded object is populated only when the block exits."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = ExecutionMetrics()
    conf = sc.getConf()
    for name, value in EVENT_LOG_SETTINGS.items():
        conf.set(name, value)
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", jvm.scala.Option.empty(), log_uri, conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        with Path(log_dir, "log").open(encoding="utf-8") as log_file:
            for event in map(json.loads, log_file):
                _record_event(event, metrics)


def _record_event(event: dict, metrics: ExecutionMetrics) -> None:
    if event["Event"].endswith("SQLExecutionStart"):
        metrics.plans.append(list(_iter_operators(event["sparkPlanInfo"])))
    elif event["Event"].endswith("JobEnd"):
        metrics.jobs += 1
    elif event["Event"].endswith("StageCompleted"):
        stage_metrics = {
            accumulator.get("Name"): accumulator["Value"]
            for accumulator in event["Stage Info"]["Accumulables"]
        }
        metrics.shuffled_rows += stage_metrics.get(
            "internal.metrics.shuffle.write.recordsWritten", 0
        )
        metrics.written_rows += stage_metrics.get(
            "internal.metrics.output.recordsWritten", 0
        )
        metrics.most_stage_memory = max(
            metrics.most_stage_memory,
            stage_metrics.get("internal.metrics.peakExecutionMemory", 0),
        )
        metrics.most_stage_tasks = max(
            metrics.most_stage_tasks, event["Stage Info"]["Number of Tasks"]
        )
        for accumulator in event["Stage Info"]["Accumulables"]:
            if accumulator.get("Name") == "data size of build side":
                metrics.most_hashed_bytes = max(
                    metrics.most_hashed_bytes, int(accumulator["Value"])
                )


def _iter_operators(node: dict) -> Iterator[str]:
    yield f"{node['nodeName']}: {node['simpleString']}"
    for child in node["children"]:
        yield from _iter_operators(child)
