"""Collect Spark job metrics for a block of code from the test session's event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class JobMetrics:
    """Metrics aggregated over all jobs. ``rows_read`` excludes rows skipped by the Parquet reader."""

    n_jobs: int = 0
    rows_read: int = 0
    rows_shuffled: int = 0
    rows_written: int = 0
    most_bytes_read_by_a_task: int = 0
    most_rows_shuffled_to_a_task: int = 0


def event_log_settings(log_dir: Path) -> dict[str, str]:
    """Return the Spark event log settings required by :func:`measured`."""
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.includeTaskMetricsAccumulators": "false",
        "spark.eventLog.excludedPatterns": ",".join(
            f"org.apache.spark.sql.execution.ui.SparkListener{event}"
            for event in ("SQLExecutionStart", "SQLAdaptiveExecutionUpdate")
        ),
    }


@contextmanager
def measured(spark: SparkSession) -> Iterator[JobMetrics]:
    """Yield metrics for the jobs run inside the block. The values are populated on exit."""
    (log_path,) = Path(spark.sparkContext.getConf().get("spark.eventLog.dir")).glob(
        "*.inprogress"
    )
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    metrics = JobMetrics()
    listener_bus.waitUntilEmpty()
    start_offset = log_path.stat().st_size
    yield metrics
    listener_bus.waitUntilEmpty()
    with log_path.open("rb") as events:
        events.seek(start_offset)
        for line in events:
            metrics.n_jobs += line.startswith(b'{"Event":"SparkListenerJobEnd"')
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"') and (
                task_metrics := json.loads(line).get("Task Metrics")
            ):
                metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
                metrics.rows_shuffled += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                metrics.rows_written += task_metrics["Output Metrics"][
                    "Records Written"
                ]
                bytes_read = task_metrics["Input Metrics"]["Bytes Read"]
                metrics.most_bytes_read_by_a_task = max(
                    metrics.most_bytes_read_by_a_task, bytes_read
                )
                shuffle_rows_read = task_metrics["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                metrics.most_rows_shuffled_to_a_task = max(
                    metrics.most_rows_shuffled_to_a_task, shuffle_rows_read
                )
