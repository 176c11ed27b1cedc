"""Collect Spark row-count metrics for a block of code from a temporary event log."""

import json
import tempfile
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace


@contextmanager
def work_done(spark):
    """Yield a metrics object that is populated when the block exits.

    Its attributes are ``rows_read`` (from files), ``rows_shuffled``, ``rows_written`` and
    ``most_rows`` (the largest output row count of any single operator).
    """
    sc = spark._jsc.sc()
    jvm = spark._jvm
    metrics = SimpleNamespace()
    conf = sc.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        attempt_id = jvm.scala.Option.empty()
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", attempt_id, log_uri, conf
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
        events = map(json.loads, Path(log_dir, "log").read_text().splitlines())
    tasks = [event for event in events if "Task Metrics" in event]

    def sum_task_metric(group, name):
        return sum(task["Task Metrics"][group][name] for task in tasks)

    rows_by_operator = Counter()
    for metric in (
        metric for task in tasks for metric in task["Task Info"]["Accumulables"]
    ):
        if metric.get("Name") == "number of output rows":
            rows_by_operator[metric["ID"]] += int(metric["Update"])
    metrics.rows_read = sum_task_metric("Input Metrics", "Records Read")
    metrics.rows_shuffled = sum_task_metric(
        "Shuffle Write Metrics", "Shuffle Records Written"
    )
    metrics.rows_written = sum_task_metric("Output Metrics", "Records Written")
    metrics.most_rows = max(rows_by_operator.values())
