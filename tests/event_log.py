"""Read a job's executed plan nodes from the Spark event log. Unlike the final plan, this includes staged steps."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class PlanNode(NamedTuple):
    text: str
    metrics: dict[str, int]


def collect_executed_nodes(
    spark: SparkSession, log_dir: Path, job: Callable[[], DataFrame]
) -> list[PlanNode]:
    """Run a job, logging events to the empty ``log_dir``, and return its plan nodes. Reused nodes are listed once."""
    jvm, context = spark._jvm, spark._jsc.sc()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        job().write.format("noop").mode("append").save()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    plans, accumulator_totals = {}, Counter()
    for event in map(json.loads, (log_dir / "events").read_text().splitlines()):
        if "sparkPlanInfo" in event:
            plans[event["executionId"]] = event["sparkPlanInfo"]
        for update in event.get("Task Info", {}).get("Accumulables", []):
            if str(update.get("Update")).isdigit():
                accumulator_totals[update["ID"]] += int(update["Update"])
    distinct_nodes = {
        str(node["metrics"]): node
        for plan in plans.values()
        for node in _walk_plan(plan)
    }
    return [
        PlanNode(
            node["simpleString"],
            {
                metric["name"]: accumulator_totals[metric["accumulatorId"]]
                for metric in node["metrics"]
            },
        )
        for node in distinct_nodes.values()
    ]


def _walk_plan(node: dict) -> Iterator[dict]:
    yield node
    for child in node["children"]:
        yield from _walk_plan(child)
