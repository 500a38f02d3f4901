"""Helpers for inspecting Spark physical plans and task metrics."""

import json
from collections import namedtuple
from contextlib import contextmanager

Task = namedtuple("Task", "rows_shuffled rows_written")


def get_executed_plan(df):
    """Execute a DataFrame and return the nodes of its final physical plan."""
    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan()))


def walk_plan(node):
    """Yield a plan node and its descendants, without descending into reused subplans."""
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    elif node.nodeName().endswith("QueryStage"):
        children = [node.plan()]
    else:
        child_seqs = (node.children(), node.subqueries())
        children = [seq.apply(i) for seq in child_seqs for i in range(seq.size())]
    for child in children:
        yield from walk_plan(child)


def get_parquet_scans(plan):
    return [node for node in plan if node.nodeName().startswith("Scan parquet")]


def count_scanned_rows(df):
    """Execute a DataFrame and return the total number of rows output by its Parquet scans."""
    scans = get_parquet_scans(get_executed_plan(df))
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@contextmanager
def recorded_tasks(spark, log_dir):
    """Record an event log for the block and yield a list that is filled with task metrics on exit."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    tasks = []
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield tasks
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (log_dir / "events").read_text().splitlines():
        if metrics := json.loads(line).get("Task Metrics"):
            rows_shuffled = metrics["Shuffle Read Metrics"]["Total Records Read"]
            tasks.append(
                Task(rows_shuffled, metrics["Output Metrics"]["Records Written"])
            )
