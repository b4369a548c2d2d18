"""Helpers for reading scan and shuffle metrics from a query's executed plan."""

from __future__ import annotations

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


def _iter_plan_nodes(plan: JavaObject) -> Iterator[JavaObject]:
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _iter_plan_nodes(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _iter_plan_nodes(plan.plan())
    for i in range(plan.children().size()):
        yield from _iter_plan_nodes(plan.children().apply(i))


def _find_executed_nodes(df: DataFrame, name_prefix: str) -> list[JavaObject]:
    df.collect()
    return [
        node
        for node in _iter_plan_nodes(df._jdf.queryExecution().executedPlan())
        if node.nodeName().startswith(name_prefix)
    ]


def rows_scanned(df: DataFrame) -> int:
    """Count the Parquet rows read after data skipping. Files scanned by multiple plan branches count once."""
    scans = _find_executed_nodes(df, "Scan parquet")
    counts = sorted(
        (scan.metrics().apply("numOutputRows").value(), str(scan.relation().location()))
        for scan in scans
    )
    return sum({location: count for count, location in counts}.values())


def max_shuffle_skew(df: DataFrame) -> float:
    """Return the largest partition size in any shuffle divided by the largest per-shuffle mean partition size."""
    shuffle_sizes = [
        list(stage.mapStats().get().bytesByPartitionId())
        for stage in _find_executed_nodes(df, "ShuffleQueryStage")
    ]
    return max(map(max, shuffle_sizes)) / max(
        sum(sizes) / len(sizes) for sizes in shuffle_sizes
    )
