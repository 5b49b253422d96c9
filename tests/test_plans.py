"""Plan shapes: pruning and pushdown reach the scan, no Python runs per row,
top-k keeps a window group limit, and no window over rows lacks a partition."""

from __future__ import annotations

import os
import re

import pytest

from sessionkit.plans import clickstream, scores


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_text(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


QUERIES = [
    clickstream.sessionize_gap,
    clickstream.sessionize_product_change,
    clickstream.sessionize_product_change_global,
    clickstream.session_ids_unique,
    clickstream.event_sequence,
    clickstream.top_products,
    clickstream.user_visits,
    scores.mark_latest_single,
    scores.snapshot_diff,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_evaluation(spark, data_root, query):
    text = plan_text(query(spark, os.path.join(data_root, "sf0.001")))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_metric_scan_reads_only_needed_columns(spark, data_root):
    df = clickstream.median_duration_distinct(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert schemas and all("product" not in s and "received_at" not in s for s in schemas)
    assert "PushedFilters: [IsNotNull(event_time)]" in text


def test_top_products_uses_group_limit(spark, data_root):
    df = clickstream.top_products(spark, os.path.join(data_root, "sf0.001"))
    assert "WindowGroupLimit" in plan_text(df)


def window_nodes(df):
    """(partition spec, output columns) of every window in the physical plan."""
    found = []
    stack = [df._jdf.queryExecution().sparkPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Window":
            found.append((node.partitionSpec().toString(), node.output().toString()))
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))
    return found


@pytest.mark.parametrize(
    "query",
    [
        clickstream.sessionize_product_change_global,
        clickstream.session_ids_unique,
        clickstream.session_ids_end_rank,
        scores.snapshot_diff,
    ],
    ids=lambda q: q.__name__,
)
def test_unpartitioned_windows_only_over_small_tables(spark, data_root, query):
    """A window without PARTITION BY runs only over one row per day, per
    task or per dump, never over rows or sessions."""
    nodes = window_nodes(query(spark, os.path.join(data_root, "sf0.001")))
    assert nodes
    for partition, output in nodes:
        if partition in ("List()", "Vector()", "[]"):
            assert any(c in output for c in ("_day", "_task", "_new_no")), output
