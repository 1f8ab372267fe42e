"""Shape of the physical plans: what a large run depends on.

Scans read only the columns a job needs and receive the snapshot filter,
no Python function runs per row, and tasks being rows of the catalog means
the number of joins does not grow with the number of tasks.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
import re

import pytest

from faena.operators import allocation, costing
from faena.plans import cost_plan
from faena.sources import PlanInputs, resolve_snapshot, snapshot_rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonMapInArrow", "FlatMapCoGroupsInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("job", [
    cost_plan.box_labour_cost, cost_plan.calendar_labour_cost, cost_plan.cost_by_farm_year,
    
])
def test_no_python_per_row(spark, tables, job):
    text = plan_text(job(spark, tables))
    assert not any(node in text for node in PYTHON_NODES)


def _volume_scans(text: str) -> list[str]:
    blocks = re.split(r"\n\(\d+\) ", text)
    return [b for b in blocks if b.startswith("Scan parquet") and "weekly_volume" in b]


def test_volume_scan_is_pruned_and_filtered(spark, tables):
    from faena.operators.allocation import weekly_totals
    inputs = PlanInputs(spark, tables)
    snapshot = resolve_snapshot(inputs.weekly_volume.select("snapshot_on"), None)
    scans = _volume_scans(plan_text(weekly_totals(snapshot_rows(inputs.weekly_volume, snapshot))))
    assert len(scans) == 1
    read = re.search(r"ReadSchema: (.*)", scans[0]).group(1)
    assert "zone" not in read and "loaded_at" not in read
    assert "snapshot_on" in re.search(r"PushedFilters: (.*)", scans[0]).group(1)


def test_cost_plan_reads_the_weekly_totals_not_the_raw_rows(spark, tables):
    # The weekly totals are materialized once; the plan that prices them
    # does not scan the raw volume rows again.
    assert _volume_scans(plan_text(cost_plan.box_labour_cost(spark, tables))) == []


def _joins(df) -> int:
    text = plan_text(df)
    return len(re.findall(r"^\(\d+\) (?:BroadcastHashJoin|SortMergeJoin|ShuffledHashJoin|"
                          r"BroadcastNestedLoopJoin|CartesianProduct)", text, flags=re.M))


def test_join_count_does_not_grow_with_tasks(spark, tables):
    inputs = PlanInputs(spark, tables)
    rows = snapshot_rows(inputs.weekly_volume,
                         resolve_snapshot(inputs.weekly_volume.select("snapshot_on"), None))

    def costs(task_ids):
        return costing.labour_costs(rows, inputs.week_weights, inputs.task_rates,
                                    inputs.pay_uplift, inputs.task_catalog, task_ids=task_ids)

    one = _joins(costs([100001]))
    every = _joins(costs(None))
    assert one == every


def test_sku_validation_joins_fact_rows_only_by_broadcast(spark, tables):
    from faena.plans import lookups
    text = plan_text(lookups.validate_sku_rows(spark, tables))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text and "ShuffledHashJoin" not in text


def test_months_are_spread_after_the_volume_of_a_farm_is_joined(spark, tables):
    inputs = PlanInputs(spark, tables)
    work = costing.task_work(allocation.weekly_totals(inputs.weekly_volume), inputs.week_weights, costing.select_tasks(inputs.task_catalog))
    joins = [line for line in work._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert joins and not any("farm_name#" in line and "month#" in line for line in joins)
