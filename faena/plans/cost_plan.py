"""The labour cost plan of one volume snapshot, and the reports built on it.

``labour_cost_plan`` is the main job: it chooses the snapshot (the latest
by default), sets aside volume rows with unreadable week labels, writes the
cost table partitioned by snapshot (a rerun replaces the partition), writes
a report of missing and conflicting rates, and returns the written costs.

The other functions here answer narrower questions from the same plan:
one task's cost, one cost component, totals by year or by task, the
difference between two snapshots, and an explanation of unknown totals.
They all take ``(spark, tables_dir)`` plus optional parameters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faena.functions import month_label, parse_week
from faena.operators import allocation, costing, validation
from faena.operators.cleaning import calendar_months
from faena.operators.costing import COST_COLUMNS, COST_KEYS
from faena.plans.outputs import read_partitions, write_snapshot
from faena.session import job_dir, materialize
from faena.sources import PlanInputs, resolve_snapshot, snapshot_rows
from faena.sources.wide import pivot_periods

COST_SCHEMA = ("farm_name string, task_id bigint, month date, task_name string, quantity double, "
               "base double, uplift double, benefits double, total double, snapshot_on date")
QUARANTINE_SCHEMA = ("zone string, farm_name string, concept string, week_label string, "
                     "volume double, loaded_at timestamp_ntz, reason string, snapshot_on date")
RATE_REPORT_SCHEMA = "farm_name string, task_id bigint, rule string, rows bigint, snapshot_on date"

BOX_TASKS = (100001,)
CUT_TASKS = (100002, 100003, 100004, 100005)
CALENDAR_TASKS = (100006, 100023)


def _snapshot(inputs: PlanInputs, snapshot) -> dt.date | None:
    return resolve_snapshot(inputs.weekly_volume.select("snapshot_on"), snapshot)


def plan_costs(inputs: PlanInputs, snapshot: dt.date | None,
               task_ids: Iterable[int] | None = None, detail: bool = False) -> DataFrame:
    """Cost rows of one snapshot, computed (not written)."""
    rows = snapshot_rows(inputs.weekly_volume, snapshot)
    return costing.labour_costs(rows, inputs.week_weights, inputs.task_rates, inputs.pay_uplift,
                                inputs.task_catalog, task_ids=task_ids, detail=detail)


def run_cost_plan(spark: SparkSession, tables_dir: str, out_dir: str,
                  snapshot: dt.date | str | None = None) -> dt.date | None:
    """Compute and write the cost plan of one snapshot under ``out_dir``.

    Writes ``costs``, ``quarantine`` (rows with unreadable week labels) and
    ``rate_report`` (missing and conflicting rates), each partitioned by
    snapshot; a rerun replaces the snapshot's partitions.  Returns the
    snapshot used.
    """
    inputs = PlanInputs(spark, tables_dir)
    chosen = _snapshot(inputs, snapshot)
    if chosen is None:
        return None
    rows = snapshot_rows(inputs.weekly_volume, chosen)

    unreadable = (rows.where(parse_week("week_label").isNull())
                  .withColumn("reason", F.lit("unreadable_week")))
    write_snapshot(unreadable, f"{out_dir}/quarantine", chosen)

    # The costs and the rate report share one pass over the snapshot's rows.
    weekly = materialize(allocation.weekly_totals(rows))
    report = validation.validate_weekly_rates(weekly, inputs.task_rates, inputs.task_catalog,
                                              inputs.pay_uplift)
    write_snapshot(report, f"{out_dir}/rate_report", chosen)

    costs = costing.weekly_labour_costs(weekly, inputs.week_weights, inputs.task_rates,
                                        inputs.pay_uplift, inputs.task_catalog)
    write_snapshot(costs, f"{out_dir}/costs", chosen)
    return chosen


def read_cost_plan(spark: SparkSession, out_dir: str, snapshot: dt.date) -> DataFrame:
    return (read_partitions(spark, f"{out_dir}/costs", COST_SCHEMA)
            .where(F.col("snapshot_on") == F.lit(snapshot))
            .select(*COST_COLUMNS))


def labour_cost_plan(spark: SparkSession, tables_dir: str, snapshot=None,
                     out_dir: str | None = None) -> DataFrame:
    """Monthly labour cost of every priced task and farm of one snapshot, as written."""
    out_dir = out_dir or job_dir(spark, "labour_cost_plan", tables_dir)
    chosen = run_cost_plan(spark, tables_dir, out_dir, snapshot)
    if chosen is None:
        return plan_costs(PlanInputs(spark, tables_dir), None)
    return read_cost_plan(spark, out_dir, chosen)


# ---------------------------------------------------------------- one task family

def _task_costs(spark, tables_dir, task_ids, snapshot=None) -> DataFrame:
    inputs = PlanInputs(spark, tables_dir)
    return plan_costs(inputs, _snapshot(inputs, snapshot), task_ids=task_ids)


def box_labour_cost(spark: SparkSession, tables_dir: str, snapshot=None) -> DataFrame:
    """Monthly cost of the box-driven packing task (100001) per farm."""
    return _task_costs(spark, tables_dir, BOX_TASKS, snapshot)


def cut_labour_cost(spark: SparkSession, tables_dir: str, snapshot=None) -> DataFrame:
    """Monthly cost of the four cut-stem-driven tasks (100002-100005) per farm."""
    return _task_costs(spark, tables_dir, CUT_TASKS, snapshot)


def calendar_labour_cost(spark: SparkSession, tables_dir: str, snapshot=None) -> DataFrame:
    """Monthly cost of the calendar-driven tasks (100006, 100023) per farm."""
    return _task_costs(spark, tables_dir, CALENDAR_TASKS, snapshot)


# ---------------------------------------------------------------- cost components

def _detail(spark, tables_dir, snapshot=None) -> DataFrame:
    inputs = PlanInputs(spark, tables_dir)
    return plan_costs(inputs, _snapshot(inputs, snapshot), detail=True)


def base_cost(spark: SparkSession, tables_dir: str, snapshot=None) -> DataFrame:
    """Quantity times tariff, with the uplift group carried forward."""
    return _detail(spark, tables_dir, snapshot).select(
        *COST_KEYS, "quantity", "tariff", "uplift_group", "base")


def uplift_cost(spark: SparkSession, tables_dir: str, snapshot=None) -> DataFrame:
    """Base cost and its uplift amount for the group's monthly rate."""
    return _detail(spark, tables_dir, snapshot).select(*COST_KEYS, "base", "uplift")


def benefits_cost(spark: SparkSession, tables_dir: str, snapshot=None) -> DataFrame:
    """Social-benefit cost: base plus uplift, times the benefit rate."""
    return _detail(spark, tables_dir, snapshot).select(*COST_KEYS, "benefits")


def total_cost(spark: SparkSession, tables_dir: str, snapshot=None) -> DataFrame:
    """Base plus uplift plus benefits."""
    return _detail(spark, tables_dir, snapshot).select(*COST_KEYS, "total")


# ---------------------------------------------------------------- quantities and allocation

def _quantities(spark, tables_dir, basis, snapshot=None) -> DataFrame:
    inputs = PlanInputs(spark, tables_dir)
    rows = snapshot_rows(inputs.weekly_volume, _snapshot(inputs, snapshot))
    tasks = costing.select_tasks(inputs.task_catalog, bases=(basis,), priced_only=False)
    q = costing.task_quantities(rows, inputs.week_weights, inputs.task_rates, tasks)
    return q.select("farm_name", "task_id", "month", "factor", "quantity")


def volume_quantity(spark: SparkSession, tables_dir: str, snapshot=None) -> DataFrame:
    """Monthly quantity of each volume-driven task: factor times allocated volume."""
    return _quantities(spark, tables_dir, "volume", snapshot)


def calendar_quantity(spark: SparkSession, tables_dir: str, snapshot=None) -> DataFrame:
    """Monthly quantity of each calendar-driven task: factor times the month's weight."""
    return _quantities(spark, tables_dir, "calendar", snapshot)


def calendar_allocation(spark: SparkSession, tables_dir: str, snapshot=None) -> DataFrame:
    """Weekly volume spread over months by calendar weight."""
    inputs = PlanInputs(spark, tables_dir)
    rows = snapshot_rows(inputs.weekly_volume, _snapshot(inputs, snapshot))
    return allocation.calendar_allocation(rows, inputs.week_weights)


def monthly_rollup(spark: SparkSession, tables_dir: str, snapshot=None) -> DataFrame:
    """Weekly volume summed into the month of each week's date."""
    inputs = PlanInputs(spark, tables_dir)
    rows = snapshot_rows(inputs.weekly_volume, _snapshot(inputs, snapshot))
    return allocation.monthly_rollup(rows)


# ---------------------------------------------------------------- reports on the plan

def split_by_task(spark: SparkSession, tables_dir: str, task_id: int = 100006,
                  snapshot=None) -> DataFrame:
    """The plan's rows of one task, all columns unchanged."""
    return _task_costs(spark, tables_dir, (task_id,), snapshot)


def cost_preview(spark: SparkSession, tables_dir: str, n: int = 20, snapshot=None) -> DataFrame:
    """First ``n`` plan rows in key order (a distributed top-n, not a full sort)."""
    inputs = PlanInputs(spark, tables_dir)
    costs = plan_costs(inputs, _snapshot(inputs, snapshot))
    return costs.orderBy(*COST_KEYS).limit(n)


def cost_by_farm_year(spark: SparkSession, tables_dir: str, snapshot=None) -> DataFrame:
    """Yearly cost per farm and task, counting months whose cost is unknown."""
    inputs = PlanInputs(spark, tables_dir)
    costs = plan_costs(inputs, _snapshot(inputs, snapshot))
    return (costs.groupBy("farm_name", "task_id", F.year("month").alias("year"))
            .agg(F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("quantity"),
                 F.coalesce(F.sum("total"), F.lit(0.0)).alias("total"),
                 F.count("*").alias("months"),
                 F.count_if(F.col("total").isNull()).alias("null_months")))


def task_month_totals(spark: SparkSession, tables_dir: str, snapshot=None) -> DataFrame:
    """Cost per task and month over all farms, counting farms without a cost."""
    inputs = PlanInputs(spark, tables_dir)
    costs = plan_costs(inputs, _snapshot(inputs, snapshot))
    return (costs.groupBy("task_id", "month")
            .agg(F.coalesce(F.sum("base"), F.lit(0.0)).alias("base"),
                 F.coalesce(F.sum("total"), F.lit(0.0)).alias("total"),
                 F.count_distinct("farm_name").alias("farms"),
                 F.count_if(F.col("total").isNull()).alias("null_farms")))


def farm_month_totals(spark: SparkSession, tables_dir: str, snapshot=None) -> DataFrame:
    """Monthly labour budget per farm over all priced tasks.

    ``base`` and ``total`` add up the known costs (0 if none); ``tasks``
    counts the farm's tasks that month and ``null_tasks`` those whose total
    is unknown, so a budget line that is incomplete says so.
    """
    inputs = PlanInputs(spark, tables_dir)
    costs = plan_costs(inputs, _snapshot(inputs, snapshot))
    return (costs.groupBy("farm_name", "month")
            .agg(F.coalesce(F.sum("base"), F.lit(0.0)).alias("base"),
                 F.coalesce(F.sum("total"), F.lit(0.0)).alias("total"),
                 F.count("*").alias("tasks"),
                 F.count_if(F.col("total").isNull()).alias("null_tasks")))


def snapshot_cost_delta(spark: SparkSession, tables_dir: str, snapshot_a=None,
                        snapshot_b=None) -> DataFrame:
    """Total cost of two snapshots side by side per farm, task and month.

    Both plans come from one pass over the two snapshots' rows, keyed by
    snapshot, and are then pivoted into the ``a`` and ``b`` columns.
    """
    from faena.sources import as_date, latest_snapshots
    inputs = PlanInputs(spark, tables_dir)
    a, b = as_date(snapshot_a), as_date(snapshot_b)
    if a is None or b is None:
        latest = latest_snapshots(inputs.weekly_volume, 2)
        b = b or (latest[0] if latest else None)
        a = a or (latest[1] if len(latest) > 1 else b)
    rows = inputs.weekly_volume.where(F.col("snapshot_on").isin([d for d in (a, b) if d]))
    costs = costing.labour_costs(rows, inputs.week_weights, inputs.task_rates, inputs.pay_uplift,
                                 inputs.task_catalog, by=["snapshot_on"])
    side = costs.groupBy(*COST_KEYS).agg(
        F.max(F.when(F.col("snapshot_on") == F.lit(a), F.col("total"))).alias("total_a"),
        F.max(F.when(F.col("snapshot_on") == F.lit(b), F.col("total"))).alias("total_b"),
        F.max(F.col("snapshot_on") == F.lit(a)).alias("in_a"),
        F.max(F.col("snapshot_on") == F.lit(b)).alias("in_b"))
    return side.select(*COST_KEYS, "total_a", "total_b",
                       (F.col("total_b") - F.col("total_a")).alias("delta"), "in_a", "in_b")


def cost_gap_report(spark: SparkSession, tables_dir: str, snapshot=None) -> DataFrame:
    """Flags explaining each unknown total of the plan."""
    inputs = PlanInputs(spark, tables_dir)
    d = plan_costs(inputs, _snapshot(inputs, snapshot), detail=True).where(F.col("total").isNull())
    return d.select(
        *COST_KEYS,
        ((F.col("basis") == "volume") & F.col("factor").isNull()).alias("no_factor"),
        F.col("tariff").isNull().alias("no_tariff"),
        (F.col("uplift_rate").isNull() | ~F.col("rate_found")).alias("no_uplift"),
        F.col("benefit_rate").isNull().alias("no_benefit_rate"))


COST_MEASURES = ("quantity", "base", "uplift", "benefits", "total")


def cost_sheet(spark: SparkSession, tables_dir: str, measure: str = "total",
               snapshot=None) -> DataFrame:
    """The plan as planners read it: a row per farm and task, a column per month.

    Columns are ``farm_name``, ``task_id``, ``task_name`` and then every
    calendar month as ``YYYY-MM`` in order, each cell holding that month's
    ``measure`` (total cost by default), empty where it is unknown.  The
    month list is the calendar's, a bounded planning horizon read once, so
    Spark pivots in a single aggregation instead of discovering the values.
    """
    if measure not in COST_MEASURES:
        raise ValueError(f"measure must be one of {COST_MEASURES}, not {measure!r}")
    inputs = PlanInputs(spark, tables_dir)
    months = [r["period"] for r in calendar_months(inputs.week_weights)
              .select(month_label("month").alias("period")).orderBy("period").collect()]
    costs = plan_costs(inputs, _snapshot(inputs, snapshot))
    long = costs.select("farm_name", "task_id", "task_name",
                        month_label("month").alias("period"), measure)
    return pivot_periods(long, ["farm_name", "task_id", "task_name"], "period", measure, months)
