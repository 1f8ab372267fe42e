"""Why labour costs change, and how far planned ones can be off."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faena.operators import allocation, costing
from faena.operators.cleaning import calendar_months, uplift_rates_clean
from faena.plans.history import latest_weeks, snapshot_weeks
from faena.plans.rate_changes import rate_periods, with_rates
from faena.session import materialize
from faena.sources import PlanInputs, resolve_snapshot

#: What a month's cost is the product of, in the order in which changes are explained.
DRIVERS = ["volume", "factor", "tariff", "uplift", "benefits"]


def cost_factors(weekly: DataFrame, inputs: PlanInputs) -> DataFrame:
    """Per priced task, farm and month, the five factors of its cost at the rates of that month."""
    work = costing.task_work(weekly, inputs.week_weights, costing.select_tasks(inputs.task_catalog))
    rated = with_rates(work, rate_periods(inputs.rate_versions), F.col("month"))
    rates = uplift_rates_clean(inputs.pay_uplift).toDF("of_group", "of_month", "uplift_rate")
    rated = rated.join(rates, F.col("uplift_group").eqNullSafe(F.col("of_group")) & (F.col("month") == F.col("of_month")), "left")
    calendar = F.col("basis") == "calendar"
    return rated.select(
        "farm_name", "task_id", "month", F.when(calendar, F.col("month_weight")).otherwise(F.col("allocated")).alias("volume"),
        F.when(calendar, F.coalesce("factor", F.lit(0.0))).otherwise(F.col("factor")).alias("factor"), "tariff",
        (1 + F.col("uplift_rate")).alias("uplift"), (1 + F.col("benefit_rate")).alias("benefits"))


def cost_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of a month's cost change within a year comes from volume, factor, tariff, uplift or benefits.

    Volumes are those of the latest snapshot that carries each week.  The
    earlier month's factors are replaced by the later month's one by one; each
    effect is what its step changes, so the effects add up to the whole change.
    """
    inputs = PlanInputs(spark, tables_dir)
    weekly = materialize(latest_weeks(snapshot_weeks(inputs.weekly_volume)))
    factors = materialize(cost_factors(weekly, inputs))
    earlier = factors.select("farm_name", "task_id", F.add_months("month", 12).alias("month"), *[F.col(c).alias(f"{c}_before") for c in DRIVERS])
    # Every farm and task has all months of the calendar, so a missing partner means a month outside it.
    rows = factors.join(earlier, ["farm_name", "task_id", "month"])
    steps = []
    for k in range(len(DRIVERS) + 1):
        cost = F.lit(1.0)
        for c in [*DRIVERS[:k], *(f"{c}_before" for c in DRIVERS[k:])]:
            cost = cost * F.col(c)
        steps.append(cost)
    known = steps[0].isNotNull() & steps[-1].isNotNull()
    return rows.select("farm_name", "task_id", "month", steps[0].alias("cost_before"), steps[-1].alias("cost"),
                       *[F.when(known, b - a).alias(f"{c}_effect") for c, a, b in zip(DRIVERS, steps, steps[1:])])


def settling_snapshots(snapshots: DataFrame, months: DataFrame) -> DataFrame:
    """``(month, settled_on)``: the first snapshot after the last day of each month, if there is one."""
    return (months.join(snapshots.select(F.col("snapshot_on").alias("settled_on")), F.col("settled_on") > F.last_day("month"))
            .groupBy("month").agg(F.min("settled_on").alias("settled_on")))


def cost_range(spark: SparkSession, tables_dir: str, snapshot: dt.date | str | None = None, low: float = 0.1, high: float = 0.9) -> DataFrame:
    """Each planned monthly cost with a low and a high figure, from how far earlier plans missed.

    A month is settled by the first snapshot after it.  Plans made as many months
    ahead for settled months, for the same farm and task, give the ratios of
    settled to planned cost whose quantiles are applied.
    """
    inputs = PlanInputs(spark, tables_dir)
    chosen = resolve_snapshot(inputs.weekly_volume.select("snapshot_on"), snapshot)
    rows = inputs.weekly_volume.where(F.col("snapshot_on") <= F.lit(chosen).cast("date"))
    weekly = materialize(allocation.weekly_totals(rows, ["snapshot_on"]))
    costs = costing.weekly_labour_costs(weekly, inputs.week_weights, inputs.task_rates, inputs.pay_uplift, inputs.task_catalog, by=["snapshot_on"])
    settled = settling_snapshots(weekly.select("snapshot_on").distinct(), calendar_months(inputs.week_weights))
    keys = ["farm_name", "task_id", "month"]
    lead = F.months_between("month", F.trunc("snapshot_on", "month")).cast("int")
    costs = materialize(costs.select("snapshot_on", *keys, "total", lead.alias("lead_months")).join(settled, "month", "left"))
    final = F.when(F.col("snapshot_on") == F.col("settled_on"), F.col("total"))
    past = costs.where("settled_on is not null").withColumn("settled", F.max(final).over(Window.partitionBy(*keys)))
    ratio = F.col("settled") / F.col("total")
    ratios = (past.where("lead_months >= 0 and total > 0 and settled is not null")
              .groupBy("farm_name", "task_id", "lead_months")
              .agg(F.count("*").alias("plans"), F.percentile(ratio, F.array(F.lit(float(low)), F.lit(float(high)))).alias("q")))
    planned = costs.where((F.col("snapshot_on") == F.lit(chosen).cast("date")) & (F.col("lead_months") >= 0))
    return planned.join(ratios, ["farm_name", "task_id", "lead_months"], "left").select(
        *keys, "lead_months", F.coalesce("plans", F.lit(0).cast("long")).alias("plans"), "total",
        (F.col("total") * F.col("q")[0]).alias("low_total"), (F.col("total") * F.col("q")[1]).alias("high_total"))
