"""Weekly work levelled to what a farm can handle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faena.operators.allocation import KEYS, weekly_totals
from faena.sources import PlanInputs


def levelled(weeks: Column, planned: Column, capacity: Column) -> Column:
    """Array of (week, planned, levelled, moved_earlier), from the last week back.

    What exceeds the capacity of a week is added to the load of the week before.
    """
    work = F.reverse(F.arrays_zip(weeks.alias("week"), planned.alias("planned")))
    start = F.struct(F.lit(0.0).alias("passed"), F.expr(
        "cast(array() as array<struct<week: date, planned: double, levelled: double, moved_earlier: double>>)").alias("done"))

    def step(state: Column, one: Column) -> Column:
        load = one["planned"] + state["passed"]
        fits = F.least(load, capacity)
        row = F.struct(one["week"].alias("week"), one["planned"].alias("planned"), fits.alias("levelled"), (load - fits).alias("moved_earlier"))
        return F.struct((load - fits).alias("passed"), F.array_append(state["done"], row).alias("done"))

    return F.aggregate(work, start, step, lambda state: state["done"])


def levelled_week_plan(spark: SparkSession, tables_dir: str, peak: float = 1.2) -> DataFrame:
    """Which weekly work exceeds a farm's capacity, and to which earlier weeks it has to move.

    Covers every snapshot, and its weeks from the first Monday on or after it to
    the last one planned by any farm.  Capacity is ``peak`` times the mean week.
    A farm's weeks of one snapshot are few, so they are levelled in one row.
    """
    group = ["snapshot_on", *KEYS]
    week = F.trunc("week", "week")
    weeks = (weekly_totals(PlanInputs(spark, tables_dir).weekly_volume, ["snapshot_on"])
             .withColumn("week", week).where("week >= snapshot_on")
             .groupBy(*group, "week").agg(F.sum("volume").alias("volume")))
    farms = weeks.groupBy(*group).agg(
        F.map_from_entries(F.collect_list(F.struct("week", F.coalesce("volume", F.lit(0.0))))).alias("volumes"), F.max("week").alias("last"))
    ends = farms.groupBy("snapshot_on").agg(F.max("last").alias("end"))
    rows = (farms.join(ends, "snapshot_on")
            .withColumn("weeks", F.expr("sequence(next_day(snapshot_on - 1, 'MON'), end, interval 7 days)"))
            .withColumn("planned", F.transform("weeks", lambda w: F.coalesce(F.try_element_at("volumes", w), F.lit(0.0)))))
    mean = F.aggregate("planned", F.lit(0.0), lambda total, v: total + v) / F.size("planned")
    rows = rows.withColumn("capacity", F.greatest(F.lit(0.0), F.lit(float(peak)) * mean))
    rows = rows.select(*group, "capacity", F.explode(levelled(F.col("weeks"), F.col("planned"), F.col("capacity"))).alias("w"))
    return rows.select(*group, "w.week", "w.planned", "capacity", "w.levelled", "w.moved_earlier")
