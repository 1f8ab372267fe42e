"""When planned volumes change: between planning snapshots, and for good."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faena.operators.allocation import KEYS
from faena.plans.history import latest_weeks, snapshot_weeks
from faena.sources import PlanInputs

#: Shortest time, in weeks, for which a volume level counts as one.
LEVEL_WEEKS = 13


def volume_value_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From which snapshot to which the planned volume of a week stayed the same.

    Only snapshots that carry the week count; one without it doesn't end a period.
    Volumes are compared to a millionth, and two blank ones are the same.
    """
    weeks = snapshot_weeks(PlanInputs(spark, tables_dir).weekly_volume)
    week_keys = [*KEYS, "week"]
    in_order = Window.partitionBy(*week_keys).orderBy("snapshot_on")
    value = F.round("volume", 6)
    begins = (F.row_number().over(in_order) == 1) | ~value.eqNullSafe(F.lag(value).over(in_order))
    return (weeks.withColumn("begins", begins.cast("int"))
            .withColumn("period", F.sum("begins").over(in_order).cast("int"))
            .groupBy(*week_keys, "period")
            .agg(F.min("snapshot_on").alias("first_snapshot"), F.max("snapshot_on").alias("last_snapshot"),
                 F.count("*").alias("snapshots"), F.min_by("volume", "snapshot_on").alias("volume")))


def best_cuts(values: Column, penalty: Column, shortest: int) -> Column:
    """Where to cut an array of numbers into levels: the last positions of all levels, in order.

    The cuts have the least sum of squared distances from the level means plus
    ``penalty`` for each level.  No level is shorter than ``shortest``, unless
    the whole array is.  The best cuts up to each position are found from those
    of all earlier ones.
    """
    sums = lambda own: F.aggregate(own, F.array(F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("b"))), lambda done, v: F.array_append(
        done, F.struct((F.element_at(done, -1)["a"] + v).alias("a"), (F.element_at(done, -1)["b"] + v * v).alias("b"))))
    step = lambda cost, start: F.struct(cost.alias("cost"), start.cast("int").alias("start"))

    def best(total: Column) -> Column:
        def upto(done: Column, end: Column) -> Column:
            def level(before: Column, start: Column) -> Column:
                a = F.get(total, end)["a"] - F.get(total, start)["a"]
                b = F.get(total, end)["b"] - F.get(total, start)["b"]
                return step(before["cost"] + b - a * a / (end - start) + penalty, start)
            starts = F.slice(done, 1, F.greatest(end - shortest + 1, F.lit(0)))
            return F.array_append(done, F.coalesce(F.array_min(F.transform(starts, level)), step(F.lit(float("inf")), F.lit(0))))

        return F.aggregate(F.sequence(F.lit(1), F.size(total) - 1), F.array(step(F.lit(0.0), F.lit(0))), upto)

    def ends(steps: Column) -> Column:
        last = F.size(steps) - 1
        follow = lambda found, k: F.when(F.element_at(found, 1) == k, F.array_prepend(found, F.get(steps, k)["start"])).otherwise(found)
        return F.slice(F.aggregate(F.sequence(last, F.lit(1), F.lit(-1)), F.array(last), follow), 2, last)

    one = lambda value, use: F.get(F.transform(F.array(value), use), F.lit(0))
    return one(one(sums(values), best), ends)


def volume_level_shifts(spark: SparkSession, tables_dir: str, strictness: float = 3.0) -> DataFrame:
    """Weeks from which the volume of a farm and concept changed for good, with the median before and after.

    The current weekly plan of each farm and concept is cut into levels of at
    least ``LEVEL_WEEKS`` weeks.  Weeks count as distances from the median in
    units of the usual change from week to week, up to ten of them, so that
    mistyped volumes make no level.  A higher ``strictness`` finds fewer shifts.
    """
    weeks = latest_weeks(snapshot_weeks(PlanInputs(spark, tables_dir).weekly_volume)).where("volume is not null")
    change = F.abs(F.col("volume") - F.lag("volume").over(Window.partitionBy(*KEYS).orderBy("week")))
    series = (weeks.select(*KEYS, "week", "volume", change.alias("change")).groupBy(*KEYS)
              .agg(F.array_sort(F.collect_list(F.struct("week", "volume"))).alias("weeks"),
                   F.median("volume").alias("middle"), F.median("change").alias("usual")))
    unit = F.greatest(F.col("usual"), F.abs("middle") * 1e-6, F.lit(1e-9))
    scaled = F.transform("weeks", lambda w: F.greatest(F.lit(-10.0), F.least(F.lit(10.0), (w["volume"] - F.col("middle")) / unit)))
    penalty = F.lit(float(strictness)) * F.log(F.size("weeks") + 1)
    cut = series.select(*KEYS, "weeks", best_cuts(scaled, penalty, LEVEL_WEEKS).alias("ends"))
    levels = (cut.select(*KEYS, "weeks", "ends", F.posexplode("ends").alias("level", "end"))
              .withColumn("start", F.when(F.col("level") > 0, F.get("ends", F.col("level") - 1)).otherwise(0))
              .select(*KEYS, "level", F.explode(F.slice("weeks", F.col("start") + 1, F.col("end") - F.col("start"))).alias("w"))
              .groupBy(*KEYS, "level").agg(F.min("w.week").alias("week"), F.count("*").alias("weeks"), F.median("w.volume").alias("volume")))
    before = F.lag("volume").over(Window.partitionBy(*KEYS).orderBy("level"))
    return (levels.withColumn("volume_before", before).where("level > 0")
            .select(*KEYS, "week", "volume_before", "volume", "weeks"))
