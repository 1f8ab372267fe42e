"""Reviews of the planned volumes themselves: how good forecasts were, and mistyped values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faena.operators.allocation import KEYS, weekly_totals
from faena.session import materialize
from faena.sources import PlanInputs

#: Steps per e-fold of volume in which the median is first looked for.
MEDIAN_STEPS = 256


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far planned weekly volumes lay from what became of them, by weeks of lead.

    What became of a week is the value of the latest snapshot taken once the
    week was over.  Plans are the values of snapshots up to the week's Monday.
    """
    values = (weekly_totals(PlanInputs(spark, tables_dir).weekly_volume, ["snapshot_on"])
              .where("week is not null and volume is not null"))
    over = F.when(F.col("snapshot_on") >= F.date_add("week", 7), F.col("snapshot_on"))
    plans = (values.withColumn("actual", F.max_by("volume", over).over(Window.partitionBy(*KEYS, "week")))
             .where("snapshot_on <= week and actual is not null")
             .withColumn("lead_weeks", F.expr("cast(datediff(week, snapshot_on) div 7 as int)")))
    size = F.sum(F.abs("actual"))
    error = F.sum(F.abs(F.col("volume") - F.col("actual")))
    return plans.groupBy(*KEYS, "lead_weeks").agg(
        F.count("*").alias("plans"), F.sum("volume").alias("planned"), F.sum("actual").alias("actual"),
        error.alias("abs_error"), F.when(size != 0, error / size).alias("error_rate"))


def typical_volumes(volume_rows: DataFrame) -> DataFrame:
    """``(farm_name, concept, typical)``: the exact median of the volumes above 0.

    Volumes are counted in narrow steps first; only the steps that hold the
    middle are then ranked value by value, so a farm with very many rows is
    never sorted in one task.
    """
    counts = materialize(
        volume_rows.where("volume > 0").groupBy(*KEYS, "volume").agg(F.count("*").alias("n"))
        .withColumn("step", F.rint(F.log("volume") * MEDIAN_STEPS)))
    group = Window.partitionBy(*KEYS)
    middle = (counts.groupBy(*KEYS, "step").agg(F.sum("n").alias("n"))
              .select(*KEYS, "step", "n", F.sum("n").over(group.orderBy("step")).alias("upto"),
                      F.sum("n").over(group).alias("total"))
              .selectExpr(*KEYS, "step", "upto - n as before", "upto", "(total + 1) div 2 as low", "total div 2 + 1 as high")
              .where("upto >= low and before < high").drop("upto"))
    within = Window.partitionBy(*KEYS, "step").orderBy("volume")
    return (counts.join(middle, [*KEYS, "step"])
            .withColumn("upto", F.col("before") + F.sum("n").over(within))
            .where("upto >= low and upto - n < high")
            .groupBy(*KEYS).agg(((F.min("volume") + F.max("volume")) / 2).alias("typical")))


def volume_keying_errors(spark: SparkSession, tables_dir: str, factor: float = 100.0) -> DataFrame:
    """Volume rows at least ``factor`` times as large as is typical for their farm and concept."""
    rows = PlanInputs(spark, tables_dir).weekly_volume
    return (rows.join(typical_volumes(rows), KEYS)
            .where(F.abs("volume") >= F.lit(float(factor)) * F.col("typical"))
            .select(*KEYS, "week_label", "snapshot_on", "loaded_at", "volume", "typical",
                    (F.col("volume") / F.col("typical")).alias("ratio")))
