"""What a farm's month of a task usually costs, over any set of months.

Costs are counted in steps so narrow that a step's middle is within
``ACCURACY`` of every cost in it.  Counts of several months, farms or runs add
up, so quantiles over any months need only the stored counts, not the costs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faena.operators import costing
from faena.plans.history import latest_weeks, snapshot_weeks
from faena.plans.outputs import write_table
from faena.session import job_dir, materialize
from faena.sources import PlanInputs

ACCURACY = 0.01


def step_middle(value: Column, accuracy: float = ACCURACY) -> Column:
    """The middle of the step that holds ``value``: steps grow with the distance from 0."""
    growth = F.lit((1 + accuracy) / (1 - accuracy))
    step = F.ceil(F.log(F.abs(value)) / F.log(growth))
    return F.when(value == 0, 0.0).otherwise(F.signum(value) * 2 * F.pow(growth, step) / (growth + 1))


def count_costs(costs: DataFrame) -> DataFrame:
    """``(task_id, month, cost, n)``: how many farms have about this cost; months without work are left out."""
    return (costs.where("total != 0").groupBy("task_id", "month", step_middle(F.col("total")).alias("cost"))
            .agg(F.count("*").alias("n")))


def quantiles(counts: DataFrame, by: Sequence[str], percents: Sequence[int]) -> DataFrame:
    """``by``, the number of costs, and for each of ``percents`` the cost that this share doesn't exceed, as ``p<percent>``."""
    merged = counts.groupBy(*by, "cost").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*by)
    ranked = merged.select(*by, "cost", F.sum("n").over(group.orderBy("cost")).alias("upto"), F.sum("n").over(group).alias("costs"))
    reached = lambda p: F.col("upto") * 100 >= F.col("costs") * p
    return ranked.groupBy(*by, "costs").agg(*(F.min(F.when(reached(p), F.col("cost"))).alias(f"p{p}") for p in percents))


def cost_quantiles(spark: SparkSession, tables_dir: str, months: Sequence[dt.date] | None = None,
                   percents: Sequence[int] = (10, 50, 90), out_dir: str | None = None) -> DataFrame:
    """Quantiles over farms and months of what each task costs a farm in a month, by year.

    Costs follow the latest known volume of each week.  Their counts are
    written as ``counts``, from which :func:`quantiles` answers for other
    months.  ``months`` limits the result to some.
    """
    inputs = PlanInputs(spark, tables_dir)
    path = f"{out_dir or job_dir(spark, 'cost_quantiles', tables_dir)}/counts"
    weekly = materialize(latest_weeks(snapshot_weeks(inputs.weekly_volume)).drop("snapshot_on"))
    costs = costing.weekly_labour_costs(weekly, inputs.week_weights, inputs.task_rates, inputs.pay_uplift, inputs.task_catalog)
    write_table(count_costs(costs), path)
    counts = spark.read.schema("task_id bigint, month date, cost double, n bigint").parquet(path)
    if months is not None:
        counts = counts.where(F.col("month").isin(list(months)))
    return quantiles(counts.withColumn("year", F.year("month")), ["task_id", "year"], percents)
