"""Spreading weekly volume over calendar months.

The weighted calendar gives, for each week, the share of its work that
falls in each month.  Allocation is a matrix product of (farm x week) volume
by (week x month) weight, expressed as a join with the broadcast calendar
and a sum.  Volume rows are first summed per farm, concept and week, so
each map task sends at most one row per such key to the shuffle however
skewed the farms are, and each week then meets at most two month cells.

``by`` lists extra grouping keys (for instance ``["snapshot_on"]``) so that
one plan allocates every snapshot at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faena.functions import month_of, parse_week
from faena.operators.cleaning import calendar_months, calendar_weights
from faena.operators.dims import with_each
from faena.session import materialize

KEYS = ["farm_name", "concept"]


def weekly_totals(volume_rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(by, farm_name, concept, week, volume, rows)`` summed over repeated rows.

    ``week`` is NULL for unreadable labels; those groups still show that the
    farm and concept have rows.  ``volume`` sums the non-null volumes (NULL
    if there are none).  Rows are summed per label as typed, so that each label
    is parsed once per sum and not once per row, and then per week.
    """
    per_label = (volume_rows.groupBy(*by, *KEYS, "week_label")
                 .agg(F.sum("volume").alias("volume"), F.count("*").alias("rows")))
    return (per_label.groupBy(*by, *KEYS, parse_week("week_label").alias("week"))
            .agg(F.sum("volume").alias("volume"), F.sum("rows").alias("rows")))


def farm_concepts(weekly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct ``(by, farm_name, concept)`` present in the rows."""
    return weekly.select(*by, *KEYS).distinct()


def allocated_sums(weekly: DataFrame, calendar: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(by, farm_name, concept, month, allocated)`` for months that receive volume."""
    return (weekly.where(F.col("week").isNotNull())
            .join(calendar, "week")
            .groupBy(*by, *KEYS, "month")
            .agg(F.sum(F.col("volume") * F.col("weight")).alias("allocated")))


def calendar_allocation(volume_rows: DataFrame, week_weights: DataFrame,
                        by: Sequence[str] = ()) -> DataFrame:
    """Every farm and concept of the rows, for every calendar month, with its allocated volume.

    Weeks absent from the calendar add nothing, NULL volumes are skipped and
    an empty sum is 0.  Weights are not normalised.
    """
    weekly = materialize(weekly_totals(volume_rows, by))
    calendar = calendar_weights(week_weights)
    sums = allocated_sums(weekly, calendar, by)
    grid = with_each(farm_concepts(weekly, by), calendar_months(week_weights), "month")
    return (grid.join(sums, [*by, *KEYS, "month"], "left")
            .select(*by, *KEYS, "month", F.coalesce("allocated", F.lit(0.0)).alias("allocated")))


def monthly_rollup(volume_rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Weekly volume summed into the calendar month of each week's date.

    Each farm and concept gets every month from its first to its last month
    with a readable week, gaps included; months without volume give 0.
    """
    weekly = weekly_totals(volume_rows, by).where(F.col("week").isNotNull())
    sums = (weekly.withColumn("month", month_of("week"))
            .groupBy(*by, *KEYS, "month")
            .agg(F.sum("volume").alias("v")))
    spans = (sums.groupBy(*by, *KEYS)
             .agg(F.min("month").alias("first"), F.max("month").alias("last"))
             .select(*by, *KEYS, F.explode(F.sequence("first", "last", F.expr("interval 1 month")))
                     .alias("month")))
    return (spans.join(sums, [*by, *KEYS, "month"], "left")
            .select(*by, *KEYS, "month", F.coalesce("v", F.lit(0.0)).alias("volume")))


__all__ = ["allocated_sums", "calendar_allocation", "farm_concepts", "monthly_rollup",
           "weekly_totals"]
