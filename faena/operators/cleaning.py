"""Cleaning of the lookup tables: calendar, rates, uplift rates, SKU types.

Every cleaner keeps one row per lookup key, so later joins can never
multiply fact rows, and turns unreadable or conflicting cells into NULL
instead of guessing.  The validation operators report the same cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faena.functions import fold_name, is_monday, parse_month, parse_week, plain_decimal, utrim

RATE_VALUES = ["task_name", "factor", "tariff", "uplift_group", "benefit_rate"]


# ---------------------------------------------------------------- calendar

def calendar_cells(week_weights: DataFrame) -> DataFrame:
    """``(week, month, weight)`` with both labels readable, repeated cells summed.

    Zero cells are kept; they still name a month of the calendar.
    """
    return (week_weights
            .select(parse_week("week_label").alias("week"),
                    parse_month("month_label").alias("month"), "weight")
            .where(F.col("week").isNotNull() & F.col("month").isNotNull())
            .groupBy("week", "month")
            .agg(F.sum("weight").alias("weight")))


def calendar_weights(week_weights: DataFrame) -> DataFrame:
    """Cells that carry work: non-zero summed weight.

    Dropping zero cells before the calendar join keeps a volume row from
    being copied into months that receive nothing.
    """
    return calendar_cells(week_weights).where(F.col("weight") != 0)


def calendar_months(week_weights: DataFrame) -> DataFrame:
    """Every readable month of the calendar, zero-weight months included."""
    return (week_weights.select(parse_month("month_label").alias("month"))
            .where(F.col("month").isNotNull()).distinct())


def month_weight_totals(week_weights: DataFrame) -> DataFrame:
    """``(month, month_weight)``: all calendar weight of each month, 0 for empty months."""
    totals = calendar_cells(week_weights).groupBy("month").agg(F.sum("weight").alias("w"))
    return (calendar_months(week_weights).join(totals, "month", "left")
            .select("month", F.coalesce("w", F.lit(0.0)).alias("month_weight")))


def calendar_clean(week_weights: DataFrame) -> DataFrame:
    """Long calendar ``(week, month, weight, months_in_calendar)`` without zero cells."""
    months = calendar_months(week_weights).agg(F.count("*")).scalar()
    return calendar_weights(week_weights).select(
        "week", "month", "weight", months.alias("months_in_calendar"))


# ---------------------------------------------------------------- rates

def rates_clean(task_rates: DataFrame, fold: bool = False) -> DataFrame:
    """One rate row per farm and task.

    Exact repeated rows count once.  When several distinct rows remain the
    pair is ``conflicting`` and all its values are NULL.  ``rows`` counts the
    source rows.  With ``fold`` the farm key is the folded name, for joins
    with the SKU branch.
    """
    farm = fold_name("farm_name") if fold else F.col("farm_name")
    variants = (task_rates
                .select(farm.alias("farm_name"), "task_id", *RATE_VALUES)
                .groupBy("farm_name", "task_id", *RATE_VALUES)
                .agg(F.count("*").alias("copies")))
    pairs = variants.groupBy("farm_name", "task_id").agg(
        F.sum("copies").alias("rows"),
        F.count("*").alias("variants"),
        F.any_value(F.struct(*RATE_VALUES)).alias("r"))
    single = F.col("variants") == 1
    return pairs.select(
        "farm_name", "task_id",
        *[F.when(single, F.col(f"r.{c}")).alias(c) for c in RATE_VALUES],
        (~single).alias("conflicting"),
        "rows")


# ---------------------------------------------------------------- uplift

def uplift_rates_clean(pay_uplift: DataFrame) -> DataFrame:
    """``(uplift_group, month, uplift_rate)``: one rate per group and month.

    A NULL group is a group of its own.  Rows with unreadable months are
    dropped.  The rate is NULL when any row's text is not a plain decimal
    with a dot, or when readable rates disagree.
    """
    rows = (pay_uplift
            .select("uplift_group", parse_month("month_label").alias("month"),
                    plain_decimal("uplift_rate").alias("rate"))
            .where(F.col("month").isNotNull()))
    return (rows.groupBy("uplift_group", "month")
            .agg(F.count_if(F.col("rate").isNull()).alias("bad"),
                 F.count_distinct("rate").alias("values"),
                 F.max("rate").alias("r"))
            .select("uplift_group", "month",
                    F.when((F.col("bad") == 0) & (F.col("values") == 1), F.col("r"))
                    .alias("uplift_rate")))


# ---------------------------------------------------------------- SKU types

def sku_types_clean(sku_catalog: DataFrame, missing: str = "nan") -> DataFrame:
    """``(sku, sku_type, types)``: each distinct trimmed type of a SKU.

    A NULL type becomes ``missing``; ``types`` counts the SKU's distinct types.
    """
    per_sku = (sku_catalog
               .select("sku", F.coalesce(utrim("sku_type"), F.lit(missing)).alias("t"))
               .groupBy("sku").agg(F.collect_set("t").alias("ts")))
    return per_sku.select("sku", F.explode("ts").alias("sku_type"),
                          F.size("ts").cast("bigint").alias("types"))


# ---------------------------------------------------------------- labels and names

def week_label_parse(*tables: DataFrame) -> DataFrame:
    """``(week_label, week, is_monday)`` for every distinct label of the tables."""
    labels = None
    for t in tables:
        part = t.select("week_label").distinct()
        labels = part if labels is None else labels.unionByName(part)
    labels = labels.distinct()
    week = parse_week("week_label")
    return labels.select("week_label", week.alias("week"), is_monday(week).alias("is_monday"))


def farm_name_crosswalk(roster: DataFrame, **named_tables: DataFrame) -> DataFrame:
    """Every raw farm spelling with its folded key and matching roster farm.

    ``named_tables`` maps a source name to a table with a ``farm_name``
    column; ``sources`` counts the tables a spelling occurs in.
    """
    spellings = None
    for source, t in named_tables.items():
        part = t.select(F.col("farm_name").alias("raw_name")).distinct().withColumn("src", F.lit(source))
        spellings = part if spellings is None else spellings.unionByName(part)
    per_name = (spellings.where(F.col("raw_name").isNotNull())
                .groupBy("raw_name").agg(F.count_distinct("src").cast("int").alias("sources"))
                .withColumn("folded", fold_name("raw_name")))
    farms = roster.select(F.col("farm_name").alias("folded"), F.col("farm_id").alias("roster_farm_id"))
    return (per_name.join(farms, "folded", "left")
            .select("raw_name", "folded", "roster_farm_id", "sources"))
