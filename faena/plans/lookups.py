"""Jobs over the lookup tables and input checks.

Cleaned lookups (calendar, rates, uplift rates, SKU types), decoded labels,
the farm-name crosswalk, the roster order, the snapshot catalog, and the
validation tables a plan run is refused or explained from.  Each function
takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faena.functions import must_be_decimal, parse_month, plain_decimal
from faena.operators import cleaning, validation
from faena.operators.dims import ordinal
from faena.plans.outputs import read_partitions, write_table
from faena.session import job_dir
from faena.sources import PlanInputs, resolve_snapshot, snapshot_rows


def calendar_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long calendar of week, month and non-zero weight."""
    return cleaning.calendar_clean(PlanInputs(spark, tables_dir).week_weights)


def rates_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rate row per farm and task, conflicting duplicates as NULL and flagged."""
    return cleaning.rates_clean(PlanInputs(spark, tables_dir).task_rates)


def uplift_rates_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uplift rate per group and month; unreadable or conflicting rates as NULL."""
    return cleaning.uplift_rates_clean(PlanInputs(spark, tables_dir).pay_uplift)


def uplift_rate_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uplift rates where any unreadable rate cell fails the job instead of becoming NULL."""
    p = PlanInputs(spark, tables_dir).pay_uplift
    return (p.where(must_be_decimal("uplift_rate", "uplift rate"))
            .select("uplift_group", parse_month("month_label").alias("month"),
                    plain_decimal("uplift_rate").alias("uplift_rate")))


def sku_types_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKU to product type lookup with trimmed types, each type of a SKU kept."""
    return cleaning.sku_types_clean(PlanInputs(spark, tables_dir).sku_catalog)


def week_label_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct week label of the volume, SKU and calendar tables, decoded."""
    i = PlanInputs(spark, tables_dir)
    return cleaning.week_label_parse(i.weekly_volume, i.sku_weekly, i.week_weights)


def farm_name_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw farm spelling with its folded key and matching roster farm."""
    i = PlanInputs(spark, tables_dir)
    return cleaning.farm_name_crosswalk(i.farm_roster, weekly_volume=i.weekly_volume,
                                        sku_weekly=i.sku_weekly, task_rates=i.task_rates)


def roster_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report order of the roster farms: rank by roster position.

    The roster grows with the number of farms, so the rank is computed by
    range, not by one window over the whole roster.
    """
    r = PlanInputs(spark, tables_dir).farm_roster
    return ordinal(r.select("farm_name", "position"), ["position"])


def snapshot_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots of the volume and SKU tables with sizes and arrival times."""
    i = PlanInputs(spark, tables_dir)
    parts = []
    for name in ("weekly_volume", "sku_weekly"):
        parts.append(i.table(name).groupBy("snapshot_on").agg(
            F.count("*").alias("rows"), F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded")).withColumn("table_name", F.lit(name)))
    both = parts[0].unionByName(parts[1])
    latest = F.max("snapshot_on").over(Window.partitionBy("table_name"))
    return both.select("table_name", "snapshot_on", "rows", "first_loaded", "last_loaded",
                       (F.col("snapshot_on") == latest).alias("is_default"))


def volume_distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly repeated volume rows collapsed, with the number of copies."""
    v = PlanInputs(spark, tables_dir).weekly_volume
    return v.groupBy(*v.columns).agg(F.count("*").alias("copies"))


# ---------------------------------------------------------------- validation

def validate_volume_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume rows of each snapshot breaking each input rule."""
    i = PlanInputs(spark, tables_dir)
    return validation.validate_volume_rows(i.weekly_volume, i.week_weights)


def validate_sku_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKU rows of each snapshot breaking each input rule of the SKU branch."""
    i = PlanInputs(spark, tables_dir)
    return validation.validate_sku_rows(i.sku_weekly, i.sku_catalog, i.farm_roster)


def validate_rates(spark: SparkSession, tables_dir: str, snapshot=None) -> DataFrame:
    """Farm-task pairs whose rates are missing, conflicting or incomplete."""
    i = PlanInputs(spark, tables_dir)
    chosen = resolve_snapshot(i.weekly_volume.select("snapshot_on"), snapshot)
    return validation.validate_rates(snapshot_rows(i.weekly_volume, chosen), i.task_rates,
                                     i.task_catalog, i.pay_uplift)


def validate_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uplift rates unreadable, conflicting or missing for a group and calendar month."""
    i = PlanInputs(spark, tables_dir)
    return validation.validate_uplift(i.pay_uplift, i.week_weights)


def validate_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar weeks with unreadable labels, bad weight sums or repeated cells."""
    return validation.validate_calendar(PlanInputs(spark, tables_dir).week_weights)


def validate_sku_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog SKUs with conflicting, missing or padded types."""
    return validation.validate_sku_catalog(PlanInputs(spark, tables_dir).sku_catalog)


QUARANTINE_TABLE_SCHEMA = ("zone string, farm_name string, concept string, week_label string, "
                           "volume double, snapshot_on date, loaded_at timestamp_ntz, "
                           "reason string")


def quarantine_volume_rows(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Write the raw volume rows the cost plan cannot use, with the reason, and return them."""
    i = PlanInputs(spark, tables_dir)
    path = f"{out_dir or job_dir(spark, 'quarantine_volume_rows', tables_dir)}/quarantine"
    write_table(validation.quarantine_volume_rows(i.weekly_volume, i.week_weights), path)
    return read_partitions(spark, path, QUARANTINE_TABLE_SCHEMA)
