"""Loading one snapshot into clean long tables, with bad rows set aside.

``volume_snapshot_load`` and ``sku_snapshot_load`` read one snapshot's rows
under the input schema, write the rows whose week label cannot be read to
a quarantine table, and write the long table of summed values per key.
Both outputs are partitioned by snapshot, so a rerun replaces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faena.functions import parse_week
from faena.operators.allocation import weekly_totals
from faena.operators.grid import kept_sku_rows
from faena.plans.outputs import read_partitions, write_snapshot
from faena.session import job_dir
from faena.sources import PlanInputs, resolve_snapshot, snapshot_rows

VOLUME_LONG_SCHEMA = ("farm_name string, concept string, week date, volume double, rows bigint, "
                      "snapshot_on date")
SKU_LONG_SCHEMA = ("farm_name string, sku string, week date, units double, rows bigint, "
                   "snapshot_on date")


SNAPSHOT_TABLES = ("weekly_volume", "sku_weekly")


def _unreadable_weeks(rows: DataFrame) -> DataFrame:
    """Source rows whose week label cannot be read, with their reason."""
    return (rows.where(parse_week("week_label").isNull())
            .withColumn("reason", F.lit("unreadable_week")))


def snapshot_scan(spark: SparkSession, tables_dir: str, table: str = "weekly_volume",
                  snapshot=None) -> DataFrame:
    """The raw rows of one planning snapshot of a table (its latest by default), all columns.

    The snapshot equality reaches the parquet scan, so row groups or
    partitions of other snapshots are skipped.
    """
    if table not in SNAPSHOT_TABLES:
        raise ValueError(f"table must be one of {SNAPSHOT_TABLES}, not {table!r}")
    rows = PlanInputs(spark, tables_dir).table(table)
    return snapshot_rows(rows, resolve_snapshot(rows.select("snapshot_on"), snapshot))


def volume_snapshot_load(spark: SparkSession, tables_dir: str, snapshot=None,
                         out_dir: str | None = None) -> DataFrame:
    """Weekly volume per exact farm, concept and week of one snapshot, as written."""
    inputs = PlanInputs(spark, tables_dir)
    chosen = resolve_snapshot(inputs.weekly_volume.select("snapshot_on"), snapshot)
    out = out_dir or job_dir(spark, "volume_snapshot_load", tables_dir)
    rows = snapshot_rows(inputs.weekly_volume, chosen)
    write_snapshot(_unreadable_weeks(rows), f"{out}/quarantine", chosen)
    long = weekly_totals(rows).where(F.col("week").isNotNull())
    write_snapshot(long, f"{out}/long", chosen)
    return (read_partitions(spark, f"{out}/long", VOLUME_LONG_SCHEMA)
            .where(F.col("snapshot_on") == F.lit(chosen))
            .select("farm_name", "concept", "week", "volume", "rows"))


def sku_snapshot_load(spark: SparkSession, tables_dir: str, snapshot=None,
                      out_dir: str | None = None) -> DataFrame:
    """Weekly units per folded farm, SKU and week of one SKU snapshot, as written."""
    inputs = PlanInputs(spark, tables_dir)
    chosen = resolve_snapshot(inputs.sku_weekly.select("snapshot_on"), snapshot)
    out = out_dir or job_dir(spark, "sku_snapshot_load", tables_dir)
    rows = snapshot_rows(inputs.sku_weekly, chosen)
    write_snapshot(_unreadable_weeks(rows), f"{out}/quarantine", chosen)
    long = (kept_sku_rows(rows.select("farm_name", "sku", "week_label", "units"),
                          exclude_surplus=False)
            .groupBy("farm_name", "sku", "week")
            .agg(F.sum("units").alias("units"), F.sum("rows").alias("rows")))
    write_snapshot(long, f"{out}/long", chosen)
    return (read_partitions(spark, f"{out}/long", SKU_LONG_SCHEMA)
            .where(F.col("snapshot_on") == F.lit(chosen))
            .select("farm_name", "sku", "week", "units", "rows"))


def manifest_load(spark: SparkSession, tables_dir: str, module_dir: str | None = None,
                  snapshot=None) -> DataFrame:
    """Load the named inputs of one volume snapshot and summarise where each came from.

    The shared manifest is read from ``tables_dir`` and the module manifest
    from ``module_dir`` (the same folder unless given); a module entry
    replaces a shared entry of the same name.
    """
    from faena.sources.manifest import load_manifest, manifest_summary
    inputs = PlanInputs(spark, tables_dir)
    chosen = resolve_snapshot(inputs.weekly_volume.select("snapshot_on"), snapshot)
    loaded = load_manifest(spark, tables_dir, module_dir or tables_dir, snapshot=chosen)
    return manifest_summary(spark, loaded)
