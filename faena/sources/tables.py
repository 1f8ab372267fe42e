"""Reading the planning input tables.

Each input table lives under one folder as ``<folder>/<name>.parquet`` (a
file or a folder of files, possibly partitioned).  Tables are read with an
explicit schema, so no footer has to be opened to infer one, and every
operator selects only the columns it needs, which Spark prunes from the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Input schemas as delivered.
SCHEMAS: dict[str, str] = {
    "weekly_volume": ("zone string, farm_name string, concept string, week_label string, "
                      "volume double, snapshot_on date, loaded_at timestamp_ntz"),
    "sku_weekly": ("farm_name string, sku string, week_label string, units double, "
                   "snapshot_on date, loaded_at timestamp_ntz"),
    "sku_catalog": "sku string, sku_type string, description string, pack_units int, created_on date",
    "farm_roster": ("farm_id bigint, farm_name string, position int, zone string, "
                    "hectares double, opened_on date"),
    "task_rates": ("farm_name string, task_id bigint, task_name string, factor double, "
                   "tariff double, uplift_group string, benefit_rate double"),
    "rate_versions": ("farm_name string, task_id bigint, valid_from date, factor double, "
                      "tariff double, uplift_group string, benefit_rate double"),
    "task_catalog": ("task_id bigint, task_name string, basis string, concept string, "
                     "sku_type string, priced boolean"),
    "pay_uplift": "uplift_group string, month_label string, uplift_rate string",
    "week_weights": "month_label string, week_label string, weight double",
}

VOLUME_COLUMNS = ["zone", "farm_name", "concept", "week_label", "volume", "snapshot_on", "loaded_at"]


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of ``folder`` under its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(folder, name))


class PlanInputs:
    """The input tables of one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)


def latest_snapshot(df: DataFrame) -> dt.date | None:
    """Latest ``snapshot_on`` of a table: the default planning version.

    Only the one column is scanned and a single value reaches the driver.
    """
    return df.agg(F.max("snapshot_on").alias("s")).first()["s"]


def latest_snapshots(df: DataFrame, n: int) -> list[dt.date]:
    """The ``n`` latest distinct snapshot dates, newest first."""
    rows = (df.select("snapshot_on").where(F.col("snapshot_on").isNotNull()).distinct()
            .orderBy(F.col("snapshot_on").desc()).limit(n).collect())
    return [r["snapshot_on"] for r in rows]


def distinct_snapshots(df: DataFrame) -> list[dt.date]:
    """Sorted distinct non-null ``snapshot_on`` values: one per planning version."""
    rows = df.select("snapshot_on").where(F.col("snapshot_on").isNotNull()).distinct().collect()
    return sorted(r["snapshot_on"] for r in rows)


def as_date(value: dt.date | str | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def resolve_snapshot(df: DataFrame, snapshot: dt.date | str | None) -> dt.date | None:
    """The snapshot asked for, or the table's latest one."""
    chosen = as_date(snapshot)
    return chosen if chosen is not None else latest_snapshot(df)


def snapshot_rows(df: DataFrame, snapshot: dt.date | None) -> DataFrame:
    """Rows of one snapshot; the equality is pushed into the parquet scan."""
    if snapshot is None:
        return df.where(F.lit(False))
    return df.where(F.col("snapshot_on") == F.lit(snapshot))
