"""Keeping the type by farm by week grid of every SKU snapshot current as rows arrive.

Each micro-batch of SKU rows is filtered (surplus ``Exc-`` and unreadable
weeks dropped), farm names are folded, the catalog types attached, and the
rows summed per snapshot, type, farm and week and merged into the running
totals of its snapshots (see ``faena.streaming.state``).  The grid of
every snapshot the batch touched is then rebuilt from those totals and
written over its partition.  The catalog
and roster are static tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from faena.operators.cleaning import sku_types_clean
from faena.operators.grid import complete_grid, kept_sku_rows, roster_farms, typed_units
from faena.plans.outputs import read_partitions, write_partitions
from faena.session import materialize
from faena.sources import PlanInputs, schema_of
from faena.streaming.state import merge_batch, read_state, stream_id

TYPED_SCHEMA = "type string, farm_name string, week date, units double"
GRID_SCHEMA = "type string, farm_name string, week date, units double, snapshot_on date"


def read_sku_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """SKU rows arriving as parquet files in ``folder`` (oldest files first)."""
    reader = spark.readStream.schema(schema_of("sku_weekly"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def sku_grid_batch(spark: SparkSession, tables_dir: str, out_dir: str, checkpoint_dir: str):
    """The ``foreachBatch`` function updating the grid table of ``out_dir``."""
    inputs = PlanInputs(spark, tables_dir)
    state_path = f"{out_dir}/typed"
    grid_path = f"{out_dir}/grid"

    def update(batch: DataFrame, batch_id: int) -> None:
        partial = materialize(typed_units(kept_sku_rows(batch, by=["snapshot_on"]),
                                          sku_types_clean(inputs.sku_catalog), by=["snapshot_on"]))
        snapshots = merge_batch(spark, partial, state_path, TYPED_SCHEMA,
                                ["type", "farm_name", "week"], ["units"],
                                batch_id, stream_id(spark, checkpoint_dir))
        if not snapshots:
            return
        typed = read_state(spark, state_path, TYPED_SCHEMA, snapshots)
        grid = complete_grid(typed, roster_farms(inputs.farm_roster), by=["snapshot_on"])
        write_partitions(grid.drop("position"), grid_path)

    return update


def start_sku_grid_stream(spark: SparkSession, stream: DataFrame, tables_dir: str, out_dir: str,
                          checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream keeping ``<out_dir>/grid`` current."""
    writer = (stream.writeStream.foreachBatch(sku_grid_batch(spark, tables_dir, out_dir, checkpoint_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_stream_grid(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_partitions(spark, f"{out_dir}/grid", GRID_SCHEMA).select(
        "snapshot_on", "type", "farm_name", "week", "units")
