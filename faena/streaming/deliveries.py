"""Alerting planners to volumes that are still missing some days after a snapshot.

Volume rows are read as a stream, and the latest ``loaded_at`` is the clock.
Each micro-batch records when every farm and concept first delivered for each
snapshot.  Once the clock passes a snapshot's deadline, an alert is written for
each pair that delivered for the snapshot before but not yet for this one; when
the delivery comes after all, its time is added to the alert.

What has been delivered is kept in the stream's checkpoint folder, one part per
batch.  A replayed batch replaces its own part, and the alerts of a snapshot are
always written as a whole, so a restart loses and repeats none.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faena.plans.outputs import read_if_written, read_partitions, write_partitions, write_snapshot, write_table
from faena.session import materialize
from faena.sources.tables import distinct_snapshots

FIRST_SCHEMA = "farm_name string, concept string, first_loaded timestamp_ntz, batch bigint, snapshot_on date"
CLOCK_SCHEMA = "snapshot_on date, last_loaded timestamp_ntz, batch bigint"
ALERT_SCHEMA = "farm_name string, concept string, arrived_at timestamp_ntz, snapshot_on date"


def due_snapshots(seen: dict[dt.date, dt.datetime], earlier: dt.datetime | None, touched: set[dt.date],
                  days: int) -> list[tuple[dt.date, dt.date, dt.datetime]]:
    """Snapshots whose alerts have to be written: (snapshot, the one before, deadline).

    ``seen`` has the latest arrival for each snapshot, ``earlier`` is the clock
    before this batch and ``touched`` are the snapshots it has rows of.  Alerts
    are due once the clock has reached the deadline, and again when rows of the
    snapshot or of the one before arrive.
    """
    clock, order, due = max(seen.values()), sorted(seen), []
    for before, snapshot in zip(order, order[1:]):
        deadline = dt.datetime.combine(snapshot + dt.timedelta(days=days), dt.time())
        if deadline <= clock and (earlier is None or earlier < deadline or touched & {before, snapshot}):
            due.append((snapshot, before, deadline))
    return due


def missing_deliveries(first: DataFrame, due: DataFrame) -> DataFrame:
    """Pairs of each due snapshot that delivered for the one before, but not in time for this one.

    ``first`` has snapshot_on, farm_name, concept and first_loaded, and ``due``
    has snapshot_on, before and deadline.
    """
    expected = (first.withColumnRenamed("snapshot_on", "before").join(due, "before").where("first_loaded < deadline")
                .select("snapshot_on", "farm_name", "concept", "deadline"))
    arrived = first.withColumnRenamed("first_loaded", "arrived_at")
    return (expected.join(arrived, ["snapshot_on", "farm_name", "concept"], "left")
            .where("arrived_at is null or arrived_at >= deadline").drop("deadline"))


def delivery_batch(spark: SparkSession, out_dir: str, checkpoint_dir: str, days: int):
    """The ``foreachBatch`` function that keeps the alerts of ``out_dir``."""
    first_path, clock_path = f"{checkpoint_dir}/deliveries/first", f"{checkpoint_dir}/deliveries/clock"

    def update(batch: DataFrame, batch_id: int) -> None:
        rows = materialize(batch.where("snapshot_on is not null").groupBy("snapshot_on", "farm_name", "concept")
                           .agg(F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded")))
        write_partitions(rows.drop("last_loaded").withColumn("batch", F.lit(batch_id).cast("long")), first_path, ["batch", "snapshot_on"])
        write_table(rows.groupBy("snapshot_on").agg(F.max("last_loaded").alias("last_loaded")), f"{clock_path}/batch={batch_id}")
        clock = read_partitions(spark, clock_path, CLOCK_SCHEMA).where(F.col("last_loaded").isNotNull())
        arrivals = clock.groupBy("snapshot_on").agg(
            F.max("last_loaded").alias("now"), F.max(F.when(F.col("batch") < batch_id, F.col("last_loaded"))).alias("earlier"),
            F.max(F.col("batch") == batch_id).alias("touched")).collect()
        if not arrivals:
            return
        due = due_snapshots({r.snapshot_on: r.now for r in arrivals}, max((r.earlier for r in arrivals if r.earlier), default=None),
                            {r.snapshot_on for r in arrivals if r.touched}, days)
        if not due:
            return
        wanted = {s for snapshot, before, _ in due for s in (snapshot, before)}
        first = (read_partitions(spark, first_path, FIRST_SCHEMA).where(F.col("snapshot_on").isin(wanted))
                 .groupBy("snapshot_on", "farm_name", "concept").agg(F.min("first_loaded").alias("first_loaded")))
        alerts = materialize(missing_deliveries(first, spark.createDataFrame(due, "snapshot_on date, before date, deadline timestamp_ntz")))
        write_partitions(alerts, f"{out_dir}/alerts")
        for empty in {snapshot for snapshot, _, _ in due} - set(distinct_snapshots(alerts)):
            write_snapshot(alerts.where("false"), f"{out_dir}/alerts", empty)

    return update


def start_delivery_stream(spark: SparkSession, stream: DataFrame, out_dir: str, checkpoint_dir: str, days: int = 5,
                          available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps ``<out_dir>/alerts`` current; a snapshot's deadline is ``days`` after it."""
    writer = (stream.writeStream.foreachBatch(delivery_batch(spark, out_dir, checkpoint_dir, days))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Missing deliveries: snapshot_on, farm_name, concept and arrived_at, which is null until they come."""
    columns = ["snapshot_on", "farm_name", "concept", "arrived_at"]
    found = read_if_written(spark, f"{out_dir}/alerts", ALERT_SCHEMA)
    return spark.createDataFrame([], ALERT_SCHEMA).select(columns) if found is None else found.select(columns)
