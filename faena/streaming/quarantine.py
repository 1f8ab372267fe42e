"""Diverting unusable volume rows to a quarantine table as they arrive.

A stream-static join with the calendar's weeks flags each arriving row;
rows breaking a rule are appended to a parquet table, once per broken
rule.  The file sink records committed files in its own log next to the
data, and the checkpoint records processed input, so a restart writes no
row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from faena.operators.validation import quarantine_volume_rows
from faena.sources import PlanInputs

QUARANTINE_SCHEMA = ("zone string, farm_name string, concept string, week_label string, "
                     "volume double, snapshot_on date, loaded_at timestamp_ntz, reason string")


def start_quarantine_stream(spark: SparkSession, stream: DataFrame, tables_dir: str,
                            table_dir: str, checkpoint_dir: str,
                            available_now: bool = True) -> StreamingQuery:
    """Append the quarantined rows of ``stream`` to the parquet table ``table_dir``."""
    week_weights = PlanInputs(spark, tables_dir).week_weights
    flagged = quarantine_volume_rows(stream, week_weights)
    writer = (flagged.writeStream.format("parquet").outputMode("append")
              .option("path", table_dir).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """The quarantine table (only files committed by the sink are read)."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(table_dir)
