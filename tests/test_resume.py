"""Jobs that write their results can be stopped and rerun without loss or duplicates."""

from __future__ import annotations

import datetime as dt
import os
import random
import shutil

from pyspark.sql import functions as F
from faena.sources import PlanInputs, schema_of


def _copy(spark, tables: str, folder: str) -> str:
    """A copy of the planning tables that a test may change."""
    for name in ("weekly_volume", "week_weights", "task_rates", "pay_uplift", "task_catalog"):
        PlanInputs(spark, tables).table(name).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _change(spark, tables: str, name: str, change) -> None:
    """Replace one table of a copied folder."""
    rows = change(PlanInputs(spark, tables).table(name)).collect()
    path = f"{tables}/{name}.parquet"
    shutil.rmtree(path)
    spark.createDataFrame(rows, schema_of(name)).coalesce(1).write.parquet(path)


def test_corrected_labels_leave_the_quarantine(spark, data_dir, tmp_path):
    from faena.plans import cost_plan, loads
    tables = _copy(spark, os.path.join(data_dir, "odd"), str(tmp_path / "tables"))
    jobs = [cost_plan.labour_cost_plan, loads.volume_snapshot_load]
    for job in jobs:
        job(spark, tables, out_dir=str(tmp_path / job.__name__))
        assert spark.read.parquet(str(tmp_path / job.__name__ / "quarantine")).count() > 0
    _change(spark, tables, "weekly_volume", lambda t: t.withColumn("week_label", F.lit("03/02/2025")))
    for job in jobs:
        job(spark, tables, out_dir=str(tmp_path / job.__name__))
        assert spark.read.parquet(str(tmp_path / job.__name__ / "quarantine")).count() == 0


def test_snapshot_load_sets_aside_unreadable_rows(spark, data_dir, tmp_path):
    from faena.plans import loads
    from faena.plans.cost_plan_sql import week_sql
    from tests.compare import duck_rows
    tables = os.path.join(data_dir, "odd")
    out = str(tmp_path / "load")
    loads.volume_snapshot_load(spark, tables, out_dir=out)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert {r.reason for r in quarantine.select("reason").distinct().collect()} <= {"unreadable_week"}
    _, want = duck_rows(tables, f"""SELECT count(*) FROM weekly_volume
        WHERE snapshot_on = (SELECT max(snapshot_on) FROM weekly_volume)
          AND {week_sql('week_label')} IS NULL""")
    assert want[0][0] > 0 and quarantine.count() == want[0][0]


def test_cost_plan_writes_its_rate_report(spark, data_dir, tmp_path):
    from faena.plans import cost_plan, lookups
    tables = os.path.join(data_dir, "odd")
    out = str(tmp_path / "plan")
    cost_plan.labour_cost_plan(spark, tables, out_dir=out)
    written = spark.read.parquet(f"{out}/rate_report").drop("snapshot_on")
    expected = lookups.validate_rates(spark, tables)
    got = sorted(tuple(r) for r in written.select(*expected.columns).collect())
    assert got and got == sorted(tuple(r) for r in expected.collect())
