"""The command line runs a named job and writes its result."""

from __future__ import annotations

import os

import pytest

from faena.__main__ import main, resolve
from faena.plans import cost_plan


def test_resolve_names_plan_functions():
    assert resolve("cost_plan.box_labour_cost") is cost_plan.box_labour_cost
    for bad in ["box_labour_cost", "cost_plan._snapshot", "nowhere.job", "cost_plan.missing"]:
        with pytest.raises(SystemExit):
            resolve(bad)


def test_main_writes_the_result(spark, data_dir, tmp_path):
    out = str(tmp_path / "roster")
    main(["lookups.roster_sort", os.path.join(data_dir, "sf0.001"), "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["farm_name", "position", "rank"]
    assert written.count() == spark.read.parquet(
        os.path.join(data_dir, "sf0.001", "farm_roster.parquet")).count()
