"""The jobs on a small fixture whose every expected value was computed by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from faena.plans import cost_plan, lookups
from faena.sources import schema_of
from tests import golden


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return golden.write_tables(spark, str(tmp_path_factory.mktemp("golden")))


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= 1e-9 * max(1.0, abs(b))


def _assert_rows(got: dict, want: dict):
    assert set(got) == set(want), (sorted(set(got) ^ set(want), key=str))
    for key, values in want.items():
        assert all(_close(g, w) for g, w in zip(got[key], values)), (key, got[key], values)


def test_monthly_rollup(spark, folder):
    got = {(r.farm_name, r.concept, r.month): (r.volume,)
           for r in cost_plan.monthly_rollup(spark, folder).collect()}
    want = {}
    for farm, concept, jan, feb, _, _ in golden.ROLLUP_AND_ALLOCATION:
        want[(farm, concept, golden.JAN)] = (jan,)
        want[(farm, concept, golden.FEB)] = (feb,)
    _assert_rows(got, want)


def test_calendar_allocation(spark, folder):
    got = {(r.farm_name, r.concept, r.month): (r.allocated,)
           for r in cost_plan.calendar_allocation(spark, folder).collect()}
    want = {}
    for farm, concept, _, _, jan, feb in golden.ROLLUP_AND_ALLOCATION:
        want[(farm, concept, golden.JAN)] = (jan,)
        want[(farm, concept, golden.FEB)] = (feb,)
    _assert_rows(got, want)


def _cost_rows(df):
    return {(r.task_id, r.farm_name, r.month): (r.quantity, r.base, r.uplift, r.benefits, r.total)
            for r in df.collect()}


def _want_costs(task_ids):
    return {(t, f, m): tuple(v) for t, f, m, *v in golden.COSTS if t in task_ids}


def test_labour_cost_plan(spark, folder, tmp_path):
    costs = cost_plan.labour_cost_plan(spark, folder, out_dir=str(tmp_path / "plan"))
    assert costs.columns == ["farm_name", "task_id", "month", "task_name", "quantity", "base",
                             "uplift", "benefits", "total"]
    _assert_rows(_cost_rows(costs), _want_costs({100001, 100002, 100006}))
    names = {(r.task_id, r.task_name) for r in costs.select("task_id", "task_name").collect()}
    assert names == {(100001, "pack"), (100002, "cut"), (100006, "crew")}


def test_labour_cost_plan_rerun_replaces(spark, folder, tmp_path):
    out = str(tmp_path / "plan")
    first = cost_plan.labour_cost_plan(spark, folder, out_dir=out).count()
    second = cost_plan.labour_cost_plan(spark, folder, out_dir=out).count()
    assert first == second == len(golden.COSTS)


@pytest.mark.parametrize("job,tasks", [
    (cost_plan.box_labour_cost, {100001}),
    (cost_plan.cut_labour_cost, {100002}),
    (cost_plan.calendar_labour_cost, {100006}),
])
def test_task_families(spark, folder, job, tasks):
    _assert_rows(_cost_rows(job(spark, folder)), _want_costs(tasks))


def test_snapshot_parameter_selects_rows(spark, folder):
    assert cost_plan.box_labour_cost(spark, folder, snapshot=dt.date(1999, 1, 1)).count() == 0
    assert cost_plan.box_labour_cost(spark, folder, snapshot=golden.SNAPSHOT).count() == 6


def test_unknown_costs_are_explained(spark, folder):
    got = {(r.task_id, r.farm_name, r.month): tuple(r)[3:] for r in cost_plan.cost_gap_report(spark, folder).collect()}
    # no_factor, no_tariff, no_uplift, no_benefit_rate
    junk_rate, blank_factor = (False, False, True, False), (True, False, False, False)
    unknown_group, blank_benefits = (False, False, True, False), (False, False, False, True)
    assert got == {(100001, "Peñón", golden.FEB): junk_rate} | {
        (task, farm, month): why for month in (golden.JAN, golden.FEB)
        for task, farm, why in ((100002, "Peñón", blank_factor), (100002, "Ceiba", unknown_group), (100006, "Ceiba", blank_benefits))}


def test_costs_of_two_snapshots_side_by_side(spark, tmp_path):
    folder = golden.write_tables(spark, str(tmp_path))
    earlier = [("Z1", "Álamo", "CAJAS", "20/01/2025", 50.0, dt.date(2024, 12, 1), golden.LOADED)]
    spark.createDataFrame(earlier, schema_of("weekly_volume")).write.mode("append").parquet(f"{folder}/weekly_volume.parquet")
    got = {(r.task_id, r.farm_name, r.month): tuple(r)[3:] for r in cost_plan.snapshot_cost_delta(spark, folder).collect()}
    want = {(task, farm, month): (None, total, None, False, True) for task, farm, month, *_, total in golden.COSTS}
    # 50 boxes at 10 each, a quarter more pay and half of that in benefits; the crew costs the same whatever the volume.
    want |= {(100001, "Álamo", golden.JAN): (937.5, 4687.5, 3750.0, True, True), (100001, "Álamo", golden.FEB): (0.0, 7875.0, 7875.0, True, True),
             (100006, "Álamo", golden.JAN): (656.25, 656.25, 0.0, True, True), (100006, "Álamo", golden.FEB): (1012.5, 1012.5, 0.0, True, True)}
    assert got == want


def test_every_broken_input_rule_is_reported(spark, folder):
    rows = lambda job: {tuple(r) for r in job(spark, folder).collect()}
    assert rows(lookups.validate_rates) == {("Peñón", 100002, "null_factor", 1), ("Ceiba", 100002, "unknown_uplift_group", 1),
                                            ("Peñón", 100006, "null_factor", 1), ("Ceiba", 100006, "null_benefit_rate", 1)}
    assert rows(lookups.validate_uplift) == {("G2", golden.FEB, "bad_rate", 1)}
    assert rows(lookups.validate_calendar) == set()
    assert rows(lookups.validate_sku_catalog) == {("S3", "padded_type", 1)}
    assert rows(lookups.validate_volume_rows) == {(golden.SNAPSHOT, "null_volume", 4)}
    assert rows(lookups.validate_sku_rows) == {(golden.SNAPSHOT, rule, n) for rule, n in (
        ("null_sku", 2), ("unknown_sku", 2), ("null_units", 1), ("off_roster_farm", 2))}
