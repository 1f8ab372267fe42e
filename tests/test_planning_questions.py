"""Hand-computed results of levelled weeks, name suggestions, cost changes and forecasts, on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from faena.plans import capacity, cost_drivers, name_suggestions, seasonal
from faena.sources import schema_of
from faena.streaming.deliveries import due_snapshots
from tests import golden

MONDAY = dt.date(2025, 1, 6)


def _volumes(spark, folder, rows):
    """``(farm, week, volume, snapshot)`` rows as the volume table of a folder."""
    data = [("Z", farm, "CAJAS", week if isinstance(week, str) else week.strftime("%d/%m/%Y"), v, snapshot, dt.datetime(2025, 1, 1))
            for farm, week, v, snapshot in rows]
    spark.createDataFrame(data, schema_of("weekly_volume")).write.parquet(f"{folder}/weekly_volume.parquet")
    return str(folder)


def test_work_moves_to_earlier_weeks(spark, tmp_path):
    week = lambda k: MONDAY + dt.timedelta(weeks=k)
    folder = _volumes(spark, tmp_path, [
        ("A", week(-1), 1000.0, dt.date(2025, 1, 1)),  # in the past
        ("A", week(0), 10.0, dt.date(2025, 1, 1)), ("A", week(2), 50.0, dt.date(2025, 1, 1)), ("A", "09/02/2025", None, dt.date(2025, 1, 1)),
        ("A", week(3), 20.0, dt.date(2025, 1, 1)), ("A", "sem 9", 7.0, dt.date(2025, 1, 1)), ("B", week(0), -5.0, dt.date(2025, 1, 1))])
    got = {(r.farm_name, (r.week - MONDAY).days // 7): tuple(r)[4:] for r in capacity.levelled_week_plan(spark, folder, peak=1.25).collect()}
    # 80 units in 5 weeks: a capacity of 20.
    assert {k: v for k, v in got.items() if k[0] == "A"} == {
        ("A", 0): (10.0, 20.0, 20.0, 0.0), ("A", 1): (0.0, 20.0, 20.0, 10.0), ("A", 2): (50.0, 20.0, 20.0, 30.0),
        ("A", 3): (20.0, 20.0, 20.0, 0.0), ("A", 4): (0.0, 20.0, 0.0, 0.0)}
    assert got["B", 0] == (-5.0, 0.0, -5.0, 0.0) and len(got) == 10


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("block", [4096, 3])
def test_nearest_farms_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(name_suggestions, "BLOCK_FARMS", block)
    farms = ["Alamo", "Penon", "Rio Claro", "Rio Clara", "El Rosal del Norte", "X", "Ceiba", "Ceibo", "Ceibal", "La Esperanza de Abajo"]
    roster = spark.createDataFrame([(k, f, 100 - k, None, None, MONDAY) for k, f in enumerate(farms)], schema_of("farm_roster"))
    names = ["alamo", "Rio", "CEIBA", "", "ßeiba", "El Rosal", "A very long name that is like no farm at all", "Esperanza"]
    frame = spark.createDataFrame([(n,) for n in names], "name string")
    for k in (1, 3, 20):
        want = {(n, rank, i, d) for n in names for rank, (d, _, i) in enumerate(
            sorted((_edits(n.lower(), f.lower()), 100 - i, i) for i, f in enumerate(farms))[:k], 1)}
        assert {(r.name, r.rank, r.farm_id, r.distance) for r in name_suggestions.nearest_farms(frame, roster, k).collect()} == want
    assert name_suggestions.nearest_farms(frame, roster.where("false"), 3).collect() == []


def test_lost_rows_are_counted_by_folded_name(spark, tmp_path):
    folder = golden.write_tables(spark, str(tmp_path))
    volume = spark.read.schema(schema_of("weekly_volume")).parquet(f"{folder}/weekly_volume.parquet")
    rows = spark.createDataFrame([("Z", name, "CAJAS", "06/01/2025", 1.0, MONDAY, dt.datetime(2025, 1, 1)) for name in ("Álamu ", "Alamu", "Alamu")],
                                 schema_of("weekly_volume"))
    found = name_suggestions.unmatched_names(spark.createDataFrame([("Alamo",)], "farm_name string"), rows, volume.where("farm_name = 'Álamo'"))
    assert [tuple(r) for r in found.collect()] == [("Alamu", 3)]


def test_effects_add_up_to_the_change(spark, tmp_path):
    folder = _volumes(spark, tmp_path, [("A", MONDAY, 10.0, dt.date(2025, 1, 1)), ("A", dt.date(2026, 1, 5), 99.0, dt.date(2025, 6, 1)),
                                        ("A", dt.date(2026, 1, 5), 20.0, dt.date(2026, 1, 1))])
    write = lambda name, rows: spark.createDataFrame(rows, schema_of(name)).write.parquet(f"{folder}/{name}.parquet")
    write("week_weights", [("2025-01", "06/01/2025", 1.0), ("2026-01", "05/01/2026", 1.0), ("2026-02", "02/02/2026", 1.0)])
    write("task_catalog", [(1, "pack", "volume", "CAJAS", None, True)])
    write("rate_versions", [("A", 1, dt.date(2024, 1, 1), 2.0, 3.0, "G", 0.5), ("A", 1, dt.date(2026, 1, 1), 4.0, 5.0, "G", 1.0)])
    write("pay_uplift", [("G", "2025-01", "0.5"), ("G", "2026-01", "1.0")])
    row, = cost_drivers.cost_change_drivers(spark, folder).collect()
    # 10 x 2 x 3 x 1.5 x 1.5 before, 20 x 4 x 5 x 2 x 2 after.
    assert tuple(row) == ("A", 1, dt.date(2026, 1, 1), 135.0, 1600.0, 135.0, 270.0, 360.0, 300.0, 400.0)
    assert sum(row[5:]) == row.cost - row.cost_before


def test_later_snapshots_leave_a_cost_range_alone(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    chosen = dt.date(2025, 6, 1)
    ranges = cost_drivers.cost_range(spark, folder, snapshot=chosen).collect()
    assert ranges and all(r.lead_months >= 0 and r.month >= chosen for r in ranges)
    assert all(r.low_total <= r.high_total for r in ranges if r.plans and r.total is not None and r.total >= 0)


def test_seasons_are_continued_and_test_weeks_are_not_looked_at(spark, tmp_path):
    start = dt.date(2021, 1, 4)
    season = lambda k: 100.0 + 90 * (k % 52 in (5, 6, 30)) + k % 52
    weeks = range(52 * 3 + 26)
    rows = [("A", start + dt.timedelta(weeks=k), season(k), MONDAY) for k in weeks]
    rows += [("B", start + dt.timedelta(weeks=k), 40.0 + 2 * (k % 2), MONDAY) for k in range(0, 150, 7)]
    rows += [("C", start + dt.timedelta(weeks=weeks[-1]), 5.0, MONDAY)]  # known in test weeks only
    changed = [(f, w, v * 3 if w > start + dt.timedelta(weeks=52 * 3 - 1) else v, s) for f, w, v, s in rows]
    found = []
    for name, data in (("one", rows), ("two", changed)):
        (tmp_path / name).mkdir()
        found.append({(r.farm_name, (r.week - start).days // 7, r.is_test): (r.actual, r.forecast)
                      for r in seasonal.seasonal_forecast(spark, _volumes(spark, tmp_path / name, data)).collect()})
    one, two = found
    assert len(one) == 2 * 52 and all(f is not None and f >= 0 for _, f in one.values())
    assert all(v == (season(k) if test else None, pytest.approx(season(k))) for (farm, k, test), v in one.items() if farm == "A")
    assert all(40 <= f <= 42 for (farm, _, _), (_, f) in one.items() if farm == "B")
    assert all(two[key][1] == f for key, (_, f) in one.items() if key[2])


def test_alerts_are_due_at_the_deadline_and_when_rows_follow():
    jan, feb, mar = (dt.date(2025, m, 1) for m in (1, 2, 3))
    at = lambda m, d: dt.datetime(2025, m, d)
    seen = {jan: at(1, 2), feb: at(2, 6)}
    assert due_snapshots(seen, at(2, 5), {feb}, 5) == [(feb, jan, at(2, 6))]
    assert due_snapshots(seen, at(2, 6), set(), 5) == [] == due_snapshots({jan: at(1, 2), feb: at(2, 5)}, None, {feb}, 5)
    assert due_snapshots(seen | {mar: at(3, 1)}, at(2, 7), {jan}, 5) == [(feb, jan, at(2, 6))]
