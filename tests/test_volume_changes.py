"""Periods of unchanged volumes, volume levels and cost quantiles, on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from faena.plans import cost_quantiles, volume_changes
from faena.sources import schema_of


def _volumes(spark, folder, rows):
    data = [("Z", farm, "CAJAS", week.strftime("%d/%m/%Y"), v, snapshot, dt.datetime(2025, 1, 1)) for farm, week, v, snapshot in rows]
    spark.createDataFrame(data, schema_of("weekly_volume")).write.parquet(f"{folder}/weekly_volume.parquet")
    return str(folder)


def test_a_period_ends_when_the_value_changes(spark, tmp_path):
    week, day = dt.date(2025, 6, 2), lambda m: dt.date(2025, m, 1)
    values = {1: 5.0, 2: 5.0, 4: 7.0, 5: None, 6: None, 7: 5.0}
    folder = _volumes(spark, tmp_path, [("A", week, v, day(m)) for m, v in values.items()])
    got = sorted(tuple(r)[3:] for r in volume_changes.volume_value_periods(spark, folder).collect())
    assert got == [(1, day(1), day(2), 2, 5.0), (2, day(4), day(4), 1, 7.0), (3, day(5), day(6), 2, None), (4, day(7), day(7), 1, 5.0)]


def _cheapest(values, penalty, shortest):
    """Least cost over all ways to cut ``values``, tried one by one."""
    def cost(part):
        mean = sum(part) / len(part)
        return sum((v - mean) ** 2 for v in part) + penalty
    n = len(values)
    found = [(cost(values), [n])]
    for mask in range(1, 2 ** (n - 1)):
        ends = [k + 1 for k in range(n - 1) if mask >> k & 1] + [n]
        if all(b - a >= shortest for a, b in zip([0, *ends], ends)):
            found.append((sum(cost(values[a:b]) for a, b in zip([0, *ends], ends)), ends))
    return min(found)


def test_cuts_equal_those_found_by_trying_all(spark):
    draw = random.Random(3)
    series = [[draw.gauss(4 * (k // 4 % 2), 1) for k in range(n)] for n in (1, 2, 3, 5, 8, 9, 10, 10, 10)]
    frame = spark.createDataFrame([(k, v) for k, v in enumerate(series)], "id int, v array<double>")
    for shortest in (1, 3):
        rows = frame.select("id", volume_changes.best_cuts(F.col("v"), F.lit(2.0), shortest).alias("ends")).collect()
        assert {r.id: r.ends for r in rows} == {k: _cheapest(v, 2.0, shortest)[1] for k, v in enumerate(series)}


def test_shifts_for_good_are_told_from_slips(spark, tmp_path):
    draw = random.Random(4)
    start = dt.date(2023, 1, 2)
    level = {"A": lambda k: 100 if k < 60 else 160, "B": lambda k: 100, "C": lambda k: 100_000 if k == 30 else 100}
    rows = [(farm, start + dt.timedelta(weeks=k), float(f(k) + draw.randint(-8, 8)), dt.date(2025, 1, 1)) for farm, f in level.items() for k in range(100)]
    rows.append(("D", start, 5.0, dt.date(2025, 1, 1)))
    row, = volume_changes.volume_level_shifts(spark, _volumes(spark, tmp_path, rows)).collect()
    assert (row.farm_name, row.week, row.weeks) == ("A", start + dt.timedelta(weeks=60), 40)
    assert abs(row.volume_before - 100) <= 4 and abs(row.volume - 160) <= 4


def test_quantiles_of_merged_counts_are_near_the_exact_ones(spark):
    draw = random.Random(6)
    rows = [(task, dt.date(2025, m, 1), draw.choice([0.0, -3.0, draw.lognormvariate(5, 2)])) for task in (1, 2) for m in (1, 2, 3) for _ in range(40)]
    rows.append((1, dt.date(2025, 1, 1), None))
    counts = cost_quantiles.count_costs(spark.createDataFrame(rows, "task_id long, month date, total double"))
    for months in ([1], [1, 3], [1, 2, 3]):
        chosen = counts.where(F.month("month").isin(months))
        for r in cost_quantiles.quantiles(chosen, ["task_id"], [1, 50, 100]).collect():
            exact = sorted(t for task, month, t in rows if t and task == r.task_id and month.month in months)
            assert r.costs == len(exact)
            for p in (1, 50, 100):
                assert r[f"p{p}"] == pytest.approx(exact[math.ceil(len(exact) * p / 100) - 1], rel=0.0101)
