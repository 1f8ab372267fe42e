"""Properties that hold on any input, checked on small generated rows and brute force."""

from __future__ import annotations

import datetime as dt
import shutil
import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from faena.functions import fold_name, parse_month, parse_week, plain_decimal
from faena.operators import allocation, cleaning, costing
from faena.operators.dims import ordinal
from faena.sources import schema_of

MONDAYS = [dt.date(2024, 12, 30) + dt.timedelta(weeks=i) for i in range(14)]
FARMS = ["Álamo", "Peñón", "Ceiba", "Roble", "Sauce"]


def _calendar_rows():
    """Each week's seven days by month: Monday weighs 2/8, other days 1/8."""
    cells = {}
    for monday in MONDAYS:
        for d in range(7):
            day = monday + dt.timedelta(days=d)
            key = (f"{day.year:04d}-{day.month:02d}", monday.strftime("%d/%m/%Y"))
            cells[key] = cells.get(key, 0.0) + (2 / 8 if d == 0 else 1 / 8)
    return [(m, w, v) for (m, w), v in cells.items()]


def _volume_rows(seed: int, n: int = 400):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        week = rnd.choice(MONDAYS + [dt.date(2025, 6, 1)])  # a Sunday label outside the calendar
        label = f"{week.day}/{week.month}/{week.year}" if rnd.random() < 0.5 else week.strftime("%d/%m/%Y")
        volume = None if rnd.random() < 0.1 else float(rnd.randint(-5, 400)) / 4
        rows.append(("Z", rnd.choice(FARMS), rnd.choice(["CAJAS", "CORTADOS"]), label, volume,
                     dt.date(2025, 1, 1), dt.datetime(2025, 1, 1)))
    rows.append(("Z", "Álamo", "CAJAS", "31/02/2025", 7.0, dt.date(2025, 1, 1), dt.datetime(2025, 1, 1)))
    return rows


@pytest.fixture(scope="module")
def calendar(spark):
    return spark.createDataFrame(_calendar_rows(), schema_of("week_weights"))


def test_ordinal_matches_brute_force(spark):
    positions = list(range(2000))
    random.Random(7).shuffle(positions)
    df = spark.createDataFrame([(f"farm{p}", p * 3 - 100) for p in positions],
                               "farm_name string, position int").repartition(9)
    got = {r.farm_name: r.rank for r in ordinal(df, ["position"]).collect()}
    want = {f"farm{p}": i + 1 for i, p in enumerate(sorted(positions))}
    assert got == want


def test_ordinal_of_empty_table(spark):
    df = spark.createDataFrame([], "farm_name string, position int")
    assert ordinal(df, ["position"]).count() == 0


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_allocation_conserves_volume(spark, calendar, seed):
    rows = spark.createDataFrame(_volume_rows(seed), schema_of("weekly_volume"))
    allocated = allocation.calendar_allocation(rows, calendar).agg(F.sum("allocated")).first()[0]
    in_calendar = {m.strftime("%d/%m/%Y") for m in MONDAYS}
    want = 0.0
    for _, _, _, label, volume, _, _ in _volume_rows(seed):
        d, m, y = (int(x) for x in label.split("/"))
        try:
            week = dt.date(y, m, d).strftime("%d/%m/%Y")
        except ValueError:
            continue
        if volume is not None and week in in_calendar:
            want += volume
    assert allocated == pytest.approx(want, rel=1e-12)


def test_costs_do_not_depend_on_row_order_or_partitioning(spark, calendar):
    rows = spark.createDataFrame(_volume_rows(5), schema_of("weekly_volume"))
    rates = spark.createDataFrame(
        [(f, t, "task", 1.5, 10.0, "G1", 0.25) for f in FARMS for t in (1, 2)],
        schema_of("task_rates"))
    uplift = spark.createDataFrame(
        [("G1", f"2025-{m:02d}", "0.125") for m in range(1, 5)] + [("G1", "2024-12", "0.5")],
        schema_of("pay_uplift"))
    tasks = spark.createDataFrame(
        [(1, "box", "volume", "CAJAS", None, True), (2, "crew", "calendar", "CORTADOS", None, True)],
        schema_of("task_catalog"))

    def run(volume):
        return sorted(tuple(r) for r in
                      costing.labour_costs(volume, calendar, rates, uplift, tasks).collect())

    base = run(rows)
    shuffled = rows.repartition(7, "week_label").orderBy(F.rand(3))
    assert _same(run(shuffled), base)


def _same(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float):
                assert u == pytest.approx(v, rel=1e-12)
            else:
                assert u == v
    return True


def test_total_is_base_times_uplift_times_benefits(spark, calendar):
    rows = spark.createDataFrame(_volume_rows(9), schema_of("weekly_volume"))
    rates = spark.createDataFrame(
        [(f, 1, "box", 0.75, 12.0, "G1", 0.375) for f in FARMS], schema_of("task_rates"))
    uplift = spark.createDataFrame(
        [("G1", f"{y}-{m:02d}", "0.0625") for y, m in [(2024, 12), (2025, 1), (2025, 2),
                                                       (2025, 3), (2025, 4)]],
        schema_of("pay_uplift"))
    tasks = spark.createDataFrame([(1, "box", "volume", "CAJAS", None, True)],
                                  schema_of("task_catalog"))
    costs = costing.labour_costs(rows, calendar, rates, uplift, tasks).collect()
    assert costs
    for r in costs:
        assert r.total == pytest.approx(r.base * 1.0625 * 1.375, rel=1e-12, abs=1e-12)


def test_rates_clean_repeats_and_conflicts(spark):
    rates = spark.createDataFrame([
        ("A", 1, "t", 1.0, 2.0, "G1", 0.5), ("A", 1, "t", 1.0, 2.0, "G1", 0.5),
        ("B", 1, "t", 1.0, 2.0, "G1", 0.5), ("B", 1, "t", 9.0, 2.0, "G1", 0.5),
        ("C", 1, "t", None, 2.0, None, 0.5),
    ], schema_of("task_rates"))
    got = {r.farm_name: r for r in cleaning.rates_clean(rates).collect()}
    assert got["A"].factor == 1.0 and not got["A"].conflicting and got["A"].rows == 2
    assert got["B"].factor is None and got["B"].tariff is None and got["B"].conflicting
    assert got["C"].factor is None and got["C"].uplift_group is None and not got["C"].conflicting


def test_label_and_number_parsing(spark):
    labels = ["3/2/2025", " 03/02/2025 ", "31/02/2024", "sem 14", "2025-02-03", None]
    df = spark.createDataFrame([(x,) for x in labels], "t string")
    weeks = [r[0] for r in df.select(parse_week("t")).collect()]
    assert weeks == [dt.date(2025, 2, 3), dt.date(2025, 2, 3), None, None, None, None]
    months = ["2025-01", " 2025-01", "2025-1", "x", None, "2025-13"]
    df = spark.createDataFrame([(x,) for x in months], "t string")
    assert [r[0] for r in df.select(parse_month("t")).collect()] == [
        dt.date(2025, 1, 1), dt.date(2025, 1, 1), None, None, None, None]
    rates = ["0.09375", " 0.5", "0,09375", "x", "", "#REF!", "n/d", "nan", "1e3", "-2"]
    df = spark.createDataFrame([(x,) for x in rates], "t string")
    assert [r[0] for r in df.select(plain_decimal("t")).collect()] == [
        0.09375, 0.5, None, None, None, None, None, None, None, -2.0]


def test_fold_name_matches_python_unicode_rules(spark):
    names = ["Peñón", unicodedata.normalize("NFD", "Peñón"), "  Álamo ", "Ñandú\t",
             "Straße", "ﬁnca Œuvre", "Ελιά", "Plain"]
    df = spark.createDataFrame([(x,) for x in names], "t string")
    got = [r[0] for r in df.select(fold_name("t")).collect()]
    want = []
    for n in names:
        folded = "".join(c for c in unicodedata.normalize("NFKD", n)
                         if not unicodedata.category(c).startswith("M"))
        want.append(folded.strip())
    assert got[:4] == ["Penon", "Penon", "Alamo", "Nandu"]
    assert got[5] == want[5] and got[7] == "Plain"
    assert got[6] == want[6]


def test_weekly_totals_join_all_spellings_of_a_week(spark):
    labels = ["3/2/2025", "03/02/2025", " 3/2/2025", "31/02/2024", "sem 14", None, "3/2/2025"]
    df = spark.createDataFrame([("A", "CAJAS", x, 1.0) for x in labels],
                               "farm_name string, concept string, week_label string, volume double")
    got = {r.week: (r.volume, r.rows) for r in allocation.weekly_totals(df).collect()}
    assert got == {dt.date(2025, 2, 3): (4.0, 4), None: (3.0, 3)}


def test_signs_and_numerals_fold_to_several_characters(spark):
    names = {"Finca Ⅱ": "Finca II", "N№ 3": "NNo 3", "Lote™": "LoteTM", "ﬁnca Peñón ": "finca Penon", "Ферма": "Ферма"}
    df = spark.createDataFrame([(n,) for n in names], "farm_name string")
    assert {r[0]: r[1] for r in df.select("farm_name", fold_name("farm_name")).collect()} == names


