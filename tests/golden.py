"""A small hand-computed planning fixture: three roster farms, four weeks, two months.

Every value is made up for the tests.  The rows are deliberately untidy:
blank volume cells, a week spelled without its leading zero, a padded and
an accented farm name, a junk uplift rate, an unknown uplift group, a
blank factor and benefit rate, excluded and look-alike SKUs, a null SKU,
a padded type and a farm off the roster.
"""

from __future__ import annotations

import datetime as dt
import os

from faena.sources import schema_of

SNAPSHOT = dt.date(2025, 1, 1)
LOADED = dt.datetime(2025, 1, 1, 8, 0)

# (farm, concept, volume per week) with weeks 20/01, 27/01 and 3/02/2025.
_WEEKS = ["20/01/2025", "27/01/2025", "3/02/2025"]
_VOLUME = [
    ("Z1", "Álamo", "CAJAS", [100.0, 200.0, 300.0]),
    ("Z1", "Peñón", "CAJAS", [40.0, None, 80.0]),
    ("Z2", "Ceiba", "CAJAS", [None, None, None]),
    ("Z1", "Álamo", "CORTADOS", [80.0, 160.0, 240.0]),
    ("Z1", "Peñón", "CORTADOS", [32.0, 16.0, 64.0]),
    ("Z2", "Ceiba", "CORTADOS", [8.0, 8.0, 8.0]),
]

# Share of each week in January and February.
_CALENDAR = [
    ("2025-01", "20/01/2025", 1.0), ("2025-01", "27/01/2025", 0.75),
    ("2025-01", "03/02/2025", 0.0), ("2025-01", "10/02/2025", 0.0),
    ("2025-02", "20/01/2025", 0.0), ("2025-02", "27/01/2025", 0.25),
    ("2025-02", "03/02/2025", 1.0), ("2025-02", "10/02/2025", 1.0),
]

_RATES = [
    ("Álamo", 100001, "pack", 1.0, 10.0, "G1", 0.5),
    ("Peñón", 100001, "pack", 0.5, 20.0, "G2", 0.25),
    ("Ceiba", 100001, "pack", 1.0, 10.0, "G1", 0.5),
    ("Álamo", 100002, "cut", 2.0, 4.0, "G1", 0.5),
    ("Peñón", 100002, "cut", None, 4.0, "G1", 0.5),
    ("Ceiba", 100002, "cut", 1.0, 4.0, "G9", 0.5),
    ("Álamo", 100006, "crew", 4.0, 50.0, "G1", 0.5),
    ("Peñón", 100006, "crew", None, 50.0, "G1", 0.5),
    ("Ceiba", 100006, "crew", 2.0, 50.0, "G1", None),
    ("Álamo", 100008, "prepack", 0.5, 3.0, "G1", 0.5),
]

_UPLIFT = [
    ("G1", " 2025-01", "0.25"), ("G1", "2025-02", "0.5"),
    ("G2", " 2025-01", "0.125"), ("G2", "2025-02", "x"),
]

_TASKS = [
    (100001, "pack", "volume", "CAJAS", None, True),
    (100002, "cut", "volume", "CORTADOS", None, True),
    (100006, "crew", "calendar", "CAJAS", None, True),
    (100008, "prepack", "sku", None, "PRE", False),
]

# (farm, sku, units per week) with weeks 20/01 and 27/01/2025.
_SKU_WEEKS = ["20/01/2025", "27/01/2025"]
_SKU = [
    ("Álamo", "S1", [10.0, 20.0]),
    ("Álamo", "S1", [1.0, None]),
    ("Álamo", "S2", [3.0, 4.0]),
    (" Álamo", "S3", [5.0, 6.0]),
    ("Peñón", "S1", [7.0, 8.0]),
    ("Peñón", "Exc-", [100.0, 100.0]),
    ("Peñón", "Exc-1", [2.0, 2.0]),
    ("Peñón", None, [1.0, 1.0]),
    ("Roble", "S4", [9.0, 9.0]),
]

_CATALOG = [("S1", "PRE"), ("S2", "EDK"), ("S3", " ESP"), ("S4", "ORG"), ("Exc-", "PRE")]

_ROSTER = [(1, "Penon", 1), (2, "Alamo", 2), (3, "Ceiba", 3)]


def tables(spark) -> dict:
    """The fixture as DataFrames under the input schemas."""
    volume = [(zone, farm, concept, week, v, SNAPSHOT, LOADED)
              for zone, farm, concept, values in _VOLUME
              for week, v in zip(_WEEKS, values)]
    sku = [(farm, code, week, u, SNAPSHOT, LOADED)
           for farm, code, values in _SKU for week, u in zip(_SKU_WEEKS, values)]
    rows = {
        "weekly_volume": volume,
        "week_weights": _CALENDAR,
        "task_rates": _RATES,
        "pay_uplift": _UPLIFT,
        "task_catalog": _TASKS,
        "sku_weekly": sku,
        "sku_catalog": [(s, t, f"made-up item {s}", 10, dt.date(2024, 1, 1)) for s, t in _CATALOG],
        "farm_roster": [(i, name, pos, "Z1", 1.0, dt.date(2020, 1, 1)) for i, name, pos in _ROSTER],
    }
    return {name: spark.createDataFrame(data, schema_of(name)) for name, data in rows.items()}


def write_tables(spark, folder: str) -> str:
    """Write the fixture as ``<folder>/<name>.parquet`` and return the folder."""
    for name, df in tables(spark).items():
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


JAN, FEB = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
N = None

# farm, concept, rollup Jan, rollup Feb, allocated Jan, allocated Feb
ROLLUP_AND_ALLOCATION = [
    ("Álamo", "CAJAS", 300.0, 300.0, 250.0, 350.0),
    ("Peñón", "CAJAS", 40.0, 80.0, 40.0, 80.0),
    ("Ceiba", "CAJAS", 0.0, 0.0, 0.0, 0.0),
    ("Álamo", "CORTADOS", 240.0, 240.0, 200.0, 280.0),
    ("Peñón", "CORTADOS", 48.0, 64.0, 44.0, 68.0),
    ("Ceiba", "CORTADOS", 16.0, 8.0, 14.0, 10.0),
]

# task_id, farm, month, quantity, base, uplift, benefits, total
COSTS = [
    (100001, "Álamo", JAN, 250.0, 2500.0, 625.0, 1562.5, 4687.5),
    (100001, "Álamo", FEB, 350.0, 3500.0, 1750.0, 2625.0, 7875.0),
    (100001, "Peñón", JAN, 20.0, 400.0, 50.0, 112.5, 562.5),
    (100001, "Peñón", FEB, 40.0, 800.0, N, N, N),
    (100001, "Ceiba", JAN, 0.0, 0.0, 0.0, 0.0, 0.0),
    (100001, "Ceiba", FEB, 0.0, 0.0, 0.0, 0.0, 0.0),
    (100002, "Álamo", JAN, 400.0, 1600.0, 400.0, 1000.0, 3000.0),
    (100002, "Álamo", FEB, 560.0, 2240.0, 1120.0, 1680.0, 5040.0),
    (100002, "Peñón", JAN, N, N, N, N, N),
    (100002, "Peñón", FEB, N, N, N, N, N),
    (100002, "Ceiba", JAN, 14.0, 56.0, N, N, N),
    (100002, "Ceiba", FEB, 10.0, 40.0, N, N, N),
    (100006, "Álamo", JAN, 7.0, 350.0, 87.5, 218.75, 656.25),
    (100006, "Álamo", FEB, 9.0, 450.0, 225.0, 337.5, 1012.5),
    (100006, "Peñón", JAN, 0.0, 0.0, 0.0, 0.0, 0.0),
    (100006, "Peñón", FEB, 0.0, 0.0, 0.0, 0.0, 0.0),
    (100006, "Ceiba", JAN, 3.5, 175.0, 43.75, N, N),
    (100006, "Ceiba", FEB, 4.5, 225.0, 112.5, N, N),
]

W1, W2 = dt.date(2025, 1, 20), dt.date(2025, 1, 27)

# Non-zero cells of the type grid: type, farm, units in week 1, units in week 2.
GRID_NONZERO = [
    ("EDK", "Alamo", 3.0, 4.0),
    ("ESP", "Alamo", 5.0, 6.0),
    ("PRE", "Penon", 7.0, 8.0),
    ("PRE", "Alamo", 11.0, 20.0),
    ("nan", "Penon", 3.0, 3.0),
]
GRID_TYPES = ["EDK", "ESP", "ORG", "PRE", "nan"]
ROSTER_ORDER = ["Penon", "Alamo", "Ceiba"]

# farm, factor, quantity in week 1, quantity in week 2 of the PRE task 100008.
PRE_QUANTITY = [
    ("Penon", 0.0, 0.0, 0.0),
    ("Alamo", 0.5, 5.5, 10.0),
    ("Ceiba", 0.0, 0.0, 0.0),
]
