"""Reference SQL (DuckDB dialect) for the SKU-branch jobs."""

from __future__ import annotations

from faena.plans.cost_plan_sql import CALENDAR_CTES, fold_sql, week_sql


def grid_sql(snapshot_filter: str = "snapshot_on = (SELECT max(snapshot_on) FROM sku_weekly)",
             with_snapshot: bool = False) -> str:
    """CTE chain ending in ``grid`` (type, farm_name, week, position, units)."""
    s = "snapshot_on, " if with_snapshot else ""
    sj = " AND s.snapshot_on = x.snapshot_on" if with_snapshot else ""
    grid_from = ("snaps x CROSS JOIN roster r JOIN tlist t ON t.snapshot_on = x.snapshot_on "
                 "JOIN wlist w ON w.snapshot_on = x.snapshot_on" if with_snapshot else
                 "tlist t CROSS JOIN roster r CROSS JOIN wlist w")
    return f"""WITH
kept AS (
  SELECT {s}{fold_sql('farm_name')} AS farm_name, sku, {week_sql('week_label')} AS week, units
  FROM sku_weekly WHERE ({snapshot_filter}) AND sku IS DISTINCT FROM 'Exc-'
),
types AS (
  SELECT DISTINCT sku, coalesce(regexp_replace(sku_type, '^\\s+|\\s+$', '', 'g'), 'nan') AS sku_type
  FROM sku_catalog
),
typed AS (
  SELECT {s}coalesce(t.sku_type, 'nan') AS type, k.farm_name, k.week, k.units
  FROM kept k LEFT JOIN types t ON t.sku = k.sku WHERE k.week IS NOT NULL
),
sums AS (SELECT {s}type, farm_name, week, sum(units) AS units FROM typed GROUP BY ALL),
roster AS (SELECT {fold_sql('farm_name')} AS farm_name, position FROM farm_roster),
snaps AS (SELECT DISTINCT {s}1 AS one FROM typed),
tlist AS (SELECT DISTINCT {s}type FROM typed),
wlist AS (SELECT DISTINCT {s}week FROM typed),
grid AS (
  SELECT {'x.snapshot_on, ' if with_snapshot else ''}t.type, r.farm_name, w.week, r.position,
         coalesce(s.units, 0) AS units
  FROM {grid_from}
  LEFT JOIN sums s ON s.type = t.type AND s.farm_name = r.farm_name AND s.week = w.week{sj}
),
farm_rates AS (
  SELECT DISTINCT {fold_sql('farm_name')} AS farm_name, task_id, task_name, factor, tariff,
         uplift_group, benefit_rate
  FROM task_rates
),
factors AS (
  SELECT farm_name, task_id, CASE WHEN count(*) = 1 THEN min(factor) END AS factor
  FROM farm_rates GROUP BY farm_name, task_id
)
"""


TYPE_FARM_GRID_SQL = grid_sql() + "SELECT type, farm_name, week, units FROM grid"

SKU_TYPE_GRID_HISTORY_SQL = grid_sql("TRUE", with_snapshot=True) + \
    "SELECT snapshot_on, type, farm_name, week, units FROM grid"

_COMPOSITE = """,
farm_weeks AS (SELECT DISTINCT farm_name, week, position FROM grid),
composite AS (
  SELECT 'EDK+ESP' AS type, fw.farm_name, fw.week, fw.position,
         coalesce(sum(g.units) FILTER (WHERE g.type IN ('EDK', 'ESP')), 0) AS units
  FROM farm_weeks fw LEFT JOIN grid g ON g.farm_name = fw.farm_name AND g.week = fw.week
  GROUP BY fw.farm_name, fw.week, fw.position
)
"""

COMPOSITE_TYPE_SQL = grid_sql() + _COMPOSITE + """
SELECT type, farm_name, week, units,
       row_number() OVER (ORDER BY is_composite, type, position, week) AS rank
FROM (SELECT *, FALSE AS is_composite FROM grid UNION ALL SELECT *, TRUE FROM composite)"""

SKU_COMPOSITE_VOLUME_SQL = grid_sql() + _COMPOSITE + \
    "SELECT type, farm_name, week, units FROM composite"

TYPE_QUANTITY_SQL = grid_sql() + """,
pre AS (
  SELECT farm_name, week, sum(units) FILTER (WHERE type = 'PRE') AS u
  FROM grid GROUP BY farm_name, week
)
SELECT p.farm_name, p.week, coalesce(p.u, 0) AS units, coalesce(f.factor, 0) AS factor,
       coalesce(p.u, 0) * coalesce(f.factor, 0) AS quantity
FROM pre p LEFT JOIN factors f ON f.farm_name = p.farm_name AND f.task_id = 100008"""

SKU_TYPE_QUANTITY_SQL = f"SELECT farm_name, week, factor, quantity FROM ({TYPE_QUANTITY_SQL})"

SKU_TASK_QUANTITY_SQL = grid_sql() + """,
sku_tasks AS (
  SELECT DISTINCT task_id, unnest(string_split(sku_type, '+')) AS type
  FROM task_catalog WHERE basis = 'sku' AND sku_type IS NOT NULL
),
farm_weeks AS (SELECT DISTINCT farm_name, week FROM grid),
task_ids AS (SELECT DISTINCT task_id FROM sku_tasks),
task_sums AS (
  SELECT st.task_id, g.farm_name, g.week, sum(g.units) AS u
  FROM grid g JOIN sku_tasks st ON st.type = g.type GROUP BY ALL
)
SELECT t.task_id, fw.farm_name, fw.week, coalesce(s.u, 0) AS units, f.factor,
       coalesce(s.u, 0) * coalesce(f.factor, 0) AS quantity
FROM task_ids t CROSS JOIN farm_weeks fw
LEFT JOIN task_sums s ON s.task_id = t.task_id AND s.farm_name = fw.farm_name AND s.week = fw.week
LEFT JOIN factors f ON f.farm_name = fw.farm_name AND f.task_id = t.task_id"""

SKU_TYPE_MONTHLY_SQL = grid_sql() + "," + CALENDAR_CTES + """,
spread AS (
  SELECT g.type, g.farm_name, c.month, sum(g.units * c.weight) AS u
  FROM grid g JOIN cal c ON c.week = g.week GROUP BY ALL
),
cells AS (SELECT DISTINCT g.type, g.farm_name, m.month FROM grid g CROSS JOIN months m)
SELECT x.type, x.farm_name, x.month, coalesce(s.u, 0) AS units
FROM cells x LEFT JOIN spread s ON s.type = x.type AND s.farm_name = x.farm_name AND s.month = x.month"""

# The grid pivoted to one column per week; DuckDB orders the pivoted columns
# by value, which for yyyy-mm-dd labels is calendar order.
TYPE_FARM_SHEET_SQL = grid_sql() + """,
sheet AS (
  SELECT type, farm_name, position, strftime(week, '%Y-%m-%d') AS period, units FROM grid
)
SELECT * FROM (PIVOT sheet ON period USING sum(units) GROUP BY type, farm_name, position)"""

# Types of the latest SKU snapshot's kept rows with their row count, units and farms.
DISTINCT_TYPES_SQL = grid_sql() + """
SELECT type, count(*) AS rows, coalesce(sum(units), 0) AS units, count(DISTINCT farm_name) AS farms
FROM typed GROUP BY type"""
