"""Reference SQL (DuckDB dialect) for costs at rates that change over time."""

from __future__ import annotations

from faena.plans.cost_plan_sql import CALENDAR_CTES, LATEST_VOLUME_SNAPSHOT, UPLIFT_CTES, cost_detail_sql, fold_sql
from faena.plans.sku_plan_sql import SKU_TASK_QUANTITY_SQL


def versions_sql(farm: str = "farm_name") -> str:
    return f"""
version_variants AS (
  SELECT DISTINCT {farm} AS farm_name, task_id, valid_from, factor, tariff, uplift_group, benefit_rate
  FROM rate_versions
),
versions AS (
  SELECT farm_name, task_id, valid_from,
         CASE WHEN count(*) = 1 THEN min(factor) END AS factor,
         CASE WHEN count(*) = 1 THEN min(tariff) END AS tariff,
         CASE WHEN count(*) = 1 THEN min(uplift_group) END AS uplift_group,
         CASE WHEN count(*) = 1 THEN min(benefit_rate) END AS benefit_rate
  FROM version_variants GROUP BY farm_name, task_id, valid_from
)"""


def _priced(name: str, day: str) -> str:
    """CTEs ending in ``name``: the plan's work at the rates in force at the end of ``day``'s month."""
    return f"""
{name}_from AS (
  SELECT r.farm_name, r.task_id, r.month, max(v.valid_from) AS valid_from
  FROM task_rows r JOIN versions v
    ON v.farm_name = r.farm_name AND v.task_id = r.task_id AND v.valid_from <= last_day({day})
  GROUP BY ALL
),
{name}_rated AS (
  SELECT r.farm_name, r.task_id, r.month, f.valid_from, v.tariff, v.benefit_rate, u.uplift_rate,
         CASE WHEN r.basis = 'volume' THEN v.factor * coalesce(a.allocated, 0)
              ELSE coalesce(v.factor, 0) * mw.month_weight END AS quantity
  FROM task_rows r
  LEFT JOIN {name}_from f ON f.farm_name = r.farm_name AND f.task_id = r.task_id AND f.month = r.month
  LEFT JOIN versions v ON v.farm_name = f.farm_name AND v.task_id = f.task_id AND v.valid_from = f.valid_from
  LEFT JOIN alloc a ON a.farm_name = r.farm_name AND a.concept = r.concept AND a.month = r.month
  LEFT JOIN month_weight mw ON mw.month = r.month
  LEFT JOIN uplift u ON u.uplift_group IS NOT DISTINCT FROM v.uplift_group AND u.month = r.month
),
{name} AS (
  SELECT farm_name, task_id, month, valid_from,
         quantity * tariff * (1 + uplift_rate) * (1 + benefit_rate) AS total
  FROM {name}_rated
)"""


RATE_CHANGE_COST_SQL = cost_detail_sql() + f""",
{versions_sql()},
{_priced('now', 'r.month')},
{_priced('frozen', LATEST_VOLUME_SNAPSHOT)}
SELECT n.farm_name, n.task_id, n.month, n.valid_from, n.total, f.total AS frozen_total, n.total - f.total AS delta
FROM now n JOIN frozen f ON f.farm_name = n.farm_name AND f.task_id = n.task_id AND f.month = n.month"""

SKU_TASK_COST_SQL = f"""WITH weekly AS ({SKU_TASK_QUANTITY_SQL}),
{CALENDAR_CTES},
{UPLIFT_CTES},
{versions_sql(fold_sql('farm_name'))},
cells AS (SELECT DISTINCT w.task_id, w.farm_name, m.month FROM weekly w CROSS JOIN months m),
spread AS (
  SELECT w.task_id, w.farm_name, c.month, sum(w.units * c.weight) AS units
  FROM weekly w JOIN cal c ON c.week = w.week GROUP BY ALL
),
in_force AS (
  SELECT c.task_id, c.farm_name, c.month, max(v.valid_from) AS valid_from
  FROM cells c JOIN versions v
    ON v.farm_name = c.farm_name AND v.task_id = c.task_id AND v.valid_from <= last_day(c.month)
  GROUP BY ALL
),
rated AS (
  SELECT c.task_id, c.farm_name, c.month, coalesce(s.units, 0) AS units,
         coalesce(s.units, 0) * coalesce(v.factor, 0) AS quantity, v.tariff, v.benefit_rate, u.uplift_rate
  FROM cells c
  LEFT JOIN spread s ON s.task_id = c.task_id AND s.farm_name = c.farm_name AND s.month = c.month
  LEFT JOIN in_force f ON f.task_id = c.task_id AND f.farm_name = c.farm_name AND f.month = c.month
  LEFT JOIN versions v ON v.task_id = f.task_id AND v.farm_name = f.farm_name AND v.valid_from = f.valid_from
  LEFT JOIN uplift u ON u.uplift_group IS NOT DISTINCT FROM v.uplift_group AND u.month = c.month
)
SELECT task_id, farm_name, month, units, quantity, quantity * tariff AS base,
       quantity * tariff * uplift_rate AS uplift,
       quantity * tariff * (1 + uplift_rate) * benefit_rate AS benefits,
       quantity * tariff * (1 + uplift_rate) * (1 + benefit_rate) AS total
FROM rated"""
