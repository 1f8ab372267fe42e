"""Reference SQL (DuckDB dialect) for cost changes and the range of planned costs."""

from __future__ import annotations

from faena.plans.cost_plan_sql import LATEST_VOLUME_SNAPSHOT, cost_detail_sql
from faena.plans.history_sql import VOLUME_REVISION_MERGE_SQL
from faena.plans.rate_changes_sql import versions_sql

COST_CHANGE_DRIVERS_SQL = cost_detail_sql(volumes=f"vol AS ({VOLUME_REVISION_MERGE_SQL})") + f""",
{versions_sql()},
in_force AS (
  SELECT r.farm_name, r.task_id, r.month, max(v.valid_from) AS valid_from
  FROM task_rows r JOIN versions v ON v.farm_name = r.farm_name AND v.task_id = r.task_id AND v.valid_from <= last_day(r.month)
  GROUP BY ALL
),
factors AS (
  SELECT r.farm_name, r.task_id, r.month,
         CASE WHEN r.basis = 'calendar' THEN mw.month_weight ELSE coalesce(a.allocated, 0) END AS w,
         CASE WHEN r.basis = 'calendar' THEN coalesce(v.factor, 0) ELSE v.factor END AS f,
         v.tariff AS t, 1 + u.uplift_rate AS u, 1 + v.benefit_rate AS b
  FROM task_rows r
  LEFT JOIN in_force i ON i.farm_name = r.farm_name AND i.task_id = r.task_id AND i.month = r.month
  LEFT JOIN versions v ON v.farm_name = i.farm_name AND v.task_id = i.task_id AND v.valid_from = i.valid_from
  LEFT JOIN alloc a ON a.farm_name = r.farm_name AND a.concept = r.concept AND a.month = r.month
  LEFT JOIN month_weight mw ON mw.month = r.month
  LEFT JOIN uplift u ON u.uplift_group IS NOT DISTINCT FROM v.uplift_group AND u.month = r.month
),
pairs AS (
  SELECT n.farm_name, n.task_id, n.month, o.w * o.f * o.t * o.u * o.b AS c0, n.w * n.f * n.t * n.u * n.b AS c1,
         (n.w - o.w) * o.f * o.t * o.u * o.b AS ew, n.w * (n.f - o.f) * o.t * o.u * o.b AS ef,
         n.w * n.f * (n.t - o.t) * o.u * o.b AS et, n.w * n.f * n.t * (n.u - o.u) * o.b AS eu,
         n.w * n.f * n.t * n.u * (n.b - o.b) AS eb
  FROM factors n JOIN factors o ON o.farm_name = n.farm_name AND o.task_id = n.task_id AND o.month + INTERVAL 12 MONTH = n.month
)
SELECT farm_name, task_id, month, c0 AS cost_before, c1 AS cost,
       CASE WHEN c0 + c1 IS NOT NULL THEN ew END AS volume_effect, CASE WHEN c0 + c1 IS NOT NULL THEN ef END AS factor_effect,
       CASE WHEN c0 + c1 IS NOT NULL THEN et END AS tariff_effect, CASE WHEN c0 + c1 IS NOT NULL THEN eu END AS uplift_effect,
       CASE WHEN c0 + c1 IS NOT NULL THEN eb END AS benefits_effect
FROM pairs"""

COST_RANGE_SQL = cost_detail_sql("TRUE", with_snapshot=True) + f""",
leads AS (
  SELECT snapshot_on, farm_name, task_id, month, total,
         CAST(date_diff('month', date_trunc('month', snapshot_on), month) AS INT) AS lead_months
  FROM detail
),
settling AS (
  SELECT m.month, min(s.snapshot_on) AS settled_on
  FROM months m JOIN (SELECT DISTINCT snapshot_on FROM weekly_volume) s ON s.snapshot_on > last_day(m.month) GROUP BY ALL
),
ratios AS (
  SELECT p.farm_name, p.task_id, p.lead_months, f.total / p.total AS ratio
  FROM leads p JOIN settling s ON s.month = p.month
  JOIN leads f ON f.farm_name = p.farm_name AND f.task_id = p.task_id AND f.month = p.month AND f.snapshot_on = s.settled_on
  WHERE p.total > 0 AND f.total IS NOT NULL
),
quantiles AS (
  SELECT farm_name, task_id, lead_months, count(*) AS plans, quantile_cont(ratio, 0.1) AS low, quantile_cont(ratio, 0.9) AS high
  FROM ratios GROUP BY ALL
)
SELECT l.farm_name, l.task_id, l.month, l.lead_months, coalesce(q.plans, 0) AS plans, l.total,
       l.total * q.low AS low_total, l.total * q.high AS high_total
FROM leads l LEFT JOIN quantiles q USING (farm_name, task_id, lead_months)
WHERE l.snapshot_on = {LATEST_VOLUME_SNAPSHOT} AND l.lead_months >= 0"""
