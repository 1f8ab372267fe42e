"""Reference SQL (DuckDB dialect) for the reviews of planned volumes."""

from __future__ import annotations

from faena.plans.cost_plan_sql import week_sql

FORECAST_ACCURACY_SQL = f"""WITH per_snapshot AS (
  SELECT farm_name, concept, {week_sql('week_label')} AS week, snapshot_on, sum(volume) AS v
  FROM weekly_volume WHERE volume IS NOT NULL GROUP BY ALL
),
actuals AS (
  SELECT farm_name, concept, week, arg_max(v, snapshot_on) AS actual
  FROM per_snapshot WHERE snapshot_on >= week + 7 GROUP BY ALL
)
SELECT p.farm_name, p.concept, CAST(date_diff('day', snapshot_on, week) // 7 AS INT) AS lead_weeks,
       count(*) AS plans, sum(v) AS planned, sum(actual) AS actual, sum(abs(v - actual)) AS abs_error,
       sum(abs(v - actual)) / nullif(sum(abs(actual)), 0) AS error_rate
FROM per_snapshot p JOIN actuals a USING (farm_name, concept, week)
WHERE snapshot_on <= week GROUP BY ALL"""

VOLUME_KEYING_ERRORS_SQL = """WITH typical AS (
  SELECT farm_name, concept, median(volume) AS typical FROM weekly_volume WHERE volume > 0 GROUP BY ALL
)
SELECT farm_name, concept, week_label, snapshot_on, loaded_at, volume, typical, volume / typical AS ratio
FROM weekly_volume JOIN typical USING (farm_name, concept) WHERE abs(volume) >= 100 * typical"""
