"""Reference SQL (DuckDB dialect) for the quantiles of monthly costs."""

from __future__ import annotations

from faena.plans.cost_plan_sql import cost_detail_sql
from faena.plans.history_sql import VOLUME_REVISION_MERGE_SQL

# Quantiles of the costs themselves, put into their steps afterwards.
_STEP = "sign({0}) * 2 * pow(1.01 / 0.99, ceil(ln(abs({0})) / ln(1.01 / 0.99))) / (1.01 / 0.99 + 1)"

COST_QUANTILES_SQL = cost_detail_sql(volumes=f"vol AS ({VOLUME_REVISION_MERGE_SQL})") + f""",
ranked AS (
  SELECT task_id, CAST(year(month) AS INT) AS year, total,
         row_number() OVER (PARTITION BY task_id, year(month) ORDER BY total) AS r,
         count(*) OVER (PARTITION BY task_id, year(month)) AS costs
  FROM detail WHERE total != 0
),
picked AS (
  SELECT task_id, year, costs, min(total) FILTER (WHERE r * 100 >= costs * 10) AS a,
         min(total) FILTER (WHERE r * 100 >= costs * 50) AS b, min(total) FILTER (WHERE r * 100 >= costs * 90) AS c
  FROM ranked GROUP BY ALL
)
SELECT task_id, year, costs, {_STEP.format('a')} AS p10, {_STEP.format('b')} AS p50, {_STEP.format('c')} AS p90 FROM picked"""
