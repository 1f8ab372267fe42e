"""Reference SQL (DuckDB dialect) for suggested roster farms."""

from __future__ import annotations

from faena.plans.cost_plan_sql import fold_sql

FARM_NAME_SUGGESTIONS_SQL = f"""WITH names AS (
  SELECT {fold_sql('farm_name')} AS name, count(*) AS rows
  FROM (SELECT farm_name FROM weekly_volume UNION ALL SELECT farm_name FROM sku_weekly UNION ALL SELECT farm_name FROM task_rates)
  WHERE farm_name IS NOT NULL GROUP BY ALL
),
pairs AS (
  SELECT n.name, n.rows, r.farm_id, r.farm_name, r.position, levenshtein(lower(n.name), lower(r.farm_name)) AS distance
  FROM names n CROSS JOIN farm_roster r WHERE n.name NOT IN (SELECT farm_name FROM farm_roster)
)
SELECT name, CAST(row_number() OVER (PARTITION BY name ORDER BY distance, position, farm_id) AS INT) AS rank,
       farm_id AS suggested_farm_id, farm_name AS suggested_name, CAST(distance AS INT) AS distance, rows
FROM pairs QUALIFY rank <= 3"""
