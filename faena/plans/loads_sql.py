"""Reference SQL (DuckDB dialect) for the snapshot loads."""

from __future__ import annotations

from faena.plans.cost_plan_sql import LATEST_VOLUME_SNAPSHOT, fold_sql, week_sql

VOLUME_SNAPSHOT_LOAD_SQL = f"""SELECT farm_name, concept, {week_sql('week_label')} AS week,
       sum(volume) AS volume, count(*) AS rows
FROM weekly_volume
WHERE snapshot_on = {LATEST_VOLUME_SNAPSHOT} AND {week_sql('week_label')} IS NOT NULL
GROUP BY ALL"""

SKU_SNAPSHOT_LOAD_SQL = f"""SELECT {fold_sql('farm_name')} AS farm_name, sku,
       {week_sql('week_label')} AS week, sum(units) AS units, count(*) AS rows
FROM sku_weekly
WHERE snapshot_on = (SELECT max(snapshot_on) FROM sku_weekly)
  AND {week_sql('week_label')} IS NOT NULL
GROUP BY ALL"""

# The raw rows of the latest volume snapshot, all columns.
SNAPSHOT_SCAN_SQL = """SELECT * FROM weekly_volume
WHERE snapshot_on = (SELECT max(snapshot_on) FROM weekly_volume)"""
