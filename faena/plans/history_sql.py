"""Reference SQL (DuckDB dialect) for the jobs over every snapshot."""

from __future__ import annotations

from faena.plans.cost_plan_sql import ALLOCATION_HISTORY_SQL, COST_HISTORY_BACKFILL_SQL, week_sql

VOLUME_REVISION_MERGE_SQL = f"""WITH v AS (
  SELECT snapshot_on, farm_name, concept, {week_sql('week_label')} AS week, volume
  FROM weekly_volume
),
s AS (
  SELECT snapshot_on, farm_name, concept, week, sum(volume) AS volume
  FROM v WHERE week IS NOT NULL GROUP BY ALL
),
l AS (SELECT farm_name, concept, week, max(snapshot_on) AS snapshot_on FROM s GROUP BY ALL)
SELECT s.farm_name, s.concept, s.week, s.snapshot_on, s.volume
FROM s JOIN l ON l.farm_name = s.farm_name AND l.concept = s.concept AND l.week = s.week
             AND l.snapshot_on = s.snapshot_on"""

__all__ = ["ALLOCATION_HISTORY_SQL", "COST_HISTORY_BACKFILL_SQL", "VOLUME_REVISION_MERGE_SQL"]
