"""Reference SQL (DuckDB dialect) for the periods of unchanged planned volumes."""

from __future__ import annotations

from faena.plans.cost_plan_sql import week_sql

VOLUME_VALUE_PERIODS_SQL = f"""WITH s AS (
  SELECT farm_name, concept, {week_sql('week_label')} AS week, snapshot_on, sum(volume) AS volume
  FROM weekly_volume GROUP BY ALL
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY farm_name, concept, week ORDER BY snapshot_on)
            - row_number() OVER (PARTITION BY farm_name, concept, week, round(volume, 6) ORDER BY snapshot_on) AS island
  FROM s WHERE week IS NOT NULL
),
islands AS (
  SELECT farm_name, concept, week, min(snapshot_on) AS first_snapshot, max(snapshot_on) AS last_snapshot,
         count(*) AS snapshots, arg_min_null(volume, snapshot_on) AS volume
  FROM numbered GROUP BY farm_name, concept, week, island, round(volume, 6)
)
SELECT farm_name, concept, week,
       CAST(row_number() OVER (PARTITION BY farm_name, concept, week ORDER BY first_snapshot) AS INT) AS period,
       first_snapshot, last_snapshot, snapshots, volume
FROM islands"""
