"""Reference SQL (DuckDB dialect) for levelled weekly work."""

from __future__ import annotations

from faena.plans.cost_plan_sql import week_sql

LEVELLED_WEEK_PLAN_SQL = f"""WITH RECURSIVE v AS (
  SELECT snapshot_on, farm_name, concept, CAST(date_trunc('week', {week_sql('week_label')}) AS DATE) AS week, volume
  FROM weekly_volume
),
sums AS (
  SELECT snapshot_on, farm_name, concept, week, coalesce(sum(volume), 0) AS planned
  FROM v WHERE week >= snapshot_on GROUP BY ALL
),
ends AS (SELECT snapshot_on, max(week) AS last FROM sums GROUP BY ALL),
days AS (
  SELECT snapshot_on, last, unnest(generate_series(snapshot_on, last, INTERVAL 1 DAY))::DATE AS week FROM ends
),
cells AS (
  SELECT f.snapshot_on, f.farm_name, f.concept, d.week
  FROM (SELECT DISTINCT snapshot_on, farm_name, concept FROM sums) f JOIN days d USING (snapshot_on)
  WHERE isodow(d.week) = 1
),
filled AS (
  SELECT c.*, coalesce(s.planned, 0) AS planned,
         greatest(0, 1.2 * avg(coalesce(s.planned, 0)) OVER (PARTITION BY c.snapshot_on, c.farm_name, c.concept)) AS capacity,
         row_number() OVER (PARTITION BY c.snapshot_on, c.farm_name, c.concept ORDER BY c.week DESC) AS k
  FROM cells c LEFT JOIN sums s USING (snapshot_on, farm_name, concept, week)
),
passed AS (
  SELECT *, greatest(0, planned - capacity) AS moved_earlier, least(planned, capacity) AS levelled FROM filled WHERE k = 1
  UNION ALL
  SELECT f.*, f.planned + p.moved_earlier - least(f.planned + p.moved_earlier, f.capacity), least(f.planned + p.moved_earlier, f.capacity)
  FROM passed p JOIN filled f
    ON f.snapshot_on = p.snapshot_on AND f.farm_name = p.farm_name AND f.concept = p.concept AND f.k = p.k + 1
)
SELECT snapshot_on, farm_name, concept, week, planned, capacity, levelled, moved_earlier FROM passed"""
