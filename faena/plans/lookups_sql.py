"""Reference SQL (DuckDB dialect) for the lookup, catalog and validation jobs."""

from __future__ import annotations

from faena.plans.cost_plan_sql import (
    CALENDAR_CTES, LATEST_VOLUME_SNAPSHOT, UPLIFT_CTES, decimal_sql, fold_sql, month_sql, week_sql,
)

_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"

CALENDAR_CLEAN_SQL = f"""WITH {CALENDAR_CTES}
SELECT week, month, weight, (SELECT count(*) FROM months) AS months_in_calendar
FROM cal WHERE weight <> 0"""

RATES_CLEAN_SQL = """WITH v AS (
  SELECT farm_name, task_id, task_name, factor, tariff, uplift_group, benefit_rate,
         count(*) AS copies
  FROM task_rates GROUP BY ALL
)
SELECT farm_name, task_id,
       CASE WHEN count(*) = 1 THEN min(task_name) END AS task_name,
       CASE WHEN count(*) = 1 THEN min(factor) END AS factor,
       CASE WHEN count(*) = 1 THEN min(tariff) END AS tariff,
       CASE WHEN count(*) = 1 THEN min(uplift_group) END AS uplift_group,
       CASE WHEN count(*) = 1 THEN min(benefit_rate) END AS benefit_rate,
       count(*) > 1 AS conflicting, sum(copies) AS rows
FROM v GROUP BY farm_name, task_id"""

UPLIFT_RATES_CLEAN_SQL = f"WITH {UPLIFT_CTES} SELECT uplift_group, month, uplift_rate FROM uplift"

SKU_TYPES_CLEAN_SQL = f"""WITH t AS (
  SELECT DISTINCT sku, coalesce({_TRIM.format(c='sku_type')}, 'nan') AS sku_type FROM sku_catalog
)
SELECT sku, sku_type, count(*) OVER (PARTITION BY sku) AS types FROM t"""

WEEK_LABEL_PARSE_SQL = f"""WITH labels AS (
  SELECT week_label FROM weekly_volume UNION SELECT week_label FROM sku_weekly
  UNION SELECT week_label FROM week_weights
),
parsed AS (SELECT week_label, {week_sql('week_label')} AS week FROM labels)
SELECT week_label, week, isodow(week) = 1 AS is_monday FROM parsed"""

FARM_NAME_CROSSWALK_SQL = f"""WITH spellings AS (
  SELECT DISTINCT farm_name AS raw_name, 'weekly_volume' AS src FROM weekly_volume
  UNION SELECT DISTINCT farm_name, 'sku_weekly' FROM sku_weekly
  UNION SELECT DISTINCT farm_name, 'task_rates' FROM task_rates
),
names AS (
  SELECT raw_name, CAST(count(DISTINCT src) AS INTEGER) AS sources
  FROM spellings WHERE raw_name IS NOT NULL GROUP BY raw_name
)
SELECT n.raw_name, {fold_sql('n.raw_name')} AS folded, r.farm_id AS roster_farm_id, n.sources
FROM names n LEFT JOIN farm_roster r ON r.farm_name = {fold_sql('n.raw_name')}"""

ROSTER_SORT_SQL = """SELECT farm_name, position, row_number() OVER (ORDER BY position) AS rank
FROM farm_roster"""

SNAPSHOT_CATALOG_SQL = """WITH a AS (
  SELECT 'weekly_volume' AS table_name, snapshot_on, count(*) AS rows,
         min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
  FROM weekly_volume GROUP BY snapshot_on
  UNION ALL
  SELECT 'sku_weekly', snapshot_on, count(*), min(loaded_at), max(loaded_at)
  FROM sku_weekly GROUP BY snapshot_on
)
SELECT table_name, snapshot_on, rows, first_loaded, last_loaded,
       snapshot_on = max(snapshot_on) OVER (PARTITION BY table_name) AS is_default
FROM a"""

VOLUME_DISTINCT_ROWS_SQL = """SELECT zone, farm_name, concept, week_label, volume, snapshot_on,
       loaded_at, count(*) AS copies
FROM weekly_volume GROUP BY ALL"""

_VOLUME_FLAGS = f"""cw AS (
  SELECT DISTINCT {week_sql('week_label')} AS week FROM week_weights
),
r AS (SELECT v.*, {week_sql('v.week_label')} AS week FROM weekly_volume v),
f AS (
  SELECT r.*,
         r.week IS NULL AS unreadable_week,
         r.week IS NOT NULL AND r.week NOT IN (SELECT week FROM cw WHERE week IS NOT NULL)
           AS week_not_in_calendar,
         coalesce(r.concept NOT IN ('CAJAS', 'CORTADOS', 'OTROS'), TRUE) AS unknown_concept
  FROM r
)"""

QUARANTINE_VOLUME_ROWS_SQL = f"""WITH {_VOLUME_FLAGS}
SELECT zone, farm_name, concept, week_label, volume, snapshot_on, loaded_at,
       'unreadable_week' AS reason FROM f WHERE unreadable_week
UNION ALL
SELECT zone, farm_name, concept, week_label, volume, snapshot_on, loaded_at,
       'week_not_in_calendar' FROM f WHERE week_not_in_calendar
UNION ALL
SELECT zone, farm_name, concept, week_label, volume, snapshot_on, loaded_at,
       'unknown_concept' FROM f WHERE unknown_concept"""


def _stack(source: str, key: str, rules: list[str]) -> str:
    parts = [f"SELECT {key}, '{r}' AS rule, count(*) FILTER (WHERE {r}) AS violations "
             f"FROM {source} GROUP BY {key}" for r in rules]
    return "\nUNION ALL\n".join(parts)


VALIDATE_VOLUME_ROWS_SQL = f"""WITH {_VOLUME_FLAGS},
g AS (
  SELECT *, volume IS NULL AS null_volume, coalesce(volume < 0, FALSE) AS negative_volume FROM f
),
reps AS (
  SELECT snapshot_on, count(*) AS c FROM weekly_volume
  GROUP BY zone, farm_name, concept, week_label, volume, snapshot_on, loaded_at
),
counted AS (
{_stack('g', 'snapshot_on', ['unreadable_week', 'week_not_in_calendar', 'unknown_concept', 'null_volume', 'negative_volume'])}
  UNION ALL
  SELECT snapshot_on, 'repeated_row', sum(c - 1) FROM reps GROUP BY snapshot_on
)
SELECT snapshot_on, rule, CAST(violations AS BIGINT) AS violations FROM counted WHERE violations > 0"""

VALIDATE_SKU_ROWS_SQL = f"""WITH types AS (
  SELECT DISTINCT sku, coalesce({_TRIM.format(c='sku_type')}, 'nan') AS sku_type FROM sku_catalog
),
per_sku AS (SELECT sku, count(*) AS types FROM types GROUP BY sku),
roster AS (SELECT DISTINCT farm_name FROM farm_roster),
f AS (
  SELECT s.snapshot_on,
         {week_sql('s.week_label')} IS NULL AS unreadable_week,
         s.sku IS NULL AS null_sku,
         s.sku IS NOT NULL AND p.sku IS NULL AND s.sku <> 'Exc-' AS unknown_sku,
         coalesce(p.types > 1, FALSE) AS ambiguous_sku,
         s.units IS NULL AS null_units,
         {fold_sql('s.farm_name')} NOT IN (SELECT farm_name FROM roster) AS off_roster_farm
  FROM sku_weekly s LEFT JOIN per_sku p ON p.sku = s.sku
),
reps AS (
  SELECT snapshot_on, count(*) AS c FROM sku_weekly
  GROUP BY farm_name, sku, week_label, units, snapshot_on, loaded_at
),
counted AS (
{_stack('f', 'snapshot_on', ['unreadable_week', 'null_sku', 'unknown_sku', 'ambiguous_sku', 'null_units', 'off_roster_farm'])}
  UNION ALL
  SELECT snapshot_on, 'repeated_row', sum(c - 1) FROM reps GROUP BY snapshot_on
)
SELECT snapshot_on, rule, CAST(violations AS BIGINT) AS violations FROM counted WHERE violations > 0"""

VALIDATE_RATES_SQL = f"""WITH vol AS (
  SELECT farm_name, concept FROM weekly_volume WHERE snapshot_on = {LATEST_VOLUME_SNAPSHOT}
),
tasks AS (SELECT task_id, concept FROM task_catalog WHERE priced AND concept IS NOT NULL),
demand AS (SELECT DISTINCT v.farm_name, t.task_id FROM vol v JOIN tasks t ON t.concept = v.concept),
rv AS (
  SELECT farm_name, task_id, task_name, factor, tariff, uplift_group, benefit_rate,
         count(*) AS copies
  FROM task_rates GROUP BY ALL
),
rc AS (
  SELECT farm_name, task_id, count(*) AS variants, sum(copies) AS rows, min(factor) AS factor,
         min(tariff) AS tariff, min(benefit_rate) AS benefit_rate, min(uplift_group) AS uplift_group
  FROM rv GROUP BY farm_name, task_id
),
pairs AS (SELECT farm_name, task_id FROM demand UNION SELECT farm_name, task_id FROM rc),
known AS (SELECT DISTINCT uplift_group FROM pay_uplift WHERE uplift_group IS NOT NULL),
j AS (
  SELECT p.farm_name, p.task_id, rc.variants, coalesce(rc.rows, 0) AS rows, rc.factor, rc.tariff,
         rc.benefit_rate, rc.uplift_group
  FROM pairs p LEFT JOIN rc ON rc.farm_name = p.farm_name AND rc.task_id = p.task_id
)
SELECT farm_name, task_id, 'missing_rate' AS rule, rows FROM j WHERE variants IS NULL
UNION ALL SELECT farm_name, task_id, 'conflicting_rate', rows FROM j WHERE variants > 1
UNION ALL SELECT farm_name, task_id, 'null_factor', rows FROM j WHERE variants = 1 AND factor IS NULL
UNION ALL SELECT farm_name, task_id, 'null_tariff', rows FROM j WHERE variants = 1 AND tariff IS NULL
UNION ALL SELECT farm_name, task_id, 'null_benefit_rate', rows FROM j
  WHERE variants = 1 AND benefit_rate IS NULL
UNION ALL SELECT farm_name, task_id, 'null_uplift_group', rows FROM j
  WHERE variants = 1 AND uplift_group IS NULL
UNION ALL SELECT farm_name, task_id, 'unknown_uplift_group', rows FROM j
  WHERE variants = 1 AND uplift_group IS NOT NULL
    AND uplift_group NOT IN (SELECT uplift_group FROM known)"""

VALIDATE_UPLIFT_SQL = f"""WITH r AS (
  SELECT uplift_group, {month_sql('month_label')} AS month, {decimal_sql('uplift_rate')} AS rate
  FROM pay_uplift
),
pp AS (
  SELECT uplift_group, month, count(*) FILTER (WHERE rate IS NULL) AS bad,
         count(*) FILTER (WHERE rate IS NOT NULL) AS readable, count(DISTINCT rate) AS vals,
         count(*) AS n
  FROM r GROUP BY ALL
),
months AS (
  SELECT DISTINCT {month_sql('month_label')} AS month FROM week_weights
),
groups AS (SELECT DISTINCT uplift_group FROM pay_uplift)
SELECT uplift_group, month, 'bad_rate' AS rule, bad AS rows FROM pp
  WHERE month IS NOT NULL AND bad > 0
UNION ALL SELECT uplift_group, month, 'conflicting_rate', readable FROM pp
  WHERE month IS NOT NULL AND vals > 1
UNION ALL SELECT uplift_group, month, 'bad_month', n FROM pp WHERE month IS NULL
UNION ALL SELECT g.uplift_group, m.month, 'missing_month', 0
  FROM groups g CROSS JOIN months m
  WHERE m.month IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM pp WHERE pp.uplift_group IS NOT DISTINCT FROM g.uplift_group
                       AND pp.month = m.month)"""

VALIDATE_CALENDAR_SQL = f"""WITH r AS (
  SELECT week_label, {_TRIM.format(c='month_label')} AS m, weight,
         {month_sql('month_label')} AS month
  FROM week_weights
),
cells AS (SELECT week_label, m, count(*) AS c FROM r GROUP BY week_label, m),
rep AS (SELECT week_label, max(c) AS mc FROM cells GROUP BY week_label),
pl AS (
  SELECT week_label, sum(weight) AS weight_total,
         count(*) FILTER (WHERE month IS NULL) AS bad_months,
         count(*) FILTER (WHERE weight < 0) AS neg
  FROM r GROUP BY week_label
),
j AS (
  SELECT pl.*, rep.mc, {week_sql('pl.week_label')} AS week
  FROM pl JOIN rep ON rep.week_label = pl.week_label
)
SELECT week_label, 'unreadable_week' AS rule, weight_total FROM j WHERE week IS NULL
UNION ALL SELECT week_label, 'unreadable_month', weight_total FROM j WHERE bad_months > 0
UNION ALL SELECT week_label, 'weight_sum', weight_total FROM j
  WHERE abs(coalesce(weight_total, 0) - 1) > 1e-9
UNION ALL SELECT week_label, 'repeated_cell', weight_total FROM j WHERE mc > 1
UNION ALL SELECT week_label, 'negative_weight', weight_total FROM j WHERE neg > 0"""

VALIDATE_SKU_CATALOG_SQL = f"""WITH p AS (
  SELECT sku, count(*) AS rows, count(DISTINCT {_TRIM.format(c='sku_type')}) AS types,
         count(*) FILTER (WHERE sku_type IS NULL) AS nulls,
         count(*) FILTER (WHERE sku_type <> {_TRIM.format(c='sku_type')}) AS padded
  FROM sku_catalog GROUP BY sku
)
SELECT sku, 'conflicting_type' AS rule, rows FROM p WHERE types > 1
UNION ALL SELECT sku, 'null_type', rows FROM p WHERE nulls > 0
UNION ALL SELECT sku, 'padded_type', rows FROM p WHERE padded > 0
UNION ALL SELECT sku, 'repeated_sku', rows FROM p WHERE rows > 1"""
