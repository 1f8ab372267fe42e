"""Reference SQL (DuckDB dialect) for the cost plan and its reports.

Each constant states, over the raw input tables registered as views under
their own names, what one job returns.  The tests run these statements in
DuckDB and compare their rows with the Spark jobs' rows.
"""

from __future__ import annotations


def week_sql(col: str) -> str:
    """Day-first week label to DATE, NULL when unreadable."""
    return (f"CASE WHEN regexp_full_match(trim({col}), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime(trim({col}), '%d/%m/%Y') AS DATE) END")


def month_sql(col: str) -> str:
    """``YYYY-MM`` label to the DATE of its first day, NULL when unreadable."""
    return (f"CASE WHEN regexp_full_match(trim({col}), '[0-9]{{4}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime(trim({col}) || '-01', '%Y-%m-%d') AS DATE) END")


def decimal_sql(col: str) -> str:
    """Plain dot decimal text to DOUBLE, NULL otherwise."""
    return (f"CASE WHEN regexp_full_match(trim({col}), '[+-]?[0-9]+([.][0-9]+)?') "
            f"THEN CAST(trim({col}) AS DOUBLE) END")


def fold_sql(col: str) -> str:
    """Folded farm key: accents stripped, outer white space removed."""
    return f"regexp_replace(strip_accents({col}), '^\\s+|\\s+$', '', 'g')"


LATEST_VOLUME_SNAPSHOT = "(SELECT max(snapshot_on) FROM weekly_volume)"

# Shared pieces of the cost plan: calendar, months, allocation, rates, uplift.
CALENDAR_CTES = f"""
cal_raw AS (
  SELECT {week_sql('week_label')} AS week, {month_sql('month_label')} AS month, weight
  FROM week_weights
),
cal AS (
  SELECT week, month, sum(weight) AS weight FROM cal_raw
  WHERE week IS NOT NULL AND month IS NOT NULL GROUP BY week, month
),
months AS (SELECT DISTINCT month FROM cal_raw WHERE month IS NOT NULL),
month_weight AS (
  SELECT m.month, coalesce(sum(c.weight), 0) AS month_weight
  FROM months m LEFT JOIN cal c ON c.month = m.month GROUP BY m.month
)"""

RATE_CTES = """
rate_variants AS (
  SELECT DISTINCT farm_name, task_id, task_name, factor, tariff, uplift_group, benefit_rate
  FROM task_rates
),
rates AS (
  SELECT farm_name, task_id,
         CASE WHEN count(*) = 1 THEN min(factor) END AS factor,
         CASE WHEN count(*) = 1 THEN min(tariff) END AS tariff,
         CASE WHEN count(*) = 1 THEN min(uplift_group) END AS uplift_group,
         CASE WHEN count(*) = 1 THEN min(benefit_rate) END AS benefit_rate,
         count(*) = 1 AS rate_found
  FROM rate_variants GROUP BY farm_name, task_id
)"""

UPLIFT_CTES = f"""
uplift_raw AS (
  SELECT uplift_group, {month_sql('month_label')} AS month, {decimal_sql('uplift_rate')} AS rate
  FROM pay_uplift
),
uplift AS (
  SELECT uplift_group, month,
         CASE WHEN count(*) FILTER (WHERE rate IS NULL) = 0 AND count(DISTINCT rate) = 1
              THEN max(rate) END AS uplift_rate
  FROM uplift_raw WHERE month IS NOT NULL GROUP BY uplift_group, month
)"""


def _volume_cte(snapshot_filter: str, with_snapshot: bool) -> str:
    snap = "snapshot_on, " if with_snapshot else ""
    return f"""
vol AS (
  SELECT {snap}farm_name, concept, volume, {week_sql('week_label')} AS week
  FROM weekly_volume WHERE {snapshot_filter}
)"""


def cost_detail_sql(snapshot_filter: str = f"snapshot_on = {LATEST_VOLUME_SNAPSHOT}",
                    with_snapshot: bool = False, task_filter: str = "TRUE", volumes: str = "") -> str:
    """CTE chain ending in ``detail``: the cost plan with its rate values.

    ``volumes`` is a CTE ``vol`` that takes the place of the raw volume rows.
    """
    s = "snapshot_on, " if with_snapshot else ""
    sj = "AND a.snapshot_on = r.snapshot_on " if with_snapshot else ""
    return f"""WITH {volumes or _volume_cte(snapshot_filter, with_snapshot)},
{CALENDAR_CTES},
{RATE_CTES},
{UPLIFT_CTES},
alloc AS (
  SELECT {s}farm_name, concept, c.month, sum(v.volume * c.weight) AS allocated
  FROM vol v JOIN cal c ON c.week = v.week GROUP BY ALL
),
tasks AS (
  SELECT task_id, task_name, basis, concept FROM task_catalog
  WHERE priced AND basis IN ('volume', 'calendar') AND concept IS NOT NULL AND ({task_filter})
),
farm_tasks AS (
  SELECT DISTINCT {s}v.farm_name, v.concept, t.task_id, t.task_name, t.basis
  FROM vol v JOIN tasks t ON t.concept = v.concept
),
task_rows AS (SELECT ft.*, m.month FROM farm_tasks ft CROSS JOIN months m),
quantities AS (
  SELECT r.*, rt.factor, rt.tariff, rt.uplift_group, rt.benefit_rate,
         coalesce(rt.rate_found, FALSE) AS rate_found,
         CASE WHEN r.basis = 'volume' THEN rt.factor * coalesce(a.allocated, 0)
              ELSE coalesce(rt.factor, 0) * mw.month_weight END AS quantity
  FROM task_rows r
  LEFT JOIN alloc a ON a.farm_name = r.farm_name AND a.concept = r.concept
                   AND a.month = r.month {sj}
  LEFT JOIN month_weight mw ON mw.month = r.month
  LEFT JOIN rates rt ON rt.farm_name = r.farm_name AND rt.task_id = r.task_id
),
based AS (
  SELECT q.*, u.uplift_rate, q.quantity * q.tariff AS base
  FROM quantities q LEFT JOIN uplift u
    ON u.uplift_group IS NOT DISTINCT FROM q.uplift_group AND u.month = q.month
),
uplifted AS (SELECT *, base * uplift_rate AS uplift FROM based),
benefited AS (SELECT *, (base + uplift) * benefit_rate AS benefits FROM uplifted),
detail AS (SELECT *, base + uplift + benefits AS total FROM benefited)
"""


COSTS = "farm_name, task_id, month, task_name, quantity, base, uplift, benefits, total"

LABOUR_COST_PLAN_SQL = cost_detail_sql() + f"SELECT {COSTS} FROM detail"
BOX_LABOUR_COST_SQL = cost_detail_sql(task_filter="task_id = 100001") + f"SELECT {COSTS} FROM detail"
CUT_LABOUR_COST_SQL = (cost_detail_sql(task_filter="task_id BETWEEN 100002 AND 100005")
                       + f"SELECT {COSTS} FROM detail")
CALENDAR_LABOUR_COST_SQL = (cost_detail_sql(task_filter="task_id IN (100006, 100023)")
                            + f"SELECT {COSTS} FROM detail")
SPLIT_BY_TASK_SQL = cost_detail_sql(task_filter="task_id = 100006") + f"SELECT {COSTS} FROM detail"
BASE_COST_SQL = (cost_detail_sql() + "SELECT farm_name, task_id, month, quantity, tariff, "
                 "uplift_group, base FROM detail")
UPLIFT_COST_SQL = cost_detail_sql() + "SELECT farm_name, task_id, month, base, uplift FROM detail"
BENEFITS_COST_SQL = cost_detail_sql() + "SELECT farm_name, task_id, month, benefits FROM detail"
TOTAL_COST_SQL = cost_detail_sql() + "SELECT farm_name, task_id, month, total FROM detail"
COST_PREVIEW_SQL = cost_detail_sql() + f"SELECT {COSTS} FROM detail ORDER BY farm_name, task_id, month LIMIT 20"

COST_BY_FARM_YEAR_SQL = cost_detail_sql() + """
SELECT farm_name, task_id, CAST(year(month) AS INTEGER) AS year,
       coalesce(sum(quantity), 0) AS quantity, coalesce(sum(total), 0) AS total,
       count(*) AS months, count(*) FILTER (WHERE total IS NULL) AS null_months
FROM detail GROUP BY ALL"""

TASK_MONTH_TOTALS_SQL = cost_detail_sql() + """
SELECT task_id, month, coalesce(sum(base), 0) AS base, coalesce(sum(total), 0) AS total,
       count(DISTINCT farm_name) AS farms, count(*) FILTER (WHERE total IS NULL) AS null_farms
FROM detail GROUP BY ALL"""

FARM_MONTH_TOTALS_SQL = cost_detail_sql() + """
SELECT farm_name, month, coalesce(sum(base), 0) AS base, coalesce(sum(total), 0) AS total,
       count(*) AS tasks, count(*) FILTER (WHERE total IS NULL) AS null_tasks
FROM detail GROUP BY ALL"""

COST_GAP_REPORT_SQL = cost_detail_sql() + """
SELECT farm_name, task_id, month,
       basis = 'volume' AND factor IS NULL AS no_factor,
       tariff IS NULL AS no_tariff,
       uplift_rate IS NULL OR NOT rate_found AS no_uplift,
       benefit_rate IS NULL AS no_benefit_rate
FROM detail WHERE total IS NULL"""

_TWO_LATEST = ("snapshot_on IN (SELECT DISTINCT snapshot_on FROM weekly_volume "
               "ORDER BY snapshot_on DESC LIMIT 2)")
SNAPSHOT_COST_DELTA_SQL = cost_detail_sql(_TWO_LATEST, with_snapshot=True) + """,
pick AS (
  SELECT max(snapshot_on) AS b,
         coalesce(max(snapshot_on) FILTER (WHERE snapshot_on < (SELECT max(snapshot_on) FROM vol)),
                  max(snapshot_on)) AS a
  FROM vol
)
SELECT farm_name, task_id, month,
       max(total) FILTER (WHERE snapshot_on = (SELECT a FROM pick)) AS total_a,
       max(total) FILTER (WHERE snapshot_on = (SELECT b FROM pick)) AS total_b,
       max(total) FILTER (WHERE snapshot_on = (SELECT b FROM pick))
         - max(total) FILTER (WHERE snapshot_on = (SELECT a FROM pick)) AS delta,
       bool_or(snapshot_on = (SELECT a FROM pick)) AS in_a,
       bool_or(snapshot_on = (SELECT b FROM pick)) AS in_b
FROM detail GROUP BY farm_name, task_id, month"""

COST_HISTORY_BACKFILL_SQL = cost_detail_sql("TRUE", with_snapshot=True) + f"""
SELECT snapshot_on, {COSTS} FROM detail"""

VOLUME_QUANTITY_SQL = cost_detail_sql().replace(
    "WHERE priced AND basis IN ('volume', 'calendar')", "WHERE basis IN ('volume')") + """
SELECT farm_name, task_id, month, factor, quantity FROM detail"""

CALENDAR_QUANTITY_SQL = cost_detail_sql().replace(
    "WHERE priced AND basis IN ('volume', 'calendar')", "WHERE basis IN ('calendar')") + """
SELECT farm_name, task_id, month, factor, quantity FROM detail"""

CALENDAR_ALLOCATION_SQL = f"""WITH {_volume_cte(f"snapshot_on = {LATEST_VOLUME_SNAPSHOT}", False)},
{CALENDAR_CTES},
alloc AS (
  SELECT farm_name, concept, c.month, sum(v.volume * c.weight) AS allocated
  FROM vol v JOIN cal c ON c.week = v.week GROUP BY ALL
),
keys AS (SELECT DISTINCT farm_name, concept FROM vol)
SELECT k.farm_name, k.concept, m.month, coalesce(a.allocated, 0) AS allocated
FROM keys k CROSS JOIN months m
LEFT JOIN alloc a ON a.farm_name = k.farm_name AND a.concept = k.concept AND a.month = m.month"""

ALLOCATION_HISTORY_SQL = f"""WITH {_volume_cte("TRUE", True)},
{CALENDAR_CTES},
alloc AS (
  SELECT snapshot_on, farm_name, concept, c.month, sum(v.volume * c.weight) AS allocated
  FROM vol v JOIN cal c ON c.week = v.week GROUP BY ALL
),
keys AS (SELECT DISTINCT snapshot_on, farm_name, concept FROM vol)
SELECT k.snapshot_on, k.farm_name, k.concept, m.month, coalesce(a.allocated, 0) AS allocated
FROM keys k CROSS JOIN months m
LEFT JOIN alloc a ON a.snapshot_on = k.snapshot_on AND a.farm_name = k.farm_name
                 AND a.concept = k.concept AND a.month = m.month"""

MONTHLY_ROLLUP_SQL = f"""WITH {_volume_cte(f"snapshot_on = {LATEST_VOLUME_SNAPSHOT}", False)},
sums AS (
  SELECT farm_name, concept, CAST(date_trunc('month', week) AS DATE) AS month, sum(volume) AS v
  FROM vol WHERE week IS NOT NULL GROUP BY ALL
),
spans AS (
  SELECT farm_name, concept, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM sums GROUP BY farm_name, concept
)
SELECT s.farm_name, s.concept, s.month, coalesce(x.v, 0) AS volume
FROM spans s LEFT JOIN sums x ON x.farm_name = s.farm_name AND x.concept = s.concept AND x.month = s.month"""

# The plan's totals pivoted to one column per month label; DuckDB orders the
# pivoted columns by value, which for YYYY-MM labels is calendar order.
COST_SHEET_SQL = cost_detail_sql() + """,
sheet AS (
  SELECT farm_name, task_id, task_name, strftime(month, '%Y-%m') AS period, total FROM detail
)
SELECT * FROM (PIVOT sheet ON period USING sum(total) GROUP BY farm_name, task_id, task_name)"""
