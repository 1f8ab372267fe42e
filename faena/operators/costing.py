"""Task quantities and their price.

Tasks are rows of the task catalog, so adding a task needs no code and the
number of joins does not grow with the number of tasks.  For every priced
task, every farm with rows of the task's concept and every calendar month:

* volume task:   quantity = factor x allocated volume of the concept
                 (a NULL factor gives NULL);
* calendar task: quantity = factor x all calendar weight of the month
                 (a NULL factor counts as 0);
* base     = quantity x tariff
* uplift   = base x uplift rate of the farm's group and the month
* benefits = (base + uplift) x benefit rate
* total    = base + uplift + benefits

NULLs propagate: a missing rate makes the cost unknown rather than zero,
and the validation operators explain why.  Rates are looked up by exact
farm name and task; a pair with conflicting rate rows has NULL rates.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faena.operators.allocation import allocated_sums, farm_concepts, weekly_totals
from faena.operators.cleaning import (
    calendar_months, calendar_weights, month_weight_totals, rates_clean, uplift_rates_clean,
)
from faena.operators.dims import with_each
from faena.session import materialize

COST_COLUMNS = ["farm_name", "task_id", "month", "task_name",
                "quantity", "base", "uplift", "benefits", "total"]
COST_KEYS = ["farm_name", "task_id", "month"]


def select_tasks(task_catalog: DataFrame, bases: Iterable[str] = ("volume", "calendar"),
                 priced_only: bool = True, task_ids: Iterable[int] | None = None) -> DataFrame:
    """Catalog tasks driven by a concept, optionally only priced ones or given ids."""
    tasks = task_catalog.where(F.col("basis").isin(list(bases)) & F.col("concept").isNotNull())
    if priced_only:
        tasks = tasks.where(F.col("priced"))
    if task_ids is not None:
        tasks = tasks.where(F.col("task_id").isin([int(t) for t in task_ids]))
    return tasks.select("task_id", F.col("task_name").alias("catalog_task_name"), "basis", "concept")


def task_quantities(volume_rows: DataFrame, week_weights: DataFrame, task_rates: DataFrame,
                    tasks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Monthly quantity of each task for each farm with rows of its concept.

    ``tasks`` comes from :func:`select_tasks`.  Returns ``by``, the cost keys,
    the task's catalog name and basis, the farm's rate values and
    ``allocated``, ``month_weight`` and ``quantity``.
    """
    return weekly_task_quantities(materialize(weekly_totals(volume_rows, by)), week_weights,
                                  task_rates, tasks, by)


def weekly_task_quantities(weekly: DataFrame, week_weights: DataFrame, task_rates: DataFrame,
                           tasks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """:func:`task_quantities` from volume already summed per farm, concept and week.

    ``weekly`` has the columns of :func:`faena.operators.allocation.weekly_totals`.
    """
    rates = (rates_clean(task_rates).withColumn("rate_found", ~F.col("conflicting"))
             .drop("conflicting", "rows", "task_name"))
    rows = task_work(weekly, week_weights, tasks, by).join(rates, ["farm_name", "task_id"], "left")
    return rows.select(*by, "farm_name", "task_id", "month", "catalog_task_name", "basis",
                       "concept", "factor", "tariff", "uplift_group", "benefit_rate",
                       F.coalesce("rate_found", F.lit(False)).alias("rate_found"),
                       "allocated", "month_weight", quantity().alias("quantity"))


def task_work(weekly: DataFrame, week_weights: DataFrame, tasks: DataFrame,
              by: Sequence[str] = ()) -> DataFrame:
    """What drives each task, before any rate: ``allocated`` volume and ``month_weight``.

    One row per task, farm with rows of its concept and calendar month.  The
    months of a farm and concept are joined as one row and spread afterwards,
    so the rows of all months are never shuffled.
    """
    farm_tasks = farm_concepts(weekly, by).join(tasks, "concept")
    sums = (allocated_sums(weekly, calendar_weights(week_weights), by).groupBy(*by, "farm_name", "concept")
            .agg(F.map_from_entries(F.collect_list(F.struct("month", "allocated"))).alias("_allocated")))
    rows = with_each(farm_tasks.join(sums, [*by, "farm_name", "concept"], "left"), calendar_months(week_weights), "month")
    return (rows.withColumn("allocated", F.coalesce(F.try_element_at("_allocated", "month"), F.lit(0.0))).drop("_allocated")
            .join(month_weight_totals(week_weights), "month", "left"))


def quantity() -> Column:
    """Quantity of a task from its ``factor`` and what drives it."""
    return (F.when(F.col("basis") == "volume", F.col("factor") * F.col("allocated"))
            .when(F.col("basis") == "calendar",
                  F.coalesce("factor", F.lit(0.0)) * F.col("month_weight")))


def price(quantities: DataFrame, pay_uplift: DataFrame) -> DataFrame:
    """Add ``uplift_rate``, ``base``, ``uplift``, ``benefits`` and ``total``.

    The uplift rate is looked up by group and month; a NULL group matches
    the NULL group's rates.
    """
    rates = uplift_rates_clean(pay_uplift).select(
        F.col("uplift_group").alias("_group"), F.col("month").alias("_month"), "uplift_rate")
    joined = quantities.join(
        rates,
        F.col("uplift_group").eqNullSafe(F.col("_group")) & (F.col("month") == F.col("_month")),
        "left").drop("_group", "_month")
    base = F.col("quantity") * F.col("tariff")
    uplift = F.col("base") * F.col("uplift_rate")
    benefits = (F.col("base") + F.col("uplift")) * F.col("benefit_rate")
    total = F.col("base") + F.col("uplift") + F.col("benefits")
    return (joined.withColumn("base", base).withColumn("uplift", uplift)
            .withColumn("benefits", benefits).withColumn("total", total))


def labour_costs(volume_rows: DataFrame, week_weights: DataFrame, task_rates: DataFrame,
                 pay_uplift: DataFrame, task_catalog: DataFrame, by: Sequence[str] = (),
                 task_ids: Iterable[int] | None = None, detail: bool = False) -> DataFrame:
    """Monthly labour cost of every priced task for every farm of the rows.

    With ``detail`` the rate values and intermediate amounts are kept.
    """
    return weekly_labour_costs(materialize(weekly_totals(volume_rows, by)), week_weights,
                               task_rates, pay_uplift, task_catalog, by, task_ids, detail)


def weekly_labour_costs(weekly: DataFrame, week_weights: DataFrame, task_rates: DataFrame,
                        pay_uplift: DataFrame, task_catalog: DataFrame, by: Sequence[str] = (),
                        task_ids: Iterable[int] | None = None, detail: bool = False) -> DataFrame:
    """:func:`labour_costs` from volume already summed per farm, concept and week."""
    tasks = select_tasks(task_catalog, task_ids=task_ids)
    priced = price(weekly_task_quantities(weekly, week_weights, task_rates, tasks, by), pay_uplift)
    priced = priced.withColumnRenamed("catalog_task_name", "task_name")
    if detail:
        return priced
    return priced.select(*by, *COST_COLUMNS)
