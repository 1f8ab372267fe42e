"""Expected volumes beyond the last planned week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faena.functions import is_monday
from faena.operators.allocation import KEYS
from faena.plans.history import latest_weeks, snapshot_weeks
from faena.session import materialize
from faena.sources import PlanInputs

#: Weeks of a season, seasons that are looked back on, and weeks that are forecast.
YEAR, YEARS, AHEAD = 52, 3, 26


def forecast_from(known: DataFrame, by: list[str]) -> DataFrame:
    """Forecast for each of the ``AHEAD`` weeks after the date ``cutoff``, from rows up to that date.

    ``known`` has ``by``, among them ``cutoff``, and week and volume.  A forecast
    blends the level, which is the median of the last two years, and the season,
    the median of the same week in earlier years.  Each counts as far as it has
    been the better guess: a series that repeats itself every year is continued
    as it is, and one without a season stays at its level.
    """
    recent = F.col("week") > F.date_sub("cutoff", 7 * YEAR * (YEARS - 1))
    levels = known.groupBy(*by).agg(F.coalesce(F.median(F.when(recent, F.col("volume"))), F.median("volume")).alias("level"))
    before = known.select(*by, F.date_add("week", 7 * YEAR).alias("week"), F.col("volume").alias("before"))
    guesses = (known.where(recent).join(before, [*by, "week"], "left").join(levels, by)
               .groupBy(*by).agg(F.median(F.abs(F.col("volume") - F.col("before"))).alias("off_season"),
                                 F.median(F.abs(F.col("volume") - F.col("level"))).alias("off_level")))
    later = F.transform(F.sequence(F.lit(1), F.lit(YEARS)), lambda k: F.date_add("week", 7 * YEAR * k))
    seasons = (known.select(*by, "volume", F.explode(later).alias("week"))
               .where((F.col("week") > F.col("cutoff")) & (F.col("week") <= F.date_add("cutoff", 7 * AHEAD)))
               .groupBy(*by, "week").agg(F.median("volume").alias("season")))
    ahead = F.transform(F.sequence(F.lit(1), F.lit(AHEAD)), lambda k: F.date_add("cutoff", 7 * k))
    share = F.when(F.col("off_season") == 0, 1.0).otherwise(
        F.coalesce(F.expr("off_level * off_level / (off_level * off_level + off_season * off_season)"), F.lit(0.5)))
    blend = F.col("share") * F.col("season") + (1 - F.col("share")) * F.col("level")
    return (levels.join(guesses, by, "left").select(*by, "level", share.alias("share"), F.explode(ahead).alias("week"))
            .join(seasons, [*by, "week"], "left")
            .select(*by, "week", F.greatest(F.lit(0.0), F.coalesce(blend, F.col("level"))).alias("forecast")))


def seasonal_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly volume per farm and concept for the half year after the last known week, and for the half year before it.

    The second is a test: it rests on earlier weeks alone, and ``actual`` tells
    what became of them.
    """
    weeks = latest_weeks(snapshot_weeks(PlanInputs(spark, tables_dir).weekly_volume))
    known = materialize(weeks.where(F.col("volume").isNotNull() & is_monday("week")).select(*KEYS, "week", "volume"))
    last = known.agg(F.max("week")).first()[0] or dt.date(1970, 1, 5)
    split = last - dt.timedelta(weeks=AHEAD)
    tested = known.where(F.col("week") <= F.lit(split)).select(*KEYS).distinct()
    both = known.join(tested, KEYS).withColumn("cutoff", F.explode(F.array(F.lit(split), F.lit(last)))).where("week <= cutoff")
    return (forecast_from(both, [*KEYS, "cutoff"]).join(known, [*KEYS, "week"], "left")
            .select(*KEYS, "week", (F.col("cutoff") == F.lit(split)).alias("is_test"), F.col("volume").alias("actual"), "forecast"))
