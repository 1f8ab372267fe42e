"""Small bounded dimensions and complete grids.

Reports need every farm for every month, or every type for every farm and
week.  Those axes (calendar months, a snapshot's weeks, product types) are
bounded by the planning horizon or the product range, not by the volume of
facts.  Each axis is gathered into one sorted array by a scalar subquery,
and the array is exploded next to the rows that need it: a complete grid
pairs every farm with every period, but never fact rows with each other.

Joins to lookup tables (calendar, rates, catalog) carry no broadcast hint,
except for the readings of typed names and labels.
Spark broadcasts a side only when its estimated size is under
``spark.sql.autoBroadcastJoinThreshold``, adaptive execution re-checks that
decision against the measured size at run time, and a larger side falls
back to a sort-merge join.

``ordinal`` numbers rows in a global order without a window over the
whole table, which would run in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faena.session import ensure_checkpoint_dir


def axis(values: DataFrame, name: str) -> DataFrame:
    """One row holding the sorted distinct values of column ``name`` as an array."""
    return values.agg(F.sort_array(F.collect_set(name)).alias(f"_{name}s"))


def axis_by(values: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Per key, the sorted distinct values of column ``name`` as an array."""
    return values.groupBy(*keys).agg(
        F.sort_array(F.collect_set(name)).alias(f"_{name}s"))


def axis_array(values: DataFrame, name: str) -> Column:
    """Scalar subquery: the sorted distinct values of column ``name`` as one array."""
    return axis(values, name).scalar()


def with_each(df: DataFrame, values: DataFrame, name: str) -> DataFrame:
    """Every row of ``df`` once for each distinct value of ``values.name``."""
    return df.select(*df.columns, F.explode(axis_array(values, name)).alias(name))


def with_each_by(df: DataFrame, values: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Every row of ``df`` once for each value of ``name`` sharing its ``keys``."""
    per_key = axis_by(values, keys, name)
    return (df.join(per_key, keys, "inner")
            .select(*df.columns, F.explode(f"_{name}s").alias(name)))


def readings(rows: DataFrame, name: str, read: Callable[[str], Column], into: str) -> DataFrame:
    """``(name, into)``: every distinct value of column ``name`` beside what ``read`` makes of it.

    Names and labels as typed are far fewer than the rows that carry them, but
    reading one takes several regular expressions.  The table is broadcast: an
    aggregate of facts looks as large as the facts while the join is planned.
    A copy of the value is read, because Spark would move a filter on what is
    read from the grouping column itself back to the rows.
    """
    values = rows.select(name).distinct().groupBy(name).agg(F.any_value(name).alias("_typed"))
    return F.broadcast(values.select(name, read("_typed").alias(into)))


def ordinal(df: DataFrame, order: Sequence[str], name: str = "rank") -> DataFrame:
    """``df`` with a 1-based ``name`` numbering its rows in the order of ``order``.

    The order columns must identify a row (ties are numbered arbitrarily).
    A window ordered over the whole table would run in a single task, so
    the rows are range-partitioned on the order instead, numbered inside
    each range, and shifted by the row count of all earlier ranges; only one
    count per range ever meets in one place.  The ranged rows are
    checkpointed to the shared checkpoint folder so that the numbering and
    the counts read the same partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cols = list(order)
    ranged = (df.repartitionByRange(*cols)
              .withColumn("_range", F.spark_partition_id())
              .checkpoint())
    numbered = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range").orderBy(*cols)))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_range").agg(F.count("*").alias("_n"))
               .select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")))
    return (numbered.join(offsets, "_range")
            .select(*df.columns, (F.col("_offset") + F.col("_local")).cast("bigint").alias(name)))
