"""Likely roster farms for spellings that match none."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faena.functions import fold_name
from faena.session import materialize
from faena.sources import PlanInputs

#: Roster farms that share a block on average; a name is compared with the farms of one block and length at once.
BLOCK_FARMS = 4096


def unmatched_names(farm_roster: DataFrame, *tables: DataFrame) -> DataFrame:
    """``(name, rows)``: folded farm names that are not on the roster, with their rows in all ``tables``."""
    counts = reduce(DataFrame.unionByName, (t.where("farm_name is not null").groupBy("farm_name").agg(F.count("*").alias("n")) for t in tables))
    names = counts.groupBy(fold_name("farm_name").alias("name")).agg(F.sum("n").alias("rows"))
    # An anti join would be moved below the sums, where every single row would be folded.
    roster = farm_roster.select(F.col("farm_name").alias("name"), F.lit(True).alias("known"))
    return names.join(roster, "name", "left").where("known is null").drop("known")


def nearest_farms(names: DataFrame, farm_roster: DataFrame, k: int) -> DataFrame:
    """The ``k`` roster farms of least edit distance for each of ``names.name``: name, rank, farm and distance.

    Names that differ in length by more than d characters are more than d edits
    apart.  So each name is first compared with farms of about its length, and
    with others only until its k-th best distance is within the lengths seen.
    """
    blocks = 1 + farm_roster.count() // BLOCK_FARMS
    farms = materialize(
        farm_roster.select(F.char_length("farm_name").alias("length"), F.pmod(F.xxhash64("farm_id"), F.lit(blocks)).alias("block"),
                           F.struct(F.lower("farm_name").alias("text"), "position", "farm_id", "farm_name").alias("farm"))
        .groupBy("length", "block").agg(F.collect_list("farm").alias("farms")))
    longest = farms.agg(F.max("length")).first()[0]
    open_names = names.select("name", F.lower("name").alias("text"), F.char_length("name").alias("size"))
    farthest = max(longest or 0, open_names.agg(F.max("size")).first()[0] or 0)
    order = Window.partitionBy("name").orderBy("distance", "position", "farm_id")
    best = names.sparkSession.createDataFrame([], "name string, distance int, position int, farm_id long, farm_name string")
    reach = -1
    while reach < farthest:
        seen, reach = reach, max(4, 2 * reach)
        lengths = F.filter(F.sequence(F.col("size") - reach, F.col("size") + reach), lambda x: F.abs(x - F.col("size")) > seen)
        pairs = open_names.select("name", "text", F.explode(lengths).alias("length")).join(farms, "length")
        measured = F.transform("farms", lambda f: F.struct(
            F.levenshtein("text", f["text"]).alias("distance"), f["position"].alias("position"), f["farm_id"].alias("farm_id"), f["farm_name"].alias("farm_name")))
        found = pairs.select("name", F.explode(F.slice(F.array_sort(measured), 1, k)).alias("f")).select("name", "f.*")
        best = materialize(best.unionByName(found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("rank"))
        settled = best.groupBy("name").agg(F.count("*").alias("n"), F.max("distance").alias("worst")).where((F.col("n") == k) & (F.col("worst") <= reach))
        open_names = open_names.join(settled.select("name"), "name", "left_anti")
    return best.select("name", F.row_number().over(order).alias("rank"), "farm_id", "farm_name", "distance")


def farm_name_suggestions(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` likeliest roster farms for every folded farm name of the inputs that matches none.

    Case does not count.  ``rows`` tells how many input rows the name would lose.
    """
    i = PlanInputs(spark, tables_dir)
    names = materialize(unmatched_names(i.farm_roster, i.weekly_volume, i.sku_weekly, i.task_rates))
    return nearest_farms(names, i.farm_roster, k).join(names, "name").select(
        "name", "rank", F.col("farm_id").alias("suggested_farm_id"), F.col("farm_name").alias("suggested_name"), "distance", "rows")
