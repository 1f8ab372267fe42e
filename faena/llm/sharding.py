"""Balanced shards by histogram sort, with built-in expressions only.

Rows are ordered by a hash of their text, and a shard is a range of that
order, so equal texts share a shard.  The ranges are found without moving any
row: exact bytes are counted between candidate boundaries, and the interval of
each boundary is refined until it is within tolerance.  Then every row is sent
to its shard once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faena.session import materialize

#: Candidate boundaries that one pass puts into each open interval, as a power of two.
PROBE_BITS = 10
#: Rows that are numbered together within a shard.
RUN_ROWS = 5_000


def _splitters(keys: DataFrame, quotas: list[float], tolerance: float) -> list[int]:
    """Boundaries so that the keys below the i-th one hold ``sum(quotas[:i + 1])`` bytes.

    ``keys`` has an unsigned 63-bit ``key`` and its ``bytes``.  Only the counts
    of at most ``len(quotas) * 2**PROBE_BITS`` intervals reach the driver.
    """
    targets = [sum(quotas[:k + 1]) for k in range(len(quotas) - 1)]
    low, below, shift = [0] * len(targets), [0] * len(targets), 63
    while shift > 0:
        step = min(PROBE_BITS, shift)
        open_at = sorted({a >> shift for a in low})
        counts = (keys.where(F.shiftright("key", shift).isin(open_at) if shift < 63 else F.lit(True))
                  .groupBy(F.shiftright("key", shift - step).alias("cell")).agg(F.sum("bytes").alias("bytes")).collect())
        counts = dict(map(tuple, counts))
        widest = 0
        for k, target in enumerate(targets):
            cell = (low[k] >> shift) << step
            end = cell + (1 << step) - 1
            while cell < end and below[k] + counts.get(cell, 0) <= target:
                below[k] += counts.get(cell, 0)
                cell += 1
            low[k] = cell << (shift - step)
            widest = max(widest, counts.get(cell, 0))
        shift -= step
        if widest <= tolerance:
            break
    return low


def assign_shards(docs: DataFrame, shards: int, *, tolerance: float = 0.01) -> DataFrame:
    """``docs`` with a ``shard`` (0 to ``shards`` - 1) of nearly equal bytes and a gapless ``slot`` in it.

    A row counts as the UTF-8 bytes of its ``text`` plus 8.  Rows of equal text
    share a shard.  A text whose copies hold more than ``tolerance`` of a
    shard is placed on its own, largest first, into the emptiest shard; there
    can be no more than ``shards / tolerance`` of those.  Ranges of the other
    texts fill up what is left, so shards differ by about ``tolerance``, unless
    the copies of one text alone exceed a shard.  A null text counts as empty.
    Existing columns named shard or slot are replaced.
    """
    docs = docs.drop("shard", "slot")
    key = F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 1)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    keys = materialize(docs.select(key.alias("key"), size.alias("bytes")).groupBy("key")
                       .agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n")))
    total, rows = keys.agg(F.coalesce(F.sum("bytes"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    allowed = max(1.0, tolerance * total / shards)
    held = [0] * shards
    placed: dict[int, int] = {}
    for k, b in keys.where(F.col("bytes") > allowed).select("key", "bytes").orderBy(F.desc("bytes"), "key").collect():
        placed[k] = held.index(min(held))
        held[placed[k]] += b
    light = keys.where(F.col("bytes") <= allowed)
    splitters = _splitters(light, _fill(held, total), allowed)

    shard = reduce(lambda a, b: a + b, [(F.col("_key") >= s).cast("int") for s in splitters], F.lit(0))
    if placed:
        heavy = F.create_map(*(F.lit(x) for pair in placed.items() for x in pair))
        shard = F.coalesce(F.try_element_at(heavy, F.col("_key")), shard)
    dealt = docs.withColumn("_key", key).withColumn("shard", shard)
    return _numbered(dealt, -(-rows // (shards * RUN_ROWS))).drop("_key")


def _fill(held: list[int], total: int) -> list[float]:
    """Bytes of other rows that each shard takes, so that all end up as equal as they can."""
    level, free = 0.0, total - sum(held)
    order = sorted(held)
    for k in range(1, len(order) + 1):
        level = (free + sum(order[:k])) / k
        if k == len(order) or level <= order[k]:
            break
    return [max(0.0, level - h) for h in held]


def _numbered(rows: DataFrame, runs: int) -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    Each shard is cut into ``runs`` runs, which are numbered apart and then
    moved up by the rows of the runs before them.
    """
    run = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(max(1, runs))).cast("int")
    rows = rows.withColumn("_run", run)
    starts = rows.groupBy("shard", "_run").agg(F.count("*").alias("_n"))
    starts = starts.withColumn("_start", F.sum("_n").over(Window.partitionBy("shard").orderBy("_run")) - F.col("_n"))
    place = F.row_number().over(Window.partitionBy("shard", "_run").orderBy("doc_id", "_key")) - 1
    return (rows.withColumn("_place", place).join(starts.drop("_n"), ["shard", "_run"])
            .withColumn("slot", (F.col("_start") + F.col("_place")).cast("long")).drop("_run", "_start", "_place"))


def unsigned_crc32(text: Column) -> Column:
    return F.crc32(F.encode(F.coalesce(text, F.lit("")), "UTF-8"))
