"""Exact duplicates by naming blocks of text, with built-in expressions only.

A text is cut into blocks of fixed size.  Sorting the blocks gives each
distinct one an integer name: its hash, and its rank among the different
blocks that have that hash.  Adjacent names are paired and named the same way,
until a single name stands for the whole text.  The blocks themselves are
compared wherever names could clash, so only equal texts share a name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faena.session import materialize

BLOCK_BYTES = 4096
#: Parts into which the rows of one group of copies can be dealt.
GROUP_PARTS = 64


def _named(rows: DataFrame, content: Column, hash_bits: int) -> DataFrame:
    """Add ``name`` (h, r), which two rows share only if their ``content`` is equal.

    Blocks meet by hash.  The least and greatest one of each hash are
    pre-aggregated before the shuffle, so a block that very many texts share is
    never gathered in one task; where they differ, different blocks clash.
    """
    h = F.shiftrightunsigned(F.xxhash64(content), 64 - hash_bits)
    rows = rows.withColumns({"content": content, "h": h})
    clashes = (rows.groupBy("h").agg(F.min("content").alias("low"), F.max("content").alias("high"))
               .where("low != high").select("h"))
    clashes = materialize(clashes)
    if clashes.isEmpty():
        return rows.withColumn("name", F.struct("h", F.lit(0).alias("r"))).drop("h", "content")
    ranks = (rows.join(clashes, "h", "left_semi").select("h", "content").distinct()
             .withColumn("r", F.row_number().over(Window.partitionBy("h").orderBy("content")) - 1))
    return (rows.join(ranks, ["h", "content"], "left")
            .withColumn("name", F.struct("h", F.coalesce("r", F.lit(0)).alias("r"))).drop("h", "content", "r"))


def identify(docs: DataFrame, *, block_bytes: int = BLOCK_BYTES, hash_bits: int = 64) -> DataFrame:
    """doc_id, text_sha256, row and an ``identity`` that only equal texts share.

    ``row`` numbers the rows, so that repeated rows can be told apart.  The
    number of passes grows with the logarithm of the longest text.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                        F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("bytes"))
    blocks = texts.select(
        "row", "doc_id", F.sha2("bytes", 256).alias("sha"), "bytes",
        F.posexplode(F.expr(f"sequence(0, greatest(length(bytes) - 1, 0) div {block_bytes})")).alias("at", "k"))
    # Only a text's first block carries its id and digest.
    head = F.col("at") == 0
    size = F.expr(f"greatest(length(bytes) - 1, 0) div {block_bytes} + 1").cast("int")
    blocks = blocks.select("row", "at", size.alias("blocks"), F.when(head, F.col("doc_id")).alias("doc_id"),
                           F.when(head, F.unhex("sha")).alias("sha"),
                           F.substring("bytes", F.col("at") * block_bytes + 1, F.lit(block_bytes)).alias("block"))
    current = materialize(_named(blocks, F.col("block"), hash_bits).drop("block"))
    level, done = 0, []
    while True:
        done.append(current.where("blocks = 1").select(
            "row", "doc_id", F.lower(F.hex("sha")).alias("text_sha256"),
            F.struct(F.lit(level).alias("level"), "name").alias("identity")))
        if current.where("blocks > 1").isEmpty():
            break
        pairs = (current.where("blocks > 1").groupBy("row", F.expr("cast(at div 2 as int)").alias("at"))
                 .agg(F.expr("cast((max(blocks) + 1) div 2 as int)").alias("blocks"),
                      F.max("doc_id").alias("doc_id"), F.max("sha").alias("sha"),
                      F.struct(F.max(F.expr("if(at % 2 = 0, name, null)")).alias("left"),
                               F.max(F.expr("if(at % 2 = 1, name, null)")).alias("right")).alias("pair")))
        current = materialize(_named(pairs, F.col("pair"), hash_bits).drop("pair"))
        level += 1
    result = done[0]
    for part in done[1:]:
        result = result.union(part)
    return result


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Which row of each group of equal texts stays: the one with the largest doc_id.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    doc_id, keep_id, group_size, kept and text_sha256 for every row.  A null
    text counts as empty.  A null doc_id gives way to any other.  Of repeated
    rows with the same doc_id, exactly one stays.
    """
    # A group of very many copies is dealt to several tasks, each of which gets the group's result.
    rows = identify(docs).withColumn("part", F.pmod("row", F.lit(GROUP_PARTS)).cast("int"))
    parts = rows.groupBy("identity", "part").agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("n"))
    groups = (parts.groupBy("identity").agg(F.max("keep").alias("keep"), F.sum("n").alias("group_size"), F.collect_list("part").alias("parts"))
              .select("identity", "keep", "group_size", F.explode("parts").alias("part")))
    return rows.join(groups, ["identity", "part"]).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, in all its columns."""
    gone = exact_duplicates(docs).groupBy("doc_id", "text_sha256").agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")).where("not kept or rows > 1")
    gone = materialize(gone.select(F.col("doc_id").alias("gone_id"), F.unhex("text_sha256").alias("gone_sha"), "kept"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    sha = F.unhex(F.sha2(F.encode(F.coalesce("doc.text", F.lit("")), "UTF-8"), 256))
    found = rows.withColumn("sha", sha).join(
        gone, F.col("doc.doc_id").eqNullSafe(F.col("gone_id")) & (F.col("sha") == F.col("gone_sha")), "left")
    repeated = found.where("kept").groupBy("gone_id", "gone_sha").agg(F.first("doc").alias("doc"))
    return found.where("kept is null").select("doc.*").union(repeated.select("doc.*"))
