"""Exact token counts of a corpus for every context limit.

Documents are aggregated by encoded length.  From this histogram, suffix sums
tell for every length how many tokens remain if longer texts are cut there.
"""

from __future__ import annotations

import base64
from collections.abc import Callable

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faena.llm.words import slices
from faena.session import materialize

#: How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space on which the splitter would need too deep a stack.
LONG_SPACE = regex.compile(r"\p{White_Space}{10000,}")
#: Lengths that are summed up together before the sums of the lengths above are added.
SPAN = 1024


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def token_counter(ranks: dict[bytes, int]) -> Callable[[str], int]:
    """Function that counts the tokens of a text of any length.

    A long run of white space is one piece of its own, but for its last
    character, which can belong to the word that follows.
    """
    encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    whole = tiktoken.Encoding("piece", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})

    def count(text: str) -> int:
        total, done = 0, 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            total += len(encoding.encode_ordinary(text[done:run.start()])) + len(whole.encode_ordinary(text[run.start():end]))
            done = end
        return total + len(encoding.encode_ordinary(text[done:]))

    return count


def token_lengths(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``n_tokens`` of every text, of any length; null counts as empty and has none. No rows give none."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def measure(batches):
        count = token_counter(shared.value)
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([pa.array([count(text or "") for text in batch.column("text").to_pylist()], pa.int64())], ["n_tokens"])

    return docs.select("text").mapInArrow(measure, "n_tokens long")


def length_report(lengths: DataFrame) -> DataFrame:
    """What each context limit keeps, for every length that occurs in ``n_tokens``.

    Returns n_tokens (the limit), n_docs of that length, docs_over and
    tokens_over (documents and tokens of longer texts), docs_total,
    tokens_total, share_within (of documents no longer than the limit) and
    tokens_kept: all tokens if longer texts are cut at the limit.
    """
    histogram = materialize(lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs")))
    histogram = histogram.withColumn("span", F.expr(f"n_tokens div {SPAN}"))
    # Sums run within a span of lengths; the few spans are then summed up themselves.
    spans = histogram.groupBy("span").agg(F.sum("n_docs").alias("d"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("t"))
    above = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    zero = F.lit(0).cast("long")
    spans = spans.select("span", F.coalesce(F.sum("d").over(above), zero).alias("d"), F.coalesce(F.sum("t").over(above), zero).alias("t"),
                         F.sum("d").over(every).alias("docs_total"), F.sum("t").over(every).alias("tokens_total"))
    longer = Window.partitionBy("span").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    return (histogram.join(spans, "span").select(
        "n_tokens", "n_docs",
        (F.col("d") + F.coalesce(F.sum("n_docs").over(longer), zero)).alias("docs_over"),
        (F.col("t") + F.coalesce(F.sum(F.col("n_docs") * F.col("n_tokens")).over(longer), zero)).alias("tokens_over"),
        "docs_total", "tokens_total")
        .withColumn("share_within", 1 - F.col("docs_over") / F.col("docs_total"))
        .withColumn("tokens_kept", F.col("tokens_total") - F.col("tokens_over") + F.col("docs_over") * F.col("n_tokens")))
