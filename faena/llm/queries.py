"""The corpus operators applied to the tables of one folder.

Each function takes ``(spark, sf_dir)`` and covers every row and whole text of
``documents``.
"""

from __future__ import annotations

import os
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faena.llm import bpe, conversation_trie, decontamination, exact_dedup, ngram_model, pii, quality, search, sharding, token_counts, toxicity
from faena.llm.minhash import minhash_duplicates
from faena.llm.near_duplicates import near_duplicates


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _remainder(n: int):
    """Fold of a document: crc32 of its id as text, modulo ``n``; a null id counts as empty text."""
    return F.crc32(F.encode(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "UTF-8")) % n


def duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of equal texts, and the row of each that stays."""
    return exact_dedup.exact_duplicates(_table(spark, sf_dir, "documents"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much personal data each document holds, and where."""
    found = pii.find_personal_data(_table(spark, sf_dir, "documents").select("doc_id", "text"))

    def listed(*kinds: str):
        place = lambda kind: F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")))
        return F.array_join(F.concat(*map(place, kinds)), ",")

    return found.select(
        "doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in pii.KINDS),
        F.sha2(F.encode(listed(*pii.KINDS), "UTF-8"), 256).alias("base_sha256"),
        listed(*pii.KINDS, "private").alias("spans"), F.size("private").cast("long").alias("n_private"),
        sum((F.size(kind) for kind in (*pii.KINDS, "private")), F.lit(0)).cast("long").alias("n_spans"))


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of documents whose sets of four-word shingles are at least 85 % alike."""
    return near_duplicates(_table(spark, sf_dir, "documents"), width=4, percent=85)


def context_limits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every context limit keeps of the corpus, in byte-level tokens."""
    ranks = token_counts.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return token_counts.length_report(token_counts.token_lengths(_table(spark, sf_dir, "documents"), ranks))


def text_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned without one fold of three."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    chain = quality.fit_quality(docs, labels.where(_remainder(3) != 1))
    return quality.score_quality(docs, chain).select(
        "doc_id", (_remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """24 shards of nearly equal bytes; equal texts share one."""
    docs = _table(spark, sf_dir, "documents")
    docs = docs.select("doc_id", "text", (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8).alias("size"),
                       sharding.unsigned_crc32(F.col("text")).alias("text_crc32"))
    return sharding.assign_shards(docs, 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats windows of 13 words of benchmark items."""
    found = decontamination.find_contamination(
        _table(spark, sf_dir, "documents").select("doc_id", "text"), _table(spark, sf_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    longest = F.coalesce(F.array_max(F.transform("matches", lambda m: m["end"] - m["start"])), F.lit(0))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.encode(F.array_join(items, ","), "UTF-8"), 256).alias("items_sha256"), "contaminated",
                        longest.alias("longest_match"))


def text_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, learned without one fold of five."""
    docs, labels = _table(spark, sf_dir, "documents").select("doc_id", "text"), _table(spark, sf_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(_remainder(5) != 0))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), F.size("toxic_passages").cast("long").alias("n_passages"))


def encoded_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = bpe.encode_texts(_table(spark, sf_dir, "documents").select("doc_id", "text"), vocabulary).select("doc_id", "ids", "decoded")

    def digest(batches):
        for batch in batches:
            ids = batch.column("ids")
            flat, ends = memoryview(ids.flatten().to_numpy().astype("<u4").tobytes()), [0, *pc.cumulative_sum(ids.value_lengths()).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), ids.value_lengths().cast(pa.int64()),
                pa.array([sha256(flat[4 * a:4 * b]).hexdigest() for a, b in zip(ends, ends[1:])]),
                pa.array([sha256(text.encode()).hexdigest() for text in batch.column("decoded").to_pylist()])],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """log10 probability of every document under a model learned without one fold of seven."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text", (_remainder(7) != 2).alias("training"))
    return ngram_model.score_texts(docs).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by shared terms."""
    return search.rank_documents(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def conversation_prefixes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What conversations with common openings share, by beginning.

    Each conversation first takes over up to five turns of the one whose id ends
    its hundred, in place of its own, as chats that continue a common template do.
    """
    own = conversation_trie.turn_codes(_table(spark, sf_dir, "conversations"))
    opening = own.where("conv_id % 100 = 0").select(F.col("conv_id").alias("lead"), F.slice("path", 1, 5).alias("opening"))
    taken = (F.crc32(F.encode(F.col("conv_id").cast("string"), "UTF-8")) % 6).cast("int")
    rebuilt = own.join(opening, F.col("conv_id") - F.col("conv_id") % 100 == F.col("lead"), "left").select(
        "conv_id", F.concat(F.coalesce(F.slice("opening", 1, taken), F.slice("path", 1, 0)),
                            F.slice("path", taken + 1, F.size("path"))).alias("path"))
    return conversation_trie.prefix_nodes(rebuilt)


def minhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of documents whose sets of five-word shingles are at least 85 % alike, found by MinHash."""
    return minhash_duplicates(_table(spark, sf_dir, "documents"), width=5, percent=85)
