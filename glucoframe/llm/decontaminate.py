"""Benchmark decontamination by spaced seeds.

A spaced seed is a mask over neighbouring words that reads some positions and ignores the others,
so a replaced word under an ignored position doesn't hide a copied passage. Every position of
every document is hashed under each mask and looked up among the hashes of the benchmark. Around
each hit, document and benchmark item are compared word by word, which settles the match.

The benchmark's hashes are broadcast in blocks of a bounded number of words, so documents never
shuffle and a hit is verified in the task that found it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glucoframe.llm.common import read, without

# 1 reads a word, 0 ignores it.
MASKS = ("1110111", "11011011")
# Benchmark words whose hashes are broadcast at once; a larger benchmark takes several passes.
BLOCK_WORDS = 1_000_000


def word_hashes(text: Column) -> Column:
    """Hashes of a text's lower-cased words, punctuation ignored."""
    words = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def seed_hashes(words: str, at: str) -> Column:
    """One hash per mask of the words from position ``at``; NULL where the mask overruns the text."""
    def one(mask: str) -> Column:
        read_at = [F.get(F.col(words), F.col(at) + i) for i, bit in enumerate(mask) if bit == "1"]
        return F.when(F.col(at) + len(mask) <= F.size(words), F.xxhash64(F.lit(mask), *read_at))
    return F.array(*[one(m) for m in MASKS])


def find_leaks(documents: DataFrame, benchmark: DataFrame, window: int = 20, least: float = 0.75,
               block_words: int = BLOCK_WORDS) -> DataFrame:
    """Find passages of ``benchmark`` (item_id, text) in ``documents`` (doc_id, text).

    One row per (doc_id, item_id): n_matched (most equal words in a compared window), n_compared
    (its length) and word_no (place of the first such window in the document, from 0). A pair
    counts when at least ``least`` of the ``window`` words around a hit are equal; an item of
    fewer words is compared whole. Items shorter than the shortest mask match nothing, as do NULL
    and empty texts. Repeated documents or items with one id give one row.
    """
    span = min(len(m) for m in MASKS)
    docs = documents.select("doc_id", word_hashes(F.col("text")).alias("words")).where(F.size("words") >= span)
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("item_words")).where(F.size("item_words") >= span)
    total = items.agg(F.sum(F.size("item_words"))).first()[0] or 0
    n_blocks = max(1, -(-total // block_words))

    places = docs.select("doc_id", "words", F.explode(F.sequence(F.lit(0), F.size("words") - span)).alias("at"))
    seeds = places.select("doc_id", "words", "at", F.explode(seed_hashes("words", "at")).alias("seed"))

    def leaks(block: DataFrame) -> DataFrame:
        item_seeds = (block.select("item_id", "item_words", F.explode(F.sequence(F.lit(0), F.size("item_words") - span)).alias("item_at"))
                      .select("item_id", "item_at", F.explode(seed_hashes("item_words", "item_at")).alias("seed"))
                      .where("seed is not null").distinct())
        hits = seeds.join(F.broadcast(item_seeds), "seed").join(F.broadcast(block), "item_id")
        size = F.least(F.lit(window), F.size("item_words"))
        # The compared window is centred on the hit and kept within the item.
        begin = F.greatest(F.lit(0), F.least(F.col("item_at") + span // 2 - F.floor(size / 2).cast("int"), F.size("item_words") - size))
        hits = hits.select("doc_id", "item_id", "words", "item_words", size.alias("n_compared"), begin.alias("begin"),
                           (F.col("at") - F.col("item_at")).alias("shift"))
        equal = F.size(F.filter(F.sequence(F.col("begin"), F.col("begin") + F.col("n_compared") - 1),
                                lambda i: F.get(F.col("words"), F.col("shift") + i) == F.get(F.col("item_words"), i)))
        return hits.select("doc_id", "item_id", "n_compared", equal.alias("n_matched"),
                           F.greatest(F.lit(0), F.col("shift") + F.col("begin")).alias("word_no"))

    blocks = [leaks(items.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == b) if n_blocks > 1 else items)
              for b in range(n_blocks)]
    return (reduce(DataFrame.unionAll, blocks).where(F.col("n_matched") >= least * F.col("n_compared"))
            .groupBy("doc_id", "item_id")
            .agg(F.max("n_matched").alias("n_matched"), F.max("n_compared").alias("n_compared"), F.min("word_no").alias("word_no")))


def drop_leaking(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents without any benchmark passage, all columns unchanged. Documents without an id stay."""
    return without(documents, find_leaks(documents, benchmark).select("doc_id"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item it holds."""
    return find_leaks(read(spark, tables_dir, "documents", "doc_id", "text"),
                      read(spark, tables_dir, "benchmark", "item_id", "text"))
