"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled and laid end to end, and the row of words is cut into blocks
of equal size. The mix is a sequence of slots, one block each. Sources own stretches of a cumulative
axis as long as the number of blocks they give, and slot ``i`` takes the axis position
``i * step mod n`` where ``step`` is the number next to ``n`` / golden ratio that shares no factor
with ``n``. These golden-ratio points spread each source evenly over the mix, at any scale, and
visit every position once, so each source gives exactly the words it should. A position's
offset in its source's stretch is its rank there and names the block; past the last block a source
begins again.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glucoframe.llm.common import n_words, read, store

WEIGHTS = (3, 1, 2)
BLOCK_WORDS = 256
GOLDEN = (5 ** 0.5 - 1) / 2
# Documents in one bucket of the shuffled order of a source, on average.
BUCKET_DOCUMENTS = 5_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Sources in code-point order, NULL last, take the weights in turn and share ``share`` times all
    words. No source gives more than ``most`` times its words; what it can't give is shared out
    again among the others by weight. There is one row per source, so numbering them takes one task.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    sizes = store(sizes.select("source", "source_size", weight.alias("weight"), (most * F.col("source_size")).alias("limit")))
    total = share * (sizes.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0  # words for each unit of weight
    while True:
        full = F.col("limit") <= level * F.col("weight")
        free, taken = sizes.agg(F.sum(F.when(~full, F.col("weight"))), F.sum(F.when(full, F.col("limit")))).first()
        raised = (total - (taken or 0)) / free if free else level
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return sizes.select("source", "source_size", F.least("limit", level * F.col("weight")).alias("target"))


def golden_step(n: int) -> int:
    """The number nearest below ``n`` / golden ratio without a common factor with ``n``."""
    step = max(1, int(n * GOLDEN))
    while gcd(step, n) > 1:
        step -= 1
    return step


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0,
                block_words: int = BLOCK_WORDS, seed: int = 42) -> DataFrame:
    """Plan a mix of documents (doc_id, text, source).

    One row per document: doc_id, size (words), source, source_size, target (words its source
    should give), taken (words of this document in the mix, repeats counted), uses (times the mix
    begins it) and pieces, an array of (slot_no, from_word, n_words) that says where in the mix
    its words stand. NULL and empty texts have no words and no pieces; a NULL source is a source.
    The plan depends on the documents and ``seed`` alone, so reruns agree.
    """
    docs = documents.select("doc_id", "source", n_words(F.col("text")).alias("size"),
                            F.xxhash64(F.lit(seed), "doc_id").alias("place"))
    docs = store(docs)
    targets = source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)

    # Stretches of the cumulative axis, in blocks. A pass over a source takes n_blocks of them.
    words = F.round("target").cast("long")
    n_blocks = F.ceil(F.col("source_size") / block_words)
    passes = F.floor(words / F.greatest("source_size", F.lit(1)))
    targets = targets.withColumns({"words": words, "n_blocks": n_blocks, "passes": passes})
    targets = targets.withColumn("last_words", F.col("words") - F.col("passes") * F.col("source_size"))
    slots = F.col("passes") * F.col("n_blocks") + F.ceil(F.col("last_words") / block_words)
    axis = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    targets = store(targets.withColumn("slots", slots).withColumn("begin", F.coalesce(F.sum("slots").over(axis), F.lit(0))))
    n_slots = max(1, targets.agg(F.sum("slots")).first()[0] or 0)
    slot_of = pow(golden_step(n_slots), -1, n_slots)  # from an axis position back to its slot

    # First word of each document in its source's shuffled order: buckets, then within buckets.
    n_buckets = max(1, docs.count() // BUCKET_DOCUMENTS)
    docs = docs.withColumn("bucket", F.floor((F.col("place") / 2.0**64 + 0.5) * n_buckets))
    buckets = docs.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    before = Window.unboundedPreceding, -1
    buckets = buckets.select(
        F.col("source").alias("b_source"), F.col("bucket").alias("b_bucket"),
        F.coalesce(F.sum("words").over(Window.partitionBy("source").orderBy("bucket").rowsBetween(*before)), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("source", "bucket").orderBy("place", "doc_id", "size").rowsBetween(*before)
    docs = docs.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    docs = docs.join(buckets, F.col("source").eqNullSafe(F.col("b_source")) & (F.col("bucket") == F.col("b_bucket")))
    targets = targets.withColumnRenamed("source", "t_source").drop("weight", "limit")
    docs = docs.join(targets, F.col("source").eqNullSafe(F.col("t_source")))
    docs = docs.withColumn("at", F.col("offset") + F.col("inside"))

    def pieces(block: Column) -> Column:
        """What each pass takes of the document's words in one block."""
        first = F.greatest(F.col("at"), block * block_words)
        end = F.least(F.col("at") + F.col("size"), (block + 1) * block_words)

        def piece(turn: Column) -> Column:
            rank = F.col("begin") + turn * F.col("n_blocks") + block
            stop = F.when(turn < F.col("passes"), end).otherwise(F.least(end, F.col("last_words")))
            slot = (rank.cast("decimal(19,0)") * F.lit(slot_of).cast("decimal(19,0)")) % F.lit(n_slots).cast("decimal(19,0)")
            return F.struct(slot.cast("long").alias("slot_no"), (first - F.col("at")).alias("from_word"), (stop - first).alias("n_words"))
        return F.transform(F.sequence(F.lit(0).cast("long"), F.col("passes")), piece)

    blocks = F.sequence(F.floor(F.col("at") / block_words), F.floor((F.col("at") + F.col("size") - 1) / block_words))
    taken = F.when(F.col("size") > 0, F.filter(F.flatten(F.transform(blocks, pieces)), lambda p: p["n_words"] > 0))
    taken = F.coalesce(taken, F.array().cast("array<struct<slot_no:bigint,from_word:bigint,n_words:bigint>>"))
    uses = F.col("passes") + (F.col("at") < F.col("last_words")).cast("long")
    return docs.select("doc_id", "size", "source", "source_size", "target", uses.alias("uses"), taken.alias("pieces")).withColumn(
        "taken", F.aggregate("pieces", F.lit(0).cast("long"), lambda a, p: a + p["n_words"]))


def repeat_by_mix(documents: DataFrame) -> DataFrame:
    """Documents as often as the mix begins them, all columns unchanged. Rows without an id stay once."""
    uses = mix_sources(documents).groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("uses").alias("times")).hint("merge")
    rows = documents.select(F.col("doc_id").alias("own_id"), F.struct(*[documents[f"`{c}`"] for c in documents.columns]).alias("row"))
    rows = rows.join(uses, F.col("own_id") == F.col("mixed_id"), "left")
    times = F.coalesce("times", F.lit(1)).cast("int")
    return rows.select("row", F.explode(F.array_repeat(F.lit(0), times))).select("row.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    return mix_sources(read(spark, tables_dir, "documents", "doc_id", "text", "source"))
