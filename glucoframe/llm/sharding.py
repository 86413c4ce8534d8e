"""Sharding by extendible hashing.

Documents are hashed, and a shard is the set of documents whose hashes share some leading bits. A
directory holds the size of every bucket of hash prefixes: a bucket above the byte limit splits on
the next bit, the others stay as they are. So shards follow the data's sizes, adding documents
splits only the shards that grow too large, and a document's shard needs nothing but its hash and
the directory.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glucoframe.llm.common import read, store

HASH_BITS = 64
# Bits by which the directory looks ahead at once, so that few passes over the hashes are needed.
AHEAD = 5
# Copies of one document that one task deals into shards, when they are too many for a single one.
TASK_COPIES = 100_000


def prefix(hashed: Column, bits: int | Column, of: int = HASH_BITS) -> Column:
    """The leading ``bits`` of a hash of ``of`` bits, as a number."""
    shift = F.lit(of) - bits
    return F.when(shift >= 64, F.lit(0).cast("long")).otherwise(
        F.call_function("shiftrightunsigned", hashed, shift.cast("int")))


def document_hash(documents: DataFrame) -> Column:
    """Only rows that are equal in doc_id and text share a hash on purpose."""
    return F.xxhash64(documents["doc_id"], documents["text"])


def build_directory(hashes: DataFrame, max_bytes: int) -> list[tuple[int, DataFrame]]:
    """Directory levels for rows of (hash, n_bytes): pairs of a number of leading bits and a table
    (leaf, shard_id, n_tasks) by that many bits. Later levels hold the leaves that an earlier one
    found too large. ``n_tasks`` is 0 but for copies of one document that exceed the limit together.
    """
    total = hashes.agg(F.sum("n_bytes")).first()[0] or 0
    base, bits = 0, min(HASH_BITS, max(0, ceil(log2(max(1, total / max_bytes)))) + AHEAD)
    levels, rest = [], hashes
    while True:
        leaves = store(rest.groupBy(prefix(F.col("hash"), bits).alias("leaf")).agg(
            F.sum("n_bytes").alias("bytes"), F.count("*").alias("n"),
            (F.min("hash") == F.max("hash")).alias("single")))
        # Every bucket on the path from the level above down to each leaf.
        path = leaves.select("leaf", "bytes", "n", "single", F.explode(F.sequence(F.lit(base), F.lit(bits))).alias("depth"))
        path = path.withColumn("bucket", prefix(F.col("leaf"), F.col("depth"), of=bits))
        sizes = path.groupBy("depth", "bucket").agg(F.sum("bytes").alias("bucket_bytes"))
        path = path.join(sizes, ["depth", "bucket"])
        # The shallowest bucket that fits is the shard; a single document is never cut.
        fits = (F.col("bucket_bytes") <= max_bytes) | (F.col("single") & (F.col("depth") == bits))
        found = path.groupBy("leaf").agg(
            F.min(F.when(fits, F.col("depth"))).alias("depth"), F.first("bytes").alias("bytes"), F.first("n").alias("n"))
        found = store(found.select(
            "leaf", F.concat_ws("-", "depth", F.hex(prefix(F.col("leaf"), F.col("depth"), of=bits))).alias("shard_id"),
            F.when((F.col("bytes") > max_bytes) & (F.col("n") > 1), F.ceil(F.col("n") / TASK_COPIES))
             .otherwise(0).alias("n_tasks"), F.col("depth").isNull().alias("open")))
        levels.append((bits, found.where("not open").select("leaf", "shard_id", "n_tasks")))
        too_large = found.where("open").select("leaf")
        if bits == HASH_BITS or too_large.isEmpty():
            return levels
        rest = (rest.withColumn("leaf", prefix(F.col("hash"), bits)).join(too_large, "leaf", "left_semi")
                .select("hash", "n_bytes"))
        base, bits = bits, min(HASH_BITS, bits + AHEAD)


def assign_shards(documents: DataFrame, max_bytes: int = 64 << 20) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 bytes of text) and ``shard_id`` to documents (doc_id, text, ...).

    Texts of one shard add up to at most ``max_bytes``, but for a document that is longer by
    itself and so gets its own shard. NULL and empty texts take 0 bytes. Repeated rows share a
    shard while they fit one, and fill several beyond. Input columns of the two new names are replaced.
    """
    documents = documents.drop("n_bytes", "shard_id")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    hashes = store(documents.select(document_hash(documents).alias("hash"), n_bytes.alias("n_bytes")))
    columns = [documents[f"`{c}`"] for c in documents.columns]
    rows = documents.select(F.struct(*columns).alias("row"), document_hash(documents).alias("hash"), n_bytes.alias("n_bytes"))
    shard, n_tasks = F.lit(None).cast("string"), F.lit(None).cast("long")
    for k, (bits, level) in enumerate(build_directory(hashes, max_bytes)):
        level = level.select(F.col("leaf").alias(f"leaf_{k}"), F.col("shard_id").alias(f"shard_{k}"), F.col("n_tasks").alias(f"tasks_{k}"))
        rows = rows.join(level, prefix(F.col("hash"), bits) == F.col(f"leaf_{k}"), "left")
        shard, n_tasks = F.coalesce(shard, F.col(f"shard_{k}")), F.coalesce(n_tasks, F.col(f"tasks_{k}"))
    rows = rows.select("row", "n_bytes", shard.alias("shard_id"), n_tasks.alias("n_tasks"))
    # Copies that exceed the limit are counted off, as many to a shard as fit.
    copies = rows.where("n_tasks > 0").withColumn("task", F.pmod(F.monotonically_increasing_id(), F.col("n_tasks")))
    place = F.row_number().over(Window.partitionBy("shard_id", "task").orderBy("n_bytes")) - 1
    fit = F.greatest(F.lit(1), F.floor(F.lit(max_bytes) / F.col("n_bytes")))
    copies = copies.withColumn("shard_id", F.concat_ws(".", "shard_id", "task", F.floor(place / fit)))
    return rows.where("n_tasks = 0").unionByName(copies.drop("task")).select("row.*", "n_bytes", "shard_id")


def write_shards(documents: DataFrame, path: str, max_bytes: int = 64 << 20) -> None:
    """Write documents as Parquet with one folder, and at most one file, for each shard."""
    assign_shards(documents, max_bytes).repartition("shard_id").write.partitionBy("shard_id").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document."""
    return assign_shards(read(spark, tables_dir, "documents", "doc_id", "text")).select("doc_id", "n_bytes", "shard_id")
