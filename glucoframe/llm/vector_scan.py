"""Exact search for the largest inner products, by a vector-approximation file.

Every vector is stored a second time with one byte per component, which names the cell the component
lies in. The cells alone bound each inner product from both sides, so a scan of the small file finds
the few vectors that could be among the best. Only these are then read in full, in order of their
bounds: the best-bounded ``k`` first, whose worst result tells which of the others are still open.

Both tables are dealt into blocks, and a task scans one block of cells for one block of queries.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glucoframe.llm.common import read, store

# A scan finds at least k candidates for each query and block, so blocks of cells grow with the root
# of their number, up to TASK_CELLS.
ROOT_ROWS = 64
TASK_CELLS = 1 << 24
TASK_QUERIES = 1 << 15
# Inner products that a task holds at once.
AT_ONCE = 1 << 21
# Larger numbers could make sums inexact.
LARGEST = 1 << 20


def cells(vectors: pd.Series) -> pd.DataFrame:
    """One byte per component, and the width of the vector's cells: a power of two."""
    found = []
    for vector in vectors:
        width = 1 << max(0, int(max(vector.max(), -1 - vector.min())).bit_length() - 7)
        found.append(((vector // width).astype(np.int8).tobytes(), width))
    return pd.DataFrame(found, columns=["cells", "width"])


def scan(points: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """For each query the ``points`` (vec_id, cells, width) whose bounds don't exclude them from the ``k`` best."""
    found = [pd.DataFrame({"query_id": [], "vec_id": [], "most": []})]
    if len(points) and len(queries):
        ids, width = points["vec_id"].to_numpy(), points["width"].to_numpy().astype(float)
        edges = np.frombuffer(b"".join(points["cells"]), np.int8).reshape(len(ids), -1) * width[:, None]
        step = max(1, AT_ONCE // len(ids))
        for start in range(0, len(queries), step):
            part = queries.iloc[start:start + step]
            asked, own = np.stack(part["vector"]).astype(float), part["query_id"].to_numpy()
            # A component lies between the lower edge of its cell and that edge plus the width less 1.
            at_edges = asked @ edges.T
            least = at_edges + np.outer(np.minimum(asked, 0).sum(axis=1), width - 1)
            most = at_edges + np.outer(np.maximum(asked, 0).sum(axis=1), width - 1)
            least[own[:, None] == ids] = most[own[:, None] == ids] = -np.inf
            enough = np.partition(least, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(part), -np.inf)
            query, point = np.nonzero((most >= enough[:, None]) & (most > -np.inf))
            found.append(pd.DataFrame({"query_id": own[query], "vec_id": ids[point], "most": most[query, point]}))
    return pd.concat(found)


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each query the ``k`` vectors with the largest inner product, exactly.

    Both inputs hold vec_id and vector, an array of whole numbers. Output: query_id, rank (from 1),
    vec_id and score. Ties go to the smaller vec_id, and a query never finds its own vec_id. Only
    vectors of the query's length are compared with it. Rows take no part if vec_id is NULL or the
    vector is NULL, empty, or holds a NULL or a number beyond ``LARGEST``. Of rows that repeat a vec_id the one
    with the largest vector counts.
    """
    def usable(rows: DataFrame) -> DataFrame:
        fits = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) <= LARGEST))
        rows = rows.where(fits & (F.size("vector") > 0) & F.col("vec_id").isNotNull())
        return rows.groupBy("vec_id").agg(F.max(F.col("vector").cast("array<int>")).alias("vector"))
    # Of equal vectors only the first k + 1 can be in an answer.
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    points = store(usable(vectors).withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy"))
    queries = store(usable(queries).withColumnRenamed("vec_id", "query_id"))
    n, n_cells = points.agg(F.count("*"), F.coalesce(F.sum(F.size("vector")), F.lit(0))).first()
    blocks = 1 + max(int(n**0.5) // ROOT_ROWS, n_cells // TASK_CELLS)
    query_blocks = 1 + queries.count() // TASK_QUERIES

    def dealt(rows: DataFrame, key: str, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """Rows in one of their own blocks, once for every block of the other side."""
        return rows.select("*", F.pmod(F.xxhash64(key), F.lit(n_own)).alias(own), F.explode(
            F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))).alias(other))
    quantised = points.select("vec_id", F.size("vector").alias("length"), F.pandas_udf(cells, "cells binary, width int")("vector").alias("c"))
    held = dealt(quantised.select("vec_id", "length", "c.*"), "vec_id", "block", blocks, "query_block", query_blocks)
    asked = dealt(queries.withColumn("length", F.size("vector")), "query_id", "query_block", query_blocks, "block", blocks)
    pair = ["length", "block", "query_block"]
    open_ = store(held.groupBy(*pair).cogroup(asked.groupBy(*pair)).applyInPandas(
        lambda p, q: scan(p, q, k), "query_id long, vec_id long, most double"))
    by_bound = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("most"), "vec_id"))
    open_ = open_.withColumn("place", by_bound)

    def scored(pairs: DataFrame) -> DataFrame:
        product = F.zip_with("vector", "asked", lambda a, b: a.cast("long") * b)
        return (pairs.join(points, "vec_id").join(queries.withColumnRenamed("vector", "asked"), "query_id")
                .select("query_id", "vec_id", F.aggregate(product, F.lit(0).cast("long"), lambda a, x: a + x).alias("score")))
    first = store(scored(open_.where(F.col("place") <= k)))
    reached = first.groupBy("query_id").agg(F.min("score").alias("worst"))
    rest = scored(open_.where(F.col("place") > k).join(reached, "query_id").where("most >= worst"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return first.unionAll(rest).select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def embedding_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 largest inner products of every fiftieth vector with all others, in steps of 1/256."""
    vectors = read(spark, tables_dir, "embeddings", "vec_id", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vectors = vectors.where(finite).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return largest_products(vectors, vectors.where("vec_id % 50 = 0"))
