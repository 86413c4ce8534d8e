"""Approximate nearest neighbours by inner product, from stable projections and kd-trees.

A projection onto a few Gaussian directions keeps distances in law: the squared projected distance
of two vectors over their squared true distance follows a chi-square law. So neighbours are looked up
in the projected space, where a kd-tree works, and verified on the original vectors in order of
projected distance. The search stops once the law says that a still closer vector would have shown
up by now. One more coordinate gives all vectors equal length, which turns the largest inner
product into the smallest distance.

Upper levels of the tree deal the vectors into leaves of bounded size, one task each. A query first
searches its own leaf; what it finds there rules out most of the others by the same test.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glucoframe.llm.common import read, store

DIRECTIONS = 8  # even, for the closed form of the chi-square law
LEAF_ROWS = 16_384
TASK_QUERIES = 8_192
SAMPLE_ROWS = 20_000
FOUND = "query_id long, vec_id long, score double"


def chi_square(x: np.ndarray) -> np.ndarray:
    """Distribution function of the chi-square law with ``DIRECTIONS`` degrees of freedom."""
    half, term, total = x / 2, np.ones_like(x), np.zeros_like(x)
    for i in range(1, DIRECTIONS // 2 + 1):
        total += term
        term = term * half / i
    return 1 - np.exp(-half) * total


class KdTree:
    """A complete binary tree of median cuts; nodes are numbered as in a heap."""

    def __init__(self, points: np.ndarray, depth: int) -> None:
        self.axis, self.cut = np.zeros(1 << depth, int), np.zeros(1 << depth)
        groups = [points]
        for node in range(1, 1 << depth):
            rows = groups[node - 1]
            if len(rows):
                self.axis[node] = axis = int(np.argmax(np.ptp(rows, axis=0)))
                self.cut[node] = np.median(rows[:, axis])
            right = rows[:, self.axis[node]] > self.cut[node]
            groups += [rows[~right], rows[right]]
            groups[node - 1] = rows[:0]
        self.depth = depth

    def leaf(self, points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), int)
        for _ in range(self.depth):
            node = 2 * node + (points[np.arange(len(points)), self.axis[node]] > self.cut[node])
        return node - (1 << self.depth)


def box_distance(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distances from each point to each box."""
    return (np.maximum(0, np.maximum(low - points[:, None], points[:, None] - high)) ** 2).sum(axis=2)


def search_leaf(points: pd.DataFrame, queries: pd.DataFrame, k: int, longest: float, confidence: float) -> pd.DataFrame:
    """The ``k`` best of ``points`` (vec_id, vector, projected) for each query; queries also bring
    the score that a vector must reach."""
    if not len(points) or not len(queries):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    ids, vectors = points["vec_id"].to_numpy(), np.stack(points["vector"]).astype(float)
    projected = np.stack(points["projected"])
    leaf = KdTree(projected, max(0, int(np.log2(len(points) / 256 + 1)))).leaf(projected)
    order = np.argsort(leaf, kind="stable")
    ids, vectors, projected = ids[order], vectors[order], projected[order]
    begin = np.flatnonzero(np.diff(leaf[order], prepend=-1))
    end = np.append(begin[1:], len(ids))
    low, high = np.minimum.reduceat(projected, begin), np.maximum.reduceat(projected, begin)
    found = []
    for query_id, query, at, least in zip(queries["query_id"], queries["vector"], queries["projected"], queries["least"]):
        query = np.asarray(query, dtype=float)
        reach = box_distance(np.asarray(at)[None], low, high)[0]
        best_ids, best = np.zeros(0, np.int64), np.zeros(0)
        for box in np.argsort(reach, kind="stable"):
            # Squared distance of the worst result so far; nothing beyond it matters.
            within = longest**2 + query @ query - 2 * least
            if reach[box] > 0 and (within <= 0 or chi_square(reach[box] / within) > confidence):
                break
            rows = slice(begin[box], end[box])
            near = np.flatnonzero((vectors[rows] @ query >= least - 1e-9) & (ids[rows] != query_id)) + begin[box]
            if len(near):
                # Row sums give equal vectors equal scores, which a matrix product doesn't promise.
                best_ids = np.append(best_ids, ids[near])
                best = np.append(best, (vectors[near] * query).sum(axis=1))
                top = np.lexsort((best_ids, -best))[:k]
                best_ids, best = best_ids[top], best[top]
                if len(best) == k:
                    least = max(least, best[-1])
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": best_ids, "score": best}))
    return pd.concat(found)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, confidence: float = 0.9, seed: int = 42) -> DataFrame:
    """For each query the ``k`` vectors found with the largest inner product.

    Both inputs hold vec_id and embedding. Output: query_id, rank (from 1), vec_id and score,
    computed in double precision; ties go to the smaller vec_id, and a query never finds its own
    vec_id. Repeated rows count once. ``confidence`` is the probability at which the chi-square test stops a search. Vectors that
    are NULL, zero or hold NULL or non-finite numbers take no part, nor do those of another length
    than most. Only cuts of the tree are fitted to a sample, of at most ``SAMPLE_ROWS`` vectors.
    """
    def usable(rows: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        return rows.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(
            finite & F.exists("embedding", lambda x: x != 0)).distinct()
    points = usable(vectors)
    length = points.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if not length:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    points, queries = (rows.where(F.size("vector") == length["n"]) for rows in (points, usable(queries)))
    # Of equal vectors only the first k + 1 can be in an answer.
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    points = points.withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy")

    squares = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    n, longest = points.agg(F.count("*"), F.sqrt(F.max(squares))).first()
    directions = np.random.default_rng(seed).standard_normal((length["n"] + 1, DIRECTIONS))

    def project(vector: pd.Series, fill: bool) -> np.ndarray:
        rows = np.stack(vector).astype(float)
        rest = np.sqrt(np.maximum(0, longest**2 - (rows**2).sum(axis=1))) if fill else np.zeros(len(rows))
        return np.column_stack([rows, rest]) @ directions

    sample = points.orderBy(F.xxhash64(F.lit(seed), "vec_id")).limit(SAMPLE_ROWS).select("vector").toPandas()["vector"]
    tree = KdTree(project(sample, True), max(0, int(np.ceil(np.log2(n / LEAF_ROWS)))))

    def place(fill: bool):
        def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    at = project(batch["vector"], fill)
                    yield batch.assign(projected=list(at), leaf=tree.leaf(at))
        return placed
    columns = "vec_id long, vector array<double>, projected array<double>, leaf long"
    points = store(points.mapInPandas(place(True), columns))
    queries = store(queries.mapInPandas(place(False), columns).withColumnRenamed("vec_id", "query_id"))

    def search(asked: DataFrame) -> DataFrame:
        """Search the leaf that each row of ``asked`` names, a bounded number of queries to a task.

        A leaf is copied only as often as its own queries need tasks.
        """
        asked = store(asked)
        parts = asked.groupBy("leaf").agg(F.ceil(F.count("*") / TASK_QUERIES).alias("parts"))
        asked = asked.join(parts, "leaf").withColumn("part", F.pmod(F.xxhash64("query_id"), "parts")).drop("parts")
        held = points.join(parts, "leaf").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")
        return held.groupBy("leaf", "part").cogroup(asked.groupBy("leaf", "part")).applyInPandas(
            lambda p, q: search_leaf(p, q, k, longest, confidence), FOUND)

    first = store(search(queries.withColumn("least", F.lit(float("-inf")))))
    reached = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("worst"))
    edges = [f(F.col("projected")[i]).alias(f"{name}_{i}") for name, f in (("low", F.min), ("high", F.max)) for i in range(DIRECTIONS)]
    boxes = points.groupBy("leaf").agg(*edges).toPandas()
    low, high = (boxes[[f"{name}_{i}" for i in range(DIRECTIONS)]].to_numpy() for name in ("low", "high"))
    leaves = boxes["leaf"].to_numpy()

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Send queries on to the other leaves that the test doesn't rule out."""
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = batch.iloc[start:start + 256]
                at = np.stack(rows["projected"])
                within = longest**2 + np.array([np.dot(v, v) for v in rows["vector"]]) - 2 * rows["least"].to_numpy()
                reach = box_distance(at, low, high)
                with np.errstate(invalid="ignore"):
                    open_ = (reach == 0) | (chi_square(reach / np.maximum(within, 1e-300)[:, None]) <= confidence)
                query, leaf = np.nonzero(open_ & (leaves != rows["leaf"].to_numpy()[:, None]))
                yield rows.iloc[query].assign(leaf=leaves[leaf])
    known = queries.join(reached, "query_id", "left").select(
        "query_id", "vector", "projected", "leaf", F.when(F.col("n") >= k, F.col("worst")).otherwise(float("-inf")).alias("least"))
    rest = search(known.mapInPandas(spread, known.schema))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return first.unionAll(rest).select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, searched among all."""
    vectors = read(spark, tables_dir, "embeddings", "vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
