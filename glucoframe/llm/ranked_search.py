"""Ranked lexical search by bit-sliced Bloom signatures.

The signature of a document is a Bloom filter of its terms; a term that occurs 2, 4, 8 ... times is
also entered once for each of these counts. Documents of similar size share a block, which keeps
their filters bit by bit: a slice is the bitmap of the documents that have set one bit. The slices
of a query term, joined by AND, mark all documents that hold the term and perhaps a few more, and
sums of the marks weighted by the terms bound each document's score from above.

The best-bounded documents of a query are scored from their texts first. The worst of their best
scores tells which other documents are still open, and these are scored from their texts too.

Queries are worked on in blocks of bounded size, so that a block's terms can travel to every task.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glucoframe.llm.common import read, store

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII. In UTF-8 bytes the
# second constant lower-cases A to Z and turns the other ASCII characters into spaces.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
TO_TERMS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
# A term is entered once for each of these counts that it reaches in the document.
LEVELS = np.array([1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64])
# Odd factors, one for each hash function of the filters.
FACTORS = np.random.default_rng(42).integers(1 << 63, size=8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BITS_PER_ENTRY = 16
# Limits of a block of signatures, and of a block of queries in distinct terms of items.
BLOCK_BITS = 1 << 24
BLOCK_DOCUMENTS = 4096
BLOCK_TERMS = 50_000
# Distinct terms that a task remembers at once.
KNOWN_TERMS = 1 << 20

INDEX = "keys array<long>, sizes array<long>, slices binary, terms array<long>, counts array<long>"


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TO_TERMS).split()


class TermHashes(dict):
    """64-bit hashes of terms, each computed when it is first asked for."""

    def __missing__(self, term: bytes) -> int:
        self[term] = found = int.from_bytes(blake2b(term, digest_size=8).digest(), "little")
        return found


def entry_bits(hashes: np.ndarray, levels: np.ndarray | int, log_bits: int) -> np.ndarray:
    """The bits that terms set at a level in a filter of 2**log_bits bits, a row for each hash function."""
    mixed = hashes ^ (np.asarray(levels, np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return (mixed * FACTORS[:, None]) >> np.uint64(64 - log_bits)


def signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turn documents (key, text) into blocks of bit slices, and into document counts of hashed terms."""
    known, waiting = TermHashes(), defaultdict(list)

    def block(log_bits: int) -> pd.DataFrame:
        docs = waiting.pop(log_bits)
        bits = np.zeros((1 << log_bits, len(docs)), bool)
        for at, (_, _, hashes, levels) in enumerate(docs):
            bits[entry_bits(hashes, levels, log_bits), at] = True
        return pd.DataFrame({"keys": [[d[0] for d in docs]], "sizes": [[d[1] for d in docs]],
                             "slices": [np.packbits(bits, axis=1).tobytes()], "terms": [None], "counts": [None]})
    for batch in batches:
        seen = [np.zeros(0, np.uint64)]
        for key, text in zip(batch["key"], batch["text"]):
            terms = terms_of(text)
            if not terms:
                continue
            counts = Counter(terms)
            seen.append(np.fromiter(map(known.__getitem__, counts), np.uint64, len(counts)))
            n_levels = np.searchsorted(LEVELS, np.fromiter(counts.values(), int, len(counts)), side="right")
            hashes = np.repeat(seen[-1], n_levels)
            levels = np.arange(len(hashes)) - np.repeat(np.cumsum(n_levels) - n_levels, n_levels)
            log_bits = min((len(hashes) * BITS_PER_ENTRY).bit_length(), BLOCK_BITS.bit_length() - 1)
            waiting[log_bits].append((key, len(terms), hashes, levels))
            if len(waiting[log_bits]) >= min(BLOCK_DOCUMENTS, BLOCK_BITS >> log_bits):
                yield block(log_bits)
            if len(known) > KNOWN_TERMS:
                known.clear()
        terms, counts = np.unique(np.concatenate(seen), return_counts=True)
        yield pd.DataFrame({"keys": [None], "sizes": [None], "slices": [None], "terms": [terms.view(np.int64)], "counts": [counts]})
    yield from map(block, list(waiting))


def hashed_terms(terms: pd.Series) -> pd.Series:
    known = TermHashes()
    return pd.Series(np.array([known[t.encode()] for t in terms], np.uint64).view(np.int64))


class Queries:
    """The terms and weights of a block of items, and what scores need to know of the whole corpus."""

    def __init__(self, rows: pd.DataFrame, n_documents: int, n_terms: int) -> None:
        self.n_documents, self.n_terms = n_documents, n_terms
        of, self.terms = pd.factorize(rows["term"])
        known = TermHashes()
        self.hashes = np.array([known[t.encode()] for t in self.terms], np.uint64)
        groups = rows.assign(of=of).groupby("item_id")
        self.ids = [item for item, _ in groups]
        self.items = [(group["of"].to_numpy(), group["weight"].to_numpy()) for _, group in groups]

    def length_norm(self, size: int | np.ndarray) -> int | np.ndarray:
        return 25 + 75 * size * self.n_documents // self.n_terms

    def bounds(self, sizes: np.ndarray, slices: bytes) -> np.ndarray:
        """At least the score of each document of a block for each item."""
        slices = np.frombuffer(slices, np.uint8).reshape(-1, -(-len(sizes) // 8))
        log_bits = len(slices).bit_length() - 1
        norm, total, before = self.length_norm(sizes), np.zeros((len(self.items), len(sizes))), 0
        marks, marked = np.uint8(255), np.arange(len(self.terms))
        for level, below in enumerate([*(LEVELS[1:] - 1), None]):
            marks = marks & np.bitwise_and.reduce(slices[entry_bits(self.hashes[marked], level, log_bits)], axis=0)
            some = marks.any(axis=1)
            marks, marked = marks[some], marked[some]
            if not len(marked):
                break
            # Terms that don't reach the next level occur at most ``below`` times.
            often = (np.minimum(sizes, below) if below else sizes).astype(float)
            value = 1e9 * often / (1000 * often + 8 * norm)
            at = np.full(len(self.terms), -1)
            at[marked] = np.arange(len(marked))
            held = np.unpackbits(marks, axis=1, count=len(sizes))
            for item, (terms, weights) in enumerate(self.items):
                here = at[terms] >= 0
                total[item] += weights[here].astype(float) @ held[at[terms[here]]].astype(float) * (value - before)
            before = value
        return total * (1 + 1e-9)  # for rounding

    def scores(self, texts: pd.Series, items: pd.Series) -> pd.Series:
        """For each text its exact score for each of the given items (by place)."""
        names, found = [t.encode() for t in self.terms], []
        for text, wanted in zip(texts, items):
            terms = terms_of(text)
            norm, counts = int(self.length_norm(len(terms))), Counter(terms)
            value = {}
            for item in wanted:
                score = 0
                for term, weight in zip(*self.items[item]):
                    if often := counts.get(names[term]):
                        score += int(weight) * (1_000_000_000 * often // (1000 * often + 8 * norm))
                value[item] = score
            found.append([{"item": i, "score": s} for i, s in value.items()])
        return pd.Series(found)


def best_bounded(queries: Queries, k: int):
    """Per task the documents that could be among the ``k`` best-bounded of each item: item, key, most."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reached = np.zeros((len(queries.items), k))
        for batch in batches:
            for keys, sizes, slices in zip(batch["keys"], batch["sizes"], batch["slices"]):
                most = queries.bounds(sizes, slices)
                item, at = np.nonzero(most > reached.min(axis=1)[:, None])
                reached = np.partition(np.hstack([reached, most]), -k, axis=1)[:, -k:]
                best = most[item, at] >= reached.min(axis=1)[item]
                yield pd.DataFrame({"item": item[best], "key": keys[at[best]], "most": most[item, at][best]})
    return run


def still_open(queries: Queries, least: np.ndarray):
    """All documents whose bound reaches ``least`` of the item: item, key, most."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for keys, sizes, slices in zip(batch["keys"], batch["sizes"], batch["slices"]):
                most = queries.bounds(sizes, slices)
                item, at = np.nonzero(most >= least[:, None])
                yield pd.DataFrame({"item": item, "key": keys[at], "most": most[item, at]})
    return run


def item_terms(items: DataFrame) -> DataFrame:
    """How often each term occurs in each item: item_id, term, repeats."""
    upper, lower = ("".join(chr(c + i) for i in range(26)) for c in (65, 97))
    terms = F.regexp_extract_all(F.translate("text", upper, lower), F.lit(TERM), F.lit(0))
    return (items.select("item_id", "text").where("item_id is not null").distinct()
            .select("item_id", F.explode(terms).alias("term")).groupBy("item_id", "term").agg(F.count("*").alias("repeats")))


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring of ``documents`` (doc_id, text) for each of ``items`` (item_id, text).

    Scores are BM25 in whole numbers (k1 = 0.8, b = 0.75). Output: item_id, rank (from 1), doc_id and score, which
    is above 0; equal scores are ranked by doc_id. NULL and empty texts, and those without a letter,
    digit or character beyond ASCII, have no terms and no score. Rows that repeat a doc_id are documents
    of their own, also without one. Items without an id are left out, repeated items count once, and
    different texts of one item_id count as one text.
    """
    key = F.xxhash64("doc_id", "text").alias("key")
    texts = documents.select("doc_id", "text").where("text is not null").select("doc_id", key, F.col("text").cast("binary").alias("text"))
    index = store(texts.select("key", "text").mapInPandas(signatures, INDEX))
    blocks = index.where("slices is not null")
    n_documents, n_terms = blocks.agg(F.sum(F.size("keys")), F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x))).first()
    held_by = index.select(F.explode(F.arrays_zip("terms", "counts")).alias("t")).groupBy(F.col("t.terms").alias("hash")).agg(F.sum("t.counts").alias("df"))
    wanted = item_terms(items).withColumn("hash", F.pandas_udf(hashed_terms, "long")("term")).join(held_by, "hash")
    weight = F.floor(1000 * F.log((2 * F.lit(n_documents) + 2) / (2 * F.col("df") + 1))) * F.col("repeats")
    wanted = store(wanted.select("item_id", "term", weight.alias("weight")))
    n_blocks = 1 + wanted.count() // BLOCK_TERMS
    return reduce(DataFrame.unionAll, [
        search_block(texts, blocks, Queries(rows, n_documents, n_terms), k)
        for b in range(n_blocks)
        if len(rows := wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == b).toPandas())]
        or [documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")])


def search_block(texts: DataFrame, blocks: DataFrame, queries: Queries, k: int) -> DataFrame:
    """:func:`rank_documents` for one block of items."""
    exact = F.pandas_udf(queries.scores, "array<struct<item: int, score: long>>")

    def ranked(rows: DataFrame, order: Column, *then: str) -> DataFrame:
        return rows.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(order, *then))).where(F.col("rank") <= k)

    def scored(pairs: DataFrame) -> DataFrame:
        """The best of the given documents, scored from their texts."""
        asked = store(pairs.groupBy("key").agg(F.collect_set("item").alias("items")))
        found = texts.join(asked, "key").select("doc_id", F.explode(exact("text", "items")).alias("s")).select("doc_id", "s.*")
        return ranked(found.where("score > 0"), F.desc("score"), "doc_id")
    first = ranked(blocks.mapInPandas(best_bounded(queries, k), "item int, key long, most double"), F.desc("most"), "key")
    least = np.ones(len(queries.items))
    for row in scored(first).where(F.col("rank") == k).collect():
        least[row["item"]] = row["score"]
    found = scored(blocks.mapInPandas(still_open(queries, least), "item int, key long, most double"))
    ids = F.array(*[F.lit(i) for i in queries.ids]).cast("array<long>")
    return found.select(F.get(ids, F.col("item")).alias("item_id"), "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read(spark, tables_dir, "documents", "doc_id", "text"), read(spark, tables_dir, "benchmark", "item_id", "text"))
