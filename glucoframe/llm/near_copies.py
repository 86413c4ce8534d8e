"""Near copies: documents joined by the Jaccard similarity of their word 5-gram sets.

Equal sets form a class, and only classes are compared. Two sets of similarity 3/4 share shingles
among the rarest quarter of each, so classes meet in blocks, one for each such shingle. The larger
the sets, the more blocks they must share, which rules out documents that merely quote the same
passage. A family of copies shares many blocks, so it is first tied together: every class is compared
with one leader, and what that leaves open with another. Only blocks that still hold separate
components go on to the index. It hashes shingles into groups and takes the counts by group as the
coordinates of a point. The sum of the smaller coordinates of two points bounds how many shingles
their sets share, and the same sum over the upper corners of two R-tree nodes bounds it for all pairs
between them. A bitmap of each set then counts shingles that the other one surely lacks, which drops
pairs that only share a passage. Pairs that survive are verified on the sets, the most promising of each class first:
one link to a family makes its other members superfluous. Classes with more candidates than were
looked at ask again for more, until none is left. So the cost follows the documents, not the pairs
within a group of copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glucoframe.llm.common import BROADCAST_ROWS, read, store, without

SHINGLE_WORDS = 5
# Two sets are linked when SHARE[1] * shared >= SHARE[0] * united.
SHARE = (3, 4)
SLOTS = 1 << 16  # counters that tell common shingles from rare ones
GROUPS = 256  # coordinates of a point
MARKS = 4_096  # bits of the bitmap behind the coordinates
# Times that families of copies are tied to leaders, others each time, before the index is built.
TIE_ROUNDS = 2
# Candidates that a class verifies at first, and how many times more whenever that was not all.
FIRST_CANDIDATES, MORE_CANDIDATES = 4, 64
BUFFERED_PAIRS = 1 << 20
# Bytes of sets that a task sends at once; a set that many classes ask for is sent to each of them.
BUFFERED_BYTES = 1 << 26
NODE_ROWS = 32
TASK_MEMBERS = 4_096
# For every so many shingles of a set, a similar set shares one more of its rare ones.
SHINGLES_PER_BLOCK = 40
FACTOR = np.uint64(0x9E3779B97F4A7C15)
BASE = 0xD1342543DE82EF93
# A random number for each byte; none for white space, and a capital has that of its small letter.
BYTE_VALUES = np.random.RandomState(5).randint(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_VALUES[list(b" \t\n\v\f\r")] = 0
BYTE_VALUES[ord("A"):ord("Z") + 1] = BYTE_VALUES[ord("a"):ord("z") + 1]


# Results of powers(), by its arguments; a plain dictionary travels to the executors with its function.
POWERS: dict[tuple[int, int], np.ndarray] = {}


def powers(base: int, bits: int) -> np.ndarray:
    """The first 2 ** bits powers of ``base``, modulo 2 ** 64."""
    if (base, bits) not in POWERS:
        factors = np.full(1 << bits, base, np.uint64)
        factors[0] = 1
        POWERS[base, bits] = np.multiply.accumulate(factors)
    return POWERS[base, bits]


def word_hashes(text: str, byte_values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """A hash of each word: the sum of its bytes' values, each times a power of BASE by its place.

    Summed over the places in the text and then moved to the start of the word, so the whole text
    takes a few array operations. Words are split at ASCII white space, and A-Z count as a-z unless
    other ``byte_values`` are given.
    """
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    values, bits = byte_values[data], len(data).bit_length()
    inside = values != 0
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if not len(starts):
        return np.zeros(0, np.uint64)
    values *= powers(BASE, bits)[:len(data)]
    return np.add.reduceat(values, starts) * powers(pow(BASE, -1, 1 << 64), bits)[starts]


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles. Fewer words than a shingle has make a single
    one; no words make none."""
    hashed = word_hashes(text or "")
    width = min(SHINGLE_WORDS, len(hashed))
    if not width:
        return hashed.view(np.int64)
    hashed ^= hashed >> np.uint64(32)
    mixed = np.full(len(hashed) - width + 1, width, np.uint64)
    for k in range(width):
        mixed += hashed[k:len(hashed) - width + 1 + k]
        mixed *= FACTOR
    mixed ^= mixed >> np.uint64(29)
    mixed *= FACTOR
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed.view(np.int64))


def point_of(found: np.ndarray) -> bytes:
    """The counts of a set's shingles by group, and a bitmap with a mark for each shingle."""
    counts = np.bincount(found >> 32 & GROUPS - 1, minlength=GROUPS).clip(max=65_535).astype(np.uint16)
    marks = np.zeros(MARKS, bool)
    marks[found >> 40 & MARKS - 1] = True
    return counts.tobytes() + np.packbits(marks).tobytes()


def class_of(found: np.ndarray) -> int:
    return int.from_bytes(blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True)


def describe(documents: DataFrame) -> DataFrame:
    """One pass over the texts: rows (doc_id, n, class, point) for documents, and rows (slot, n)
    with each task's counts of shingles by slot."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in batches:
            sets = [shingles(t) for t in batch["text"]]
            if sets:
                counts += np.bincount(np.concatenate(sets) & (SLOTS - 1), minlength=SLOTS)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n": [len(s) for s in sets], "class": [class_of(s) for s in sets], "point": [point_of(s) for s in sets], "slot": None})
        slots = np.flatnonzero(counts)
        yield pd.DataFrame({"doc_id": None, "n": counts[slots], "class": None, "point": None, "slot": slots})
    # Ids travel as text: pandas turns a column of numbers with NULLs into inexact doubles.
    found = documents.select(F.col("doc_id").cast("string"), "text").mapInPandas(rows, "doc_id string, n long, class long, point binary, slot long")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def commonness(counts: pd.DataFrame) -> np.ndarray:
    """A level for each slot: 0 for slots filled by chance, higher the more a common shingle adds."""
    n = np.zeros(SLOTS)
    n[counts["slot"].to_numpy(int)] = counts["n"].to_numpy()
    surplus = n - np.median(n)
    return np.where(surplus > 6 * np.sqrt(np.median(n) + 1), 1 + np.log2(np.maximum(surplus, 1)), 0).astype(np.uint8)


def rare_shingles(documents: DataFrame, level: np.ndarray) -> DataFrame:
    """(shingle, class) for the rarest shingles of each set.

    A similar set shares at least 3/4 of a set of n. So of the first n / 4 + k in order of
    rarity, both sets have k in common, where k follows from the smaller one by :func:`least_blocks`.
    A task tells about equal sets once.
    """
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        told = set()
        for batch in batches:
            parts, classes = [], []
            for text in batch["text"]:
                found = shingles(text)
                n, name = len(found), class_of(found)
                if n and name not in told:
                    told.add(name)
                    order = np.lexsort((found, level[found & (SLOTS - 1)]))
                    parts.append(found[order[:n - -(-n * SHARE[0] // SHARE[1]) + 1 + n // SHINGLES_PER_BLOCK]])
                    classes.append(name)
            if parts:
                yield pd.DataFrame({"shingle": np.concatenate(parts), "class": np.repeat(classes, [len(p) for p in parts])})
    return documents.select("text").mapInPandas(rows, "shingle long, class long")


def least_blocks(n: str) -> Column:
    """How many blocks a set of ``n`` shingles shares with any similar set, whose size is 3/4 of n or more."""
    return 1 + F.floor(F.ceil(F.col(n) * SHARE[0] / SHARE[1]) / SHINGLES_PER_BLOCK)


def connect(edges: DataFrame) -> DataFrame:
    """(node, root) for the nodes of ``edges`` (a, b); root is the smallest node that a node reaches.

    Alternates two steps until nothing changes: every node ties its larger, then its smaller
    neighbours to the smallest one.
    """
    edges = store(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    state = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("u")).agg(F.least(F.min("b"), F.first("a")).alias("m"))
        edges = both.where("b > a").join(least, F.col("a") == F.col("u")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
        ties = edges.join(least, F.col("a") == F.col("u"))
        edges = store(ties.select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(least.select("u", "m")).where("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def verify(documents: DataFrame, classes: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) of classes whose sets are similar, compared set by set.

    The set of each b travels to its a. Comparisons with one a are dealt out in parts, so a class
    with many partners takes many tasks. ``classes`` names a document of each class.
    """
    pairs = store(pairs.select("a", "b", F.pmod("b", F.lit(1 << 20)).alias("salt")))
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / TASK_MEMBERS).alias("parts"))
    members = pairs.join(parts, "a").select("a", F.pmod("salt", "parts").alias("part"), F.col("b").alias("class"), F.lit(1).alias("place"))
    leaders = members.select("a", "part").distinct().select("a", "part", F.col("a").alias("class"), F.lit(0).alias("place"))
    needed = leaders.unionAll(members).groupBy("class").agg(F.collect_list(F.struct("a", "part", "place")).alias("goes_to"))
    needed = store(needed.join(classes.select("class", F.col("doc_id").alias("example")), "class"))
    if (needed.agg(F.sum(F.size("goes_to"))).first()[0] or 0) <= BROADCAST_ROWS:
        needed = F.broadcast(needed)
    texts = documents.select("doc_id", "text").join(needed, F.col("doc_id") == F.col("example")).select("class", "text", "goes_to")

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["a", "part", "place", "b", "found"]
        for batch in batches:
            out, size = [], 0
            for name, text, goes_to in batch[["class", "text", "goes_to"]].itertuples(index=False):
                found = shingles(text)
                for g in goes_to if class_of(found) == name else ():
                    out.append((g["a"], g["part"], g["place"], name, found.tobytes()))
                    size += found.nbytes
                    if size > BUFFERED_BYTES:
                        yield pd.DataFrame(out, columns=columns)
                        out, size = [], 0
            yield pd.DataFrame(out, columns=columns)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        leader, own = None, np.zeros(0, np.int64)
        for batch in batches:
            similar = []
            for a, place, b, found in zip(batch["a"], batch["place"], batch["b"], batch["found"]):
                other = np.frombuffer(found, np.int64)
                if place == 0:
                    leader, own = a, other
                elif a == leader:
                    shared = len(np.intersect1d(own, other, assume_unique=True))
                    if SHARE[1] * shared >= SHARE[0] * (len(own) + len(other) - shared):
                        similar.append((a, b))
            yield pd.DataFrame(similar, columns=["a", "b"])
    sent = texts.mapInPandas(sets, "a long, part long, place int, b long, found binary")
    return sent.repartition("a", "part").sortWithinPartitions("a", "part", "place").mapInPandas(compare, "a long, b long")


def candidate_pairs(points: np.ndarray, marks: np.ndarray, component: np.ndarray, asks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of rows of ``points`` in different components that may be similar, by an R-tree, and
    the most that they can share of the sum of their sizes.

    A mark that only one set of a pair has stands for a shingle, or several, that the other lacks.

    Rows are packed into nodes in order of their size, the first by which similar sets agree. Those
    that ask are packed apart, and two nodes without any are not compared.
    """
    size = points.sum(axis=1)
    order = np.lexsort((size, asks))
    nodes = [order[k:k + NODE_ROWS] for k in range(0, len(order), NODE_ROWS)]
    upper = np.stack([points[rows].max(axis=0) for rows in nodes])
    smallest = np.array([size[rows].min() for rows in nodes])
    asking = np.array([asks[rows].any() for rows in nodes])
    p, q = SHARE[0], SHARE[0] + SHARE[1]  # shared >= p / q * (sum of sizes)
    left, right, share = [], [], []
    for k, rows in enumerate(nodes):
        bound = np.minimum(upper[k], upper[k:]).sum(axis=1)
        for j in k + np.flatnonzero((asking[k] | asking[k:]) & (q * bound >= p * (smallest[k] + smallest[k:]))):
            others = nodes[j]
            shared = np.minimum(points[rows][:, None], points[others]).sum(axis=2)
            x, y = np.nonzero((q * shared >= p * (size[rows][:, None] + size[others])) & (component[rows][:, None] != component[others]))
            a, b, most = rows[x], others[y], shared[x, y]
            for own, other in ((a, b), (b, a)):
                most = np.minimum(most, size[own] - np.bitwise_count(marks[own] & ~marks[other]).sum(axis=1))
            near = q * most >= p * (size[a] + size[b])
            left.append(a[near])
            right.append(b[near])
            share.append((most / (size[a] + size[b]))[near])
    return np.concatenate(left), np.concatenate(right), np.concatenate(share)


def index_blocks(blocks: DataFrame, most: int) -> DataFrame:
    """Candidates b for classes a, in another component: a, b, n (shingles whose blocks they share) and place.

    ``blocks`` holds shingle, class, root (its component), weight (of the block), linked, asks and point. Of two classes the
    one without links asks for the other, else the smaller one. Each class that asks gets its
    ``most`` + 1 most promising candidates, so a last place beyond ``most`` tells that there are more.
    A large block is cut into tiles, and each task searches one pair of tiles.
    """
    tiles = blocks.groupBy("shingle").agg(F.ceil(F.count("*") / TASK_MEMBERS).alias("tiles"))
    rows = blocks.join(tiles, "shingle").withColumn("own", F.pmod("class", "tiles"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    rows = rows.select("shingle", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "class", "root", "weight", "linked", "asks", "point")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = pd.DataFrame()
        for batch in batches:
            rest = pd.concat([rest, batch], ignore_index=True)
            starts = np.flatnonzero((rest[["shingle", "low", "high"]].diff() != 0).any(axis=1))
            yield candidates(rest.iloc[:starts[-1]], starts[:-1])
            rest = rest.iloc[starts[-1]:]
        yield candidates(rest, np.zeros(1, int))

    def first(pairs: list[pd.DataFrame]) -> pd.DataFrame:
        """Of each class in each tile, the most promising candidates."""
        pairs = pd.concat(pairs).sort_values(["tile", "a", "share", "b"], ascending=[True, True, False, True])
        return pairs.drop_duplicates(["tile", "a", "b"]).groupby(["tile", "a"]).head(most + 1)

    def candidates(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        found, buffered = [pd.DataFrame({"tile": np.zeros(0, int), "a": np.zeros(0, np.int64), "b": np.zeros(0, np.int64), "share": np.zeros(0), "n": np.zeros(0, int)})], 0
        if len(rows):
            stored = np.frombuffer(b"".join(rows["point"]), np.uint64).reshape(len(rows), -1)
            points, marks = stored[:, :GROUPS // 4].view(np.uint16), stored[:, GROUPS // 4:]
            names, roots, weights, linked, asks = (rows[c].to_numpy() for c in ("class", "root", "weight", "linked", "asks"))
            for begin, end in zip(starts, [*starts[1:], len(rows)]):
                x, y, share = candidate_pairs(points[begin:end], marks[begin:end], roots[begin:end], asks[begin:end])
                if len(x):
                    x, y = x + begin, y + begin
                    turned = (linked[x] > linked[y]) | ((linked[x] == linked[y]) & (names[x] > names[y]))
                    x, y = np.where(turned, y, x), np.where(turned, x, y)
                    found.append(pd.DataFrame({"tile": begin, "a": names[x], "b": names[y], "share": share, "n": weights[begin]})[asks[x]])
                    buffered += len(x)
                    if buffered > BUFFERED_PAIRS:
                        found, buffered = [first(found)], 0
        return first(found).groupby(["a", "b", "share"], as_index=False)["n"].sum()

    keys = ["shingle", "low", "high"]
    found = rows.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(search, "a long, b long, share double, n long")
    # A pair among the first of a class is among its first in every block, so its n is complete.
    place = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("share"), "b"))
    found = found.groupBy("a", "b", "share").agg(F.sum("n").alias("n")).withColumn("place", place)
    return found.where(F.col("place") <= most + 1).select("a", "b", "n", "place")


def near_copies(documents: DataFrame) -> DataFrame:
    """Group documents (doc_id, text) whose 5-word shingle sets have a Jaccard similarity of 3/4.

    One row per input row: doc_id, n_shingles (size of its set) and component_id, the smallest
    doc_id that it reaches over links, itself included. Texts without words are linked with
    nothing. Every link counts, however large the group; rows with equal sets are always linked.
    """
    described = store(describe(documents))
    docs = described.where("slot is null").select("doc_id", F.col("n").alias("n_shingles"), "class", "point")
    counts = described.where("slot is not null").groupBy("slot").agg(F.sum("n").alias("n"))
    classes = store(docs.where("n_shingles > 0").withColumnRenamed("n_shingles", "n").groupBy("class", "n").agg(F.min("doc_id").alias("doc_id"), F.first("point").alias("point"), least_blocks("n").alias("least")))
    least = classes.select("class", "least")

    def mixed(rows: DataFrame) -> DataFrame:
        """Rows (shingle, class, root, weight) of blocks that hold more than one component."""
        block = Window.partitionBy("shingle")
        return rows.withColumns({"low": F.min("root").over(block), "high": F.max("root").over(block)}).where("low <> high").drop("low", "high")

    def with_partners(rows: DataFrame) -> DataFrame:
        """Rows of the classes that are in enough mixed blocks to have a similar one elsewhere.

        A shared passage makes a block for each of its shingles. Blocks of the same classes become
        one, whose weight is their number.
        """
        enough = rows.groupBy("class").agg(F.sum("weight").alias("shared")).join(least, "class").where("shared >= least").select("class")
        block = Window.partitionBy("shingle")
        members = F.xxhash64(F.count("*").over(block), F.bit_xor(F.xxhash64("class")).over(block))
        rows = mixed(rows.join(enough, "class")).withColumn("members", members)
        return store(rows.groupBy(F.col("members").alias("shingle"), "class", "root").agg(F.sum("weight").alias("weight")))

    def still_open(blocks: DataFrame, roots: DataFrame) -> DataFrame:
        """``blocks`` by the components that are known now, without what these have settled."""
        blocks = blocks.select("shingle", "class", "weight").join(roots, F.col("class") == F.col("node"), "left")
        return with_partners(mixed(blocks.select("shingle", "class", F.coalesce("root", "class").alias("root"), "weight")))

    rare = rare_shingles(documents, commonness(counts.toPandas()))
    rare = rare.withColumns({"root": F.col("class"), "weight": F.lit(1).cast("long")})
    blocks = with_partners(store(mixed(rare.repartition("shingle")).distinct()))
    links = None
    for k in range(TIE_ROUNDS):
        leader = F.min_by(F.struct("class", "root"), F.xxhash64(F.lit(k), "class")).over(Window.partitionBy("shingle"))
        ties = blocks.withColumn("leader", leader).where("root <> leader.root").groupBy("class", "leader.class").agg(F.sum("weight").alias("count"))
        ties = ties.toDF("class", "a", "count").join(least, "class").where("count >= least")
        ties = ties.groupBy("class").agg(F.max_by("a", F.struct("count", "a")).alias("a")).select("a", F.col("class").alias("b"))
        found = store(verify(documents, classes, ties))
        links = links.unionAll(found) if links else found
        roots = connect(links)
        blocks = still_open(blocks, roots)

    # Who asks whom must not change between rounds, so it goes by the links known before the first.
    linked = roots.select(F.col("node").alias("class"), F.lit(True).alias("linked"))
    points = store(classes.select("class", "point").join(linked, "class", "left").withColumns({"linked": F.coalesce("linked", F.lit(False)), "asks": F.lit(True)}))
    most = FIRST_CANDIDATES
    while True:
        found = store(index_blocks(blocks.join(points, "class"), most))
        pairs = found.where(F.col("place") <= most).join(least.withColumnRenamed("class", "a"), "a").where("n >= least")
        links = links.unionAll(store(verify(documents, classes, pairs.select("a", "b"))))
        roots = connect(links)
        unfinished = found.where(F.col("place") > most).select(F.col("a").alias("class"), F.lit(True).alias("asks"))
        if unfinished.isEmpty():
            break
        points = points.drop("asks").join(unfinished, "class", "left").withColumn("asks", F.coalesce("asks", F.lit(False)))
        asked = blocks.join(unfinished, "class", "left_semi").select("shingle").distinct()
        blocks = still_open(blocks.join(asked, "shingle", "left_semi"), roots)
        most *= MORE_CANDIDATES

    members = classes.join(roots, F.col("class") == F.col("node"), "left").select("class", "doc_id", F.coalesce("root", "class").alias("root"))
    first = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    found = members.join(first, "root").select(F.col("class").alias("linked"), "component_id")
    return docs.join(found, (F.col("class") == F.col("linked")) & (F.col("n_shingles") > 0), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_copies(documents: DataFrame) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id, all columns unchanged.

    Rows that repeat a doc_id are one document and go or stay together. Rows without a doc_id stay.
    """
    return without(documents, near_copies(documents).where("component_id <> doc_id").select("doc_id"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of every document."""
    return near_copies(read(spark, tables_dir, "documents", "doc_id", "text"))
