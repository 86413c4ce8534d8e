"""Ranked search against scores of all documents. All rows are made up."""

import math
import random
import re
from collections import Counter

import pytest

from glucoframe.llm import ranked_search


def terms(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def expected(documents, items, k):
    docs = [(i, Counter(terms(text))) for i, text, *_ in documents if terms(text)]
    n, total, held = len(docs), sum(c.total() for _, c in docs), Counter(t for _, c in docs for t in c)
    found = []
    for item, text in items:
        scores = []
        for i, counts in docs:
            m = 25 + 75 * counts.total() * n // total
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                                for t in terms(text)), i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)]
    return found


@pytest.mark.parametrize("small_blocks", [False, True])
def test_ranking_matches_scores_of_all(spark, monkeypatch, small_blocks):
    if small_blocks:
        for name, value in (("BLOCK_BITS", 1 << 12), ("BLOCK_DOCUMENTS", 9), ("BLOCK_TERMS", 40), ("KNOWN_TERMS", 50), ("BITS_PER_ENTRY", 2)):
            monkeypatch.setattr(ranked_search, name, value)
    rng = random.Random(3)
    words = ["Éa", "ß", "x1", "日本", "A", "_"] + [f"w{i}" for i in range(150)]
    weights = [1 / (i + 1) for i in range(len(words))]
    documents = [(i, rng.choice(" -\n").join(rng.choices(words, weights, k=rng.choice([3, 30, 200])))) for i in range(300)]
    # A very long text, copies, a repeated row, texts without terms, and ids beyond the range of doubles.
    documents += [(400, "w1 W2 w3 " * 30_000), (402, documents[5][1]), (401, documents[5][1]), (6, documents[6][1])]
    documents += [(500, None), (501, ""), (502, "?! _"), ((1 << 53) + 1, documents[7][1]), ((1 << 53) + 2, documents[7][1])]
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(20)] + [(30, documents[5][1]), (31, "w0 w0 W0"), (32, documents[7][1])]
    table = spark.createDataFrame([(*d, 1, "x") for d in documents], "doc_id long, text string, item int, key string").repartition(3)
    queries = spark.createDataFrame([*items, items[0], (40, None), (41, ""), (42, "unseen"), (None, "w1")], "item_id long, text string")
    found = ranked_search.rank_documents(table, queries, k=7).orderBy("item_id", "rank").collect()
    assert [tuple(r) for r in found] == expected(documents, items, 7)


def test_nothing_to_rank(spark):
    table = spark.createDataFrame([(None, "a b"), (None, "b")], "doc_id long, text string")
    items = table.select(table["doc_id"].alias("item_id"), "text").fillna({"item_id": 1})
    assert [r["doc_id"] for r in ranked_search.rank_documents(table, items.where("text = 'b'")).collect()] == [None, None]
    assert ranked_search.rank_documents(table.limit(0), items).collect() == []
    assert ranked_search.rank_documents(table, items.limit(0)).collect() == []
