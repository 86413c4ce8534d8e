"""Exact vector search against brute force. All rows are made up."""

import numpy as np
import pytest

from glucoframe.llm import vector_scan


def expected(rows, asked, k):
    usable = {}
    for i, v, *_ in rows:
        if i is not None and v and None not in v and max(map(abs, v)) <= vector_scan.LARGEST:
            usable[i] = max(usable.get(i, v), v)
    found = []
    for query in sorted(i for i in usable if i in asked):
        scores = sorted((-sum(a * b for a, b in zip(v, usable[query])), i) for i, v in usable.items()
                        if i != query and len(v) == len(usable[query]))
        found += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return found


@pytest.mark.parametrize("spread,small_tasks", [(90, False), (5_000, True), (1 << 20, False)])
def test_search_matches_brute_force(spark, monkeypatch, spread, small_tasks):
    if small_tasks:
        for name, value in (("ROOT_ROWS", 5), ("TASK_QUERIES", 7), ("AT_ONCE", 300)):
            monkeypatch.setattr(vector_scan, name, value)
    drawn = np.random.default_rng(spread).integers(-spread, spread, (700, 9)).tolist()
    rows = [(i, v) for i, v in enumerate(drawn)]
    rows += [(1_000 + i, drawn[7]) for i in range(60)] + [(2_000 + i, [v + (j == i) for j, v in enumerate(drawn[20])]) for i in range(9)]
    # NULLs, other lengths, numbers too large, zeros, a repeated row and a repeated id.
    rows += [(None, drawn[1]), (3_000, None), (3_001, []), (3_020, [None] * 9), (3_040, [1, 2]), (3_041, [3, 4]), (3_060, [0] * 9)]
    rows += [(3_080, [1 << 21] * 9), (0, drawn[0]), (20, [0] * 9)]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, vector array<long>, score int, query_id int")
    found = vector_scan.largest_products(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == expected(rows, range(0, 4_000, 20), 5)
    assert vector_scan.largest_products(table.limit(0), table).collect() == []
