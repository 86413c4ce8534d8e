"""The Merkle manifest against a plain recursive tree. All rows are made up."""

from hashlib import sha256

import pytest

from glucoframe.llm.manifest import audit

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, found_text string, leaf int, path string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """The root of ``nodes``, and for each the siblings before and after it on every level."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for start in range(0, len(nodes), 3):
            for at in range(start, min(start + 3, len(nodes))):
                for i in members[at]:
                    paths[i].append(("".join(nodes[start:at]), "".join(nodes[at + 1:start + 3])))
        members = [sum(members[i:i + 3], []) for i in range(0, len(nodes), 3)]
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    own = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0], leaf(r[:5]))) for s in sources]
    trees = [tree([leaf(r[:5]) for r in group]) for group in own]
    root, over = tree([subroot for subroot, _ in trees])
    found = []
    for group, (subroot, paths), rest in zip(own, trees, over):
        for row, path in zip(group, paths):
            node = leaf((*row[:4], row[5]))
            for before, after in path + rest:
                node = digest(before, node, after)
            found.append((row[0], leaf(row[:5]), subroot, root, digest(*[a + b for a, b in path + rest]), node, node == root))
    return found


@pytest.mark.parametrize("sizes", [[1], [3, 1], [729, 730, 1, 2], [2500] + [4] * 30])
def test_manifest_matches_plain_tree(spark, sizes):
    rows = [(1000 * k + i, None if k == 1 else f"s{k}é", "en", i, f"a\n{i}", f"a\n{i}" if i % 3 else "tampered", 0, "x")
            for k, n in enumerate(sizes) for i in range(n)]
    found = audit(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    assert sorted(map(tuple, found)) == sorted(expected(rows))


def test_odd_rows_are_leaves(spark):
    # NULLs in every column, an empty and a very long text, and a repeated row.
    rows = [(None,) * 6 + (0, "x"), (9007199254740993, "a", None, None, "", None, 0, "x"), (2, "a", "de", 3, "é" * 200_000, "é", 0, "x")]
    rows += [(3, "a", "en", 1, "same", "same", 0, "x")] * 2
    table = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(str, map(tuple, audit(table).collect()))) == sorted(map(str, expected(rows)))
    assert audit(table.limit(0)).collect() == []
