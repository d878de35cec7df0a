"""The manifest against a plain Merkle tree."""

from hashlib import sha256

import pytest

from flowmetrics.llm import manifest


def h(text):
    return sha256(text.encode()).hexdigest()


def levels(leaves, fanout):
    found = [leaves]
    while len(found[-1]) > 1:
        found.append([h("".join(found[-1][i : i + fanout])) for i in range(0, len(found[-1]), fanout)])
    return found


def siblings(tree, at, fanout):
    for nodes in tree[:-1]:
        first = at - at % fanout
        yield "".join(nodes[first:at]), "".join(nodes[at + 1 : first + fanout])
        at //= fanout


@pytest.mark.parametrize("fanout, block", [(2, 4), (2, 4096), (3, 3)])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, fanout, block):
    monkeypatch.setattr(manifest, "BLOCK_LEAVES", block)
    sizes = {None: 1, "": 9, "a": 21, "b": 37, "я": 2, "ы" * 300: 5}
    rows = [(name, i, h(f"{name}{i}"), h(f"{name}{i}" + "!" * (i % 5 == 3)), 0) for name, n in sizes.items() for i in range(n)]
    rows += [("a", None, h("no id"), None, 0), ("a", 4, h("a4"), h("a4"), 0)]
    trees = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
        trees.setdefault(row[0], []).append(row)
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    built = {n: levels([r[2] for r in trees[n]], fanout) for n in names}
    top = levels([built[n][-1][0] for n in names], fanout)
    want = []
    for k, name in enumerate(names):
        for i, (_, own, leaf, received, _) in enumerate(trees[name]):
            steps, node = [*siblings(built[name], i, fanout), *siblings(top, k, fanout)], received
            for before, after in steps if node else ():
                node = h(before + node + after)
            want.append((own, leaf, built[name][-1][0], top[-1][0], h("".join(b + a for b, a in steps)), node, node == top[-1][0]))
    got = manifest.prove(spark.createDataFrame(rows, "tree string, id long, leaf string, received string, place int"), fanout).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_digests_tell_fields_and_nulls_apart(spark):
    row = spark.sql("SELECT 12 AS a, 'я' AS b, CAST(NULL AS string) AS c").select(manifest.digest("a", "b", "c"))
    assert row.first()[0] == h("2:122:я-")


def test_empty_dataset(spark):
    assert manifest.prove(spark.createDataFrame([], "tree string, id long, leaf string, received string")).count() == 0
