"""Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows of a group, in order, are the leaves of a tree in which every ``fanout`` nodes
become their parent; the roots of the groups are the leaves of one more tree. Whoever
knows the root can check a single row from the digests beside its way up.

Leaves lie in aligned blocks. A block hashes its own subtree; above it, groups of
``fanout`` blocks swap the roots they hold, round by round, and every block hashes the
parent for itself. After the last round each has its whole upper proof, so nothing has to
travel back down. Where the last run of a level is short, its blocks answer for the
missing ones too.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowmetrics.llm.store import keep, shuffle_partitions

#: Leaves of a block at most; a power of the fanout.
BLOCK_LEAVES = 4096

# A step up: digests left and right of the own one, joined.
_STEPS = "array<struct<before:string,after:string>>"
_PROVED = "id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def digest(*values: Column | str) -> Column:
    """Hex SHA-256 of the values, each as its length in bytes, a colon and its text; nulls as ``-``."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _parents(nodes: list[str], fanout: int) -> list[str]:
    return [_hash("".join(nodes[i : i + fanout])) for i in range(0, len(nodes), fanout)]


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one at a time, since one row holds a whole block of leaves."""
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def _levels(leaves: list[str], fanout: int, most: int, whole: bool) -> list[list[str]]:
    """Nodes of a block by level: ``most`` levels up, or to its only node if it is the ``whole`` tree."""
    levels = [leaves]
    while len(levels) <= most and (len(levels[-1]) > 1 or not whole):
        levels.append(_parents(levels[-1], fanout))
    return levels


def _roots(batches: Iterator[pa.RecordBatch], fanout: int, most: int) -> Iterator[pa.RecordBatch]:
    """Root of each block's own subtree; columns tree, block, blocks, leaves."""
    for batch in batches:
        blocks, leaves = batch.column(2).to_pylist(), batch.column(3).to_pylist()
        roots = [_levels(own, fanout, most, n == 1)[-1][0] for n, own in zip(blocks, leaves)]
        yield pa.record_batch([*batch.columns[:3], pa.array(roots, pa.string())], ["tree", "block", "blocks", "node"])


def _placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with ``place``, their position within their tree from 0, and ``leaves``, the tree's size."""
    parts = shuffle_partitions(leaves.sparkSession)
    ranged = leaves.repartitionByRange(parts, "tree", *order).withColumn("_part", F.spark_partition_id())
    ranged = keep(ranged, "ordered-leaves")
    own = Window.partitionBy("_part", "tree").orderBy(*order)
    tree = Window.partitionBy("tree")
    counts = ranged.groupBy("tree", "_part").agg(F.count(F.lit(1)).alias("_own"))
    before = F.sum("_own").over(tree.orderBy("_part")) - F.col("_own")
    counts = counts.select(F.col("tree").alias("_tree"), F.col("_part").alias("_at"), before.alias("_before"), F.sum("_own").over(tree).alias("leaves"))
    placed = ranged.withColumn("_row", F.row_number().over(own)).join(counts, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("_part") == F.col("_at")))
    return placed.withColumn("place", F.col("_before") + F.col("_row") - 1).drop("_part", "_row", "_tree", "_at", "_before")


def _swapped(state: DataFrame, width: int, fanout: int) -> DataFrame:
    """One round: runs of ``fanout`` nodes, each held by up to ``width`` blocks, become their parents.

    Blocks with the same slot in their node's share form a group. Where the last node of
    a tree has fewer blocks than slots, they take turns in the slots left over.
    """
    node, low = F.floor(F.col("block") / width), F.col("block") % width
    held, rises = F.least(F.lit(width), F.col("blocks") - node * width), F.col("blocks") > width
    slots = F.when(rises, F.sequence(low, F.lit(width - 1).cast("long"), held)).otherwise(F.array(low))
    sent = state.withColumn("_at", node).withColumn("_low", low).withColumn("_slot", F.explode(slots))
    group = Window.partitionBy("tree", F.floor(F.col("_at") / fanout), "_slot")
    run = sent.withColumn("_run", F.sort_array(F.collect_list(F.struct("_at", "node")).over(group))).filter("_slot = _low")
    beside = lambda side: F.array_join(F.transform(F.filter("_run", side), lambda x: x["node"]), "")
    step = F.struct(beside(lambda x: x["_at"] < F.col("_at")).alias("before"), beside(lambda x: x["_at"] > F.col("_at")).alias("after"))
    return run.select(
        "tree", "block", "blocks",
        F.when(rises, F.sha2(beside(lambda x: F.lit(True)), 256)).otherwise(F.col("node")).alias("node"),
        F.when(rises, F.concat("steps", F.array(step))).otherwise(F.col("steps")).alias("steps"),
    )


def _trees(leaves: DataFrame, order: list[str], fanout: int) -> tuple[DataFrame, int]:
    """Blocks of ``leaves`` (tree, leaf, ...) with the root of their tree and the steps above the block.

    Columns tree, block, blocks, rows (the leaves as structs), node (the root), steps;
    and the levels that a block spans.
    """
    most, size = 0, 1
    while size * fanout <= BLOCK_LEAVES:
        most, size = most + 1, size * fanout
    placed = _placed(leaves, order)
    rows = F.sort_array(F.collect_list(F.struct("place", *[c for c in leaves.columns if c != "tree"]))).alias("rows")
    blocks = placed.groupBy("tree", F.floor(F.col("place") / size).alias("block"), F.ceil(F.col("leaves") / size).alias("blocks")).agg(rows)
    blocks = keep(blocks, "leaf-blocks")
    roots = blocks.select("tree", "block", "blocks", F.col("rows.leaf").alias("leaves"))
    state = roots.mapInArrow(lambda b: _roots(b, fanout, most), f"tree {blocks.schema['tree'].dataType.simpleString()}, block long, blocks long, node string")
    state = keep(state.withColumn("steps", F.array().cast(_STEPS)), "block-roots")
    width, largest = 1, state.agg(F.max("blocks")).first()[0] or 0
    while width < largest:
        state = keep(_swapped(state, width, fanout), "block-roots")
        width *= fanout
    above = state.select(F.col("tree").alias("_tree"), F.col("block").alias("_block"), "node", "steps")
    return blocks.join(above, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_block"))).drop("_tree", "_block"), most


def _steps(levels: list[list[str]], at: int, fanout: int) -> list[tuple[str, str]]:
    """Digests left and right of leaf ``at`` on its way up."""
    steps = []
    for nodes in levels[:-1]:
        first = at - at % fanout
        steps.append(("".join(nodes[first:at]), "".join(nodes[at + 1 : first + fanout])))
        at //= fanout
    return steps


def _proofs(batches: Iterator[pa.RecordBatch], fanout: int, most: int) -> Iterator[pa.RecordBatch]:
    """Proof of every leaf, and the root that the row as received leads to."""
    names = [c.split()[0] for c in _PROVED.split(", ")]
    types = [pa.int64(), *[pa.string()] * 5, pa.bool_()]
    for block in _each(batches):
        levels = _levels([r["leaf"] for r in block["rows"]], fanout, most, block["blocks"] == 1)
        above = [(s["before"], s["after"]) for s in block["steps"]]
        out = []
        for at, row in enumerate(block["rows"]):
            steps, node = _steps(levels, at, fanout) + above, row["received"]
            for before, after in steps if node else ():
                node = _hash(before + node + after)
            proof = _hash("".join(before + after for before, after in steps))
            out.append((row["id"], row["leaf"], block["node"], block["root"], proof, node, node == block["root"]))
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], names)


def _tops(batches: Iterator[pa.RecordBatch], fanout: int, most: int) -> Iterator[pa.RecordBatch]:
    """The root of all, and the steps from each tree's root to it."""
    steps_type = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    for block in _each(batches):
        levels = _levels([r["leaf"] for r in block["rows"]], fanout, most, block["blocks"] == 1)
        above = [(s["before"], s["after"]) for s in block["steps"]]
        steps = [[{"before": b, "after": a} for b, a in _steps(levels, i, fanout) + above] for i in range(len(block["rows"]))]
        columns = [pa.array([r["name"] for r in block["rows"]], pa.string()), pa.array([block["node"]] * len(steps)), pa.array(steps, steps_type)]
        yield pa.record_batch(columns, ["name", "root", "top"])


def prove(rows: DataFrame, fanout: int = 2) -> DataFrame:
    """Build the manifest of ``rows`` (tree, id, leaf, received) and check each row against it.

    ``tree`` groups the rows, ``leaf`` is a row's digest and ``received`` the digest of the
    same row as it was received later or elsewhere. Within a tree, leaves follow id (null
    first), rows of one id follow leaf; trees follow their name, null first. Returns id,
    leaf, subroot (of the tree), root (of all), proof_sha256 (digest of the proof: the
    siblings level by level, left to right), folded_root (what ``received`` and the proof
    lead to) and verified (whether that is the root).

    Repeated rows are leaves each; a row with ``received`` null counts as lost: its
    folded_root is null and verified false. An empty table gives no row. Other columns are ignored.
    """
    leaves = keep(rows.select("tree", "id", "leaf", "received"), "leaves")
    blocks, most = _trees(leaves, ["id", "leaf", "received"], fanout)
    blocks = keep(blocks, "proved-blocks")
    subroots = blocks.filter("block = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("name"), F.col("node").alias("leaf"))
    tops, top_most = _trees(subroots, ["name"], fanout)
    tops = tops.select("blocks", "rows", "node", "steps").mapInArrow(lambda b: _tops(b, fanout, top_most), f"name string, root string, top {_STEPS}")
    whole = blocks.join(tops, F.col("tree").eqNullSafe(F.col("name")))
    return whole.select("blocks", "rows", "node", F.concat("steps", "top").alias("steps"), "root").mapInArrow(lambda b: _proofs(b, fanout, most), _PROVED)
