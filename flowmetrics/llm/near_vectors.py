"""Near-duplicate embeddings: binary codes from iterative quantisation, multi-index tables, exact reranking.

A rotation is learned that turns vectors to where their signs say most about them; the
signs are a vector's code. Codes are cut into pieces, one per table, and vectors that
agree in a whole piece meet in a bucket. There their own values decide. The sample behind
the rotation counts with its mirror image, so it is centred where cosines are measured and
each bit splits it evenly.

Pieces are a few bits longer than it takes to number the vectors, so strangers rarely
meet; the number of tables follows from the share of pairs just at the threshold that
may be missed. Both hold at any size. Equal vectors are one entry. A large bucket is
cut into slots, and every two slots meet in a task of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.llm.components import connected_components
from flowmetrics.llm.store import keep, shuffle_partitions, table

#: Distinct vectors that the rotations are learned from, chosen by hash.
SAMPLE = 4000
#: Members of a bucket that meet in one task, about half of them from each slot.
SLOT = 1024
_ROUNDS = 30


def learn_rotation(sample: np.ndarray, seed: int) -> np.ndarray:
    """Orthogonal matrix R that brings ``sample`` @ R close to its own signs."""
    start = np.random.Generator(np.random.PCG64(seed)).standard_normal((sample.shape[1],) * 2)
    rotation = np.linalg.qr(start)[0]
    for _ in range(_ROUNDS if len(sample) else 0):
        left, _, right = np.linalg.svd(sample.T @ np.sign(sample @ rotation))
        rotation = left @ right
    return rotation


def tables_for(n: int, cosine: float, missed: float) -> tuple[int, int]:
    """Bits of a piece, and how many pieces let at most ``missed`` of the pairs at ``cosine`` pass unseen."""
    bits = max(8, math.ceil(math.log2(max(n, 2))) + 3)
    agree = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(missed) / math.log1p(-agree))) if agree < 1 else 1


def _units(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, also where their squares would overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _by_length(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and unit vectors of the lists of each length."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        yield at, _units(column.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).reshape(len(at), size))


def _pieces(batches: Iterator[pa.RecordBatch], rotations: dict[int, list[np.ndarray]], bits: int, tables: int) -> Iterator[pa.RecordBatch]:
    """One number per table for each vector: its piece of the code, after the vector's length."""
    powers = 1 << np.arange(bits, dtype=np.int64)
    for batch in batches:
        keys = np.zeros((len(batch), tables), np.int64)
        for at, units in _by_length(batch.column(1)):
            size = units.shape[1]
            turns = rotations.get(size) or [learn_rotation(np.zeros((0, size)), i) for i in range(-(-bits * tables // size))]
            code = np.hstack([units @ r > 0 for r in turns])[:, : bits * tables]
            keys[at] = code.reshape(len(at), tables, bits) @ powers + (size << bits)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, tables, dtype=np.int32)), pa.array(keys.ravel()))
        yield pa.record_batch([batch.column(0), lists], ["node", "pieces"])


def _linked(cell: list[dict], cosine: float) -> list[tuple[int, int, int]]:
    """Members of a cell that link there for the first time: node, rows it links to, and a node it is joined to."""
    first, second, at = cell[0]["first"], cell[0]["second"], cell[0]["at"]
    units = _units(np.array([m["vector"] for m in cell]))
    near = np.triu(units @ units.T >= cosine, 1)
    if first != second:
        slot = np.array([m["slot"] for m in cell])
        near &= slot[:, None] != slot
    if not near.any():
        return []
    pieces = np.array([m["pieces"][:at] for m in cell], np.int64).reshape(len(cell), at)
    for piece in pieces.T:
        near &= piece[:, None] != piece
    near |= near.T
    nodes, copies = np.array([m["node"] for m in cell]), np.array([m["copies"] for m in cell])
    label = np.where(near.any(axis=1), nodes, np.iinfo(np.int64).max)
    while True:
        least = np.minimum(label, np.where(near, label, np.iinfo(np.int64).max).min(axis=1))
        if (least == label).all():
            break
        label = least
    return [(int(nodes[i]), int(near[i] @ copies), int(label[i])) for i in np.flatnonzero(near.any(axis=1))]


def _compare(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    members = (row for batch in batches for row in batch.to_pylist())
    for _, cell in groupby(members, key=lambda m: (m["at"], m["piece"], m["first"], m["second"])):
        if found := _linked(list(cell), cosine):
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found)], ["node", "links", "to"])


def _cells(entries: DataFrame) -> DataFrame:
    """Buckets of two members or more (node, at, piece), cut into pairs of slots ``first`` <= ``second``."""
    sizes = entries.groupBy("at", "piece").agg(F.count(F.lit(1)).alias("_size")).filter("_size > 1")
    slots = F.ceil(F.col("_size") / (SLOT // 2))
    shared = entries.join(sizes, ["at", "piece"]).withColumn("_slots", F.when(F.col("_size") <= SLOT, 1).otherwise(slots))
    slot = F.pmod(F.xxhash64("node"), F.col("_slots"))
    # Two slots meet in one cell; a lone slot meets itself there.
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_slots") - 1))
    met = shared.withColumn("slot", slot).withColumn("_other", other)
    return met.select("node", "at", "piece", "slot", F.least("slot", "_other").alias("first"), F.greatest("slot", "_other").alias("second"))


def near_vectors(embeddings: DataFrame, *, cosine: float = 0.95, missed: float = 0.01) -> DataFrame:
    """Link the rows of ``embeddings`` (vec_id, embedding) whose cosine is at least ``cosine``.

    Of the pairs just at the threshold about ``missed`` stay unseen, of closer ones fewer;
    no pair below it is linked. Returns one row per input row: vec_id, n_links (rows linked
    to it directly), component_id (the smallest vec_id that links reach, its own included)
    and kept (vec_id = component_id).

    Vectors that are null, empty, zero, or hold a null or non-finite component link with
    nothing, nor do vectors of different lengths. Rows repeated under one vec_id are rows
    each. A row without vec_id links like others, but names no component; it is kept if no
    row of its component has a vec_id. Other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).withColumn("_usable", usable)
    # Two seeds make 128 bits, which tell vectors apart in a table of any size.
    key: list[Column] = [F.xxhash64(F.lit(seed), "embedding").alias(f"_key{seed}") for seed in (1, 2)]
    keyed = rows.filter("_usable").select("vec_id", "embedding", *key)
    classes = keyed.groupBy("_key1", "_key2").agg(
        F.min("vec_id").alias("least"), F.count(F.lit(1)).alias("copies"), F.any_value("embedding").alias("vector")
    )
    classes = keep(classes.withColumn("node", F.monotonically_increasing_id()), "vector-classes")
    links, labels = _links(classes, cosine, missed)

    known = classes.select("_key1", "_key2", "node", "least", "copies").join(links, "node", "left").join(labels, "node", "left")
    known = known.withColumn("_component", F.coalesce("component", "node"))
    names = known.groupBy("_component").agg(F.min("least").alias("component_id"))
    known = known.join(names, "_component").select("_key1", "_key2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    found = keyed.drop("embedding").join(known, ["_key1", "_key2"]).select("vec_id", "n_links", "component_id")
    alone = rows.filter("NOT _usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _links(classes: DataFrame, cosine: float, missed: float) -> tuple[DataFrame, DataFrame]:
    """(node, links): rows that each class links to besides its own; (node, component): classes that links connect."""
    bits, tables = tables_for(classes.count(), cosine, missed)
    sample = classes.select("node", "vector").orderBy(F.xxhash64("node"), "node").limit(SAMPLE).toArrow()
    rotations = {}
    if len(sample):
        for _, units in _by_length(sample.column(1).combine_chunks()):
            rotations[units.shape[1]] = [learn_rotation(units, i) for i in range(-(-bits * tables // units.shape[1]))]
    coded = classes.select("node", "vector").mapInArrow(lambda b: _pieces(b, rotations, bits, tables), "node long, pieces array<long>")
    coded = keep(coded, "vector-codes")
    cells = _cells(coded.select("node", F.posexplode("pieces").alias("at", "piece")))
    members = cells.join(coded, "node").join(classes.select("node", "copies", "vector"), "node")
    cell = ["at", "piece", "first", "second"]
    dealt = members.repartition(shuffle_partitions(classes.sparkSession), *cell).sortWithinPartitions(*cell)
    found = keep(dealt.mapInArrow(lambda b: _compare(b, cosine), "node long, links long, to long"), "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    return links, connected_components(found.select(F.col("node").alias("a"), F.col("to").alias("b"))).toDF("node", "component")


def embedding_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.95."""
    return near_vectors(table(spark, source_dir, "embeddings"), cosine=0.95)
