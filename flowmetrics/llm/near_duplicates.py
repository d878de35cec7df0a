"""Near-duplicate documents: minwise hashing with one permutation, and exact confirmation.

Each text becomes the set of its word shingles. One hash per shingle is enough
for a whole signature: the top bits choose a bin and the smallest hash of a bin
is its value. An empty bin takes the value of the first filled bin in a random
order of its own, so two sets still agree in a bin with the probability of their
Jaccard similarity. Documents that agree in all values of a band meet in a bucket.

Within a bucket only edges to one centre are tried, never all pairs: the member that
shares most buckets, which in a group of edited copies is close to the original. That
settles nearly all of a bucket. Members that are still apart from its largest component
are then compared with all others of the bucket on their full sets, inside tasks and in
slots of bounded size. So a link is lost only if its two documents share no bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.llm import words
from flowmetrics.llm.components import connected_components
from flowmetrics.llm.store import keep, shuffle_partitions, table

#: Narrow bands keep strangers apart: at a similarity of 0.5 few pairs share a bucket, at 0.8 almost all do.
BANDS, ROWS = 51, 10
_BINS = 512
#: Members of a bucket that meet in one task, of those that are compared one by one.
SLOT = 512
_random = np.random.Generator(np.random.PCG64(7))
_DONOR_ORDER = _random.permuted(np.tile(np.arange(_BINS), (_BINS, 1)), axis=1)
_BAND_CODES = _random.integers(1, 2**63, _BINS, dtype=np.uint64) | np.uint64(1)


def _shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    found = words.split(texts, lower=True)
    at, hashes = found.windows(size)
    edges = np.searchsorted(at, found.first)
    for i, (start, end) in enumerate(zip(edges[:-1], edges[1:])):
        if start < end:
            yield np.unique(hashes[start:end])
        elif found.first[i] < found.first[i + 1]:
            whole = found.hash[found.first[i] : found.first[i + 1]]
            yield words.mix((whole * words.powers(3, len(whole))).sum(keepdims=True, dtype=np.uint64))
        else:
            yield hashes[:0]


def band_hashes(shingles: np.ndarray) -> np.ndarray:
    """One hash per band of the set's signature."""
    bins = (shingles >> np.uint64(64 - _BINS.bit_length() + 1)).astype(np.int64)
    leading = np.flatnonzero(np.diff(bins, prepend=-1))
    signature = np.zeros(_BINS, np.uint64)
    filled = bins[leading]
    signature[filled] = shingles[leading]
    if len(filled) < _BINS:
        empty = np.setdiff1d(np.arange(_BINS), filled, assume_unique=True)
        signature[empty] = shingles[leading][_DONOR_ORDER[np.ix_(empty, filled)].argmin(axis=1)]
    coded = (words.mix(signature) * _BAND_CODES)[: BANDS * ROWS]
    return words.mix(coded.reshape(BANDS, ROWS).sum(axis=1, dtype=np.uint64))


def _signatures(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in words.blocks(batch.column(1)):
            counts, keys, bands = [], [], []
            for shingles in _shingle_sets(texts, size):
                counts.append(len(shingles))
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                bands.append(band_hashes(shingles).view(np.int64) if len(shingles) else np.zeros(0, np.int64))
            offsets = np.cumsum([0, *map(len, bands)]).astype(np.int32)
            yield pa.record_batch(
                [
                    batch.column(0).slice(at, len(texts)),
                    pa.array(counts, pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(bands))),
                ],
                ["doc_id", "n_shingles", "set_key", "bands"],
            )


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in words.blocks(batch.column(1)):
            sets = list(_shingle_sets(texts, size))
            offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            shingles = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sets).view(np.int64)))
            yield pa.record_batch([batch.column(0).slice(at, len(texts)), shingles], ["rep", "shingles"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (rep, centre) whose full sets reach the similarity."""
    pairs = pairs.join(sets.toDF("rep", "_a"), "rep").join(sets.toDF("centre", "_b"), "centre")
    shared, both = F.size(F.array_intersect("_a", "_b")), F.size("_a") + F.size("_b")
    measured = pairs.select("rep", "centre", shared.alias("_shared"), both.alias("_both"))
    return measured.filter(100 * F.col("_shared") >= percent * (F.col("_both") - F.col("_shared"))).select("rep", "centre")


def _shared_buckets(reps: DataFrame) -> DataFrame:
    """Rows (band, rep, n_shingles, weight) of buckets with two members or more."""
    rows = reps.select("rep", "n_shingles", F.explode("bands").alias("band"))
    sizes = rows.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1")
    members = keep(rows.join(sizes, "band"), "buckets")
    weights = members.groupBy("rep").agg(F.sum("size").alias("weight"))
    return keep(members.drop("size").join(weights, "rep"), "members")


def _apart(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Buckets that hold several components, dealt out to cells (band, row, column).

    Every member is in one row of cells; members outside the bucket's largest component
    are in one column too, so that each of them meets every member in some cell.
    """
    labelled = members.join(labels.toDF("rep", "_label"), "rep", "left").select("band", "rep", F.coalesce("_label", "rep").alias("component"))
    largest = labelled.groupBy("band", "component").count().groupBy("band").agg(
        F.sum("count").alias("_size"), F.max(F.struct("count", "component")).alias("_main")
    )
    apart = F.col("_size") - F.col("_main.count")
    rows, columns = F.ceil(F.col("_size") / SLOT), F.ceil(apart / SLOT)
    hashed = F.xxhash64("rep")
    own = labelled.join(largest.filter(apart > 0), "band").withColumn("_row", F.pmod(hashed, rows)).withColumn(
        "_column", F.when(F.col("component") != F.col("_main.component"), F.pmod(hashed, columns))
    )
    numbers = lambda n: F.sequence(F.lit(0).cast("long"), n - 1)
    across = F.transform(numbers(columns), lambda c: F.struct(F.col("_row").alias("row"), c.alias("column")))
    down = F.transform(numbers(rows), lambda r: F.struct(r.alias("row"), F.col("_column").alias("column")))
    cells = F.when(F.col("_column").isNull(), across).otherwise(F.array_union(across, down))
    dealt = own.withColumn("_cell", F.explode(cells))
    return dealt.select(
        "band", "_cell.row", "_cell.column", "rep", "component",
        (F.col("_cell.row") == F.col("_row")).alias("member"), F.coalesce(F.col("_cell.column") == F.col("_column"), F.lit(False)).alias("apart"),
    )


def _cell_links(cell: list[tuple], percent: int) -> Iterator[tuple[int, int]]:
    """Links of the members of a cell that are apart: one to each component that they reach."""
    sets = [np.asarray(c[7]) for c in cell]
    place = np.unique(np.concatenate(sets), return_inverse=True)[1]
    ends = np.cumsum([len(x) for x in sets])
    places = np.split(place, ends[:-1])
    members = [i for i, c in enumerate(cell) if c[5]]
    if not members:
        return
    joined = np.concatenate([places[i] for i in members])
    sizes = np.array([len(places[i]) for i in members])
    starts = np.cumsum(sizes) - sizes
    reps, components = (np.array([cell[i][k] for i in members]) for k in (3, 4))
    for i in (i for i, c in enumerate(cell) if c[6]):
        own = np.zeros(place.max() + 1, bool)
        own[places[i]] = True
        shared = np.add.reduceat(own[joined], starts, dtype=np.int64)
        linked = np.flatnonzero((100 * shared >= percent * (sizes + len(places[i]) - shared)) & (components != cell[i][4]))
        for first in np.unique(components[linked], return_index=True)[1]:
            yield cell[i][3], int(reps[linked[first]])


def _compared(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns[:7]), (x.values.to_numpy() for x in batch.column(7)))

    for _, cell in groupby(rows(), key=lambda row: row[:3]):
        if found := list(_cell_links(list(cell), percent)):
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b"])


def _components(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(rep, component) of every representative that a link reaches."""
    centres = members.groupBy("band").agg(F.max(F.struct("weight", "rep", "n_shingles")).alias("c"))
    smaller, larger = F.least("n_shingles", "c.n_shingles"), F.greatest("n_shingles", "c.n_shingles")
    tried = members.join(centres, "band").filter((F.col("rep") != F.col("c.rep")) & (100 * smaller >= percent * larger))
    links = _confirmed(tried.select("rep", F.col("c.rep").alias("centre")).distinct(), sets, percent)
    labels = connected_components(links.toDF("a", "b"))
    cell = ["band", "row", "column"]
    apart = _apart(members, labels).join(sets, "rep").select(*cell, "rep", "component", "member", "apart", "shingles")
    dealt = apart.repartition(shuffle_partitions(members.sparkSession), *cell).sortWithinPartitions(*cell)
    further = dealt.mapInArrow(lambda b: _compared(b, percent), "a long, b long")
    return connected_components(labels.toDF("a", "b").union(further)).toDF("rep", "component")


def near_duplicates(docs: DataFrame, *, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) whose shingle sets are similar.

    Two documents are linked if 100 * |A & B| >= ``percent`` * |A | B|, where A and
    B are their sets of ``shingle_words`` consecutive words, A-Z read as a-z. A text
    with fewer words is one shingle. Returns one row per input row: doc_id,
    n_shingles, component_id (the smallest doc_id that links reach, itself included)
    and kept (doc_id = component_id).

    Empty texts and null ones have no shingle and link with nothing. Rows without a
    doc_id take no part: their component_id is null and they are kept. Rows repeated
    under one doc_id get the same component. Other columns of ``docs`` are ignored.
    """
    texts = docs.select("doc_id", "text")
    signatures = keep(
        texts.mapInArrow(lambda b: _signatures(b, shingle_words), "doc_id long, n_shingles long, set_key binary, bands array<long>"),
        "signatures",
    )
    linkable = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    reps = linkable.groupBy("set_key").agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("r"))
    reps = keep(reps.select("set_key", F.col("r.doc_id").alias("rep"), "r.n_shingles", "r.bands"), "representatives")
    members = _shared_buckets(reps)
    candidates = members.select(F.col("rep").alias("doc_id")).distinct()
    sets = keep(
        texts.join(candidates, "doc_id", "left_semi").dropDuplicates(["doc_id"]).mapInArrow(lambda b: _sets(b, shingle_words), "rep long, shingles array<long>"),
        "sets",
    )
    labels = _components(members, sets, percent)
    found = reps.select("set_key", "rep").join(labels, "rep", "left").select("set_key", F.coalesce("component", "rep").alias("_found"))
    own = F.when(F.col("n_shingles") > 0, F.col("_found")).otherwise(F.col("doc_id"))
    return (
        signatures.join(found, "set_key", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), own).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, similarity 0.85."""
    return near_duplicates(table(spark, source_dir, "documents"), shingle_words=3, percent=85)
