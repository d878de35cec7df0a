"""Passages that occur more than once in a corpus, found by fixed-block anchors.

A run of ``span`` words always contains one whole reference block if every text
is cut, from its first word, into blocks of (span + 1) // 2 words. Those blocks
are the index, a fraction of all words; every rolling window of the block's
length probes it. Hits are then extended: all windows of ``span`` words around
them are compared, now exactly, and overlapping repeats merge into maximal ones.

Both comparisons run as one exchange: hashes travel packed in arrays, one row per
hash range and batch of texts, not one row per word. A hash that a batch holds
several times is settled there and indexed once, so a passage that fills a third
of the corpus adds one entry per batch of texts and not one per copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowmetrics.llm import words
from flowmetrics.llm.packing import by_range, groups, record, runs
from flowmetrics.llm.store import keep, shuffle_partitions, table

# One hash range is compared in memory at once: the hashes of about this much text.
RANGE_BYTES = 64 << 20
# Ranges of a small corpus, so that its comparison still runs in parallel.
LEAST_RANGES = 24

_INDEX, _PROBE, _BOTH, _SETTLED = range(4)
_PACKED = "part int, kind int, origin long, docs binary, counts binary, hashes binary"
_FOUND = "doc_id long, hashes binary"


def _packed(kind: int, at: np.ndarray, ids: np.ndarray, hashes: np.ndarray, parts: int, origin: int, width: type) -> Iterator[tuple]:
    """One row per hash range for the hashes at ``at``, which are in the order of their documents."""
    for part, own in by_range(hashes[at], parts):
        docs = counts = b""
        if kind != _INDEX:
            of = ids[at[own]]
            docs, counts = of[runs(of)].tobytes(), np.diff(runs(of), append=len(of)).astype(np.int32).tobytes()
        yield part, kind, origin, docs, counts, hashes[at[own]].astype(width).tobytes()


def _exchange_rows(ids: np.ndarray, hashes: np.ndarray, indexed: np.ndarray | None, parts: int, origin: int, width: type) -> list[tuple]:
    """What one batch of texts sends: ``indexed`` marks reference blocks; None means every window is one."""
    order = np.argsort(hashes, kind="stable")
    same = np.diff(hashes[order]) == 0
    repeated = np.zeros(len(hashes), bool)
    repeated[order[1:]] |= same
    repeated[order[:-1]] |= same
    reference = np.flatnonzero(repeated if indexed is None else indexed)
    reference = reference[np.unique(hashes[reference], return_index=True)[1]]
    sent = [
        (_INDEX, reference),
        (_BOTH if indexed is None else _PROBE, np.flatnonzero(~repeated)),
        (_SETTLED, np.flatnonzero(repeated)),
    ]
    return [row for kind, at in sent for row in _packed(kind, at, ids, hashes, parts, origin, width)]


def _matches(batches: Iterator[pa.RecordBatch], width: type) -> Iterator[pa.RecordBatch]:
    """Hashes of each document that also occur elsewhere, from rows sorted by hash range."""
    for _, group in groups(batches):
        index = [(np.frombuffer(r[5], width), r[2]) for r in group if r[1] in (_INDEX, _BOTH)]
        known = np.concatenate([h for h, _ in index]) if index else np.zeros(0, width)
        order = np.argsort(known, kind="stable")
        origins = np.repeat([o for _, o in index], [len(h) for h, _ in index])[order]
        known, first, count = np.unique(known[order], return_index=True, return_counts=True)
        found = []
        for _, kind, origin, docs, counts, packed in group:
            if kind == _INDEX:
                continue
            hashes = np.frombuffer(packed, width)
            hit = np.full(len(hashes), kind == _SETTLED)
            if kind != _SETTLED and len(known):
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = (known[at] == hashes) & ((count[at] > 1) | (origins[first[at]] != origin))
            docs, ends = np.frombuffer(docs, np.int64), np.cumsum(np.frombuffer(counts, np.int32))
            of = np.searchsorted(ends, np.flatnonzero(hit), side="right")
            hashes = hashes[hit]
            edges = runs(of)
            for start, end in zip(edges, np.append(edges[1:], len(of))):
                found.append((int(docs[of[start]]), hashes[start:end].tobytes()))
        if found:
            yield record(found, _FOUND)


def _found(packed: DataFrame, width: type) -> DataFrame:
    """Per document, the list of its hashes that occur elsewhere too."""
    dealt = packed.repartition(shuffle_partitions(packed.sparkSession), "part").sortWithinPartitions("part")
    matches = dealt.mapInArrow(lambda b: _matches(b, width), _FOUND)
    return matches.groupBy("doc_id").agg(F.collect_list("hashes").alias("hashes"))


def _ranges(texts: DataFrame) -> int:
    """Number of hash ranges: it follows the size of the texts, not the session's partitions."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(LEAST_RANGES, -(-size // RANGE_BYTES))


def _ids(batch: pa.RecordBatch, at: int, found: words.Words) -> np.ndarray:
    """Document of each word of a block that starts at row ``at``."""
    return np.repeat(batch.column(0).slice(at, len(found.first) - 1).to_numpy(), np.diff(found.first))


def _among(hashes: np.ndarray, lists: pa.Array, width: type) -> np.ndarray:
    """Whether each hash is in one of the lists of packed hashes."""
    packed = b"".join(x for own in lists.to_pylist() for x in own or ())
    return np.isin(hashes.astype(width), np.frombuffer(packed, width))


def _covered(n: int, starts: np.ndarray, size: int) -> np.ndarray:
    """Which of ``n`` places lie within ``size`` places from one of ``starts`` on."""
    edges = np.bincount(starts, minlength=n + size) - np.bincount(starts + size, minlength=n + size)[: n + size]
    return np.cumsum(edges)[:n] > 0


def _anchors(batches: Iterator[pa.RecordBatch], block: int, parts: int) -> Iterator[pa.RecordBatch]:
    origin = TaskContext.get().partitionId() << 32
    for batch in batches:
        for at, texts in words.blocks(batch.column(1)):
            found = words.split(texts)
            starts, hashes = found.windows(block)
            in_text = starts - np.repeat(found.first[:-1], np.diff(found.first))[starts]
            ids = _ids(batch, at, found)[starts]
            yield record(_exchange_rows(ids, hashes, in_text % block == 0, parts, origin, np.uint32), _PACKED)
            origin += 1


def _extensions(batches: Iterator[pa.RecordBatch], block: int, span: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Windows of ``span`` words that contain a hit."""
    origin = TaskContext.get().partitionId() << 32
    for batch in batches:
        for at, texts in words.blocks(batch.column(1)):
            found = words.split(texts)
            starts, hashes = found.windows(block)
            hits = starts[_among(hashes, batch.column(2).slice(at, len(texts)), np.uint32)]
            near = _covered(len(found) + span, hits, span - block + 1)[span - block :]
            starts, hashes = found.windows(span)
            chosen = near[starts]
            ids = _ids(batch, at, found)[starts[chosen]]
            yield record(_exchange_rows(ids, hashes[chosen], None, parts, origin, np.uint64), _PACKED)
            origin += 1


def _without_repeats(batches: Iterator[pa.RecordBatch], span: int, carried: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in words.blocks(batch.column(1)):
            found = words.split(texts)
            starts, hashes = found.windows(span)
            repeats = starts[_among(hashes, batch.column(2).slice(at, len(texts)), np.uint64)]
            removed = _covered(len(found), repeats, span)
            count = np.add.reduceat(np.append(removed, 0), found.first[:-1]) * (np.diff(found.first) > 0)
            kept = list(texts.to_pylist())
            for i in np.flatnonzero(count):
                own = slice(found.first[i], found.first[i + 1])
                edges = np.flatnonzero(np.diff(removed[own], prepend=True, append=True))
                start, end = found.start[own], np.append(found.start[own], found.end[own][-1])
                pieces = [found.data[start[a] : end[b]].tobytes() for a, b in edges.reshape(-1, 2)]
                kept[i] = b"".join(pieces).decode().rstrip(" \t\n\v\f\r")
            rest = [column.slice(at, len(texts)) for column in batch.columns[3:]]
            yield pa.record_batch(
                [pa.array(kept, pa.string()), pa.array(np.diff(found.first)), pa.array(count.astype(np.int64)), *rest],
                ["text", "n_words", "n_removed", *carried],
            )


def without_repeats(docs: DataFrame, *, span: int = 35, carry: Column | None = None) -> DataFrame:
    """Remove from ``docs`` (doc_id, text) every passage that occurs more than once.

    A word goes if it lies in ``span`` consecutive words of one text that also start
    anywhere else, in the same text or another; every copy goes, the first included.
    Passages are judged on the input, not on what is left. Returns doc_id, text (what
    is left, with its white space), n_words (of the input), n_removed and, if ``carry``
    is given, its value in a column ``carried``.

    Null and empty texts give an empty text and no words. Rows without a doc_id are
    compared like others. Rows repeated under one doc_id count as further copies. Other
    columns of ``docs`` are ignored.
    """
    rest = [F.col("doc_id"), *([] if carry is None else [carry.alias("carried")])]
    # Hits travel by doc_id; rows without one share the hits of the id -1, which are repeats for them too.
    texts = docs.select(F.coalesce("doc_id", F.lit(-1)).alias("_id"), "text", F.struct(*rest).alias("_rest"))
    block, parts = (span + 1) // 2, _ranges(texts)
    bare = texts.drop("_rest")
    anchors = keep(_found(bare.mapInArrow(lambda b: _anchors(b, block, parts), _PACKED), np.uint32), "anchor-hits")
    windows = bare.join(anchors.withColumnRenamed("doc_id", "_id"), "_id").mapInArrow(lambda b: _extensions(b, block, span, parts), _PACKED)
    repeats = keep(_found(windows, np.uint64), "repeats").withColumnRenamed("doc_id", "_id")
    schema = StructType().add("text", "string").add("n_words", "long").add("n_removed", "long").add(texts.schema["_rest"])
    left = texts.join(repeats, "_id", "left").select("_id", "text", "hashes", "_rest").mapInArrow(lambda b: _without_repeats(b, span, ["_rest"]), schema)
    return left.select("_rest.doc_id", "text", "n_words", "n_removed", *([] if carry is None else ["_rest.carried"]))


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of all documents and how many lie in repeated runs of 35 words; digest of the rest."""
    left = without_repeats(table(spark, source_dir, "documents"), span=35)
    kept = F.trim(F.regexp_replace("text", "[ \\t-\\r]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
