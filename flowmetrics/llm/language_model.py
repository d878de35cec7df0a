"""Scores texts with an n-gram model held in a log-frequency Bloom filter.

Counts of words and word pairs come from the whole training text. Words keep exact
counts. The pairs, which are many more, lie in a filter that does not store them: a
pair of count c enters once for each level 1, 2, ... up to 1 + log(c), and a lookup
probes level after level until one is missing. A wrong answer is rare and costs one
level at most in most cases.

The model grows with the training text, so no task holds all of it. It is split by
hash range, and each part of the filter is as large as its range needs. Texts are
scored in groups: a group asks every range once for the distinct words and pairs it
has there, and the answers meet the group's texts again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.llm import words
from flowmetrics.llm.packing import by_range, groups, record, runs
from flowmetrics.llm.store import keep, shuffle_partitions, table

#: Texts that share their lookups; larger groups repeat fewer n-grams.
GROUP_BYTES = 1 << 23
#: Counts on one level differ by less than this factor.
LEVEL_BASE = 1.5
PROBES = 6
BITS_PER_ENTRY = 11

_END = np.array([0x9E3779B97F4A7C15], np.uint64)
_WORDS, _PAIRS, _TEXTS = range(3)
#: Low bits of the hashes that are not sent. 46 bits tell pairs apart far better than the filter does.
_UNSENT = {_WORDS: 0, _PAIRS: 18}
_COUNTS = "part int, kind int, grams binary, counts binary"
_MODEL = "part int, kind int, grams binary, counts binary, types long, tokens long, once long"
_ASKED = "part int, kind int, origin long, grams binary, counts binary"
_ANSWERS = "origin long, kind int, part int, data binary"
_RESULT = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and one end mark, and where each text begins."""
    every, starts = [], [np.zeros(1, np.int64)]
    for _, block in words.blocks(texts):
        found = words.split(block, lower=True)
        first = found.first + np.arange(len(found.first))
        hashes = np.empty(first[-1], np.uint64)
        ends = np.zeros(len(hashes), bool)
        ends[first[1:] - 1] = True
        hashes[ends], hashes[~ends] = _END, found.hash
        every.append(hashes)
        starts.append(starts[-1][-1] + first[1:])
    return np.concatenate(every), np.concatenate(starts)


def _pairs(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it; a text's first token follows the end mark."""
    before = np.roll(hashes, 1)
    before[first[:-1]] = _END
    return words.mix(hashes + words.mix(before)) >> np.uint64(_UNSENT[_PAIRS]) << np.uint64(_UNSENT[_PAIRS])


def _pack(hashes: np.ndarray, kind: int) -> bytes:
    """Sorted hashes as the first one and the steps between them, in as few bytes as the largest step takes."""
    hashes = hashes >> np.uint64(_UNSENT[kind])
    steps = np.diff(hashes)
    width = (int(steps.max(initial=0)).bit_length() + 7) // 8
    return bytes([width]) + hashes[:1].tobytes() + steps.view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _unpack(data: bytes, kind: int) -> np.ndarray:
    width = data[0]
    steps = np.zeros(((len(data) - 9) // width if width else 0, 8), np.uint8)
    steps[:, :width] = np.frombuffer(data, np.uint8, offset=9).reshape(len(steps), width)
    hashes = np.cumsum(np.append(np.frombuffer(data, np.uint64, 1, 1), steps.view(np.uint64).ravel()), dtype=np.uint64)
    return hashes << np.uint64(_UNSENT[kind])


def _count(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in words.blocks(batch.column(0), GROUP_BYTES):
            hashes, first = _tokens(texts)
            for kind, found in ((_WORDS, hashes), (_PAIRS, _pairs(hashes, first))):
                grams, counts = np.unique(found, return_counts=True)
                counts = counts.astype(np.uint32)
                yield record([(part, kind, _pack(grams[own], kind), counts[own].tobytes()) for part, own in by_range(grams, parts)], _COUNTS)


def levels(counts: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log(counts) / math.log(LEVEL_BASE) + 1e-9).astype(np.int64)


def level_counts(level: np.ndarray) -> np.ndarray:
    """The smallest count of each level; 0 for level 0."""
    return np.where(level > 0, np.ceil(LEVEL_BASE ** (level - 1.0) - 1e-9), 0.0)


def _places(hashes: np.ndarray, level: int, bits: int) -> Iterator[np.ndarray]:
    """Bit positions of n-grams on a level, one array per probe."""
    key = words.mix(hashes + np.uint64(0x632BE59BD9B4E019 * level % 2**64))
    step = words.mix(key) | np.uint64(1)
    for probe in range(PROBES):
        yield ((key + np.uint64(probe) * step) >> np.uint64(20)) % np.uint64(bits)


def count_filter(hashes: np.ndarray, counts: np.ndarray) -> bytes:
    """A filter that holds every one of ``hashes`` on all levels up to that of its count."""
    top = levels(counts)
    held = np.zeros(64 + 8 * math.ceil(BITS_PER_ENTRY * int(top.sum()) / 8), bool)
    for level in range(1, top.max(initial=0) + 1):
        for at in _places(hashes[top >= level], level, len(held)):
            held[at] = True
    return np.packbits(held, bitorder="little").tobytes()


def filtered_levels(data: bytes, hashes: np.ndarray) -> np.ndarray:
    """The level of each n-gram in a filter; 0 for those it does not hold."""
    held = np.frombuffer(data, np.uint8)
    level, present, step = np.zeros(len(hashes), np.uint8), np.arange(len(hashes)), 1
    while len(present):
        found = np.ones(len(present), bool)
        for at in _places(hashes[present], step, 8 * len(held)):
            found &= (held[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        present = present[found]
        level[present] = step
        step += 1
    return level


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The model's part of each hash range: a table of words and a filter of pairs."""
    for part, group in groups(batches):
        for kind in (_WORDS, _PAIRS):
            own = [r for r in group if r[1] == kind]
            if own:
                hashes = np.concatenate([_unpack(r[2], kind) for r in own])
                order = np.argsort(hashes, kind="stable")
                hashes, counts = hashes[order], np.concatenate([np.frombuffer(r[3], np.uint32) for r in own]).astype(np.int64)[order]
                edges = runs(hashes)
                hashes, counts = hashes[edges], np.add.reduceat(counts, edges)
                held = (_pack(hashes, kind), counts.tobytes()) if kind == _WORDS else (count_filter(hashes, counts), b"")
                yield record([(part, kind, *held, len(counts), int(counts.sum()), int((counts == 1).sum()))], _MODEL)


def _ask(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Per group of texts the texts themselves, and its distinct words and pairs for each hash range."""
    task, n = TaskContext.get().partitionId(), 0
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=3))
    for batch in batches:
        for at, texts in words.blocks(batch.column(1), GROUP_BYTES):
            own = pa.record_batch([batch.column(0).slice(at, len(texts)), texts], ["doc_id", "text"])
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, own.schema, options=options) as stream:
                stream.write_batch(own)
            origin = (task << 32) + n
            rows = [((task + n) % parts, _TEXTS, origin, sink.getvalue().to_pybytes(), b"")]
            hashes, first = _tokens(texts)
            for kind, found in ((_WORDS, hashes), (_PAIRS, _pairs(hashes, first))):
                grams = np.unique(found)
                rows += [(part, kind, origin, _pack(grams[at_part], kind), b"") for part, at_part in by_range(grams, parts)]
            yield record(rows, _ASKED)
            n += 1


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the words and levels of the pairs that each group asked for, in the order of their hashes."""
    for part, group in groups(batches):
        model = {r[1]: r[3:] for r in group if r[2] < 0}
        known = _unpack(model[_WORDS][0], _WORDS) if _WORDS in model else _END
        counts = np.frombuffer(model[_WORDS][1], np.int64) if _WORDS in model else np.zeros(1, np.int64)
        for _, kind, origin, data, _ in group:
            if origin < 0:
                continue
            if kind == _WORDS:
                hashes = _unpack(data, kind)
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                data = np.where(known[at] == hashes, counts[at], 0).tobytes()
            elif kind == _PAIRS:
                hashes = _unpack(data, kind)
                data = (filtered_levels(model[kind][0], hashes) if kind in model else np.zeros(len(hashes), np.uint8)).tobytes()
            yield record([(origin, kind, part, data)], _ANSWERS)


def _score(batches: Iterator[pa.RecordBatch], word: dict, pair: dict) -> Iterator[pa.RecordBatch]:
    """One row per text of each group, from its texts and the answers in hash order.

    p(w | v) = s * c(v w) / c(v) + (1 - s) * p(w), where s is the share of pairs seen
    more than once (Good and Turing's estimate that the next pair is a known one).
    Pair counts round down, so sums stay below 1. There are taken to be as many unseen
    words as words seen once, each as likely as one of those.
    """
    seen = 1 - (pair["once"] + 1) / (pair["tokens"] + 1)
    for _, group in groups(batches):
        answers = {kind: b"".join(r[3] for r in group if r[1] == kind) for kind in (_WORDS, _PAIRS, _TEXTS)}
        own = pa.ipc.open_stream(answers[_TEXTS]).read_next_batch()
        hashes, first = _tokens(own.column(1))
        counts = np.frombuffer(answers[_WORDS], np.int64)[np.unique(hashes, return_inverse=True)[1]]
        pairs = level_counts(np.arange(256))[np.frombuffer(answers[_PAIRS], np.uint8)][np.unique(_pairs(hashes, first), return_inverse=True)[1]]
        before = np.roll(counts, 1)
        before[first[:-1]] = counts[first[1] - 1]
        known = np.where(before > 0, seen, 0.0)
        p = known * np.minimum(pairs / np.maximum(before, 1), 1) + (1 - known) * np.maximum(counts, 1) / (word["tokens"] + word["once"] + 1)
        n_tokens = np.diff(first)
        base = np.add.reduceat(np.log10(counts + 1.0), first[:-1]) - n_tokens * math.log10(word["tokens"] + word["types"] + 1)
        n_known = np.add.reduceat((counts > 0).astype(np.int64), first[:-1])
        columns = [n_tokens, n_known, np.full(len(own), word["tokens"]), base, np.add.reduceat(np.log10(p), first[:-1])]
        yield pa.record_batch([own.column(0), *map(pa.array, columns)], [f.split()[0] for f in _RESULT.split(", ")])


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text) with a model of the texts of ``training``.

    A-Z count as a-z; every text ends with an end mark, which is a token too.
    Returns doc_id, n_tokens, n_known (tokens that occur in training), train_tokens,
    base_score (log10 probability under exact add-one word counts) and score (the
    model's log10 probability of the text). Every word and pair of the training texts
    counts, however many there are.

    Null and empty texts are one end mark. Without training texts every token is
    unknown. A null doc_id stays null. Other columns are ignored.
    """
    parts = shuffle_partitions(docs.sparkSession)

    def by_part(rows: DataFrame) -> DataFrame:
        return rows.repartition(parts, "part").sortWithinPartitions("part")

    counted = training.select("text").mapInArrow(lambda b: _count(b, parts), _COUNTS)
    model = keep(by_part(counted).mapInArrow(_merge, _MODEL), "ngram-model")
    names = ("types", "tokens", "once")
    sums = {r.kind: r.asDict() for r in model.groupBy("kind").agg(*(F.sum(n).alias(n) for n in names)).collect()}
    word, pair = (sums.get(kind, dict.fromkeys(names, 0)) for kind in (_WORDS, _PAIRS))

    asked = docs.select("doc_id", "text").mapInArrow(lambda b: _ask(b, parts), _ASKED)
    held = model.select("part", "kind", F.lit(-1).cast("long").alias("origin"), "grams", "counts")
    answers = by_part(asked.union(held)).mapInArrow(_answer, _ANSWERS)
    by_group = answers.repartition(parts, "origin").sortWithinPartitions("origin", "kind", "part")
    return by_group.mapInArrow(lambda b: _score(b, word, pair), _RESULT)


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of all documents; those whose crc32(doc_id) mod 7 is 2 are held out of training."""
    docs = table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = score_texts(docs, docs.filter(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
