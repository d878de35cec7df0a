"""Language identification from averaged, hashed subword embeddings.

A text is the mean embedding of its subwords, byte n-grams of a word and its
edges, hashed into a fixed number of rows; a linear softmax gives a probability
per language. Both are trained together by stochastic gradient descent on a
bounded sample. As everything after the mean is linear, each hashed row has a
fixed score per language, so a text costs one table lookup per subword.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowmetrics.llm import words
from flowmetrics.llm.packing import record
from flowmetrics.llm.store import keep, table

BUCKETS, DIMENSIONS, ORDERS = 1 << 14, 16, (2, 3, 4)
#: Labelled texts per language that training looks at.
SAMPLE_PER_LANGUAGE = 400
_LETTER = regex.compile(r"\p{L}")

_CODES = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]
_CODES[words.SPACES] = _CODES[32]


def _subwords(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, hashed n-grams of all texts end to end, and where each text's begin."""
    data, offsets = words.buffers(texts)
    codes, space = _CODES[data], words.SPACES[data]
    limit = np.repeat(offsets[1:], np.diff(offsets))
    for order in ORDERS:
        n = max(len(data) - order + 1, 0)
        whole = np.arange(n) + order <= limit[:n]
        hashes = np.zeros(n, np.uint64)
        for i in range(order):
            hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + n]
            if 0 < i < order - 1:
                whole &= ~space[i : i + n]
        at = np.flatnonzero(whole)
        yield (words.mix(hashes[at]) % np.uint64(BUCKETS)).astype(np.int64), np.searchsorted(at, offsets)


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct subword rows of each labelled text and their share of the text."""
    for batch in batches:
        for at, texts in words.blocks(batch.column(1)):
            rows = []
            found = list(_subwords(texts))
            for i in range(len(texts)):
                bag = np.bincount(np.concatenate([h[edges[i] : edges[i + 1]] for h, edges in found]), minlength=BUCKETS)
                present = np.flatnonzero(bag)
                share = bag[present] / max(bag.sum(), 1)
                rows.append((batch.column(2)[at + i].as_py(), present.astype(np.int32).tobytes(), share.astype(np.float32).tobytes()))
            yield record(rows, "lang string, rows binary, shares binary")


@dataclass
class LanguageModel:
    """Scores per subword row and language, and how to read them.

    ``sharpness`` calibrates the softmax; texts under ``least`` confidence are rejected.
    """

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    least: float = 0.0


def _softmax(logits: np.ndarray) -> np.ndarray:
    p = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return p / p.sum(axis=-1, keepdims=True)


def _fit(bags: list[tuple[np.ndarray, np.ndarray]], target: np.ndarray, languages: int, epochs: int = 6) -> tuple[np.ndarray, np.ndarray]:
    """Embeddings and softmax by stochastic gradient descent; returns row scores and bias."""
    random = np.random.Generator(np.random.PCG64(5))
    rows = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights, bias = random.normal(0, 0.1, (DIMENSIONS, languages)).astype(np.float32), np.zeros(languages, np.float32)
    for epoch in range(epochs):
        rate = 20.0 * (1 - epoch / epochs)
        for i in random.permutation(len(bags)):
            at, share = bags[i]
            mean = share @ rows[at]
            error = _softmax(mean @ weights + bias)
            error[target[i]] -= 1
            back = weights @ error
            weights -= 0.02 * rate * np.outer(mean, error)
            bias -= 0.001 * rate * error
            rows[at] -= rate * np.outer(share, back)
    return rows @ weights, bias


def train(labelled: DataFrame) -> LanguageModel:
    """Fit a model to ``labelled`` (doc_id, text, lang).

    At most SAMPLE_PER_LANGUAGE texts of each language are used, chosen by a hash of
    doc_id, each of them whole. A fifth of them calibrates: it sets how sharp the
    probabilities are, and the confidence that all but one in a thousand correctly
    identified texts reach, 0.5 at most, below which a text is rejected.
    """
    by_chance = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    usable = labelled.select("doc_id", "text", "lang").filter("lang IS NOT NULL AND text RLIKE '\\\\p{L}'")
    chosen = keep(usable.select("doc_id", "lang").withColumn("_n", F.row_number().over(by_chance)).filter(F.col("_n") <= SAMPLE_PER_LANGUAGE), "language-sample")
    sample = usable.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")
    bags = sample.select("doc_id", "text", "lang").mapInArrow(_bags, "lang string, rows binary, shares binary").collect()
    languages = sorted({b.lang for b in bags})
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0))
    bags.sort(key=lambda b: bytes(b.rows) + bytes(b.shares))
    target = np.array([languages.index(b.lang) for b in bags])
    features = [(np.frombuffer(b.rows, np.int32), np.frombuffer(b.shares, np.float32)) for b in bags]
    held = np.arange(len(bags)) % 5 == 4
    fitted = np.flatnonzero(~held)
    scores, bias = _fit([features[i] for i in fitted], target[fitted], len(languages))
    model = LanguageModel(languages, scores, bias)
    if held.any():
        logits = np.stack([share @ scores[at] + bias for (at, share), h in zip(features, held) if h])
        truth = (np.arange(len(logits)), target[held])
        choices = np.geomspace(0.1, 10, 41)
        model.sharpness = float(min(choices, key=lambda s: -np.log(_softmax(s * logits)[truth] + 1e-12).mean()))
        p = _softmax(model.sharpness * logits)
        right = p.max(axis=1)[p.argmax(axis=1) == truth[1]]
        model.least = float(min(0.5, np.quantile(right, 0.001))) if len(right) else 0.0
    return model


def _identify(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    tables = np.ascontiguousarray(model.scores.T.astype(np.float32))
    for batch in batches:
        for at, texts in words.blocks(batch.column(1)):
            total, count = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts))
            for hashes, edges in _subwords(texts):
                count += np.diff(edges)
                filled = np.flatnonzero(np.diff(edges))
                for language, scores in enumerate(tables):
                    total[filled, language] += np.add.reduceat(scores[hashes], edges[filled], dtype=np.float64) if len(filled) else 0
            p = _softmax(model.sharpness * (total / np.maximum(count, 1)[:, None] + model.bias)) if model.languages else None
            letters = np.array([_LETTER.search(t) is not None for t in texts.to_pylist()]) & (p is not None)
            best = p.argmax(axis=1) if p is not None else np.zeros(len(texts), int)
            score = np.where(letters, p.max(axis=1) if p is not None else 0, 0.0)
            names = [model.languages[b] if known else "und" for b, known in zip(best, letters)]
            yield pa.record_batch(
                [batch.column(0).slice(at, len(texts)), pa.array(names), pa.array(score), pa.array(~letters | (score < model.least))],
                ["doc_id", "lang_pred", "score", "rejected"],
            )


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every whole text of ``docs`` (doc_id, text).

    Returns doc_id, lang_pred, score (calibrated probability) and rejected. Texts that
    are null or have no letter get ``und`` with score 0 and are rejected, as are texts
    whose score is under the model's threshold. So is every text if the model was
    trained on nothing. Other columns of ``docs`` are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(
        lambda b: _identify(b, model), "doc_id long, lang_pred string, score double, rejected boolean"
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Languages of all documents; those whose crc32(doc_id) mod 4 is 2 are held out of training."""
    docs = table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train(docs.filter(~held_out))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
