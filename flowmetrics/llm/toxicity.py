"""Toxicity scores from gradient-boosted trees over a few dense text features.

Features are rates per word: words of a lexicon, how many of them stand near a
second-person pronoun, capitals, exclamation and other marks, and spellings that
hide letters. The lexicon is learned: words that toxic training texts hold far
more often than others. Words are compared without marks and digits, so ``id.iot!``
counts as ``idiot``. Isotonic regression on texts that the trees did not see turns
their output into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.llm import words
from flowmetrics.llm.packing import record
from flowmetrics.llm.store import keep, table

#: Labelled texts that training looks at.
SAMPLE = 12_000
LEXICON_WORDS = 1000
#: Words either side of a lexicon word in which a pronoun counts as near.
NEAR = 6
SECOND_PERSON = (
    "you your yours yourself youre ur u thou du dich dir dein deine deinen deiner dein ihr euch euer sie "
    "tu te toi ton ta tes vous votre vos usted ustedes ti tus vosotros os vuestro"
).split()

FEATURES = ["lexicon", "lexicon_words", "directed", "capitals", "shouted", "exclaimed", "marks", "obfuscated", "stretched", "length"]

_PLAIN = np.ones(256, bool)
_PLAIN[:128] = [chr(b).isalpha() or chr(b) in " \t\n\v\f\r" for b in range(128)]
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_LETTERS = _PLAIN & ~words.SPACES
_MARKS = ~_PLAIN


def _plain_words(texts: pa.Array) -> words.Words:
    """Words without ASCII marks and digits, A-Z as a-z in their hashes."""
    data, offsets = words.buffers(texts)
    plain = _PLAIN[data]
    offsets = np.append(0, np.cumsum(plain))[offsets]
    stripped = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[plain].tobytes()))
    return words.split(stripped, lower=True)


def _per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(flags))[first])


def _features(texts: pa.Array, lexicon: np.ndarray, pronouns: np.ndarray) -> np.ndarray:
    """One row of FEATURES per text; all are 0 for an empty text."""
    plain, full = _plain_words(texts), words.split(texts)
    n = np.maximum(np.diff(full.first), 1)
    listed = np.isin(plain.hash, lexicon)
    spoken = np.append(0, np.cumsum(np.isin(plain.hash, pronouns)))
    own = np.repeat(np.stack([plain.first[:-1], plain.first[1:]]), np.diff(plain.first), axis=1)
    at = np.arange(len(plain))
    near = listed & (spoken[np.minimum(at + NEAR + 1, own[1])] > spoken[np.maximum(at - NEAR, own[0])])

    data, offsets = words.buffers(texts)
    letters, upper, marks = (np.append(0, np.cumsum(table_[data])) for table_ in (_LETTERS, _UPPER, _MARKS))
    sizes = full.end - full.start
    own_upper, own_letters = upper[full.end] - upper[full.start], letters[full.end] - letters[full.start]
    inner = (sizes > 2) & (marks[full.end - 1] - marks[np.minimum(full.start + 1, full.end - 1)] > 0)
    hidden = inner & _LETTERS[data[full.end - 1]] & _LETTERS[data[full.start]] if len(full) else inner
    triple = np.zeros(len(data) + 1, np.int64)
    if len(data) > 2:
        np.cumsum((data[2:] == data[1:-1]) & (data[1:-1] == data[:-2]) & _LETTERS[data[2:]], out=triple[3:])
    total = np.maximum(letters[offsets[1:]] - letters[offsets[:-1]], 1)
    hits = _per_text(listed, plain.first)
    return np.stack(
        [
            hits / n,
            np.minimum(hits, 20),
            _per_text(near, plain.first) / n,
            (upper[offsets[1:]] - upper[offsets[:-1]]) / total,
            _per_text((own_upper > 2) & (own_upper == own_letters), full.first) / n,
            _per_text(data == ord("!"), offsets) / n,
            (marks[offsets[1:]] - marks[offsets[:-1]]) / n,
            _per_text(hidden, full.first) / n,
            _per_text(triple[full.end] > triple[np.minimum(full.start + 2, full.end)], full.first) / n,
            np.log1p(np.diff(full.first)),
        ],
        axis=1,
    ).astype(np.float64)


def _hashes(vocabulary: list[str]) -> np.ndarray:
    return _plain_words(pa.array(vocabulary, pa.large_string())).hash


def _featurise(docs: DataFrame, lexicon: list[str]) -> DataFrame:
    """The FEATURES of ``docs`` (doc_id, text, ...), other columns kept."""
    others = [f for f in docs.schema.fields if f.name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed, pronouns = _hashes(lexicon), _hashes(SECOND_PERSON)
        for batch in batches:
            rest = batch.select([f.name for f in others])
            for at, texts in words.blocks(batch.column(batch.schema.get_field_index("text"))):
                columns = _features(texts, listed, pronouns).T
                yield pa.record_batch([*rest.slice(at, len(texts)).columns, *map(pa.array, columns)], [*rest.schema.names, *FEATURES])

    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in others), *(f"{f} double" for f in FEATURES)])
    return docs.mapInArrow(run, schema)


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct plain words of each text with the text's label."""
    for batch in batches:
        for at, texts in words.blocks(batch.column(0)):
            found, labels = _plain_words(texts), batch.column(1).slice(at, len(texts)).to_pylist()
            for i, label in enumerate(labels):
                own = {found.data[a:b].tobytes().lower() for a, b in zip(found.start[found.first[i] : found.first[i + 1]], found.end[found.first[i] :])}
                yield record([(w.decode(errors="replace"), label) for w in own], "word string, toxic int")


def learn_lexicon(sample: DataFrame) -> list[str]:
    """Words that texts of ``sample`` (text, toxic) hold far more often when toxic.

    Ranked by how sure the difference in log odds is; at most LEXICON_WORDS.
    """
    size = sample.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).first()
    toxic, clean = size.toxic or 0, size.n - (size.toxic or 0)
    seen = sample.select("text", F.col("toxic").cast("int")).mapInArrow(_vocabulary, "word string, toxic int")
    counts = seen.groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")).filter(f"t >= 5 AND t >= {0.01 * toxic}")
    odds = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("c") + 0.5) / (clean + 1))
    sure = odds / F.sqrt(1 / (F.col("t") + 0.5) + 1 / (F.col("c") + 0.5))
    ranked = counts.select("word", odds.alias("odds"), sure.alias("sure")).filter("odds > 2.3 AND sure > 3").orderBy(F.desc("sure"), "word")
    return [r.word for r in ranked.limit(LEXICON_WORDS).collect()]


@dataclass
class ToxicityModel:
    """Lexicon, trees and calibration. ``trees`` is None if training saw one class only."""

    lexicon: list[str]
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None
    constant: float = 0.0


def _raw(features: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(features)
    return trees.transform(assembled).withColumn("_raw", vector_to_array("probability")[1])


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model to texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks.

    At most SAMPLE labels are used, chosen by a hash of doc_id before any text is read, and
    each text whole. Equal texts count once, with the label of the smallest doc_id. A
    quarter of them is kept from the trees and calibrates.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    chosen = known.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    texts = docs.select("doc_id", "text").filter("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
    first = texts.groupBy(F.xxhash64("text").alias("_text")).agg(F.min(F.struct("doc_id", "toxic", "text")).alias("_first"))
    sample = keep(first.select("_first.*"), "toxicity-sample")
    lexicon = learn_lexicon(sample)
    features = keep(_featurise(sample.select("doc_id", "toxic", "text"), lexicon).coalesce(4), "toxicity-features").cache()
    calibrates = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0
    fitted = features.filter(~calibrates)
    known = fitted.agg(F.avg("toxic").alias("share"), F.countDistinct("toxic").alias("classes")).first()
    if known.classes < 2 or features.filter(calibrates).select("toxic").distinct().count() < 2:
        return ToxicityModel(lexicon, constant=float(known.share or 0.0))
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(fitted)
    trees = GBTClassifier(featuresCol="_features", labelCol="toxic", maxIter=15, maxDepth=3, stepSize=0.3, seed=1, minInstancesPerNode=5).fit(assembled)
    held = _raw(features.filter(calibrates), trees).select("_raw", F.col("toxic").cast("double").alias("toxic"))
    calibration = IsotonicRegression(featuresCol="_raw", labelCol="toxic", predictionCol="score").fit(held)
    features.unpersist()
    return ToxicityModel(lexicon, trees, calibration)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Toxicity of every whole text of ``docs`` (doc_id, text): doc_id, the FEATURES, score.

    Scores are probabilities. Null and empty texts have all features 0 and are scored
    from them. Null and repeated doc_ids pass through; other columns are ignored.
    """
    features = _featurise(docs.select("doc_id", "text"), model.lexicon)
    if model.trees is None:
        return features.withColumn("score", F.lit(model.constant))
    return model.calibration.transform(_raw(features, model.trees)).select("doc_id", *FEATURES, "score")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of all documents; those whose crc32(doc_id) mod 5 is 0 are held out of training."""
    docs, labels = table(spark, source_dir, "documents"), table(spark, source_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scores = score(docs, train(docs, labels.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
