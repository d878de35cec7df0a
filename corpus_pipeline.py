"""Prepares raw documents for training a language model, stage by stage.

Each stage takes what its predecessor kept. All but the last return documents with
their own columns; the last returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.llm import byte_pairs, language_id, mixing, near_duplicates, repeated_passages
from flowmetrics.llm.store import keep, table


def identify_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep documents whose language is recognised; texts without a letter go.

    Where no document is labelled with a language, only texts without a letter go.
    """
    model = language_id.train(docs)
    if model.languages:
        rejected = language_id.identify(docs, model).filter("rejected")
    else:
        rejected = docs.filter(~F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    rejected = rejected.filter("doc_id IS NOT NULL").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates; equal rows collapse."""
    copies = near_duplicates.near_duplicates(docs).filter("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates()


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that occur more than once out of the texts."""
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("row")
    left = repeated_passages.without_repeats(docs, carry=F.struct(others, F.col("text").isNull().alias("empty")))
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    changed = {
        "text": F.when(~F.col("carried.empty"), F.col("text")),
        "n_chars": F.when(F.col("n_removed") > 0, length).otherwise(F.col("carried.row.n_chars")),
    }
    return left.select(*[changed.get(c, F.col("carried.row")[c]).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat documents of domains that are short of their target; none goes."""
    labelled = mixing.quality_domains(table(spark, source_dir, "labels"))
    copies = mixing.mix(docs, labelled, mixing.QUALITY_TARGETS, least=1.0).filter("copies > 1")
    more = docs.join(copies.select("doc_id", "copies").dropDuplicates(["doc_id"]), "doc_id", "left")
    return more.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.coalesce("copies", F.lit(1))))).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every text: doc_id, n_tokens, ids."""
    vocabulary = byte_pairs.read_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return byte_pairs.encode(docs, vocabulary).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids of the documents that all stages keep."""
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = keep(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, source_dir)
