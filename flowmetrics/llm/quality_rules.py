"""Quality rules on documents, and verdicts on the hosts they come from.

Each text is measured and judged by rules of its own. Failures are then counted
per host. A host's failure rate is shrunk towards the rate of all hosts with a beta
prior fitted to how much hosts differ, so few documents say little. Hosts whose
shrunk rate is too high fail as a whole, and their verdict is joined back to their
documents. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.llm.store import keep, table

SPACE = "[ \\t-\\r]+"
WINDOW = 8
MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30
#: Shrunk failure rate from which a host fails as a whole.
MAX_HOST_FAILURES = 0.5


def _repeated_words(measured: DataFrame) -> DataFrame:
    """Add n_repeat_words: words in windows of WINDOW words that the text holds twice or more.

    Hashes of one word are combined into hashes of two, four and eight, WINDOW. Sorting (hash, position) puts equal windows side by side. The positions of windows
    with an equal neighbour, sorted again, cover WINDOW words each, less where they overlap.
    """
    repeats = F.size(F.array_distinct("grams")) < F.size("grams")
    ranked = F.when(repeats, F.array_sort(F.transform("grams", lambda gram, at: F.struct(gram.alias("gram"), at.alias("at")))))
    has_equal = F.filter(
        "ranked", lambda x, i: (x.gram == F.get("ranked", i + 1).gram) | (x.gram == F.get("ranked", F.greatest(i - 1, F.lit(0))).gram) & (i > 0)
    )
    covered = F.aggregate(
        F.array_sort(F.transform(has_equal, lambda x: x["at"])),
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda sofar, at: F.struct((sofar.n + F.least(F.lit(WINDOW), at - sofar["last"])).alias("n"), at.alias("last")),
        lambda sofar: sofar.n,
    )
    hashed = measured.withColumn("grams", F.transform("words", lambda word: F.xxhash64(word)))
    for reach in (1, 2, 4):
        following = F.slice("grams", reach + 1, F.size("grams"))
        hashed = hashed.withColumn("grams", F.zip_with("grams", following, lambda own, later: F.xxhash64(own, later)))
    return (
        hashed.withColumn("grams", F.slice("grams", 1, F.greatest(F.size("grams") - (WINDOW - 1), F.lit(0))))
        .withColumn("ranked", ranked)
        .withColumn("n_repeat_words", F.when(F.col("ranked").isNull(), 0).otherwise(covered).cast("long"))
        .drop("words", "grams", "ranked")
    )


def measure(docs: DataFrame) -> DataFrame:
    """Measures and own verdict of every whole text of ``docs`` (doc_id, text, host).

    Returns doc_id, host, n_words, word_chars (code points in words), n_symbols (of
    #*$%&|<>), n_dup_lines (lines with a word that equal an earlier line),
    n_repeat_words and base_failed (under MIN_WORDS words, or more than
    MAX_REPEATED_PERCENT of them repeated). Null and empty texts have no words.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("[^ \t-\r]"))
    measured = (
        docs.select("doc_id", "host", text.alias("text"))
        .withColumn("words", F.filter(F.split("text", SPACE), lambda word: word != ""))
        .withColumn("lines", lines)
        .select(
            "doc_id",
            "host",
            "words",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        )
    )
    too_repeated = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    return _repeated_words(measured).withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | too_repeated)


def host_verdicts(measured: DataFrame) -> DataFrame:
    """Failure rate of each host of ``measured`` (host, base_failed), shrunk, and its verdict.

    The prior has the mean failure rate of all documents; its weight in documents
    follows from the variance between hosts beyond what chance explains. Returns host,
    n_docs, failure_rate (shrunk) and host_failed. Documents without a host are left out.
    """
    failed = F.col("base_failed").cast("long")
    hosts = measured.filter("host IS NOT NULL").groupBy("host").agg(F.count("*").alias("n_docs"), F.sum(failed).alias("n_failed"))
    total = hosts.agg(F.sum("n_docs").alias("n"), F.sum("n_failed").alias("k"), F.count("*").alias("hosts")).first()
    mean = (total.k or 0) / (total.n or 1)
    chance = mean * (1 - mean)
    between = F.col("n_docs") * F.pow(F.col("n_failed") / F.col("n_docs") - mean, 2)
    spread = hosts.agg(F.sum(between).alias("between"), F.sum(F.col("n_docs") * F.col("n_docs")).alias("squares")).first()
    free = (total.n or 0) - (spread.squares or 0) / (total.n or 1)
    variance = max(0.0, (spread.between or 0.0) - (total.hosts - 1) * chance) / free if free > 0 else 0.0
    weight = min(max(chance / variance - 1, 1.0), 1e6) if variance > 0 else 1e6
    rate = (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight)
    return hosts.select("host", "n_docs", rate.alias("failure_rate")).withColumn("host_failed", F.col("failure_rate") >= MAX_HOST_FAILURES)


def judge(docs: DataFrame) -> DataFrame:
    """Measures of ``docs`` (doc_id, text, host), the host's failure rate, and kept.

    A document is kept if neither it nor its host failed. Documents without a host are
    judged alone. Repeated rows are judged one by one; other columns are ignored.
    """
    measured = keep(measure(docs), "quality-measures")
    hosts = host_verdicts(measured).select("host", "failure_rate", "host_failed")
    passed = ~F.col("base_failed") & ~F.coalesce("host_failed", F.lit(False))
    return measured.join(hosts, "host", "left").withColumn("kept", passed)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures and verdicts of all documents; their source is the host."""
    judged = judge(table(spark, source_dir, "documents").withColumn("host", F.col("source")))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failure_rate"
    )
