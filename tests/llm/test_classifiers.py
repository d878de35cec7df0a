"""Language, toxicity, mixing and quality rules on small invented texts."""

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from flowmetrics.llm import language_id, mixing, quality_rules, toxicity

WORDS = {"en": "the of and with that this from have".split(), "de": "der die und mit das nicht über für".split()}


def sentences(n, seed=0):
    rng = random.Random(seed)
    return [(i, lang, " ".join(rng.choices(WORDS[lang], k=rng.randint(5, 60)))) for i in range(n) for lang in [rng.choice(["en", "de"])]]


def test_languages_of_unseen_texts(spark):
    labelled = spark.createDataFrame(sentences(200) + [(900, None, "xx"), (901, "en", None)], "doc_id long, lang string, text string")
    model = language_id.train(labelled)
    unseen = sentences(100, 1) + [(200, None, None), (201, None, ""), (202, None, "12 -- !")]
    got = {r.doc_id: r for r in language_id.identify(spark.createDataFrame(unseen, "doc_id long, lang_pred string, text string"), model).collect()}
    assert all(got[i].lang_pred == lang and not got[i].rejected for i, lang, _ in unseen[:100])
    assert all((got[i].lang_pred, got[i].score, got[i].rejected) == ("und", 0.0, True) for i in (200, 201, 202))


def test_nothing_to_learn_languages_from(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert language_id.identify(docs, language_id.train(docs)).first().lang_pred == "und"


def test_documents_without_language_labels_are_kept(spark):
    docs = spark.createDataFrame([(1, "text", None), (2, "12 -- !", None), (3, None, None), (4, "é", None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()} == {1, 4}


def test_toxic_texts_that_training_did_not_see(spark):
    """The insult is invented for the test."""
    rng = random.Random(5)
    rows = [(i, t.replace(" ", " you zork! ", 2) if toxic else t, toxic) for i, _, t in sentences(600, 2) for toxic in [int(rng.random() < 0.2)]]
    schema = "doc_id long, text string, toxic int"
    seen = spark.createDataFrame(rows[:400] + [(900, None, 1), (901, "x", None), (None, "x", 1)], schema)
    model = toxicity.train(seen, seen)
    assert "zork" in model.lexicon
    got = {r.doc_id: r.score for r in toxicity.score(spark.createDataFrame([*rows[400:], (999, None, 0)], schema), model).collect()}
    assert all((got[i] >= 0.5) == bool(toxic) for i, _, toxic in rows[400:])
    assert 0 <= got[999] < 0.5


def test_toxicity_of_one_class(spark):
    docs = spark.createDataFrame([(1, "a b", 0)], "doc_id long, text string, toxic int")
    assert toxicity.score(docs, toxicity.train(docs, docs)).first().score == 0.0
    assert toxicity.score(docs, toxicity.train(docs.limit(0), docs)).first().score == 0.0
    assert toxicity.score(docs.limit(0), toxicity.train(docs, docs)).count() == 0


def test_mix_matches_its_targets(spark):
    rows = [(i, t if i % 4 else " ".join(f"{w}$$$" for w in t.split())) for i, _, t in sentences(400, 3)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labelled = spark.createDataFrame([(i, "good" if i % 4 else "poor") for i in range(0, 200)] + [(3, None)], "doc_id long, domain string")
    for least, targets in ((0.0, {"good": 0.9, "poor": 0.1}), (1.0, {"good": 0.5, "poor": 0.5})):
        mixed = mixing.mix(docs, labelled, targets, least=least)
        total = F.sum(F.col("rate") * F.col("n_tokens"))
        good = F.sum(F.col("rate") * F.col("n_tokens") * F.col("domains")["good"])
        got = mixed.agg((good / total).alias("good"), F.min("rate").alias("least"), F.count("*").alias("n")).first()
        assert abs(got.good - targets["good"]) < 0.01 and got.least >= least and got.n == 402


def test_mix_without_losses_matches_its_targets_when_domains_overlap(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(f"{w}$$$" for w in t.split()) if rng.random() < (0.1 if i % 4 else 0.7) else t) for i, _, t in sentences(400, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labelled = spark.createDataFrame([(i, "good" if i % 4 else "poor") for i in range(400)], "doc_id long, domain string")
    mixed = mixing.mix(docs, labelled, {"good": 0.5, "poor": 0.5}, least=1.0)
    tokens = F.col("rate") * F.col("n_tokens")
    got = mixed.agg((F.sum(tokens * F.col("domains")["good"]) / F.sum(tokens)).alias("good"), F.min("rate").alias("least")).first()
    assert abs(got.good - 0.5) < 0.001 and got.least >= 1


def test_mix_of_nothing(spark):
    docs, labels = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, domain string")
    assert mixing.mix(docs, labels, {"a": 1.0, "b": 1.0}).count() == 0


def test_quality_measures_equal_brute_force(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(60)]
    texts += [None, "", "\n \n", "x\n\nx\n x", "a#b c $$ <é>", " ".join(map(str, range(30)))] + [" ".join(map(str, range(25))) + " 0 1 2 3 4 5 6 7"]
    docs = spark.createDataFrame([(i, t, "h", 1) for i, t in enumerate(texts)], "doc_id long, text string, host string, words int")
    for r in quality_rules.measure(docs).collect():
        text = texts[r.doc_id] or ""
        words = text.encode().split()
        seen = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        repeated = {k + j for k in range(len(words) - 7) if seen[tuple(words[k : k + 8])] > 1 for j in range(8)}
        lines = [line for line in text.split("\n") if line.encode().split()]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(len(w.decode()) for w in words), len(repeated))
        assert (r.n_symbols, r.n_dup_lines) == (sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)))


def test_hosts_fail_only_on_much_evidence(spark):
    good, bad = " ".join(map(str, range(40))), "few words"
    rows = [("fine", good)] * 60 + [("fine", bad)] * 3 + [("awful", bad)] * 40 + [("awful", good)] * 2 + [("small", bad), (None, good)]
    docs = spark.createDataFrame([(i, t, h) for i, (h, t) in enumerate(rows)], "doc_id long, text string, host string")
    kept = Counter((r.host, r.kept) for r in quality_rules.judge(docs).collect())
    assert kept == {("fine", True): 60, ("fine", False): 3, ("awful", False): 42, ("small", False): 1, (None, True): 1}
    assert quality_rules.judge(docs.limit(0)).count() == 0
