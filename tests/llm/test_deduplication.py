"""Near duplicates and repeated passages against brute force on small, invented texts."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from flowmetrics.llm import near_duplicates as near_duplicates_module
from flowmetrics.llm.near_duplicates import near_duplicates
from flowmetrics.llm.repeated_passages import without_repeats

SCHEMA = "doc_id long, text string, hashes int, component_id string"


def frame(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, "x") for i, t in texts], SCHEMA)


def edited(rng, words, share):
    return [rng.choice("abcdefgh") * 3 if rng.random() < share else w for w in words]


@pytest.fixture(scope="module")
def texts():
    """Groups of copies with random edits, short texts, odd white space, nulls and one long text."""
    rng = random.Random(3)
    vocabulary = [a + b for a in "kmprst" for b in ("ano", "ire", "ule", "ö", "en.")]
    out = []
    for size in (1, 2, 5, 30):
        for _ in range(3):
            base = rng.choices(vocabulary, k=rng.randint(5, 120))
            out += [" ".join(edited(rng, base, rng.choice([0, 0.01, 0.03]))) for _ in range(size)]
    out += [None, "", " \n\t", "one", "One", "one two", "ONE  two\n", "É", "é", " ".join(rng.choices(vocabulary, k=20000))]
    return list(enumerate(out))


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_components_equal_brute_force(spark, texts, size, percent):
    sets = {}
    for i, text in texts:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    component = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
            old, new = sorted((component[a], component[b]), reverse=True)
            component = {i: new if c == old else c for i, c in component.items()}
    got = near_duplicates(frame(spark, texts), shingle_words=size, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), component[i], component[i] == i) for i in sets
    }


def test_rows_without_id_are_kept_and_repeated_rows_agree(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (1, "a b c"), (1, "a b c"), (2, "A b  c")], "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect()), key=str)
    assert got == [(1, 1, True), (1, 1, True), (2, 1, False), (None, None, True), (None, None, True)]


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).count() == 0
    assert without_repeats(empty).count() == 0


def test_repeated_passages_equal_brute_force(spark, texts):
    rng = random.Random(4)
    passage = " ".join(f"w{i}" for i in range(40))
    texts = texts + [(1000 + i, f"x{i} " * rng.randint(0, 50) + "\n" + passage + f" y{i}") for i in range(5)]
    texts += [(2000, " ".join(["again"] * 60)), (2001, passage.replace("w7 ", "W7 "))]
    span = 35
    words = {i: (t or "").encode().split() for i, t in texts}
    seen = Counter(tuple(w[k : k + span]) for w in words.values() for k in range(len(w) - span + 1))
    want = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - span + 1) if seen[tuple(w[k : k + span])] > 1 for j in range(span)}
        want[i] = (len(w), len(gone), [x for k, x in enumerate(w) if k not in gone])
    got = without_repeats(frame(spark, texts), span=span).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text.encode().split()) for r in got} == want
    assert sum(r.n_removed for r in got) > 0


def test_text_without_repeats_is_unchanged(spark):
    docs = spark.createDataFrame([(1, " a\n\nb  c ", "en")], "doc_id long, text string, lang string")
    assert without_repeats(docs).select(F.col("text")).first().text == " a\n\nb  c "


def test_other_columns_are_carried(spark):
    passage = " ".join(map(str, range(40)))
    rows = [(-1, f"a {passage}", 1, "x"), (None, f"{passage} b", 2, None), (None, "c", 3, "y"), (-1, None, 4, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int, carried string")
    got = without_repeats(docs, carry=F.struct("n_words", "carried")).collect()
    assert sorted((tuple(r.carried), r.doc_id, r.text, r.n_removed) for r in got) == [
        ((1, "x"), -1, "a", 40), ((2, None), None, "b", 40), ((3, "y"), None, "c", 0), ((4, "z"), -1, "", 0),
    ]


@pytest.mark.parametrize("slot", [2, 512])
def test_links_besides_the_centre_are_found(spark, monkeypatch, slot):
    """Chains of texts in which only neighbours are similar enough."""
    monkeypatch.setattr(near_duplicates_module, "SLOT", slot)
    words = [[f"c{c}w{i}" for i in range(400)] for c in range(3)]
    rows = [(100 * c + k, " ".join(w[9 * k : 9 * k + 300])) for c, w in enumerate(words) for k in range(11)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=3, percent=93).collect()
    assert all(r.component_id == r.doc_id // 100 * 100 for r in got)
