"""Byte pairs against the tokenizers library, n-gram scores against exact counts."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowmetrics.llm.byte_pairs import BytePairs, decode, encode
from flowmetrics.llm.language_model import LEVEL_BASE, level_counts, levels, score_texts


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def odd_texts(n):
    """Invented texts of spaces, marks, scripts, repeated letters and special tokens."""
    rng = random.Random(1)
    parts = [*"aaaabbe  tth \n\t\r\v\f\x1c\x85 'sdre!?.,12é漢🙂\x00²Ⅷ", "<|endoftext|>", " the", "aaaaaa"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(n)] + ["", "a" * 3001, "ab" * 2000, " " * 100]


def test_ids_and_texts_equal_the_library(vocabulary):
    texts, library, own = odd_texts(3000), Tokenizer.from_str(vocabulary), BytePairs(vocabulary)
    ids, offsets = own.encode(texts)
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == expected
    assert own.decode(ids, offsets) == [library.decode(e, skip_special_tokens=False) for e in expected]


def test_round_trip_in_spark(spark, vocabulary):
    texts = [(i, t, i) for i, t in enumerate(odd_texts(50))] + [(99, None, 0), (None, "x", 0), (7, "again", 0)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, ids int")
    got = decode(encode(docs, vocabulary), vocabulary).collect()
    assert sorted(map(repr, ((r.doc_id, r.text) for r in got))) == sorted(repr((i, t or "")) for i, t, _ in texts)
    assert encode(docs.limit(0), vocabulary).count() == 0


def test_levels_round_down_by_less_than_their_base():
    counts = np.arange(1, 5000)
    low = level_counts(levels(counts))
    assert (low <= counts).all() and (counts < low * LEVEL_BASE + 1).all()


def test_base_score_is_exact_and_the_model_is_better_on_unseen_text(spark):
    rng = random.Random(2)
    chain = {w: rng.sample(range(200), 3) for w in range(200)}

    def text():
        w, out = 0, []
        for _ in range(rng.randint(1, 200)):
            w = rng.choice(chain[w])
            out.append(f"W{w}")
        return "  ".join(out)

    training = [(i, text()) for i in range(300)] + [(900, None), (900, None)]
    scored = [(1000 + i, text()) for i in range(20)] + [(2000, None), (2001, ""), (2002, "unknown W1")]
    got = {r.doc_id: r for r in score_texts(*(spark.createDataFrame(x, "doc_id long, text string") for x in (scored, training))).collect()}
    tokens = {i: [*(t or "").lower().split(), ""] for i, t in scored}
    counts = Counter(w for _, t in training for w in [*(t or "").lower().split(), ""])
    total = sum(counts.values())
    for i, own in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9)
        assert got[i].score <= 0
    assert sum(r.score for r in got.values()) > 0.8 * sum(r.base_score for r in got.values())


def test_scores_without_training_text(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in score_texts(docs, docs.limit(0)).collect()}
    assert got[1].n_known == 0 and got[1].train_tokens == 0 and got[None].n_tokens == 1


def test_rare_words_and_pairs_count_in_a_large_training_text(spark):
    """Invented texts: 70 million equal words around 300 words that occur once."""
    filler = spark.range(0, 700, 1, 8).select(F.expr("repeat('a ', 100000)").alias("text"))
    rare = [f"rare{i}" for i in range(300)]
    training = filler.union(spark.createDataFrame([(" ".join(rare),)], "text string"))
    docs = spark.createDataFrame([(1, " ".join(rare)), (2, " ".join(reversed(rare)))], "doc_id long, text string")
    got = {r.doc_id: r for r in score_texts(docs, training).collect()}
    assert got[1].train_tokens == 70_000_000 + 700 + 301 and got[1].n_known == got[2].n_known == 301
    assert got[1].score > got[2].score + 1000
