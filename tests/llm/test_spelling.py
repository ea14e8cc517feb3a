"""Spelling variants against comparing all pairs. The misspelt words are made up for the tests."""

from __future__ import annotations

import random
from itertools import product

from vitalflow.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_variants_match_all_pairs(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("aabé", k=rng.randint(1, 6))): rng.choice([1, 2, 2, 30, 400, 5000]) for _ in range(400)}
    near = {w: [v for v in words if one_edit_apart(w, v)] for w in words}
    best = {w: min(v, key=lambda x: (-words[x], x)) for w, v in near.items() if v}
    form = {w: b for w, b in best.items() if words[b] >= 10 * words[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    df = spark.createDataFrame([*words.items(), (None, 3), ("", 4)], "word string, n long").repartition(4)
    got = {tuple(r) for r in spelling.spelling_variants(df).collect()}
    assert got == {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}
    assert any(root(w) != f for w, f in form.items())


def test_word_counts(spark):
    texts = ["The the THE élan ÉLAN", None, "", "ašb don't \U0001f600 x×y", "the"]
    got = dict(spelling.word_counts(spark.createDataFrame([(t, 1) for t in texts], "text string, word int").repartition(2)).collect())
    assert got == {"the": 4, "élan": 1, "Élan": 1, "a": 1, "b": 1, "don": 1, "t": 1, "x×y": 1}


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
