"""Encoding with a lexicon against the tokenizer itself. The texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitalflow.llm import lexicon_bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_automaton_numbers_words_and_shares_endings():
    rng = random.Random(8)
    words = sorted({bytes(rng.choices(b"abc\xff", k=rng.randint(0, 6))) for _ in range(600)})
    lexicon = lexicon_bpe.compile_words(words)
    asked = [*words, b"abcabcabc", b"zz", b"\xff\xff\xff\xff\xff\xff\xff"]
    assert lexicon_bpe.places_of(lexicon, pa.array(asked, pa.large_binary())).tolist() == [*range(len(words)), -1, -1, -1]
    assert len(lexicon_bpe.compile_words([b"cats", b"hats", b"rats"])["final"]) == 5
    assert lexicon_bpe.places_of(lexicon_bpe.compile_words([]), pa.array([b"a", b""], pa.large_binary())).tolist() == [-1, -1]


@pytest.mark.parametrize("most_words", [0, 5, 1 << 16])
def test_ids_and_texts_are_those_of_the_tokenizer(spark, most_words):
    rng = random.Random(9)
    parts = ["the", " river", " stone", "  ", "\n", "'ll", " <|endoftext|>", "　", "\U0001f600", "é ", "x" * 90, "\t a"]
    texts = [*("".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(300)), None, "", "a" * 50_000, " " * 50_000, "the river" * 9]
    docs = spark.createDataFrame(list(enumerate([*texts, *texts[:20]])), "doc_id long, text string").repartition(3)
    lexicon = lexicon_bpe.build_lexicon(docs, FILE, most_words=most_words)
    ids = lexicon_bpe.encode(docs, lexicon, FILE, with_decoded=True)
    tokenizer, texts = Tokenizer.from_file(FILE), dict(docs.collect())
    rows = ids.withColumn("back", lexicon_bpe.decode(F.col("ids"), FILE)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert np.frombuffer(r["ids"], "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert r["back"] == r["decoded"] == text


def test_cut_ids_decode_like_the_tokenizer(spark):
    ids = [447, 220, 50256, 198]
    row = spark.createDataFrame([(np.array(ids, "<u4").tobytes(),), (None,)], "ids binary").select(lexicon_bpe.decode(F.col("ids"), FILE)).collect()
    assert [r[0] for r in row] == [Tokenizer.from_file(FILE).decode(ids, skip_special_tokens=False), ""]


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    lexicon = lexicon_bpe.build_lexicon(none, FILE)
    assert lexicon_bpe.encode(none, lexicon, FILE).count() == 0
