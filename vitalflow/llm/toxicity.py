"""Toxicity by a chain of linear classifiers over categories.

Categories are predicted one after the other. Each linear model sees which abusive terms a
document has and the probabilities of the categories before it. While training, those
probabilities come from models that did not see the row (out-of-fold), as they will when
new documents are scored. The terms of such a model, too, are chosen without the row.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow.llm.labelled import labelled_sample
from vitalflow.session import checkpointed

LABELLED_DOCUMENTS = 20_000
TERMS = 1000
LEAST_DOCUMENTS = 3
# Besides whole words, their beginnings of these lengths are terms, so that an insult is
# also found with an ending not seen in training.
STEM_LENGTHS = (4, 5, 6)
REMEMBERED_WORDS = 400_000
# A document with so many abusive terms (a word has up to four) is in the repeated-abuse
# category.
REPEATED = 8
FOLDS = 5
STEPS = 150
DECAY = 1.0
SEED = 3


def terms_of(word: str) -> list[int]:
    """Hashes of a word and its beginnings; case and marks around it do not count."""
    core = word.strip(string.punctuation).lower()
    if not core:
        return []
    parts = [core, *(f"{core[:n]}-" for n in STEM_LENGTHS if len(core) >= n)]
    return [xxhash.xxh3_64_intdigest(p.encode("utf-8", "replace")) >> 1 for p in parts]


class KnownTerms(dict):
    """For each word, the places of its terms among the selected ones."""

    def __init__(self, terms: list[int]):
        super().__init__()
        self.places = {t: i for i, t in enumerate(terms)}

    def __missing__(self, word: str) -> tuple[int, ...]:
        found = tuple(self.places[t] for t in terms_of(word) if t in self.places)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = found
        return found

    def of(self, text: str | None) -> list[int]:
        """Selected terms that a text has, each once, in order."""
        words = set((text or "").split())
        return sorted({i for w in words for i in self[w]})


class Rows(NamedTuple):
    """Documents as lists of term places, one after the other."""

    terms: np.ndarray
    row_of: np.ndarray
    count: int

    def take(self, rows: np.ndarray) -> Rows:
        new = np.full(self.count, -1)
        new[rows] = np.arange(len(rows))
        keep = new[self.row_of] >= 0
        return Rows(self.terms[keep], new[self.row_of[keep]], len(rows))

    def only(self, chosen: np.ndarray) -> Rows:
        """The same documents with the terms marked in ``chosen`` alone."""
        keep = chosen[self.terms]
        return Rows(self.terms[keep], self.row_of[keep], self.count)


def as_rows(lists: list) -> Rows:
    return Rows(np.concatenate([np.zeros(0, np.int64), *(np.asarray(x, np.int64) for x in lists)]), np.repeat(np.arange(len(lists)), [len(x) for x in lists]), len(lists))


class LinearModel:
    """Logistic regression on term presence and the categories before."""

    def __init__(self, terms: int, earlier: int):
        self.terms, self.earlier, self.bias = np.zeros(terms), np.zeros(earlier), 0.0

    def probability(self, rows: Rows, earlier: np.ndarray) -> np.ndarray:
        score = np.bincount(rows.row_of, self.terms[rows.terms], rows.count) + earlier @ self.earlier + self.bias
        return 1 / (1 + np.exp(-np.clip(score, -30, 30)))

    def fit(self, rows: Rows, earlier: np.ndarray, labels: np.ndarray) -> LinearModel:
        """Gradient steps scaled by each input's frequency, with momentum."""
        share = (labels.sum() + 1) / (len(labels) + 2)
        self.bias = float(np.log(share / (1 - share)))
        size_terms = np.bincount(rows.terms, minlength=len(self.terms)) / 4 + DECAY
        size_earlier = (earlier**2).sum(axis=0) / 4 + DECAY
        width = 2 + earlier.shape[1] + (np.bincount(rows.row_of, minlength=1).max() if len(rows.terms) else 0) ** 0.5
        pace = [np.zeros_like(self.terms), np.zeros_like(self.earlier), 0.0]
        for _ in range(STEPS):
            error = self.probability(rows, earlier) - labels
            slopes = [(np.bincount(rows.terms, error[rows.row_of], len(self.terms)) + DECAY * self.terms) / size_terms,
                      (earlier.T @ error + DECAY * self.earlier) / size_earlier, error.sum() / (len(labels) / 4 + 1)]
            pace = [0.8 * p - s / width for p, s in zip(pace, slopes)]
            self.terms, self.earlier, self.bias = self.terms + pace[0], self.earlier + pace[1], self.bias + pace[2]
        return self


class ClassifierChain:
    """One linear model per category, in order."""

    def __init__(self, terms: list[int], categories: list[str]):
        self.terms, self.categories, self.models = terms, categories, []

    def fit(self, rows: Rows, labels: dict[str, np.ndarray], fold: np.ndarray, chosen: list[np.ndarray]) -> ClassifierChain:
        """``chosen`` marks the terms that the model without each fold may use. Rows may
        hold more terms than the chain; those beyond are used by these models alone."""
        own = np.arange(len(chosen[0])) < len(self.terms)
        earlier = np.zeros((rows.count, 0))
        for category in self.categories:
            truth, unseen = labels[category].astype(float), np.zeros(rows.count)
            for k, terms in enumerate(chosen):
                out, used = np.flatnonzero(fold == k), np.flatnonzero(fold != k)
                known = rows.only(terms)
                model = LinearModel(len(terms), earlier.shape[1]).fit(known.take(used), earlier[used], truth[used])
                unseen[out] = model.probability(known.take(out), earlier[out])
            self.models.append(LinearModel(len(self.terms), earlier.shape[1]).fit(rows.only(own), earlier, truth))
            earlier = np.column_stack([earlier, unseen])
        return self

    def probabilities(self, rows: Rows) -> np.ndarray:
        """Rows x categories."""
        earlier = np.zeros((rows.count, 0))
        for model in self.models:
            earlier = np.column_stack([earlier, model.probability(rows, earlier)])
        return earlier


def abusive_terms(sample: DataFrame, most: int = TERMS) -> list[list[int]]:
    """Terms that toxic documents have far more often than others, strongest first: those
    of the whole sample, then those without each fold in turn."""

    @F.pandas_udf("array<long>")
    def terms(texts: pd.Series) -> pd.Series:
        return pd.Series([list({t for w in set(x.split()) for t in terms_of(w)}) for x in texts])

    def total(value: Column, name: str) -> list[Column]:
        """Sums over all rows but those of one fold; none is left out at first."""
        return [F.sum(F.when(F.col("fold") != k, value).otherwise(0)).alias(f"{name}{k}") for k in range(-1, FOLDS)]

    sums = [*total(F.lit(1), "n"), *total(F.col("label"), "toxic")]
    all_rows = sample.agg(*sums).first()
    counts = checkpointed(sample.select("label", "fold", F.explode(terms("text")).alias("term")).groupBy("term").agg(*sums).where(F.col("toxic-1") >= LEAST_DOCUMENTS))
    found = []
    for k in range(-1, FOLDS):
        share = (all_rows[f"toxic{k}"] or 0) / max(all_rows[f"n{k}"] or 0, 1)
        n, toxic = F.col(f"n{k}"), F.col(f"toxic{k}")
        excess = (toxic - n * share) / F.sqrt(n * F.lit(share * (1 - share) + 1e-9))
        strong = counts.filter((toxic >= LEAST_DOCUMENTS) & (toxic > 2 * share * n))
        found.append([r["term"] for r in strong.orderBy(excess.desc(), "term").limit(most).collect()])
    return found


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text",
                 most_labelled: int = LABELLED_DOCUMENTS) -> ClassifierChain:
    """A chain of two categories: ``repeated_abuse`` (marked documents with several
    abusive terms), then ``toxic`` (all marked documents).

    It learns from at most ``most_labelled`` labelled documents that are not held out;
    without any, every document gets an even chance.
    """
    # Equal texts share a fold.
    fold = F.pmod(F.xxhash64(F.lit(SEED), "text"), F.lit(FOLDS)).alias("fold")
    sample = labelled_sample(docs, labels, label, most_labelled, key, text).select("text", "label", fold)
    own, *without = abusive_terms(sample)
    terms = list(dict.fromkeys([*own, *(t for chosen in without for t in chosen)]))

    @F.pandas_udf("array<int>")
    def known(texts: pd.Series) -> pd.Series:
        found = KnownTerms(terms)
        return pd.Series([found.of(t) for t in texts])

    # Bounded by ``most_labelled`` rows of at most (FOLDS + 1) x TERMS numbers.
    rows = sample.select(known("text").alias("terms"), "label", "fold").toPandas()
    rows = rows.assign(terms=[tuple(x) for x in rows["terms"]]).sort_values(["terms", "label", "fold"])
    toxic = rows["label"].to_numpy(int)
    repeated = toxic * np.array([sum(t < len(own) for t in x) >= REPEATED for x in rows["terms"]], int)
    chosen = [np.isin(terms, list(c)) if terms else np.zeros(0, bool) for c in without]
    return ClassifierChain(own, ["repeated_abuse", "toxic"]).fit(
        as_rows(list(rows["terms"])), {"repeated_abuse": repeated, "toxic": toxic}, rows["fold"].to_numpy(int), chosen)


def toxicity_scores(text: Column, chain: ClassifierChain) -> Column:
    """A struct with the probability of every category for each whole text; null counts
    as empty."""

    @F.pandas_udf(", ".join(f"{c} double" for c in chain.categories))
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = KnownTerms(chain.terms)
        for texts in batches:
            yield pd.DataFrame(chain.probabilities(as_rows([known.of(t) for t in texts])), columns=chain.categories)

    return scores(text)
