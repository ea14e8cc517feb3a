"""Document quality by random-indexing word vectors and a small neural network.

Every word has a fixed sparse random index vector. Its word vector is the sum of the index
vectors that stand beside it anywhere in the corpus, so words used alike get vectors alike. A document is the pool of its words' vectors, which a two-layer network
turns into a probability that is then calibrated by one temperature.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow.llm.labelled import labelled_sample

# Words are hashed to so many forms, so the vector table has a fixed size.
FORMS = 1 << 16
DIMENSIONS = 32
NONZERO = 2
WINDOW = 2
WORDS_PER_STEP = 1 << 18
REMEMBERED_WORDS = 400_000
SEED = 5

LABELLED_DOCUMENTS = 20_000
FEATURES = 2 * DIMENSIONS + 2
HIDDEN = 32
EPOCHS = 40
BATCH = 128


class WordForms(dict):
    """Form of each word by the hash of the whole word."""

    def __missing__(self, word: str) -> int:
        form = zlib.crc32(word.encode("utf-8", "replace")) % FORMS
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = form
        return form

    def of(self, text: str | None) -> np.ndarray:
        words = (text or "").split()
        forms = list(map(self.get, words))
        if None in forms:
            forms = [self[w] if f is None else f for w, f in zip(words, forms)]
        return np.array(forms, np.int64)


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the non-zero entries of every form's index vector."""
    rng = np.random.default_rng(SEED)
    places = np.argsort(rng.random((FORMS + 1, DIMENSIONS)), axis=1)[:, :NONZERO]
    signs = rng.choice([-1.0, 1.0], (FORMS + 1, NONZERO))
    signs[FORMS] = 0  # stands between documents
    return places, signs


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Unit word vector of every form (FORMS x DIMENSIONS), from all texts of the corpus.

    Each task sums contexts over its documents; Spark adds up the sums by form.
    """
    places, signs = index_vectors()

    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forms, sums, waiting, n = WordForms(), np.zeros((FORMS + 1) * DIMENSIONS), [], 0
        gap = np.full(WINDOW, FORMS)

        def add() -> None:
            run = np.concatenate([gap, *waiting])
            for apart in range(1, WINDOW + 1):
                for word, beside in ((run[:-apart], run[apart:]), (run[apart:], run[:-apart])):
                    for k in range(NONZERO):
                        at = word * DIMENSIONS + places[beside, k]
                        sums[:] += np.bincount(at, signs[beside, k], len(sums))

        for batch in batches:
            for value in batch.iloc[:, 0]:
                waiting += [forms.of(value), gap]
                n += len(waiting[-2])
                if n >= WORDS_PER_STEP:
                    add()
                    waiting, n = [], 0
        if waiting:
            add()
        table = sums.reshape(-1, DIMENSIONS)[:FORMS]
        seen = np.flatnonzero(table.any(axis=1))
        if len(seen):
            yield pd.DataFrame({"form": seen, "context": list(table[seen].astype(np.float32))})

    found = docs.select(text).mapInPandas(contexts, "form long, context array<float>")
    added = found.groupBy("form").agg(F.array(*[F.sum(F.col("context")[i]) for i in range(DIMENSIONS)]).alias("context"))
    vectors = np.zeros((FORMS, DIMENSIONS), np.float32)
    for row in added.collect():
        vectors[row["form"]] = row["context"]
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pool(forms: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """A document's features: its mean word vector, the mean product of neighbouring word
    vectors, the length and the share of different forms. No words give zeros."""
    n = len(forms)
    out = np.zeros(FEATURES, np.float32)
    if not n:
        return out
    for start in range(0, n, WORDS_PER_STEP):
        part = vectors[forms[start : start + WORDS_PER_STEP + 1]]
        out[:DIMENSIONS] += part[:WORDS_PER_STEP].sum(axis=0)
        out[DIMENSIONS : 2 * DIMENSIONS] += np.einsum("ij,ij->j", part[1:], part[:-1])
    out[: 2 * DIMENSIONS] /= n
    out[-2:] = np.log1p(n) / 10, len(np.unique(forms)) / n
    return out


class QualityModel:
    """Pooled word vectors, two dense layers and a temperature."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.temperature = vectors, 1.0
        self.mean = self.scale = None
        self.layers: list[np.ndarray] = []
        self.prior = 0.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        if not self.layers:
            return np.full(len(features), self.prior)
        w1, b1, w2, b2 = self.layers
        hidden = np.maximum((features - self.mean) / self.scale @ w1 + b1, 0)
        return hidden @ w2 + b2[0]

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -30, 30)))

    def fit(self, features: np.ndarray, labels: np.ndarray) -> QualityModel:
        """Train on four fifths of the rows and set the temperature on the last fifth. With
        too few rows or one class only, every score is the smoothed share of label 1."""
        share = (labels.sum() + 1) / (len(labels) + 2)
        self.prior = float(np.log(share / (1 - share)))
        if len(labels) < 20 or labels.min() == labels.max():
            return self
        rng = np.random.default_rng(SEED)
        order = rng.permutation(len(labels))
        held, used = order[: len(order) // 5], order[len(order) // 5 :]
        self.mean, self.scale = features[used].mean(axis=0), features[used].std(axis=0) + 1e-3
        x, y = (features[used] - self.mean) / self.scale, labels[used]
        size = features.shape[1]
        self.layers = [rng.normal(0, np.sqrt(2 / size), (size, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, np.sqrt(1 / HIDDEN), HIDDEN), np.array([self.prior])]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in self.layers]
        step = 0
        for _ in range(max(EPOCHS, 2000 * BATCH // len(y))):
            order = rng.permutation(len(y))
            for start in range(0, len(y), BATCH):
                step += 1
                self._descend(x[order[start : start + BATCH]], y[order[start : start + BATCH]], moments, step)
        logits, truth = self.logits(features[held]), labels[held]
        heats = np.geomspace(0.25, 8, 61)
        loss = [np.logaddexp(0, np.where(truth == 1, -1, 1) * logits / t).mean() for t in heats]
        self.temperature = float(heats[int(np.argmin(loss))])
        return self

    def _descend(self, x: np.ndarray, y: np.ndarray, moments: list, step: int) -> None:
        """One Adam step on the log loss with a little weight decay."""
        w1, b1, w2, b2 = self.layers
        raw = x @ w1 + b1
        hidden = np.maximum(raw, 0)
        error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2[0], -30, 30))) - y) / len(y)
        back = np.outer(error, w2) * (raw > 0)
        slopes = [x.T @ back + 1e-4 * w1, back.sum(axis=0), hidden.T @ error + 1e-4 * w2, np.array([error.sum()])]
        for weights, slope, (first, second) in zip(self.layers, slopes, moments):
            first += 0.1 * (slope - first)
            second += 0.001 * (slope**2 - second)
            weights -= 0.003 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text",
                most_labelled: int = LABELLED_DOCUMENTS) -> QualityModel:
    """Word vectors from all documents, the network from at most ``most_labelled``
    labelled documents that are not held out."""
    model = QualityModel(word_vectors(docs, text))
    vectors = model.vectors

    @F.pandas_udf("array<float>")
    def features(texts: pd.Series) -> pd.Series:
        forms = WordForms()
        return pd.Series([pool(forms.of(t), vectors) for t in texts])

    # Bounded by ``most_labelled`` rows of a fixed number of features.
    rows = labelled_sample(docs, labels, label, most_labelled, key, text).select(features("text").alias("x"), "label").toPandas()
    x = np.array(rows["x"].tolist(), np.float64).reshape(-1, FEATURES)
    order = np.lexsort(x.T) if len(x) else np.zeros(0, int)
    return model.fit(x[order], rows["label"].to_numpy(np.float64)[order])


def quality_score(text: Column, model: QualityModel) -> Column:
    """Calibrated probability of label 1 for each whole text; null counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        forms = WordForms()
        for texts in batches:
            yield pd.Series(model.probability(np.array([pool(forms.of(t), model.vectors) for t in texts], np.float64).reshape(-1, FEATURES)))

    return score(text)
