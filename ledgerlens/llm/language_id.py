"""Predict the language of documents from character n-grams.

A multinomial logistic regression over hashed TF-IDF character n-grams (one to
three characters, lower case) is trained by follow-the-regularised-leader with
elastic-net penalties, which leaves the weights of uninformative n-grams at
zero. One temperature, fitted on rows kept out of the training, then scales the
scores to honest probabilities. The model is fitted in the driver on a bounded
sample of labelled rows; its size depends on the number of languages only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKETS = 1 << 14
# Most labelled texts per language in the training sample (on average), and their greatest length.
SAMPLE_PER_LANGUAGE = 1_500
SAMPLE_CHARS = 20_000
# Learning rate, its offset, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.5
EPOCHS = 3


def ngram_counts(text: str) -> np.ndarray:
    """How often each bucket's one- to three-character sequences occur in ``text``."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint32)
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
    triples = pairs[:-1] * np.uint32(0x85EBCA6B) + codes[2:]
    counts = np.zeros(BUCKETS)
    for grams in (codes, pairs, triples):
        mixed = (grams * np.uint32(0xC2B2AE35)) >> np.uint32(32 - 14)
        counts += np.bincount(mixed, minlength=BUCKETS)
    return counts


def softmax(scores: np.ndarray) -> np.ndarray:
    grown = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return grown / grown.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    """Languages, inverse document frequencies, weights (the last row is the bias) and temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, text: str) -> np.ndarray:
        values = ngram_counts(text) * self.idf
        return np.append(values / max(np.sqrt(values @ values), 1e-12), 1.0)

    def predict(self, text: str) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` for a text without letters."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        chances = softmax(self.features(text) @ self.weights / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def fit_weights(rows: list[tuple[np.ndarray, np.ndarray]], labels: list[int], n_labels: int) -> np.ndarray:
    """Multinomial logistic regression by FTRL-proximal steps over single sparse rows (places, values)."""
    lead = np.zeros((BUCKETS + 1, n_labels))
    squares = np.zeros_like(lead)

    def current(at: np.ndarray | slice) -> np.ndarray:
        z, n = lead[at], squares[at]
        return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    order = np.random.default_rng(7)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            at, values = rows[i]
            weights = current(at)
            error = softmax(values @ weights)
            error[labels[i]] -= 1
            step = values[:, None] * error
            grown = squares[at] + step * step
            lead[at] += step - (np.sqrt(grown) - np.sqrt(squares[at])) / ALPHA * weights
            squares[at] = grown
    return current(slice(None))


def fit_language_model(texts: list[str], languages: list[str]) -> LanguageModel:
    """Train on labelled texts; every fifth one only sets the temperature."""
    names = sorted(set(languages))
    model = LanguageModel(names, np.ones(BUCKETS), np.zeros((BUCKETS + 1, len(names))))
    if not names:
        return model
    found = np.zeros(BUCKETS)
    for text in texts:
        found += ngram_counts(text) > 0
    model.idf = np.log((1 + len(texts)) / (1 + found)) + 1
    rows = [(at := np.flatnonzero(row), row[at].astype(np.float32)) for row in map(model.features, texts)]
    labels = [names.index(name) for name in languages]
    trained = [i for i in range(len(texts)) if i % 5 != 4]
    model.weights = fit_weights([rows[i] for i in trained], [labels[i] for i in trained], len(names))
    if held := range(4, len(texts), 5):
        scores = np.array([rows[i][1] @ model.weights[rows[i][0]] for i in held])
        truth = np.array([labels[i] for i in held])
        tried = np.geomspace(0.05, 5, 60)
        loss = [-np.log(softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in tried]
        model.temperature = float(tried[int(np.argmin(loss))])
    return model


def labelled_sample(docs: DataFrame, usable: Column) -> DataFrame:
    """``text`` and ``lang`` of about ``SAMPLE_PER_LANGUAGE`` usable rows of each language, chosen by id."""
    rows = docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull())
    share = SAMPLE_PER_LANGUAGE / F.count(F.lit(1))
    shares = rows.groupBy("lang").agg(share.alias("share"))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * F.col("share")
    short = F.char_length("text") <= SAMPLE_CHARS
    return rows.join(shares, "lang").where(chosen & short).select("doc_id", "text", "lang")


def predicted_language(model: LanguageModel, text: str = "text") -> Column:
    """A column with ``lang_pred`` and ``score`` of each whole text; a null text is ``und``."""

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(t.as_py() or "") for t in texts]
        columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    return predict(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of the ids whose labels are never used for training."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 4 == 2


def train_on(docs: DataFrame) -> LanguageModel:
    """A model fitted to a bounded sample of the labelled rows that are not held out."""
    sample = sorted(labelled_sample(docs, ~held_out()).collect(), key=lambda r: (r.doc_id is None, r.doc_id, r.text))
    return fit_language_model([r.text for r in sample], [r.lang for r in sample])


def identify_languages(docs: DataFrame) -> DataFrame:
    """Train on the labelled rows of ``docs`` and predict the language of every row.

    Rows for which ``held_out`` is true are never trained on. Returns one row
    per input row: ``doc_id``, ``held_out``, ``lang_pred`` (a language found in
    ``lang``; ``und`` for a text that is null or has no letter) and ``score``,
    the probability of that language. Without labelled rows all are ``und``.
    """
    found = docs.select(
        F.col("doc_id").cast("long"), held_out().alias("held_out"), predicted_language(train_on(docs)).alias("found")
    )
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
