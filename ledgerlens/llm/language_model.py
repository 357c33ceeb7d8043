"""Score documents by how well each word is predicted from its neighbours.

A small network sees the two words on either side of a masked word and
predicts it by a path of choices in a tree of all known words. The sum of the
logarithms of these probabilities over a document is its masked
pseudo-likelihood; fluent text scores higher per word than noise.

Every word that the documents hold often enough is known, so the vocabulary
grows with the corpus. All other words are one symbol to the network, and each
also costs the probability of its spelling, letter by letter.

Every partition trains the same initial network on its own documents, and the
partitions' changes are averaged by their number of words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import id_and_text, stored

# A word is known to the network from so many occurrences in the corpus.
LEAST_COUNT = 300
# Number of the symbol for all other words.
OTHER = 0
# Choices at each step down the tree of words.
WIDTH = 32
# Places of the visible words around the masked one.
PLACES = (-2, -1, 1, 2)
HIDDEN = 16
BATCH_WORDS = 4_096
RATE = 0.1
SPACE = 32


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (lower case) and ``n``, its occurrences in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[bytes] = Counter()
            for text in batch["text"]:
                counts.update(text.as_py().lower().encode().split())
            yield pa.record_batch(
                [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"]
            )

    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letter_runs(words: list[bytes]) -> np.ndarray:
    """Each byte of the words and the space after each word, as one number with the two bytes before it.

    What comes before a word counts as spaces.
    """
    codes = np.frombuffer(b"  " + b" ".join(words) + b" ", np.uint8).astype(np.int32)
    before, last = codes[:-2], codes[1:-1]
    return np.where(last == SPACE, SPACE, before) << 16 | last << 8 | codes[2:]


def spellings(counts: DataFrame) -> pa.Table:
    """``run`` and ``n``: how often each run of letters occurs in the counted words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["word"].to_pylist()
            if words:
                times = np.repeat(batch["n"].to_numpy(), [len(w) + 1 for w in words])
                runs, at = np.unique(letter_runs(words), return_inverse=True)
                yield pa.record_batch([pa.array(runs), pa.array(np.bincount(at, times))], ["run", "n"])

    return counts.mapInArrow(count, "run int, n double").groupBy("run").agg(F.sum("n").alias("n")).toArrow()


def letter_chances(runs: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Logarithm of the chance of a letter after the two before it, by the number of the run.

    Runs seen seldom lean on the chance after one letter, and that on equal chances.
    """
    table = np.zeros(1 << 24, np.float32)
    table[runs] = times
    table = table.reshape(256, 256, 256)
    after_two, after_one = table.sum(axis=2), table.sum(axis=0)
    after_one = (after_one + 1 / 256) / (after_one.sum(axis=1, keepdims=True) + 1)
    table += after_one
    table /= after_two[:, :, None] + 1
    return np.log(table, out=table).ravel()


def word_numbers(words: list[bytes], known: dict[bytes, int]) -> np.ndarray:
    return np.fromiter(map(known.get, words, repeat(OTHER)), np.int64, len(words))


def shares(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exponentials of the scores, and their sums by row."""
    grown = np.exp(np.clip(scores, -40, 40, out=scores), out=scores)
    return grown, grown @ np.ones(grown.shape[1], np.float32)


class WindowNetwork:
    """Weights by name, and the steps to score and to learn from masked words.

    Before it learns, the network predicts every word by its share of ``counts``.
    """

    def __init__(self, counts: np.ndarray):
        random = np.random.default_rng(11)

        def small(scale: float, *shape: int) -> np.ndarray:
            return random.normal(0, scale, shape).astype(np.float32)

        self.edge = len(counts)
        self.weights = {"seen": small(0.1, self.edge + 1, HIDDEN), "places": small(0.25, len(PLACES), HIDDEN, HIDDEN)}
        below, steps = np.maximum(counts, 1).astype(np.float64), []
        while not steps or len(below) > 1:
            below = np.pad(below, (0, -len(below) % WIDTH)).reshape(-1, WIDTH)
            steps.insert(0, np.log(below / below.sum(axis=1, keepdims=True) + 1e-12).astype(np.float32))
            below = below.sum(axis=1)
        self.depth = len(steps)
        for k, usual in enumerate(steps):
            self.weights |= {f"choice{k}": small(0.1, HIDDEN, WIDTH), f"usual{k}": usual}
        self.squares = {k: np.full_like(w, 1e-6) for k, w in self.weights.items()}

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def add(self, change: np.ndarray) -> None:
        """Add to all weights a change in the order of ``flat``."""
        at = 0
        for w in self.weights.values():
            w += change[at : at + w.size].reshape(w.shape)
            at += w.size

    def hidden(self, near: np.ndarray) -> np.ndarray:
        seen, places = self.weights["seen"], self.weights["places"]
        return np.tanh(sum(seen.take(near[k], axis=0) @ places[k] for k in range(len(PLACES))))

    def choices(self, hidden: np.ndarray, words: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """For each step to the words: where it starts, the right choice, and the shares of all with their sum."""
        for k in range(self.depth):
            to = words // WIDTH ** (self.depth - 1 - k)
            start = to // WIDTH
            yield start, to % WIDTH, *shares(hidden @ self.weights[f"choice{k}"] + self.weights[f"usual{k}"].take(start, axis=0))

    def log_chances(self, near: np.ndarray, words: np.ndarray) -> np.ndarray:
        at = np.arange(len(words))
        return sum(np.log(share[at, right] / total) for _, right, share, total in self.choices(self.hidden(near), words))

    def learn(self, near: np.ndarray, words: np.ndarray) -> None:
        """One Adagrad step on a batch of masked words."""
        at, hidden = np.arange(len(words)), self.hidden(near)
        back, slopes = np.zeros_like(hidden), []
        for k, (start, right, error, total) in enumerate(self.choices(hidden, words)):
            error /= total[:, None]
            error[at, right] -= 1
            back += error @ self.weights[f"choice{k}"].T
            slopes += [(f"choice{k}", slice(None), hidden.T @ error), (f"usual{k}", *_sums_by(start, error))]
        back *= 1 - hidden * hidden
        seen, places = self.weights["seen"], self.weights["places"]
        slopes.append(("places", slice(None), np.stack([seen.take(n, axis=0).T @ back for n in near])))
        slopes.append(("seen", *_sums_by(near.ravel(), np.concatenate([back @ place.T for place in places]))))
        for name, rows, slope in slopes:
            self.squares[name][rows] += slope * slope
            self.weights[name][rows] -= RATE * slope / np.sqrt(self.squares[name][rows])


def _sums_by(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, and the sums of the rows of each."""
    order = np.argsort(keys.astype(np.min_scalar_type(keys.max())), kind="stable")
    ordered = keys[order]
    first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    return ordered[first], np.add.reduceat(rows[order], first, axis=0)


def masked_batches(texts: list[np.ndarray], edge: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Neighbours and masked words of all texts, ``BATCH_WORDS`` at a time; ``edge`` stands around each text."""
    edges = np.full(2, edge)
    padded = np.concatenate([edges, *(part for text in texts for part in (text, edges))])
    masked = np.flatnonzero(padded != edge)
    for start in range(0, len(masked), BATCH_WORDS):
        at = masked[start : start + BATCH_WORDS]
        yield np.stack([padded[at + k] for k in PLACES]), padded[at]


def train(texts: DataFrame, known: dict[bytes, int], counts: np.ndarray) -> np.ndarray:
    """Average change of the network's weights over the partitions, each trained on its documents."""
    shared = texts.sparkSession.sparkContext.broadcast((known, counts))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = shared.value
        network, seen = WindowNetwork(counts), 0
        for batch in batches:
            numbers = [word_numbers(t.as_py().lower().encode().split(), known) for t in batch["text"]]
            for near, words in masked_batches(numbers, network.edge):
                network.learn(near, words)
                seen += len(words)
        if seen:
            change = (network.flat() - WindowNetwork(counts).flat()) * np.float32(seen)
            yield pa.record_batch([pa.array([float(seen)]), pa.array([change.tobytes()])], ["n", "change"])

    def add(a: tuple, b: tuple) -> tuple:
        return a[0] + b[0], a[1] + b[1]

    changes = texts.select("text").mapInArrow(learn, "n double, change binary").rdd
    nothing = (0.0, np.zeros(1, np.float32))
    # Deep enough that the driver receives a few sums, however many partitions there are.
    n, total = changes.treeAggregate(nothing, lambda a, r: add(a, (r.n, np.frombuffer(r.change, np.float32))), add, depth=4)
    return total / np.float32(n) if n else np.zeros_like(WindowNetwork(counts).flat())


def score_documents(docs: DataFrame) -> DataFrame:
    """Masked pseudo-likelihood of every document under a network trained on all of them.

    Returns one row per input row: ``doc_id``, ``n_words``, ``log_likelihood``
    (the sum over its words) and ``per_word`` (null for a text without words,
    whose sum is 0).
    """
    texts = id_and_text(docs).select(F.col("doc_id").cast("long"), "text")
    counted = stored(word_counts(texts.select("text")), "word-counts")
    often = counted.where(F.col("n") >= LEAST_COUNT).orderBy(F.desc("n"), "word").toArrow()
    seldom = counted.where(F.col("n") < LEAST_COUNT)
    others = seldom.agg(F.sum("n")).first()[0] or 0
    known = {word: i for i, word in enumerate(often["word"].to_pylist(), OTHER + 1)}
    counts = np.array([others, *often["n"].to_pylist()])
    letters = spellings(seldom)
    runs, times = letters["run"].to_numpy(), letters["n"].to_numpy()
    change = train(texts, known, counts)
    shared = docs.sparkSession.sparkContext.broadcast((known, counts, change, runs, times))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, change, runs, times = shared.value
        model, letters = WindowNetwork(counts), letter_chances(runs, times)
        model.add(change)
        for batch in batches:
            numbers, spelled = [], []
            for text in batch["text"]:
                words = text.as_py().lower().encode().split()
                numbers.append(word_numbers(words, known))
                rare = list(compress(words, (numbers[-1] == OTHER).tolist()))
                spelled.append(letters.take(letter_runs(rare)).sum(dtype=np.float64) if rare else 0.0)
            sizes = np.array([len(n) for n in numbers], np.int64)
            chances = [model.log_chances(near, words) for near, words in masked_batches(numbers, model.edge)]
            sums = np.concatenate(([0.0], np.cumsum(np.concatenate([np.zeros(0), *chances], dtype=np.float64))))
            ends = np.cumsum(sizes)
            yield pa.record_batch(
                [batch["doc_id"], pa.array(sizes), pa.array(sums[ends] - sums[ends - sizes] + np.array(spelled))],
                ["doc_id", "n_words", "log_likelihood"],
            )

    scored = texts.mapInArrow(score, "doc_id long, n_words long, log_likelihood double")
    return scored.withColumn("per_word", F.try_divide("log_likelihood", "n_words"))
