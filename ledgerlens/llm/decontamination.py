"""Find documents that contain items of a benchmark.

The benchmark items are the indexed side: posting lists of BM25 impacts, scaled
so that an item scores 1 against itself. Every passage of every document is a
query. Passages are as long as the items they are compared with, so items are
indexed by length.

Search is block-max WAND over all passages of a text at once. An item can reach
the threshold only with one of its strongest terms, its pivots; only blocks of
items with a pivot in the passage are looked at. The greatest impact of each
term in a block bounds the score of its items, and only in blocks whose bound
reaches the threshold do the cursors enter the posting lists. Each item found is
then verified: the passage must hold enough of its question and of its answer,
in order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from ledgerlens.llm.common import id_and_text, stored

# BM25 saturation and length normalisation.
K1, B = 1.2, 0.75
BLOCK_ITEMS = 8
# Words of the items that are indexed and sent to the executors at once; a larger benchmark takes several passes.
WORDS_PER_PASS = 4_000_000
LEAST_SCORE = 0.6
LEAST_OVERLAP = 0.5
# Parts of at least LONG_PART words are compared by word triples, shorter ones word by word in order.
LONG_PART, GRAM = 8, 3
# Sums of the same impacts in another order differ by less.
ROUNDING = 1e-9

SIGNS_TO_SPACE = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
LAST_SENTENCE = re.compile(r"(?<=[.?!\n])\s*(?=[^.?!\n]*\w[^.?!\n]*[.?!\s]*$)")


def plain_words(text: str) -> list[bytes]:
    """Lower-case words; ASCII signs separate them."""
    return text.lower().encode("utf-8", "replace").translate(SIGNS_TO_SPACE).split()


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's last sentence is its answer, the rest its question; a single sentence is both."""
    parts = LAST_SENTENCE.split(text, maxsplit=1)
    return (parts[0], parts[1]) if len(parts) == 2 and plain_words(parts[0]) else (text, text)


def longest_common_order(a: list[bytes], b: list[bytes]) -> int:
    """Most words of ``a`` that also occur in ``b`` in the same order."""
    best = [0] * (len(b) + 1)
    for word in a:
        before = 0
        for i, other in enumerate(b, 1):
            before, best[i] = best[i], before + 1 if word == other else max(best[i], best[i - 1])
    return best[-1]


def overlap(part: list[bytes], passage: list[bytes]) -> float:
    """Share of a question or an answer that a passage holds.

    For a long part the share of its word triples; for a short one the share of
    its words that stand in order within twice its length.
    """
    n = len(part)
    if n >= LONG_PART:
        wanted = set(zip(*(part[k:] for k in range(GRAM))))
        return len(wanted & set(zip(*(passage[k:] for k in range(GRAM))))) / len(wanted)
    return max(longest_common_order(part, passage[i : i + 2 * n]) for i in range(0, max(1, len(passage) - n), n)) / n


def passage_step(n_words: int) -> int:
    """Half the length of the passages that an item of ``n_words`` is compared with: the next power of two."""
    return 1 << max(0, n_words - 1).bit_length()


def runs(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The members of the ranges ``starts[i]`` to ``starts[i] + counts[i]``, as arrays of i and member."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) + (starts - np.cumsum(counts) + counts)[owner]


NOTHING = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))


@dataclass
class Postings:
    """Posting lists of the items that share a passage length.

    ``items`` and ``impacts`` are the lists of all terms, one after another,
    by item. They are cut into blocks of neighbouring items: ``blocks`` holds
    the sorted numbers term * n_blocks + block, ``bounds`` the greatest impact
    there and ``starts`` the first posting. ``pivots`` lists, term by term, the
    blocks in which the term is an item's pivot; ``first_pivot`` and
    ``n_pivots`` say where each term's begin and how many there are. ``greatest``
    is each term's greatest impact on any item.
    """

    n_blocks: int
    items: np.ndarray
    impacts: np.ndarray
    blocks: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    pivots: np.ndarray
    first_pivot: np.ndarray
    n_pivots: np.ndarray
    greatest: np.ndarray

    @staticmethod
    def build(items: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int) -> Postings:
        """From parallel arrays with one entry for each term of each item; items are numbered from 0."""
        n_blocks = int(items.max()) // BLOCK_ITEMS + 1
        strongest = np.lexsort((-impacts, items))
        total = np.cumsum(impacts[strongest])
        ends = np.cumsum(np.bincount(items))[items[strongest]] - 1
        # What an item's term and all its weaker ones add up to.
        rest = total[ends] - total + impacts[strongest]
        at = strongest[rest >= LEAST_SCORE - ROUNDING]
        pivots = np.unique(terms[at] * n_blocks + items[at] // BLOCK_ITEMS)
        first_pivot = np.searchsorted(pivots, np.arange(n_terms + 1) * n_blocks)
        order = np.lexsort((items, terms))
        blocks, starts = np.unique(terms[order] * n_blocks + items[order] // BLOCK_ITEMS, return_index=True)
        greatest = np.zeros(n_terms)
        np.maximum.at(greatest, terms, impacts)
        return Postings(
            n_blocks,
            items[order],
            impacts[order],
            blocks,
            np.maximum.reduceat(impacts[order], starts),
            np.append(starts, len(order)),
            pivots % n_blocks,
            first_pivot[:-1],
            np.diff(first_pivot),
            greatest,
        )

    def search(self, passages: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, ...]:
        """Passage, item and score of all that reach the threshold.

        Takes the distinct terms of each passage, in any order.
        """
        hopeful = np.bincount(passages, self.greatest[terms])[passages] >= LEAST_SCORE - ROUNDING
        if not hopeful.any():
            return NOTHING
        passages, terms = passages[hopeful], terms[hopeful]
        order = np.argsort(passages, kind="stable")
        passages, terms = passages[order], terms[order]
        row, at = runs(self.first_pivot[terms], self.n_pivots[terms])
        met = np.unique(passages[row] * self.n_blocks + self.pivots[at])
        passage, block = met // self.n_blocks, met % self.n_blocks
        first = np.searchsorted(passages, passage)
        pair, row = runs(first, np.searchsorted(passages, passage, "right") - first)
        wanted = terms[row] * self.n_blocks + block[pair]
        at = np.minimum(np.searchsorted(self.blocks, wanted), len(self.blocks) - 1)
        listed = self.blocks[at] == wanted
        pair, at = pair[listed], at[listed]
        reached = np.bincount(pair, self.bounds[at], len(met)) >= LEAST_SCORE - ROUNDING
        if not reached.any():
            return NOTHING
        pair, at = pair[reached[pair]], at[reached[pair]]
        cursor, posting = runs(self.starts[at], self.starts[at + 1] - self.starts[at])
        n_items = self.n_blocks * BLOCK_ITEMS
        scored, place = np.unique(passage[pair[cursor]] * n_items + self.items[posting], return_inverse=True)
        scores = np.bincount(place, self.impacts[posting], len(scored))
        enough = scores >= LEAST_SCORE - ROUNDING
        return scored[enough] // n_items, scored[enough] % n_items, scores[enough]


@dataclass
class ItemIndex:
    """Benchmark items by passage step: their ids, their questions and answers, and their posting lists."""

    terms: dict[bytes, int]
    by_step: dict[int, tuple[list[int], list[tuple[list[bytes], list[bytes]]], Postings]]

    @staticmethod
    def build(rows: list) -> ItemIndex:
        """From rows with ``item_id``, ``text``, ``n_words`` and ``impacts`` (pairs of term and impact)."""
        terms = {w: k for k, w in enumerate(sorted({bytes(term) for r in rows for term, _ in r.impacts}))}
        by_step = {}
        for step in sorted({passage_step(r.n_words) for r in rows}):
            same = [r for r in rows if passage_step(r.n_words) == step]
            listed = [(i, terms[bytes(term)], impact) for i, r in enumerate(same) for term, impact in r.impacts]
            items, found, impacts = map(np.array, zip(*listed))
            parts = [tuple(map(plain_words, question_and_answer(r.text))) for r in same]
            by_step[step] = [r.item_id for r in same], parts, Postings.build(items, found, impacts, len(terms))
        return ItemIndex(terms, by_step)

    def search(self, text: str) -> Iterator[tuple[int, int, float, float, float]]:
        """Verified items of a text: item, first word of the best passage, score and both overlaps.

        Passages are two neighbouring stretches of ``step`` words. No item is
        longer than its step, so every item lies whole inside some passage.
        """
        words = plain_words(text)
        terms = np.array(list(map(self.terms.get, words, repeat(-1))), np.int64)
        places = np.flatnonzero(terms >= 0)
        terms = terms[places]
        # Where each term stood last, to count it once in every passage.
        order = np.argsort(terms, kind="stable")
        last = np.full(len(terms), -1)
        again = np.flatnonzero(terms[order[1:]] == terms[order[:-1]])
        last[order[again + 1]] = places[order[again]]
        best: dict[int, tuple[float, int, float, float]] = {}
        for step, (ids, parts, postings) in self.by_step.items():
            stretch = places // step
            opening, closing = last < stretch * step, (last < (stretch - 1) * step) & (stretch > 0)
            passages = np.concatenate([stretch[opening], stretch[closing] - 1])
            found = postings.search(passages, np.concatenate([terms[opening], terms[closing]]))
            for passage, item, score in zip(*(f.tolist() for f in found)):
                start = passage * step
                shares = [overlap(p, words[start : start + 2 * step]) for p in parts[item]]
                if min(shares) >= LEAST_OVERLAP:
                    best[ids[item]] = max(best.get(ids[item], (0.0,)), (score, -start, *shares))
        for item, (score, start, question, answer) in best.items():
            yield item, -start, score, question, answer


FOUND = pa.schema(
    [("doc_id", pa.int64()), ("item_id", pa.int64()), ("first_word", pa.int64()), ("score", pa.float64())]
    + [("question_overlap", pa.float64()), ("answer_overlap", pa.float64())]
)


def _search_documents(docs: DataFrame, items: list) -> DataFrame:
    index = docs.sparkSession.sparkContext.broadcast(ItemIndex.build(items))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (doc_id.as_py(), *found)
                for doc_id, text in zip(batch["doc_id"], batch["text"])
                for found in index.value.search(text.as_py())
            ]
            columns = zip(*rows) if rows else [[]] * len(FOUND)
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, FOUND)], schema=FOUND)

    return docs.mapInArrow(
        search,
        "doc_id long, item_id long, first_word long, score double, question_overlap double, answer_overlap double",
    )


@F.arrow_udf(ArrayType(BinaryType()))
def words_of(texts: pa.Array) -> pa.Array:
    return pa.array([plain_words(t.as_py()) for t in texts], pa.list_(pa.binary()))


def item_impacts(benchmark: DataFrame) -> DataFrame:
    """BM25 impacts of every item's terms, with statistics of the whole benchmark.

    Returns ``item_id``, ``text``, ``n_words`` and ``impacts``, pairs of term and
    impact that add up to 1. Repeated items count once; those without a word are left out.
    """
    texts = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long"), "text").distinct()
    items = texts.withColumn("words", words_of("text")).withColumn("n_words", F.size("words")).where("n_words > 0")
    items = stored(items, "benchmark-items")
    n_items, usual = items.agg(F.count(F.lit(1)), F.avg("n_words")).first()
    held = items.select(F.explode(F.array_distinct("words")).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("held"))
    times = items.select("item_id", "text", "n_words", F.explode("words").alias("term"))
    times = times.groupBy("item_id", "text", "n_words", "term").agg(F.count(F.lit(1)).alias("times"))
    rarity = F.log(1 + (F.lit(n_items) - F.col("held") + 0.5) / (F.col("held") + 0.5))
    length = K1 * (1 - B + B * F.col("n_words") / F.lit(usual))
    impact = rarity * F.col("times") * (K1 + 1) / (F.col("times") + length)
    weighed = times.join(held, "term").withColumn("impact", impact)
    found = weighed.groupBy("item_id", "text", "n_words").agg(
        F.array_sort(F.collect_list(F.struct("term", "impact"))).alias("impacts"), F.sum("impact").alias("total")
    )
    share = F.transform("impacts", lambda i: F.struct(i["term"], (i["impact"] / F.col("total")).alias("impact")))
    return found.select("item_id", "text", "n_words", share.alias("impacts"))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every (document, benchmark item) where a passage of the document contains the item.

    Returns ``doc_id``, ``item_id``, ``first_word`` of the best passage, its
    BM25 ``score`` as a share of the item's own, ``question_overlap`` and
    ``answer_overlap``. Documents without a leak have no row. Null or empty
    texts and items match nothing. Of items that share an id, the best match
    counts. Items are sent to the executors in passes of about
    ``WORDS_PER_PASS`` words; the result does not depend on their number.
    """
    texts = id_and_text(docs).select(F.col("doc_id").cast("long"), "text")
    items = stored(item_impacts(benchmark), "benchmark-impacts")
    n_words = items.agg(F.coalesce(F.sum("n_words"), F.lit(0))).first()[0]
    passes = max(1, -(-n_words // WORDS_PER_PASS))
    part = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    found = [
        _search_documents(texts, sorted(items.where(part == k).collect(), key=lambda r: (str(r.item_id), r.text)))
        for k in range(passes)
    ]
    return reduce(DataFrame.unionByName, found)
