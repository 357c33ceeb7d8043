"""Remove passages that occur earlier in the corpus.

A passage is a window of ``WINDOW`` consecutive words. Listing every window of
the corpus would take many times its size, so windows are first represented by
an anchor: the least hash among their ``ANCHOR``-word runs. Equal windows have
equal anchors, and neighbouring windows mostly share one. Only windows whose
anchor occurs more than once are listed and compared; each window that also
starts earlier is removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import id_and_text, stored
from ledgerlens.llm.words import sequence_hashes, word_hashes

WINDOW = 20
ANCHOR = 10
# What tells texts apart.
TEXT = ["doc_id", "version"]


def anchors(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first window and number of windows of each run of windows with the same anchor."""
    runs = sequence_hashes(words, ANCHOR)
    if len(words) < WINDOW:
        return runs[:0], np.zeros(0, np.int64), np.zeros(0, np.int64)
    place = np.arange(len(words) - WINDOW + 1) + sliding_window_view(runs, WINDOW - ANCHOR + 1).argmin(axis=1)
    first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    return runs[place[first]], first, np.diff(first, append=len(place))


def numbered_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``version``, which tells different texts with the same id apart.

    Repeated rows have the same version.
    """
    texts = id_and_text(docs.where(F.col("doc_id").isNotNull())).select(F.col("doc_id").cast("long"), "text")
    texts = texts.withColumn("h", F.xxhash64("text"))
    found = texts.groupBy("doc_id").agg(F.array_sort(F.collect_set("h")).alias("versions")).where(F.size("versions") > 1)
    found = stored(found, "text-versions")
    version = F.coalesce(F.array_position("versions", F.col("h")).cast("int"), F.lit(0))
    return texts.join(found, "doc_id", "left").select("doc_id", version.alias("version"), "text")


def repeated_anchors(texts: DataFrame) -> DataFrame:
    """``doc_id``, ``version`` and ``spans`` (first window, number of windows) whose anchor occurs more than once."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchors(word_hashes(t.as_py().encode())) for t in batch["text"]]
            owner = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            if len(owner):
                hashes, first, length = (np.concatenate(c) for c in zip(*found))
                columns = [pa.array(hashes.view(np.int64)), *(batch[c].take(pa.array(owner)) for c in TEXT)]
                yield pa.record_batch(
                    [*columns, pa.array(first, pa.int32()), pa.array(length, pa.int32())],
                    ["anchor", *TEXT, "first", "length"],
                )

    found = texts.mapInArrow(find, "anchor long, doc_id long, version int, first int, length int")
    often = found.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("anchor"))).where("n > 1")
    return often.groupBy(*TEXT).agg(F.collect_set(F.struct("first", "length")).alias("spans"))


def later_windows(spans: DataFrame) -> DataFrame:
    """``doc_id``, ``version`` and ``later``, the first words of its windows that also start earlier in the corpus.

    ``spans`` has ``doc_id``, ``version``, ``text`` and the ``spans`` of windows to compare.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, version, text, spans in zip(*(batch[c] for c in (*TEXT, "text", "spans"))):
                words = word_hashes(text.as_py().encode())
                at = np.sort(np.concatenate([np.arange(s["first"], s["first"] + s["length"]) for s in spans.as_py()]))
                low, high = sequence_hashes(words, WINDOW)[at], sequence_hashes(words[::-1], WINDOW)[::-1][at]
                yield pa.record_batch(
                    [
                        pa.array(low.view(np.int64)),
                        pa.array((high >> np.uint64(33)).astype(np.int32)),
                        pa.array(np.full(len(at), doc_id.as_py())),
                        pa.array(np.full(len(at), version.as_py(), np.int32)),
                        pa.array(at, pa.int32()),
                    ],
                    ["low", "high", *TEXT, "first"],
                )

    windows = spans.mapInArrow(find, "low long, high int, doc_id long, version int, first int")
    same = Window.partitionBy("low", "high").orderBy(*TEXT, "first")
    # Repeated rows list a window several times at one place; all of these have the same rank.
    later = windows.withColumn("n", F.rank().over(same)).where("n > 1")
    return later.groupBy(*TEXT).agg(F.array_sort(F.collect_set("first")).alias("later"))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut from every document the words covered by a window that also starts earlier.

    Earlier means a smaller ``doc_id``, or the same document and an earlier
    word; windows are judged on the input, not on what is left of it. Words are
    runs without ASCII white space and are compared as they are. Returns
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the other words, joined
    by single spaces). A null text has no words. Repeated rows count as one
    document; different texts with the same id are compared like documents.
    """
    texts = numbered_texts(docs)
    spans = stored(repeated_anchors(texts), "repeated-anchors")
    later = stored(later_windows(texts.join(spans, TEXT)), "later-windows")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, later in zip(batch["text"], batch["later"]):
                words = text.as_py().encode().split()
                left = b" ".join(words)
                gone = 0
                if later.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    at = later.values.to_numpy()
                    edges[at] += 1
                    np.subtract.at(edges, at + WINDOW, 1)
                    keep = np.cumsum(edges[:-1]) == 0
                    gone = len(words) - int(keep.sum())
                    left = b" ".join(words[i] for i in np.flatnonzero(keep))
                counts.append(len(words))
                removed.append(gone)
                kept.append(left.decode())
            yield pa.record_batch(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    return texts.join(later, TEXT, "left").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")
