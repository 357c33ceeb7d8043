"""Group documents whose five-word shingles are mostly the same.

Jaccard distance is a metric, so the join works by regions around pivots:

- Documents with equal shingle sets are one node from the start.
- Shingles are ordered from rare to common. Two similar documents share several
  of the first shingles of both, and have similar numbers of shingles. The least
  document with a shingle is the pivot of all documents that have it among
  their first, so every similar pair meets in a region. Documents that share too
  few first shingles with documents of their size are left out.
- A region is split again around pivots of its own. A document goes to the
  region of its nearest pivot, and also to every other pivot whose distance is
  within twice the radius of the nearest; by the triangle inequality no pair
  is lost. Regions that are small, or that pivots cannot split, are compared
  exactly.

Very large regions are dealt out in blocks, each pair of blocks to one task.
Regions return only enough links to connect their documents, and the links are
joined to components by the library's large-star, small-star loop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import id_and_text, likely_among, stored
from ledgerlens.llm.words import mixed, sequence_hashes, word_hashes
from ledgerlens.operators.networks import component_labels

SHINGLE = 5
# Documents link when they share at least this percentage of their common shingle set.
PERCENT = 80
RADIUS = 1 - PERCENT / 100
# Percentage of a document's shingles that are looked up beyond the fewest that could find a similar one.
EXTRA = 5
# Common shingles told apart from the rest (this sets their order only), and how often a batch must hold one to report it.
COMMON_SHINGLES = 50_000
COMMON_IN_BATCH = 8
# Documents of a region compared at once, those of one block, and columns per matrix product.
EXACT, BLOCK, COLUMNS = 400, 2_000, 4_096
PIVOTS = 8


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def shingles(text: str) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles; a text of fewer words is one shingle."""
    words = word_hashes(text.encode().lower())
    if 0 < len(words) < SHINGLE:
        return sequence_hashes(words, len(words)) + np.uint64(len(words))
    return distinct(sequence_hashes(words, SHINGLE))


def common_shingles(texts: DataFrame) -> np.ndarray:
    """The most frequent shingles, the most frequent last."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.sort(np.concatenate([shingles(t.as_py()) for t in batch["text"]] or [np.zeros(0, np.uint64)]))
            starts = np.flatnonzero(np.concatenate(([True], found[1:] != found[:-1])))[: len(found)]
            times = np.diff(starts, append=len(found))
            often = times >= COMMON_IN_BATCH
            yield pa.record_batch(
                [pa.array(found[starts[often]].view(np.int64)), pa.array(times[often])], ["shingle", "n"]
            )

    counted = texts.select("text").mapInArrow(count, "shingle long, n long")
    total = counted.groupBy("shingle").agg(F.sum("n").alias("n"))
    top = total.orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).collect()
    return np.array([r.shingle for r in reversed(top)], np.int64).view(np.uint64)


SETS = "doc_id long, n_shingles long, low long, high long, first array<long>"


def shingle_sets(texts: DataFrame, common: np.ndarray) -> DataFrame:
    """Per document: set size, a 128-bit key of the set, and its first shingles from rare to common."""
    shared = texts.sparkSession.sparkContext.broadcast((np.sort(common), np.argsort(common)))

    def first(found: np.ndarray) -> np.ndarray:
        names, ranks = shared.value
        n = len(found) - (PERCENT * len(found) + 99) // 100 + 1 + EXTRA * len(found) // 100
        if not len(names) or not len(found):
            return found[:n]
        at = np.minimum(np.searchsorted(names, found), len(names) - 1)
        rank = np.where(names[at] == found, ranks[at], -1)
        return found[np.argsort(rank, kind="stable")[:n]]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t.as_py()) for t in batch["text"]]
            keys = [np.array([s.sum(), mixed(s).sum()], np.uint64).view(np.int64) for s in sets]
            firsts = [first(s).view(np.int64) if len(s) else s.view(np.int64) for s in sets]
            ends = np.cumsum([0, *map(len, firsts)])
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([k[0] for k in keys], pa.int64()),
                    pa.array([k[1] for k in keys], pa.int64()),
                    pa.ListArray.from_arrays(
                        pa.array(ends, pa.int32()), pa.array(np.concatenate(firsts or [np.zeros(0, np.int64)]))
                    ),
                ],
                ["doc_id", "n_shingles", "low", "high", "first"],
            )

    return texts.mapInArrow(describe, SETS)


class Groups:
    """Disjoint sets of the positions 0..n-1."""

    def __init__(self, n: int):
        self.up = list(range(n))

    def root(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = self.up[self.up[i]]
            i = self.up[i]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.root(i), self.root(j)
        self.up[max(i, j)] = min(i, j)


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, from products of 0/1 matrices over shingles that repeat."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    column = np.cumsum(np.diff(values, prepend=values[:1]) != 0)
    repeated = np.bincount(column)[column] > 1
    column, owner = column[repeated], owner[repeated]
    column = np.cumsum(np.diff(column, prepend=column[:1]) != 0)
    counts = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, (start, start + COLUMNS))
        has = np.zeros((len(sets), COLUMNS), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        counts += has @ has.T
    return counts


def link_exactly(members: np.ndarray, sets: list[np.ndarray], groups: Groups) -> None:
    """Join all linked documents among ``members``."""
    sizes = np.array([len(sets[i]) for i in members])
    counts = shared_counts([sets[i] for i in members])
    linked = 100 * counts >= PERCENT * (sizes[:, None] + sizes[None, :] - counts)
    for i, j in zip(*np.nonzero(np.triu(linked, 1))):
        groups.join(int(members[i]), int(members[j]))


def link_region(sets: list[np.ndarray]) -> Groups:
    """Connect the linked documents of a region, splitting it around pivots while that helps."""
    groups = Groups(len(sets))
    regions = [np.arange(len(sets))]
    while regions:
        members = regions.pop()
        if len(members) <= EXACT:
            link_exactly(members, sets, groups)
            continue
        sizes = np.array([len(sets[i]) for i in members])
        starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        values = np.concatenate([sets[i] for i in members])
        distances = []
        for pivot in members[np.linspace(0, len(members) - 1, PIVOTS).astype(int)]:
            inside = np.add.reduceat(np.isin(values, sets[pivot]).astype(np.int64), starts)
            distances.append(1 - inside / (sizes + len(sets[pivot]) - inside))
        apart = np.array(distances)
        near = apart <= apart.min(axis=0) + 2 * RADIUS + 1e-9
        parts = [members[row] for row, own in zip(near, np.arange(PIVOTS)[:, None] == apart.argmin(axis=0)) if own.any()]
        if max(map(len, parts)) > len(members) // 2:
            link_exactly(members, sets, groups)
        else:
            regions += parts
    return groups


def region_links(placed: DataFrame) -> DataFrame:
    """Links ``src``, ``dst`` that connect the similar documents of each region.

    ``placed`` has ``doc_id``, ``text`` and ``regions``, the keys of all regions
    that the document belongs to.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, regions in zip(batch["doc_id"], batch["text"], batch["regions"]):
                keys = regions.as_py()
                yield pa.record_batch(
                    [
                        pa.array(keys, pa.string()),
                        pa.array([doc_id.as_py()] * len(keys), pa.int64()),
                        pa.array([shingles(text.as_py()).tobytes()] * len(keys), pa.binary()),
                    ],
                    ["region", "doc_id", "found"],
                )

    def solve(ids: list[int], found: list[bytes]) -> pa.RecordBatch:
        groups = link_region([np.frombuffer(f, np.uint64) for f in found])
        pairs = [(ids[i], ids[groups.root(i)]) for i in range(len(ids)) if groups.root(i) != i]
        return pa.record_batch(
            [pa.array([p[0] for p in pairs], pa.int64()), pa.array([p[1] for p in pairs], pa.int64())], ["src", "dst"]
        )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region, ids, found = None, [], []
        for batch in batches:
            for key, doc_id, data in zip(*(c.to_pylist() for c in batch.columns)):
                if key != region and ids:
                    yield solve(ids, found)
                    ids, found = [], []
                region = key
                ids.append(doc_id)
                found.append(data)
        if ids:
            yield solve(ids, found)

    sets = placed.mapInArrow(spread, "region string, doc_id long, found binary")
    return sets.repartition("region").sortWithinPartitions("region").mapInArrow(link, "src long, dst long")


def with_similar_size(rows: DataFrame, key: str) -> DataFrame:
    """Rows for which another row with the same key has a similar number of shingles."""
    ordered = Window.partitionBy(key).orderBy("n_shingles")
    below, above = F.lag("n_shingles").over(ordered), F.lead("n_shingles").over(ordered)
    close = (100 * F.col("below") >= PERCENT * F.col("n_shingles")) | (
        100 * F.col("n_shingles") >= PERCENT * F.col("above")
    )
    return rows.withColumns({"below": below, "above": above}).where(close).drop("below", "above")


def region_keys(nodes: DataFrame) -> DataFrame:
    """``doc_id`` and ``regions`` of every document that may have a similar one.

    A region of more than ``BLOCK`` documents is dealt out in blocks: each
    document goes with its own block to every pair of blocks.
    """
    listed = nodes.select("doc_id", "n_shingles", F.explode("first").alias("shingle"))
    shared = with_similar_size(listed, "shingle").withColumn(
        "pivot", F.min("doc_id").over(Window.partitionBy("shingle"))
    )
    # A similar document has at least PERCENT of the shingles, and so at least that share of EXTRA in common.
    enough = 1 + F.floor(F.col("n_shingles") * (EXTRA * PERCENT) / 10_000)
    # Its least shared pivots can be left out, as long as that drops under half of them.
    mine = Window.partitionBy("doc_id")
    near = (
        shared.groupBy("doc_id", "n_shingles", "pivot")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumns({"all": F.sum("n").over(mine), "least": F.sum("n").over(mine.orderBy("n", "pivot"))})
        .where((F.col("all") >= enough) & (2 * F.col("least") > enough - 1))
        .select("doc_id", "n_shingles", "pivot")
    )
    met = stored(with_similar_size(near, "pivot"), "near-copy-regions")
    sizes = met.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.concat_ws(
        "-", F.col("pivot").cast("string"), F.least(b, own).cast("string"), F.greatest(b, own).cast("string")
    ))
    return (
        met.join(sizes.repartition("pivot"), "pivot")
        .select("doc_id", F.explode(others).alias("region"))
        .groupBy("doc_id")
        .agg(F.collect_list("region").alias("regions"))
    )


def near_copies(docs: DataFrame) -> DataFrame:
    """The component of near copies that each document belongs to.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (distinct
    shingles) and ``component_id``, the least ``doc_id`` reachable over links.
    A text that is null or has no word has no shingle and links with nothing.
    Rows that share an id are one document; other columns are ignored.
    """
    texts = id_and_text(docs).select(F.col("doc_id").cast("long"), "text")
    sets = stored(shingle_sets(texts, common_shingles(texts)), "shingle-sets")
    key = ["n_shingles", "low", "high"]
    nodes = sets.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*key).agg(
        F.min_by("first", "doc_id").alias("first"), F.min("doc_id").alias("doc_id")
    )
    regions = stored(region_keys(nodes), "near-copy-blocks")
    compared = likely_among(texts, regions, "doc_id").where("_listed").drop("_listed")
    links = region_links(compared.join(regions, "doc_id"))
    copies = stored(nodes.select(*key, F.col("doc_id").alias("node")), "shingle-set-owners")
    labels = component_labels(links, copies.select("node"))
    owners = copies.join(labels, "node").select(*key, "root")
    return sets.join(owners.repartition(*key), key, "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
    )
