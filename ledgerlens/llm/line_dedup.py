"""Remove lines that repeat an earlier line of the corpus, exactly or with one edit.

Lines within one edit of each other agree in one of their two halves. Every
distinct line is therefore listed under two keys: its text without the first
half, and without the second. To meet lines one character longer, it is also
listed as if it lacked a character. The half that was left out
is split again in the same way, for the lines that still share a key, until it
is a short gap. Then the gaps are compared by a banded bit-parallel edit
distance.

Where many lines share a key, they are not paired. Their gap is split on down
to a single character: those lines differ in that character only, so all of
them are linked. No step therefore grows with the square of a group.

All steps are Spark SQL expressions, aggregations and joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import likely_among, stored

EDITS = 1
# In shorter lines one edit often makes another word or number, so only their exact copies are removed.
LEAST_CHARS = 30
# Lines are compared in pairs when at most so many share a key and their gap has at most so many characters.
MOST_PAIRED, SHORT_GAP = 32, 16
# Parts that a gap is split into otherwise.
PARTS = 8


def within_edits(a: Column, b: Column, most: int) -> Column:
    """Whether two texts are at most ``most`` insertions, deletions and substitutions apart.

    Reads ``a`` once. The state holds one bit set per number of edits; bit d is
    set when ``a`` so far matches ``b`` up to the same place shifted by
    ``d - most``.
    """
    band = 2 * most + 1
    everything = (1 << band) - 1
    left, right = F.split(a, ""), F.split(b, "")

    def step(state: Column, i: Column) -> Column:
        same = reduce(
            Column.bitwiseOR,
            (
                F.when(F.get(state["a"], i) == F.get(state["b"], i + (d - most)), F.lit(1 << d)).otherwise(F.lit(0))
                for d in range(band)
            ),
        )
        sets = []
        for e in range(most + 1):
            now = state[f"r{e}"].bitwiseAND(same)
            if e:
                before = state[f"r{e - 1}"]
                now = (
                    now.bitwiseOR(before)
                    .bitwiseOR(F.shiftright(before, 1))
                    .bitwiseOR(F.shiftleft(sets[-1], 1))
                    .bitwiseAND(F.lit(everything))
                )
            sets.append(now)
        return F.struct(state["a"].alias("a"), state["b"].alias("b"), *(s.alias(f"r{e}") for e, s in enumerate(sets)))

    # Before the first character, e edits reach the shifts 0 to e.
    first = [F.lit(((1 << (e + 1)) - 1) << most).alias(f"r{e}") for e in range(most + 1)]
    shift = F.char_length(b) - F.char_length(a)
    return (F.abs(shift) <= most) & F.aggregate(
        F.when(F.char_length(a) > 0, F.sequence(F.lit(0), F.char_length(a) - 1)).otherwise(F.array().cast("array<int>")),
        F.struct(left.alias("a"), right.alias("b"), *first),
        step,
        lambda state: F.call_function("getbit", state[f"r{most}"], F.greatest(shift + most, F.lit(0))) == 1,
    )


def corpus_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line_no`` (from 0) and the lower-case trimmed ``line`` of all lines with a letter or digit."""
    lines = docs.select(F.col("doc_id").cast("long"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.withColumn("line", F.lower(F.btrim("line"))).where(F.col("line").rlike(r"[\p{L}\p{N}]"))


def gap_key(line: str | Column, length: Column, low: Column, high: Column) -> Column:
    """A hash of a line without the characters from ``low`` up to ``high`` of a frame of ``length``."""
    return F.xxhash64(length, low, high, F.left(line, low), F.right(line, length - high))


def places(line: str) -> list[dict[str, Column]]:
    """The four places where a line is listed: ``key``, ``length``, ``low``, ``high`` and ``full``.

    ``full`` is false where the line stands as one that lacks a character.
    """
    found = []
    for length, full in ((F.char_length(line), True), (F.char_length(line) + 1, False)):
        half = F.floor(length / 2).cast("int")
        for low, high in ((F.lit(0), half), (half, length)):
            key = gap_key(F.col(line), length, low, high)
            found.append({"key": key, "length": length, "low": low, "high": high, "full": F.lit(full)})
    return found


def _counted(rows: DataFrame) -> DataFrame:
    """Rows whose key a full line shares with some other line, with the number of lines under it."""
    same = Window.partitionBy("key")
    counts = {"together": F.count(F.lit(1)).over(same), "fulls": F.count_if("full").over(same)}
    return rows.withColumns(counts).where("together > 1 AND fulls > 0")


def _later_in_pairs(rows: DataFrame) -> DataFrame:
    """Lines of small groups that are within the edits of an earlier line."""
    a, b = rows.alias("a"), rows.alias("b")
    pairs = a.join(b, F.col("a.key") == F.col("b.key")).where("(a.full OR b.full) AND a.place < b.place")
    gaps = [
        F.substring(F.col(f"{x}.line"), F.col(f"{x}.low") + 1, F.char_length(f"{x}.line") - F.col(f"{x}.length") + F.col(f"{x}.high") - F.col(f"{x}.low"))
        for x in ("a", "b")
    ]
    return pairs.where(within_edits(*gaps, EDITS)).select("b.place")


def _later_in_clique(rows: DataFrame) -> DataFrame:
    """Lines of groups that differ in one character, but for the earliest that each can be linked to."""
    same = Window.partitionBy("key")
    earliest = F.min("place").over(same)
    full = F.min(F.when(F.col("full"), F.col("place"))).over(same)
    return rows.withColumn("first", F.when(F.col("full"), earliest).otherwise(full)).where("first < place").select("place")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``line_no`` of every line with an equal or, if it is long enough, nearly equal earlier line.

    Earlier means a smaller ``doc_id``, or the same document and a smaller
    ``line_no``. Lines are judged on the input, not on what is left of it.
    """
    place = F.struct("doc_id", "line_no")
    lines = corpus_lines(docs.where(F.col("doc_id").isNotNull()))
    keys = F.array(*(p["key"] for p in places("line")))
    keyed = lines.select(
        place.alias("place"),
        F.xxhash64("line").alias("h"),
        F.xxhash64(F.lit(1), "line").alias("g"),
        F.when(F.char_length("line") >= LEAST_CHARS, keys).alias("keys"),
    )
    keyed = stored(keyed, "line-keys")
    distinct = keyed.groupBy("h", "g").agg(F.min(F.struct("place", "keys")).alias("first")).select("first.*")
    distinct = stored(distinct, "distinct-lines")
    copies = keyed.join(distinct.select("place"), "place", "left_anti").select("place")

    listed = distinct.select("place", F.posexplode("keys").alias("at", "key")).withColumn("full", F.col("at") < 2)
    met = stored(_counted(listed).select("place.*").distinct(), "lines-to-compare")
    listings = F.array(*(F.struct(*(c.alias(name) for name, c in p.items())) for p in places("line")))
    compared = likely_among(lines, met, "doc_id", "line_no").where("_listed").drop("_listed")
    rows = compared.join(met, ["doc_id", "line_no"]).select(
        place.alias("place"), "line", F.explode(listings).alias("listed")
    )
    rows = stored(_counted(rows.select("place", "line", "listed.*")), "line-groups")
    later = [copies]
    while True:
        gap = F.col("high") - F.col("low")
        paired = (F.col("together") <= MOST_PAIRED) & (gap <= SHORT_GAP)
        later.append(_later_in_pairs(rows.where(paired)))
        later.append(_later_in_clique(rows.where(~paired & (gap <= 1))))
        wide = rows.where(~paired & (gap > 1))
        if wide.isEmpty():
            break
        width = F.ceil(gap / PARTS).cast("int")
        split = wide.select(
            "place", "line", "length", "full", "high", width.alias("width"),
            F.explode(F.sequence(F.col("low"), F.col("high") - 1, width)).alias("low"),
        ).withColumn("high", F.least(F.col("low") + F.col("width"), "high"))
        split = split.withColumn("key", gap_key(F.col("line"), F.col("length"), F.col("low"), F.col("high")))
        rows = stored(_counted(split.drop("width")), "line-groups")
    return reduce(DataFrame.unionByName, later).distinct().select("place.*")


def removed_lines(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``removed``, the numbers of its repeated lines, of every document that has some."""
    return repeated_lines(docs).groupBy("doc_id").agg(F.array_sort(F.collect_list("line_no")).alias("removed"))


def dedup_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines.

    Keeps all columns and adds ``n_lines`` (before) and ``removed`` (numbers of
    the lines taken out, from 0; empty if none). A null text stays null.
    """
    removed = removed_lines(docs).select(F.col("doc_id").alias("_doc_id"), F.col("removed").alias("_removed"))
    removed = stored(removed, "removed-lines")
    lines = F.split("text", "\n")
    told = likely_among(docs, removed.withColumnRenamed("_doc_id", "doc_id"), "doc_id")
    # Counted before the join, so that callers who drop the text do not shuffle it.
    n_lines = F.coalesce(F.size(lines), F.lit(0))
    counted = told.where("_listed").withColumn("_n_lines", n_lines)
    whole = told.where("NOT _listed").withColumn("_n_lines", n_lines)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_removed"))
    text = F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    joined = counted.join(removed, F.col("doc_id") == F.col("_doc_id"), "left")
    cut = joined.withColumn("text", F.when(F.col("_removed").isNull(), F.col("text")).otherwise(text))
    return cut.unionByName(whole, allowMissingColumns=True).select(
        *(c for c in docs.columns if c not in ("n_lines", "removed")),
        F.col("_n_lines").alias("n_lines"),
        F.coalesce("_removed", F.array().cast("array<int>")).alias("removed"),
    )
