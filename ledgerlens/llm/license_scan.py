"""Find licence notices in documents by comparing their wording with templates.

A document's lines, paragraphs and sentences are normalised to lower-case words and
compared with each template by the Dice coefficient of their word pairs, whole
and in windows as long as the template, so that notices inside a longer
sentence are found too.

Two sets of n and m word pairs reach a coefficient of t only if n lies between
m * t / (2 - t) and m * (2 - t) / t, and if they share at least m * t / (2 - t)
pairs. Of any choice of more pairs than it may lack, a match therefore holds one.
Such a choice is a template's anchors. Texts without an anchor are passed over
before they are split, and passages meet only the templates with which they
share an anchor: a plain equality join.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.license_templates import TEMPLATES

LEAST_DICE = 0.8
# Templates of fewer word pairs are often mere mentions inside a sentence, so they are compared with whole passages only.
LEAST_WINDOW = 3


def plain_words(text: Column) -> Column:
    """Lower-case words; everything but letters and digits separates them."""
    return F.split(F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def word_pairs(words: str) -> Column:
    """Pairs of neighbouring words, in order."""
    return F.zip_with(
        F.slice(words, 1, F.size(words) - 1),
        F.slice(words, 2, F.size(words)),
        lambda a, b: F.concat(a, F.lit(" "), b),
    )


def passages(docs: DataFrame) -> DataFrame:
    """Every line, paragraph and sentence, once per document: ``doc_id``, ``passage``.

    Sentences are taken within lines and also across line breaks.
    """
    text = F.coalesce("text", F.lit(""))
    ends = ("\n", r"\n\s*\n", r"\n|(?<=[.!?])\s+", r"\n\s*\n|(?<=[.!?])\s+")
    parts = F.array_distinct(F.concat(*(F.split(text, end) for end in ends)))
    return docs.select(F.col("doc_id").cast("long"), F.explode_outer(parts).alias("passage"))


def template_pairs(docs: DataFrame, templates: list[tuple[str, str]], least: float) -> DataFrame:
    """``license``, its ``wording`` (distinct word pairs) and ``anchors``.

    The anchors are the longest pairs, as these are rare in other texts.
    """
    table = docs.sparkSession.createDataFrame(templates, "license string, text string")
    words = table.select("license", plain_words(F.col("text")).alias("words")).where(F.size("words") > 1)
    wording = words.select("license", F.array_distinct(word_pairs("words")).alias("wording"))
    n = F.size("wording")
    lacking = n - F.ceil(n * least / (2 - least) - 1e-9).cast("int")
    by_length = F.array_sort(F.transform("wording", lambda p: F.struct((-F.char_length(p)).alias("short"), p.alias("pair"))))
    return wording.withColumn("anchors", F.slice(by_length["pair"], 1, lacking + 1))


def holds_any(text: Column, anchors: list[str]) -> Column:
    """Whether a lower-case text has the two words of an anchor side by side.

    The longer word is looked for first, as a plain string.
    """
    by_word = defaultdict(list)
    for pair in anchors:
        by_word[max(pair.split(" "), key=len)].append(pair.replace(" ", r"[^\p{L}\p{N}]+"))
    found = (F.contains(text, F.lit(word)) & F.rlike(text, F.lit("|".join(pairs))) for word, pairs in by_word.items())
    return reduce(Column.__or__, found, F.lit(False))


def stretches(split: DataFrame, longest: int) -> DataFrame:
    """``doc_id``, ``passage`` and its word ``pairs``, longer passages in parts.

    A part holds twice ``longest`` pairs and begins ``longest`` after the one
    before it, so that every window of up to ``longest`` pairs lies whole in some part.
    The outer form of explode keeps Spark from adding filters that split every passage again.
    """
    words = split.withColumn("words", plain_words(F.col("passage")))
    n = F.size("words") - 1
    starts = F.sequence(F.lit(0), F.greatest(n - longest - 1, F.lit(0)), F.lit(longest))
    parts = words.select("doc_id", "passage", "words", n.alias("n"), F.explode_outer(starts).alias("start"))
    part = F.slice("words", F.col("start") + 1, 2 * longest + 1)
    whole = F.col("n") <= 2 * longest
    cut = parts.select(
        "doc_id", F.when(whole, F.col("passage")).otherwise(F.array_join(part, " ")).alias("passage"), part.alias("words")
    )
    return cut.select("doc_id", "passage", word_pairs("words").alias("pairs"))


def closest_dice(pairs: str, wording: str) -> Column:
    """Greatest Dice coefficient of the wording with all ``pairs`` or with a window as long as the wording."""
    n = F.size(wording)

    def dice(part: Column) -> Column:
        return 2 * F.size(F.array_intersect(part, F.col(wording))) / (F.size(F.array_distinct(part)) + n)

    windows = F.transform(F.sequence(F.lit(1), F.size(pairs) - n + 1), lambda at: dice(F.slice(pairs, at, n)))
    inside = (n >= LEAST_WINDOW) & (F.size(pairs) > n)
    return F.greatest(dice(F.col(pairs)), F.when(inside, F.array_max(windows)))


def scan_licenses(
    docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = LEAST_DICE
) -> DataFrame:
    """Licences that each document carries a notice of.

    Returns one row per document and licence: ``doc_id``, ``license``,
    ``dice`` of the closest wording and that ``passage``. A passage counts for
    the licences whose wording it holds in full, or else for the closest one; if
    several are equally close, as where a line ends before the version, for none.
    Of very long passages, each part counts.
    Documents without a notice, null and empty texts have no row. The
    templates are broadcast: they are a list that the caller holds in memory.
    """
    known = template_pairs(docs, templates, least).collect()
    anchors = sorted({pair for row in known for pair in row.anchors})
    anchored = docs.sparkSession.createDataFrame(
        [(pair, row.license, row.wording) for row in known for pair in row.anchors],
        "anchor string, license string, wording array<string>",
    )

    def likely(text: str) -> Column:
        # In an array, so that a text is put in lower case once for all anchors.
        return F.exists(F.array(F.lower(text)), lambda lower: holds_any(lower, anchors))

    longest = math.ceil(max([1, *(len(row.wording) for row in known)]) * (2 - least) / least)
    met = (
        stretches(passages(docs.where(likely("text"))).where(likely("passage")), longest)
        .withColumn("anchor", F.explode_outer(F.array_intersect("pairs", F.lit(anchors).cast("array<string>"))))
        .join(F.broadcast(anchored), "anchor")
        .where(F.size(F.array_intersect("pairs", "wording")) >= F.size("wording") * least / (2 - least) - 1e-9)
        .groupBy("doc_id", "passage", "license", "wording")
        .agg(F.first("pairs").alias("pairs"))
    )
    dice = (
        met.withColumn("dice", closest_dice("pairs", "wording"))
        .where(F.col("dice") >= least)
        .groupBy("doc_id", "passage", "license")
        .agg(F.max("dice").alias("dice"))
    )
    near = dice.groupBy("doc_id", "passage").agg(F.collect_list(F.struct("dice", "license")).alias("near"))
    closest = F.filter("near", lambda found: found["dice"] == F.array_max("near")["dice"])
    named = near.withColumn("near", closest).where((F.size("near") == 1) | (F.col("near")[0]["dice"] == 1))
    # Of equally close passages the shortest.
    rank = F.struct("near.dice", (-F.char_length("passage")).alias("short"), "passage")
    return (
        named.withColumn("near", F.explode("near"))
        .groupBy("doc_id", F.col("near.license").alias("license"))
        .agg(F.max(rank).alias("best"))
        .select("doc_id", "license", "best.dice", "best.passage")
    )
