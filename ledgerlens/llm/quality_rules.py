"""Quality rules with thresholds learned from each language and source.

Fixed rules first drop documents that are too short or mostly repeat
themselves. The others are held against their own kind: mergeable quantile
sketches of each measure, per language and source, give the usual value and
spread, and a document far outside is rejected. Groups with few documents use
the merged sketch of their language, and languages with few that of all
documents. All steps are Spark SQL expressions, aggregations and one join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import stored

BLANKS = "\t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
# Quantile sketches: accuracy parameter, and fewest documents that a group needs for its own thresholds.
SKETCH_SIZE = 800
LEAST_GROUP = 200
# A measure may lie this many interquartile ranges, plus its slack, from the median.
RANGES = 8
MEASURES = {"word_length": 0.5, "symbol_rate": 0.1}


def _without(text: Column, letters: str) -> Column:
    return F.translate(text, letters, "")


def word_measures(docs: DataFrame) -> DataFrame:
    """Counts per document: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``.

    Words are runs without ASCII white space. ``n_dup_lines`` counts lines with
    a word that equal an earlier line, ``n_repeat_words`` the words inside
    ``WINDOW``-word sequences that occur twice or more in the text. A null text
    has no words.
    """
    text = F.coalesce("text", F.lit(""))
    words = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "lang",
        "source",
        F.array_remove(F.split(F.translate(text, BLANKS, " " * len(BLANKS)), " "), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" " + BLANKS)) != "").alias("lines"),
        F.char_length(_without(text, " " + BLANKS)).cast("long").alias("word_chars"),
        (F.char_length(text) - F.char_length(_without(text, SYMBOLS))).cast("long").alias("n_symbols"),
    )
    starts = F.when(F.size("words") >= WINDOW, F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)))
    windows = words.withColumn(
        "windows", F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, WINDOW)))
    )
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = windows.withColumn(
        "ordered",
        F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))),
    )
    again = ordered.withColumn(
        "again",
        F.sort_array(
            F.transform(
                F.filter(
                    "ordered",
                    lambda w, i: (w["h"] == F.get("ordered", i + 1)["h"]) | ((i > 0) & (w["h"] == F.get("ordered", i - 1)["h"])),
                ),
                lambda w: w["i"],
            )
        ),
    )
    covered = F.transform(
        "again", lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get("again", k + 1) - at, F.lit(WINDOW)))
    )
    return again.select(
        "doc_id",
        "lang",
        "source",
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def learned_fences(rows: DataFrame) -> DataFrame:
    """Median and interquartile range of each measure for every (language, source).

    ``rows`` has ``lang``, ``source``, ``n_words`` and the measures. Returns
    ``lang``, ``source``, ``usual_words`` and ``<measure>_mid``, ``<measure>_range``.
    """
    values = ["n_words", *MEASURES]
    sketched = rows.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"),
        *(F.kll_sketch_agg_double(F.col(v).cast("double"), SKETCH_SIZE).alias(v) for v in values),
    )
    groups = stored(sketched, "quality-sketches")

    def merged(*keys: str) -> DataFrame:
        return groups.groupBy(*keys).agg(
            F.sum("n").alias("n"), *(F.kll_merge_agg_double(F.col(v), SKETCH_SIZE).alias(v) for v in values)
        )

    own, lang, every = groups.alias("own"), merged("lang").alias("lang"), merged().alias("every")
    levels = own.join(lang, F.col("own.lang").eqNullSafe(F.col("lang.lang")), "left").crossJoin(every)

    def quantile(value: str, at: float) -> Column:
        sketch = F.when(F.col("own.n") >= LEAST_GROUP, F.col(f"own.{value}")).when(
            F.col("lang.n") >= LEAST_GROUP, F.col(f"lang.{value}")
        )
        return F.kll_sketch_get_quantile_double(F.coalesce(sketch, F.col(f"every.{value}")), F.lit(at))

    columns = [quantile("n_words", 0.5).alias("usual_words")]
    for m in MEASURES:
        columns += [quantile(m, 0.5).alias(f"{m}_mid"), (quantile(m, 0.75) - quantile(m, 0.25)).alias(f"{m}_range")]
    return levels.select("own.lang", "own.source", *columns)


def quality_rules(docs: DataFrame) -> DataFrame:
    """Which documents pass the fixed and the learned quality rules.

    Returns one row per input row: ``doc_id``, the counts of ``word_measures``,
    ``base_failed`` (under ``LEAST_WORDS`` words, or over
    ``MOST_REPEATED_PERCENT`` percent of them repeated) and ``kept``. The
    averages of short texts scatter more, so their fences are wider. A null
    language or source is a group of its own.
    """
    measured = word_measures(docs).withColumn(
        "base_failed",
        (F.col("n_words") < LEAST_WORDS)
        | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")),
    )
    rows = stored(measured, "quality-measures").withColumns(
        {
            "word_length": F.try_divide("word_chars", "n_words"),
            "symbol_rate": F.try_divide("n_symbols", "n_words"),
        }
    )
    fences = stored(learned_fences(rows.where(~F.col("base_failed"))), "quality-fences").alias("f")
    spread = F.greatest(F.lit(1.0), F.sqrt(F.try_divide(F.col("usual_words"), F.col("n_words"))))
    inside = reduce(
        Column.__and__,
        (
            F.abs(F.col(m) - F.col(f"{m}_mid")) <= spread * (RANGES * F.col(f"{m}_range") + slack)
            for m, slack in MEASURES.items()
        ),
    )
    same = F.col("d.lang").eqNullSafe(F.col("f.lang")) & F.col("d.source").eqNullSafe(F.col("f.source"))
    return rows.alias("d").join(fences, same, "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"),
    )
