"""Find phrases whose words occur together far more often than apart.

The first pass counts words. A phrase can only be frequent if all its words are,
so the texts are then stored once more as the numbers of their frequent words,
and all longer phrases are counted on numbers. Only a phrase whose first and
last words leave a frequent phrase can be frequent itself: the frequent phrases
found so far go to every task, which looks up all its word positions at once and
counts the words that follow where both a position and its successor are known.
Spark sums the tasks' counts, and the phrases that reach the threshold form the
next level.

A task gets a bounded number of phrases. When there are more, they are dealt out
by their first word and the numbers are read once for each part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import stored

# Language of texts whose language is null.
NO_LANGUAGE = "und"
# Most words or phrases that are sent to every executor at once.
TRIE_PHRASES = 1_000_000
# Bytes of text, and numbers of words, that are counted together.
TEXT_BYTES = 2_000_000
WORDS_AT_ONCE = 1_000_000
# Score of a phrase whose parts never occur apart, and 100 times the share that makes a longer phrase replace it.
SCORE_SCALE = 2_000_000
REPLACED_PCT = 80

PHRASE_ENDS = b".,;:!?\x0a\x0b\x0c\x0d"
END, SPACE = 10, 32
UPPER = bytes(range(65, 91))
PLAIN = bytes.maketrans(UPPER + PHRASE_ENDS + b"\t", UPPER.lower() + bytes([END]) * len(PHRASE_ENDS) + b" ")


def text_words(texts: list[str]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of some texts in order, the piece that each lies in and its text."""
    parts = [text.encode().translate(PLAIN) for text in texts]
    codes = np.frombuffer(bytes([END]).join(parts), np.uint8)
    inside = np.zeros(len(codes) + 2, bool)
    np.logical_and(codes != SPACE, codes != END, out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int64)
    letters = codes[inside[1:-1]].tobytes()
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    piece = np.searchsorted(np.flatnonzero(codes == END), starts)
    text = np.searchsorted(np.cumsum([len(part) + 1 for part in parts]), starts, side="right")
    return words, piece, text


def portions(batches: Iterator[pa.RecordBatch], length: Callable[[pa.RecordBatch], pa.Array], most: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in runs of about ``most`` in total ``length``."""
    for batch in batches:
        full = np.cumsum(length(batch).to_numpy(zero_copy_only=False), dtype=np.int64) // most
        for start, end in pairwise([0, *(np.flatnonzero(np.diff(full)) + 1).tolist(), len(batch)]):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def text_portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return portions(batches, lambda batch: pc.binary_length(batch["text"]), TEXT_BYTES)


def distinct_words(words: pa.Array, text: np.ndarray, langs: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Language and spelling of the distinct words, and which of them each word is."""
    coded, lang = words.dictionary_encode(), langs.dictionary_encode()
    size = max(len(coded.dictionary), 1)
    keys = lang.indices.to_numpy().astype(np.int64)[text] * size + coded.indices.to_numpy()
    found, place = np.unique(keys, return_inverse=True)
    return lang.dictionary.take(pa.array(found // size)), coded.dictionary.take(pa.array(found % size)), place


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang``, ``phrase`` and ``n`` of the words of some texts."""
    for batch in text_portions(batches):
        words, _, text = text_words(batch["text"].to_pylist())
        lang, word, place = distinct_words(words, text, batch["lang"])
        counts = pa.array(np.bincount(place, minlength=len(word)), pa.int64())
        yield pa.record_batch([lang.cast(pa.string()), word.cast(pa.string()), counts], ["lang", "phrase", "n"])


def numbered(words: DataFrame) -> DataFrame:
    """``words``, stored, with a ``number`` from 1 without gaps."""
    rows = stored(words.withColumn("row", F.monotonically_increasing_id()), "frequent-words")
    # The upper bits of a row's id name its partition, the lower 33 its place there.
    partition, place = F.shiftright("row", 33), F.col("row").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = rows.groupBy(partition.alias("partition")).count().orderBy("partition").collect()
    before = accumulate((size["count"] for size in sizes), initial=1)
    starts = [F.lit(value) for size, start in zip(sizes, before) for value in (size.partition, start)]
    number = F.element_at(F.create_map(*starts), partition) + place if starts else F.lit(0)
    return rows.withColumn("number", number.cast("int")).drop("row")


def joined_by_breaks(numbers: np.ndarray, piece: np.ndarray, text: np.ndarray, texts: int) -> pa.ListArray:
    """Each text's word numbers, with one 0 for all unknown words and piece ends in a row, and at its end."""
    place = np.arange(len(numbers)) + np.cumsum(np.diff(piece, prepend=piece[:1]) != 0)
    known = np.zeros(place[-1] + 2 if len(place) else 0, np.int32)
    known[place] = numbers
    owner = np.zeros(len(known), np.int64)
    owner[place] = text
    # A break belongs to the text before it.
    owner = np.maximum.accumulate(owner)
    kept = (known != 0) | (np.concatenate(([0], known[:-1])) != 0) if len(known) else known != 0
    sizes = np.bincount(owner[kept], minlength=texts)
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(known[kept]))


def texts_as_numbers(texts: DataFrame, words: DataFrame, most: int) -> DataFrame:
    """``numbers`` of the frequent ``words`` of every text, with 0 for breaks.

    With more than ``most`` words, each part of them is looked up in a pass of its own.
    """
    parts = max(1, -(-words.count() // most))
    coded = texts.withColumn("numbers", F.lit(None).cast("array<int>"))
    for part in range(parts):
        names = F.concat_ws("\t", "phrase", "lang").alias("name")
        some = words.where(F.col("number") % parts == part).select(names, "number").toArrow()
        spelled = some["name"].cast(pa.large_string()).combine_chunks()
        sent = texts.sparkSession.sparkContext.broadcast((spelled, some["number"].combine_chunks()))
        last = part == parts - 1

        def look_up(batches: Iterator[pa.RecordBatch], sent=sent, last=last) -> Iterator[pa.RecordBatch]:
            spelled, number = sent.value
            for batch in text_portions(batches):
                spelling, piece, text = text_words(batch["text"].to_pylist())
                lang, word, place = distinct_words(spelling, text, batch["lang"])
                name = pc.binary_join_element_wise(word, lang.cast(word.type), pa.scalar("\t", word.type))
                known = pc.fill_null(number.take(pc.index_in(name, value_set=spelled)), 0).to_numpy(zero_copy_only=False)[place]
                earlier = batch["numbers"].flatten().to_numpy(zero_copy_only=False)
                if len(earlier):
                    known = np.maximum(known, earlier)
                if last:
                    yield pa.record_batch([joined_by_breaks(known, piece, text, len(batch))], ["numbers"])
                else:
                    ends = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=len(batch)))))
                    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(known, pa.int32()))
                    yield pa.record_batch([batch["text"], batch["lang"], lists], ["text", "lang", "numbers"])

        coded = stored(coded.mapInArrow(look_up, "numbers array<int>" if last else coded.schema), "word-numbers")
        sent.destroy()
    return coded


class PhraseTable:
    """Frequent phrases of one length, as sorted keys for each number of words."""

    def __init__(self, phrases: np.ndarray, words: int):
        """``phrases`` has one row of word numbers per phrase; all numbers are at most ``words``."""
        self.base = words + 1
        self.depth = phrases.shape[1]
        # The words so far have a state: the number of a single word, later the place of their key.
        self.levels, state = [], phrases[:, 0].astype(np.int64)
        for column in range(1, self.depth):
            keys, state = np.unique(state * self.base + phrases[:, column], return_inverse=True)
            self.levels.append(np.append(keys, np.iinfo(np.int64).max))
        self.phrases = np.zeros_like(phrases)
        if self.levels:
            self.phrases[state] = phrases

    def following(self, numbers: np.ndarray, part: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
        """Phrases one word longer that may be frequent, as rows of word numbers, and their counts.

        Looks at phrases whose first word belongs to ``part`` of ``parts``.
        """
        numbers = np.append(numbers, np.zeros(self.depth + 1, numbers.dtype)).astype(np.int64)
        at = np.flatnonzero(numbers)
        state = numbers[at]
        for ahead, keys in enumerate(self.levels, 1):
            wanted = state * self.base + numbers[at + ahead]
            place = np.searchsorted(keys, wanted)
            same = keys[place] == wanted
            at, state = at[same], place[same]
        known = np.zeros(len(numbers), bool)
        known[at] = True
        if parts > 1:
            known |= numbers % parts != part
        goes_on = known[at + 1] & (numbers[at + self.depth] != 0)
        keys, counts = np.unique(state[goes_on] * self.base + numbers[at[goes_on] + self.depth], return_counts=True)
        state, last = np.divmod(keys, self.base)
        return np.column_stack((self.phrases[state] if self.levels else state, last)), counts


def phrase_tables(phrases: DataFrame, words: int, parts: int) -> Iterator[PhraseTable]:
    """The table of each part of ``phrases``, dealt out by their first word."""
    for part in range(parts):
        some = phrases.where(F.col("w0") % parts == part).drop("n").toArrow()
        yield PhraseTable(np.column_stack([column.to_numpy() for column in some.columns]), words)


def longer_phrases(numbers: DataFrame, tables: Iterator[PhraseTable], depth: int, parts: int, least: int) -> DataFrame:
    """Word numbers ``w0``, ``w1``... and ``n`` of phrases one word longer than those in ``tables``, one table per part."""
    spark = numbers.sparkSession
    columns = [f"w{i}" for i in range(depth + 1)]
    counted = []
    for part, table in enumerate(tables):
        sent = spark.sparkContext.broadcast(table)

        def count(batches: Iterator[pa.RecordBatch], part: int = part, sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in portions(batches, lambda b: pc.list_value_length(b["numbers"]), WORDS_AT_ONCE):
                phrases, n = sent.value.following(batch["numbers"].flatten().to_numpy(), part, parts)
                yield pa.record_batch([*(pa.array(c, pa.int32()) for c in phrases.T), pa.array(n, pa.int64())], [*columns, "n"])

        found = numbers.mapInArrow(count, ", ".join([*(f"{c} int" for c in columns), "n long"]))
        often = found.groupBy(*columns).agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        counted.append(stored(often, "phrase-counts"))
        sent.destroy()
    together = counted[0]
    for more in counted[1:]:
        together = together.unionByName(more)
    return together


def spelled_out(phrases: DataFrame, words: DataFrame, size: int) -> DataFrame:
    """``lang``, ``phrase``, ``n`` and ``size`` of phrases given by their word numbers."""
    for i in range(size):
        names = [F.col("number").alias(f"w{i}"), F.col("phrase").alias(f"word{i}")]
        phrases = phrases.join(words.select(*names, *(["lang"] if i == 0 else [])), f"w{i}")
    phrase = F.concat_ws(" ", *(f"word{i}" for i in range(size))).alias("phrase")
    return stored(phrases.select("lang", phrase, "n", F.lit(size).alias("size")), "frequent-phrases")


def frequent_phrases(docs: DataFrame, longest: int, least: int, trie_phrases: int) -> tuple[DataFrame, DataFrame]:
    """``lang``, ``phrase``, ``size`` and ``n`` of frequent phrases, and the number of words of each language."""
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))
    counted = texts.mapInArrow(count_words, "lang string, phrase string, n long")
    every = stored(counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")), "word-counts")
    totals = every.groupBy("lang").agg(F.sum("n").alias("words"))
    words = numbered(every.where(F.col("n") >= least))
    found = words.select("lang", "phrase", "n", F.lit(1).alias("size"))
    n_words, numbers = words.count(), texts_as_numbers(texts, words, trie_phrases)
    # Single words need no table: every number but 0 is one.
    parts, tables = 1, iter([PhraseTable(np.zeros((0, 1), np.int32), n_words)])
    for depth in range(1, longest):
        longer = longer_phrases(numbers, tables, depth, parts, least)
        found = found.unionByName(spelled_out(longer, words, depth + 1))
        parts = max(1, -(-longer.count() // trie_phrases))
        tables = phrase_tables(longer, n_words, parts)
    return found, totals


def scored(found: DataFrame) -> DataFrame:
    """Adds ``l``, ``r`` and ``score`` of the cut that scores lowest, the first of equals."""
    part = found.select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n"))
    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")
    cuts = found.where("size > 1").select("*", cut)
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
    cuts = cuts.withColumn("rest", F.expr("substring_index(phrase, ' ', k - size)"))
    for side, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(part.withColumnsRenamed({"part": side, "part_n": count}), ["lang", side])
    cuts = cuts.withColumn("score", F.expr(f"(cast(n AS decimal(28, 0)) * {SCORE_SCALE}) div (l + r)"))
    lowest = F.min(F.struct("score", "k", "l", "r")).alias("lowest")
    return cuts.groupBy("lang", "phrase", "size", "n").agg(lowest).select(
        "lang", "phrase", "size", "n", "lowest.l", "lowest.r", "lowest.score"
    )


def not_replaced(phrases: DataFrame) -> DataFrame:
    """``phrases`` without those that mostly occur inside a longer one of them."""
    words = F.split("phrase", " ", -1)
    starts = phrases.where("size > 2").select("lang", "n", "size", words.alias("w"), F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("k"))
    starts = starts.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("k") + 1)).alias("at"))
    inner = starts.select("lang", F.concat_ws(" ", F.slice("w", F.col("at"), F.col("k"))).alias("phrase"), F.col("n").alias("inside"))
    most = inner.groupBy("lang", "phrase").agg(F.max("inside").alias("inside"))
    replaced = F.expr(f"cast(inside AS decimal(28, 0)) * 100 >= cast(n AS decimal(28, 0)) * {REPLACED_PCT}")
    return phrases.join(most, ["lang", "phrase"], "left").where(~F.coalesce(replaced, F.lit(False))).drop("inside")


def collocations(
    docs: DataFrame, longest: int = 4, least: int = 30, top: int | None = 2000, trie_phrases: int = TRIE_PHRASES
) -> DataFrame:
    """The phrases of 2 to ``longest`` words that hold together best, per language.

    Letters A to Z are compared in lower case. Phrases lie between the signs
    ``.,;:!?`` and line ends, and occur at least ``least`` times. A phrase cut in
    two scores 2,000,000 times its occurrences divided by those of both parts,
    rounded down; its lowest cut counts. Phrases of which 80% lie inside a
    longer one are left out.

    Returns ``lang`` (``und`` if null), ``rank`` from 1, ``phrase``, its
    occurrences ``a``, those of the parts ``l`` and ``r``, the language's words
    ``n`` and ``score``: the first ``top`` of each language, or all if None. A
    null text is empty, repeated rows count each time, other columns are
    ignored, and an empty table gives no rows.
    """
    found, totals = frequent_phrases(docs, longest, least, trie_phrases)
    kept = not_replaced(scored(found))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", F.col("n").alias("a"), "l", "r", F.col("words").alias("n"), "score"
    )
