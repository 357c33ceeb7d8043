"""Encode texts by byte-pair merges, and decode them, with recursive queries.

A text is split into words by the tokenizer's pattern. Every task keeps a
DuckDB database with the merge table. A recursive query starts from one row per
byte of each new word; each step joins the words' neighbouring tokens with the
merge table and contracts the leftmost pair of least rank, until no pair is
left. Each word's tokens are then put in order, and its ids and the bytes they
stand for are written. Words are remembered, and those met again stay when a
worker forgets the others.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import id_and_text

# Words that a worker remembers before it forgets those not met again, and words encoded by one query.
MAX_WORDS = 300_000
WORDS_AT_ONCE = 20_000
# Longer words (in bytes) contract equal pairs together. Their queries stop after some steps and go on from there,
# which bounds the rows that a recursion keeps.
LONG_WORD = 200
LONG_STEPS = 50
# Characters of text handled together.
TEXT_AT_ONCE = 2_000_000

# Rows know their neighbours: ``after`` is the next row's token, ``next`` and ``prev`` are positions.
SHORT_WORDS_SQL = """
WITH RECURSIVE state AS (
    SELECT word, pos, token, lead(token) OVER w AS after, lead(pos) OVER w AS next, lag(pos) OVER w AS prev, 0 AS step
    FROM start WINDOW w AS (PARTITION BY word ORDER BY pos)
  UNION ALL (
    WITH best AS (
        SELECT word, min(merged::BIGINT << 32 | pos) AS pair
        FROM state JOIN merges ON first = token AND second = after GROUP BY word
    ), hit AS (
        SELECT s.word, s.pos AS kept, s.next AS gone, (pair >> 32)::INT AS merged, n.after, n.next
        FROM best JOIN state s ON s.word = best.word AND s.pos = (pair & 4294967295)
        JOIN state n ON n.word = s.word AND n.pos = s.next
    )
    SELECT s.word, s.pos,
        CASE WHEN s.pos = kept THEN merged ELSE s.token END,
        CASE WHEN s.pos = kept THEN hit.after WHEN s.next = kept THEN merged ELSE s.after END,
        CASE WHEN s.pos = kept THEN hit.next ELSE s.next END,
        CASE WHEN s.prev = gone THEN kept ELSE s.prev END,
        step + 1
    FROM state s JOIN hit ON s.word = hit.word WHERE s.pos <> gone
  )
)
SELECT word, pos, token, step FROM state
JOIN (SELECT word, max(step) AS step FROM state GROUP BY word) USING (word, step)
"""

# Contracts the least pair everywhere, from the left, up to where a new neighbour would make an even lesser pair.
LONG_WORDS_SQL = f"""
WITH RECURSIVE state AS (
    SELECT word, row_number() OVER (PARTITION BY word ORDER BY pos) AS pos, token, 0 AS step FROM start
  UNION ALL (
    WITH pairs AS MATERIALIZED (
        SELECT s.*, merged, min(merged) OVER (PARTITION BY word) AS least
        FROM (
            SELECT word, pos, token, lead(token) OVER w AS after, lead(token, 2) OVER w AS right_token, lag(token) OVER w AS before
            FROM state WINDOW w AS (PARTITION BY word ORDER BY pos)
        ) s JOIN merges ON first = token AND second = after
    ), equal AS (
        SELECT *, pos - row_number() OVER (PARTITION BY word ORDER BY pos) AS run FROM pairs WHERE merged = least
    ), apart AS (
        SELECT *, CASE WHEN lag(pos) OVER (PARTITION BY word ORDER BY pos) = pos - 2 THEN merged ELSE before END AS left_token
        FROM (SELECT *, row_number() OVER (PARTITION BY word, run ORDER BY pos) AS nth FROM equal) WHERE nth % 2 = 1
    ), hit AS MATERIALIZED (
        SELECT a.word, a.pos, a.merged, coalesce(sum((coalesce(l.merged < least, false) OR coalesce(r.merged < least, false))::INT)
            OVER (PARTITION BY word ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS lesser
        FROM apart a LEFT JOIN merges l ON l.first = left_token AND l.second = a.merged
        LEFT JOIN merges r ON r.first = a.merged AND r.second = right_token
        QUALIFY lesser = 0
    )
    SELECT s.word, row_number() OVER (PARTITION BY s.word ORDER BY s.pos), coalesce(hit.merged, s.token), step + 1
    FROM state s LEFT JOIN hit ON hit.word = s.word AND hit.pos = s.pos LEFT JOIN hit h ON h.word = s.word AND h.pos = s.pos - 1
    WHERE step < {LONG_STEPS} AND h.pos IS NULL AND s.word IN (SELECT word FROM hit)
  )
)
SELECT word, pos, token, step FROM state
JOIN (SELECT word, max(step) AS step FROM state GROUP BY word) USING (word, step)
"""

TOKENS_SQL = "SELECT word, token FROM encoded ORDER BY word, pos"


def read_ranks(lines: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines.splitlines())}


class ByteEncoder:
    """Byte-pair encoding of words in a DuckDB database."""

    def __init__(self, rank_lines: str, pattern: str):
        self.ranks = read_ranks(rank_lines)
        self.split = regex.compile(pattern).findall
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.ids: dict[str, str] = {}
        self.bytes: dict[str, bytes] = {}
        self.again: set[str] = set()
        cuts = [
            (self.ranks[token[:i]], self.ranks[token[i:]], rank)
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        ]
        merges = pa.table(dict(zip(("first", "second", "merged"), map(pa.array, zip(*cuts)))))
        self.digits = {rank: str(rank) for rank in self.ranks.values()}
        self.data = {rank: token for token, rank in self.ranks.items()}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "500MB"})
        self.db.register("cuts", merges)
        self.db.execute("CREATE TABLE merges AS SELECT first::INT AS first, second::INT AS second, merged::INT AS merged FROM cuts")

    def rows(self, words: list[bytes]) -> pa.Table:
        """One row per byte of each word; a word that is itself a token has one row."""
        known = [self.ranks.get(word) for word in words]
        sizes = np.array([len(word) if rank is None else 1 for word, rank in zip(words, known)])
        flat = np.frombuffer(b"".join(word if rank is None else b"\0" for word, rank in zip(words, known)), np.uint8)
        tokens, firsts = self.single[flat], np.cumsum(sizes) - sizes
        whole = np.array([rank is not None for rank in known], bool)
        tokens[firsts[whole]] = [rank for rank in known if rank is not None]
        word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        return pa.table({"word": word, "pos": np.arange(len(flat), dtype=np.int32) - firsts[word].astype(np.int32), "token": tokens})

    def learn(self, words: list[str], sql: str) -> None:
        """Encode some words with one of the recursive queries and remember them."""
        encoded = self.rows([word.encode() for word in words])
        going = True
        while going:
            self.db.register("start", encoded)
            encoded = self.db.sql(sql).to_arrow_table()
            going = sql is LONG_WORDS_SQL and max(encoded["step"].to_pylist()) == LONG_STEPS
        self.db.register("encoded", encoded)
        ordered = self.db.sql(TOKENS_SQL).to_arrow_table()
        tokens = ordered["token"].to_pylist()
        digits, data = (list(map(names.__getitem__, tokens)) for names in (self.digits, self.data))
        ends = np.cumsum(np.bincount(ordered["word"].to_numpy())).tolist()
        for word, start, end in zip(words, [0, *ends], ends):
            self.ids[word], self.bytes[word] = ",".join(digits[start:end]), b"".join(data[start:end])

    def encode(self, texts: list[str]) -> Iterator[tuple[str, bytes]]:
        """The ids of each text, joined by commas, and the bytes that they decode to."""
        split = [self.split(text) for text in texts]
        used = set().union(*split)
        again = used & self.ids.keys()
        self.again |= again
        if len(self.ids) > MAX_WORDS:
            self.ids, self.bytes = ({word: known[word] for word in self.again} for known in (self.ids, self.bytes))
            self.again = again
        new = list(used - self.ids.keys())
        short = [word for word in new if len(word.encode()) <= LONG_WORD]
        for i in range(0, len(short), WORDS_AT_ONCE):
            self.learn(short[i : i + WORDS_AT_ONCE], SHORT_WORDS_SQL)
        for word in set(new) - set(short):
            self.learn([word], LONG_WORDS_SQL)
        for words in split:
            yield ",".join(map(self.ids.__getitem__, words)), b"".join(map(self.bytes.__getitem__, words))


@lru_cache(maxsize=1)
def byte_encoder(rank_lines: str, pattern: str) -> ByteEncoder:
    """The encoder of this Python worker, which keeps its words from one task to the next."""
    return ByteEncoder(rank_lines, pattern)


def encode_bytes(docs: DataFrame, rank_lines: str, pattern: str) -> DataFrame:
    """Token ids of every whole text, and the bytes that they decode to.

    ``rank_lines`` is the content of a rank file, ``pattern`` the expression
    whose matches are encoded separately. Text that looks like a special token
    is ordinary text. Returns ``doc_id``, ``n_tokens``, ``ids`` (decimal, joined
    by commas) and ``decoded``, one row per input row. A null text counts as
    empty, and an empty text has no ids; other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(rank_lines, pattern)
        for batch in batches:
            start = size = 0
            for end, text in enumerate(batch["text"], 1):
                size += len(text.as_py())
                if size < TEXT_AT_ONCE and end < len(batch):
                    continue
                part = batch.slice(start, end - start)
                ids, decoded = zip(*encoder.encode(part["text"].to_pylist()))
                counts = [text.count(",") + 1 if text else 0 for text in ids]
                columns = [part["doc_id"], pa.array(counts, pa.int64()), pa.array(ids), pa.array(decoded, pa.binary())]
                yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids", "decoded"])
                start, size = end, 0

    texts = id_and_text(docs).select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(encode, "doc_id long, n_tokens long, ids string, decoded binary")
