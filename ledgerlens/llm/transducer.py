"""Count tokens with a finite-state transducer compiled from a BPE vocabulary.

A BPE encoding is fixed by its neighbouring token pairs: a token may follow
another only if encoding the two together gives back exactly those two. So the
encoding of a word can be read left to right. A state holds the longest suffix
that may still grow into a token, and for each position in it the token that
ends there and the number of tokens up to there. That is a finite set.
Each transition carries the number of tokens it adds (possibly negative, when
a longer token absorbs earlier ones). States are compiled when first reached.

White space returns the transducer to its start state. The state map of a
chunk between white space is therefore constant, chunks can be counted in any
order, and composing their maps is a sum of their counts.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm.common import id_and_text
from ledgerlens.llm.pieces import plain_pieces

# Marks the end of a word inside token strings; it never occurs in byte-level text.
WORD_END = ""
# Most distinct chunks and states that a Python worker remembers.
MAX_CHUNKS = 400_000
MAX_STATES = 150_000

COUNTED = ["doc_id", "n_bytes", "n_tokens"]

class TokenTransducer:
    """Token counts of white-space-free text under a word-end BPE tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        end = model["end_of_word_suffix"]

        def own(token: str) -> str:
            return token[: -len(end)] + WORD_END if token.endswith(end) else token

        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.rank = {(own(a), own(b)): i for i, (a, b) in enumerate(pairs)}
        self.tokens = {own(t) for t in model["vocab"]}
        self.prefixes = {t[:i] for t in self.tokens for i in range(1, len(t))}
        library = Tokenizer.from_str(tokenizer_json)
        self.normalize = library.normalizer.normalize_str
        self.pieces = library.pre_tokenizer.pre_tokenize_str
        special = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = re.compile("(" + "|".join(special) + ")") if special else None
        self.chunks: dict[bytes, int] = {}
        self.plain: dict[str, int] = {}
        self.restart()

    def restart(self) -> None:
        """Forget all compiled states but the start state."""
        self.fits: dict[tuple[str, str], bool] = {}
        # A state: (open suffix, ((last token, tokens up to here minus tokens so far), ...)).
        self.ids = {("", (("", 0),)): 0}
        self.states = [("", (("", 0),))]
        self.moves: list[dict[str, tuple[int, int]]] = [{}]

    def merged(self, symbols: list[str]) -> list[str]:
        """Plain BPE of a few symbols: apply the earliest learned merge until none is left."""
        while len(symbols) > 1:
            ranks = [self.rank.get(p, len(self.rank)) for p in zip(symbols, symbols[1:])]
            best = min(ranks)
            if best == len(self.rank):
                break
            out, i = [], 0
            while i < len(symbols):
                if i + 1 < len(symbols) and ranks[i] == best:
                    out.append(symbols[i] + symbols[i + 1])
                    i += 2
                else:
                    out.append(symbols[i])
                    i += 1
            symbols = out
        return symbols

    def may_follow(self, before: str, token: str) -> bool:
        """Whether encoding ``before + token`` gives back exactly these two tokens."""
        key = (before, token)
        if key not in self.fits:
            text = before + token
            symbols = list(text)
            if text.endswith(WORD_END):
                symbols[-2:] = [text[-2:]]
            self.fits[key] = self.merged(symbols) == [before, token]
        return self.fits[key]

    def compile_move(self, state: int, symbol: str) -> tuple[int, int]:
        """The next state and the tokens added when ``symbol`` is read in ``state``."""
        suffix, marks = self.states[state]
        grown = suffix + symbol
        for start in range(len(suffix) + 1):
            token = grown[start:]
            before, count = marks[start]
            if token in self.tokens and (not before or self.may_follow(before, token)):
                break
        else:
            raise ValueError(f"no token of the vocabulary ends {grown!r}")
        added = count + 1
        marks = [(t, c - added) for t, c in marks] + [(token, 0)]
        keep = next(i for i in range(len(grown) + 1) if i == len(grown) or grown[i:] in self.prefixes)
        key = (grown[keep:], tuple(marks[keep:]))
        to = self.ids.setdefault(key, len(self.states))
        if to == len(self.states):
            self.states.append(key)
            self.moves.append({})
        self.moves[state][symbol] = (to, added)
        return to, added

    def count_piece(self, piece: str) -> int:
        """Tokens of one byte-level piece (a run of letters, a digit or a run of signs)."""
        state = total = 0
        moves = self.moves
        for symbol in (*piece[:-1], piece[-1] + WORD_END):
            to = moves[state].get(symbol)
            if to is None:
                to = self.compile_move(state, symbol)
            state = to[0]
            total += to[1]
        return total

    def count_plain(self, piece: str) -> int:
        """Tokens of one piece in Latin letters, remembered."""
        count = self.plain.get(piece)
        if count is None:
            count = self.count_piece(piece if piece.isascii() else self.pieces(piece)[0][0])
            if len(self.plain) < MAX_CHUNKS:
                self.plain[piece] = count
        return count

    def count_chunk(self, chunk: str) -> int:
        """Tokens of a text without ASCII white space."""
        if "<|" in chunk and self.special and self.special.search(chunk):
            parts = self.special.split(chunk)
            return len(parts) // 2 + sum(self.count_chunk(p) for p in parts[::2] if p)
        if plain := plain_pieces(chunk):
            return sum(map(self.count_plain, plain))
        return sum(self.count_piece(p) for p, _ in self.pieces(self.normalize(chunk)))

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        parts = text.encode().split()  # bytes split at ASCII white space only
        counts = list(map(self.chunks.get, parts))
        if None in counts:
            if len(self.states) > MAX_STATES:
                self.restart()
            for i, part in enumerate(parts):
                if counts[i] is None:
                    counts[i] = self.count_chunk(part.decode())
                    if len(self.chunks) < MAX_CHUNKS:
                        self.chunks[part] = counts[i]
        return sum(counts)


@lru_cache(maxsize=1)
def token_transducer(tokenizer_json: str) -> TokenTransducer:
    """The transducer of this Python worker, which keeps its states from one task to the next."""
    return TokenTransducer(tokenizer_json)


def token_counts(docs: DataFrame, tokenizer_json: str, limit: int = 2048) -> DataFrame:
    """Size of every document in bytes and tokens.

    ``tokenizer_json`` is the content of a tokenizers file with a word-end
    BPE model; counts are those of its library, without begin or end tokens.
    Returns ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than
    ``limit`` tokens), one row per input row; a null text counts as empty and
    other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = token_transducer(tokenizer_json)
        for batch in batches:
            tokens = [transducer.count(text.as_py()) for text in batch["text"]]
            yield pa.record_batch([batch["doc_id"], batch["n_bytes"], pa.array(tokens, pa.int64())], COUNTED)

    sized = id_and_text(docs).withColumn("n_bytes", F.octet_length("text").cast("long"))
    counted = sized.select(F.col("doc_id").cast("long"), "n_bytes", "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long"
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)

