"""Pack tokenized documents into sequences of fixed length.

Each task packs the documents of its partition online and keeps a fixed number
of windows open, so memory does not depend on the partition's size:

- stretches of a full sequence are cut off a long document and leave at once;
- the rest goes whole into the open window where it fits best;
- when it fits in none, the fullest window is topped up with the rest's
  beginning and leaves full, and the remainder is placed again;
- at the end the open windows are merged, and the last tokens leave in
  sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm.common import id_and_text
from ledgerlens.llm.pieces import plain_pieces

ID_BYTES = 4
# Distinct words, and pieces of words, whose ids a Python worker remembers before it starts afresh, and output rows per batch.
MAX_WORDS = 800_000
ROWS_PER_BATCH = 500
# Texts whose new words are encoded together.
TEXTS_AT_ONCE = 1000

PIECES = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64())]
    + [("sequence_id", pa.int64()), ("offset", pa.int64())]
)


class WordEncoder:
    """Token ids of whole texts as little-endian 32-bit numbers, each distinct word encoded once.

    Right for word-end BPE tokenizers that drop white space and never join text across it.
    """

    def __init__(self, tokenizer_json: str):
        self.library = Tokenizer.from_str(tokenizer_json)
        suffix = self.library.model.end_of_word_suffix
        self.ends_piece = np.zeros(self.library.get_vocab_size(), bool)
        self.ends_piece[[i for token, i in self.library.get_vocab().items() if token.endswith(suffix)]] = True
        self.words: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        codes = self.library.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(code.ids, "<u4") for code in codes]

    def encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of each piece, encoded all at once and cut after the tokens that end a piece."""
        (codes,) = self.ids([" ".join(pieces)])
        ends = ((np.flatnonzero(self.ends_piece[codes]) + 1) * ID_BYTES).tolist()
        data = codes.tobytes()
        return {piece: data[start:end] for piece, start, end in zip(pieces, [0, *ends], ends)}

    def encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of each word."""
        split = {word: plain_pieces(word.decode()) for word in words}
        pieces = set(chain.from_iterable(filter(None, split.values()))).difference(self.pieces)
        if pieces:
            self.pieces |= self.encode_pieces(list(pieces))
        found = {word: b"".join(map(self.pieces.__getitem__, parts)) for word, parts in split.items() if parts}
        others = [word for word, parts in split.items() if not parts]
        return found | {w: codes.tobytes() for w, codes in zip(others, self.ids([w.decode() for w in others]))}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text. New words are encoded together, so give many texts at once."""
        split = [text.encode().split() for text in texts]  # at ASCII white space only
        if len(self.words) > MAX_WORDS:
            self.words, self.pieces = {}, {}
        if new := set(filterfalse(self.words.__contains__, chain.from_iterable(split))):
            self.words |= self.encode_words(list(new))
        for parts in split:
            yield b"".join(map(self.words.__getitem__, parts))


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this Python worker, which keeps its words from one task to the next."""
    return WordEncoder(tokenizer_json)


class Packer:
    """Bounded-space best-fit packing of the documents of one partition."""

    def __init__(self, length: int, open_windows: int, first_id: int):
        self.length, self.most_open, self.next_id = length, open_windows, first_id
        self.open: list[tuple[int, list]] = []  # tokens in the window, its pieces
        self.rows: list[tuple] = []

    def emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            self.rows.append((doc_id, start, ids, doc_tokens, self.next_id, offset))
            offset += len(ids) // ID_BYTES
        self.next_id += 1

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total, start = len(ids) // ID_BYTES, 0

        def cut(size: int) -> tuple:
            nonlocal start
            piece = (doc_id, start, ids[start * ID_BYTES : (start + size) * ID_BYTES], total)
            start += size
            return piece

        while total - start >= self.length:
            self.emit([cut(self.length)])
        while left := total - start:
            fits = [i for i, (used, _) in enumerate(self.open) if used + left <= self.length]
            if not fits and len(self.open) < self.most_open:
                self.open.append((left, [cut(left)]))
                continue
            at = max(fits or range(len(self.open)), key=lambda i: self.open[i][0])
            used, pieces = self.open[at]
            size = min(left, self.length - used)
            pieces.append(cut(size))
            self.open[at] = (used + size, pieces)
            if used + size == self.length:
                self.emit(pieces)
                self.open[at] = self.open[-1]
                self.open.pop()

    def finish(self) -> None:
        """Merge the open windows; what does not fill a sequence leaves in powers of two."""
        left = sum(used for used, _ in self.open)
        merged, room = [], 0
        for piece in (p for _, pieces in sorted(self.open, key=lambda w: -w[0]) for p in pieces):
            while piece[2]:
                if not room:
                    room = min(self.length, 1 << (left.bit_length() - 1))
                    left -= room
                doc_id, start, ids, total = piece
                size = min(room, len(ids) // ID_BYTES)
                merged.append((doc_id, start, ids[: size * ID_BYTES], total))
                piece = (doc_id, start + size, ids[size * ID_BYTES :], total)
                room -= size
                if not room:
                    self.emit(merged)
                    merged = []
        self.open = []


def pack_documents(
    docs: DataFrame, tokenizer_json: str, end_id: int, length: int = 4096, open_windows: int = 32
) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` (a power of two) tokens.

    A document is its token ids followed by ``end_id``; a null or empty text is
    ``end_id`` alone. Returns one row per piece: ``doc_id``, ``start`` (ids of
    the document before the piece), ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (place in the sequence).
    Every id is in exactly one piece. Repeated rows are packed once each, and
    other columns are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_json)
        packer = Packer(length, open_windows, TaskContext.get().partitionId() << 36)
        end = end_id.to_bytes(ID_BYTES, "little")

        def ready() -> pa.RecordBatch:
            rows, packer.rows = packer.rows, []
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES)

        for part in (b.slice(i, TEXTS_AT_ONCE) for b in batches for i in range(0, len(b), TEXTS_AT_ONCE)):
            for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder.encode(part["text"].to_pylist())):
                packer.add(doc_id, ids + end)
                if len(packer.rows) >= ROWS_PER_BATCH:
                    yield ready()
        packer.finish()
        if packer.rows:
            yield ready()

    texts = id_and_text(docs).select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        pack, "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
