"""Byte-pair encoding against the library for its rank files, on texts made up for these tests."""

from __future__ import annotations

import random

import pytest
import tiktoken

from ledgerlens.llm import byte_pairs
from ledgerlens.llm.byte_pairs import ByteEncoder, encode_bytes, read_ranks
from ledgerlens.llm.jobs import BYTE_PATTERN, byte_ranks


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=BYTE_PATTERN, mergeable_ranks=read_ranks(byte_ranks()), special_tokens={})


ODD_TEXTS = [
    None,
    "",
    " ",
    " \n\t  x",
    "don't I'LL 123abc!!! ...",
    "İstanbul ΣΑΣ é é ﬁ ½ \x1c \x85 \xa0x   ²³",
    "a<|endoftext|>b \0 \x7f",
    "漢字かな 🎉👩‍👩‍👧" * 3,
    "x" * 5000,
    "ab" * 3001,
    "漢字仮名交じり文はこのように空白なしで続く" * 60,
    "=-" * 150 + "=" * 333,
    "long " * 9000,
]


def random_texts():
    pick = random.Random(6)
    letters = "abcdeéßñstrl  \n'0129.,!?-_ÄЖشק字\U0001f389\xa0　"
    texts = ["".join(pick.choices(letters, k=pick.randint(1, 60))) for _ in range(2000)]
    return texts + ["".join(pick.choices("aeionrst", k=700)) for _ in range(3)]


def test_ids_equal_the_library(library):
    encoder = ByteEncoder(byte_ranks(), BYTE_PATTERN)
    texts = [t for t in ODD_TEXTS if t] + random_texts()
    for text, (ids, decoded) in zip(texts, encoder.encode(texts)):
        assert ids == ",".join(map(str, library.encode_ordinary(text))), text[:80]
        assert decoded == text.encode()


def test_words_in_use_are_not_encoded_again(library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "MAX_WORDS", 3)
    encoder = ByteEncoder(byte_ranks(), BYTE_PATTERN)
    learnt, learn = [], encoder.learn
    monkeypatch.setattr(encoder, "learn", lambda words, sql: (learnt.extend(words), learn(words, sql)))
    texts = ["often qqxz seldom", "often qqxz again zzkw", "often qqxz seldom"]
    for text in texts:
        assert [ids for ids, _ in encoder.encode([text])] == [",".join(map(str, library.encode_ordinary(text)))]
    assert sorted(learnt) == sorted(["often", " qqxz", " seldom", " again", " zzkw"])
    assert len(encoder.ids) == len(encoder.bytes) == 3


def test_every_row_is_encoded(spark, library):
    rows = [(i, t, 0, "x") for i, t in enumerate(ODD_TEXTS)] + [(4, ODD_TEXTS[4], 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int, decoded string").repartition(2)
    found = encode_bytes(docs, byte_ranks(), BYTE_PATTERN).collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    for row in found:
        ids = library.encode_ordinary(ODD_TEXTS[row.doc_id] or "")
        assert (row.n_tokens, row.ids) == (len(ids), ",".join(map(str, ids)))
        assert row.decoded == library.decode_bytes(ids)
    assert encode_bytes(docs.limit(0), byte_ranks(), BYTE_PATTERN).count() == 0
