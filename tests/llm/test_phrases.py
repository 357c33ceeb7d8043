"""Collocations against a plain count of all phrases, on texts made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ledgerlens.llm.phrases import collocations, texts_as_numbers

COLUMNS = "doc_id long, text string, lang string, phrase int, n string"


def plain_collocations(rows, longest, least, top):
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i : i + size])] += 1
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in often.items():
            score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            longer = [b for q, b in often.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if not any(100 * b >= 80 * a for b in longer):
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def made_up_texts():
    pick = random.Random(5)
    words = ["New", "york", "city", "the", "of", "é\xa0x", "Ärger", "漢字", "a", "b", "\x1c"]
    odd = [(None, "en"), ("", None), (" \t\n.", "en"), ("x" * 5000, "fr"), ("a b " * 3000, "de"), ("New York  City\thall.", None)]
    texts = [(pick.choice([" ", "  ", "\t", " ", ". ", "\n"]).join(pick.choices(words, k=pick.randint(1, 40))), pick.choice(["en", "de", None])) for _ in range(300)]
    return odd + texts + [("the New York city of, b", "en")] * 40


@pytest.mark.parametrize(("trie_phrases", "top"), [(1_000_000, 5), (40, None)])
def test_collocations_equal_a_plain_count(spark, trie_phrases, top):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, lang, 1, "x") for i, (t, lang) in enumerate(rows)], COLUMNS).repartition(3)
    found = collocations(docs, 4, 10, top, trie_phrases)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 4, 10, top)


def test_no_documents_have_no_collocations(spark):
    assert collocations(spark.createDataFrame([], COLUMNS)).count() == 0


def test_texts_are_kept_as_numbers_of_their_frequent_words(spark):
    texts = spark.createDataFrame([("new york, rare rare new", "en"), ("", "en"), ("rare", "en"), ("york new", "de")], "text string, lang string")
    words = spark.createDataFrame([("en", "new", 1), ("en", "york", 2), ("de", "york", 3)], "lang string, phrase string, number int")
    for most in (10, 1):
        found = texts_as_numbers(texts.coalesce(1), words, most).collect()
        assert [row.numbers for row in found] == [[1, 2, 0, 1, 0], [], [], [3, 0]]
