"""Benchmark search against a plain BM25 search of every passage. All texts are made up for these tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from ledgerlens.llm import decontamination
from ledgerlens.llm.decontamination import benchmark_leaks, overlap, passage_step, plain_words, question_and_answer

DOCS, ITEMS = "doc_id long, text string", "item_id long, text string"


def plain_search(texts, items):
    """Best score of every (document, item) with a verified passage."""
    held = Counter(w for _, text in items for w in set(plain_words(text)))
    usual = sum(len(plain_words(text)) for _, text in items) / len(items)
    found = {}
    for item_id, item in items:
        words = Counter(plain_words(item))
        n = sum(words.values())
        impact = {
            w: math.log(1 + (len(items) - held[w] + 0.5) / (held[w] + 0.5)) * k * 2.2 / (k + 1.2 * (0.25 + 0.75 * n / usual))
            for w, k in words.items()
        }
        step = passage_step(n)
        for doc_id, text in texts:
            all_words = plain_words(text or "")
            for start in range(0, len(all_words), step):
                passage = all_words[start : start + 2 * step]
                score = sum(impact.get(w, 0) for w in set(passage)) / sum(impact.values())
                shares = [overlap(plain_words(part), passage) for part in question_and_answer(item)]
                if score >= 0.6 and min(shares) >= 0.5:
                    found[doc_id, item_id] = max(found.get((doc_id, item_id), 0), round(score, 6))
    return found


@pytest.mark.parametrize("words_per_pass", [4_000_000, 300])
def test_leaks_equal_a_plain_search(spark, monkeypatch, words_per_pass):
    monkeypatch.setattr(decontamination, "WORDS_PER_PASS", words_per_pass)
    pick = random.Random(8)
    vocabulary = [f"w{int(pick.paretovariate(0.6)) % 400}" for _ in range(900)]
    items = [(i, " ".join(pick.choices(vocabulary, k=pick.randint(1, 40))) + ". Yes it is.") for i in range(60)]
    texts = [(0, None), (1, ""), (2, "yes it is")]
    for i in range(3, 120):
        copied = pick.choice(items)[1].split()
        for _ in range(pick.randint(0, len(copied))):
            copied[pick.randrange(len(copied))] = pick.choice(vocabulary)
        around = pick.choices(vocabulary, k=pick.randint(0, 200))
        at = pick.randint(0, len(around))
        texts.append((i, " ".join(around[:at] + copied + around[at:])))
    got = benchmark_leaks(spark.createDataFrame(texts, DOCS), spark.createDataFrame(items + items[:5], ITEMS)).collect()
    assert len(got) == len({(r.doc_id, r.item_id) for r in got})
    assert {(r.doc_id, r.item_id): round(r.score, 6) for r in got} == plain_search(texts, items)


def test_scattered_words_are_no_leak_beside_a_long_item(spark):
    short = "Which lantern glows above Quillon harbour at frozen midnight?"
    filler = ["plain"] * 180
    scattered = " ".join(" ".join([word, *filler]) for word in short.split())
    backwards = " ".join(reversed(short.split()))
    long_item = " ".join(f"term{i}" for i in range(2500))
    items = spark.createDataFrame([(1, short), (2, long_item)], ITEMS)
    texts = [(0, scattered), (1, backwards), (2, "So: " + short), (3, "x " * 900 + long_item)]
    found = benchmark_leaks(spark.createDataFrame(texts, DOCS), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(2, 1), (3, 2)}


def test_empty_tables_have_no_leaks(spark):
    some = spark.createDataFrame([(1, "Where is it? Over there.")], "doc_id long, text string")
    items = some.withColumnRenamed("doc_id", "item_id")
    assert benchmark_leaks(some.where("false"), items).count() == 0
    assert benchmark_leaks(some, items.where("false")).count() == 0
