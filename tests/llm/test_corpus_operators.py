"""Corpus operators against plain Python versions, on small texts made up for these tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from ledgerlens.llm.decontamination import benchmark_leaks
from ledgerlens.llm.jobs import word_tokenizer
from ledgerlens.llm.language_id import identify_languages
from ledgerlens.llm.language_model import score_documents
from ledgerlens.llm.license_scan import scan_licenses
from ledgerlens.llm.license_templates import TEMPLATES
from ledgerlens.llm.line_dedup import dedup_lines, repeated_lines
from ledgerlens.llm.near_copies import near_copies
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.quality_rules import quality_rules
from ledgerlens.llm.repeated_passages import remove_repeated_passages
from ledgerlens.llm.transducer import token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "42",
    "don't I'LL 123abc!!! ...",
    "Été,über''S x''s ×÷ª 'll'd# ÿÀß²",
    "İstanbul ΣΑΣ é é ﬁ ½ \x1c \x85 \xa0x",
    "a<|endoftext|>b <|startoftext|>",
    "漢字かな 🎉👩‍👩‍👧",
    "x" * 5000,
    "long " * 9000,
]


def documents(spark, texts, **more):
    """Documents numbered from 0, with extra columns that operators must ignore."""
    rows = [(i, t, more.get("lang", "en"), "s", 0, "x", 1) for i, t in enumerate(texts)]
    columns = "doc_id long, text string, lang string, source string, n_chars long, n_words string, score int"
    return spark.createDataFrame(rows, columns).repartition(3)


def words(text):
    return WORD.findall(text or "")


def test_token_counts_equal_the_library(spark):
    library = Tokenizer.from_str(word_tokenizer())
    for row in token_counts(documents(spark, ODD_TEXTS), word_tokenizer()).collect():
        text = ODD_TEXTS[row.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 2048)


def test_packing_is_an_exact_round_trip(spark):
    library = Tokenizer.from_str(word_tokenizer())
    texts = ODD_TEXTS + ["the cat sat on the mat " * n for n in range(60)] + ["a \0 b\0c"]
    pieces, places = defaultdict(dict), defaultdict(list)
    for row in pack_documents(documents(spark, texts), word_tokenizer(), 2, length=256, open_windows=3).collect():
        pieces[row.doc_id][row.start] = bytes(row.ids)
        places[row.sequence_id].append((row.offset, len(row.ids) // 4))
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        found = b"".join(pieces[i][k] for k in sorted(pieces[i]))
        assert found == b"".join(n.to_bytes(4, "little") for n in ids)
    for used in places.values():
        end = 0
        for offset, length in sorted(used):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0


def test_quality_counts_equal_a_plain_version(spark):
    pick = random.Random(1)
    texts = ODD_TEXTS + [" ".join(pick.choice("ab") for _ in range(pick.randint(0, 60))) for _ in range(40)]
    texts += ["one two\nthree\n\n \none two\nthree # |"]
    for row in quality_rules(documents(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        found = words(text)
        windows = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
        times = Counter(windows)
        covered = {k for i, w in enumerate(windows) if times[w] > 1 for k in range(i, i + 8)}
        lines = [line for line in text.split("\n") if words(line)]
        failed = len(found) < 20 or 100 * len(covered) > 30 * len(found)
        assert tuple(row)[1:7] == (
            len(found),
            sum(map(len, found)),
            sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)),
            len(covered),
            failed,
        )
        assert not (row.kept and failed)


def test_languages_are_found_in_held_out_texts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    truth = {r.doc_id: r.lang for r in docs.select("doc_id", "lang").collect()}
    held = [r for r in identify_languages(docs).collect() if r.held_out]
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) >= 0.97 * len(held)
    odd = {r.doc_id: r.lang_pred for r in identify_languages(documents(spark, ODD_TEXTS)).collect()}
    assert [odd[i] for i in range(5)] == ["und", "und", "und", "und", "en"]


def test_benchmark_items_are_found_in_other_case_and_place(spark):
    item = "Which river runs past the old stone mill near Karvel? The Ostrin river, says the guide."
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    clean = "The old guide says that the river is near. " * 20
    texts = [clean + item.upper() + clean, clean, item, None, "", "Which river runs past the old stone mill near Karvel?"]
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(documents(spark, texts), items).collect()}
    assert found == {(0, 7), (2, 7)}


def test_license_notices(spark):
    texts = ["Hello.\nReleased under the MIT License.\nBye.", "licensed under CC-BY-NC 4.0", "A license to sing.", None, ""]
    found = {(r.doc_id, r.license) for r in scan_licenses(documents(spark, texts)).collect()}
    assert found == {(0, "MIT"), (1, "CC-BY-NC-4.0")}


def test_license_notices_beside_other_sentences(spark):
    texts = ["Tool\nReleased under the MIT License. All rights reserved.", "See below. This work is licensed under the GNU\nLesser General Public License, version 3. Enjoy!"]
    found = {(r.doc_id, r.license) for r in scan_licenses(documents(spark, texts)).collect()}
    assert found == {(0, "MIT"), (1, "LGPL-3.0")}


def test_short_license_notices_and_those_inside_sentences(spark):
    texts = [
        "MIT License\n\nCopyright (c) 2020",
        "# SPDX-License-Identifier: MIT",
        "name: tool\nLicense: Apache-2.0\n",
        "This little tool, which we wrote last year, was released under the MIT License and may be used by anybody",
        "word " * 5000 + "is licensed under the Apache License, Version 2.0 " + "word " * 5000,
        "Under an old licence to fish, the license was released.",
        "This work is licensed under the GNU General Public License, version\n3.",
        "Licensed under the MIT License and the Apache License, Version 2.0",
    ]
    found = {(r.doc_id, r.license) for r in scan_licenses(documents(spark, texts)).collect()}
    assert found == {(0, "MIT"), (1, "MIT"), (2, "Apache-2.0"), (3, "MIT"), (4, "Apache-2.0"), (6, "GPL-3.0"), (7, "MIT"), (7, "Apache-2.0")}


def test_license_notices_equal_brute_force(spark):
    """Notices with words changed, left out and added, each compared with every template and window."""

    def pairs(text):
        found = re.findall(r"[^\W_]+", text.lower())
        return list(zip(found, found[1:]))

    def dice(a, b):
        return 2 * len(set(a) & set(b)) / (len(set(a)) + len(set(b)))

    pick = random.Random(9)
    texts = []
    for _ in range(120):
        notice = pick.choice(TEMPLATES)[1].replace(".", " ").split()
        for _ in range(pick.randint(0, 2)):
            at = pick.randrange(len(notice))
            notice[at : at + pick.randint(0, 1)] = pick.choice([[], ["and"], ["license"]])
        texts.append(" ".join(["so"] * pick.randint(0, 9) + notice + ["end"] * pick.randint(0, 9)))
    expected = set()
    for i, text in enumerate(texts):
        all_pairs, closest = pairs(text), set()
        for name, wording in TEMPLATES:
            wanted = pairs(wording)
            n = len(set(wanted))
            parts = [all_pairs] + [all_pairs[k : k + n] for k in range(len(all_pairs) - n + 1) if n >= 3]
            closest.add((max((dice(part, wanted) for part in parts if part), default=0), name))
        best = {(i, name, near) for near, name in closest if near == max(closest)[0] >= 0.8}
        if len(best) == 1 or max(closest)[0] == 1:
            expected |= best
    found = {(r.doc_id, r.license, r.dice) for r in scan_licenses(documents(spark, texts)).collect()}
    assert found == expected and len(found) > 60


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    i = len(os.path.commonprefix([a, b]))
    return a[i + 1 :] == b[i + 1 :] or a[i + 1 :] == b[i:] or a[i:] == b[i + 1 :]


def test_repeated_lines_equal_brute_force(spark):
    """Many variants of few lines, so that groups are too large to be compared in pairs."""
    pick = random.Random(2)
    base = ["".join(pick.choice("abcdé ") for _ in range(38)) + "." for _ in range(3)]
    texts = [None, "", "short\nshort\n--\n--\n Short "]
    for _ in range(250):
        line = list(pick.choice(base))
        for _ in range(pick.randint(0, 2)):
            at = pick.randrange(len(line) - 1)
            line[at : at + pick.randint(0, 1)] = pick.choice(["", "x", "y"])
        texts.append("".join(line))
    first, expected = {}, set()
    for i, text in enumerate(texts):
        for k, line in enumerate((text or "").lower().split("\n")):
            line = line.strip(" ")
            if re.search(r"\w", line):
                if line in first or len(line) >= 30 and any(one_edit(line, other) for other in first if len(other) >= 30):
                    expected.add((i, k))
                first.setdefault(line, i)
    docs = documents(spark, texts)
    assert {tuple(r) for r in repeated_lines(docs).collect()} == expected
    for row in dedup_lines(docs).collect():
        lines = (texts[row.doc_id] or "").split("\n")
        kept = "\n".join(line for k, line in enumerate(lines) if (row.doc_id, k) not in expected)
        assert (row.text or "") == kept and (row.text is None) == (texts[row.doc_id] is None)


def test_near_copies_equal_brute_force(spark):
    pick = random.Random(3)
    base = [[f"w{pick.randint(0, 500)}" for _ in range(90)] for _ in range(4)]
    texts = [None, "", "Two words", "two WORDS"]
    for _ in range(160):
        text = list(pick.choice(base))
        for _ in range(pick.randint(0, 4)):
            text[pick.randrange(len(text))] = f"n{pick.randint(0, 9)}"
        texts.append(" ".join(text))
    sets = []
    for text in texts:
        found = words((text or "").lower())
        sets.append({tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set())
    up = list(range(len(texts)))
    while True:
        before = list(up)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if up[i] != up[j] and a and 100 * len(a & b) >= 80 * len(a | b):
                    up[i] = up[j] = min(up[i], up[j])
        if up == before:
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(documents(spark, texts)).collect()}
    assert got == {i: (len(s), up[i]) for i, s in enumerate(sets)}


def test_repeated_passages_equal_brute_force(spark):
    pick = random.Random(4)
    texts = ODD_TEXTS + [" ".join(pick.choice("ab") for _ in range(pick.randint(0, 70))) for _ in range(80)]
    got = {r.doc_id: tuple(r)[1:] for r in remove_repeated_passages(documents(spark, texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        found, gone = words(text), set()
        for k in range(len(found) - 19):
            window = tuple(found[k : k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(found) if k not in gone)
        assert got[i] == (len(found), len(gone), kept)


def test_repeated_rows_keep_their_passages(spark):
    text, other = (" ".join(f"{c}{i}" for i in range(40)) for c in "ab")
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (3, other), (3, other + " " + text)], "doc_id long, text string")
    got = sorted((r.doc_id, r.n_words, r.n_removed) for r in remove_repeated_passages(docs).collect())
    assert got[:3] == [(1, 40, 0), (1, 40, 0), (2, 40, 40)]
    # Either of the two texts with the same id may count as the earlier one.
    assert got[3:] in ([(3, 40, 0), (3, 80, 80)], [(3, 40, 40), (3, 80, 40)])


def test_fluent_text_scores_higher_than_shuffled_text(spark):
    """Alternating words are predictable from both sides; the same words in random order are not."""
    pick = random.Random(5)
    texts = [" ".join(["red", "green", "blue"] * 60) for _ in range(300)]
    texts += [" ".join(pick.choice(["red", "green", "blue"]) for _ in range(180)) for _ in range(5)] + [None, ""]
    scores = {r.doc_id: r for r in score_documents(documents(spark, texts)).collect()}
    assert min(scores[i].per_word for i in range(300)) > max(scores[i].per_word for i in range(300, 305))
    assert scores[305].per_word is None and scores[306].log_likelihood == 0


def test_text_of_unseen_words_scores_below_prose(spark):
    """The unseen words are made up for this test, each of random letters."""
    pick = random.Random(6)
    common = ["the", "river", "runs", "past", "an", "old", "mill"]
    rare = ["".join(pick.choice(["ka", "lo", "mi", "ren", "sto"]) for _ in range(5)) for _ in range(3000)]
    texts = [" ".join(w for _ in range(20) for w in [*common, *pick.choices(rare, k=7)]) for _ in range(200)]
    texts += [" ".join("".join(pick.choice("bcdfghjqxz!") for _ in range(8)) for _ in range(80)) for _ in range(10)]
    scores = {r.doc_id: r.per_word for r in score_documents(documents(spark, texts)).collect()}
    assert min(scores[i] for i in range(200)) > max(scores[i] for i in range(200, 210)) + 5


OPERATORS = [quality_rules, identify_languages, scan_licenses, dedup_lines, near_copies]
OPERATORS += [remove_repeated_passages, score_documents, lambda d: token_counts(d, word_tokenizer())]
OPERATORS += [lambda d: pack_documents(d, word_tokenizer(), 2)]


@pytest.mark.parametrize("operator", OPERATORS)
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(documents(spark, ["x"]).where("doc_id < 0")).count() == 0
