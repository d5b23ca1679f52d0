"""Licence phrases against a search at every word; expressions against their meaning."""

import random
import re

import pytest

from termlog.llm.licences import COUNTED, evaluate, find_licences


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    places = [(k, label) for k in range(len(words)) for phrase, label in COUNTED.items()
              if words[k : k + len(phrase.split())] == phrase.split()]
    starts = [k for k, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_phrases_at_every_word(spark):
    rng = random.Random(5)
    parts = ["cc", "CC", "by", "by-nc", "General", "public", "license", "All", "rights", "reserved", "é", " ", "İ", "K", "x1"]
    texts = [None, "", "--", "cc by cc by", "cc\n\n-by", "CC BY" * 3, "cc by " * 100_000]
    texts += ["".join(rng.choice(parts) + rng.choice([" ", " ", "-", "\n", ""]) for _ in range(rng.randrange(80))) for _ in range(500)]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, score long")
    for r in find_licences(docs).collect():
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain(texts[r.doc_id])
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


@pytest.mark.parametrize("expression, limits, labels", [
    ("mit", 0.2, "mit"),
    ("mit or gpl-2.0-only", 0.2, "mit"),
    ("mit and gpl-2.0-only", 0.7, "gpl mit"),
    ("gpl-2.0-only or mit and mpl-2.0", 0.5, "mit mpl"),
    ("(gpl-2.0-only or mit) and lgpl-2.1+", 0.5, "lgpl mit"),
    ("gpl-2.0 with classpath-exception-2.0 and mit", 0.35, "gpl mit"),
    ("((mit)) */ and more", 0.2, "mit"),
    ("mit and this file", 0.2, "mit"),
    ("mit or (", 0.2, "mit"),
    ("(mit and (apache-2.0", 0.2, "apache mit"),
    ("cc-by-nc-4.0.", 0.8, "cc-by-nc"),
])
def test_expressions(expression, limits, labels):
    assert evaluate(expression) == (limits, set(labels.split()))


@pytest.mark.parametrize("expression", ["", "(", ")", "or mit", "unknown", "with", "( )", "((", "mitten"])
def test_no_expression(expression):
    assert evaluate(expression) is None


def test_tags_notices_and_rows(spark):
    texts = {
        1: "// SPDX-License-Identifier: (GPL-2.0-only OR MIT)\nint main;",
        2: "Released under the MIT License.",
        3: "GNU Lesser General Public License",
        4: "Licence: none of your business. The license fee is due.",
        5: "Nothing here",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.labels, r.score) for r in find_licences(docs).collect()}
    assert got == {1: ("mit", 0.2), 2: ("mit", 0.2), 3: ("gpl,lgpl", 0.5), 4: ("", 0.0), 5: ("", 0.0)}
    twice = spark.createDataFrame([(None, "cc by"), (None, "cc by"), (1, "cc by"), (1, "cc by")], "doc_id long, text string")
    assert [r.n_base for r in find_licences(twice).collect()] == [1] * 4
    assert find_licences(twice.limit(0)).count() == 0
