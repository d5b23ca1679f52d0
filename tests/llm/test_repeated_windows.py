"""Removed word windows against all windows held in one dictionary."""

import random

from termlog.llm.repeated_windows import remove_repeated_windows


def plain(texts, window):
    first = {}
    split = {i: (t or "").encode().split() for i, t in texts.items()}
    for i in sorted(split):
        for k in range(len(split[i]) - window + 1):
            first.setdefault(tuple(split[i][k : k + window]), i)
    out = {}
    for i, words in split.items():
        gone = set()
        for k in range(len(words) - window + 1):
            if first[tuple(words[k : k + window])] < i:
                gone |= set(range(k, k + window))
        out[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    return out


def some_texts(rng, passages):
    texts = {1000: None, 1001: "", 1002: "a " * 60_000, 1003: "a " * 12, 1004: "a " * 13, 1005: "b a " * 40}
    for i in range(150):
        words = []
        for _ in range(rng.randrange(5)):
            words += rng.choice(passages)[rng.randrange(5) :] if rng.random() < 0.5 else [rng.choice("abcdeé") for _ in range(rng.randrange(30))]
        texts[i] = rng.choice([" ", "\n", " \t"]).join(words)
    return texts


def test_all_windows(spark):
    rng = random.Random(11)
    passages = [[f"w{rng.randrange(40)}" for _ in range(n)] for n in (12, 13, 14, 20, 60, 61)]
    for window, first in ((13, 7), (13, 2), (5, 7)):
        texts = some_texts(rng, passages)
        docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, names string")
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text)
               for r in remove_repeated_windows(docs, window=window, first_length=first).collect()}
        assert got == plain(texts, window)


def test_repeated_rows_null_ids_and_no_rows(spark):
    text = " ".join(map(str, range(20)))
    docs = spark.createDataFrame([(3, text), (3, text), (None, text), (4, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_windows(docs).collect())
    assert got == [(0, 0), (3, 0), (3, 0), (4, 20)]
    assert remove_repeated_windows(docs.limit(0)).count() == 0
