"""Held-out accuracy of the pairwise quality scores, and odd rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from termlog.llm.pairwise_quality import FEATURES, features, fit_preferences, pairwise_quality


def made_up_text(rng, good):
    words = ["".join(rng.choice("aeionrst") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(20, 300))]
    if not good:
        noise = rng.choice(["$$$", "!!", "same"])
        words = [words[0]] * len(words) if noise == "same" else [w + noise for w in words]
    return " ".join(words)


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(4)
    rows = [(i, made_up_text(rng, i % 4 > 0), "x") for i in range(400)]
    odd = [(1000, None, "x"), (1001, "", "x"), (1002, "long " * 100_000, "x"), (None, "plain words here", "x"), (7, rows[7][1], "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, score string")
    labels = spark.createDataFrame(
        [(i, int(i % 4 > 0)) for i in range(0, 400, 2)] + [(5000, 1), (None, 0), (3, None)], "doc_id long, quality int"
    )
    got = pairwise_quality(docs, labels).collect()
    assert len(got) == len(rows) + len(odd)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in got)
    held_out = [r for r in got if r.doc_id is not None and r.doc_id < 400 and r.doc_id % 2]
    assert sum(r.predicted == int(r.doc_id % 4 > 0) for r in held_out) >= 0.97 * len(held_out)


def test_labels_of_one_kind_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert {(r.score, r.predicted) for r in pairwise_quality(docs, labels).collect()} == {(0.5, 1)}
    assert pairwise_quality(docs.limit(0), labels).count() == 0


def test_features_by_hand():
    got = dict(zip(FEATURES, features("AB, ab ab $$\n1!")))
    assert got["capitals"] == 2 / 11 and got["symbols"] == 2 / 11 and got["exclamations"] == 1 / 11
    assert got["same_as_before"] == 1 / 5 and got["distinct_words"] == 4 / 5 and got["lone_symbols"] == 1 / 5


def test_every_label_teaches(spark):
    ids = [r.id for r in spark.range(20_040).orderBy(F.xxhash64("id")).collect()]
    good = set(ids[-40:])
    docs = spark.createDataFrame([(i, "plain made up words" if i in good else "made! up! words!") for i in ids], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i in good)) for i in ids], "doc_id long, quality int")
    assert {r.doc_id for r in pairwise_quality(docs, labels).where("predicted = 1").collect()} == good


def test_factors_have_the_least_loss_over_all_pairs(spark):
    rng = np.random.default_rng(1)
    label = np.arange(300) % 3 > 0
    x = rng.normal(size=(300, len(FEATURES))) + label[:, None] * np.linspace(-0.5, 0.5, len(FEATURES))
    rows = [(int(a), *map(float, b)) for a, b in zip(label, x)]
    spread = x.std(axis=0)
    w = np.array(fit_preferences(spark.createDataFrame(rows, ["label", *FEATURES]))) * spread
    gap = ((x[label][:, None] - x[~label][None]) / spread).reshape(-1, len(FEATURES))
    slope = 1e-3 * w - gap.T @ (1 / (1 + np.exp(gap @ w))) / len(gap)
    assert np.abs(slope).max() < 1e-3
