"""Document quality learnt from preference pairs (Bradley-Terry)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlog.llm.common import split_words, stored

#: What a score is made of; all but the first two are shares between 0 and 1.
FEATURES = (
    "log_words", "word_length", "symbols", "exclamations", "stops", "capitals", "digits", "other_ascii",
    "same_as_before", "distinct_words", "word_ends_in_symbol", "shouted_words", "lone_symbols", "lines",
)
SYMBOLS = b"#*$%&|<>{}[]=~^_@\\/"
STOPS = b".,;:?"
CAPITALS = bytes(range(65, 91))
DIGITS = b"0123456789"
OTHER_ASCII = bytes(b for b in range(33, 127) if not (chr(b).isalnum() or b in SYMBOLS + STOPS + b"!"))
#: Quantiles are exact up to this many rows, and within one part in as many of the rows beyond.
QUANTILE_ACCURACY = 100_000
ENDS = tuple(bytes([b]) for b in SYMBOLS + b"!")


def features(text: str | None) -> list[float]:
    """The features of one text, in the order of FEATURES; zeros without words."""
    words = split_words(text)
    if not words:
        return [0.0] * len(FEATURES)
    solid = b"".join(words)
    n, size = len(words), len(solid)

    def share(letters: bytes) -> float:
        return (size - len(solid.translate(None, letters))) / size

    return [
        np.log1p(n),
        size / n,
        share(SYMBOLS),
        share(b"!"),
        share(STOPS),
        share(CAPITALS),
        share(DIGITS),
        share(OTHER_ASCII),
        sum(map(bytes.__eq__, words, words[1:])) / n,
        len(set(words)) / n,
        sum(w.endswith(ENDS) for w in words) / n,
        sum(map(bytes.isupper, words)) / n,
        sum(not w.translate(None, SYMBOLS) for w in words) / n,
        text.count("\n") / n,
    ]


def feature_table(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, one column per feature) of every row."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([features(text.as_py()) for text in batch.column(1)]).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows.T)], names=["id", *FEATURES])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(of, f"id {kind}, " + ", ".join(f"{f} double" for f in FEATURES))


def fit_preferences(rows: DataFrame, penalty: float = 1e-3) -> list[float] | None:
    """One factor per feature that makes the weighted sum higher for good documents than for bad ones.

    `rows` has a label (1 good, 0 bad) and the features. Newton steps on the mean
    logistic loss of the score gap over all pairs of a good and a bad row, with an
    L2 penalty on standardised features. Spark adds up the rows of each label and
    narrow band of scores; pairs of bands, at their mean scores, then stand for all
    pairs of rows. None without rows of both labels.
    """
    size = len(FEATURES)
    whole = rows.agg(
        F.count_distinct("label"), *[F.avg(f) for f in FEATURES], *[F.stddev_pop(f) for f in FEATURES]
    ).first()
    if whole[0] < 2:
        return None
    mean, spread = np.array(whole[1 : size + 1]), np.array(whole[size + 1 :])
    spread[spread == 0] = 1
    scaled = rows.select("label", *[((F.col(f) - float(m)) / float(s)).alias(f) for f, m, s in zip(FEATURES, mean, spread)])
    above = np.triu_indices(size)
    products = [F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])) for i, j in zip(*above)]
    w = np.zeros(size)
    for _ in range(30):
        # bands are a sixteenth wide near zero and widen with the score, so far outliers add few
        band = F.round(F.asinh(weighted_sum(w)) * 16)
        sums = scaled.groupBy("label", band.alias("band")).agg(F.count("*"), *map(F.sum, FEATURES), *products).toPandas()
        (n1, x1, xx1), (n0, x0, xx0) = (
            (part[:, 2], part[:, 3 : size + 3], part[:, size + 3 :])
            for part in (sums[sums["label"] == label].to_numpy(float) for label in (1, 0))
        )
        pairs = n1.sum() * n0.sum()
        gap = (x1 @ w / n1)[:, None] - x0 @ w / n0
        lost = 1 / (1 + np.exp(np.clip(gap, -30, 30)))
        slope = penalty * w - (lost @ n0 @ x1 - n1 @ lost @ x0) / pairs
        bend = lost * (1 - lost)
        curve = np.zeros((size, size))
        curve[above] = bend @ n0 @ xx1 + n1 @ bend @ xx0
        curve += np.triu(curve, 1).T - x1.T @ bend @ x0 - x0.T @ bend.T @ x1
        step = np.linalg.solve(penalty * np.eye(size) + curve / pairs, slope)
        w -= step
        if np.abs(step).max() < 1e-3:
            break
    # sums differ in their last digits with the order of the rows; the factors should not
    return [float(f"{factor:.6g}") for factor in w / spread]


def weighted_sum(factors: Iterable[float]) -> Column:
    return reduce(add, (F.col(f) * float(a) for f, a in zip(FEATURES, factors)))


def pairwise_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> DataFrame:
    """(id, score, predicted): how likely each text is a good one, from 0 to 1.

    A linear score of text features is fitted so that documents labelled 1 beat
    those labelled 0, over all pairs of all labelled documents; all documents are
    scored. The threshold lies halfway between two quantiles of the labelled
    documents' scores, the lowest hundredth of the good and the highest hundredth
    of the bad ones; the score passes 0.5 there, and `predicted` is 1 from there on.

    Null and empty texts are scored like others, with all features zero. Labels
    of ids that `docs` lacks, null labels and null ids teach nothing; without
    labels of both kinds every score is 0.5. Repeated rows are repeated.
    """
    table = stored(feature_table(docs, id_col, text_col), "text-features")
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    labelled = stored(table.join(known, "id").select("label", *FEATURES), "labelled-features")
    factors = fit_preferences(labelled)
    if factors is None:
        score: Column = F.lit(0.5)
    else:
        height = weighted_sum(factors)
        limits = labelled.select(*[
            F.percentile_approx(F.when(F.col("label") == label, height), share, QUANTILE_ACCURACY)
            for label, share in ((1, 0.01), (0, 0.99))
        ]).first()
        score = 1 / (1 + F.exp(sum(limits) / 2 - height))
    return table.select(F.col("id").alias(id_col), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
