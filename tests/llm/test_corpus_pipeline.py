"""The pipeline from stage to stage on a small made-up corpus."""

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    rng = random.Random(12)

    def text(n):
        return " ".join("".join(rng.choice("aeionrst") for _ in range(rng.randrange(2, 9))) for _ in range(n))

    good = [text(rng.randrange(60, 400)) for _ in range(120)]
    rows = [(i, t, "en", f"s{i % 3 * (i % 2)}", 1) for i, t in enumerate(good)]
    rows += [(200 + i, " ".join(w + "$$$" for w in t.split()), "en", "s0", 1) for i, t in enumerate(good[:30])]
    rows += [(300, good[0].replace(" ", "  "), "en", "s1", 1), (301, good[1] + " end", None, None, None)]
    rows += [rows[5], (None, text(80), None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1) for i in range(0, 120, 2)] + [(200 + i, 0) for i in range(30)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")

    left = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).cache()
        left[name] = [r.doc_id for r in docs.select("doc_id").collect()]
        if name != "packing":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert set(left["quality classifier"]) == {*range(120), 300, 301, None}
    assert sorted(left["exact dedup"], key=str) == sorted([*range(120), 301, None], key=str)
    assert set(range(120)) - {1} <= set(left["SimHash near-dedup"])
    assert set(left["source mixing"]) == set(left["SimHash near-dedup"]) == set(left["packing"])
    assert len(left["packing"]) >= len(left["source mixing"]) > len(left["SimHash near-dedup"])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(left["packing"])
