"""Cluster-key normalisation and file-name typing."""

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termlog.functions.text import ascii_fold_table, file_stem, file_stem_py, normalize_term, normalize_term_py


def spark_norm(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    rows = df.select("i", normalize_term("t").alias("n")).collect()
    return [r.n for r in sorted(rows, key=lambda r: r.i)]


def test_examples(spark):
    cases = {
        "Jâva": "java",
        "Jâva": "java",
        "\t Java \n": "java",
        "Straße": "strae",
        "Łódź": "odz",
        "Œuvre": "uvre",
        "İstanbul": "istanbul",
        "東京": "",
        "é ß": "e",
        "a b": "ab",
        "ﬁn": "n",
        "two  spaces": "two  spaces",
        "　Paris　": "paris",
        "": "",
    }
    got = spark_norm(spark, list(cases))
    assert dict(zip(cases, got)) == cases


def test_null_stays_null(spark):
    assert spark_norm(spark, [None]) == [None]


def test_fold_table_is_one_to_one():
    src, dst = ascii_fold_table()
    assert len(src) == len(dst) > 400
    for s, d in zip(src, dst):
        kept = "".join(c for c in unicodedata.normalize("NFD", s) if ord(c) < 0x80)
        assert kept == d


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(min_size=0, max_size=12), min_size=1, max_size=40))
def test_matches_unicode_definition(spark, values):
    got = spark_norm(spark, values)
    assert got == [normalize_term_py(v) for v in values]
    # ASCII, idempotent
    assert all(g is None or g.isascii() for g in got)
    assert spark_norm(spark, got) == got


def test_file_stem(spark):
    paths = [
        "/d/skill.avro",
        "/d/job title.v2.avro",
        "/d/legacy/skill",
        "/d/location.avro.bak.avro",
        "skill.avro",
    ]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = [r[0] for r in df.select(file_stem("p")).collect()]
    assert got == ["skill", "job title.v2", "skill", "location.avro.bak", "skill"]
    assert [file_stem_py(p) for p in paths] == got


def test_case_accents_and_outer_space_never_split(spark):
    variants = ["Café", "café", "  CAFÉ\t", "Cafe"]
    assert len(set(spark_norm(spark, variants))) == 1
    assert spark_norm(spark, ["ca fe"]) != spark_norm(spark, ["cafe"])


def test_map_string_appends_a_column(spark):
    from termlog.functions.text import map_string

    df = spark.createDataFrame([("Jâva ",), (None,)], "term string")
    out = map_string(df, "term", "normalized", normalize_term)
    assert out.columns == ["term", "normalized"]
    assert [r.normalized for r in out.collect()] == ["java", None]
