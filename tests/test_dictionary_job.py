"""The dictionary job end to end: Avro term files to search documents."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from termlog.operators import terms as T
from termlog.operators.index import bulk_lines, upsert
from termlog.plans.dictionary import build_term_index
from termlog.sources.terms import read_avro, read_tagged

AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def write_avro(spark, folder, name, terms):
    """One Avro container named `name` holding (id, term) records with ids 1, 2, ..."""
    tmp = tempfile.mkdtemp(dir=folder) + "/out"
    rows = [(str(i + 1), t) for i, t in enumerate(terms)]
    df = spark.createDataFrame(rows, "id string, term string").coalesce(1)
    df.write.format(AVRO).option("compression", "snappy").save(tmp)
    part = [f for f in os.listdir(tmp) if f.startswith("part-")][0]
    target = os.path.join(folder, name)
    os.makedirs(os.path.dirname(target), exist_ok=True)
    os.replace(os.path.join(tmp, part), target)
    return target


@pytest.fixture(scope="module")
def term_files(spark):
    folder = tempfile.mkdtemp(prefix="terms-")
    return [
        write_avro(spark, folder, "skill.avro", ["Java", "Java", "java", "Jâva"]),
        write_avro(spark, folder, "location.avro", ["paris", "Paris", "Paris", "java", "java"]),
        write_avro(spark, folder, "company.avro", ["JAVA"]),
    ]


EXPECTED = {
    (True, "Java", "skill", "java"),
    (False, "java", "skill", "java"),
    (False, "Jâva", "skill", "java"),
    (True, "Paris", "location", "paris"),
    (False, "paris", "location", "paris"),
    (True, "java", "location", "java"),
    (True, "JAVA", "company", "java"),
}


def test_golden_dictionary(spark, term_files):
    tagged = read_tagged(spark, term_files)
    d = T.term_dictionary(T.variant_counts(tagged))
    rows = [tuple(r) for r in d.collect()]
    assert len(rows) == 7
    assert set(rows) == EXPECTED


def test_job_writes_bulk_files_with_stable_ids(spark, term_files):
    out1 = tempfile.mkdtemp(prefix="bulk-") + "/a"
    out2 = tempfile.mkdtemp(prefix="bulk-") + "/b"
    build_term_index(spark, term_files, out1)
    with open(os.path.join(out1, "_mapping.json")) as mapping:
        fields = json.load(mapping)["mappings"]["main"]["properties"]
    assert fields["origin"] == {"type": "string", "index": "not_analyzed"} and set(fields) == {"preferred", "origin", "type", "normalized"}
    build_term_index(spark, list(reversed(term_files)), out2)

    def docs(path):
        lines = [r.value for r in spark.read.text(path).collect()]
        pairs = {}
        actions = [json.loads(x) for x in lines if x.startswith('{"index"')]
        sources = [json.loads(x) for x in lines if not x.startswith('{"index"')]
        assert len(actions) == len(sources) == 7
        for x in actions:
            assert x["index"]["_index"] == "criteria" and x["index"]["_type"] == "main"
        return {x["index"]["_id"] for x in actions}, {tuple(sorted(s.items())) for s in sources}

    ids1, src1 = docs(out1)
    ids2, src2 = docs(out2)
    assert ids1 == ids2
    assert src1 == src2
    assert {(s["preferred"], s["origin"], s["type"], s["normalized"]) for s in map(dict, src1)} == EXPECTED


def test_paths_are_checked(spark, term_files):
    with pytest.raises(ValueError):
        read_tagged(spark, None)
    with pytest.raises(ValueError):
        read_tagged(spark, [term_files[0], None])
    with pytest.raises(ValueError):
        read_tagged(spark, ["/no/such/file.avro"])
    with pytest.raises(ValueError):
        read_tagged(spark, [os.path.dirname(term_files[0])])


def test_types_from_file_names(spark):
    folder = tempfile.mkdtemp(prefix="terms-")
    a = write_avro(spark, folder, "a/skill.avro", ["Go"])
    b = write_avro(spark, folder, "b/skill.avro", ["go"])
    c = write_avro(spark, folder, "job title.v2.avro", ["Analyst"])
    e = write_avro(spark, folder, "legacy/skill", ["GO"])
    tagged = read_tagged(spark, [a, b, c, e])
    types = {r.type for r in tagged.select("type").distinct().collect()}
    assert types == {"skill", "job title.v2"}
    assert read_avro(spark, e).count() == 1


def test_ties_and_repeats(spark):
    # 'Go' and 'go' tie on two records each; the smaller spelling in byte order wins.
    rows = [("1", "Go", "skill", "f"), ("2", "go", "skill", "f"), ("3", "go", "skill", "f"), ("4", "Go", "skill", "f"),
            ("5", "x", "skill", "f"), ("5", "x", "skill", "f"), ("6", None, "skill", "f")]
    df = spark.createDataFrame(rows, "id string, term string, type string, source_path string")
    c = T.variant_counts(df)
    assert {(r.term, r.records) for r in c.collect()} == {("Go", 2), ("go", 2), ("x", 2)}
    pref = {r.normalized: r.preferred for r in T.cluster_summary(c).collect()}
    assert pref["go"] == "Go"
    # under the first-to-top rule, 'go' reaches two records first (ids 1..4: Go go go Go)
    ftt = {r.normalized: r.preferred for r in T.preferred_first_to_top(df).collect()}
    assert ftt["go"] == "go"


def test_upsert_is_idempotent(spark):
    import datetime as dt

    index = spark.createDataFrame(
        [
            ("id1", False, "Java", "skill", "java", dt.datetime(2026, 1, 1)),
            ("id2", True, "Java", "skill", "java", dt.datetime(2026, 2, 1)),
            ("id3", True, "Old", "skill", "old", dt.datetime(2026, 1, 1)),
        ],
        "doc_id string, preferred boolean, origin string, type string, normalized string, loaded_at timestamp",
    )
    dictionary = spark.createDataFrame(
        [(True, "Java", "skill", "java"), (False, "java", "skill", "java")],
        "preferred boolean, origin string, type string, normalized string",
    )
    t1 = dt.datetime(2026, 12, 2)
    first = upsert(index, dictionary, t1)
    rows = {r.origin: r for r in first.collect()}
    assert rows["Java"].doc_id == "id2" and rows["Java"].preferred is True
    assert rows["Old"].doc_id == "id3"
    assert rows["java"].doc_id not in {"id1", "id2", "id3"}
    assert first.count() == 3
    second = upsert(first, dictionary, dt.datetime(2026, 12, 3))
    strip = lambda df: sorted(tuple(r)[:5] for r in df.collect())
    assert strip(second) == strip(first)
    b = bulk_lines(dictionary.withColumn("origin", F.lit("tab\there é")))
    src = json.loads(b.first().source)
    assert src["origin"] == "tab\there é"


def test_first_to_top_rule_for_the_job(spark):
    from termlog.operators.terms import term_dictionary_first_to_top

    # records in id order: Go go go Go; 'go' reaches two records first
    rows = [("1", "Go", "skill", "f"), ("2", "go", "skill", "f"), ("3", "go", "skill", "f"), ("4", "Go", "skill", "f")]
    df = spark.createDataFrame(rows, "id string, term string, type string, source_path string")
    got = {(r.origin, r.preferred) for r in term_dictionary_first_to_top(df).collect()}
    assert got == {("go", True), ("Go", False)}
