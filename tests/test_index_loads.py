"""Loading changes into the search index, and reading bulk-load files back."""

import datetime as dt
import json
import os
import tempfile

from termlog.operators import index as I
from termlog.queries import index
from termlog.queries.terms import search_bulk_lines, term_dictionary
from termlog.sinks.files import read_bulk_records, write_ndjson_pairs

NOW = dt.datetime(2026, 12, 2)


def test_changes_lead_to_the_merged_index(spark, sf0001):
    old, dictionary = index.index_docs(spark, sf0001), term_dictionary(spark, sf0001)
    changed = I.changes(old, dictionary).cache()
    assert {r.action for r in changed.select("action").distinct().collect()} == {"create", "update", "delete"}
    new = I.apply_changes(old, changed, NOW)
    columns = ["doc_id", "preferred", "origin", "type", "normalized"]
    merged = I.upsert(old, dictionary, NOW)
    assert {tuple(r) for r in new.select(columns).collect()} == {tuple(r) for r in merged.select(columns).collect()}
    assert I.changes(new, dictionary).count() == 0
    lines = [(json.loads(r.action), r.source and json.loads(r.source)) for r in I.change_lines(changed).collect()]
    for action, source in lines:
        (kind, target), = action.items()
        assert target["_id"] and (source is None) == (kind == "delete") and ("doc" in (source or {})) == (kind == "update")


def test_documents_survive_the_way_through_files(spark, sf0001, odd):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")  # many splits a file
    try:
        for tables in (sf0001, odd):
            rows = index.index_bulk_roundtrip(spark, tables).collect()
            assert {r.status for r in rows} == {"ok"} and len(rows) == term_dictionary(spark, tables).count()
            path = tempfile.mkdtemp(prefix="bulk-") + "/files"
            write_ndjson_pairs(search_bulk_lines(spark, tables), path)
            assert I.parse_bulk_records(read_bulk_records(spark, path))[1].count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_damaged_lines_are_reported(spark):
    def action(i):
        return json.dumps({"index": {"_index": "criteria", "_type": "main", "_id": i}}, separators=(",", ":"))

    def source(term, preferred=True):
        return json.dumps({"preferred": preferred, "origin": term, "type": "t", "normalized": term}, separators=(",", ":"))

    # made-up damage: a file cut at both ends, lost lines and half a line
    lines = [source("lost"), action("1"), source("a"), action("2"), action("3"), source("b")[:20], action("4"), source("c"), source("d"),
             action("5")[:12], source("e"), action("6"), source("a"), action("7"), source("f", False), action("8")]
    path = os.path.join(tempfile.mkdtemp(prefix="bulk-damaged-"), "part-0.txt")
    with open(path, "w", encoding="utf-8") as out:
        out.write("\n".join(lines))
    documents, damaged = I.parse_bulk_records(read_bulk_records(spark, path))
    assert sorted((r.doc_id, r.origin) for r in documents.collect()) == [("1", "a"), ("4", "c"), ("6", "a"), ("7", "f")]
    assert sorted((r.line, r.problem) for r in damaged.collect()) == sorted([
        (source("lost"), "no_partner"), (action("2"), "no_partner"), (source("b")[:20], "bad_source"), (source("d"), "no_partner"),
        (action("5")[:12], "bad_action"), (source("e"), "no_partner"), (action("8"), "no_partner"),
    ])
    wanted = spark.createDataFrame([(True, t, "t", t) for t in "acfg"], "preferred boolean, origin string, type string, normalized string")
    status = {r.origin: (r.status, r.doc_id, r.documents) for r in I.compare_with_dictionary(documents, wanted).collect()}
    assert status == {"a": ("repeated", "1", 2), "c": ("ok", "4", 1), "f": ("different", "7", 1), "g": ("missing", None, 0)}
    assert I.compare_with_dictionary(documents, wanted.limit(0)).where("status != 'extra'").count() == 0
