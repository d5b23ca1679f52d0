"""Tables replaced as a whole, and the search index merged in place."""

import datetime as dt
import os
import tempfile

import pytest

from termlog.operators.index import upsert
from termlog.plans.dictionary import merge_into_index
from termlog.queries import index
from termlog.queries.terms import term_dictionary
from termlog.sinks.versions import current_version, read_table, replace_table


def test_replacing_a_table_with_rows_made_from_it(spark):
    root = tempfile.mkdtemp(prefix="versions-") + "/table"
    with pytest.raises(FileNotFoundError):
        read_table(spark, root)
    for number in range(1, 12):
        rows = spark.range(3) if number == 1 else read_table(spark, root).selectExpr("id + 1 AS id")
        assert replace_table(rows, root) == number == current_version(spark, root)
    assert sorted(r.id for r in read_table(spark, root).collect()) == [10, 11, 12]
    assert sorted(r.id for r in read_table(spark, root, 1).collect()) == [0, 1, 2]


def test_a_stopped_run_changes_nothing(spark):
    root = tempfile.mkdtemp(prefix="versions-") + "/table"
    replace_table(spark.range(3), root)
    with pytest.raises(Exception, match="made-up failure"):
        replace_table(read_table(spark, root).selectExpr("if(id = 2, raise_error('made-up failure'), id) AS id"), root)
    spark.range(9).write.parquet(f"{root}/version-5")  # all rows written, but stopped before the marker
    assert read_table(spark, root).count() == 3
    assert replace_table(spark.range(4), root) == 6 and read_table(spark, root).count() == 4
    assert os.path.isdir(f"{root}/version-1")


def test_merging_twice_changes_nothing_but_the_load_time(spark, sf0001, odd):
    first, second = dt.datetime(2026, 12, 2), dt.datetime(2026, 12, 3)
    for tables in (sf0001, odd):
        root = tempfile.mkdtemp(prefix="index-") + "/documents"
        old, dictionary = index.index_docs(spark, tables), term_dictionary(spark, tables)
        replace_table(old, root)
        documents = [{tuple(r) for r in merge_into_index(dictionary, root, at).drop("loaded_at").collect()} for at in (first, second)]
        wanted = upsert(old, dictionary, first)
        assert documents[0] == documents[1] == {tuple(r) for r in wanted.drop("loaded_at").collect()}
        assert read_table(spark, root).count() == wanted.count()
