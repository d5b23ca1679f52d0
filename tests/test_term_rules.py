"""Term rules checked against direct simulations on the tables."""

import datetime as dt
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from termlog.functions.text import file_stem_py, normalize_term, normalize_term_py, text_function
from termlog.operators.index import upsert
from termlog.operators.terms import normalizer_impact, variant_counts
from termlog.queries import index as IQ
from termlog.queries import terms as TQ


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, request.param)


def test_first_to_top_matches_a_record_stream(spark, tables):
    rows = [r for r in spark.read.parquet(os.path.join(tables, "term_entries.parquet")).collect() if r.term is not None]

    def position(r):
        numeric = re.fullmatch(r"[0-9]+", r.id) is not None
        return (r.source_path.encode(), not numeric, int(r.id) if numeric else 0, r.id.encode())

    rows.sort(key=position)
    counts = defaultdict(lambda: defaultdict(int))
    best = {}
    for r in rows:
        cluster = (file_stem_py(r.source_path), normalize_term_py(r.term))
        c = counts[cluster]
        c[r.term] += 1
        # the original rule: a spelling takes over only with a strictly higher count
        if cluster not in best or c[r.term] > c[best[cluster]]:
            best[cluster] = r.term
    exp = {k: (v, counts[k][v]) for k, v in best.items()}
    got = {(r.type, r.normalized): (r.preferred, r.preferred_records) for r in TQ.preferred_variant_first_to_top(spark, tables).collect()}
    assert got == exp


def test_index_merge_laws(spark, tables):
    index = IQ.index_docs(spark, tables)
    dictionary = TQ.term_dictionary(spark, tables)
    merged = upsert(index, dictionary, dt.datetime(2026, 12, 2))
    assert merged.select("doc_id").distinct().count() == merged.count()
    pairs = dictionary.select("type", "origin")
    per_pair = merged.join(pairs, ["type", "origin"]).groupBy("type", "origin").count()
    assert per_pair.where("count != 1").count() == 0
    assert per_pair.count() == dictionary.count()
    again = upsert(merged, dictionary, dt.datetime(2026, 12, 3))
    a = {tuple(r) for r in merged.drop("loaded_at").collect()}
    b = {tuple(r) for r in again.drop("loaded_at").collect()}
    assert a == b
    untouched = index.join(pairs, ["type", "origin"], "left_anti")
    assert untouched.count() == merged.join(pairs, ["type", "origin"], "left_anti").count()
    assert merged.where(F.col("loaded_at") == F.lit(dt.datetime(2026, 12, 2))).count() >= dictionary.count()


def test_same_normalizer_changes_nothing(spark):
    rows = [("skill", t) for t in ["Java", "java", "java", "JAVA ", "é", "e", "日本", None]]
    counts = variant_counts(spark.createDataFrame(rows, "type string, term string"))
    for normalizer in (normalize_term, text_function(normalize_term_py)):
        found = normalizer_impact(counts, normalizer).collect()
        assert {r.normalized for r in found} == {"java", "e", ""}
        assert all(r.candidate == r.normalized and not r.changed and r.preferred == r.candidate_preferred for r in found)
