"""Physical plans: pushdown, no Python on the job paths, shuffles counted."""

import os

import pytest
from termlog.queries import http as H
from termlog.queries import terms as T
from termlog.sources.cells import MAX_KEY_RANGES, salted_prefix_scan


@pytest.fixture(scope="module")
def tables():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.01")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def test_dictionary_plan_has_no_python_and_reuses_the_count_shuffle(spark, tables):
    df = T.term_dictionary(spark, tables)
    df.collect()
    p = plan(df)
    assert not any(n in p for n in PYTHON_NODES)
    assert "ReusedExchange" in p
    assert "ReadSchema: struct<source_path:string,term:string>" in p


def test_log_reports_shuffle_only_the_columns_they_use(spark, tables):
    p = plan(H.http_daily_status(spark, tables))
    newest = p[p.index("REPARTITION_BY_COL") :]
    shuffled = newest.splitlines()[1]
    assert "status#" in shuffled and "path#" not in shuffled and "value#" not in shuffled
    assert p.count("from_json") == newest.count("from_json") == 1


def test_sessions_read_the_events_once(spark, tables):
    p = plan(H.http_sessions(spark, tables))  # the visits' rows are stored before they are joined with their buckets
    assert "from_json" not in p and "event_cells" not in p


@pytest.mark.parametrize("window", [(0, 10**18), (1790000000000, 1790000000009)])
def test_a_scan_of_many_producers_has_few_key_ranges(spark, window):
    producers = [f"pool{i}-app" for i in range(30)]
    keys = [f"{salt}-{p}-1790000000005-h-1" for salt in range(10) for p in producers + ["pool1-other", "zoo-app"]]
    found = salted_prefix_scan(spark.createDataFrame([(k,) for k in keys], "rowkey string"), producers, *window)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("(rowkey#") <= 2 * MAX_KEY_RANGES
    assert sorted(r.rowkey for r in found.collect()) == sorted(k for k in keys if k.split("-", 1)[1].startswith(tuple(f"{p}-" for p in producers)))
