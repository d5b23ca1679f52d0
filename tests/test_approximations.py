"""Approximate reports stay within their stated error bounds."""

import math
import os
from collections import Counter, defaultdict

import pytest

from termlog.queries import http as H
from termlog.queries import terms as TQ


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, request.param)


def test_approx_top_terms_bounds(spark, tables):
    exact = defaultdict(dict)
    n = Counter()
    for r in TQ.preferred_variant(spark, tables).collect():
        exact[r.type][r.normalized] = r.records
        n[r.type] += r.records
    got = defaultdict(dict)
    for r in TQ.approx_top_terms(spark, tables).collect():
        got[r.type][r.normalized] = r.records
    for t, clusters in exact.items():
        counts = sorted(clusters.values(), reverse=True)
        c20 = counts[min(19, len(counts) - 1)]
        assert len(got[t]) <= 20
        for k, est in got[t].items():
            assert abs(est - clusters[k]) <= 0.002 * n[t]
            assert clusters[k] >= c20 - 0.004 * n[t]
        for k, c in clusters.items():
            if c > c20 + 0.004 * n[t]:
                assert k in got[t]


def test_approx_distinct_spellings_bounds(spark, tables):
    exact = {r.type: (r.spellings, r.clusters) for r in TQ.term_type_summary(spark, tables).collect()}
    for r in TQ.approx_distinct_spellings(spark, tables).collect():
        s, c = exact[r.type]
        assert abs(r.spellings - s) <= 0.05 * s
        assert abs(r.clusters - c) <= 0.05 * c


def test_sample_size_per_producer(spark, tables):
    f = 0.01
    rows = Counter(r.prefix for r in H.flatten_http_access(spark, tables).select("prefix").collect())
    got = Counter(r.prefix for r in H.http_event_sample(spark, tables, f, 42).collect())
    for p, n in rows.items():
        assert abs(got[p] - f * n) <= 4 * math.sqrt(f * (1 - f) * n) + 1
