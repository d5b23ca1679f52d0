"""URL parts, listed rules and mined rules against plain Python."""

import itertools
import re
from collections import Counter

from termlog.llm.url_rules import filter_urls

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
ODD = [None, "", "no scheme", "http://", "HTTP://WWW.Example.NET/EN/x", "http://a.example.net/en/1?x=1#y", "http://example.net",
       "http://example.net?/en/", "x://y://example.net/en/", "http://badexample.com/de/1", "http://sub.example.com/de/1", "http://fr.org/fr/"]


def plain(url):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = ("".join(c.lower() if c < "\x80" else c for c in found[1]), found[2]) if found else ("", "")
    fits = [r for r in RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/"):])]
    return host, path, max(fits, key=len, default=None)


def test_parts_and_listed_rules(spark):
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(ODD)] + [(0, None, 1)], "page_id long, url string, verdict int")
    got = filter_urls(pages, RULES).collect()
    assert len(got) == len(ODD) + 1
    for r in got:
        assert (r.host, r.path, r.rule) == plain(ODD[r.page_id])
        assert r.rule is None or r.verdict == RULES[r.rule]
    assert filter_urls(pages.limit(0), RULES).count() == 0
    assert {r.verdict for r in filter_urls(pages, {}).collect()} == {"allow"}


def test_mined_rules_match_all_combinations(spark):
    urls = [f"http://h{i % 7}.net/{'ads' if i % 3 else 'news'}/{i}" for i in range(60)]
    urls += [f"http://h.example.net/en/{'talk' if i % 2 else 'news'}/{i}" for i in range(60)]
    urls += ["http://x.com/ads/1", "http://x.com/talk/2", "http://x.com/news/3", "http://x.com/ads/talk/1", "http://x.com/"]
    got = {r.url: r.verdict for r in filter_urls(
        spark.createDataFrame([(u, u) for u in urls], "page_id string, url string"), RULES, min_support=0.05
    ).withColumnRenamed("page_id", "url").collect()}

    def tokens(url):
        host, path, _ = plain(url)
        named = [("h", re.sub("[0-9]+", "0", x)) for x in host.split(".")] + [("p", re.sub("[0-9]+", "0", x)) for x in path.split("/")]
        return {t for t in named if t[1] not in ("", "0")}

    labelled = [(tokens(u), RULES[plain(u)[2]]) for u in urls if plain(u)[2]]
    both = Counter((c, v) for t, v in labelled for n in range(1, 5) for c in itertools.combinations(sorted(t), n))
    alone = Counter()
    for (c, _), n in both.items():
        alone[c] += n
    for url in urls:
        if plain(url)[2] is None:
            fits = [(n / alone[c], n, v == "block", v) for (c, v), n in both.items()
                    if set(c) <= tokens(url) and n >= 0.05 * len(labelled) and n >= 0.9 * alone[c]]
            assert got[url] == (max(fits)[3] if fits else "allow"), url
    assert got["http://x.com/ads/1"] == "block" and got["http://x.com/talk/2"] == "allow"


def test_many_shared_parts(spark):
    shared = "/".join(f"part{chr(97 + i)}" for i in range(26))
    urls = [f"http://h{i}.net/{shared}/{i}" for i in range(200)] + [f"http://h.example.net/en/{i}" for i in range(200)]
    urls += ["http://x.com/partc", f"http://x.com/{shared}", "http://x.com/other"]
    pages = spark.createDataFrame([(u, u) for u in urls], "page_id string, url string")
    got = {r.page_id: r.verdict for r in filter_urls(pages, RULES).collect()}
    assert [got[u] for u in urls[-3:]] == ["block", "block", "allow"]
