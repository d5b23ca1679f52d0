"""Learned message templates."""

import random
from collections import defaultdict
from termlog.operators.templates import learned_templates


def learned(patterns, min_words):
    """The same rule in plain Python."""
    known = {p: tuple(p.split(" ")) for p in patterns}
    while True:
        groups = defaultdict(set)
        for words in set(known.values()):
            for at in range(len(words)):
                rest = words[:at] + (None,) + words[at + 1 :]
                if any(w is not None and "<*>" not in w for w in rest):
                    groups[rest].add(words)
        places = defaultdict(set)
        for rest, members in groups.items():
            if len(members) >= min_words:
                for words in members:
                    places[words].add(rest.index(None))
        new = {p: tuple("<*>" if at in places[w] else word for at, word in enumerate(w)) for p, w in known.items()}
        if new == known:
            break
        known = new
    templates = {w for p, w in known.items() if " ".join(w) != p}
    out = {}
    for p, words in known.items():
        fits = [
            (t.count("<*>"), " ".join(t)) for t in templates if len(t) == len(words) and all(a in ("<*>", b) for a, b in zip(t, words))
        ]
        out[p] = min(fits)[1] if fits and " ".join(words) == p else " ".join(words)
    return out


def check(spark, patterns, min_words):
    got = learned_templates(spark.createDataFrame([(p,) for p in sorted(patterns)], "pattern string"), min_words)
    found = {r.pattern: r.template for r in got.collect()}
    assert found == learned(patterns, min_words)
    return found


def test_words_without_digits_become_wildcards(spark):
    rng = random.Random(5)
    names = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(30)]
    logins = {f"user {n} logged in from {rng.choice(names)}" for n in names for _ in range(9)} | {"user rare logged in from nowhere"}
    others = {"disk full", "disk <*> full", "service started", "service stopped", "", "single", "é è ê"}
    found = check(spark, logins | others, 5)
    assert {found[p] for p in logins} == {"user <*> logged in from <*>"}
    assert all(found[p] == p for p in others)


def test_random_patterns(spark):
    rng = random.Random(1)
    for size in (2, 3, 4):
        patterns = {" ".join(rng.choice(["a", "b", "c", "d", "e", "<*>", "k=<*>"]) for _ in range(size)) for _ in range(60)}
        check(spark, patterns, 4)


def test_nothing_to_learn(spark):
    assert learned_templates(spark.createDataFrame([], "pattern string")).count() == 0
    assert check(spark, {"only one"}, 2) == {"only one": "only one"}
