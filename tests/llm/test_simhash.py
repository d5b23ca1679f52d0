"""SimHash groups against all pairs of fingerprints computed in plain Python."""

import random

import xxhash

from termlog.llm.simhash import fingerprint, near_duplicates, similar_prints


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    if not words:
        return 0
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, bits=2):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints.items():
            for b, y in prints.items():
                if group[b] < group[a] and (x ^ y).bit_count() <= bits:
                    group[a], changed = group[b], True
    return group


def test_groups_match_all_pairs(spark):
    rng = random.Random(1)
    base = [[rng.choice("alpha beta gamma delta Éta zeta".split()) + str(rng.randrange(50)) for _ in range(300)] for _ in range(12)]
    texts = {}
    for i in range(90):
        words = list(rng.choice(base))
        if i % 3:
            words[rng.randrange(300)] = "changed"
        texts[i] = " ".join(words)
    texts |= {100: None, 101: "", 102: " \n", 103: "One", 104: "ONE", 105: "one two", 106: "x" * 200_000}
    docs = spark.createDataFrame([(i, t, "a") for i, t in texts.items()], "doc_id long, text string, print string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs, shard_size=8).collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    groups = plain_groups(prints)
    assert got == {i: (f"{prints[i]:016x}", groups[i]) for i in texts}
    assert len(set(groups.values())) < len(texts)


def test_no_link_is_lost_in_dense_shards(spark):
    rng = random.Random(2)
    centre, prints = rng.getrandbits(64), {}
    while len(prints) < 150:
        p = centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(6)))
        if p not in prints.values():
            prints[len(prints)] = p
    rows = [(p - (1 << 64) if p >> 63 else p, i) for i, p in prints.items()]
    links = similar_prints(spark.createDataFrame(rows, "print long, rep long"), 2, 16).collect()
    near = {(a, b) for a in prints for b in prints if b < a and (prints[a] ^ prints[b]).bit_count() <= 2}
    parent = {i: i for i in prints}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for r in links:
        a, b = root(r.src), root(r.dst)
        parent[max(a, b)] = min(a, b)
    assert all(root(a) == root(b) for a, b in near)
    assert {root(i) for i in prints} == set(plain_groups(prints).values())


def test_empty_table_and_null_ids(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    docs = spark.createDataFrame([(None, "a b c d"), (None, "p q r s"), (7, "a b c d")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicates(docs).collect())
    assert got == [(0, 0), (0, 7), (7, 7)]


def test_fingerprint_of_many_shingles():
    text = " ".join(str(k * k) for k in range(70_000))
    assert fingerprint(text, 3) & ((1 << 64) - 1) == plain_fingerprint(text)
