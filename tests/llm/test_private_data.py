"""Personal data: fixed patterns against plain regular expressions. All data here is made up for the tests."""

import hashlib
import random
import re

from termlog.llm import private_data
from termlog.llm.private_data import find_private_data, sure_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_luhn(digits):
    total = 0
    for k, d in enumerate(reversed(digits)):
        d = int(d) * (1 + k % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def plain_spans(text):
    spans = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and plain_luhn(digits)
                    or kind == "phone" and 10 <= len(digits) <= 15):
                spans.append((m.start(), order, m.end()))
    return sorted(spans)


def card(rng):
    body = "".join(rng.choice("0123456789") for _ in range(15))
    return next(body + d for d in "0123456789" if plain_luhn(body + d))


def test_fixed_patterns_on_random_strings():
    rng = random.Random(9)
    pieces = ["a", "B.", "_", "@", "x-y", ".", "1", "25", "300", "007", "+1", " ", "(", ")", "-", "é", "555", "4444333322221111", "\n", "a@b.c"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(25)))
        assert sure_spans(text) == plain_spans(text), text


def test_long_runs_take_linear_time():
    for text in ("a" * 400_000, "9" * 400_000, "1." * 200_000, "+1" * 200_000, "a@" * 200_000, "+" + "(" * 400_000):
        sure_spans(text)


def test_counts_digest_and_added_spans(spark):
    rng = random.Random(3)
    texts = [None, "", "plain words only", "x" * 150_000]
    for k in range(300):
        some = rng.choice([f"pay {card(rng)} now", f"call +1 (555) 555-{rng.randrange(1000, 9999)} today", f"from 10.0.{k % 250}.7 on",
                           f"mail a{k}@example.com please", f"order {rng.randrange(10**13, 10**14) * 10 + 1} shipped", "version 3.0 text"])
        texts.append(f"{some} é {k}")
    pair = f"{card(rng)} {card(rng)}"
    texts.append(f"cards {pair} here")
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    got = {r.doc_id: r for r in find_private_data(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        base = plain_spans(text or "")
        names = [f"{list(PATTERNS)[kind]}:{start}:{end}" for start, kind, end in base]
        assert got[i].base_sha256 == hashlib.sha256(",".join(names).encode()).hexdigest()
        assert [got[i][f"n_{k}"] for k in PATTERNS] == [sum(n.startswith(k) for n in names) for k in PATTERNS]
        assert set(names) <= set(got[i].spans.split(",")) | {""}
    assert got[len(texts) - 1].spans == "card:6:22,card:23:39"
    assert got[2].spans == ""


def test_no_rows_and_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "nothing"), (1, "nothing"), (None, "a@b.cc")], "doc_id long, text string")
    assert sorted(r.spans for r in find_private_data(docs).collect()) == ["", "", "email:0:6"]
    assert find_private_data(docs.limit(0)).count() == 0


def test_forms_that_fixed_patterns_miss_are_added_when_common(spark):
    rng = random.Random(5)  # everything below is made up for the test
    cases = []
    for k in range(200):
        number, near = f"555-{rng.randrange(200, 999)}-{rng.randrange(1000, 9999)}", card(rng)
        bad = near[:-1] + str((int(near[-1]) + 1) % 10)
        cases += [("call ", number, " today", "phone"), ("write to ", f"n{k} (at) example (dot) com", " now", "email"),
                  ("paid 12 ", near, " on monday", "card"), ("order ", bad, " shipped", None), ("buy ", f"{k} @ 2.50", " each", None)]
        if k % 10 == 0:
            cases += [("call ", f"+1 (555) 555-{1000 + k}", " today", "phone"), ("write to ", f"n{k}@example.com", " now", "email"),
                      ("paid with ", card(rng), " on monday", "card")]
    docs = spark.createDataFrame([(i, a + data + b) for i, (a, data, b, _) in enumerate(cases)], "doc_id long, text string")
    got = {r.doc_id: r.spans for r in find_private_data(docs).collect()}
    for i, (before, data, _, kind) in enumerate(cases):
        assert got[i] == (f"{kind}:{len(before)}:{len(before) + len(data)}" if kind else ""), cases[i]


def test_loose_forms_alone_are_enough(spark):
    docs = spark.createDataFrame([(1, "call 555-555-1234 today"), (2, "table 1234 5678 9012 3456 7890")], "doc_id long, text string")
    assert {r.doc_id: r.spans for r in find_private_data(docs).collect()} == {1: "phone:5:17", 2: ""}


def test_a_rare_kind_keeps_its_spans_beside_a_common_one(spark, monkeypatch):
    written, store = {}, private_data.stored
    monkeypatch.setattr(private_data, "stored", lambda df, name: written.setdefault(name, store(df, name)))
    rng = random.Random(8)  # everything below is made up for the test
    texts = ["\n".join(f"10.{k}.{j}.{rng.randrange(256)}" for j in range(100)) for k in range(100)]
    texts += [f"paid {card(rng)} on monday", f"paid 12 {card(rng)} on monday", "write to ann (at) example (dot) com now"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in find_private_data(docs, max_fitted=200).where("doc_id >= 100").collect()}
    assert got == {100: "card:5:21", 101: "card:8:24", 102: "email:9:35"}
    fitted = written["pii-sample"].where("text_key != 0")  # without the built-in examples
    assert {r.kind for r in fitted.select("kind").distinct().collect()} >= {1, 2}
    assert fitted.count() < 400


def test_ordinary_numbers_and_words_get_no_span(spark):
    rng = random.Random(11)  # everything below is made up for the test
    real = [f"call +1 (555) 555-{rng.randrange(1000, 9999)} or write to n{k}@example.com please" for k in range(400)]
    ordinary = [
        "The budget was 12 345 678 euros", "on 2024-1030-2231 we met", "scores 120 340 560 and 220 330 440",
        "ISBN 978-0306-4061 5", "meet me @ noon.today ok", "about 83 120 000 people live there", "lunch @ joes.place then",
        "results 210 330 120 for the team", "do steps 1. 2. 3. 4 again",
    ]
    loose = [("ring ", "555-301-4477", "phone"), ("fax ", "(555) 301 4477", "phone"), ("write to ", "ann7 (at) example (dot) org", "email"),
             ("server ", "192 . 0 . 2 . 44", "ip"), ("mail ", "bob12 @ example.com", "email"), ("paid 12 ", card(rng), "card")]
    texts = real + ordinary + [f"{before}{data} today" for before, data, _ in loose]
    got = {r.doc_id: r.spans for r in find_private_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert {text: got[len(real) + i] for i, text in enumerate(ordinary) if got[len(real) + i]} == {}
    first = len(real) + len(ordinary)
    assert [got[first + i] for i in range(len(loose))] == [f"{kind}:{len(a)}:{len(a) + len(data)}" for a, data, kind in loose]


def test_precision_and_recall_on_texts_that_were_not_fitted(spark):
    rng = random.Random(21)  # everything below is made up for the test
    cases = []
    for k in range(150):
        n = lambda digits: str(rng.randrange(10 ** (digits - 1), 10**digits))
        cases += [(f"you can reach us under {n(3)} {n(3)} {n(4)} on weekdays", True), (f"office ({n(3)}) {n(3)}-{n(4)} is open", True),
                  (f"questions go to team{k} [at] example [dot] net in may", True), (f"they sold {n(2)} {n(3)} {n(3)} tons of wheat", False),
                  (f"we counted {n(3)} {n(3)} {n(3)} in three rounds", False), (f"sit down @ {rng.choice(('home', 'work'))}.then rest", False)]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = {r.doc_id for r in find_private_data(docs).where("spans != ''").collect()}
    real = {i for i, (_, personal) in enumerate(cases) if personal}
    assert len(found & real) >= 0.9 * len(found)
    assert len(found & real) >= 0.8 * len(real)
