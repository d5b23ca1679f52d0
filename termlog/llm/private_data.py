"""Personal data in texts: fixed patterns, and candidates judged by boosted trees."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termlog.llm.common import stored

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# no match can begin inside a run of digits whose first digit does not begin one
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Loose forms of each kind, which also find parts of longer matches.
LOOSE = (
    re.compile(r"[A-Za-z0-9._%+-]{1,64}[\x20]?(?:@|\(at\)|\[at\])[\x20]?[A-Za-z0-9-]{1,63}(?:(?:\.|[\x20]\.[\x20]|[\x20]?(?:\(dot\)|\[dot\])[\x20]?)[A-Za-z0-9-]{1,63}){1,8}"),
    re.compile(r"(?<![0-9])[0-9]{1,3}(?:[\x20]?\.[\x20]?[0-9]{1,3}){3}(?![0-9])"),
    re.compile(r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3})(?![0-9])"),
    re.compile(r"(?<![0-9])\+?(?:[0-9]{1,3}[\x20.-])?\(?[0-9]{2,4}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9])"),
)
#: A loose form can only match where one of these characters or words stands.
HINTS = (re.compile(r"@|\(at\)|\[at\]"), re.compile("[0-9]"), re.compile("[0-9]{4}"), re.compile("[0-9]{3}"))
#: A top-level domain begins with a letter.
TOP_LEVEL = re.compile("[A-Za-z][A-Za-z0-9-]*$")
#: Groups of digits with the same separator between them.
GROUPS = re.compile(r"[0-9]+(?:([\x20.-])[0-9]+(?:\1[0-9]+)*)?")
#: No phone number has more digits.
MOST_DIGITS = 15
#: Characters before and after a candidate in which words and digits are looked at.
BEFORE, AFTER = 32, 16
#: Words that speak for each kind of data when they stand near it.
WORDS_FOR = tuple(map(frozenset, map(str.split, (
    "mail email write contact reply reach address",
    "ip host server client address from connected",
    "card cards paid pay charged visa mastercard",
    "call phone tel telephone fax mobile ring dial text",
))))
#: Words that stand near amounts, dates, scores, books, articles, steps and places.
WORDS_AGAINST = frozenset(
    "budget cost costs price total amount euros dollars euro dollar eur usd million population people units each "
    "score scores points result results table isbn issn doi book order orders invoice part article tracking serial "
    "version step steps section chapter page pages date dated met meet meeting lunch dinner see noon".split()
)
#: Endings that most addresses have.
ENDINGS = frozenset("com org net edu gov info biz io de fr es it uk us eu ch at nl pl se ca au jp in br".split())
FEATURES = (
    "kind", "digits", "groups", "first_size", "second_size", "last_size", "year_or_isbn", "separators",
    "separator_kinds", "known_ending", "letters_only", "digits_beside", "words_for", "words_against",
)


def luhn(digits: str) -> bool:
    double = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    return sum(double[int(d)] if k % 2 else int(d) for k, d in enumerate(reversed(digits))) % 10 == 0


def is_ip(digits: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in digits.split("."))


def sure_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the fixed patterns, sorted; each kind leftmost and without overlap."""
    spans, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            spans.append((start, 0, end))
        at = text.find("@", max(at + 1, end))
    spans += [(m.start(), 1, m.end()) for m in IP.finditer(text) if is_ip(m[0])]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = re.sub("[^0-9]", "", m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                spans.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def is_valid(text: str, kind: int, m: re.Match) -> bool:
    """Whether the format allows this kind of data."""
    if kind == 0:
        return TOP_LEVEL.search(m[0]) is not None
    if kind == 1:
        return is_ip(re.sub("[^0-9.]", "", m[0]))
    if kind == 2:
        return luhn(re.sub("[^0-9]", "", m[0]))
    first = max(0, m.start() - AFTER)
    return all(
        sum(map(str.isdigit, run[0])) <= MOST_DIGITS
        for run in GROUPS.finditer(text[first : m.end() + AFTER])
        if run.end() > m.start() - first and run.start() < m.end() - first
    )


def described(text: str, kind: int, m: re.Match) -> dict:
    """The FEATURES of a loose match: how it is written and what stands around it."""
    parts = re.findall("[0-9]{1,18}", m[0])
    sizes = [len(part) for part in parts] or [0]
    separators = re.findall(r"[^\w]", m[0])
    before, after = text[max(0, m.start() - BEFORE) : m.start()], text[m.end() : m.end() + AFTER]
    beside = [*re.findall(r"([0-9]+)[\x20.-]$", before), *re.findall(r"^[\x20.-]([0-9]+)", after)]
    words = set(re.findall("[a-z]+", f"{before} {after}".lower()))
    return {
        "kind": kind, "digits": sum(sizes), "groups": len(parts),
        "first_size": sizes[0], "second_size": sizes[min(1, len(sizes) - 1)], "last_size": sizes[-1],
        "year_or_isbn": int(bool(parts) and re.fullmatch("19..|20..|97[89]", parts[0]) is not None),
        "separators": len(separators), "separator_kinds": len(set(separators)),
        "known_ending": int(re.findall("[A-Za-z0-9-]*", m[0].rstrip(")]"))[-2].lower() in ENDINGS),
        "letters_only": int(re.match("[A-Za-z]+[^A-Za-z0-9._%+-]", m[0]) is not None),
        "digits_beside": max(map(len, beside), default=0),
        "words_for": len(words & WORDS_FOR[kind]), "words_against": len(words & WORDS_AGAINST),
    }


def loose_forms(kind: int, span: str) -> list[tuple[str, str, str]]:
    """What people also write for confirmed data: (text before, the data, text after)."""
    if kind == 0:
        name, _, domain = span.partition("@")
        return [("", f"{name}{at}{domain.replace('.', dot)}", "") for at, dot in ((" (at) ", " (dot) "), ("[at]", "[dot]"), (" @ ", "."))]
    if kind == 1:
        return [("", span.replace(".", dot), "") for dot in (" . ", ". ")]
    if kind == 2:
        return [("27 ", span, ""), ("", span, " 305"), (f"{span} ", span, "")]
    national = re.sub(r"^\+[0-9]{1,3}[\x20.-]", "", span)
    return [("", form, "") for form in (span[1:], national, *(sep.join(re.findall("[0-9]+", national)) for sep in "-. "))]


def lookalikes(kind: int, span: str) -> list[tuple[str, str, str]]:
    """What is written like this kind of data and is none, with the letters and digits of confirmed data."""
    d = re.sub("[^0-9]", "", span).ljust(12, "7")
    if kind == 0:
        name, place = re.findall("[A-Za-z]+", f"{span} we")[:2]
        return [(f"{verb} ", f"{name} @ {place}.{word}", " then") for verb, word in (("meet", "today"), ("and", "now"), ("we", "then"), ("see", "we"))]
    if kind == 1:
        steps = [str(int(c) % 9 + 1) for c in d[:4]]
        return [(word, dot.join(steps), " of it") for word in ("steps ", "the ") for dot in (". ", " . ")]
    if kind == 2:
        return [(f"{word} ", span, " 12 sent") for word in ("order", "part", "tracking")]
    amount, scores = f"{1 + int(d[0])} {d[1:4]} {d[4:7]}", f"{d[:3]} {d[3:6]} {d[6:9]}"
    amount = amount if amount[1] != " " else f"1{amount}"
    return [
        ("was ", amount, " euros"), ("some ", amount, " of them"), ("some ", amount.replace(" ", "."), " of them"),
        ("scores ", scores, " and more"), ("had ", scores, f" and {scores[::-1]}"), ("had ", scores, f" {d[2:5]}"),
        ("on ", f"20{d[:2]}-{1 + int(d[2]) % 9:02}{10 + int(d[3])}-{10 + int(d[4])}{d[5:7]}", " it was"),
        ("ISBN ", f"978-{d[:4]}-{d[4:8]}", f" {d[8]}"), ("the ", f"97{8 + int(d[0]) % 2}-{d[:4]}-{d[4:8]}", f"-{d[8]} is"),
    ]


def candidates(text: str, sure: list[tuple[int, int, int]]) -> Iterator[dict]:
    """Loose matches that their kind's format allows, with their features.

    `label` is null for those that are to be judged. Each match that a fixed
    pattern found too stands for what the trees learn from: the forms that the
    fixed patterns miss, with label 1, and lookalikes with label 0. So do parts of
    other kinds of data that could be phone numbers, with label 0.
    """
    known = {(kind, end) for _, kind, end in sure}
    for kind, form in enumerate(LOOSE):
        if not HINTS[kind].search(text):
            continue
        for m in form.finditer(text):
            if not is_valid(text, kind, m):
                continue
            over = {k for a, k, b in sure if a < m.end() and m.start() < b}
            place = {"start": m.start(), "end": m.end()}
            if (kind, m.end()) in known:
                around = text[max(0, m.start() - BEFORE) : m.start()], text[m.end() : m.end() + AFTER]
                lines = [(1, around[0] + before, data, after + around[1]) for before, data, after in loose_forms(kind, m[0])]
                lines += [(0, *line) for line in lookalikes(kind, m[0])]
                for label, before, data, after in lines:
                    line = before + data + after
                    again = form.match(line, len(before))
                    if again and again[0] == data and is_valid(line, kind, again):
                        yield described(line, kind, again) | place | {"label": label}
            elif not over:
                yield described(text, kind, m) | place | {"label": None}
            elif kind == 3 and 3 not in over:
                yield described(text, kind, m) | place | {"label": 0}


def invented(seed: int, lines: int = 150) -> Iterator[dict]:
    """Labelled candidates from invented data of each kind, so that there is always something to learn from."""
    rng = random.Random(seed)

    def some(pattern: str) -> str:
        return re.sub("#", lambda _: str(rng.randrange(10)), pattern)

    for _ in range(lines):
        card = some("4###############")[:15]
        card += next(d for d in "0123456789" if luhn(card + d))
        name = rng.choice(("ann", "j.doe", "info", "lee")) + some(rng.choice(("", "#", "##")))
        data = (
            f"{name}@{rng.choice(('example', 'mail.example', 'my-site'))}.{rng.choice(sorted(ENDINGS))}",
            ".".join(str(rng.randrange(256)) for _ in range(4)),
            rng.choice((card, " ".join(re.findall("....", card)))),
            some(rng.choice(("+1 (###) 555-####", "+1 ###-555-####", "+44 20 7946 ####", "+34 6## ### ###"))),
        )
        for kind, span in enumerate(data):
            line = f"{rng.choice(('', 'the', *sorted(WORDS_FOR[kind])))} {span} {rng.choice(('', 'today', 'and'))}"
            yield from (c for c in candidates(line, sure_spans(line)) if c["label"] is not None and c["kind"] == kind)


def joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def accepted(found: DataFrame, max_fitted: int, min_precision: float) -> DataFrame:
    """The candidates to be judged whose calibrated score passes.

    Trees learn, from format and context, to tell the looser forms of confirmed
    data from lookalikes. Each kind and label has the same room among the fitted
    rows, so a common kind leaves the others theirs. They come from half of the
    texts. All labelled candidates of the other half set each kind's threshold:
    the lowest score, of those that speak for the candidate, from which on at
    least `min_precision` of the candidates are personal data.
    """
    judged = found.where("label is null")
    if judged.isEmpty():
        return judged

    def examples(seed: int) -> DataFrame:
        rows = [tuple({"text_key": 0, **c}[name] for name in found.columns) for c in invented(seed)]
        return found.sparkSession.createDataFrame(rows, found.schema)

    known = found.where("label is not null").withColumn("fitted", F.pmod(F.xxhash64("text_key"), F.lit(2)) == 0)
    to_fit, held_out = known.where("fitted").drop("fitted"), known.where("not fitted").drop("fitted")
    room = max_fitted / (2 * len(KINDS))
    place = F.pmod(F.xxhash64("text_key", "start", "kind"), F.lit(1 << 30)) / (1 << 30)
    drawn = F.lit(False)
    for r in to_fit.groupBy("kind", "label").agg(F.count("*").alias("rows")).collect():  # eight rows at most
        drawn |= (F.col("kind") == r.kind) & (F.col("label") == r.label) & (place < room / r.rows)
    fit = stored(to_fit.where(drawn).unionByName(examples(1)), "pii-sample").coalesce(1).sortWithinPartitions("text_key", "start", *FEATURES)
    trees = GBTClassifier(labelCol="label", featuresCol="features", maxIter=15, maxDepth=5, seed=1, cacheNodeIds=False)
    model = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), trees]).fit(fit)

    def scored(rows: DataFrame) -> DataFrame:
        """`score` in thousandths, of the rows that have at least half of them."""
        score = F.floor(vector_to_array("probability")[1] * 1000)
        return model.transform(rows).withColumn("score", score).where("score >= 500")

    counts = scored(held_out.unionByName(examples(2))).groupBy("kind", "score").agg(F.count("*").alias("rows"), F.sum("label").alias("confirmed"))
    down = Window.partitionBy("kind").orderBy(F.desc("score"))  # over 501 scores at most
    thresholds = (
        counts.withColumn("precision", F.sum("confirmed").over(down) / F.sum("rows").over(down))
        .where(F.col("precision") >= min_precision).groupBy("kind").agg(F.min("score").alias("least"))
    )
    return scored(judged).join(stored(thresholds, "pii-thresholds"), "kind").where("score >= least")


def find_private_data(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_fitted: int = 20_000,
    min_precision: float = 0.9,
) -> DataFrame:
    """Per document: n_email, n_ip, n_card, n_phone, base_sha256 and spans.

    Fixed patterns find e-mail addresses, IPv4 addresses, card numbers that pass
    the Luhn test and international phone numbers; these spans always stay, and
    the counts and the digest are theirs. Looser forms propose further spans, for
    instance a card number that stands next to another one, a phone number without
    its country or `name (at) example (dot) com`, and boosted trees fitted on
    about `max_fitted` candidates accept some of them. `spans` lists
    all as `kind:start:end`, in code points with the end exclusive, by start, then
    kind. Of accepted candidates that overlap, the first stays.

    A null text is empty. Repeated rows are repeated in the result. No rows give
    no rows.
    """
    found_kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "end", "label", *FEATURES)]))
    sure_kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int64()), ("end", pa.int64())]))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py() or "" for text in batch.column(1)]
            sure = [sure_spans(text) for text in texts]
            counts = [pa.array([sum(s[1] == kind for s in spans) for spans in sure], pa.int64()) for kind in range(4)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), *counts,
                    pa.array([hashlib.sha256(joined(spans).encode()).hexdigest() for spans in sure]),
                    pa.array([[dict(zip(("start", "kind", "end"), s)) for s in spans] for spans in sure], sure_kind),
                    pa.array([xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63) for text in texts], pa.int64()),
                    pa.array([list(candidates(text, spans)) for text, spans in zip(texts, sure)], found_kind),
                ],
                names=["id", *(f"n_{k}" for k in KINDS), "base_sha256", "sure", "text_key", "found"],
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    fields = ", ".join(f"{name}: bigint" for name in ("start", "end", "label", *FEATURES))
    table = stored(
        rows.mapInArrow(
            of,
            f"id {rows.schema['id'].dataType.simpleString()}, {counts}, base_sha256 string, "
            f"sure array<struct<start: bigint, kind: bigint, end: bigint>>, text_key long, found array<struct<{fields}>>",
        ),
        "private-data",
    )
    # equal texts have equal candidates: judge each text's once
    texts = table.where(F.size("found") > 0).select("text_key", "found").dropDuplicates(["text_key"])
    more = accepted(stored(texts.select("text_key", F.inline("found")), "pii-candidates"), max_fitted, min_precision)
    added = more.groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("added"))
    spans = F.array_sort(F.concat("sure", F.coalesce(without_overlap(F.col("added")), F.slice("sure", 1, 0))))
    names = F.array(*map(F.lit, KINDS))
    text = F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"].cast("int")), s["start"], s["end"]))
    return table.join(stored(added, "pii-added"), "text_key", "left").select(
        F.col("id").alias(id_col), *(f"n_{k}" for k in KINDS), "base_sha256", F.array_join(text, ",").alias("spans")
    )


def without_overlap(spans: Column) -> Column:
    """Of sorted spans those that begin at or after the end of the last one taken."""
    return F.aggregate(
        spans,
        F.slice(spans, 1, 0),
        lambda taken, s: F.when(
            (F.size(taken) == 0) | (s["start"] >= F.element_at(taken, -1)["end"]), F.concat(taken, F.array(s))
        ).otherwise(taken),
    )
