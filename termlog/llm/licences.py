"""Licence statements in texts: notice phrases, identifier tags and their expressions."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases whose places are counted, with their labels.
COUNTED = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Further wording that names a licence, in lower-case words.
NOTICES = {
    "public domain": "public-domain",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license": "apache",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
}

#: How far each licence limits the use of a text: from 0 (free) to 1 (not at all).
#: An identifier such as GPL-2.0-only belongs to the longest label that begins it.
LIMITS = {
    "public-domain": 0.1, "cc0": 0.1, "unlicense": 0.1,
    "mit": 0.2, "bsd": 0.2, "isc": 0.2, "apache": 0.2, "cc-by": 0.2,
    "mpl": 0.5, "epl": 0.5, "lgpl": 0.5, "cc-by-sa": 0.5,
    "gpl": 0.7, "agpl": 0.8, "cc-by-nc": 0.8, "cc-by-nd": 0.8,
    "licenseref": 0.9, "reserved": 1.0,
}

TAG = re.compile(rb"(?<![a-z])(?:spdx-license-identifier|license-expression|licen[cs]e)[\t ]*:([^\n]*)")
TOKEN = re.compile(r"[()]|[a-z0-9.+:-]+")
BINDING = {"or": 1, "and": 2, "with": 3}
#: Lower-cases A-Z and turns all other ASCII but digits and letters into spaces.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def licence_of(identifier: str) -> str | None:
    """The label of an identifier, or None if it names no known licence."""
    fitting = [label for label in LIMITS if identifier == label or identifier.startswith(label + "-")]
    return max(fitting, key=len, default=None)


def combine(operator: str, left: tuple[float, set[str]], right: tuple[float, set[str]]) -> tuple[float, set[str]]:
    """`or` leaves the choice of the freer side, `and` binds to both, an exception halves the limits."""
    if operator == "or":
        return min(left, right, key=lambda side: side[0])
    if operator == "and":
        return max(left[0], right[0]), left[1] | right[1]
    return left[0] / 2, left[1]


def evaluate(expression: str) -> tuple[float, set[str]] | None:
    """(limits, labels that apply) of the licence expression at the start of a lower-case text.

    Operators wait on a stack until one that binds less tightly, a closing bracket
    or the end comes. The expression ends at the first word that cannot go on with
    it; an operator or bracket left open there counts as not written. None if the
    text starts with no licence.
    """
    values: list[tuple[float, set[str]]] = []
    waiting: list[str] = []

    def settle(least: int) -> None:
        while waiting and BINDING.get(waiting[-1], 0) >= least:
            right, left = values.pop(), values.pop()
            values.append(combine(waiting.pop(), left, right))

    complete = False
    for token in TOKEN.findall(expression):
        token = token.rstrip(".:") or token
        if not complete and token == "(":
            waiting.append(token)
        elif complete and token == ")" and "(" in waiting:
            settle(1)
            waiting.pop()
        elif complete and token in BINDING:
            settle(BINDING[token])
            waiting.append(token)
            complete = False
        elif not complete and waiting[-1:] == ["with"] and "exception" in token:
            values.append((0.0, set()))
            complete = True
        elif not complete and waiting[-1:] != ["with"] and (label := licence_of(token)):
            values.append((LIMITS[label], {label}))
            complete = True
        else:
            break
    while not complete and waiting:
        complete = waiting.pop() != "("
    while waiting:
        settle(1)
        if waiting:
            waiting.pop()
    return values[0] if values else None


def phrase_automaton(counted: dict[str, str]) -> ahocorasick.Automaton:
    """Finds all phrases in one pass over words parted and enclosed by single spaces."""
    automaton = ahocorasick.Automaton()
    for phrase, label in {**NOTICES, "license": None, "licence": None, **counted}.items():
        spaced = f" {phrase} ".encode().decode("latin-1")
        automaton.add_word(spaced, (len(spaced), phrase in counted, label))
    automaton.make_automaton()
    return automaton


def outermost(hits: list[tuple]) -> list[tuple]:
    """The hits (start, end, ...) that no other one encloses."""
    found, leftmost = [], None
    for hit in sorted(hits, key=lambda hit: (-hit[1], hit[0])):
        if leftmost is None or hit[0] < leftmost:
            leftmost = hit[0]
            found.append(hit)
    return found


def scan(text: bytes, automaton: ahocorasick.Automaton) -> tuple:
    """n_words, n_base, first_word, last_word, base_labels, labels and score of one text."""
    words = text.translate(FOLD).split()
    line = (b" " + b" ".join(words) + b" ").decode("latin-1")
    hits = [(end + 1 - size, end, counted, label) for end, (size, counted, label) in automaton.iter(line)]
    places = [start for start, _, counted, _ in hits if counted]
    first, last = (line.count(" ", 0, pick(places)) if places else None for pick in (min, max))
    named = [hit for hit in hits if hit[3]]
    labels = {label for *_, label in named}
    limits = [LIMITS.get(label, 1.0) for *_, label in outermost(named)]
    if len(named) < len(hits):
        for tag in TAG.finditer(text.translate(LOWER)):
            if terms := evaluate(tag[1].decode("latin-1")):
                limits.append(terms[0])
                labels |= terms[1]
    counted_labels = {label for _, _, counted, label in hits if counted}
    return (
        len(words), len(places), first, last,
        ",".join(sorted(counted_labels)), ",".join(sorted(labels)), max(limits, default=0.0),
    )


def find_licences(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", counted: dict[str, str] = COUNTED
) -> DataFrame:
    """One row per document: id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    Words are runs of digits, letters and non-ASCII characters, A-Z in lower case.
    `n_base` counts all places of the `counted` phrases, `first_word` and
    `last_word` are where the first and last of them begin (from 0), and
    `base_labels` lists their labels. `labels` adds those of other notices and of
    expressions behind tags such as "SPDX-License-Identifier:". `score` is the
    strictest limit on the text's use that any statement sets: 0 without one, 1
    with all rights reserved. A phrase within a longer one sets no limit.

    Null counts as empty: no words, no labels, score 0. Every row is judged for
    itself, repeated ones and those with a null id too. No rows give no rows.
    """
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = phrase_automaton(counted)
        for batch in batches:
            found = [scan(text.as_py() or b"", automaton) for text in batch.column(1)]
            columns = [pa.array([row[k] for row in found], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["id", *names])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    shape = f"id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return rows.mapInArrow(of, shape).withColumnRenamed("id", id_col)
