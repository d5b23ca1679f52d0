"""Text counts against plain Python, and the frequent lines of a host."""

import random
import re

from pyspark.sql import functions as F

from termlog.llm.line_frequency import line_quality


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    twice = {w for w in windows if windows.count(w) > 1}
    repeated = {k + j for k, w in enumerate(windows) if w in twice for j in range(8)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)


def test_counts(spark):
    rng = random.Random(7)
    texts = [None, "", "\n \n", "é# x\u00a0y\n| $\n| $\n", "a b " * 12]
    texts += ["".join(rng.choice(["a", "b", "ç", " ", "  ", "\n", "\t", "#"]) for _ in range(rng.randrange(300))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    for r in line_quality(docs).collect():
        want = plain_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r.base_failed and r.kept)


def test_frequent_lines_deplete_only_their_host(spark):
    menu = "home about contact " * 8 + "\nAll rights   reserved by the owner of this site"
    own = "\n".join(f"{k} " + " ".join(f"w{k}x{j}" for j in range(30)) for k in range(3))
    rows = [(i, f"{menu}\nnumber {i}", "portal") for i in range(30)] + [(50, f"{menu}\nnumber 1", "other")]
    rows += [(100 + i, own, "portal") for i in range(40)] + [(200, f"{menu}\n{own}", "portal"), (201, "x " * 100_000 + "\ny", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumnRenamed("text", "kept")
    got = {r.doc_id: r for r in line_quality(docs, text_col="kept", max_repeated=1.0).collect()}
    assert not any(got[i].kept for i in range(30))
    assert got[50].kept and got[200].kept and got[201].kept
    assert all(got[100 + i].kept for i in range(40))
    assert line_quality(docs.limit(0), text_col="kept").count() == 0


def test_a_line_in_many_documents_is_frequent_on_a_huge_host_too(spark):
    menu = F.lit(" ".join(f"menu{k}" for k in range(30)) + "\nnumber ")
    own = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(25)), lambda k: F.concat_ws("x", "id", k)), " ")
    text = F.when(F.col("id") < 1100, F.concat(menu, "id")).otherwise(own)
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), text.alias("text"), F.lit("portal").alias("source"))
    kept = line_quality(docs).where("kept").agg(F.min("doc_id"), F.count("*")).first()
    assert tuple(kept) == (1100, 58_900)


def test_the_same_words_in_other_lines_are_another_text(spark):
    menu, own = "home about contact " * 8, " ".join(f"w{j}" for j in range(30))
    rows = [(i, f"{menu}\n{own} {i}", "portal") for i in range(30)] + [(100 + i, f"{menu} {own} {i}", "portal") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.n_frequent_words for r in line_quality(docs).collect()}
    assert got == {i: 24 if i < 100 else 0 for i, _, _ in rows}


def test_frequent_lines_are_cut_from_the_text(spark):
    own = "\n\n".join(" ".join(f"w{k}x{j}" for j in range(15)) for k in range(2))
    rows = [(i, f"Home  About\n{own} {i}\n home about", "portal") for i in range(30)] + [(50, f"Home About\n{own}", "other"), (51, None, "portal")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: (r.kept_text, r.n_frequent_words) for r in line_quality(docs).collect()}
    # the first paragraph is the same in all texts of the portal
    last = own.split("\n")[-1]
    assert got == {i: (f"\n{last} {i}", 19) for i in range(30)} | {50: (rows[30][1], 0), 51: (None, 0)}
