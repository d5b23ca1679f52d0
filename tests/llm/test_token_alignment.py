"""Token alignment against plain loops over every token pair."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from termlog.llm.token_alignment import align_tokenizers


def plain(texts):
    """The same figures from the tokenizers' own files, pair by pair."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable}
    letters |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
    found, documents = [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = first.encode(whole.decode(), add_special_tokens=False).ids
        b = second.encode(text or "")
        spelt_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        spelt_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in ((i, second.id_to_piece(i)) for i in b)]
        if not text or b"".join(spelt_a) != whole or b"".join(spelt_b) != whole:
            found.append(([], [], []))
            continue
        groups, at_a, at_b, part = [], 0, 0, ([], [])
        a, b = list(zip(a, map(len, spelt_a))), list(zip(b, map(len, spelt_b)))
        while a or b:
            if at_a <= at_b:
                part[0].append(a[0][0])
                at_a += a.pop(0)[1]
            else:
                part[1].append(b[0][0])
                at_b += b.pop(0)[1]
            if at_a == at_b:
                groups.append(part)
                part = ([], [])
        links = [(x, y) for xs, ys in groups for x in xs for y in ys]
        documents.update(set(links))
        found.append((groups, links, ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)))
    best = defaultdict(int)
    for (x, _), n in documents.items():
        best[x] = max(best[x], n)
    return [
        (sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links),
         sum(documents[link] == best[link[0]] for link in links), sum(documents[link] for link in links),
         hashlib.sha256(line.encode()).hexdigest() if groups else "")
        for groups, links, line in found
    ]


def test_every_pair(spark):
    rng = random.Random(4)
    words = ["the", "tokenisation", "été", "中文字", "🙂", "x" * 40, "1234567", "\n\n", "    ", "<s>", "<|endoftext|>", "aaba", "don't", "<0x41>"]
    texts = [None, "", " ", "a▁b", "\t", "same text", "same text", "\x00", "\r\n", "é", "a" * 700, " " * 300]
    texts += [" ".join(rng.choice(words) + rng.choice(["", "s", "."]) for _ in range(rng.randrange(60))) for _ in range(80)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, row string")
    want = plain(texts)
    for held in (1 << 19, 50, 1):
        rows = align_tokenizers(docs, held_pairs=held).orderBy("doc_id").collect()
        got = [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in rows]
        assert got == want


def test_long_texts_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, " " * 1_500_000)], "doc_id long, text string")
    rows = align_tokenizers(docs).collect()
    assert len(rows) == 3 and all(r.n_links >= r.n_groups > 0 for r in rows)
    assert align_tokenizers(docs.limit(0)).count() == 0
    assert [r.n_a for r in align_tokenizers(docs.select("doc_id", docs.text.substr(1, 0).alias("text"))).collect()] == [0, 0, 0]
