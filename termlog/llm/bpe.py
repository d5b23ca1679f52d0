"""Byte-level BPE that encodes any text, long runs of blanks included."""

from __future__ import annotations

import base64
import os
import re

import tiktoken

#: How byte-level BPE vocabularies of this family part a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The split's look-ahead tries a run of blanks at every length, so runs that
#: would exhaust its stack are cut out first. Unicode counts no 1C-1F as blanks.
LONG_BLANKS = re.compile(r"[^\S\x1C-\x1F]{10000,}")


def tokenizer_file(name: str) -> str:
    """The file of that name in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class ByteLevelBpe:
    """The vocabulary whose merge ranks a file lists, one token a line."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.parts = tiktoken.Encoding("parts", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})
        self.blanks = tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=self.ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """The text's ids; names of special tokens in it are ordinary text."""
        if len(text) < 10_000:
            return self.parts.encode_ordinary(text)
        ids, at = [], 0
        for run in LONG_BLANKS.finditer(text):
            # the last blank before a word belongs to what follows
            end = run.end() - (run.end() < len(text))
            ids += self.parts.encode_ordinary(text[at : run.start()])
            ids += self.blanks.encode_ordinary(text[run.start() : end])
            at = end
        return ids + self.parts.encode_ordinary(text[at:])
