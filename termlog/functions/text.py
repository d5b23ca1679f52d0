"""String functions for term clustering, as Spark column expressions.

The cluster key of a term is: Unicode canonical decomposition (NFD), every code
point above U+007F deleted, ASCII letters lower-cased, and leading and trailing
characters U+0000 to U+0020 removed. It deletes rather than transliterates, so
'Straße' gives 'strae' and a wholly non-Latin term gives ''.

Spark has no Unicode normalisation function. Deleting everything non-ASCII after
NFD keeps, for each input character, only the ASCII characters of its own
decomposition (canonical reordering moves combining marks only, and those are
deleted). Each non-ASCII character that leaves any ASCII leaves exactly one, so
the whole rule is a `translate` with a table generated from `unicodedata`,
followed by a regex delete. Everything runs inside the JVM.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters removed at both ends of a cluster key: U+0000 to U+0020.
_OUTER_CHARS = "".join(chr(c) for c in range(0x00, 0x21))


@functools.lru_cache(maxsize=1)
def ascii_fold_table() -> tuple[str, str]:
    """(from, to) strings for `translate`: every non-ASCII character whose NFD
    keeps an ASCII character, mapped to that character."""
    src, dst = [], []
    for cp in range(0x80, 0x110000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        kept = "".join(c for c in decomposed if ord(c) < 0x80)
        if kept:
            if len(kept) != 1:
                raise ValueError(f"U+{cp:04X} keeps {len(kept)} ASCII characters")
            src.append(ch)
            dst.append(kept)
    return "".join(src), "".join(dst)


def normalize_term_py(term: str | None) -> str | None:
    """Plain-Python statement of the cluster key, for tests and small checks."""
    if term is None:
        return None
    decomposed = unicodedata.normalize("NFD", term)
    ascii_only = "".join(c for c in decomposed if ord(c) < 0x80)
    return ascii_only.lower().strip(_OUTER_CHARS)


def normalize_term(col: Column | str) -> Column:
    """Cluster key of a term column; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    src, dst = ascii_fold_table()
    folded = F.translate(c, src, dst)
    ascii_only = F.regexp_replace(folded, r"[^\x00-\x7F]", "")
    return F.btrim(F.lower(ascii_only), F.lit(_OUTER_CHARS))


def file_stem(path: Column | str) -> Column:
    """File name of a path (text after the last '/') without its last extension.

    'a/skill.avro' gives 'skill', 'job title.v2.avro' gives 'job title.v2', a name
    without '.' is kept whole, 'location.avro.bak.avro' gives 'location.avro.bak'.
    """
    p = F.col(path) if isinstance(path, str) else path
    name = F.regexp_extract(p, r"([^/]*)\z", 1)
    return F.regexp_replace(name, r"\.[^.]*\z", "")


def file_stem_py(path: str) -> str:
    name = path.rsplit("/", 1)[-1]
    return name.rsplit(".", 1)[0] if "." in name else name


def map_string(df: DataFrame, src: str, out: str, fn: Callable[[Column], Column]) -> DataFrame:
    """Append column `out` = fn(`src`) for a Column -> Column function.

    Built-in column functions stay in whole-stage code generation; wrap a Python
    function of one text by `text_function` first.
    """
    return df.withColumn(out, fn(F.col(src)))


def text_function(fn: Callable[[str], str | None]) -> Callable[[Column], Column]:
    """A Python function of one text as a column function; null stays null."""

    def of_batch(texts: pd.Series) -> pd.Series:
        return texts.map(fn, na_action="ignore")

    return F.pandas_udf(of_batch, "string")


def words_only(col: Column) -> Column:
    """The cluster key with every run of characters other than letters, digits,
    '+' and '#' as one space: 'node.js' and 'Node JS' become equal, 'c' and 'c++' don't."""
    return F.btrim(F.regexp_replace(normalize_term(col), "[^a-z0-9+#]+", " "))
