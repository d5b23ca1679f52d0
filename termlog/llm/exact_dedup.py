"""Exact de-duplication by progressive refinement, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlog.llm.common import BLANKS, same_key_digest, stored


def normalised(text: Column) -> Column:
    """The text with each run of blanks as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ")


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    prefix_chars: int = 256,
    digest_all: bool = False,
) -> DataFrame:
    """One row per document: id, keep_id, group_size, kept, text_sha256, n_rows.

    Texts are equal when they are identical after normalising blanks. Groups are
    refined in three steps: by length, by a hash of the first `prefix_chars`
    characters, and by the SHA-256 of the whole text, which is computed only for
    texts whose length and prefix occur more than once. `text_sha256` is null for
    the others unless `digest_all` asks for every text's digest.

    Of equal texts the smallest id stays. A null text counts as empty. A row that
    repeats another's id and text is the same document and appears once. Rows
    with a null id form one document per text, which stays only if no equal text
    has an id. `n_rows` counts the rows of a compared document, and is 1 for others.
    No rows give no rows.
    """
    texts = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("body")).select(
        "id", "body", F.length("body").alias("length"), F.xxhash64(F.left("body", F.lit(prefix_chars))).alias("prefix")
    )
    sizes = stored(texts.select("length", "prefix"), "text-sizes")
    lengths = stored(sizes.groupBy("length").count().where("count > 1").select("length"), "text-lengths")
    prefixes = (
        sizes.join(lengths, "length", "left_semi")
        .groupBy("length", "prefix").count().where("count > 1")
        .select("length", "prefix", F.lit(True).alias("again"))
    )
    prefixes = stored(prefixes, "text-prefixes")
    compared = texts.join(prefixes, ["length", "prefix"], "left").withColumn("again", F.col("again").isNotNull())
    wanted = F.lit(True) if digest_all else F.col("again")
    found = stored(
        compared.select("id", "again", F.when(wanted, F.sha2("body", 256)).alias("text_sha256")), "text-digests"
    )

    alone = found.where(~F.col("again")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256", F.lit(1).cast("long").alias("n_rows"),
    )
    documents = found.where("again").groupBy("id", "text_sha256").agg(F.count("*").alias("n_rows"))
    groups = documents.groupBy("text_sha256", same_key_digest("text_sha256")).agg(
        F.min("id").alias("keep_id"), F.count("*").alias("group_size")
    )
    shared = documents.join(groups, "text_sha256").select(
        "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256", "n_rows"
    )
    return alone.unionByName(shared).withColumnRenamed("id", id_col)
