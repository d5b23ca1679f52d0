"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, tables folder) and works on all documents that the
stage before it kept. `run` writes each stage's result under the shared checkpoint
folder and reads it back as the next one's documents.

Documents are known by doc_id: rows that share an id stay or go together, and rows
without an id always stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlog.llm.common import stored
from termlog.llm.exact_dedup import exact_duplicates
from termlog.llm.mixing import mix_sources
from termlog.llm.packing import pack_documents
from termlog.llm.pairwise_quality import pairwise_quality
from termlog.llm.queries import held_out
from termlog.llm.simhash import near_duplicates


def without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The rows of `docs` whose doc_id is not among those of `gone`.

    The ids grow with the documents, so they are never broadcast; texts stream past
    a hash table of ids instead of being sorted.
    """
    ids = stored(gone.select("doc_id").distinct(), "dropped").hint("shuffle_hash")
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out())
    return without(docs, pairwise_quality(docs, labels).where("predicted = 0"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of equal texts keep the document with the smallest id; of repeated rows keep one."""
    found = stored(exact_duplicates(docs), "exact-copies")
    # stored, so that Spark sees how few they are and leaves the texts in place
    twice = stored(found.where("kept and n_rows > 1").select("doc_id"), "repeated-rows")
    once = docs.join(twice, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    return without(docs, found.where("not kept").select("doc_id").union(twice)).unionByName(once)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicates keep the document with the smallest id."""
    groups = near_duplicates(docs, shingle_words=3, max_bits=2)
    return without(docs, groups.where(F.col("doc_id") != F.col("component_id")))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of small sources until the sources have their weights; none is left out."""
    return mix_sources(docs, min_evenness=0.9, max_passes=4.0).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the tokens of every row in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
