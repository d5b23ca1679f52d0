"""The text operators applied to whole tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlog.llm.exact_dedup import exact_duplicates
from termlog.llm.fill_in_middle import fill_in_middle, restore_texts
from termlog.llm.licences import find_licences
from termlog.llm.line_frequency import line_quality
from termlog.llm.mixing import mix_sources
from termlog.llm.packing import pack_documents
from termlog.llm.pairwise_quality import pairwise_quality
from termlog.llm.private_data import find_private_data
from termlog.llm.repeated_bytes import remove_repeated_bytes
from termlog.llm.repeated_windows import remove_repeated_windows
from termlog.llm.simhash import near_duplicates
from termlog.llm.token_alignment import align_tokenizers
from termlog.llm.url_rules import filter_urls

#: Sites to block or allow; the longest rule that fits a URL decides.
LISTED_SITES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def held_out():
    """A third of the documents, by a hash of the id, whose labels no model may see."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents to read how often and where, for sources mixed to 90 % of the greatest evenness."""
    mixed = mix_sources(documents(spark, tables_dir), min_evenness=0.9, max_passes=4.0)
    return mixed.select("doc_id", "source", "mix_weight", "mix_pass", "mix_position")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, up to two differing bits."""
    return near_duplicates(documents(spark, tables_dir), shingle_words=3, max_bits=2)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of equal texts, the copy that stays, and the text's SHA-256."""
    return exact_duplicates(documents(spark, tables_dir), digest_all=True)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learnt from labels outside the held-out third."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out())
    scores = pairwise_quality(documents(spark, tables_dir), labels)
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of up to 2048 tokens."""
    return pack_documents(documents(spark, tables_dir))


def line_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts, the verdict and a digest of the text without frequent lines; each source is a host."""
    rules = line_quality(documents(spark, tables_dir), host_col="source")
    return rules.withColumn("kept_sha256", F.sha2("kept_text", 256)).drop("kept_text")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path, the listed rule that fits and the verdict."""
    return filter_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), LISTED_SITES)


def private_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_private_data(documents(spark, tables_dir))


def without_repeated_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document earlier documents have too, in windows of 13 words, and a digest of the rest."""
    cut = remove_repeated_windows(documents(spark, tables_dir), window=13)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document occurs earlier, in strings of 100 bytes, and a digest of the rest."""
    cut = remove_repeated_bytes(documents(spark, tables_dir), window=100)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def licence_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names and how far they limit its use."""
    return find_licences(documents(spark, tables_dir))


def middles_to_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training: cuts, and digests of output and restored text."""
    moved = restore_texts(fill_in_middle(documents(spark, tables_dir)))
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"),
    )


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two public tokenizers' tokens correspond in every document, weighed by the whole corpus."""
    return align_tokenizers(documents(spark, tables_dir))
