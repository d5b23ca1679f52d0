"""Term files: Avro containers of (id, term) records, typed by their file name.

A term file's type is its file name without the last extension, so
`.../skill.avro` holds skills and `.../job title.v2.avro` job titles. Files of
equal type merge, whatever folder they sit in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlog.functions.text import file_stem, file_stem_py
from termlog.sources.cells import union_all

# Spark's built-in Avro source, addressed by class when the short name is not registered.
AVRO_FORMATS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """Read Avro containers with their embedded schema (any codec, any file name)."""
    last_error: Exception | None = None
    for fmt in AVRO_FORMATS:
        try:
            return (
                spark.read.format(fmt)
                .option("ignoreExtension", "true")
                .load(path)
            )
        except Exception as e:
            if "Failed to find data source" not in str(e) and "DATA_SOURCE_NOT_FOUND" not in str(e):
                raise
            last_error = e
    raise RuntimeError(f"no Avro reader available: {last_error}")


def check_term_paths(spark: SparkSession, paths) -> list[str]:
    """Reject null, missing and non-file paths before anything is read."""
    if paths is None:
        raise ValueError("term file paths must be given")
    paths = list(paths)
    if not paths:
        raise ValueError("at least one term file path is required")
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for p in paths:
        if p is None:
            raise ValueError("a term file path is null")
        hp = jvm.org.apache.hadoop.fs.Path(p)
        fs = hp.getFileSystem(conf)
        if not fs.exists(hp):
            raise ValueError(f"term file does not exist: {p}")
        if not fs.getFileStatus(hp).isFile():
            raise ValueError(f"term file is not a file: {p}")
    return paths


def read_tagged(spark: SparkSession, paths) -> DataFrame:
    """Merge term files into one bag of (id, term, type, source_path) records.

    Each file is read with its own embedded schema and tagged with its type;
    the union keeps repeated records and needs no shuffle.
    """
    paths = check_term_paths(spark, paths)
    parts = []
    for p in paths:
        df = read_avro(spark, p).select(
            F.col("id").cast("string").alias("id"),
            F.col("term").cast("string").alias("term"),
        )
        parts.append(df.withColumn("type", F.lit(file_stem_py(p))).withColumn("source_path", F.lit(p)))
    return union_all(parts)


def tag_entries(entries: DataFrame) -> DataFrame:
    """Term records already merged into one table (source_path, id, term) get
    their type from source_path."""
    # the type is never null, which lets the optimizer see that self-joins on
    # it need no extra null filters (and reuse one shuffle for both sides)
    return entries.select(
        "id", "term", F.coalesce(file_stem("source_path"), F.lit("")).alias("type"), "source_path"
    )
