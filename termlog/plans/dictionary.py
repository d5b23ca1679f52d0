"""The dictionary job: term files to search documents.

read each Avro term file with its embedded schema, tagged by file name
  --> union (no shuffle) --> count per (type, term) (partial + final aggregate)
  --> normalise the distinct spellings --> preferred spelling per cluster
      (aggregate) joined back on (type, term) --> bulk-load lines.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from termlog.operators.index import bulk_lines, index_mapping, upsert
from termlog.operators.terms import term_dictionary, term_dictionary_first_to_top, variant_counts
from termlog.sinks.files import write_ndjson_pairs, write_text_file
from termlog.sinks.versions import read_table, replace_table
from termlog.sources.terms import read_tagged


def build_term_index(spark: SparkSession, paths, output: str, rule: str = "most_records") -> int:
    """Write one search document per distinct spelling of the term files at
    `paths` as bulk-load files under `output`; return the document count.

    rule='most_records' prefers the most frequent spelling, ties to the
    smallest in byte order; rule='first_to_top' breaks ties by the spelling
    that reached the top count first in record order (file path, then id).
    Document ids derive from (type, origin), so reruns overwrite instead of
    duplicating when the files are loaded into the index. `_mapping.json` beside
    them declares the index's fields; Spark skips it when it reads the folder.
    """
    tagged = read_tagged(spark, paths)
    if rule == "most_records":
        dictionary = term_dictionary(variant_counts(tagged))
    elif rule == "first_to_top":
        dictionary = term_dictionary_first_to_top(tagged)
    else:
        raise ValueError(f"unknown rule {rule!r}")
    lines = bulk_lines(dictionary)
    write_ndjson_pairs(lines, output)
    write_text_file(spark, f"{output.rstrip('/')}/_mapping.json", json.dumps(index_mapping(), indent=2))
    return spark.read.text(output).count() // 2


def merge_into_index(dictionary: DataFrame, index_root: str, run_time) -> DataFrame:
    """Merge a fresh dictionary into the index table at `index_root`; returns the new index.

    The merged documents take the old ones' place at once. A run that stops before
    leaves the old index; running it again gives the same documents.
    """
    spark = dictionary.sparkSession
    replace_table(upsert(read_table(spark, index_root), dictionary, run_time), index_root)
    return read_table(spark, index_root)
