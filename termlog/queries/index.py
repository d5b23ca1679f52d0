"""Search-index queries: merge a fresh dictionary and audit the loaded index."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from termlog.operators import index as I
from termlog.plans.dictionary import merge_into_index
from termlog.queries.common import scratch_dir, table
from termlog.queries.sqlparts import COUNTS, PREFERRED, TAGGED, norm
from termlog.queries.terms import search_bulk_lines, term_dictionary
from termlog.session import cut_lineage
from termlog.sinks.files import read_bulk_records, write_ndjson_pairs
from termlog.sinks.versions import replace_table

# Run time of the example merge.
EXAMPLE_RUN_TIME = dt.datetime(2026, 12, 2, 0, 0, 0, tzinfo=dt.timezone.utc)


def index_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "index_docs")


def term_index_upsert(spark: SparkSession, tables_dir: str, run_time=EXAMPLE_RUN_TIME) -> DataFrame:
    """The search index after the fresh dictionary was merged into a copy of it, in place."""
    root = scratch_dir(spark, "search-index")
    replace_table(index_docs(spark, tables_dir), root)
    return merge_into_index(term_dictionary(spark, tables_dir), root, run_time)


def preferred_spelling_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters whose fresh preferred spelling differs from the index's."""
    return I.preferred_changes(index_docs(spark, tables_dir), term_dictionary(spark, tables_dir))


def index_duplicate_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings held by several index documents, with the one to keep."""
    return I.duplicate_docs(index_docs(spark, tables_dir))


INDEX_DUPLICATE_DOCS_SQL = """
SELECT type, origin, count(*) AS docs,
       arg_min(doc_id, (-epoch_us(loaded_at), doc_id)) AS keep_doc_id,
       (count(DISTINCT preferred) > 1 OR count(DISTINCT normalized) > 1) AS conflicting
FROM index_docs GROUP BY type, origin HAVING count(*) >= 2
"""


def index_stale_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index documents whose spelling no longer occurs in any term file."""
    return I.stale_docs(index_docs(spark, tables_dir), term_dictionary(spark, tables_dir))


INDEX_STALE_DOCS_SQL = f"""
WITH {TAGGED}, {COUNTS}
SELECT d.doc_id, d.type, d.origin, d.loaded_at FROM index_docs d
WHERE NOT EXISTS (SELECT 1 FROM counts c WHERE c.type = d.type AND c.term = d.origin)
"""


def index_normalizer_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index documents whose stored cluster key differs from the current rule."""
    return I.normalizer_drift(index_docs(spark, tables_dir))


INDEX_NORMALIZER_DRIFT_SQL = f"""
SELECT doc_id, origin, normalized AS stored, {norm('origin')} AS expected
FROM index_docs WHERE normalized IS DISTINCT FROM {norm('origin')}
"""

PREFERRED_SPELLING_CHANGES_SQL = f"""
WITH {TAGGED}, {COUNTS}, {PREFERRED},
old AS (
  SELECT type, {norm('origin')} AS normalized,
         arg_min(origin, (-epoch_us(loaded_at), doc_id)) AS old_preferred
  FROM index_docs WHERE preferred GROUP BY ALL
)
SELECT r.type, r.normalized, r.term AS new_preferred, o.old_preferred
FROM ranked r LEFT JOIN old o ON r.type = o.type AND r.normalized = o.normalized
WHERE r.rn = 1 AND (o.old_preferred IS NULL OR o.old_preferred <> r.term)
"""


def index_delta_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The changes that bring the index up to date, written as bulk-load files."""
    changed = cut_lineage(I.changes(index_docs(spark, tables_dir), term_dictionary(spark, tables_dir)))
    write_ndjson_pairs(I.change_lines(changed), scratch_dir(spark, "index-changes"))
    return changed


INDEX_DELTA_LOAD_SQL = f"""
WITH {TAGGED}, {COUNTS}, {PREFERRED},
dict AS (SELECT type, term AS origin, rn = 1 AS preferred, normalized FROM ranked),
docs AS (
  SELECT *, row_number() OVER (PARTITION BY type, origin ORDER BY loaded_at DESC, doc_id) AS place FROM index_docs
)
SELECT CASE WHEN d.doc_id IS NULL THEN 'create' WHEN d.place = 1 THEN 'update' ELSE 'delete' END AS action,
       d.doc_id, t.type, t.origin,
       CASE WHEN d.place > 1 THEN NULL ELSE t.preferred END AS preferred,
       CASE WHEN d.place > 1 THEN NULL ELSE t.normalized END AS normalized
FROM dict t LEFT JOIN docs d ON d.type = t.type AND d.origin = t.origin
WHERE d.doc_id IS NULL OR d.place > 1 OR d.preferred <> t.preferred OR d.normalized <> t.normalized
"""


def index_bulk_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dictionary's bulk-load files read back and compared with the dictionary."""
    path = scratch_dir(spark, "bulk-files")
    write_ndjson_pairs(search_bulk_lines(spark, tables_dir), path)
    documents, _ = I.parse_bulk_records(read_bulk_records(spark, path))
    return I.compare_with_dictionary(documents, term_dictionary(spark, tables_dir))
