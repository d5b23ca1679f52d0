"""Term dictionary queries over the merged term table `term_entries`.

Each function takes (spark, tables_dir) and returns a DataFrame; the `*_SQL`
constants state the same results in DuckDB SQL over the same tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termlog.functions.text import normalize_term, words_only
from termlog.operators import terms as T
from termlog.operators.index import mapping_values
from termlog.queries.common import table
from termlog.queries.sqlparts import COUNTS, PREFERRED, TAGGED, norm, stem
from termlog.sources.terms import tag_entries


def tagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_entries(table(spark, tables_dir, "term_entries"))


def counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.variant_counts(tagged(spark, tables_dir))


def tagged_term_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All term records, each tagged with its type from the file name."""
    return tagged(spark, tables_dir).select("id", "term", "type", "source_path")


TAGGED_TERM_SOURCES_SQL = f"""
SELECT id, term, {stem('source_path')} AS type, source_path FROM term_entries
"""


def normalize_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster key of every distinct non-null term."""
    terms = table(spark, tables_dir, "term_entries").where(F.col("term").isNotNull())
    return terms.select("term").distinct().select("term", normalize_term("term").alias("normalized"))


NORMALIZE_TERMS_SQL = f"""
SELECT term, {norm('term')} AS normalized
FROM (SELECT DISTINCT term FROM term_entries WHERE term IS NOT NULL)
"""


def variant_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per exact spelling within its cluster."""
    return counts(spark, tables_dir)


VARIANT_COUNTS_SQL = f"""
WITH {TAGGED}, {COUNTS}
SELECT type, normalized, term, records FROM counts
"""


def preferred_variant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preferred spelling, its records, the cluster's records and spellings."""
    return T.cluster_summary(counts(spark, tables_dir))


PREFERRED_VARIANT_SQL = f"""
WITH {TAGGED}, {COUNTS}, {PREFERRED}
SELECT type, normalized,
       max(CASE WHEN rn = 1 THEN term END) AS preferred,
       max(CASE WHEN rn = 1 THEN records END) AS preferred_records,
       sum(records) AS records, count(*) AS spellings
FROM ranked GROUP BY type, normalized
"""


def term_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One search document per distinct spelling, most frequent per cluster preferred."""
    return T.term_dictionary(counts(spark, tables_dir))


TERM_DICTIONARY_SQL = f"""
WITH {TAGGED}, {COUNTS}, {PREFERRED}
SELECT rn = 1 AS preferred, term AS origin, type, normalized FROM ranked
"""


def preferred_variant_first_to_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preferred spelling under the first-to-reach-the-top-count tie rule."""
    return T.preferred_first_to_top(tagged(spark, tables_dir))


PREFERRED_VARIANT_FIRST_TO_TOP_SQL = f"""
WITH {TAGGED},
pos AS (
  SELECT type, term, source_path,
         CASE WHEN regexp_full_match(id, '[0-9]+') THEN 0 ELSE 1 END AS non_numeric,
         CASE WHEN regexp_full_match(id, '[0-9]+') THEN CAST(id AS DECIMAL(38,0)) END AS num,
         id
  FROM tagged WHERE term IS NOT NULL
),
per_term AS (
  SELECT type, term, {norm('term')} AS normalized, count(*) AS records,
         max((source_path, non_numeric, num, id)) AS last_pos
  FROM pos GROUP BY type, term
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY type, normalized
                               ORDER BY records DESC, last_pos ASC, term ASC) AS rn
  FROM per_term
)
SELECT type, normalized, term AS preferred, records AS preferred_records FROM ranked WHERE rn = 1
"""


def tie_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters whose top count is shared by several spellings."""
    return T.tie_clusters(counts(spark, tables_dir))


TIE_CLUSTERS_SQL = f"""
WITH {TAGGED}, {COUNTS},
top AS (SELECT type, normalized, max(records) AS top_records FROM counts GROUP BY ALL)
SELECT c.type, c.normalized, t.top_records, list_sort(list(c.term)) AS tied
FROM counts c JOIN top t ON c.type = t.type AND c.normalized = t.normalized
WHERE c.records = t.top_records
GROUP BY c.type, c.normalized, t.top_records
HAVING count(*) >= 2
"""


def cross_type_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty normalized terms found under two or more types."""
    return T.cross_type_terms(counts(spark, tables_dir))


CROSS_TYPE_TERMS_SQL = f"""
WITH {TAGGED}, {COUNTS}
SELECT normalized, list_sort(list(DISTINCT type)) AS types, sum(records) AS records
FROM counts WHERE normalized <> ''
GROUP BY normalized HAVING count(DISTINCT type) >= 2
"""


def empty_normalized_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per type, records and spellings that normalize to the empty string."""
    return T.empty_normalized_terms(counts(spark, tables_dir))


EMPTY_NORMALIZED_TERMS_SQL = f"""
WITH {TAGGED}, {COUNTS}, {PREFERRED}
SELECT type, sum(records) AS records, count(*) AS spellings,
       max(CASE WHEN rn = 1 THEN term END) AS preferred
FROM ranked WHERE normalized = '' GROUP BY type
"""


def term_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per type: files, records, null terms, spellings and clusters."""
    return T.term_type_summary(tagged(spark, tables_dir))


TERM_TYPE_SUMMARY_SQL = f"""
WITH {TAGGED}
SELECT type, count(DISTINCT source_path) AS files, count(*) AS records,
       count(*) FILTER (WHERE term IS NULL) AS null_terms,
       count(DISTINCT term) AS spellings,
       count(DISTINCT {norm('term')}) AS clusters
FROM tagged GROUP BY type
"""


def term_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation of each term file."""
    return T.term_file_audit(tagged(spark, tables_dir))


TERM_FILE_AUDIT_SQL = f"""
WITH {TAGGED},
pairs AS (SELECT source_path, type, id, term, count(*) AS n FROM tagged GROUP BY ALL),
per_id AS (
  SELECT source_path, type, id, sum(n) AS rows_, count(*) AS distinct_terms,
         sum(CASE WHEN term IS NULL THEN n ELSE 0 END) AS null_rows,
         CASE WHEN regexp_full_match(id, '[+-]?[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS idnum
  FROM pairs GROUP BY source_path, type, id
)
SELECT source_path, type, sum(rows_) AS records, sum(rows_) - sum(distinct_terms) AS repeated,
       count(*) FILTER (WHERE distinct_terms >= 2) AS conflicting_ids,
       sum(null_rows) AS null_terms, max(idnum) AS max_id,
       count(*) FILTER (WHERE idnum IS NULL OR idnum < 1) AS bad_ids
FROM per_id GROUP BY source_path, type
"""


def search_bulk_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk-load action and source lines of every dictionary document."""
    from termlog.operators.index import bulk_lines

    return bulk_lines(term_dictionary(spark, tables_dir))


def term_suggestions(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Autocomplete: the k largest clusters for each typed prefix of 1-3 characters."""
    from termlog.operators.http import top_k_per_group

    s = T.cluster_summary(counts(spark, tables_dir)).where(F.col("normalized") != "")
    prefixes = s.select(
        "type", "normalized", "preferred", "records",
        F.explode(
            F.filter(
                F.array(*[F.substring("normalized", 1, n) for n in (1, 2, 3)]),
                lambda p: F.length(p) > 0,
            )
        ).alias("prefix"),
    ).dropDuplicates(["type", "normalized", "prefix"])
    top = top_k_per_group(prefixes, ["type", "prefix"], [F.desc("records"), F.asc("normalized")], k)
    return top.select("type", "prefix", "rank", "normalized", "preferred", "records")


TERM_SUGGESTIONS_SQL = f"""
WITH {TAGGED}, {COUNTS}, {PREFERRED},
clusters AS (
  SELECT type, normalized, max(CASE WHEN rn = 1 THEN term END) AS preferred, sum(records) AS records
  FROM ranked WHERE normalized <> '' GROUP BY type, normalized
),
pfx AS (
  SELECT DISTINCT type, normalized, preferred, records, substr(normalized, 1, n) AS prefix
  FROM clusters, (VALUES (1), (2), (3)) v(n)
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY type, prefix ORDER BY records DESC, normalized ASC) AS rank
  FROM pfx
)
SELECT type, prefix, CAST(rank AS INTEGER) AS rank, normalized, preferred, records FROM r WHERE rank <= 5
"""


def typo_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster pairs of one type whose normalized values differ by one edit."""
    from termlog.operators.typos import typo_pairs as pairs

    return pairs(T.cluster_summary(counts(spark, tables_dir)))


def typo_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters chained by single edits, with a canonical member per component."""
    from termlog.operators.typos import typo_components as components

    return components(T.cluster_summary(counts(spark, tables_dir)))


def approx_top_terms(spark: SparkSession, tables_dir: str, k: int = 20, tracked: int = 8192) -> DataFrame:
    """About the twenty most frequent clusters per type, from Spark's frequent-items
    sketch of at most `tracked` clusters per type."""
    rows = tagged(spark, tables_dir).where(F.col("term").isNotNull()).select(
        "type", normalize_term("term").alias("normalized")
    )
    top = rows.groupBy("type").agg(F.expr(f"approx_top_k(normalized, {k}, {tracked})").alias("top"))
    return top.select("type", F.inline("top")).select("type", F.col("item").alias("normalized"), F.col("count").alias("records"))


def approx_distinct_spellings(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct spellings and clusters per type."""
    rows = tagged(spark, tables_dir).where(F.col("term").isNotNull())
    return rows.groupBy("type").agg(
        F.approx_count_distinct("term", rsd).alias("spellings"),
        F.approx_count_distinct(normalize_term("term"), rsd).alias("clusters"),
    )


def canonical_term_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every term record with its cluster's preferred spelling."""
    return T.canonical_records(tagged(spark, tables_dir))


CANONICAL_TERM_RECORDS_SQL = f"""
WITH {TAGGED}, {COUNTS}, {PREFERRED},
canonical AS (
  SELECT r.type, r.term, CASE WHEN r.normalized = '' THEN r.term ELSE p.term END AS canonical
  FROM ranked r JOIN ranked p ON r.type = p.type AND r.normalized = p.normalized AND p.rn = 1
)
SELECT t.source_path, t.id, t.term, t.type, c.canonical, coalesce(c.canonical <> t.term, false) AS changed
FROM tagged t LEFT JOIN canonical c ON t.type = c.type AND t.term = c.term
"""


def normalizer_change_impact(
    spark: SparkSession, tables_dir: str, normalizer: Callable[[Column], Column] = words_only
) -> DataFrame:
    """Clusters that another cluster key would merge or split, and the preferred spellings it would change."""
    return T.normalizer_impact(counts(spark, tables_dir), normalizer)


NORMALIZER_CHANGE_IMPACT_SQL = f"""
WITH {TAGGED}, {COUNTS},
tried AS (SELECT *, trim(regexp_replace(normalized, '[^a-z0-9+#]+', ' ', 'g')) AS candidate FROM counts),
chosen AS (
  SELECT *, first_value(term) OVER (PARTITION BY type, normalized ORDER BY records DESC, term) AS preferred,
         first_value(term) OVER (PARTITION BY type, candidate ORDER BY records DESC, term) AS candidate_preferred
  FROM tried
)
SELECT type, normalized, candidate, sum(records) AS records, count(*) AS spellings, preferred, candidate_preferred,
       preferred <> candidate_preferred AS changed
FROM chosen GROUP BY ALL
"""


def search_index_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The search index's exact-match fields and the values that each will hold."""
    return mapping_values(term_dictionary(spark, tables_dir))


SEARCH_INDEX_MAPPING_SQL = f"""
WITH dictionary AS ({TERM_DICTIONARY_SQL})
SELECT 'preferred' AS field, 'boolean' AS field_type, 'not_analyzed' AS index,
       count(DISTINCT preferred) AS distinct_values, NULL AS longest_bytes FROM dictionary
UNION ALL SELECT 'origin', 'string', 'not_analyzed', count(DISTINCT origin), max(strlen(origin)) FROM dictionary
UNION ALL SELECT 'type', 'string', 'not_analyzed', count(DISTINCT type), max(strlen(type)) FROM dictionary
UNION ALL SELECT 'normalized', 'string', 'not_analyzed', count(DISTINCT normalized), max(strlen(normalized)) FROM dictionary
"""


def term_source_drift(spark: SparkSession, tables_dir: str, root: str = "/data/terms") -> DataFrame:
    """Clusters whose preferred spelling changed from one date of term files to the next."""
    return T.preferred_drift(tagged(spark, tables_dir), root)


TERM_SOURCE_DRIFT_SQL = f"""
WITH {TAGGED},
counts AS (
  SELECT regexp_extract(source_path, '^/data/terms/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1) AS date,
         type, {norm('term')} AS normalized, term, count(*) AS records
  FROM tagged WHERE term IS NOT NULL GROUP BY ALL
),
best AS (
  SELECT date, type, normalized, arg_min(term, (-records, term)) AS term, max(records) AS records
  FROM counts WHERE date <> '' GROUP BY ALL
),
pairs AS (
  SELECT *, lag(date) OVER w AS from_date, lag(term) OVER w AS old_term FROM best
  WINDOW w AS (PARTITION BY type, normalized ORDER BY date)
)
SELECT p.type, p.normalized, p.from_date, p.date AS to_date, p.old_term AS old_preferred, p.term AS new_preferred,
       coalesce(c.records, 0) AS old_records, p.records AS new_records
FROM pairs p LEFT JOIN counts c ON c.date = p.from_date AND c.type = p.type AND c.term = p.term
WHERE p.old_term <> p.term
"""
