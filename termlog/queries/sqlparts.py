"""SQL fragments (DuckDB dialect) used by the SQL statements of the reports.

The SQL statements restate each result declaratively over the same tables,
registered as views under their names, so tests can compare both engines.
"""

from __future__ import annotations


def norm(expr: str) -> str:
    """Cluster key of a term: NFD with accents stripped, non-ASCII deleted,
    lower-cased, outer U+0000..U+0020 removed."""
    return (
        "regexp_replace(lower(regexp_replace(strip_accents("
        + expr
        + "), '[^\\x00-\\x7F]', '', 'g')), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    )


def stem(expr: str) -> str:
    """File name of a path without its last extension."""
    return f"regexp_replace(regexp_extract({expr}, '[^/]*$'), '\\.[^.]*$', '')"


TAGGED = f"""
tagged AS (
  SELECT id, term, {stem('source_path')} AS type, source_path FROM term_entries
)"""

COUNTS = f"""
counts AS (
  SELECT type, {norm('term')} AS normalized, term, count(*) AS records
  FROM tagged WHERE term IS NOT NULL GROUP BY type, term
)"""

PREFERRED = """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY type, normalized
                               ORDER BY records DESC, term ASC) AS rn
  FROM counts
)"""
