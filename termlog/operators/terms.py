"""Term clustering and the canonical dictionary.

Spellings are counted first (a partial + final hash aggregate on (type, term),
so a very common term is one row per map task before the shuffle), and only
the distinct spellings are normalised. Per-cluster choices are aggregates, not
window sorts: one cluster can hold a large share of all spellings (every
non-Latin term of a type lands in the '' cluster), and an aggregate keeps that
cluster spread over the map tasks instead of sorting it in one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termlog.functions.keys import parse_decimal_long
from termlog.functions.text import map_string, normalize_term

DICTIONARY_COLUMNS = ["preferred", "origin", "type", "normalized"]


def variant_counts(tagged: DataFrame) -> DataFrame:
    """(type, normalized, term, records): records per exact spelling and type.

    Null terms are dropped; repeated records count each time.
    """
    counts = (
        tagged.where(F.col("term").isNotNull())
        .groupBy("type", "term")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    return counts.select("type", normalize_term("term").alias("normalized"), "term", "records")


def _best(records: str = "records", term: str = "term"):
    """Ordering struct whose minimum is the preferred spelling: most records,
    then the smallest spelling in binary (UTF-8 byte) order."""
    return F.struct((-F.col(records)).alias("neg_records"), F.col(term).alias("term"))


def cluster_summary(counts: DataFrame) -> DataFrame:
    """One row per (type, normalized): preferred spelling, its records, all
    records of the cluster, and the number of distinct spellings."""
    agg = counts.groupBy("type", "normalized").agg(
        F.min(_best()).alias("best"),
        F.sum("records").alias("records"),
        F.count(F.lit(1)).alias("spellings"),
    )
    return agg.select(
        "type",
        "normalized",
        F.col("best.term").alias("preferred"),
        (-F.col("best.neg_records")).alias("preferred_records"),
        "records",
        "spellings",
    )


def term_dictionary(counts: DataFrame) -> DataFrame:
    """One row per distinct (type, term): (preferred, origin, type, normalized).

    Exactly one origin per cluster is preferred. The flag is joined back on
    (type, term, records), unique on both sides, so no cluster is hot in the
    join; matching the count as well keeps both sides on the same aggregate,
    so Spark computes the spelling counts once and reuses their shuffle.
    """
    pref = cluster_summary(counts).select(
        "type",
        F.col("preferred").alias("term"),
        F.col("preferred_records").alias("records"),
        F.lit(True).alias("is_preferred"),
    )
    joined = counts.join(pref, ["type", "term", "records"], "left")
    return joined.select(
        F.coalesce(F.col("is_preferred"), F.lit(False)).alias("preferred"),
        F.col("term").alias("origin"),
        "type",
        "normalized",
    )


def record_position(source_path: str = "source_path", id_col: str = "id"):
    """Order of a record in the term files: by path (binary), then id read as an
    integer, non-numeric ids last and then by text."""
    idc = F.col(id_col)
    num = F.when(idc.rlike(r"^[0-9]+\z"), idc.try_cast("decimal(38,0)"))
    return F.struct(
        F.col(source_path).alias("path"),
        num.isNull().alias("non_numeric"),
        num.alias("num"),
        idc.alias("id"),
    )


def preferred_first_to_top(tagged: DataFrame) -> DataFrame:
    """Preferred spelling under the 'first to reach the top count' rule.

    Among a cluster's most frequent spellings, the one whose last record comes
    earliest in record order wins (then the smaller spelling). Equivalent to
    streaming the records in order and keeping the first spelling that reaches
    the final top count, and computed with aggregates only.
    """
    per_term = (
        tagged.where(F.col("term").isNotNull())
        .groupBy("type", "term")
        .agg(F.count(F.lit(1)).alias("records"), F.max(record_position()).alias("last_pos"))
        .withColumn("normalized", normalize_term("term"))
    )
    best = per_term.groupBy("type", "normalized").agg(
        F.min(
            F.struct(
                (-F.col("records")).alias("neg_records"),
                F.col("last_pos").alias("last_pos"),
                F.col("term").alias("term"),
            )
        ).alias("best")
    )
    return best.select(
        "type",
        "normalized",
        F.col("best.term").alias("preferred"),
        (-F.col("best.neg_records")).alias("preferred_records"),
    )


def term_dictionary_first_to_top(tagged: DataFrame) -> DataFrame:
    """The dictionary with preferred flags under the first-to-reach-the-top-count
    rule (see `preferred_first_to_top`); rows as in `term_dictionary`."""
    counts = variant_counts(tagged)
    pref = preferred_first_to_top(tagged).select(
        "type",
        F.col("preferred").alias("term"),
        F.col("preferred_records").alias("records"),
        F.lit(True).alias("is_preferred"),
    )
    joined = counts.join(pref, ["type", "term", "records"], "left")
    return joined.select(
        F.coalesce(F.col("is_preferred"), F.lit(False)).alias("preferred"),
        F.col("term").alias("origin"),
        "type",
        "normalized",
    )


def tie_clusters(counts: DataFrame) -> DataFrame:
    """Clusters whose top count is shared by two or more spellings, with the
    tied spellings sorted in binary order."""
    top = counts.groupBy("type", "normalized").agg(F.max("records").alias("top_records"))
    tied = counts.join(top, ["type", "normalized"]).where(F.col("records") == F.col("top_records"))
    out = tied.groupBy("type", "normalized", "top_records").agg(
        F.sort_array(F.collect_list("term")).alias("tied")
    )
    return out.where(F.size("tied") >= 2).select("type", "normalized", "top_records", "tied")


def cross_type_terms(counts: DataFrame) -> DataFrame:
    """Non-empty normalized values found under two or more types."""
    per_type = (
        counts.where(F.col("normalized") != "")
        .groupBy("normalized", "type")
        .agg(F.sum("records").alias("records"))
    )
    out = per_type.groupBy("normalized").agg(
        F.sort_array(F.collect_list("type")).alias("types"),
        F.sum("records").alias("records"),
    )
    return out.where(F.size("types") >= 2)


def empty_normalized_terms(counts: DataFrame) -> DataFrame:
    """Per type, the records and spellings that normalize to '' and the
    spelling preferred in that cluster."""
    empty = counts.where(F.col("normalized") == "")
    return cluster_summary(empty).select(
        "type", "records", "spellings", "preferred"
    )


def term_type_summary(tagged: DataFrame) -> DataFrame:
    """Per type: files, records, null terms, distinct spellings and clusters."""
    per_file = (
        tagged.groupBy("type", "source_path")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("term").isNull(), 1)).alias("null_terms"),
        )
        .groupBy("type")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("records").alias("records"),
            F.sum("null_terms").alias("null_terms"),
        )
    )
    per_spelling = variant_counts(tagged).groupBy("type").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.count_distinct("normalized").alias("clusters"),
    )
    out = per_file.join(per_spelling, "type", "left")
    return out.select(
        "type",
        "files",
        "records",
        "null_terms",
        F.coalesce("spellings", F.lit(0)).alias("spellings"),
        F.coalesce("clusters", F.lit(0)).alias("clusters"),
    )


def term_file_audit(tagged: DataFrame) -> DataFrame:
    """Per term file: records, repeated records, ids with conflicting terms,
    null terms, the greatest id and ids that are not integers >= 1."""
    pairs = tagged.groupBy("source_path", "type", "id", "term").agg(F.count(F.lit(1)).alias("n"))
    per_id = pairs.groupBy("source_path", "type", "id").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_terms"),
        F.sum(F.when(F.col("term").isNull(), F.col("n")).otherwise(0)).alias("null_rows"),
    )
    idnum = parse_decimal_long("id")
    per_file = per_id.groupBy("source_path", "type").agg(
        F.sum("rows").alias("records"),
        (F.sum("rows") - F.sum("distinct_terms")).alias("repeated"),
        F.count(F.when(F.col("distinct_terms") >= 2, 1)).alias("conflicting_ids"),
        F.sum("null_rows").alias("null_terms"),
        F.max(idnum).alias("max_id"),
        F.count(F.when(idnum.isNull() | (idnum < 1), 1)).alias("bad_ids"),
    )
    return per_file.select(
        "source_path", "type", "records", "repeated", "conflicting_ids", "null_terms", "max_id", "bad_ids"
    )


def canonical_records(tagged: DataFrame) -> DataFrame:
    """Every record with its cluster's preferred spelling as `canonical`.

    The cluster of the empty key joins unrelated terms, so its terms keep their own
    spelling. Records meet spellings, not clusters, in a join of its own shuffle, so
    adaptive execution can split the records of a very common term.
    """
    counts = variant_counts(tagged).where(F.col("normalized") != "")
    preferred = cluster_summary(counts).select("type", "normalized", "preferred")
    spellings = counts.join(preferred, ["type", "normalized"]).select("type", "term", "preferred")
    canonical = F.coalesce("preferred", "term")
    return tagged.join(spellings, ["type", "term"], "left").select(
        "source_path", "id", "term", "type", canonical.alias("canonical"),
        F.coalesce(canonical != F.col("term"), F.lit(False)).alias("changed"),
    )


def normalizer_impact(counts: DataFrame, normalizer: Callable[[Column], Column]) -> DataFrame:
    """What another cluster key would change, one row per (type, normalized, candidate).

    Several candidates of one current cluster mean that it splits, several current
    clusters of one candidate that they merge. A null from `normalizer` is a key of
    its own.
    """
    groups = map_string(counts, "term", "candidate", normalizer).groupBy("type", "normalized", "candidate").agg(
        F.sum("records").alias("records"), F.count(F.lit(1)).alias("spellings"), F.min(_best()).alias("best")
    )
    now = groups.groupBy("type", "normalized").agg(F.min("best").alias("now"))
    then = groups.groupBy("type", F.col("candidate").alias("key")).agg(F.min("best").alias("then"))
    same_cluster = (groups["type"] == then["type"]) & F.col("candidate").eqNullSafe(F.col("key"))
    return groups.join(then, same_cluster).drop(then["type"]).join(now, ["type", "normalized"]).select(
        "type", "normalized", "candidate", "records", "spellings",
        F.col("now.term").alias("preferred"), F.col("then.term").alias("candidate_preferred"),
        (F.col("now.term") != F.col("then.term")).alias("changed"),
    )


def preferred_drift(tagged: DataFrame, root: str) -> DataFrame:
    """Clusters whose preferred spelling differs from the one of the date before.

    A record's date is the folder right below `root` in its source_path, named
    yyyy-MM-dd; records elsewhere are left out. Each date stands for itself and is
    compared with the latest earlier one that has the cluster. `old_records` and
    `new_records` count the new spelling on both dates.
    """
    below = F.when(
        F.col("source_path").startswith(root.rstrip("/") + "/"), F.substring("source_path", len(root.rstrip("/")) + 2, 1 << 30)
    )
    dated = tagged.withColumn("date", F.regexp_extract(below, "^([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1))
    counts = (
        dated.where((F.col("date") != "") & F.col("term").isNotNull())
        .groupBy("date", "type", "term").agg(F.count(F.lit(1)).alias("records"))
        .select("date", "type", normalize_term("term").alias("normalized"), "term", "records")
    )
    best = counts.groupBy("date", "type", "normalized").agg(F.min(_best()).alias("best"))
    # a cluster has at most one row per date here
    dates = Window.partitionBy("type", "normalized").orderBy("date")
    changed = best.select(
        "type", "normalized", F.lag("date").over(dates).alias("from_date"), F.col("date").alias("to_date"),
        F.lag("best.term").over(dates).alias("old_preferred"), F.col("best.term").alias("new_preferred"),
        (-F.col("best.neg_records")).alias("new_records"),
    ).where("old_preferred != new_preferred")
    before = counts.select("type", F.col("date").alias("from_date"), F.col("term").alias("new_preferred"), F.col("records").alias("old_records"))
    return changed.join(before, ["type", "from_date", "new_preferred"], "left").select(
        "type", "normalized", "from_date", "to_date", "old_preferred", "new_preferred",
        F.coalesce("old_records", F.lit(0)).alias("old_records"), "new_records",
    )
