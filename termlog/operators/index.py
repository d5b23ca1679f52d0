"""The search index of term documents: bulk export, merge, and audits.

An index document is (doc_id, preferred, origin, type, normalized, loaded_at).
Document ids of new documents derive from (type, origin), so reloading the
same dictionary yields the same ids. Choices among duplicate documents are
aggregates (min over an ordering struct), never per-key sorts, so a spelling
loaded many times stays a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlog.functions.logtypes import CORRUPT_FIELD, JSON_OPTIONS
from termlog.functions.text import normalize_term

INDEX_NAME = "criteria"
DOC_TYPE = "main"
FIELD_TYPES = {"preferred": "boolean", "origin": "string", "type": "string", "normalized": "string"}
INDEX_COLUMNS = ["doc_id", "preferred", "origin", "type", "normalized", "loaded_at"]


def stable_doc_id(type_col: str = "type", origin_col: str = "origin") -> Column:
    """Document id from (type, origin): SHA-256 of an unambiguous JSON encoding,
    hex, first 40 characters. Equal pairs always give equal ids."""
    key = F.to_json(F.array(F.col(type_col), F.col(origin_col)))
    return F.substring(F.sha2(key, 256), 1, 40)


def bulk_lines(dictionary: DataFrame, index: str = INDEX_NAME, doc_type: str = DOC_TYPE) -> DataFrame:
    """(doc_id, action, source, type, origin) per dictionary row: the action and
    source lines of a bulk load."""
    doc_id = stable_doc_id()
    action = F.to_json(
        F.struct(F.struct(F.lit(index).alias("_index"), F.lit(doc_type).alias("_type"), doc_id.alias("_id")).alias("index"))
    )
    source = F.to_json(F.struct("preferred", "origin", "type", "normalized"), {"ignoreNullFields": "false"})
    return dictionary.select(doc_id.alias("doc_id"), action.alias("action"), source.alias("source"), "type", "origin")


def index_mapping(doc_type: str = DOC_TYPE) -> dict:
    """The index's field declarations: every field matches whole values exactly."""
    fields = {name: {"type": kind, "index": "not_analyzed"} for name, kind in FIELD_TYPES.items()}
    return {"mappings": {doc_type: {"properties": fields}}}


def mapping_values(dictionary: DataFrame) -> DataFrame:
    """Each declared field with its number of distinct values and its longest value in bytes."""
    measures = [F.count_distinct(name).alias(f"{name}_values") for name in FIELD_TYPES]
    texts = [name for name, kind in FIELD_TYPES.items() if kind == "string"]
    longest = [F.max(F.octet_length(name)).cast("long").alias(f"{name}_bytes") for name in texts]
    rows = [
        F.struct(
            F.lit(name).alias("field"), F.lit(field["type"]).alias("field_type"), F.lit(field["index"]).alias("index"),
            F.col(f"{name}_values").alias("distinct_values"),
            (F.col(f"{name}_bytes") if name in texts else F.lit(None).cast("long")).alias("longest_bytes"),
        )
        for name, field in index_mapping()["mappings"][DOC_TYPE]["properties"].items()
    ]
    return dictionary.agg(*measures, *longest).select(F.inline(F.array(*rows)))


def _latest_doc():
    """Ordering struct whose minimum is the latest loaded_at, then the smallest doc_id."""
    return F.struct((-F.unix_micros("loaded_at")).alias("neg_loaded"), F.col("doc_id").alias("doc_id"))


def duplicate_docs(index: DataFrame) -> DataFrame:
    agg = index.groupBy("type", "origin").agg(
        F.count(F.lit(1)).alias("docs"),
        F.min(_latest_doc()).alias("keep"),
        (
            (F.min("preferred") != F.max("preferred")) | (F.min("normalized") != F.max("normalized"))
        ).alias("conflicting"),
    )
    return agg.where(F.col("docs") >= 2).select(
        "type", "origin", "docs", F.col("keep.doc_id").alias("keep_doc_id"), "conflicting"
    )


def stale_docs(index: DataFrame, dictionary: DataFrame) -> DataFrame:
    live = dictionary.select("type", "origin")
    return index.join(live, ["type", "origin"], "left_anti").select("doc_id", "type", "origin", "loaded_at")


def normalizer_drift(index: DataFrame) -> DataFrame:
    d = index.select("doc_id", "origin", F.col("normalized").alias("stored"), normalize_term("origin").alias("expected"))
    return d.where(~F.col("stored").eqNullSafe(F.col("expected")))


def preferred_changes(index: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Clusters whose fresh preferred spelling differs from the one the index marks."""
    old = (
        index.where("preferred")
        .select("type", normalize_term("origin").alias("normalized"), "origin", "doc_id", "loaded_at")
        .groupBy("type", "normalized")
        .agg(F.min(F.struct(_latest_doc().alias("o"), F.col("origin").alias("origin"))).alias("best"))
        .select("type", "normalized", F.col("best.origin").alias("old_preferred"))
    )
    new = dictionary.where("preferred").select("type", "normalized", F.col("origin").alias("new_preferred"))
    j = new.join(old, ["type", "normalized"], "left")
    return j.where(~F.col("new_preferred").eqNullSafe(F.col("old_preferred"))).select(
        "type", "normalized", "new_preferred", "old_preferred"
    )


def upsert(index: DataFrame, dictionary: DataFrame, run_time) -> DataFrame:
    """The index after merging a fresh dictionary at `run_time`.

    Each dictionary (type, origin) gets exactly one document carrying the
    dictionary's preferred and normalized and loaded_at = run_time; it keeps
    the doc_id of the latest existing document of that exact pair (ties: the
    smallest doc_id), else gets the stable id of the pair. Other documents of
    the pair are removed; documents of pairs not in the dictionary stay as they
    are. Both joins are on (type, origin), unique on the dictionary side.
    """
    keep = index.groupBy("type", "origin").agg(F.min(_latest_doc()).alias("keep")).select(
        "type", "origin", F.col("keep.doc_id").alias("keep_id")
    )
    ts = F.lit(run_time).cast("timestamp")
    merged = dictionary.join(keep, ["type", "origin"], "left").select(
        F.coalesce("keep_id", stable_doc_id()).alias("doc_id"),
        "preferred",
        "origin",
        "type",
        "normalized",
        ts.alias("loaded_at"),
    )
    untouched = index.join(dictionary.select("type", "origin"), ["type", "origin"], "left_anti").select(*INDEX_COLUMNS)
    return merged.unionByName(untouched)


def changes(index: DataFrame, dictionary: DataFrame) -> DataFrame:
    """What turns the index into the merged one: (action, doc_id, type, origin, preferred, normalized).

    'create' a document for a spelling that has none, 'update' the one that stays if
    the dictionary differs from it, 'delete' its superseded duplicates. Documents that
    are right, and those of spellings outside the dictionary, give no row.
    """
    stays = index.groupBy("type", "origin").agg(
        F.min(F.struct(_latest_doc().alias("latest"), "preferred", "normalized")).alias("stays"), F.count(F.lit(1)).alias("docs")
    )
    pairs = dictionary.select("type", "origin", "preferred", "normalized").join(stays, ["type", "origin"], "left")
    old = F.col("stays")
    differs = ~(old["preferred"].eqNullSafe(F.col("preferred")) & old["normalized"].eqNullSafe(F.col("normalized")))
    written = pairs.where(old.isNull() | differs).select(
        F.when(old.isNull(), "create").otherwise("update").alias("action"), old["latest"]["doc_id"].alias("doc_id"),
        "type", "origin", "preferred", "normalized",
    )
    several = pairs.where("docs > 1").select("type", "origin", old["latest"]["doc_id"].alias("stays_id"))
    superseded = index.join(several, ["type", "origin"]).where(F.col("doc_id") != F.col("stays_id")).select(
        F.lit("delete").alias("action"), "doc_id", "type", "origin",
        F.lit(None).cast("boolean").alias("preferred"), F.lit(None).cast("string").alias("normalized"),
    )
    return written.unionByName(superseded)


def change_lines(changed: DataFrame, index: str = INDEX_NAME, doc_type: str = DOC_TYPE) -> DataFrame:
    """(action, source): the bulk-load lines of `changes`. Created documents get their
    stable id; deleting takes no source line."""
    doc_id = F.coalesce("doc_id", stable_doc_id())
    target = F.to_json(F.struct(F.lit(index).alias("_index"), F.lit(doc_type).alias("_type"), doc_id.alias("_id")))
    document = F.to_json(F.struct("preferred", "origin", "type", "normalized"))
    source = F.when(F.col("action") == "create", document).when(F.col("action") == "update", F.concat(F.lit('{"doc":'), document, F.lit("}")))
    return changed.select(F.concat(F.lit('{"'), "action", F.lit('":'), target, F.lit("}")).alias("action"), source.alias("source"))


def apply_changes(index: DataFrame, changed: DataFrame, run_time) -> DataFrame:
    """The index once `changes` are loaded at `run_time`."""
    written = changed.where("action != 'delete'").select(
        F.coalesce("doc_id", stable_doc_id()).alias("doc_id"), "preferred", "origin", "type", "normalized",
        F.lit(run_time).cast("timestamp").alias("loaded_at"),
    )
    same = index.join(changed.select("doc_id"), "doc_id", "left_anti").select(*INDEX_COLUMNS)
    return same.unionByName(written)


def parse_bulk_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents (doc_id, preferred, origin, type, normalized) of bulk-load records, and
    the damaged lines (line, problem).

    A record is an action line and all lines up to the next one, as `read_bulk_records`
    gives them. Problems: 'bad_action' and 'bad_source' for lines that don't parse,
    'no_partner' for an action without a source line and for further lines.
    """
    bad = f"{CORRUPT_FIELD} string"
    lines = F.filter(F.slice(F.col("lines"), 2, 1 << 30), lambda line: line != "")
    parts = records.select(F.get("lines", 0).alias("action"), lines.alias("rest")).withColumn("source", F.get("rest", 0))
    parsed = parts.select(
        "action", "source", "rest",
        F.from_json("action", f"index struct<_index string, _type string, _id string>, {bad}", JSON_OPTIONS).alias("a"),
        F.from_json("source", f"preferred boolean, origin string, type string, normalized string, {bad}", JSON_OPTIONS).alias("s"),
    )
    action_ok = F.coalesce(F.col("a")[CORRUPT_FIELD].isNull() & F.col("a.index._id").isNotNull(), F.lit(False))
    source_ok = F.coalesce(F.col("s")[CORRUPT_FIELD].isNull() & F.col("s.origin").isNotNull() & F.col("s.type").isNotNull(), F.lit(False))
    documents = parsed.where(action_ok & source_ok).select(
        F.col("a.index._id").alias("doc_id"), "s.preferred", "s.origin", "s.type", "s.normalized"
    )

    def problem(line, name: str, when):
        return F.when(when, F.struct(line.alias("line"), F.lit(name).alias("problem")))

    found = F.array(
        problem(F.col("action"), "bad_action", (F.col("action") != "") & ~action_ok),
        problem(F.col("action"), "no_partner", action_ok & F.col("source").isNull()),
        problem(F.col("source"), "bad_source", F.col("source").isNotNull() & ~source_ok),
        problem(F.col("source"), "no_partner", source_ok & ~action_ok),
    )
    further = F.transform(F.slice("rest", 2, 1 << 30), lambda line: F.struct(line.alias("line"), F.lit("no_partner").alias("problem")))
    damaged = parsed.select(F.inline(F.concat(F.array_compact(found), F.coalesce(further, F.array_compact(F.slice(found, 1, 0))))))
    return documents, damaged


def compare_with_dictionary(documents: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Each (type, origin) of either side with its document and status: missing, extra,
    repeated, different or ok (the first that applies)."""
    loaded = documents.groupBy("type", "origin").agg(
        F.min(F.struct("doc_id", "preferred", "normalized")).alias("doc"), F.count(F.lit(1)).alias("documents")
    )
    wanted = dictionary.select("type", "origin", F.struct("preferred", "normalized").alias("wanted"))
    both = loaded.join(wanted, ["type", "origin"], "full")
    same = F.struct("doc.preferred", "doc.normalized").eqNullSafe(F.col("wanted"))
    status = (
        F.when(F.col("documents").isNull(), "missing").when(F.col("wanted").isNull(), "extra")
        .when(F.col("documents") > 1, "repeated").when(~same, "different").otherwise("ok")
    )
    return both.select(
        "type", "origin", "doc.doc_id", "doc.preferred", "doc.normalized",
        F.coalesce("documents", F.lit(0)).cast("bigint").alias("documents"), status.alias("status"),
    )
