"""File sinks: tab-separated archive lines in bare value folders, and NDJSON.

Spark's partitioned writer names folders `column=value`. The archive layout is
bare values (`syslog/1/2013/2013-04-12`), so the lines are written partitioned
into a staging folder of the same run and each file is then moved into place with
the Hadoop FileSystem API (metadata operations, run on the driver; the data itself
is written by the tasks).

A run becomes visible in two steps. Once all its lines are staged, one rename puts
its plan (`_pending-<run>.json`) under the root: what it wrote, and which files it
replaces. Carrying out the plan gives replaced files a hidden name, which Spark and
Hadoop skip, moves the new files in and renames the plan to `_run-<run>.json`. A run
that stops before the first step never shows; one that stops later is finished by
the next run on that root. Nothing is deleted but the run's own staging folder. Only
one run at a time may write to a root.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NULL_TOKEN = "null"

#: All files of one Spark write carry the same id in their names.
WRITE_ID = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}")


def tsv_line(cols: list[Column], null_token: str = NULL_TOKEN, escape: bool = False) -> Column:
    """Values joined by tabs; a null is written as `null_token`.

    By default nothing is escaped, so a tab or newline inside a value breaks the
    line. With `escape`, backslash, tab, newline and carriage return are written
    as \\\\, \\t, \\n and \\r.
    """
    vals = [c.cast("string") for c in cols]
    if escape:
        vals = [
            F.regexp_replace(
                F.regexp_replace(
                    F.regexp_replace(F.regexp_replace(v, r"\\", r"\\\\"), "\t", r"\\t"), "\n", r"\\n"
                ),
                "\r",
                r"\\r",
            )
            for v in vals
        ]
    return F.array_join(F.array(*vals), "\t", null_token)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def write_bare_partitioned(
    df: DataFrame,
    root: str,
    partition_cols: list[str],
    value_col: str = "line",
    layout: str = "bare",
    replaces: Callable[[str], bool] | None = None,
) -> list[str]:
    """Write `value_col` as text lines under `root`, one folder level per
    partition column. Returns the leaf folders written, relative to root.

    `replaces` tells for each folder below the root whether this run's lines take
    the place of the files now in it; without it the run adds to what is there.
    layout='hive' keeps Spark's `name=value` folders; if nothing is replaced, Spark
    then writes right under `root`, without any moves, and all leaf folders there are
    returned. Files of a run get unique names, so runs that share a leaf folder add
    to it.
    """
    spark = df.sparkSession
    run = uuid.uuid4().hex
    out = df.select(value_col, *partition_cols)
    # Rebalance lets adaptive execution split a hot folder over several tasks and
    # merge tiny ones, instead of one task per folder.
    spread = out.hint("rebalance", *partition_cols)
    if layout == "hive" and replaces is None:
        spread.write.mode("append").option("lineSep", "\n").partitionBy(*partition_cols).text(root)
        return _list_leaves(spark, root, len(partition_cols))
    staging = f"{root.rstrip('/')}/_staging-{run}"
    spread.write.mode("errorifexists").option("lineSep", "\n").partitionBy(*partition_cols).text(staging)

    fs, top, jvm = _fs(spark, root)
    folders = _staged_folders(spark, staging, len(partition_cols), layout)
    names = [st.getPath().getName() for rel in list(folders)[:1] for st in fs.listStatus(jvm.org.apache.hadoop.fs.Path(f"{staging}/{rel}"))]
    lines = {
        "/".join(f"{c}={r[c]}" if layout == "hive" else str(r[c]) for c in partition_cols): r["count"]
        for r in out.groupBy(*partition_cols).count().collect()  # one row per folder
    }
    plan = {
        "write_id": next((found[0] for found in map(WRITE_ID.search, names) if found), None),
        "lines": lines, "layout": layout, "levels": len(partition_cols),
        "replaces": [f"{rel}/{st.getPath().getName()}" for rel, st in _files_below(fs, top) if replaces(rel)] if replaces else [],
    }
    write_text_file(spark, f"{staging}/_plan.json", json.dumps(plan))
    _rename(fs, jvm.org.apache.hadoop.fs.Path(f"{staging}/_plan.json"), jvm.org.apache.hadoop.fs.Path(top, f"_pending-{run}.json"))
    _carry_out(spark, root, run)
    fs.delete(jvm.org.apache.hadoop.fs.Path(staging), True)
    return list(folders.values())


def _staged_folders(spark: SparkSession, staging: str, levels: int, layout: str) -> dict[str, str]:
    """Each leaf folder of a staged write with the folder its files belong in."""
    if layout == "hive":
        return {rel: rel for rel in _list_leaves(spark, staging, levels)}
    # Spark escapes special characters of partition values in folder names;
    # its own inverse gives back the values.
    unescape = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
    return {
        rel: "/".join(unescape(part.split("=", 1)[1]) for part in rel.split("/"))
        for rel in _list_leaves(spark, staging, levels)
    }


def _rename(fs, source, target) -> None:
    if not fs.rename(source, target):
        raise OSError(f"could not rename {source} to {target}")


def _carry_out(spark: SparkSession, root: str, run: str) -> None:
    """Carry out the plan of a completely staged run; steps already taken are skipped."""
    fs, top, jvm = _fs(spark, root)
    path = jvm.org.apache.hadoop.fs.Path
    pending = path(top, f"_pending-{run}.json")
    plan = _read_json(fs, jvm, pending)
    for rel in plan["replaces"]:
        old = path(top, rel)
        if fs.exists(old):
            _rename(fs, old, path(old.getParent(), f"_replaced-{run}-{old.getName()}"))
    staging = f"{root.rstrip('/')}/_staging-{run}"
    for rel, folder in _staged_folders(spark, staging, plan["levels"], plan["layout"]).items():
        target = path(top, folder)
        fs.mkdirs(target)
        for st in fs.listStatus(path(f"{staging}/{rel}")):
            name = st.getPath().getName()
            if name[0] not in "_.":
                _rename(fs, st.getPath(), path(target, name))
    _rename(fs, pending, path(top, f"_run-{run}.json"))


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders right in `folder`; none if it doesn't exist."""
    fs, top, _ = _fs(spark, folder)
    return [st.getPath().getName() for st in fs.listStatus(top)] if fs.exists(top) else []


def finish_stopped_runs(spark: SparkSession, root: str) -> int:
    """Finish the runs on `root` that stopped after all their lines were staged."""
    stopped = [name[len("_pending-") : -len(".json")] for name in names_in(spark, root) if name.startswith("_pending-")]
    for run in stopped:
        _carry_out(spark, root, run)
    return len(stopped)


def _files_below(fs, top, hidden_folders: bool = False) -> Iterator[tuple]:
    """(folder below `top`, status) of every file whose own name is not hidden."""
    level = [("", top)] if fs.exists(top) else []
    while level:
        below = []
        for rel, folder in level:
            for st in fs.listStatus(folder):
                name = st.getPath().getName()
                if st.isDirectory() and (hidden_folders or name[0] not in "_."):
                    below.append((f"{rel}/{name}" if rel else name, st.getPath()))
                elif st.isFile() and name[0] not in "_.":
                    yield rel, st
        level = below


def holds_lines(spark: SparkSession, root: str) -> bool:
    """Whether any folder under `root` holds a file that is not hidden."""
    fs, top, _ = _fs(spark, root)
    return next(_files_below(fs, top), None) is not None


def lines_held(spark: SparkSession, root: str) -> dict[str, int]:
    """The lines that each folder under `root` holds, as counted by the runs whose files are in it.

    A line with newlines in its values counts once, unlike in `folder_listing`.
    """
    fs, top, jvm = _fs(spark, root)
    writes = defaultdict(set)
    for rel, st in _files_below(fs, top):
        writes[rel] |= set(WRITE_ID.findall(st.getPath().getName()))
    held = defaultdict(int)
    for st in fs.listStatus(top) if fs.exists(top) else ():
        if st.getPath().getName().startswith("_run-"):
            plan = _read_json(fs, jvm, st.getPath())
            for folder, lines in plan["lines"].items():
                if plan["write_id"] in writes[folder]:
                    held[folder] += lines
    return dict(held)


def folder_listing(spark: SparkSession, root: str) -> DataFrame:
    """(directory, files, lines) of every folder below `root` that holds a file with content.

    Folders count whatever their name, so what stopped runs left behind shows; files
    whose own name begins with `_` or `.` do not. Tasks count the physical lines.
    """
    fs, top, _ = _fs(spark, root)
    folders = sorted({rel for rel, st in _files_below(fs, top, hidden_folders=True) if rel and st.getLen()})
    if not folders:
        return spark.createDataFrame([], "directory string, files bigint, lines bigint")
    lines = _lines_of(spark, root, [f"{root.rstrip('/')}/{_glob_literal(rel)}/[!_.]*" for rel in folders])
    files = lines.groupBy("directory", "file").agg(F.count(F.lit(1)).alias("lines"))
    return files.groupBy("directory").agg(F.count(F.lit(1)).alias("files"), F.sum("lines").alias("lines"))


def _glob_literal(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _list_leaves(spark: SparkSession, root: str, depth: int) -> list[str]:
    fs, root_path, _ = _fs(spark, root)
    level = [("", root_path)]
    for _ in range(depth):
        nxt = []
        for rel, p in level:
            for st in fs.listStatus(p):
                name = st.getPath().getName()
                if st.isDirectory() and name[0] not in "_.":
                    nxt.append((f"{rel}/{name}" if rel else name, st.getPath()))
        level = nxt
    return [rel for rel, _ in level]


def read_lines(spark: SparkSession, root: str, depth: int) -> DataFrame:
    """Physical lines ('\\n'-separated) of the files `depth` folders below root,
    with the folder of each file relative to root."""
    pattern = root.rstrip("/") + "/" + "/".join(["[!_.]*"] * depth) + "/[!_.]*"
    return _lines_of(spark, root, [pattern]).select("directory", "line")


def _lines_of(spark: SparkSession, root: str, patterns: list[str]) -> DataFrame:
    """(directory, file, line) of the files below `root` that the patterns match."""
    df = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(patterns)
    root_uri = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root).toUri().getPath().rstrip("/")
    path = F.col("_metadata.file_path")
    folder = F.regexp_extract(path, r"^(.*)/[^/]*\z", 1)
    rel = F.regexp_extract(folder, r"^.*?" + _java_quote(root_uri) + r"/(.*)\z", 1)
    return df.select(
        F.url_decode(F.regexp_replace(rel, r"\+", "%2B")).alias("directory"), path.alias("file"), F.col("value").alias("line")
    )


def _java_quote(text: str) -> str:
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def write_ndjson_pairs(df: DataFrame, path: str, action_col: str = "action", source_col: str = "source") -> None:
    """Write bulk-load files: each document as its action line followed by its
    source line, newline-delimited."""
    lines = df.select(F.concat_ws("\n", F.col(action_col), F.col(source_col)).alias("value"))
    lines.write.mode("errorifexists").option("lineSep", "\n").text(path)


def read_bulk_records(spark: SparkSession, path: str) -> DataFrame:
    """(lines): each action line of bulk-load files with the lines up to the next action.

    Files are cut right before an `index` action. A raw newline never stands inside
    JSON text, so wherever Spark splits a file, a document's two lines stay together.
    Lines before a file's first action come with an empty action line.
    """
    begin = '{"index":'
    text = F.col("value")
    whole = F.when(text.startswith(begin), text).when(text.startswith('{"_'), F.concat(F.lit(begin), text)).otherwise(F.concat(F.lit("\n"), text))
    return spark.read.option("lineSep", "\n" + begin).text(path).select(F.split(whole, "\n", -1).alias("lines"))


def _read_json(fs, jvm, path) -> dict:
    stream = fs.open(path)
    try:
        return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write one small new file, in whatever store the path names."""
    fs, file, _ = _fs(spark, path)
    out = fs.create(file, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
