"""Command line for the two jobs.

    spark-submit -m termlog.cli dictionary <out> <term file>... [--rule most_records|first_to_top]
    spark-submit -m termlog.cli archive <cells parquet> <output> <start_ms> <end_ms> <prefixes>
        [--rejects <folder>] [--layout bare|hive] [--tz ZONE] [--on-error drop|fail]
        [--null-token TEXT] [--escape] [--cell-window LO_MS HI_MS]

The archive takes exactly four job arguments after the cell table, as the
original job did; bounds are epoch milliseconds (end exclusive) and prefixes a
comma-separated list of `pool-source` producers.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from termlog.plans.archive import archive_logs
from termlog.plans.dictionary import build_term_index


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="termlog")
    sub = parser.add_subparsers(dest="job", required=True)
    d = sub.add_parser("dictionary", help="term files to search bulk-load files")
    d.add_argument("output")
    d.add_argument("paths", nargs="+")
    d.add_argument("--rule", choices=["most_records", "first_to_top"], default="most_records",
                   help="how ties between equally frequent spellings are broken")
    a = sub.add_parser("archive", help="event cells to tab-separated archive folders")
    a.add_argument("cells")
    a.add_argument("args", nargs="*", help="output start_ms end_ms prefixes")
    a.add_argument("--rejects")
    a.add_argument("--layout", choices=["bare", "hive"], default="bare")
    a.add_argument("--tz", help="zone of the folder dates (default UTC)")
    a.add_argument("--on-error", choices=["drop", "fail"], default="drop")
    a.add_argument("--null-token", default="null")
    a.add_argument("--mode", choices=("fail", "append", "overwrite"), default="fail",
                   help="what to do when the output already holds archive lines")
    a.add_argument("--escape", action="store_true", help="escape tabs and line breaks in values")
    a.add_argument("--cell-window", nargs=2, type=int, metavar=("LO_MS", "HI_MS"),
                   help="also restrict cell write times (off by default)")
    ns = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"termlog-{ns.job}").getOrCreate()
    if ns.job == "dictionary":
        n = build_term_index(spark, ns.paths, ns.output, rule=ns.rule)
        print(json.dumps({"documents": n}))
    else:
        cells = spark.read.parquet(ns.cells)
        counts = archive_logs(
            spark, cells, ns.args, rejects_path=ns.rejects, layout=ns.layout, tz=ns.tz,
            on_error=ns.on_error, mode=ns.mode, null_token=ns.null_token, escape=ns.escape,
            cell_window=tuple(ns.cell_window) if ns.cell_window else None,
        )
        print(json.dumps(counts))
    return 0


if __name__ == "__main__":
    sys.exit(main())
