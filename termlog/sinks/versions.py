"""Tables that are replaced as a whole: readers see the old rows or the new ones, never a mixture.

Each version is a folder of Parquet files under the table's root. It counts once an empty
marker file stands beside it, which is made after all rows are written. So no file is
renamed or deleted, and a run that stops leaves the table as it was. Old versions stay
readable until their owner removes them. One run at a time may write to a table.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from termlog.sinks.files import names_in, write_text_file

FOLDER = re.compile(r"version-([0-9]+)")
MARKER = re.compile(r"_complete-([0-9]+)")


def _numbers(names: list[str], pattern: re.Pattern) -> list[int]:
    return [int(found[1]) for found in map(pattern.fullmatch, names) if found]


def current_version(spark: SparkSession, root: str) -> int | None:
    """The number of the newest complete version; null when there is none."""
    return max(_numbers(names_in(spark, root), MARKER), default=None)


def read_table(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The table's rows now, or those of an earlier version."""
    number = current_version(spark, root) if version is None else version
    if number is None:
        raise FileNotFoundError(f"{root} holds no complete version")
    return spark.read.parquet(f"{root.rstrip('/')}/version-{number}")


def replace_table(rows: DataFrame, root: str) -> int:
    """Write `rows` in place of the table's present ones, which they may be made from.

    Returns the new version's number. Leftovers of stopped runs are passed over.
    """
    spark = rows.sparkSession
    names = names_in(spark, root)
    number = 1 + max(_numbers(names, FOLDER) + _numbers(names, MARKER), default=0)
    rows.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/version-{number}")
    write_text_file(spark, f"{root.rstrip('/')}/_complete-{number}", "")
    return number
