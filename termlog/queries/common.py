"""Shared helpers of the query functions: table loading and scratch folders."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from termlog.session import checkpoint_root, ensure_checkpoint_dir, scratch_dir

__all__ = ["table", "checkpoint_root", "ensure_checkpoint_dir", "scratch_dir"]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table stored as `{tables_dir}/{name}.parquet`."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
