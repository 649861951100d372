"""Reading the Parquet tables a job works on.

A "tables folder" holds one ``<name>.parquet`` per table. Jobs take the
folder as an argument and read only the columns they use, so Parquet column
pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TXN_COLUMNS = ["txn_time", "txn_id", "account_id", "amount", "merchant", "txn_type", "location"]


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))
