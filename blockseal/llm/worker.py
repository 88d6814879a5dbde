"""Small helpers for code that runs inside tasks, and for cutting lineage."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame

from blockseal.session import fresh_work_dir


def worker_state(key: tuple, make):
    """An object that lives as long as the Python worker. Task functions are
    shipped by value, so their module globals are new in every task; loaded
    tokenizers and lookup tables are worth keeping between tasks. Only one kind,
    the first part of ``key``, is kept: what earlier stages left behind would
    take memory from the next one."""
    store = sys.__dict__.setdefault("_blockseal_worker_state", {})
    if key not in store:
        for other in [k for k in store if k[0] != key[0]]:
            del store[other]
        store[key] = make()
    return store[key]


def stored(df: DataFrame, label: str, compression: str = "zstd") -> DataFrame:
    """``df`` written once as Parquet in the session's shared folder and read
    back: cuts lineage, and later steps read only the columns they use."""
    path = fresh_work_dir(df.sparkSession, label)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
