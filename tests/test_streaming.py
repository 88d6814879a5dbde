import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from blockseal.operators import audit
from blockseal.plans.ledger_jobs import open_ledger
from blockseal.sources import tables
from blockseal.streaming import monitors

from conftest import  rows_of, tables_dir

BOUNDED = {"availableNow": True}


def _split_lines(dest: str, scale: str, parts: int, empty_at: int | None = None) -> list[str]:
    """Copy feed_lines into ``parts`` files in stored order (plus an empty
    file at position ``empty_at``)."""
    table = pq.read_table(f"{tables_dir(scale)}/feed_lines.parquet")
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    chunks = [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    if empty_at is not None:
        chunks.insert(empty_at, table.slice(0, 0))
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(dest, f"lines-{i:03d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def _key_rows(df):
    return sorted((r.feed_id, r.seq_no, r.nonce, r.hash, r.previous_hash, r.text)
                  for r in df.select("feed_id", "seq_no", "nonce", "hash", "previous_hash", "text").collect())


def test_stream_chain_audit_relinks_late_predecessor(spark):
    ledger = tables.ledger_blocks(spark, tables_dir("sf0.01"))
    pdf_dir = tempfile.mkdtemp(prefix="ledger-src-")
    full = pq.read_table(f"{tables_dir('sf0.01')}/ledger_blocks.parquet")
    # the second half of the rows arrives first, so many predecessors come later
    half = full.num_rows // 2
    for i, chunk in enumerate([full.slice(half), full.slice(0, half)]):
        path = os.path.join(pdf_dir, f"ledger-{i}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    work = tempfile.mkdtemp(prefix="audit-")
    rows = monitors.read_ledger_stream(spark, pdf_dir, max_files_per_trigger=1)
    q = monitors.start_chain_audit(rows, work, tempfile.mkdtemp(prefix="ckpt-"), BOUNDED)
    q.awaitTermination()
    assert rows_of(monitors.current_chain_audit(spark, work)) == rows_of(audit.chain_audit(ledger))


def _folder_tables(scale: str, parts: int) -> str:
    """The tables of ``scale`` with feed_lines and ledger_blocks as folders of
    part files; the last lines land first."""
    root = tempfile.mkdtemp(prefix="folder-tables-")
    os.symlink(f"{tables_dir(scale)}/feeds.parquet", f"{root}/feeds.parquet")
    for name in ("feed_lines", "ledger_blocks"):
        os.mkdir(f"{root}/{name}.parquet")
        table = pq.read_table(f"{tables_dir(scale)}/{name}.parquet")
        step = -(-table.num_rows // parts)
        for i in range(parts):
            path = f"{root}/{name}.parquet/part-{i}.parquet"
            pq.write_table(table.slice(i * step, step), path)
            os.utime(path, (1_700_000_000 - i, 1_700_000_000 - i))
    return root
