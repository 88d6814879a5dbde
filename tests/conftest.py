import math
import os
import tempfile

import duckdb
import pytest

from blockseal.session import build_session

TABLE_NAMES = ["feeds", "corpus_lines", "feed_lines", "ledger_blocks", "blockinfo_docs"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "blockseal-tests", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="blockseal-test-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck_for(dir_path: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{dir_path}/{t}.parquet')")
    return con


def _norm(v, tol_digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, tol_digits)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(spark_df, tol_digits=6):
    return sorted((tuple(_norm(v, tol_digits) for v in r) for r in spark_df.collect()), key=repr)


def duck_rows(con, sql, tol_digits=6):
    return sorted((tuple(_norm(v, tol_digits) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(spark_df, con, sql, tol_digits=6):
    got = rows_of(spark_df, tol_digits)
    want = duck_rows(con, sql, tol_digits)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
