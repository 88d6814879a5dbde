import pytest
from pyspark.sql import functions as F
from blockseal.operators import feed as fd
from blockseal.sources import tables

from conftest import  rows_of, tables_dir


def _lines(spark, d):
    return tables.feed_lines(spark, d)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, scale):
    lines = _lines(spark, tables_dir(scale))
    approx = dict(rows_of(fd.approx_distinct_transactions(lines)))
    exact = dict(rows_of(fd.exact_distinct_transactions(lines)))
    assert approx.keys() == exact.keys()
    for k, e in exact.items():
        assert abs(approx[k] - e) <= 0.05 * e


def test_strip_matches_python(spark):
    from blockseal.functions.columns import strip_ws

    samples = ["".join(chr(c) for c in (0x20, 0x09, 0x41, 0x2028, 0x85)), "​ a ​",
               "﻿b　", "\x1c\x1dq\x1e\x1f", "   r  ", "", "  "]
    df = spark.createDataFrame([(s,) for s in samples], "v string").select("v", strip_ws("v").alias("s"))
    for r in df.collect():
        assert r.s == r.v.strip()


def test_tag_parsing_edges(spark):
    from blockseal.functions.columns import tag_body, tag_pass_no

    vals = ["a : suffix1 : suffix2", "x : suffix", "x : suffix12\r", " : suffix0",
            "y : suffix99999999999999999999", "z : suffix007", "multi\nline : suffix3"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = {r.v: (r.b, r.p) for r in df.select("v", tag_body("v").alias("b"), tag_pass_no("v").alias("p")).collect()}
    assert got["a : suffix1 : suffix2"] == ("a : suffix1", 2)
    assert got["x : suffix"] == (None, None)
    assert got["x : suffix12\r"] == (None, None)
    assert got[" : suffix0"] == ("", 0)
    assert got["y : suffix99999999999999999999"] == ("y", None)
    assert got["z : suffix007"] == ("z", 7)
    assert got["multi\nline : suffix3"] == ("multi\nline", 3)


def test_window_alignment_is_epoch_based(spark):
    from blockseal.functions.columns import window_start

    df = spark.createDataFrame([("2026-05-04 00:00:14.999999", 15), ("2026-05-04 00:00:15", 15),
                                ("2026-05-04 00:01:59", 120)], "t string, i int")
    got = [r.w for r in df.select(window_start(F.to_timestamp("t"), "i").alias("w")).collect()]
    assert [str(g) for g in got] == ["2026-05-04 00:00:00", "2026-05-04 00:00:15", "2026-05-04 00:00:00"]


def test_non_positive_interval_is_reported(spark):
    from blockseal.functions.columns import window_start

    df = spark.createDataFrame([("2026-05-04 00:00:14", 0)], "t string, i int")
    with pytest.raises(Exception, match="batch interval must be positive"):
        df.select(window_start(F.to_timestamp("t"), "i")).collect()
