import os
import tempfile
from blockseal.sources import text


def _write(path, content: str):
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(content)


def test_text_lines_keep_order_blanks_and_cr(spark):
    d = tempfile.mkdtemp(prefix="corpus-")
    a, b = os.path.join(d, "a.txt"), os.path.join(d, "b.txt")
    _write(a, "﻿this is line 1\nthis is line 2\n\n  padded\t\nlast\r\nno newline at end")
    _write(b, "\n".join(f"row {i}" for i in range(5000)))
    lines = {(os.path.basename(r.file_path), r.line_no): r.value for r in text.read_text_lines(spark, [a, b]).collect()}
    assert lines[("a.txt", 0)] == "this is line 1"
    assert lines[("a.txt", 2)] == ""
    assert lines[("a.txt", 4)] == "last\r"
    assert lines[("a.txt", 5)] == "no newline at end"
    assert all(lines[("b.txt", i)] == f"row {i}" for i in range(5000))
    assert len(lines) == 6 + 5000


def test_text_stream_lines(spark):
    src = tempfile.mkdtemp(prefix="text-stream-")
    for i in range(3):
        path = os.path.join(src, f"part-{i}.txt")
        _write(path, "".join(f"file {i} line {j}\n" for j in range(4)))
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    lines = text.read_text_stream(spark, src, max_files_per_trigger=1)
    q = (lines.writeStream.format("memory").queryName("text_stream_lines")
         .trigger(availableNow=True).option("checkpointLocation", tempfile.mkdtemp(prefix="ckpt-")).start())
    q.awaitTermination()
    got = spark.sql("SELECT value, received_at FROM text_stream_lines").collect()
    assert sorted(r.value for r in got) == sorted(f"file {i} line {j}" for i in range(3) for j in range(4))
    assert all(r.received_at is not None for r in got)


def test_a_large_file_is_numbered_by_many_tasks(spark, tmp_path):
    lines = [f"line {i}" if i % 7 else "" for i in range(20_001)]
    for name in "ab":
        (tmp_path / f"{name}.txt").write_text("\n".join(lines))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 4
        rows = text.read_text_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted((r.file_path[-5], r.line_no, r.value) for r in rows) == [(n, i, v) for n in "ab" for i, v in enumerate(lines)]
