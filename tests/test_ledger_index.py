import hashlib
import tempfile

import pytest
from pyspark.sql import functions as F

from blockseal.functions.columns import strip_ws
from blockseal.operators import ledger_index
from blockseal.plans import ledger_jobs
from blockseal.sources import tables

from conftest import rows_of, tables_dir


def brute_force(text: str, lines: list[tuple[int, str]]) -> list[tuple]:
    """(position, pass_no, line_no, value) of the earliest run that gives ``text``."""
    end = text.rpartition(" : suffix")[2]
    if not end.isdecimal():
        return []
    for start in range((int(end) + 1) * len(lines)):
        run, rest = [], text
        while rest:
            pass_no, at = divmod(start + len(run), len(lines))
            value = f"{lines[at][1]} : suffix{pass_no}"
            if not rest.startswith(value):
                break
            run.append((len(run), pass_no, lines[at][0], value))
            rest = rest[len(value):]
        if run and not rest:
            return run
    return []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_index_matches_brute_force(spark, scale):
    out = tempfile.mkdtemp(prefix="index-") + "/index"
    got = rows_of(ledger_jobs.index_ledger_transactions(spark, tables_dir(scale), out))
    corpora = {}
    for r in tables.corpus_lines(spark, tables_dir(scale)).select("corpus_id", "line_no", strip_ws("value").alias("body")).distinct().collect():
        corpora.setdefault(r.corpus_id, []).append((r.line_no, r.body))
    corpus_of = {f.feed_id: sorted(corpora.get(f.corpus_id, [])) for f in tables.feeds(spark, tables_dir(scale)).collect()}
    want, unsplit = [], []
    for b in {(r.feed_id, r.seq_no, r.hash, r.text, r.nonce, r.previous_hash) for r in tables.ledger_blocks(spark, tables_dir(scale)).collect()}:
        feed_id, seq_no, digest, text, nonce, previous = b
        if seq_no == 0 or None in b or hashlib.sha256(f"{seq_no}{text}{nonce}{previous}".encode()).hexdigest() != digest:
            continue
        run = brute_force(text, corpus_of.get(feed_id, []))
        want += [(feed_id, seq_no, digest, *r) for r in run]
        unsplit += [] if run else [(feed_id, seq_no, digest)]
    assert want and got == sorted(want, key=repr)
    assert rows_of(spark.read.parquet(f"{out}/unsplit")) == sorted(unsplit, key=repr)


def test_numbers_blanks_and_tags_within_lines(spark):
    # made-up corpus: lines of digits, blank ones, and one that holds a tag itself
    lines = ["", "12", "", "a : suffix1 b", "", "0", "7 : suffix", "a"]
    run = [f"{line} : suffix{p}" for p in range(13) for line in lines]
    texts = {"".join(run[a:a + n]) for a in range(len(run)) for n in (1, 2, 3, 9, 17) if a + n <= len(run)}
    texts |= {"", "a", " : suffix", " : suffix01", "a : suffix1", "b : suffix3", run[0] + run[2], run[1] + run[1], run[3][:-1]}
    rows = sorted(texts)
    payloads = spark.createDataFrame([(1, i, "h", t) for i, t in enumerate(rows)], "feed_id bigint, seq_no bigint, hash string, text string")
    feeds = spark.createDataFrame([(1, 5), (2, 6)], "feed_id bigint, corpus_id bigint")
    corpus = spark.createDataFrame([(5, 10 * i, f" {line}\t") for i, line in enumerate(lines)] * 2, "corpus_id bigint, line_no bigint, value string")
    got = rows_of(ledger_index.split_payloads(payloads, feeds, corpus).drop("feed_id", "hash"))
    numbered = [(10 * i, line) for i, line in enumerate(lines)]
    assert got == sorted([(i, *r) for i, t in enumerate(rows) for r in brute_force(t, numbered)], key=repr)
    assert ledger_index.split_payloads(payloads.where(F.lit(False)), feeds, corpus).count() == 0
