import pytest

from blockseal.operators import legacy
from blockseal.sources import tables

from conftest import assert_same, duck_for, rows_of, tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_profile_against_sql(spark, scale):
    d = tables_dir(scale)
    out = legacy.blockinfo_docs_profile(tables.blockinfo_docs(spark, d))
    assert_same(out, duck_for(d), legacy.BLOCKINFO_DOCS_PROFILE_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_import_against_sql(spark, scale):
    d = tables_dir(scale)
    out = legacy.import_candidates(tables.blockinfo_docs(spark, d), tables.ledger_blocks(spark, d))
    assert_same(out, duck_for(d), legacy.IMPORT_LEGACY_BLOCKINFO_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_reconcile_against_sql(spark, scale):
    d = tables_dir(scale)
    out = legacy.legacy_ledger_reconcile(tables.blockinfo_docs(spark, d), tables.ledger_blocks(spark, d),
                                         tables.feeds(spark, d))
    assert_same(out, duck_for(d), legacy.LEGACY_LEDGER_RECONCILE_SQL)


def test_document_rules(spark):
    # made-up documents covering each rule
    docs = [
        ("a1", '{"seq_no": 1, "nonce": 5, "mine_duration": 0}', "accepted"),
        ("a2", '{"seq_no": "2", "nonce": {"$numberLong": "4294967295"}, "mine_duration": 3.0}', "accepted"),
        ("a3", '{"seq_no": 3, "nonce": 7, "mine_duration": 1, "note": "x"}', "accepted"),
        ("b1", '{"seq_no": 1, "nonce": 5.5, "mine_duration": 0}', "bad_type"),
        ("b2", '{"seq_no": "1.0", "nonce": 5, "mine_duration": 0}', "bad_type"),
        ("b3", '{"seq_no": true, "nonce": 5, "mine_duration": 0}', "bad_type"),
        ("m1", '{"seq_no": 1, "nonce": null, "mine_duration": 0}', "missing_field"),
        ("m2", '{"seq_no": 1, "nonce": 5}', "missing_field"),
        ("o1", '{"seq_no": 1, "nonce": 4294967296, "mine_duration": 0}', "out_of_range"),
        ("o2", '{"seq_no": 1, "nonce": 5, "mine_duration": -2}', "out_of_range"),
        ("o3", '{"seq_no": 1, "nonce": "%s", "mine_duration": 0}' % ("9" * 41), "out_of_range"),
        ("o4", '{"seq_no": %s, "nonce": 5, "mine_duration": 0}' % ("9" * 41), "out_of_range"),
        ("o5", '{"seq_no": 1, "nonce": 1e40, "mine_duration": 0}', "out_of_range"),
        ("j1", '{"seq_no": 1, "nonce": 5, "mine_d', "invalid_json"),
        ("j2", '[1, 2]', "invalid_json"),
    ]
    df = spark.createDataFrame([(o, 9, doc) for o, doc, _ in docs], "oid string, feed_id bigint, doc string")
    df = df.selectExpr("oid", "feed_id", "doc", "current_timestamp() AS exported_at")
    got = dict((r.oid, r.status) for r in legacy.parse_blockinfo_docs(df).collect())
    assert got == {o: s for o, _, s in docs}
    vals = {r.oid: (r.seq_no, r.nonce, r.mine_duration) for r in legacy.parse_blockinfo_docs(df).collect()}
    assert vals["a2"] == (2, 4294967295, 3)
    assert rows_of(legacy.blockinfo_docs_profile(df).where("status = 'accepted'")) == [(9, "accepted", 3)]
