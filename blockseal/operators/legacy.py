"""Import of the old document-store export into the ledger.

Each exported document is JSON text such as
``{"_id": {"$oid": ...}, "seq_no": n, "nonce": n, "mine_duration": n}``, with
numbers written in several ways. Documents are parsed with Spark's VARIANT
functions, whose type tags tell a JSON integer from a float, a string or a
``{"$numberLong": ...}`` wrapper, so each rule is an expression evaluated in
the scan: no Python, no driver-side parsing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIELDS = ["seq_no", "nonce", "mine_duration"]
NONCE_MAX = 4294967295
STATUSES = ["invalid_json", "missing_field", "bad_type", "out_of_range", "accepted"]


def _field_exprs(field: str) -> dict:
    path = f"$.{field}"
    sub = f"variant_get(v, '{path}')"
    t = f"schema_of_variant({sub})"
    whole_dec = F.expr(f"{t} RLIKE '^DECIMAL\\\\([0-9]+,0\\\\)$'")
    as_dec = F.expr(f"try_variant_get(v, '{path}', 'decimal(38,0)')")
    as_dbl = F.expr(f"try_variant_get(v, '{path}', 'double')")
    as_str = F.expr(f"try_variant_get(v, '{path}', 'string')")
    long_str = F.expr(f"try_variant_get(v, '{path}.$numberLong', 'string')")
    t_col = F.expr(t)
    digits = r"^[0-9]+$"
    is_missing = F.expr(f"{sub} IS NULL OR is_variant_null({sub})")
    well_typed = (
        (t_col == F.lit("BIGINT"))
        | whole_dec
        | ((t_col == F.lit("DOUBLE")) & (as_dbl % F.lit(1.0) == 0))
        | ((t_col == F.lit("STRING")) & as_str.rlike(digits))
        | ((t_col == F.lit("OBJECT<`$numberLong`: STRING>")) & long_str.rlike(digits))
    )
    text_value = F.when(t_col == F.lit("STRING"), as_str).when(t_col.startswith("OBJECT"), long_str)
    value = F.coalesce(F.when(t_col.startswith("OBJECT") | (t_col == F.lit("STRING")),
                              F.try_to_number(text_value, F.lit("9" * 38))),
                       as_dec)
    return {"missing": is_missing, "typed": F.coalesce(well_typed, F.lit(False)), "value": value}


def parse_blockinfo_docs(docs: DataFrame) -> DataFrame:
    """Every exported document with its import ``status`` (first rule that
    applies, in the order of STATUSES) and, when accepted, its values."""
    parsed = docs.withColumn("v", F.try_parse_json("doc"))
    is_object = F.coalesce(F.expr("schema_of_variant(v)").startswith("OBJECT"), F.lit(False))
    f = {name: _field_exprs(name) for name in FIELDS}
    any_missing = f["seq_no"]["missing"] | f["nonce"]["missing"] | f["mine_duration"]["missing"]
    any_bad = ~(f["seq_no"]["typed"] & f["nonce"]["typed"] & f["mine_duration"]["typed"])
    seq, nonce, dur = (F.col("_seq"), F.col("_nonce"), F.col("_dur"))
    # a whole number without a value has more digits than any decimal holds
    out_of_range = (seq.isNull() | nonce.isNull() | dur.isNull()
                    | (seq < 0) | (nonce < 0) | (nonce > F.lit(NONCE_MAX)) | (dur < 0)
                    | seq.try_cast("bigint").isNull() | dur.try_cast("bigint").isNull())
    with_values = parsed.select(
        "oid", "feed_id", "doc", "exported_at", "v",
        f["seq_no"]["value"].alias("_seq"), f["nonce"]["value"].alias("_nonce"),
        f["mine_duration"]["value"].alias("_dur"),
        is_object.alias("_obj"), any_missing.alias("_missing"), any_bad.alias("_bad"))
    status = (F.when(~F.col("_obj"), F.lit("invalid_json"))
              .when(F.col("_missing"), F.lit("missing_field"))
              .when(F.col("_bad"), F.lit("bad_type"))
              .when(out_of_range, F.lit("out_of_range"))
              .otherwise(F.lit("accepted")))
    accepted = status == F.lit("accepted")
    return with_values.select(
        "oid", "feed_id", "doc", "exported_at", status.alias("status"),
        F.when(accepted, seq.cast("bigint")).alias("seq_no"),
        F.when(accepted, nonce.cast("bigint")).alias("nonce"),
        F.when(accepted, dur.cast("bigint")).alias("mine_duration"))


def blockinfo_docs_profile(docs: DataFrame) -> DataFrame:
    """Documents per (feed_id, import status)."""
    return (parse_blockinfo_docs(docs).groupBy("feed_id", "status")
            .agg(F.count(F.lit(1)).alias("docs")))


_PARSE_SQL = r"""
WITH d0 AS (SELECT oid, feed_id, CASE WHEN json_valid(doc) THEN doc ELSE '[]' END AS doc FROM blockinfo_docs),
d AS (SELECT oid, feed_id, CASE WHEN json_type(doc) = 'OBJECT' THEN doc ELSE '{}' END AS doc,
             json_type(doc) = 'OBJECT' AS obj FROM d0),
f AS (SELECT *,
  CASE WHEN obj THEN json_type(doc, '$.seq_no') END AS ts, CASE WHEN obj THEN json_type(doc, '$.nonce') END AS tn,
  CASE WHEN obj THEN json_type(doc, '$.mine_duration') END AS td FROM d),
g AS (SELECT *,
  list_transform([['seq_no', ts], ['nonce', tn], ['mine_duration', td]], lambda x:
    CASE WHEN x[2] IS NULL OR x[2] = 'NULL' THEN 'missing'
         WHEN x[2] IN ('BIGINT', 'UBIGINT') THEN 'ok'
         WHEN x[2] = 'DOUBLE' AND json_extract(doc, '$.' || x[1])::DOUBLE
                                  = floor(json_extract(doc, '$.' || x[1])::DOUBLE) THEN 'ok'
         WHEN x[2] = 'VARCHAR' AND regexp_full_match(json_extract_string(doc, '$.' || x[1]), '[0-9]+') THEN 'ok'
         WHEN x[2] = 'OBJECT' AND json_type(doc, '$.' || x[1] || '."$numberLong"') = 'VARCHAR'
              AND len(json_keys(json_extract(doc, '$.' || x[1]))) = 1
              AND regexp_full_match(json_extract_string(doc, '$.' || x[1] || '."$numberLong"'), '[0-9]+') THEN 'ok'
         ELSE 'bad' END) AS checks
  FROM f),
h AS (SELECT *,
  CASE WHEN ts = 'OBJECT' THEN json_extract_string(doc, '$.seq_no."$numberLong"')
       ELSE json_extract_string(doc, '$.seq_no') END::DOUBLE AS s,
  CASE WHEN tn = 'OBJECT' THEN json_extract_string(doc, '$.nonce."$numberLong"')
       ELSE json_extract_string(doc, '$.nonce') END::DOUBLE AS n,
  CASE WHEN td = 'OBJECT' THEN json_extract_string(doc, '$.mine_duration."$numberLong"')
       ELSE json_extract_string(doc, '$.mine_duration') END::DOUBLE AS m
  FROM g WHERE obj AND NOT list_contains(checks, 'missing') AND NOT list_contains(checks, 'bad')),
parsed AS (
  SELECT g.oid, g.feed_id,
    CASE WHEN NOT g.obj THEN 'invalid_json'
         WHEN list_contains(g.checks, 'missing') THEN 'missing_field'
         WHEN list_contains(g.checks, 'bad') THEN 'bad_type'
         WHEN h.s < 0 OR h.n < 0 OR h.n > 4294967295 OR h.m < 0 THEN 'out_of_range'
         ELSE 'accepted' END AS status,
    h.s::BIGINT AS seq_no, h.n::BIGINT AS nonce, h.m::BIGINT AS mine_duration
  FROM g LEFT JOIN h USING (oid))
"""

BLOCKINFO_DOCS_PROFILE_SQL = _PARSE_SQL + """
SELECT feed_id, status, count(*) AS docs FROM parsed GROUP BY ALL
"""


def accepted_winners(docs: DataFrame) -> DataFrame:
    """One accepted document per (feed_id, seq_no): the smallest oid. The
    pick is a min over (oid, values), a partial aggregation."""
    ok = parse_blockinfo_docs(docs).where(F.col("status") == "accepted")
    best = F.min(F.struct("oid", "nonce", "mine_duration")).alias("w")
    return (ok.groupBy("feed_id", "seq_no").agg(best)
            .select("feed_id", "seq_no", "w.nonce", "w.mine_duration", "w.oid"))


def import_candidates(docs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Winning documents whose (feed_id, seq_no) has no ledger row yet."""
    stored = ledger.select("feed_id", "seq_no").distinct()
    return accepted_winners(docs).join(stored, ["feed_id", "seq_no"], "left_anti")


IMPORT_LEGACY_BLOCKINFO_SQL = _PARSE_SQL + """
, w AS (SELECT feed_id, seq_no, arg_min(nonce, oid) AS nonce, arg_min(mine_duration, oid) AS mine_duration,
               min(oid) AS oid FROM parsed WHERE status = 'accepted' GROUP BY feed_id, seq_no)
SELECT * FROM w WHERE NOT EXISTS (SELECT 1 FROM ledger_blocks l WHERE l.feed_id = w.feed_id AND l.seq_no = w.seq_no)
"""


def legacy_ledger_reconcile(docs: DataFrame, ledger: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per (feed_id, seq_no) of legacy feeds: whether the winning document
    and the ledger agree ("match", "differs") or only one side has it."""
    legacy = feeds.where(F.col("legacy")).select("feed_id").distinct()
    winners = accepted_winners(docs).join(legacy, "feed_id", "left_semi")
    stored = ledger.join(legacy, "feed_id", "left_semi")
    values = (stored.select("feed_id", "seq_no", "nonce", "mine_duration").distinct()
              .withColumn("same", F.lit(True)))
    keys = stored.select("feed_id", "seq_no").distinct().withColumn("in_ledger", F.lit(True))
    flagged = winners.join(values, ["feed_id", "seq_no", "nonce", "mine_duration"], "left")
    both = flagged.join(keys, ["feed_id", "seq_no"], "full_outer")
    status = (F.when(F.col("oid").isNull(), F.lit("only_ledger"))
              .when(F.col("in_ledger").isNull(), F.lit("only_docs"))
              .when(F.col("same").isNotNull(), F.lit("match"))
              .otherwise(F.lit("differs")))
    return both.select("feed_id", "seq_no", status.alias("status"), "oid")


LEGACY_LEDGER_RECONCILE_SQL = _PARSE_SQL + """
, lf AS (SELECT feed_id FROM feeds WHERE legacy),
w AS (SELECT feed_id, seq_no, arg_min(nonce, oid) AS nonce, arg_min(mine_duration, oid) AS mine_duration,
             min(oid) AS oid FROM parsed WHERE status = 'accepted' AND feed_id IN (SELECT feed_id FROM lf)
      GROUP BY feed_id, seq_no),
l AS (SELECT * FROM ledger_blocks WHERE feed_id IN (SELECT feed_id FROM lf)),
k AS (SELECT feed_id, seq_no FROM w UNION SELECT feed_id, seq_no FROM l)
SELECT k.feed_id, k.seq_no,
  CASE WHEN w.oid IS NULL THEN 'only_ledger'
       WHEN NOT EXISTS (SELECT 1 FROM l WHERE l.feed_id = k.feed_id AND l.seq_no = k.seq_no) THEN 'only_docs'
       WHEN EXISTS (SELECT 1 FROM l WHERE l.feed_id = k.feed_id AND l.seq_no = k.seq_no
                    AND l.nonce = w.nonce AND l.mine_duration = w.mine_duration) THEN 'match'
       ELSE 'differs' END AS status,
  w.oid
FROM k LEFT JOIN w USING (feed_id, seq_no)
"""
