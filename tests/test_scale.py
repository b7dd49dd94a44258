"""Cases that only show on larger groups or unusual tables. All rows are made up for the tests."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from finspark.operators.ranking import ks_ar, running_counts
from finspark.operators.statements import parse_documents
from finspark.plans import chat, filings, scorecard, segment
from tests.helpers import duck, rows_of


def test_running_counts_of_one_large_group(spark):
    rows = spark.range(300_000).select(F.lit("g").alias("g"), F.pmod(F.col("id") * 7919, F.lit(300_007)).alias("at"),
                                       F.lit(1).alias("one"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = running_counts(rows, "g", "at", ["one"], partitions=16).select("at", "cum_one").toPandas()
        scored = spark.range(300_000).select((F.xxhash64("id") % 100_000).cast("double").alias("s"),
                                             (F.xxhash64("id") % 3 == 0).cast("int").alias("label"))
        ks = ks_ar(scored, "s").first()["ks"]
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert (got.sort_values("at")["cum_one"].to_numpy() == np.arange(1, 300_001)).all()
    table = scored.toPandas().groupby("s")["label"].agg(["sum", "count"]).sort_index()
    bad, good = table["sum"].cumsum() / table["sum"].sum(), (table["count"] - table["sum"]).cumsum()
    assert ks == pytest.approx((bad - good / good.iloc[-1]).abs().max())


def test_text_after_a_document_makes_it_unparsable(spark):
    good = json.dumps({"financials": {"quarterly": {"Fiscal Year": ["2020-03"], "Preliminary": [0], "s": {"m": [1]}}}})
    docs = spark.createDataFrame([("a", good), ("b", good + " x"), ("c", good + "," + good), ("d", "﻿" + good), ("e", "")],
                                 "file_name string, body string").withColumn("landed_at", F.current_timestamp())
    assert dict(parse_documents(docs).select("file_name", "status").collect()) == {
        "a": "ok", "b": "unparsable", "c": "unparsable", "d": "ok", "e": "unparsable"}


def test_chat_jobs_never_read_thumbnails(spark, sf):
    for job in (chat.chat_messages_flat, chat.event_kinds, chat.keyword_routes, chat.contact_requests):
        assert "imageBytes" not in job(spark, sf)._jdf.queryExecution().executedPlan().toString()


def test_multi_hot_has_no_limit_on_levels(spark):
    loans = spark.range(12_000).select(F.col("id").cast("string").alias("CUST_ID"), *[
        (F.col("id").cast("string") if c == "Business_Type_Code" else F.lit("1")).alias(c) for c in segment.CATEGORICAL])
    levels = segment.category_levels(loans)
    assert levels.select(F.size("all_levels")).first()[0] == 12_000 + len(segment.CATEGORICAL) - 1
    one = segment.multi_hot(loans.where("CUST_ID = '7'"), levels)
    assert one.count() == 12_006 and one.where("has_level = 1").count() == len(segment.CATEGORICAL)


def test_group_activity_daily(spark, sf):
    got = {(r["group_id"], r["day"]): r for r in chat.group_activity_daily(spark, sf).collect()}
    events = {}
    for seq, at, kind, messages, member in duck(sf, "SELECT DISTINCT ON (seq) seq, event_time, type, messages, member_event FROM chat_events"):
        events[seq] = at, kind, messages, member
    talk, moves = {}, {}
    for at, kind, messages, member in events.values():
        for m in (messages or []) if kind == 202 else []:
            groups = [w for w in (m["wxidFrom"], m["wxidTo"]) if (w or "").endswith("@chatroom")]
            if groups:
                content = m["content"] or ""
                speaker = content.split(":\n")[0] if groups[0] == m["wxidFrom"] and ":\n" in content else ""
                talk.setdefault((groups[0], at.date()), []).append(speaker)
        if kind == 204 and member and member["wxid"]:
            for name in ("wxidJoin", "wxidLeave"):
                for _ in member[name] or []:
                    moves.setdefault((member["wxid"], at.date()), []).append(name)
    assert set(got) == set(talk) | set(moves)
    for key, r in got.items():
        speakers = [s for s in talk.get(key, []) if s]
        top = min(set(speakers), key=lambda s: (-speakers.count(s), s.encode())) if speakers else None
        assert tuple(r)[2:] == (len(talk.get(key, [])), len(set(speakers)), top,
                                moves.get(key, []).count("wxidJoin"), moves.get(key, []).count("wxidLeave"))


def test_loan_column_screen(spark, sf):
    got = rows_of(segment.loan_column_screen(spark, sf))
    assert len(got) == 26 and {c for c, *_, dropped in got if dropped} >= {"Edu_Level", "Job", "Industry"}
    total = duck(sf, f"SELECT count(*), count(Edu_Level) FROM ({segment.LOANS_DEDUP_FIRST_SQL})")[0]
    assert next(r for r in got if r[0] == "Edu_Level")[1:3] == (total[0] - total[1], (total[0] - total[1]) / total[0])


def test_cutoffs(spark):
    scored = spark.createDataFrame([(10.5, 1), (10.1, 0), (12.0, 1), (13.9, 0)], "score double, label int")
    assert rows_of(scorecard.cutoffs(scored).orderBy("points")) == [
        (10, 2, 1, 1.0, 0.5, 0.0), (12, 1, 1, 0.5, 0.5, 0.5), (13, 1, 0, 0.25, 0.0, 1.0)]


def test_missing_metrics_skip_codes_with_an_unusable_latest_document(spark, sf):
    parsed = filings.parsed_documents(spark, sf).select("code", "file_name", "landed_at", "status").toPandas()
    last = parsed.sort_values(["landed_at", "file_name"]).groupby("code").last()
    codes = {r["code"] for r in filings.missing_statement_metrics(spark, sf).select("code").distinct().collect()}
    assert codes <= set(last.index[last["status"] == "ok"])
