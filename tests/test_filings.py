import json
import os
import random
import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from finspark.operators import statements as ST
from finspark.plans import filings as FL
from tests.helpers import assert_same_rows, duck, rows_of


@pytest.mark.parametrize("job, sql, key", [
    (FL.exchange_symbols, FL.EXCHANGE_SYMBOLS_SQL, [0]),
    (FL.common_universe, FL.COMMON_UNIVERSE_SQL, [0]),
    (FL.indicator_response_split, FL.INDICATOR_RESPONSE_SPLIT_SQL, [0]),
    (FL.load_watermark, FL.LOAD_WATERMARK_SQL, [0]),
    (FL.staged_folder_read, FL.STAGED_FOLDER_READ_SQL, [0]),
])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql, key):
    d = request.getfixturevalue(which)
    assert_same_rows(job(spark, d), duck(d, sql), key)


def test_exchange_symbol_forms(spark):
    from finspark.functions.columns import exchange_symbol
    df = spark.createDataFrame([("600519.SH",), ("000002.SZ",), ("60051.SH",), (None,)], "code string")
    assert [r[0] for r in df.select(exchange_symbol("code")).collect()] == ["SHSE:600519", "SZSE:000002", None, None]


def _docs(spark, bodies):
    rows = [(f"600000.SH_2020010{i}.json", None, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp, body string")


# A statement document made up for the test (vendor-style names and markers).
GOLDEN = {"financials": {"quarterly": {
    "Fiscal Year": ["2020-02", "2020-06"], "Preliminary": [0, 0],
    "balance": {"Common Stock": ["12.5", "0"]},
    "ratios": {"Operating Margin %": ["25", "-"], "Interest Coverage": ["No Debt", "8"]}}}}


def test_statement_golden_case(spark):
    long = ST.documents_long(ST.parse_documents(_docs(spark, [json.dumps(GOLDEN)])))
    wide = {r["date"]: r for r in ST.statements_to_wide(long).collect()}
    assert set(wide) == {date(2020, 3, 31), date(2020, 6, 30)}
    a, b = wide[date(2020, 3, 31)], wide[date(2020, 6, 30)]
    assert a["common_s"] == pytest.approx(12.5e6) and a["operating_margin"] == pytest.approx(0.25)
    assert a["Int_coverage"] is None and b["common_s"] is None and b["operating_margin"] is None
    assert b["Int_coverage"] == 8.0 and a["z_score"] is None


def test_document_status(spark):
    bodies = ["﻿" + json.dumps(GOLDEN), '{"financials": {"quarterly": {"Fiscal Year": [], "Preliminary": []}}}',
              '{"financials": {"quart', "", '{"error": "not found"}', "[1, 2]"]
    got = {r["file_name"][-6]: (r["status"], r["n_periods"]) for r in ST.parse_documents(_docs(spark, bodies)).collect()}
    assert got == {"0": ("ok", 2), "1": ("no_periods", None), "2": ("unparsable", None),
                   "3": ("unparsable", None), "4": ("no_periods", None), "5": ("unparsable", None)}


def test_quarter_end(spark):
    from finspark.functions.columns import quarter_end
    df = spark.createDataFrame([("2020-02",), ("2020-13",), ("2019-12",), ("bad",)], "p string")
    assert [r[0] for r in df.select(quarter_end("p")).collect()] == [date(2020, 3, 31), None, date(2019, 12, 31), None]


def test_indicator_pairs_tolerate_short_and_reordered_lists(spark):
    # a made-up response: names padded and reordered, one value missing
    rows = [(1, "600000.SH", date(2020, 3, 31), None, 3, 0, [" PETTM", "CFOTTM", "CFITTM"], ["12.5", "None"])]
    df = spark.createDataFrame(rows, "response_id long, code string, date date, fetched_at timestamp, "
                                     "group_no int, error_code int, indicators array<string>, "
                                     "indicator_values array<string>")
    r = ST.indicators_wide(df).first()
    assert r["pe_ttm"] == 12.5 and r["cfo_ttm"] is None and r["cfi_ttm"] is None


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_statement_cells_keep_their_spelling(spark, request, which):
    d = request.getfixturevalue(which)
    bodies = dict(spark.read.parquet(os.path.join(d, "statement_docs.parquet")).select("file_name", "body").collect())
    expected = []
    for name in {r["file_name"] for r in FL.statement_docs_parse(spark, d).where("status = 'ok'").collect()}:
        doc = json.loads(bodies[name].removeprefix(ST.BOM), parse_int=str, parse_float=str)["financials"]["quarterly"]
        expected += [(name, section, metric, i, doc["Fiscal Year"][i], cell)
                     for section, metrics in doc.items() if isinstance(metrics, dict)
                     for metric, cells in metrics.items() for i, cell in enumerate(cells[:len(doc["Fiscal Year"])])]
    got = FL.statements_long(spark, d).drop("code").distinct()
    assert sorted(map(repr, rows_of(got))) == sorted(map(repr, expected))


def test_numbers_are_quoted_only_where_they_are_values(spark):
    # made-up JSON texts, valid and not
    texts = ['[1, -2.50,1e3 ,"a, 5, \\" 6]",{"b":0}]', "[01]", "{1: 2}", "[1 2]", "[.5]", "[1.]", "[-]", '["x"5]', "[" + "7.0," * 50_000 + "8]"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(
        F.try_parse_json(ST.quote_numbers(F.col("t"))).cast("array<string>")).collect()]
    assert got[0][:4] == ["1", "-2.50", "1e3", 'a, 5, " 6]'] and got[1:-1] == [None] * 7
    assert got[-1] == ["7.0"] * 50_000 + ["8"]


def test_statement_metrics_missing_law(spark, sf):
    missing = FL.missing_statement_metrics(spark, sf).groupBy("code").count().collect()
    latest = ST.latest_documents(FL.parsed_documents(spark, sf))
    present = ST.documents_long(latest).select("code", F.trim("metric").alias("m")).distinct() \
        .where(F.col("m").isin(*[v for v, _ in ST.STATEMENT_METRICS])).groupBy("code").count()
    found = {r["code"]: r["count"] for r in present.collect()}
    for r in missing:
        assert found.get(r["code"], 0) + r["count"] == 20


def test_keyed_append_is_idempotent(spark, sf):
    path = tempfile.mkdtemp(prefix="facts-")
    once = FL.keyed_append(spark, sf, table_path=path)
    twice = FL.keyed_append(spark, sf, table_path=path)
    assert once.count() == twice.count() == FL.statements_wide(spark, sf).count()
    assert twice.groupBy("code", "date").count().where(F.col("count") > 1).isEmpty()


def test_delete_by_date_twice_equals_once(spark, sf):
    path = tempfile.mkdtemp(prefix="universe-")
    day = date(2010, 1, 1)
    universe = spark.read.parquet(os.path.join(sf, "stock_universe.parquet"))
    day = universe.agg(F.max("ipo_date")).first()[0]
    once = FL.delete_by_date(spark, sf, day, table_path=path).collect()
    twice = FL.delete_by_date(spark, sf, day, table_path=path).collect()
    assert sorted(once) == sorted(twice)
    assert all(r["ipo_date"] != day for r in once)
    removed = universe.where(F.col("ipo_date") == day)
    restored = FL.reload_day(spark, path, removed, universe.schema)
    assert sorted(restored.collect()) == sorted(universe.collect())


def test_backlog_laws(spark, sf):
    batch = FL.filing_backlog_batch(spark, sf)
    assert batch.where(F.col("rank") > 200).isEmpty()
    backlog = FL._backlog(spark, sf, None, None)
    remaining = FL.remaining_backlog(spark, sf)
    loaded = batch.join(FL.loadable_filings(spark, sf), ["code", "report_date"], "left_semi")
    assert backlog.count() == loaded.count() + remaining.count()


def test_csv_export_round_trip(spark, sf):
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    first = FL.facts_csv_export(spark, sf, path, "overwrite")
    merged = FL.indicator_groups_merge(spark, sf)
    assert sorted(rows_of(first)) == sorted(rows_of(merged))
    both = FL.facts_csv_export(spark, sf, path, "append")
    assert both.count() == 2 * merged.count()
    for f in os.listdir(path):
        if f.endswith(".csv"):
            lines = open(os.path.join(path, f), encoding="utf-8").read().splitlines()
            assert sum(line.startswith("code,date,") for line in lines) == 1


def test_utc_date_ignores_session_zone(spark):
    from datetime import datetime, timezone
    from finspark.functions.columns import utc_date
    df = spark.createDataFrame([(datetime(2020, 1, 1, 23, 30, tzinfo=timezone.utc),)], "ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        assert df.select(utc_date("ts")).first()[0] == date(2020, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_filing_gaps(spark, request, which):
    data = request.getfixturevalue(which)
    universe = {code for code, in duck(data, "SELECT code FROM stock_universe")}
    latest = {}
    for _, code, day, actual in sorted(duck(data, "SELECT seq, code, report_date, actual_disclosure_date FROM disclosures")):
        latest[code, day] = actual
    responses = {}
    for r in FL.indicator_response_split(spark, data).collect():
        responses.setdefault((r["code"], r["date"]), {}).setdefault(r["group_no"], set()).add(r["status"])
    covered = {(r["code"], r["date"]) for r in FL.statements_wide(spark, data).collect()}
    documents = {}
    for r in FL.statement_docs_parse(spark, data).collect():
        documents.setdefault(r["code"], set()).add(r["status"])
    want = []
    for (code, day), actual in latest.items():
        seen = responses.get((code, day), {})
        missing = [g for g in (1, 2, 3) if "ok" not in seen.get(g, ())]
        gap = (None if (code, day) in covered else "no_document" if code not in documents
               else "quarter_absent" if "ok" in documents[code] else "unusable")
        if code in universe and actual and (missing or gap):
            want.append((code, day, actual, missing, [g for g in missing if g in seen], gap))
    assert want and sorted(map(tuple, FL.filing_gaps(spark, data).collect()), key=repr) == sorted(want, key=repr)
