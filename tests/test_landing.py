"""Folders of landed files: statements as a stream, price histories as one table."""

import os
import random
import re
from datetime import date

import duckdb

from finspark.plans import filings, market
from finspark.streaming import filings as landing
from tests.helpers import assert_same_rows


def land(folder, docs):
    folder.mkdir(exist_ok=True)
    for name, landed_at, body in docs:
        (folder / name).write_text(body, encoding="utf-8", newline="")
        os.utime(folder / name, (landed_at, landed_at))


def test_statements_land_in_any_order_and_across_restarts(spark, sf, tmp_path):
    docs = duckdb.sql(f"SELECT file_name, epoch(landed_at), body FROM '{sf}/statement_docs.parquet'").fetchall()
    newest = max(docs, key=lambda doc: doc[1])
    # Made up for the test: a broken file, newer than all others of its company.
    docs.append((f"{newest[0][:9]}_29991231.json", newest[1] + 86400, "{broken"))
    random.Random(4).shuffle(docs)
    docs.sort(key=lambda doc: doc is not newest)  # the newest lands first, older ones follow
    paths = [str(tmp_path / name) for name in ("files", "table", "checkpoint")]
    for part in (docs[:5], docs[5:14], docs[14:], []):
        land(tmp_path / "files", part)
        got = landing.statements_of_folder(spark, *paths, max_files_per_trigger=4)
    assert_same_rows(got, filings.statements_wide(spark, sf), [0, 1])
    kept_aside = {(r["file_name"], r["reason"]) for r in landing.read_quarantine(spark, paths[1]).collect()}
    parsed = filings.parsed_documents(spark, sf).where("status != 'ok'").collect()
    assert kept_aside == {(r["file_name"], r["status"]) for r in parsed} | {(f"{newest[0][:9]}_29991231.json", "unparsable")}


def test_newer_document_takes_quarters_away(spark, tmp_path):
    def document(*periods):
        quarterly = {"Fiscal Year": list(periods), "Preliminary": [0] * len(periods),
                     "Ratios": {"Quick Ratio": [1.5] * len(periods)}}
        return str({"financials": {"quarterly": quarterly}}).replace("'", '"')

    paths = [str(tmp_path / name) for name in ("files", "table", "checkpoint")]
    land(tmp_path / "files", [("600000.SH_1.json", 1_500_000_000, document("2019-03", "2019-06"))])
    assert landing.statements_of_folder(spark, *paths).count() == 2
    land(tmp_path / "files", [("600000.SH_2.json", 1_600_000_000, document("2019-06"))])
    assert [r["date"] for r in landing.statements_of_folder(spark, *paths).collect()] == [date(2019, 6, 30)]
    land(tmp_path / "files", [("600000.SH_3.json", 1_700_000_000, document("unknown"))])
    assert landing.statements_of_folder(spark, *paths).count() == 0


def test_price_files_are_read_by_header(spark, tmp_path):
    folder, table = tmp_path / "files", str(tmp_path / "table")
    folder.mkdir()
    (folder / "600123.SH.csv").write_text(
        "date,price,Graham Number,paused\n2020-02-28,1.5,NaN,false\n2020-02-30,2,,true\n\n")
    (folder / "000001.SZ.csv").write_text(
        '\ufeff"Graham Number","Earnings Power Value (EPV)",date,unknown\r\n7,-1e3,2020-03-02,x\r\n', newline="")
    (folder / "000002.SZ.csv").write_text("date,price\n")
    for _ in range(2):
        rows = market.load_price_files(spark, str(folder), table).select("code", "date", "paused", "price", "graham_number", "epv")
        assert sorted(map(tuple, rows.collect()), key=str) == [
            ("000001.SZ", date(2020, 3, 2), None, None, 7.0, -1000.0),
            ("600123.SH", None, True, 2.0, None, None),
            ("600123.SH", date(2020, 2, 28), False, 1.5, None, None)]
