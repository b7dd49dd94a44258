from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from finspark.operators import trades as TR
from finspark.plans import filings as FL
from finspark.plans import market as M
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_adjusted_lines_and_crossovers_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same_rows(M.adjusted_value_lines(spark, d), duck(d, M.ADJUSTED_VALUE_LINES_SQL), [0, 1])
    assert_same_rows(M.line_crossovers(spark, d), duck(d, M.LINE_CROSSOVERS_SQL), [0, 1, 2])


def _golden_trades(spark):
    """The eight-bar case, made up for the test: price_f and line per bar,
    price twice price_f."""
    closes = [9, 11, 13, 12, 15, 13, 11, 12]
    lines = [10, 10, 10, 14, 14, 14, 10, 13]
    start = date(2020, 1, 1)
    rows = [("T", start + timedelta(days=i), 2.0 * c, float(c), float(f)) for i, (c, f) in enumerate(zip(closes, lines))]
    return TR.match_trades(spark.createDataFrame(rows, "code string, date date, price double, price_f double, L double"), ["L"])


def test_golden_ledger(spark):
    rows = M.ledger(_golden_trades(spark)).orderBy("date", F.desc("side")).collect()
    got = [(r["date"].day - 1, r["TradeType"], r["nTradePrice"], r["nExpectedStopLoss_r"], r["nTradeProfit_r"],
            r["nTradeProfitAnaly_r"], r["nTradeProfitVolatility_r"], r["nSharpe_r"], r["nWin_r"], r["nGainLoss_r"],
            r["nMaxDrawdown_r"], r["nCapital"]) for r in rows]
    want = [
        (1, "buy", 11, -1, 0, 0, 0, 0, 0, 0, 0, 22),
        (3, "Stopwin", 12, 0, 0.0909091, 52912.9, 2.89282, 18291.1, 1, 0, 0.0833333, 24),
        (4, "buy", 15, -0.2, 0, 0, 0, 0, 0, 0, 0, 24),
        (6, "StopLoss", 11, 0, -0.266667, -1, 0.22934, -4.53475, 0.5, 0.3125, -0.153846, 17.6),
        (6, "buy", 11, 0.181818, 0, 0, 0, 0, 0, 0, 0, 17.6),
        (7, "StopLoss", 12, 0, 0.0909091, 76.5225, None, None, 0.666667, 0.75, -0.0833333, 19.2),
    ]
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:2] == w[:2]
        for x, y in zip(g[2:], w[2:]):
            if y is None:
                assert x is None
            else:
                assert x == pytest.approx(y, rel=1e-5, abs=1e-9)


def test_both_rules_flagged_and_counted(spark):
    trades = _golden_trades(spark).orderBy("trade_no").collect()
    assert [(t["win_rule"], t["loss_rule"]) for t in trades] == [(True, False), (False, True), (True, True)]
    assert [t["bars_held"] for t in trades] == [2, 2, 1]


def test_signals_alternate_and_commissions(spark, sf):
    orders = M.fair_value_position_signals(spark, sf).collect()
    by_series = {}
    for o in sorted(orders, key=lambda o: (o["code"], o["line"], o["signal_date"])):
        by_series.setdefault((o["code"], o["line"]), []).append(o["side"])
    for sides in by_series.values():
        assert sides[0] == "buy"
        assert all(a != b for a, b in zip(sides, sides[1:]))
    fees = M.trade_commissions(spark, sf).collect()
    assert len(fees) == len(orders)
    for f in fees:
        assert f["fee"] == pytest.approx(max(100000 * f["rate"], 5.0))
        if f["order_date"] >= date(2013, 1, 1):
            assert f["rate"] == (0.0003 if f["side"] == "buy" else 0.0013)
        elif f["order_date"] < date(2009, 1, 1):
            assert f["rate"] == (0.003 if f["side"] == "buy" else 0.004)


def test_entries_and_exits_alternate(spark, sf):
    trades = M.trade_matches(spark, sf).collect()
    by_series = {}
    for t in trades:
        by_series.setdefault((t["code"], t["line"]), []).append(t)
    for ts in by_series.values():
        ts.sort(key=lambda t: t["trade_no"])
        assert [t["trade_no"] for t in ts] == list(range(1, len(ts) + 1))
        for a, b in zip(ts, ts[1:]):
            assert a["exit_date"] is not None and a["exit_date"] <= b["entry_date"]


def test_ema_crosses_are_strict(spark, sf):
    rows = M.ema_crossovers(spark, sf).collect()
    assert all((r["ema_short"] > r["ema_long"]) == (r["direction"] == "up") for r in rows)


def test_line_comparison_matches_single_trades(spark, sf):
    trades = M.trade_matches(spark, sf).collect()
    bars = {}
    for r in sorted(M.prices(spark, sf).select("code", "date", "price_f").collect()):
        bars.setdefault(r["code"], []).append(r["price_f"])
    for row in M.value_line_comparison(spark, sf).collect():
        own = [t for t in trades if t["line"] == row["line"]]
        closed = [t["exit_price"] / t["entry_price"] for t in own if t["exit_date"]]
        growth = dict.fromkeys(bars, 1.0)
        for t in own:
            growth[t["code"]] *= (t["exit_price"] if t["exit_date"] else bars[t["code"]][-1]) / t["entry_price"]
        hold = {c: p[-1] / p[0] for c, p in bars.items()}
        assert row["n_trades"] == len(closed)
        assert row["win_rate"] == (pytest.approx(sum(r > 1 for r in closed) / len(closed)) if closed else None)
        assert row["mean_return"] == (pytest.approx(sum(closed) / len(closed) - 1) if closed else None)
        assert row["mean_growth"] == pytest.approx(sum(growth.values()) / len(bars))
        assert row["mean_hold_growth"] == pytest.approx(sum(hold.values()) / len(bars))
        assert row["share_ahead"] == pytest.approx(sum(growth[c] > hold[c] for c in bars) / len(bars))


def test_filed_values_wait_for_their_disclosure(spark):
    """Made-up filings: the March quarter is disclosed after the June quarter, the last one never."""
    day = lambda d: date(2020, 7, d)
    bars = spark.createDataFrame([("A", day(d), 10.0 + d, 2.0) for d in range(1, 7)] + [("B", day(1), 1.0, 1.0)],
                                 "code string, date date, price_f double, f_factor double")
    filed = spark.createDataFrame(
        [("A", date(2019, 12, 31), day(2), 1.0), ("A", date(2020, 6, 30), day(4), None),
         ("A", date(2020, 3, 31), day(5), 3.0), ("A", date(2020, 9, 30), None, 9.0)],
        "code string, report_date date, disclosed date, epv double")
    for name in list(M.FILED_LINES)[:-1]:
        filed = filed.withColumn(name, F.col("epv") + 1)
    got = {(r["code"], r["date"].day): (r["report_date"] and r["report_date"].month, r["epv_f"], r["graham_number_f"])
           for r in M.attach_filed_values(bars, filed).collect()}
    assert got == {("A", 1): (None, None, None), ("A", 2): (12, 2.0, 4.0), ("A", 3): (12, 2.0, 4.0),
                   ("A", 4): (6, None, None), ("A", 5): (6, None, None), ("A", 6): (6, None, None), ("B", 1): (None, None, None)}


def test_filed_panel_agrees_with_wide_statements(spark, sf):
    panel = M.filed_value_panel(spark, sf)
    bars = M.prices(spark, sf)
    assert panel.count() == bars.count()
    wide = FL.statements_wide(spark, sf).select("code", F.col("date").alias("report_date"), "peter_lynch_value", "epv_value")
    both = panel.join(bars.select("code", "date", "f_factor"), ["code", "date"]).join(wide, ["code", "report_date"])
    assert both.count() > 0
    assert both.where(~F.col("epv_f").eqNullSafe(F.col("epv_value") * F.col("f_factor"))
                      | ~F.col("peter_lynch_fair_value_f").eqNullSafe(F.col("peter_lynch_value") * F.col("f_factor"))).isEmpty()


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_value_line_portfolio(spark, request, which):
    data = request.getfixturevalue(which)
    bars, orders = {}, {}
    for code, day, price in sorted(duck(data, "SELECT code, date, price_f FROM prices")):
        bars.setdefault(code, []).append((day, price))
    for o in M.fair_value_position_signals(spark, data).collect():
        orders.setdefault((o["line"], o["code"]), {})[o["order_date"]] = o["side"]
    got = {(r["line"], r["date"]): r for r in M.value_line_portfolio(spark, data).collect()}
    days = sorted({day for series in bars.values() for day, _ in series})
    assert len(got) == len(M.VALUE_LINES) * len(days)
    for line in M.VALUE_LINES:
        moves = {day: [] for day in days}
        for code, series in bars.items():
            side = None
            for (before, old), (day, new) in zip(series, series[1:]):
                side = orders.get((line, code), {}).get(before, side)
                if side == "buy" and old and new and old > 0 and new > 0:
                    moves[day].append(new / old - 1)
        value = top = 1.0
        for day in days:
            mean = sum(moves[day]) / len(moves[day]) if moves[day] else 0.0
            value *= 1 + mean
            top = max(top, value)
            row = got[line, day]
            assert row["n_held"] == len(moves[day])
            assert (row["daily_return"], row["value"], row["drawdown"]) == pytest.approx((mean, value, 1 - value / top), abs=1e-9)
