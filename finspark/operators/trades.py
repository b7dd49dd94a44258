"""Fair-value crossover trades.

``match_trades`` is the only sequential step: the stop level of a trade
depends on earlier trades, so no window can express it.  It runs as a
grouped pandas function per stock, which matches all value lines of the same
bars, so the price panel is shuffled once.  A group is bounded by the number
of trading days, never by the table size.  Everything after it (returns,
risk, win/loss, ledger) is windows over the trades alone.

Matching rules, per series in date order, starting flat with
``high = low = stop = 0`` (carried across trades).  On each bar after the
first, with ``c, f`` the adjusted close and line and ``pc, pf`` their
previous values (a comparison with a missing value is false):

1. long and ``c < f``: ``low = c`` when ``low == 0``, ``pc > pf`` or ``c < low``;
2. long and ``c > f``: ``high = c`` when ``high == 0``, ``pc < pf`` or ``c > high``;
3. win rule: long, ``c > entry``, ``pc >= pf`` and ``c < f``;
4. loss rule: long and ``c < stop``; on either rule exit at ``c``, typed
   ``StopLoss`` when the loss rule fired, else ``Stopwin``;
5. then, if flat, ``0 < pc <= pf`` and ``c > f``: buy at ``c`` with
   ``stop = low``.

Capital starts at the unadjusted price on the first entry's date and is
multiplied by ``exit / entry`` (adjusted prices) at each exit.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finspark.session import ship_package

TRADE_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()), T.StructField("line", T.StringType()),
    T.StructField("trade_no", T.IntegerType()), T.StructField("entry_date", T.DateType()),
    T.StructField("entry_price", T.DoubleType()), T.StructField("stop", T.DoubleType()),
    T.StructField("exit_date", T.DateType()), T.StructField("exit_price", T.DoubleType()),
    T.StructField("exit_type", T.StringType()), T.StructField("win_rule", T.BooleanType()),
    T.StructField("loss_rule", T.BooleanType()), T.StructField("high_at_exit", T.DoubleType()),
    T.StructField("low_at_exit", T.DoubleType()), T.StructField("bars_held", T.IntegerType()),
    T.StructField("capital_at_entry", T.DoubleType()), T.StructField("capital_at_exit", T.DoubleType()),
    T.StructField("daily_deviation", T.DoubleType()),
])

ANNUAL_BARS = 250
RISK_FREE = 0.04


def _deviation(returns: np.ndarray) -> float:
    """Sample standard deviation of the known daily returns; NaN for fewer than two."""
    known = returns[np.isfinite(returns)]
    return float(known.std(ddof=1)) if len(known) > 1 else math.nan


def _match_line(code: str, name: str, dates: np.ndarray, raw: np.ndarray, close: np.ndarray, line: np.ndarray,
                returns: np.ndarray) -> list[dict]:
    rows = []
    long = False
    high = low = stop = 0.0
    entry = entry_i = None
    capital = None
    current = None
    for i in range(1, len(close)):
        c, f, pc, pf = close[i], line[i], close[i - 1], line[i - 1]
        if long:
            if c < f and (low == 0 or pc > pf or c < low):
                low = c
            if c > f and (high == 0 or pc < pf or c > high):
                high = c
            win = bool(c > entry and pc >= pf and c < f)
            loss = bool(c < stop)
            if win or loss:
                capital = capital * (c / entry)
                current.update(exit_date=dates[i], exit_price=c,
                               exit_type="StopLoss" if loss else "Stopwin",
                               win_rule=win, loss_rule=loss, high_at_exit=high, low_at_exit=low,
                               bars_held=i - entry_i, capital_at_exit=capital,
                               daily_deviation=_deviation(returns[entry_i + 1:i + 1]))
                rows.append(current)
                current = None
                long = False
        if not long and 0 < pc <= pf and c > f:
            if capital is None:
                capital = raw[i]
            long, entry, entry_i, stop = True, c, i, low
            current = dict(code=code, line=name, trade_no=len(rows) + 1, entry_date=dates[i],
                           entry_price=c, stop=stop, exit_date=None, exit_price=None, exit_type=None,
                           win_rule=None, loss_rule=None, high_at_exit=None, low_at_exit=None,
                           bars_held=None, capital_at_entry=capital, capital_at_exit=None, daily_deviation=None)
    if current is not None:
        rows.append(current)
    return rows


def match_trades(bars: DataFrame, lines: list[str]) -> DataFrame:
    """Trades of every stock and value line.

    ``bars`` has ``code, date, price, price_f`` and one column of adjusted
    values for each of ``lines``."""
    ship_package(bars.sparkSession)

    def match(stock: pd.DataFrame) -> pd.DataFrame:
        stock = stock.sort_values("date", kind="mergesort")
        dates = stock["date"].to_numpy()
        raw, close, *values = (stock[c].to_numpy(dtype="float64", na_value=np.nan) for c in ("price", "price_f", *lines))
        with np.errstate(divide="ignore", invalid="ignore"):
            returns = np.append(np.nan, close[1:] / close[:-1] - 1)
        rows = [trade for name, line in zip(lines, values)
                for trade in _match_line(stock["code"].iloc[0], name, dates, raw, close, line, returns)]
        return pd.DataFrame(rows, columns=TRADE_SCHEMA.fieldNames()).astype(
            {"trade_no": "int32", "bars_held": "Int32", "win_rule": "boolean", "loss_rule": "boolean"})

    return bars.select("code", "date", "price", "price_f", *lines).groupBy("code").applyInPandas(match, TRADE_SCHEMA)


def closed_trade_measures(trades: DataFrame) -> DataFrame:
    """Measures of every closed trade, from running windows over ``(code, line)``.

    ``ret`` and ``expected_stop_loss`` are relative to the entry price.
    ``annualised`` uses the bars held in this and all earlier closed trades.
    ``volatility`` is the annualised deviation of the daily returns after the
    entry through the exit, null when it is zero or has fewer than two.
    ``win_rate`` and ``gain_loss`` count money up to this exit, and
    ``price_range`` is ``(high - low) / low`` at the exit, not a peak-to-trough
    drawdown."""
    closed = trades.where(F.col("exit_date").isNotNull())
    w = (Window.partitionBy("code", "line").orderBy("trade_no")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ret = F.col("exit_price") / F.col("entry_price") - 1
    cum = F.sum("bars_held").over(w).cast("int")
    amount = F.col("capital_at_exit") - F.col("capital_at_entry")
    wins = F.sum(F.when(F.col("win_rule"), 1).otherwise(0)).over(w)
    profit = F.sum(F.when(F.col("win_rule"), amount).otherwise(0.0)).over(w)
    loss = F.sum(F.when(F.col("loss_rule"), amount).otherwise(0.0)).over(w)
    low, high = F.col("low_at_exit"), F.col("high_at_exit")
    return closed.select(
        "code", "line", "trade_no", ret.alias("ret"),
        (F.col("stop") / F.col("entry_price") - 1).alias("expected_stop_loss"), cum.alias("cum_bars"),
        (wins / F.count(F.lit(1)).over(w)).alias("win_rate"),
        F.when(loss == 0, F.lit(0.0)).otherwise(-profit / loss).alias("gain_loss"),
        F.when(low != 0, (high - low) / low).alias("price_range"),
        F.when(F.col("daily_deviation") > 0, F.col("daily_deviation") * math.sqrt(ANNUAL_BARS)).alias("volatility"),
        "exit_date", "exit_type", "exit_price", "capital_at_exit",
    ).withColumn("annualised", F.pow(1 + F.col("ret"), F.lit(float(ANNUAL_BARS)) / F.col("cum_bars")) - 1
    ).withColumn("sharpe", F.try_divide(F.col("annualised") - RISK_FREE, F.col("volatility")))
