"""Fair-value crossover signals and trade ledgers over a daily price panel.

Every stock and all seven per-share value lines are handled in one job:
the price panel is partitioned by stock once, all lines are compared there,
and only crosses and trades become rows of their own.  Parallelism grows with
the number of stocks, and a group never holds more than one stock's history.
"""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finspark.functions.columns import nan_to_null, parse_date
from finspark.operators import trades as TR
from finspark.operators.statements import metrics_by_quarter
from finspark.operators.tables import read_latest, versions, write_version
from finspark.plans.filings import latest_long
from finspark.session import ship_package, work_dir
from finspark.sources.files import read_csv_by_header
from finspark.sources.tables import PRICES, VALUE_LINES, read_table

# Dated commission schedule: (valid from, buy rate, sell rate), newest first.
COMMISSION_SCHEDULE = [
    (date(2013, 1, 1), 0.0003, 0.0013),
    (date(2011, 1, 1), 0.001, 0.002),
    (date(2009, 1, 1), 0.002, 0.003),
    (None, 0.003, 0.004),
]
MIN_COMMISSION = 5.0
ORDER_VALUE = 100000.0

# Columns of the strategy's price files, one file per stock, and their headers there.
PRICE_FILE_HEADERS = {
    "date": "date", "paused": "paused", "price": "price", "price_f": "price_f", "f_factor": "f_factor",
    "bps_stock": "bps_stock", "dividend_stock": "dividend_stock",
    "iv_projected_fcf": "Intrinsic Value: Projected FCF", "median_ps_value": "Median PS Value",
    "peter_lynch_fair_value": "Peter Lynch Fair Value", "graham_number": "Graham Number",
    "epv": "Earnings Power Value (EPV)",
}


def prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prices")


def load_price_files(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Load a folder of price histories, one ``<code>.csv`` per stock, into one typed table.

    Text that is no day, number or flag gives null.  Each import replaces the
    table with the rows of all files, so repeating one changes nothing."""
    texts = read_csv_by_header(spark, folder, PRICE_FILE_HEADERS)

    def typed(field: T.StructField) -> Column:
        if field.name == "code":
            return F.regexp_replace("file_name", r"\.csv$", "").alias("code")
        if field.name == "date":
            return parse_date("date").alias("date")
        value = F.col(field.name).try_cast(field.dataType)
        return (nan_to_null(value) if field.dataType == T.DoubleType() else value).alias(field.name)

    path = table_path or work_dir(spark, "prices")
    write_version(texts.select(*map(typed, PRICES)), path, max(versions(spark, path), default=-1) + 1)
    return read_latest(spark, path, PRICES)


def adjust_values(df: DataFrame, lines=VALUE_LINES, factor: str = "f_factor") -> DataFrame:
    """Each value line times the adjustment factor, as ``<line>_f``; NaN is null."""
    return df.select("code", "date", "paused", "price_f",
                     *[(nan_to_null(F.col(c)) * F.col(factor)).alias(f"{c}_f") for c in lines])


def adjusted_value_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven value lines on the adjusted price scale."""
    return adjust_values(prices(spark, data_dir))


def value_bars(df: DataFrame, lines=VALUE_LINES) -> DataFrame:
    """Bars with every value line on the adjusted price scale, under its own name; NaN is null."""
    return df.select("code", "date", "paused", "price", "price_f",
                     *[(nan_to_null(F.col(c)) * F.col("f_factor")).alias(c) for c in lines])


def crossovers(bars: DataFrame, lines=VALUE_LINES) -> DataFrame:
    """Bars where the adjusted price crosses a value line, up or down.

    ``strict`` marks crosses from strictly the other side (previous bar not
    touching the line), ``next_date`` the bar after the cross."""
    by_stock = Window.partitionBy("code").orderBy("date")
    pairs = bars.select("code", "date", "price_f", *lines, F.lead("date").over(by_stock).alias("next_date"),
                        *[F.lag(c).over(by_stock).alias(f"{c}_before") for c in ("price_f", *lines)])

    def cross(line: str) -> Column:
        price, value = F.col("price_f"), F.col(line)
        price_before, value_before = F.col("price_f_before"), F.col(f"{line}_before")

        def found(direction: str, strict: Column) -> Column:
            return F.struct(F.lit(line).alias("line"), F.lit(direction).alias("direction"), strict.alias("strict"))

        return (F.when((price > value) & (price_before <= value_before), found("up", price_before < value_before))
                .when((price < value) & (price_before >= value_before), found("down", price_before > value_before)))

    crosses = F.filter(F.array(*map(cross, lines)), lambda c: c.isNotNull())
    return (pairs.select("code", "date", "next_date", F.inline(crosses))
            .select("code", "line", "date", "next_date", "direction", "strict"))


def line_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crossing of the adjusted price and an adjusted value line."""
    return crossovers(value_bars(prices(spark, data_dir))).drop("next_date")


def position_signals(bars: DataFrame, n_slots: int = 1, lines=VALUE_LINES) -> DataFrame:
    """Orders of the fair-value strategy on non-paused bars.

    A strict cross is acted on when its direction differs from the previous
    strict cross (start flat): up while flat buys, down while long sells.
    The order executes on the next non-paused bar.
    """
    side = F.when(F.col("direction") == "up", "buy").otherwise("sell")
    crosses = crossovers(bars.where(~F.col("paused")), lines).where("strict").withColumn("side", side)
    previous = F.lag("side", 1, "sell").over(Window.partitionBy("code", "line").orderBy("date"))
    acted = crosses.withColumn("previous", previous).where("side != previous and next_date is not null")
    return acted.select(
        "code", "line", F.col("date").alias("signal_date"), F.col("next_date").alias("order_date"), "side",
        F.when(F.col("side") == "buy", F.lit(1.0 / n_slots)).otherwise(F.lit(0.0)).alias("target_weight"))


def fair_value_position_signals(spark: SparkSession, data_dir: str, n_slots: int = 1,
                                out_path: str | None = None) -> DataFrame:
    """Daily buy and sell orders for every stock and value line, written as
    the order table and read back."""
    orders = position_signals(value_bars(prices(spark, data_dir)), n_slots)
    path = out_path or work_dir(spark, "orders")
    orders.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def commission_rate(order_date: Column, side: Column, schedule=COMMISSION_SCHEDULE) -> Column:
    """Rate of the schedule row in force on ``order_date`` (a literal CASE,
    so no join is needed)."""
    expr = None
    for start, buy, sell in schedule:
        rate = F.when(side == "buy", F.lit(buy)).otherwise(F.lit(sell))
        if start is None:
            expr = rate if expr is None else expr.otherwise(rate)
        else:
            cond = order_date >= F.lit(start)
            expr = F.when(cond, rate) if expr is None else expr.when(cond, rate)
    return expr


def apply_commission(orders: DataFrame, order_value: float = ORDER_VALUE,
                     minimum: float = MIN_COMMISSION) -> DataFrame:
    rate = commission_rate(F.col("order_date"), F.col("side"))
    return orders.select("code", "line", "signal_date", "order_date", "side", rate.alias("rate")) \
        .withColumn("fee", F.greatest(F.lit(order_value) * F.col("rate"), F.lit(minimum)))


def trade_commissions(spark: SparkSession, data_dir: str, order_value: float = ORDER_VALUE) -> DataFrame:
    """Commission of each strategy order under the dated fee schedule."""
    return apply_commission(position_signals(value_bars(prices(spark, data_dir))), order_value)


# ---------------------------------------------------------------- EMA crossovers

_EMA_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("direction", T.StringType()), T.StructField("ema_short", T.DoubleType()),
    T.StructField("ema_long", T.DoubleType())])


def _ema_crosses(short: int, long: int):
    a_s, a_l = 2.0 / (short + 1), 2.0 / (long + 1)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date", kind="mergesort")
        x = pdf["price_f"].to_numpy(dtype="float64")
        es = pd.Series(x).ewm(alpha=a_s, adjust=False).mean().to_numpy()
        el = pd.Series(x).ewm(alpha=a_l, adjust=False).mean().to_numpy()
        up = np.zeros(len(x), bool)
        down = np.zeros(len(x), bool)
        up[1:] = (es[1:] > el[1:]) & (es[:-1] < el[:-1])
        down[1:] = (es[1:] < el[1:]) & (es[:-1] > el[:-1])
        hit = up | down
        return pd.DataFrame({"code": pdf["code"].to_numpy()[hit], "date": pdf["date"].to_numpy()[hit],
                             "direction": np.where(up[hit], "up", "down"),
                             "ema_short": es[hit], "ema_long": el[hit]})

    return run


def ema_crossovers(spark: SparkSession, data_dir: str, short: int = 1, long: int = 60) -> DataFrame:
    """Strict crosses of a short and a long exponential average of the
    adjusted close on non-paused bars; the recursion runs per stock."""
    ship_package(spark)
    bars = prices(spark, data_dir).where(~F.col("paused")).select("code", "date", "price_f")
    return bars.groupBy("code").applyInPandas(_ema_crosses(short, long), _EMA_SCHEMA)


# ---------------------------------------------------------------- trades

def matched_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.match_trades(value_bars(prices(spark, data_dir)), VALUE_LINES)


_MATCH_COLUMNS = ["code", "line", "trade_no", "entry_date", "entry_price", "stop", "exit_date",
                  "exit_price", "exit_type", "win_rule", "loss_rule", "high_at_exit", "low_at_exit",
                  "bars_held"]


def trade_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries and exits of the crossover strategy with its stop rules."""
    return matched_trades(spark, data_dir).select(*_MATCH_COLUMNS)


def closed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.closed_trade_measures(matched_trades(spark, data_dir))


def trade_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, expected stop loss and annualised return per closed trade."""
    return closed_trades(spark, data_dir).select("code", "line", "trade_no", "ret", "expected_stop_loss", "cum_bars",
                                                 "annualised")


def trade_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility and Sharpe ratio of each closed trade."""
    return closed_trades(spark, data_dir).select("code", "line", "trade_no", "volatility", "sharpe")


def trade_win_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running win rate and gain-to-loss ratio after each exit."""
    return closed_trades(spark, data_dir).select("code", "line", "trade_no", "win_rate", "gain_loss")


def trade_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative gap between the tracked high and low at each exit."""
    return closed_trades(spark, data_dir).select("code", "line", "trade_no", "price_range")


def trade_compound_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capital compounded through successive trades."""
    return matched_trades(spark, data_dir).select("code", "line", "trade_no", "capital_at_entry",
                                                  "capital_at_exit")


def ledger(trades: DataFrame) -> DataFrame:
    """The twelve-column ledger: one entry row per trade and one exit row per closed trade."""
    key = ["code", "line", "trade_no"]
    zero = F.lit(0.0)
    entries = trades.select(
        *key, F.lit("entry").alias("side"), F.col("entry_date").alias("date"), F.lit("buy").alias("TradeType"),
        F.col("entry_price").alias("nTradePrice"),
        (F.col("stop") / F.col("entry_price") - 1).alias("nExpectedStopLoss_r"),
        zero.alias("nTradeProfit_r"), zero.alias("nTradeProfitAnaly_r"), zero.alias("nTradeProfitVolatility_r"),
        zero.alias("nSharpe_r"), zero.alias("nWin_r"), zero.alias("nGainLoss_r"), zero.alias("nMaxDrawdown_r"),
        F.col("capital_at_entry").alias("nCapital"))
    exits = (TR.closed_trade_measures(trades)
             .select(*key, F.lit("exit").alias("side"), F.col("exit_date").alias("date"),
                     F.col("exit_type").alias("TradeType"), F.col("exit_price").alias("nTradePrice"),
                     zero.alias("nExpectedStopLoss_r"), F.col("ret").alias("nTradeProfit_r"),
                     F.col("annualised").alias("nTradeProfitAnaly_r"),
                     F.col("volatility").alias("nTradeProfitVolatility_r"), F.col("sharpe").alias("nSharpe_r"),
                     F.col("win_rate").alias("nWin_r"), F.col("gain_loss").alias("nGainLoss_r"),
                     F.col("price_range").alias("nMaxDrawdown_r"), F.col("capital_at_exit").alias("nCapital")))
    return entries.unionByName(exits)


def fair_value_trade_ledger(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The ledger for every stock and all seven value lines, written
    partitioned by line and read back."""
    path = out_path or work_dir(spark, "ledger")
    trades = matched_trades(spark, data_dir).persist()
    ledger(trades).write.mode("overwrite").partitionBy("line").parquet(path)
    trades.unpersist()
    out = spark.read.parquet(path)
    return out.select("code", "line", "trade_no", "side", "date", "TradeType", "nTradePrice",
                      "nExpectedStopLoss_r", "nTradeProfit_r", "nTradeProfitAnaly_r",
                      "nTradeProfitVolatility_r", "nSharpe_r", "nWin_r", "nGainLoss_r", "nMaxDrawdown_r",
                      "nCapital")


# ---------------------------------------------------------------- lines as strategies

def compare_lines(bars: DataFrame, trades: DataFrame, lines=VALUE_LINES) -> DataFrame:
    """Trading results of each line over all stocks, beside holding each stock.

    A trade that is still open is valued at the stock's last price.  Stocks
    whose first or last price is not a positive number have no growth."""
    def usable(price: str) -> Column:
        return (F.col(price) > 0) & (F.col(price) < float("inf"))  # NaN lies above infinity

    held = (bars.groupBy("code").agg(F.min_by("price_f", "date").alias("first"), F.max_by("price_f", "date").alias("last"))
            .where(usable("first") & usable("last"))
            .select("code", "last", (F.col("last") / F.col("first")).alias("hold")))
    ret = F.col("exit_price") / F.col("entry_price")
    closed = trades.where("exit_date is not null").groupBy("line").agg(
        F.count("*").alias("n_trades"), F.avg((F.col("exit_price") > F.col("entry_price")).cast("double")).alias("win_rate"),
        F.avg(ret - 1).alias("mean_return"))
    traded = (trades.join(held, "code").groupBy("code", "line")
              .agg(F.product(F.coalesce("exit_price", "last") / F.col("entry_price")).alias("growth")))
    every_line = F.explode(F.array(*map(F.lit, lines))).alias("line")
    growth = F.coalesce("growth", F.lit(1.0))
    grown = (held.select("code", "hold", every_line).join(traded, ["code", "line"], "left").groupBy("line")
             .agg(F.avg(growth).alias("mean_growth"), F.avg("hold").alias("mean_hold_growth"),
                  F.avg((growth > F.col("hold")).cast("double")).alias("share_ahead")))
    return (bars.sparkSession.createDataFrame([(line,) for line in lines], "line string")
            .join(closed, "line", "left").join(grown, "line", "left")
            .select("line", F.coalesce("n_trades", F.lit(0)).alias("n_trades"), "win_rate", "mean_return",
                    "mean_growth", "mean_hold_growth", "share_ahead"))


def value_line_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven value lines as trading rules over all stocks, against holding each stock."""
    return compare_lines(prices(spark, data_dir), matched_trades(spark, data_dir))


def follow_orders(bars: DataFrame, orders: DataFrame, lines=VALUE_LINES) -> DataFrame:
    """Daily value and drawdown of equal-weighted portfolios, one per line, that hold stocks from buy to sell.

    A stock counts on its bars after a buy's day through the next sell's.  The
    panel is read in stock order once for all lines, then averaged by day; only
    one row per line and day is left for the running values."""
    sides = orders.groupBy("code", F.col("order_date").alias("date")).pivot("line", lines).agg(F.bool_or(F.col("side") == "buy"))
    by_stock = Window.partitionBy("code").orderBy("date")
    before = by_stock.rowsBetween(Window.unboundedPreceding, -1)
    price = nan_to_null("price_f")
    last = F.lag(price).over(by_stock)
    moves = bars.select("code", "date", "price_f").join(sides, ["code", "date"], "left").select(
        "date", F.when((price > 0) & (last > 0), price / last - 1).alias("move"),
        *[F.last(line, ignorenulls=True).over(before).alias(line) for line in lines])
    held = {line: F.when(F.col(line), F.col("move")) for line in lines}
    days = moves.groupBy("date").agg(*[F.struct(F.count(move).alias("n"), F.avg(move).alias("mean")).alias(line)
                                       for line, move in held.items()])
    so_far = Window.partitionBy("line").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    returns = days.select("date", F.inline(F.array(*[F.struct(
        F.lit(line).alias("line"), F.col(line)["n"].alias("n_held"), F.coalesce(F.col(line)["mean"], F.lit(0.0)).alias("daily_return"))
        for line in lines])))
    return (returns.withColumn("value", F.product(F.col("daily_return") + 1).over(so_far))
            .withColumn("drawdown", 1 - F.col("value") / F.greatest(F.lit(1.0), F.max("value").over(so_far)))
            .select("line", "date", "n_held", "daily_return", "value", "drawdown"))


def value_line_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a portfolio that follows each value line's orders over all stocks develops day by day."""
    return follow_orders(prices(spark, data_dir), fair_value_position_signals(spark, data_dir))


# ---------------------------------------------------------------- value lines from filed statements

#: Value lines and the statement metrics that hold them.
FILED_LINES = {"peter_lynch_fair_value": "Peter Lynch Fair Value", "graham_number": "Graham Number",
               "median_ps_value": "Median PS Value", "epv": "Earnings Power Value (EPV)"}


def attach_filed_values(bars: DataFrame, filed: DataFrame) -> DataFrame:
    """Give each bar the values of the latest quarter disclosed by its date.

    ``filed`` has one row per ``code, report_date`` with ``disclosed`` and the
    unadjusted values.  Bars and filings of a stock are put in one order by
    day, so a single shuffle by stock serves the whole lookup."""
    names = list(FILED_LINES)
    quarter = F.struct("report_date", *names)
    days = (bars.select("code", "date", "price_f", "f_factor", F.lit(True).alias("is_bar"))
            .unionByName(filed.where("disclosed is not null")
                         .select("code", F.col("disclosed").alias("date"), F.lit(False).alias("is_bar"), quarter.alias("quarter")),
                         allowMissingColumns=True))
    so_far = Window.partitionBy("code").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (days.withColumn("known", F.max("quarter").over(so_far)).where("is_bar")
            .select("code", "date", "price_f", "known.report_date",
                    *[(F.col(f"known.{name}") * F.col("f_factor")).alias(f"{name}_f") for name in names]))


def filed_value_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars with the value lines of landed statements, none used before its disclosure."""
    disclosed = (read_table(spark, data_dir, "disclosures").groupBy("code", "report_date")
                 .agg(F.max_by("actual_disclosure_date", "seq").alias("disclosed")))
    filed = metrics_by_quarter(latest_long(spark, data_dir), FILED_LINES).join(disclosed, ["code", "report_date"])
    return attach_filed_values(prices(spark, data_dir), filed).select(
        "code", "date", "price_f", "report_date", "peter_lynch_fair_value_f", "graham_number_f", "median_ps_value_f", "epv_f")


# ---------------------------------------------------------------- expected results as DuckDB SQL, for tests

_LINES_SQL = ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END * f_factor AS {c}_f" for c in VALUE_LINES)

ADJUSTED_VALUE_LINES_SQL = f"""
SELECT code, date, paused, price_f, {_LINES_SQL} FROM prices
"""

LINE_CROSSOVERS_SQL = f"""
WITH a AS ({ADJUSTED_VALUE_LINES_SQL}),
l AS (SELECT code, date, price_f AS c, substr(name, 1, length(name) - 2) AS line, f
      FROM a UNPIVOT INCLUDE NULLS (f FOR name IN ({", ".join(c + "_f" for c in VALUE_LINES)}))),
w AS (SELECT *, lag(c) OVER (PARTITION BY code, line ORDER BY date) AS pc,
                lag(f) OVER (PARTITION BY code, line ORDER BY date) AS pf FROM l)
SELECT code, line, date, CASE WHEN c > f THEN 'up' ELSE 'down' END AS direction,
       CASE WHEN c > f THEN pc < pf ELSE pc > pf END AS strict
FROM w WHERE (c > f AND pc <= pf) OR (c < f AND pc >= pf)
"""
