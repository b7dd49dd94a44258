"""Behavioural card-account features from the wide monthly panel.

The panel has one row per account with month as a column suffix
(``Spend_12`` is the latest month, ``OS_t`` the balance before month
``t + 1``).  Trailing-window features as of the latest month are pure
per-row expressions over those columns, so they need no shuffle at all:
the whole feature table is one narrow projection of the scan, and Catalyst
prunes the months and columns a query does not use down to the Parquet
``ReadSchema``.

``months_to_long`` gives the long ``(account_id, month, ...)`` form when a
different as-of month is wanted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finspark.functions.columns import nan_to_null

WINDOWS = (1, 3, 6, 12)
LATEST_MONTH = 12

DELINQUENCY_FEATURES = (
    [f"maxDelqL{w}M" for w in WINDOWS]
    + [f"M{k}FreqL{w}M" for w in WINDOWS for k in (0, 1, 2)])
UTILIZATION_FEATURES = (
    [f"{kind}UrateL{w}M" for w in WINDOWS for kind in ("avg", "max")]
    + [f"increaseUrateL{w}M" for w in WINDOWS if w > 1])
PAYMENT_FEATURES = [f"{kind}PayL{w}M" for w in WINDOWS for kind in ("min", "max", "avg")]
FEATURES = DELINQUENCY_FEATURES + UTILIZATION_FEATURES + PAYMENT_FEATURES

# Discrete features the scorecard screens value by value.
DISCRETE_FEATURES = [
    "maxDelqL1M", "maxDelqL3M", "maxDelqL6M", "maxDelqL12M",
    "M0FreqL1M", "M1FreqL1M", "M2FreqL1M", "M0FreqL3M", "M1FreqL3M", "M2FreqL3M",
    "increaseUrateL3M",
]


def _months(w: int, as_of: int = LATEST_MONTH) -> range:
    return range(as_of - w + 1, as_of + 1)


def _nn(col: str) -> str:
    """SQL text: the column with NaN turned into NULL."""
    return f"nanvl({col}, CAST(NULL AS DOUBLE))"


def _plus(parts: list[str]) -> str:
    return "(" + " + ".join(parts) + ")"


def _kinds(names: list[str]) -> dict[str, int]:
    """Per building-block kind, how many trailing months the features need."""
    need: dict[str, int] = {}
    for name in names:
        w = int(name.split("L")[-1][:-1])
        kind = "d" if "Delq" in name or "Freq" in name else ("u" if "Urate" in name else "p")
        depth = w + 1 if name.startswith("increase") else w
        need[kind] = max(need.get(kind, 0), depth)
    return need


def _base_sql(names: list[str], as_of: int = LATEST_MONTH) -> list[str]:
    """Per-month building blocks, computed once per row: delinquency flags,
    utilization, payment ratio and the pooled-ratio parts."""
    out = []
    limit = f"CASE WHEN {_nn('Loan_Amount')} != 0 THEN {_nn('Loan_Amount')} END"
    for kind, depth in _kinds(names).items():
        for m in range(max(1, as_of - depth + 1), as_of + 1):
            if kind == "d":
                out += [f"CASE WHEN Delq{k}_{m} = 1 THEN 1 ELSE 0 END AS _d{k}_{m}" for k in (1, 2, 3)]
            elif kind == "u":
                out.append(f"try_divide({_nn(f'Spend_{m}')}, {limit}) AS _u_{m}")
            else:
                pay, bal = _nn(f"Payment_{m}"), _nn(f"OS_{m - 1}")
                ok = f"({pay} IS NOT NULL AND {bal} IS NOT NULL)"
                out += [f"CASE WHEN {ok} THEN CASE WHEN {bal} > 0 THEN {pay} / {bal} ELSE 1.0D END END AS _r_{m}",
                        f"CASE WHEN {ok} THEN {pay} ELSE 0.0D END AS _p_{m}",
                        f"CASE WHEN {ok} THEN {bal} ELSE 0.0D END AS _b_{m}",
                        f"CASE WHEN {ok} THEN 1 ELSE 0 END AS _k_{m}"]
    return out


def _level(m: int) -> str:
    return f"CASE WHEN _d3_{m} = 1 THEN 3 WHEN _d2_{m} = 1 THEN 2 WHEN _d1_{m} = 1 THEN 1 ELSE 0 END"


def _feature_sql(name: str, as_of: int = LATEST_MONTH) -> str:
    """SQL text of one feature over the building blocks."""
    w = int(name.split("L")[-1][:-1])
    months = list(_months(w, as_of))
    if name.startswith("maxDelq"):
        return f"CAST(greatest({', '.join(_level(m) for m in months)}, 0) AS INT)"
    if "Freq" in name:
        k = int(name[1]) + 1
        return f"CAST({_plus([f'_d{k}_{m}' for m in months])} AS INT)"
    if name.startswith("avgUrate"):
        total = _plus([f"coalesce(_u_{m}, 0.0D)" for m in months])
        present = _plus([f"CASE WHEN _u_{m} IS NOT NULL THEN 1 ELSE 0 END" for m in months])
        return f"CASE WHEN {present} > 0 THEN {total} / {present} END"
    if name.startswith("maxUrate"):
        return f"greatest({', '.join(f'_u_{m}' for m in months)}, CAST(NULL AS DOUBLE))"
    if name.startswith("increaseUrate"):
        return f"CAST({_plus([f'CASE WHEN _u_{m} > _u_{m - 1} THEN 1 ELSE 0 END' for m in months[1:]])} AS INT)"
    if name.startswith("minPay"):
        return f"least({', '.join(f'_r_{m}' for m in months)}, CAST(NULL AS DOUBLE))"
    if name.startswith("maxPay"):
        return f"greatest({', '.join(f'_r_{m}' for m in months)}, CAST(NULL AS DOUBLE))"
    if name.startswith("avgPay"):
        pays, bals = _plus([f"_p_{m}" for m in months]), _plus([f"_b_{m}" for m in months])
        both = _plus([f"_k_{m}" for m in months])
        return f"CASE WHEN {both} > 0 THEN CASE WHEN {bals} > 0 THEN {pays} / {bals} ELSE 1.0D END END"
    raise ValueError(f"unknown feature {name}")


def feature_sql(names: list[str] | None = None, as_of: int = LATEST_MONTH) -> dict[str, str]:
    """SQL text of each requested feature (all 39 by default)."""
    return {n: _feature_sql(n, as_of) for n in (names or FEATURES)}


def behaviour_features(panel: DataFrame, names: list[str] | None = None,
                       keep: tuple[str, ...] = ("account_id", "label"),
                       as_of: int = LATEST_MONTH) -> DataFrame:
    """One row per account: ``keep`` columns plus the requested features.

    Expressions are generated as SQL text and sent in one ``selectExpr``
    per stage: building blocks first, features over them second."""
    wanted = names or FEATURES
    staged = panel.selectExpr(*keep, *_base_sql(wanted, as_of))
    return staged.selectExpr(*keep, *[f"{sql} AS `{n}`" for n, sql in feature_sql(wanted, as_of).items()])


def months_to_long(panel: DataFrame) -> DataFrame:
    """The wide panel as one row per account and month 0..12.

    Month 0 carries only the opening balance ``OS_0``; month 12 has no
    balance column.  NaN becomes null.
    """
    null_i, null_d = F.lit(None).cast("int"), F.lit(None).cast("double")

    def month(m: int) -> Column:
        has_flow = m >= 1
        return F.struct(
            F.lit(m).alias("month"),
            (F.col(f"Delq1_{m}") if has_flow else null_i).alias("delq1"),
            (F.col(f"Delq2_{m}") if has_flow else null_i).alias("delq2"),
            (F.col(f"Delq3_{m}") if has_flow else null_i).alias("delq3"),
            (nan_to_null(F.col(f"Spend_{m}")) if has_flow else null_d).alias("spend"),
            (nan_to_null(F.col(f"Payment_{m}")) if has_flow else null_d).alias("payment"),
            (nan_to_null(F.col(f"OS_{m}")) if m <= 11 else null_d).alias("os"))

    return (panel
            .select("account_id", nan_to_null(F.col("Loan_Amount")).alias("loan_amount"), "label",
                    F.inline(F.array(*[month(m) for m in range(0, 13)])))
            .select("account_id", "month", "delq1", "delq2", "delq3", "spend", "payment", "os",
                    "loan_amount", "label"))


def stage_moves(panel: DataFrame) -> DataFrame:
    """How many accounts move between delinquency stages, per month 2..12.

    An account's stage is the highest of its flags that is 1, else 0.  Each task
    counts the moves of its accounts before anything is shuffled.  All 16 moves
    of a month have a row, also those that no account makes."""
    def stage(m: int) -> Column:
        return (F.when(F.col(f"Delq3_{m}") == 1, 3).when(F.col(f"Delq2_{m}") == 1, 2)
                .when(F.col(f"Delq1_{m}") == 1, 1).otherwise(0))

    months, stages, move = range(2, LATEST_MONTH + 1), range(4), ["month", "from_stage", "to_stage"]
    moves = panel.select("label", F.inline(F.array(*[
        F.struct(F.lit(m).alias("month"), stage(m - 1).alias("from_stage"), stage(m).alias("to_stage")) for m in months])))
    counts = moves.groupBy(*move).agg(F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias("n_bad"))
    grid = panel.sparkSession.createDataFrame([(m, a, b) for m in months for a in stages for b in stages],
                                              "month int, from_stage int, to_stage int")
    before = F.sum("n").over(Window.partitionBy("month", "from_stage"))
    return grid.join(counts, move, "left").fillna(0, ["n", "n_bad"]).select(
        *move, "n", "n_bad", F.try_divide("n", before).alias("share"))


def features_by_month(long: DataFrame, windows=WINDOWS) -> DataFrame:
    """The 39 features as of every month 1..12, from the long panel.

    Trailing windows are ``rangeBetween(1 - w, 0)`` frames over an account's
    months (partitioned by account, so a partition holds 13 rows); early
    months use the months that exist.  As of month 12 the result equals
    ``behaviour_features``."""
    from pyspark.sql import Window

    by_account = Window.partitionBy("account_id").orderBy("month")
    flag = lambda c: F.when(F.col(c) == 1, 1).otherwise(0)
    base = long.select(
        "account_id", "month", "label",
        flag("delq1").alias("f1"), flag("delq2").alias("f2"), flag("delq3").alias("f3"),
        F.try_divide(F.col("spend"), F.when(F.col("loan_amount") != 0, F.col("loan_amount"))).alias("u"),
        F.col("payment").alias("pay"), F.lag("os").over(by_account).alias("bal"))
    ok = F.col("pay").isNotNull() & F.col("bal").isNotNull()
    staged = base.select(
        "account_id", "month", "label", "f1", "f2", "f3", "u",
        F.when(F.col("f3") == 1, 3).when(F.col("f2") == 1, 2).when(F.col("f1") == 1, 1).otherwise(0).alias("lvl"),
        F.when(F.col("u") > F.lag("u").over(by_account), 1).otherwise(0).alias("rise"),
        F.when(ok, F.when(F.col("bal") > 0, F.col("pay") / F.col("bal")).otherwise(F.lit(1.0))).alias("ratio"),
        F.when(ok, F.col("pay")).alias("p"), F.when(ok, F.col("bal")).alias("b"))
    cols = []
    for w in windows:
        frame = by_account.rangeBetween(1 - w, 0)
        cols += [F.max("lvl").over(frame).cast("int").alias(f"maxDelqL{w}M")]
    for w in windows:
        frame = by_account.rangeBetween(1 - w, 0)
        cols += [F.sum(f"f{k + 1}").over(frame).cast("int").alias(f"M{k}FreqL{w}M") for k in (0, 1, 2)]
    for w in windows:
        frame = by_account.rangeBetween(1 - w, 0)
        cols += [F.avg("u").over(frame).alias(f"avgUrateL{w}M"), F.max("u").over(frame).alias(f"maxUrateL{w}M")]
    for w in windows:
        if w > 1:
            cols.append(F.sum("rise").over(by_account.rangeBetween(2 - w, 0)).cast("int").alias(f"increaseUrateL{w}M"))
    for w in windows:
        frame = by_account.rangeBetween(1 - w, 0)
        bal_sum, pay_sum = F.sum("b").over(frame), F.sum("p").over(frame)
        cols += [F.min("ratio").over(frame).alias(f"minPayL{w}M"), F.max("ratio").over(frame).alias(f"maxPayL{w}M"),
                 F.when(F.count("b").over(frame) > 0,
                        F.when(bal_sum > 0, pay_sum / bal_sum).otherwise(F.lit(1.0))).alias(f"avgPayL{w}M")]
    out = staged.select("account_id", "month", "label", *cols)
    return out.where(F.col("month") >= 1).select("account_id", "month", "label", *FEATURES)
