"""Landed JSON statement documents (feed B) and indicator responses (feed A).

Documents are parsed once into Spark's ``VARIANT`` type; sections, metrics
and periods are exploded natively, so no document is ever handled by
Python.  Indicator responses pair name and value arrays by position with
``arrays_zip`` (a short value array pads with null).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finspark.functions.columns import clean_numeric, nan_to_null, quarter_end

# Feed A: vendor indicator names of each request group, in request order,
# with the warehouse column each maps to.
INDICATOR_GROUPS: dict[int, list[tuple[str, str]]] = {
    1: [("BPS", "bps"), ("EXTRAORDINARY", "no_recur_items"), ("CAPEXR", "cap_expend_ttm"),
        ("DA", "depre_amort"), ("FCFF", "fcff"), ("EBITDRIVE", "ebit_drive"),
        ("DIVCASHPSBFTAX", "dividend_before_tax"), ("CURRENTTATIO", "current_ratio"),
        ("BALANCESTATEMENT_74", "total_assets"), ("TBALANCESTATEMENT_128", "liability"),
        ("BALANCESTATEMENT", "equity"), ("BALANCESTATEMENT_9", "cash_equivalents"),
        ("BALANCESTATEMENT_25", "current_assets"), ("BALANCESTATEMENT_93", "current_liabilities"),
        ("BALANCESTATEMENT_103", "long_liabilities"), ("INCOMESTATEMENTQ_89", "rd_cost_sgl"),
        ("FINANSTATETYPE", "cb_type"), ("TOTALSHARE", "total_share"),
        ("INCOMESTATEMENTQ_20", "int_exp_sgl"), ("TBALANCESTATEMENT_132", "r_e")],
    2: [("EPSTTM", "eps_ttm"), ("ROETTM", "roe_ttm"), ("NITTM", "ni_ttm"), ("EBITTTM", "ebit_ttm"),
        ("GRTTM", "gr_ttm"), ("ROATTM", "roa_ttm"), ("GPMARGINTTM", "gross_margin_ttm"),
        ("ORTTM", "op_revenue_ttm"), ("OPERATEEXPENSETTM", "sale_cost_ttm"),
        ("ADMINEXPENSETTM", "manage_cost_ttm"), ("FINAEXPENSETTM", "fin_cost_ttm"),
        ("TAXTTM", "income_tax_ttm"), ("OPTTM", "operating_profit_ttm"), ("EBTTTM", "profit_total_ttm")],
    3: [("CFOTTM", "cfo_ttm"), ("CFITTM", "cfi_ttm"), ("PETTM", "pe_ttm")],
}
INDICATOR_COLUMNS = [col for g in (1, 2, 3) for _, col in INDICATOR_GROUPS[g]]
TEXT_INDICATORS = {"cb_type"}
PERCENT_INDICATORS = {"roe_ttm", "roa_ttm", "gross_margin_ttm"}

# Feed B: vendor metric names (trimmed) and their warehouse columns.
STATEMENT_METRICS: list[tuple[str, str]] = [
    ("Altman Z-Score", "z_score"), ("Piotroski F-Score", "f_score"), ("Beneish M-Score", "m_score"),
    ("Tangible Book per Share", "tangible_book_value"), ("Peter Lynch Fair Value", "peter_lynch_value"),
    ("Net Current Asset Value", "nca_value"), ("Earnings Power Value (EPV)", "epv_value"),
    ("Property, Plant and Equipment", "p_p_e"), ("Common Stock", "common_s"),
    ("Preferred Stock", "preferred_s"), ("Additional Paid-In Capital", "a_p_i_c"),
    ("Treasury Stock", "treasury_s"), ("Quick Ratio", "quick_ratio"), ("Days Payable", "days_p"),
    ("Days Sales Outstanding", "days_s"), ("Days Inventory", "days_inv"),
    ("Cash Conversion Cycle", "days_cash_conversion"), ("Asset Turnover", "asset_turnover"),
    ("Operating Margin %", "operating_margin"), ("Interest Coverage", "Int_coverage"),
]
STATEMENT_COLUMNS = [col for _, col in STATEMENT_METRICS]
MILLIONS = {"p_p_e", "common_s", "preferred_s", "a_p_i_c", "treasury_s"}
PERCENTS = {"operating_margin"}
PERIOD_KEYS = ["Fiscal Year", "Preliminary"]
BOM = "﻿"


# ---------------------------------------------------------------- feed A

def split_responses(responses: DataFrame) -> DataFrame:
    """Add ``status`` ('ok' or 'failed') and ``reason``."""
    has_lists = (F.coalesce(F.size("indicators"), F.lit(0)) > 0) & \
        (F.coalesce(F.size("indicator_values"), F.lit(0)) > 0)
    ok = (F.col("error_code") == 0) & has_lists
    return responses.withColumn("status", F.when(ok, "ok").otherwise("failed")).withColumn(
        "reason", F.when(ok, F.lit(None).cast("string"))
        .when(F.col("error_code") != 0, "error_code").otherwise("empty"))


def _indicator_value(pairs: Column, vendor: str, column: str) -> Column:
    match = F.filter(pairs, lambda p: F.trim(p["n"]) == vendor)
    raw = F.try_element_at(match, F.lit(1))["v"]
    if column in TEXT_INDICATORS:
        return raw
    value = nan_to_null(F.trim(raw).try_cast("double"))
    return value / 100 if column in PERCENT_INDICATORS else value


def _latest_responses(ok_responses: DataFrame) -> DataFrame:
    """The latest response (by fetched_at, then response_id) of each
    (code, date, group_no), by ``max_by`` under partial aggregation."""
    latest = F.max_by(F.struct("indicators", "indicator_values"), F.struct("fetched_at", "response_id"))
    return ok_responses.groupBy("code", "date", "group_no").agg(latest.alias("r")).select(
        "code", "date", "group_no", F.col("r.indicators").alias("indicators"),
        F.col("r.indicator_values").alias("indicator_values"))


def indicators_wide(ok_responses: DataFrame) -> DataFrame:
    """One row per (code, date, group_no) from its latest response, names
    mapped by group and position-paired values cleaned."""
    latest = _latest_responses(ok_responses)
    by_name = {}
    for g, names in INDICATOR_GROUPS.items():
        for vendor, column in names:
            by_name[column] = (g, vendor)
    pairs = F.arrays_zip(F.col("indicators").alias("n"), F.col("indicator_values").alias("v"))
    cols = [F.when(F.col("group_no") == by_name[c][0], _indicator_value(pairs, by_name[c][1], c)).alias(c)
            for c in INDICATOR_COLUMNS]
    return latest.select("code", "date", "group_no", *cols)


def merge_groups(wide: DataFrame) -> DataFrame:
    """The three groups of each (code, date) in one row; pairs missing a
    group are left out.  One conditional aggregation instead of two joins
    (``wide`` has one row per code, date and group, so a count of 3 means
    all three groups are present)."""
    group_of = {col: g for g, names in INDICATOR_GROUPS.items() for _, col in names}
    values = [F.max_by(F.col(c), F.when(F.col("group_no") == group_of[c], F.lit(1))).alias(c)
              for c in INDICATOR_COLUMNS]
    merged = wide.groupBy("code", "date").agg(F.count(F.lit(1)).alias("_groups"), *values)
    return merged.where(F.col("_groups") == 3).select("code", "date", *INDICATOR_COLUMNS)


# ---------------------------------------------------------------- feed B

# From the end of the last number: anything but numbers, whole strings included, then a number that ends a value.
_NUMBER = (r'\G([^"\d-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"\d-]*+)*+)'
           r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*[,\]}])")


def quote_numbers(json: Column) -> Column:
    """Put JSON numbers in quotes, so that parsing keeps their spelling; invalid text stays invalid."""
    return F.regexp_replace(json, _NUMBER, '$1"$2"')


def parse_documents(docs: DataFrame, keep_spelling: bool = False) -> DataFrame:
    """Add ``code``, ``status`` (ok, no_periods, unparsable), ``n_periods``
    and the parsed ``quarterly`` object (map of section to VARIANT).

    ``keep_spelling`` turns numbers into text as written (``2.0``, not ``2``),
    which costs one more pass over the text."""
    body = F.when(F.col("body").startswith(BOM), F.expr("substring(body, 2)")).otherwise(F.col("body"))
    # Inside brackets, text that follows the document is an error instead of being ignored.
    text = F.concat(F.lit("["), body, F.lit("]"))
    v = F.try_parse_json(quote_numbers(text) if keep_spelling else text)
    root = F.when(F.try_variant_get(v, "$[1]", "variant").isNull(), F.try_variant_get(v, "$[0]", "map<string, variant>"))
    quarterly = F.try_variant_get(v, "$[0].financials.quarterly", "map<string, variant>")
    periods = F.try_variant_get(v, "$[0].financials.quarterly['Fiscal Year']", "array<variant>")
    status = (F.when(root.isNull(), "unparsable")
              .when(quarterly.isNull() | (F.size(quarterly) <= 2), "no_periods").otherwise("ok"))
    return docs.select("file_name", F.substring("file_name", 1, 9).alias("code"), "landed_at",
                       status.alias("status"), F.when(status == "ok", F.size(periods)).cast("int").alias("n_periods"),
                       F.when(status == "ok", quarterly).alias("quarterly"))


def documents_long(parsed: DataFrame) -> DataFrame:
    """One row per document, section, metric and period position."""
    ok = parsed.where(F.col("status") == "ok")
    fy = F.try_variant_get(F.col("quarterly")["Fiscal Year"], "$", "array<variant>")
    sections = ok.select("file_name", "code", "landed_at", fy.alias("fy"),
                         F.explode("quarterly").alias("section", "sv")) \
        .where(~F.col("section").isin(*PERIOD_KEYS))
    metrics = sections.select("file_name", "code", "landed_at", "fy", "section",
                              F.explode(F.try_variant_get("sv", "$", "map<string, variant>")).alias("metric", "mv"))
    cells = metrics.select("file_name", "code", "landed_at", "fy", "section", "metric",
                           F.posexplode(F.try_variant_get("mv", "$", "array<variant>")).alias("period_index", "cell"))
    return cells.where(F.col("period_index") < F.size("fy")).select(
        "file_name", "code", "landed_at", "section", "metric", F.col("period_index").cast("int").alias("period_index"),
        F.try_variant_get(F.element_at("fy", F.col("period_index") + 1), "$", "string").alias("fiscal_period"),
        F.try_variant_get("cell", "$", "string").alias("raw"))


def latest_documents(parsed: DataFrame) -> DataFrame:
    """Each code's latest ok document (by landed_at, then file_name).

    The choice is made on the small columns only (``max_by`` per code) and
    applied with a semi-join, so parsed documents are never shuffled by a
    window."""
    ok = parsed.where(F.col("status") == "ok")
    latest = ok.groupBy("code").agg(F.max_by("file_name", F.struct("landed_at", "file_name")).alias("file_name"))
    return ok.join(latest, ["code", "file_name"], "left_semi")


def _metric_value(column: str) -> Column:
    value = clean_numeric(F.col("raw"))
    if column in MILLIONS:
        return F.when(value != 0, value * 1e6)
    if column in PERCENTS:
        return value / 100
    return value


def statements_to_wide(long: DataFrame, keys: tuple[str, ...] = ("code",)) -> DataFrame:
    """One cleaned row per (code, quarter) with the twenty warehouse metrics.

    Two periods snapping to one quarter: the later period index wins, then
    the first section by name."""
    names = F.create_map(*[x for vendor, col in STATEMENT_METRICS for x in (F.lit(vendor), F.lit(col))])
    mapped = long.select(*keys, "section", "period_index", quarter_end("fiscal_period").alias("date"),
                         F.try_element_at(names, F.trim("metric")).alias("name"), "raw") \
        .where(F.col("name").isNotNull() & F.col("date").isNotNull())
    w = Window.partitionBy(*keys, "date", "name").orderBy(F.desc("period_index"), "section")
    best = mapped.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    values = [F.max(F.when(F.col("name") == col, _metric_value(col))).alias(col) for col in STATEMENT_COLUMNS]
    return best.groupBy(*keys, "date").agg(*values)


def metrics_by_quarter(long: DataFrame, metrics: dict[str, str]) -> DataFrame:
    """``code, report_date`` and a numeric column per entry of ``metrics`` (column: metric name).

    Every quarter with any metric has a row.  A repeated metric is resolved as
    in ``statements_to_wide``."""
    def value(metric: str) -> Column:
        cell = F.struct((-F.col("period_index")).alias("back"), "section", "raw")
        return clean_numeric(F.min(F.when(F.trim("metric") == metric, cell))["raw"])

    return (long.withColumn("report_date", quarter_end("fiscal_period")).where("report_date is not null")
            .groupBy("code", "report_date").agg(*[value(metric).alias(name) for name, metric in metrics.items()]))
