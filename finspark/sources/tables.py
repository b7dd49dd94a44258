"""Declared schemas of the raw inputs and a reader that applies them.

Inputs are read with a fixed ``StructType`` (never inferred), so a changed
upstream file fails loudly instead of silently changing types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_MONTHS = range(1, 13)


def _behaviour_schema() -> T.StructType:
    fields = [T.StructField("account_id", T.LongType()),
              T.StructField("label", T.IntegerType()),
              T.StructField("Loan_Amount", T.DoubleType())]
    for k in (1, 2, 3):
        fields += [T.StructField(f"Delq{k}_{m}", T.IntegerType()) for m in _MONTHS]
    fields += [T.StructField(f"Spend_{m}", T.DoubleType()) for m in _MONTHS]
    fields += [T.StructField(f"Payment_{m}", T.DoubleType()) for m in _MONTHS]
    fields += [T.StructField(f"OS_{m}", T.DoubleType()) for m in range(0, 12)]
    return T.StructType(fields)


def _s(name, dtype=T.StringType()):
    return T.StructField(name, dtype)


LOANS = T.StructType([
    _s("row_id", T.LongType()), _s("CUST_ID"), _s("Loan_Type"), _s("Loan_Term", T.IntegerType()),
    _s("Start_Date", T.DateType()), _s("End_Date", T.DateType()), _s("Loan_Amt", T.DoubleType()),
    _s("Undisbursed_Amt", T.DoubleType()), _s("Business_Type_Code"), _s("Business_Type_Name"),
    _s("Credit_Ind"), _s("Interest_Rate", T.DoubleType()), _s("Repay_Way"), _s("Pay_Way"),
    _s("Interest_Payment", T.IntegerType()), _s("Marriage"), _s("Marriage_Interpret"), _s("Edu_Level"),
    _s("Monthky_Income"), _s("Job"), _s("Industry"), _s("Rural"), _s("External_Ind"),
    _s("Credit_Level", T.IntegerType()), _s("Gender"), _s("Age", T.IntegerType()),
])

STOCK_UNIVERSE = T.StructType([_s("code"), _s("ipo_date", T.DateType())])

VALUE_LINES = ["bps_stock", "dividend_stock", "iv_projected_fcf", "median_ps_value",
               "peter_lynch_fair_value", "graham_number", "epv"]

PRICES = T.StructType(
    [_s("code"), _s("date", T.DateType()), _s("paused", T.BooleanType()), _s("price", T.DoubleType()),
     _s("price_f", T.DoubleType()), _s("f_factor", T.DoubleType())]
    + [_s(name, T.DoubleType()) for name in VALUE_LINES])

DISCLOSURES = T.StructType([
    _s("seq", T.LongType()), _s("code"), _s("cb_type"), _s("actual_disclosure_date", T.DateType()),
    _s("supplementary_disclosure_date", T.DateType()), _s("report_date", T.DateType())])

INDICATOR_RESPONSES = T.StructType([
    _s("response_id", T.LongType()), _s("code"), _s("date", T.DateType()),
    _s("fetched_at", T.TimestampType()), _s("group_no", T.IntegerType()),
    _s("error_code", T.IntegerType()), _s("indicators", T.ArrayType(T.StringType())),
    _s("indicator_values", T.ArrayType(T.StringType()))])

STATEMENT_DOCS = T.StructType([_s("file_name"), _s("landed_at", T.TimestampType()), _s("body")])

_MESSAGE = T.StructType([
    _s("wxidFrom"), _s("wxidTo"), _s("type", T.IntegerType()), _s("content"),
    _s("timestamp", T.LongType()), _s("head"), _s("overview"), _s("file"),
    # Thumbnails (imageBytes) are left out: no job returns them, and they would dominate every shuffle.
    _s("imageOverview", T.StructType([_s("imageSize", T.IntegerType())]))])

_MEMBER = T.StructType([_s("wxid"), _s("nickname")])

CHAT_EVENTS = T.StructType([
    _s("seq", T.LongType()), _s("event_time", T.TimestampType()), _s("type", T.IntegerType()),
    _s("pid", T.IntegerType()), _s("port", T.IntegerType()), _s("id"), _s("code", T.IntegerType()),
    _s("message"),
    _s("messages", T.ArrayType(_MESSAGE)),
    _s("member_details", T.StructType([
        _s("wxid"), _s("groupMemberDetails", T.ArrayType(T.StructType([
            _s("wxid"), _s("nickname"), _s("groupNickname"), _s("inviterWxid")])))])),
    _s("member_event", T.StructType([
        _s("wxid"), _s("wxidJoin", T.ArrayType(T.StringType())),
        _s("wxidLeave", T.ArrayType(T.StringType()))])),
    _s("account", T.StructType([
        _s("wxid"), _s("nickname"), _s("sex", T.IntegerType()), _s("city"), _s("province"),
        _s("country")])),
    _s("contacts", T.ArrayType(T.StructType([
        _s("wxid"), _s("nickname"), _s("remark"), _s("groupOwnerWxid"),
        _s("groupMemberList", T.StructType([_s("memberCount", T.IntegerType()),
                                            _s("groupMember", T.ArrayType(_MEMBER))]))]))),
    _s("group_created", T.StructType([
        _s("wxid"), _s("memberData", T.ArrayType(T.StructType([_s("wxid")])))])),
])

SCHEMAS: dict[str, T.StructType] = {
    "behaviour": _behaviour_schema(),
    "loans": LOANS,
    "stock_universe": STOCK_UNIVERSE,
    "prices": PRICES,
    "disclosures": DISCLOSURES,
    "indicator_responses": INDICATOR_RESPONSES,
    "statement_docs": STATEMENT_DOCS,
    "chat_events": CHAT_EVENTS,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
