"""Quarterly filings: disclosure calendar, indicator feed (A), JSON
statement feed (B), and their incremental, idempotent loads."""

from __future__ import annotations

import os
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finspark.functions.columns import exchange_symbol, utc_date
from finspark.operators import calendar as CAL
from finspark.operators import statements as ST
from finspark.operators.loads import LoadState, audit_rows, simulate_queues
from finspark.operators.tables import append_new_keys, keyed_union, read_appended, read_latest, versions, write_version
from finspark.session import spread, work_dir
from finspark.sources.files import read_csv, write_csv
from finspark.sources.tables import read_table

FEED_A_LAG = 0
FEED_B_LAG = 5
FEED_A_CAP = 200
SUCCESS_STATE = "update succeeded"


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def due_span(spark: SparkSession, data_dir: str, lag_days: int = 0) -> tuple[date, date]:
    """First and last day anything in the landed calendar can fall due."""
    d = _t(spark, data_dir, "disclosures")
    row = d.agg(F.least(F.min("actual_disclosure_date"), F.min("supplementary_disclosure_date")).alias("lo"),
                F.greatest(F.max("actual_disclosure_date"), F.max("supplementary_disclosure_date")).alias("hi")
                ).first()
    return row["lo"] + timedelta(days=lag_days), row["hi"] + timedelta(days=lag_days)


def latest_disclosure_day(spark: SparkSession, data_dir: str) -> date:
    return _t(spark, data_dir, "disclosures").agg(F.max("actual_disclosure_date")).first()[0]


# ---------------------------------------------------------------- universe

def exchange_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock codes in the statement vendor's ``SHSE:600519`` form."""
    return _t(spark, data_dir, "stock_universe").select("code", exchange_symbol("code").alias("symbol"))


def common_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes both listed and among the landed statement documents."""
    listed = _t(spark, data_dir, "stock_universe").select("code")
    landed = _t(spark, data_dir, "statement_docs").select(F.substring("file_name", 1, 9).alias("code"))
    return listed.intersect(landed)


def delete_rows_of_day(df: DataFrame, column: str, day) -> DataFrame:
    """Rows whose ``column`` is not ``day`` (null dates are kept)."""
    return df.where(~F.coalesce(F.col(column) == F.lit(day), F.lit(False)))


def delete_by_date(spark: SparkSession, data_dir: str, day: date | None = None, column: str = "ipo_date",
                   table_path: str | None = None) -> DataFrame:
    """Remove every row of one date (default: the latest) so it can be
    reloaded; the target is rewritten as a new version."""
    universe = _t(spark, data_dir, "stock_universe")
    day = day or universe.agg(F.max(column)).first()[0]
    path = table_path or work_dir(spark, "universe")
    current = read_latest(spark, path, universe.schema)
    if current.isEmpty():
        write_version(universe, path, 0)
    found = max(versions(spark, path), default=0)
    write_version(delete_rows_of_day(read_latest(spark, path, universe.schema), column, day), path, found + 1)
    return read_latest(spark, path, universe.schema)


def reload_day(spark: SparkSession, table_path: str, rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Put back rows of a removed date (keyed, so reloading twice is safe)."""
    current = read_latest(spark, table_path, schema)
    found = max(versions(spark, table_path), default=0)
    write_version(keyed_union(current, rows, ["code"]), table_path, found + 1)
    return read_latest(spark, table_path, schema)


# ---------------------------------------------------------------- calendar and backlog

def report_periods_calendar(spark: SparkSession, data_dir: str, day: date | None = None) -> DataFrame:
    """Listed codes with the four open periods of ``day`` (default: the latest
    disclosure day) and their latest landed disclosure dates."""
    day = day or latest_disclosure_day(spark, data_dir)
    return CAL.calendar_for_day(_t(spark, data_dir, "stock_universe"), _t(spark, data_dir, "disclosures"), day)


def due_filings(spark: SparkSession, data_dir: str, day: date | None = None, lag_days: int = FEED_A_LAG) -> DataFrame:
    """Filings due on ``day`` (default: the latest disclosure day)."""
    day = day or latest_disclosure_day(spark, data_dir)
    due = CAL.due_by_day(_t(spark, data_dir, "stock_universe"), _t(spark, data_dir, "disclosures"),
                         day, day, lag_days)
    return due.drop("day")


def _backlog(spark, data_dir, start, day):
    span = due_span(spark, data_dir)
    start, day = start or span[0], day or span[1]
    due = CAL.due_by_day(_t(spark, data_dir, "stock_universe"), _t(spark, data_dir, "disclosures"), start, day, 0)
    return CAL.backlog(due)


def filing_backlog_batch(spark: SparkSession, data_dir: str, start: date | None = None, day: date | None = None,
                         n: int = FEED_A_CAP) -> DataFrame:
    """The ``n`` oldest backlog filings of each period queue."""
    batch = CAL.take_batch(_backlog(spark, data_dir, start, day), n)
    return batch.select(*CAL.CALENDAR_COLUMNS, F.col("rank").cast("int"))


def loadable_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """(code, report_date) pairs whose three indicator groups succeeded."""
    ok = ST.split_responses(_t(spark, data_dir, "indicator_responses")).where(F.col("status") == "ok")
    return (ok.groupBy("code", F.col("date").alias("report_date"))
            .agg(F.count_distinct("group_no").alias("_g")).where(F.col("_g") == 3).drop("_g"))


def remaining_backlog(spark: SparkSession, data_dir: str, start: date | None = None, day: date | None = None,
                      n: int = FEED_A_CAP) -> DataFrame:
    """Backlog rows except batch filings that loaded."""
    backlog = _backlog(spark, data_dir, start, day)
    loaded = CAL.take_batch(backlog, n).join(loadable_filings(spark, data_dir), ["code", "report_date"], "left_semi")
    return backlog.join(loaded.select("code", "report_date"), ["code", "report_date"], "left_anti") \
        .select(*CAL.CALENDAR_COLUMNS)


# ---------------------------------------------------------------- feed A: indicator responses

def indicator_response_split(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Usable and failed indicator responses; failed ones are written to a
    quarantine table for retry."""
    split = ST.split_responses(_t(spark, data_dir, "indicator_responses"))
    path = quarantine or work_dir(spark, "indicator_quarantine")
    split.where(F.col("status") == "failed").write.mode("overwrite").parquet(path)
    return split.select("response_id", "code", "date", "group_no", "status", "reason")


def indicator_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide, cleaned row per (code, date, group) from its latest response."""
    ok = ST.split_responses(_t(spark, data_dir, "indicator_responses")).where(F.col("status") == "ok")
    return ST.indicators_wide(ok)


def indicator_groups_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three indicator groups of each (code, date) joined into one row."""
    return ST.merge_groups(indicator_wide(spark, data_dir))


def load_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest day with successful responses and how many there were."""
    ok = _t(spark, data_dir, "indicator_responses").where(F.col("error_code") == 0) \
        .select(utc_date("fetched_at").alias("d"))
    per_day = ok.groupBy("d").agg(F.count(F.lit(1)).alias("n"))
    top = per_day.agg(F.max_by(F.struct("d", "n"), "d").alias("t"))
    return top.select(F.col("t.d").alias("watermark"), F.coalesce(F.col("t.n"), F.lit(0)).cast("long").alias("n_responses"))


def pending_load_days(spark: SparkSession, data_dir: str, today: date | None = None,
                      first_day: date | None = None) -> DataFrame:
    """Days after the watermark through ``today`` (default: the last day the
    calendar can fall due); ``first_day`` replaces a missing watermark."""
    span = due_span(spark, data_dir)
    today = today or span[1]
    first_day = first_day or span[0]
    wm = load_watermark(spark, data_dir)
    start = F.coalesce(F.date_add("watermark", 1), F.lit(first_day))
    days = wm.select(F.when(start <= F.lit(today), F.sequence(start, F.lit(today))).alias("days"))
    return days.select(F.posexplode("days").alias("i", "day")).select(
        "day", (F.col("i") + 1).cast("int").alias("day_no"))


FACTS_A = T.StructType([T.StructField("code", T.StringType()), T.StructField("date", T.DateType())]
                       + [T.StructField(c, T.StringType() if c in ST.TEXT_INDICATORS else T.DoubleType())
                          for c in ST.INDICATOR_COLUMNS])
TARGET_A = T.StructType(FACTS_A.fields + [T.StructField("load_date", T.DateType())])
BACKLOG = T.StructType([
    T.StructField("code", T.StringType()), T.StructField("report_date", T.DateType()),
    T.StructField("period_tag", T.StringType()), T.StructField("cb_type", T.StringType()),
    T.StructField("actual_disclosure_date", T.DateType()),
    T.StructField("supplementary_disclosure_date", T.DateType()),
    T.StructField("seq", T.LongType()), T.StructField("due_day", T.DateType())])


def _pending(state: LoadState, spark, data_dir, start, today, lag):
    wm = state.watermark()
    carried = state.read_backlog(wm, BACKLOG)
    due = CAL.backlog(CAL.due_by_day(_t(spark, data_dir, "stock_universe"), _t(spark, data_dir, "disclosures"),
                                     start, today, lag))
    items = carried.unionByName(due.select(*BACKLOG.fieldNames()))
    first = F.min_by(F.struct(*BACKLOG.fieldNames()[2:]), "due_day")
    return items.groupBy("code", "report_date").agg(first.alias("c")).select("code", "report_date", "c.*")


def run_feed_a(spark: SparkSession, data_dir: str, state_dir: str, today: date | None = None,
               first_day: date | None = None, cap: int = FEED_A_CAP) -> DataFrame:
    """Load feed A from the watermark through ``today``; returns this run's
    appended rows."""
    state = LoadState(spark, state_dir)
    span = due_span(spark, data_dir, FEED_A_LAG)
    today, first_day = today or span[1], first_day or span[0]
    wm = state.watermark()
    start = wm + timedelta(days=1) if wm else first_day
    if start > today:
        return spark.createDataFrame([], TARGET_A)
    items = _pending(state, spark, data_dir, start, today, FEED_A_LAG)
    split = ST.split_responses(_t(spark, data_dir, "indicator_responses"))
    state.quarantine_rows(split.where(F.col("status") == "failed"), "response_id")
    facts = ST.merge_groups(ST.indicators_wide(split.where(F.col("status") == "ok")))
    keys = facts.select("code", F.col("date").alias("report_date"), F.lit(True).alias("loadable"))
    flagged = items.join(keys, ["code", "report_date"], "left").fillna(False, ["loadable"]).persist()
    loads = simulate_queues(flagged, start, today, cap)
    done = loads.where(F.col("load_day").isNotNull())
    state.write_backlog(flagged.join(done, ["code", "report_date"], "left_anti").select(*BACKLOG.fieldNames()), today)
    appended = done.join(facts.withColumnRenamed("date", "report_date"), ["code", "report_date"]) \
        .select(F.col("code"), F.col("report_date").alias("date"), *ST.INDICATOR_COLUMNS,
                F.col("load_day").alias("load_date"))
    state.append_target(appended, ["code", "date"], TARGET_A)
    this_run = state.read_target(TARGET_A).where(F.col("load_date").between(start, today))
    state.append_audit(audit_rows(this_run, len(FACTS_A.fields), SUCCESS_STATE))
    state.advance(today)
    flagged.unpersist()
    return this_run


def feed_a_incremental_load(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                            today: date | None = None, first_day: date | None = None) -> DataFrame:
    """Daily incremental load of indicator facts, from the watermark (or
    ``first_day``) through ``today`` (defaults span the whole calendar)."""
    return run_feed_a(spark, data_dir, state_dir or work_dir(spark, "feed_a"), today, first_day)


def facts_csv_export(spark: SparkSession, data_dir: str, path: str | None = None,
                     mode: str = "overwrite") -> DataFrame:
    """Merged indicator facts written as CSV, then read back."""
    path = path or work_dir(spark, "facts_csv")
    write_csv(indicator_groups_merge(spark, data_dir), path, mode)
    return read_csv(spark, path, FACTS_A)


# ---------------------------------------------------------------- feed B: statement documents

def parsed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.parse_documents(spread(_t(spark, data_dir, "statement_docs")))


def staged_folder_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged statement file with its code and length."""
    docs = _t(spark, data_dir, "statement_docs")
    return docs.select("file_name", F.substring("file_name", 1, 9).alias("code"), "landed_at",
                       F.length("body").cast("int").alias("n_chars"))


def statement_docs_parse(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Parse status of every landed document; unusable ones are written to
    a quarantine table."""
    docs = _t(spark, data_dir, "statement_docs")
    parsed = ST.parse_documents(spread(docs))
    path = quarantine or work_dir(spark, "statement_quarantine")
    docs.join(parsed.where(F.col("status") != "ok").select("file_name", "status"), "file_name") \
        .write.mode("overwrite").parquet(path)
    return parsed.select("file_name", "code", "landed_at", "status", "n_periods")


def statements_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document, section, metric and period position."""
    docs = ST.parse_documents(spread(_t(spark, data_dir, "statement_docs")), keep_spelling=True)
    return ST.documents_long(docs).select(
        "file_name", "code", "section", "metric", "period_index", "fiscal_period", "raw")


def latest_long(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = ST.latest_documents(parsed_documents(spark, data_dir))
    return ST.documents_long(latest)


def statements_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned row per (code, quarter) from each code's latest document."""
    return ST.statements_to_wide(latest_long(spark, data_dir)).select("code", "date", *ST.STATEMENT_COLUMNS)


def missing_statement_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required vendor metrics that a code's latest document lacks; codes whose
    latest document is unusable are left out."""
    parsed = parsed_documents(spark, data_dir)
    newest = parsed.groupBy("code").agg(F.max_by("status", F.struct("landed_at", "file_name")).alias("newest"))
    usable = newest.where(F.col("newest") == "ok").select("code")
    latest = ST.latest_documents(parsed).join(usable, "code", "left_semi")
    present = ST.documents_long(latest).select("code", F.trim("metric").alias("metric")).distinct()
    required = latest.select("code", F.explode(F.array(*[F.lit(v) for v, _ in ST.STATEMENT_METRICS])).alias("metric"))
    return required.join(present, ["code", "metric"], "left_anti")


def filing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disclosed filings of listed companies that lack an indicator group or statement figures.

    ``missing_groups`` have no usable response, ``failed_groups`` are those of
    them that were requested.  ``statement_gap`` tells whether the company has
    no document, only unusable ones, or none that covers the quarter."""
    filing = ["code", "report_date"]
    disclosed = (_t(spark, data_dir, "disclosures").groupBy(*filing)
                 .agg(F.max_by("actual_disclosure_date", "seq").alias("actual_disclosure_date"))
                 .where("actual_disclosure_date is not null")
                 .join(_t(spark, data_dir, "stock_universe").select("code"), "code", "left_semi"))
    responses = ST.split_responses(_t(spark, data_dir, "indicator_responses"))
    groups = responses.groupBy("code", F.col("date").alias("report_date")).agg(
        F.collect_set("group_no").alias("requested"), F.collect_set(F.when(F.col("status") == "ok", F.col("group_no"))).alias("usable"))
    parsed = parsed_documents(spark, data_dir)
    companies = parsed.groupBy("code").agg(F.bool_or(F.col("status") == "ok").alias("any_ok"))
    quarters = ST.statements_to_wide(ST.documents_long(ST.latest_documents(parsed))).select(
        "code", F.col("date").alias("report_date"), F.lit(True).alias("covered"))
    none = F.array().cast("array<int>")
    missing = F.array_except(F.array(*map(F.lit, ST.INDICATOR_GROUPS)), F.coalesce("usable", none))
    gap = (F.when(F.col("covered"), None).when(F.col("any_ok").isNull(), "no_document")
           .when(~F.col("any_ok"), "unusable").otherwise("quarter_absent"))
    return (disclosed.join(groups, filing, "left").join(quarters, filing, "left").join(companies, "code", "left")
            .select(*filing, "actual_disclosure_date", missing.alias("missing_groups"),
                    F.array_intersect(missing, F.coalesce("requested", none)).alias("failed_groups"), gap.alias("statement_gap"))
            .where((F.size("missing_groups") > 0) | F.col("statement_gap").isNotNull()))


FACTS_B = T.StructType([T.StructField("code", T.StringType()), T.StructField("date", T.DateType())]
                       + [T.StructField(c, T.DoubleType()) for c in ST.STATEMENT_COLUMNS])
TARGET_B = T.StructType(FACTS_B.fields + [T.StructField("load_date", T.DateType())])


def keyed_append(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Append the cleaned statement rows to a keyed fact table; repeating
    the append changes nothing."""
    path = table_path or work_dir(spark, "statement_facts")
    append_new_keys(statements_wide(spark, data_dir), path, ["code", "date"])
    return read_appended(spark, path, FACTS_B)


def document_windows(parsed: DataFrame) -> DataFrame:
    """Per code, the days on which each ok document is the latest landed by
    the end of the day: ``(code, file_name, valid_from, valid_to)``."""
    from pyspark.sql import Window

    ok = parsed.where(F.col("status") == "ok").withColumn("day", utc_date("landed_at"))
    per_day = ok.groupBy("code", "day").agg(F.max_by("file_name", F.struct("landed_at", "file_name")).alias("file_name"))
    w = Window.partitionBy("code").orderBy("day")
    return per_day.select("code", "file_name", F.col("day").alias("valid_from"),
                          F.date_sub(F.lead("day").over(w), 1).alias("valid_to"))


def run_feed_b(spark: SparkSession, data_dir: str, state_dir: str, today: date | None = None,
               first_day: date | None = None) -> DataFrame:
    """Load feed B (no cap, five days after disclosure) from the watermark
    through ``today``; returns this run's appended rows."""
    state = LoadState(spark, state_dir)
    span = due_span(spark, data_dir, FEED_B_LAG)
    today, first_day = today or span[1], first_day or span[0]
    wm = state.watermark()
    start = wm + timedelta(days=1) if wm else first_day
    if start > today:
        return spark.createDataFrame([], TARGET_B)
    items = _pending(state, spark, data_dir, start, today, FEED_B_LAG).persist()
    docs = _t(spark, data_dir, "statement_docs")
    all_parsed = ST.parse_documents(spread(docs))
    state.quarantine_rows(docs.join(all_parsed.where(F.col("status") != "ok").select("file_name", "status"),
                                    "file_name"), "file_name")
    parsed = all_parsed.where(F.col("status") == "ok").persist()
    windows = document_windows(parsed)
    wide = ST.statements_to_wide(ST.documents_long(parsed.where(F.col("status") == "ok")),
                                 keys=("file_name", "code"))
    load_day = F.greatest(F.col("due_day"), F.col("valid_from"), F.lit(start))
    cand = (items.join(windows, "code")
            .withColumn("load_day", load_day)
            .where((F.col("load_day") <= F.coalesce(F.col("valid_to"), F.lit(today))) & (F.col("load_day") <= F.lit(today)))
            .join(wide.withColumnRenamed("date", "report_date"), ["file_name", "code", "report_date"]))
    first = F.min_by(F.struct("load_day", *ST.STATEMENT_COLUMNS), "load_day")
    done = cand.groupBy("code", "report_date").agg(first.alias("r")).select("code", "report_date", "r.*")
    state.write_backlog(items.join(done, ["code", "report_date"], "left_anti").select(*BACKLOG.fieldNames()), today)
    appended = done.select("code", F.col("report_date").alias("date"), *ST.STATEMENT_COLUMNS,
                           F.col("load_day").alias("load_date"))
    state.append_target(appended, ["code", "date"], TARGET_B)
    this_run = state.read_target(TARGET_B).where(F.col("load_date").between(start, today))
    state.append_audit(audit_rows(this_run, len(FACTS_B.fields), SUCCESS_STATE))
    state.advance(today)
    items.unpersist()
    parsed.unpersist()
    return this_run


def feed_b_incremental_load(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                            today: date | None = None, first_day: date | None = None) -> DataFrame:
    """Daily incremental load of statement metrics from landed documents."""
    return run_feed_b(spark, data_dir, state_dir or work_dir(spark, "feed_b"), today, first_day)


def load_audit_record(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Audit rows of a feed-B load: date, rows x 22 columns, state."""
    path = state_dir or work_dir(spark, "feed_b")
    run_feed_b(spark, data_dir, path)
    state = LoadState(spark, path)
    return spark.read.parquet(state.audit).select("date", "size", "state")


# ---------------------------------------------------------------- expected results as DuckDB SQL, for tests

EXCHANGE_SYMBOLS_SQL = """
SELECT code, CASE WHEN regexp_full_match(code, '[0-9]{6}\\.[A-Za-z]{2}')
                  THEN substr(code, 8, 2) || 'SE:' || substr(code, 1, 6) END AS symbol
FROM stock_universe
"""

COMMON_UNIVERSE_SQL = """
SELECT code FROM stock_universe INTERSECT SELECT substr(file_name, 1, 9) FROM statement_docs
"""

INDICATOR_RESPONSE_SPLIT_SQL = """
SELECT response_id, code, date, group_no,
       CASE WHEN error_code = 0 AND coalesce(len(indicators), 0) > 0 AND coalesce(len(indicator_values), 0) > 0
            THEN 'ok' ELSE 'failed' END AS status,
       CASE WHEN error_code = 0 AND coalesce(len(indicators), 0) > 0 AND coalesce(len(indicator_values), 0) > 0
            THEN NULL WHEN error_code <> 0 THEN 'error_code' ELSE 'empty' END AS reason
FROM indicator_responses
"""

LOAD_WATERMARK_SQL = """
WITH d AS (SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS d FROM indicator_responses WHERE error_code = 0)
SELECT max(d) AS watermark, CAST(count(*) FILTER (WHERE d = (SELECT max(d) FROM d)) AS BIGINT) AS n_responses FROM d
"""

STAGED_FOLDER_READ_SQL = """
SELECT file_name, substr(file_name, 1, 9) AS code, landed_at, CAST(length(body) AS INTEGER) AS n_chars
FROM statement_docs
"""
