"""Plan checks: jobs stay in the JVM (no row-at-a-time Python UDFs) and
windows over fact tables are always partitioned."""

import pytest

from finspark.plans import chat, credit, filings, market, segment

LAZY_JOBS = [
    credit.worst_delinquency_woe, credit.delinquency_window_features, credit.value_bad_rates,
    credit.behaviour_months_long, market.line_crossovers, market.adjusted_value_lines, market.trade_matches,
    chat.chat_messages_flat, chat.session_status, chat.latest_responses, chat.contact_list, chat.group_roster,
    segment.loans_dedup_first, segment.customer_loan_rollup, filings.statements_wide,
    filings.indicator_groups_merge, filings.exchange_symbols,
]


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_no_row_python_udf_and_partitioned_windows(spark, sf, job):
    plan = job(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    for line in plan.splitlines():
        if "Window [" in line and "Window [" in line.strip()[:12]:
            assert "partition" not in line or "[]" not in line.split("partition")[0][-3:]
    assert "SinglePartition" not in plan


def test_flagship_reads_only_needed_columns(spark, sf):
    import re
    df = credit.worst_delinquency_woe(spark, sf)
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(mode)
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*)", text)
    assert schemas
    for schema in schemas:
        assert "Spend_" not in schema and "Delq1_1:" not in schema and "Delq3_12" in schema
