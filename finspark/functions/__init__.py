"""Column helpers built only from native Spark expressions."""

from finspark.functions.columns import (
    clean_numeric, exchange_symbol, nan_to_null, parse_date, period_tag, quarter_end,
    split_group_sender, utc_date,
)

__all__ = ["clean_numeric", "exchange_symbol", "nan_to_null", "parse_date", "period_tag", "quarter_end",
           "split_group_sender", "utc_date"]
