"""Turning day-month-year text columns into dates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from faregate.functions.dates import parse_dmy, parse_dmy_or_raise
from faregate.operators.schema import col


def parse_dates(df: DataFrame, column: str, output: str | None = None, on_error: str = "raise") -> DataFrame:
    """Parse ``column`` as strict day-month-year text into a DATE column ``output`` (default: in place).

    ``on_error="raise"`` fails the query on the first non-NULL text that is not a real
    date, naming the text; ``on_error="null"`` gives NULL instead.  NULL stays NULL.
    """
    if on_error not in ("raise", "null"):
        raise ValueError("on_error must be 'raise' or 'null'")
    parsed = (parse_dmy_or_raise if on_error == "raise" else parse_dmy)(col(column))
    target = output or column
    if target in df.columns:
        return df.select(*[parsed.alias(c) if c == target else col(c) for c in df.columns])
    return df.select("*", parsed.alias(target))
