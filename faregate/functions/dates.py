"""Date expressions: strict day-month-year text, first-of-month dates, file months."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day and month of one or two digits, a year of exactly four digits, joined by '-'.
DMY_TEXT_RE = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"

# Monthly file path '<family>_tripdata/<YYYY>/<MM>.parquet': year and month groups.
FILE_MONTH_RE = r"([0-9]{4})/([0-9]{2})\.parquet$"


def parse_dmy(text: Column) -> Column:
    """Day-month-year text to DATE; NULL for NULL or anything that is not a real date.

    Surrounding white space is not allowed, unpadded day and month are, and the
    calendar is checked strictly (29-02 only in leap years).  Year 0000 is rejected,
    as no calendar year zero exists.
    """
    shaped = text.rlike(DMY_TEXT_RE) & ~text.endswith("-0000")
    return F.when(shaped, F.try_to_date(text, "d-M-yyyy"))


def parse_dmy_or_raise(text: Column) -> Column:
    """As :func:`parse_dmy`, but a non-NULL text that is not a date fails the query."""
    parsed = parse_dmy(text)
    message = F.concat(
        F.lit("not a day-month-year date: '"),
        text,
        F.lit("'"),
    )
    return F.when(text.isNotNull() & parsed.isNull(), F.raise_error(message).cast("date")).otherwise(parsed)


def parse_dmy_value(text: str) -> _dt.date:
    """Parse one range bound given as day-month-year text, raising ``ValueError`` if malformed.

    Range bounds are job parameters, so they are checked on the driver before any
    Spark work starts.
    """
    if not isinstance(text, str) or not re.fullmatch(DMY_TEXT_RE, text):
        raise ValueError(f"not a day-month-year date: {text!r}")
    day, month, year = (int(part) for part in text.split("-"))
    try:
        if year == 0:
            raise ValueError("year zero")
        return _dt.date(year, month, day)
    except ValueError as exc:
        raise ValueError(f"{text!r} is not a valid day-month-year date: {exc}") from None


def first_of_month(year: Column, month: Column) -> Column:
    """DATE of the first day of a month given as year and month text; NULL if the month does not exist."""
    return F.try_to_date(F.concat_ws("-", year, month, F.lit("01")), "yyyy-MM-dd")


def file_month(source_path: Column) -> Column:
    """First day of the month a monthly file path names, e.g. '.../2021/03.parquet' gives 2021-03-01."""
    year = F.regexp_extract(source_path, FILE_MONTH_RE, 1)
    month = F.regexp_extract(source_path, FILE_MONTH_RE, 2)
    return F.when(source_path.rlike(FILE_MONTH_RE), first_of_month(year, month))


def file_year_number(source_path: Column) -> Column:
    """Year of a monthly file path as an integer."""
    return F.when(source_path.rlike(FILE_MONTH_RE), F.regexp_extract(source_path, FILE_MONTH_RE, 1).cast("int"))


def file_month_number(source_path: Column) -> Column:
    """Month number (1-12) of a monthly file path as an integer."""
    return F.when(source_path.rlike(FILE_MONTH_RE), F.regexp_extract(source_path, FILE_MONTH_RE, 2).cast("int"))
