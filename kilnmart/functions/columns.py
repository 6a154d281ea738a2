"""Scalar and aggregate column expressions.

Everything here returns a ``Column`` made of built-in functions, so it stays
inside whole-stage code generation. The one exception is Unicode
normalisation, which Spark lacks and which runs as a vectorised pandas UDF.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType

from kilnmart.schemas import STATUSES

FEE_RATE = Decimal("0.1")


def wall_time(value: dt.datetime) -> Column:
    """A date and time as it reads, whatever the session's or the process's time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def report_period(created: str | Column = "order_created_date") -> Column:
    """Year and month of an order's creation date, as text like ``2024-01``."""
    return F.date_format(_col(created), "yyyy-MM")


def days_to_complete(
    completed: str | Column = "order_completion_date",
    created: str | Column = "order_created_date",
) -> Column:
    """Whole days from creation to completion; NULL if either date is missing."""
    return F.datediff(_col(completed), _col(created))


def decimal_places(value: Column, precision: int, scale: int) -> Column:
    """Round half away from zero to ``scale`` places and store as decimal."""
    return F.round(value, scale).cast(DecimalType(precision, scale))


def whole_number(value: Column) -> Column:
    """Round half away from zero to a whole number stored as long.

    A bare cast would truncate, so the rounding comes first.
    """
    return F.round(value, 0).cast("long")


def fee_split(gross: Column, rate: Decimal = FEE_RATE) -> tuple[Column, Column]:
    """Split a gross decimal amount into the seller's share and the platform fee.

    The seller's share keeps two decimals; the fee is rounded to a whole
    number, so the two need not add up to the gross. The arithmetic stays in
    decimals: a Python float rate would turn it into a double.
    """
    fee = gross * F.lit(rate)
    return decimal_places(gross - fee, 15, 2), whole_number(fee)


def mean_price(gross: Column, count: Column) -> Column:
    """Exact mean of prices, ``gross / count``, rounded to two places.

    Dividing the decimal sum avoids ``avg``, which rounds to six places
    before the final rounding and can round twice.
    """
    return decimal_places(gross / count.cast(DecimalType(20, 0)), 10, 2)


def status_counts(status: str | Column = "order_status") -> list[Column]:
    """Counters for each recognised status, and for orders not done.

    Statuses compare exactly: ``Done`` or ``done `` match none of the four.
    A NULL status counts nowhere; any other non-NULL value counts as not done.
    """
    s = _col(status)
    names = ["created", "in_progress", "delivery", "done"]
    counters = [
        F.count_if(s == F.lit(value)).alias(f"count_order_{name}")
        for name, value in zip(names, STATUSES)
    ]
    counters.append(F.count_if(s != F.lit("done")).alias("count_order_not_done"))
    return counters


def canonical_text(value: str | Column) -> Column:
    """Trimmed, inner white space collapsed, lower-cased, Unicode NFC text.

    Trimming, collapsing and lower-casing are built-in; Spark has no Unicode
    normalisation, so only that last step runs as a vectorised pandas UDF.
    """
    trimmed = F.regexp_replace(_col(value), r"(?U)^\s+|\s+$", "")
    collapsed = F.regexp_replace(trimmed, r"(?U)\s+", " ")
    return _nfc(F.lower(collapsed))


@F.pandas_udf(StringType())
def _nfc(text: pd.Series) -> pd.Series:
    return text.str.normalize("NFC")


def key_text(*parts: str | Column) -> Column:
    """Natural-key parts joined by ``|``; decimals print as plain text."""
    return F.concat_ws("|", *[_col(p).cast("string") for p in parts])


def key_digest(*parts: str | Column) -> Column:
    """128 bits of the SHA-256 of a key's parts, NULL if a part is NULL.

    Stands in for long text keys where rows are shuffled to be compared by them.
    Each part goes in with its length, so that different keys never give one text.
    """
    texts = [_col(p).cast("string") for p in parts]
    framed = F.concat(*[piece for t in texts for piece in (F.length(t).cast("string"), F.lit(":"), t)])
    return F.unhex(F.substring(F.sha2(framed, 256), 1, 32))


def joined_names(flags: list[tuple[str, Column]]) -> Column:
    """Comma-joined names of the flags that are true, in the given order."""
    return F.concat_ws(",", *[F.when(cond, F.lit(name)) for name, cond in flags])


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
