"""Trip column expressions: keys, labels, time buckets and base ids.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Payment type codes and their labels; any other code is labelled EMPTY.
PAYMENT_TYPE_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

#: Label for codes outside PAYMENT_TYPE_LABELS (NULL included).
PAYMENT_TYPE_OTHER = "EMPTY"

#: Stand-in text for a NULL part of a trip key.
KEY_NULL_MARKER = "_null_"



def payment_type_description(code: Column) -> Column:
    """Label of a payment type code; unknown codes and NULL give EMPTY."""
    expr = None
    for value, label in PAYMENT_TYPE_LABELS.items():
        expr = (F.when(code == value, F.lit(label)) if expr is None
                else expr.when(code == value, F.lit(label)))
    return expr.otherwise(F.lit(PAYMENT_TYPE_OTHER))


def trip_key(vendor: Column, pickup: Column) -> Column:
    """Lower-case hex MD5 of '<vendor>-<pickup yyyy-MM-dd HH:mm:ss.SSSSSS>'.

    A NULL part is replaced by a fixed marker, so the key is never NULL.
    """
    time = pickup.cast("string")  # as stored, whatever the session's time zone; the fraction may be short
    time = F.rpad(F.when(F.length(time) == 19, F.concat(time, F.lit("."))).otherwise(time), 26, "0")
    parts = [
        F.coalesce(vendor.cast("string"), F.lit(KEY_NULL_MARKER)),
        F.coalesce(time, F.lit(KEY_NULL_MARKER)),
    ]
    return F.md5(F.concat_ws("-", *parts))


def ntz_literal(value) -> Column:
    """A timestamp_ntz literal for a naive datetime (or date), free of time zones."""
    if not hasattr(value, "hour"):
        return F.lit(value.strftime("%Y-%m-%d")).cast("timestamp_ntz")
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def month_start(ts: Column) -> Column:
    """First instant of the timestamp's calendar month, as timestamp_ntz.

    Built from the date parts, so the result does not depend on the
    session time zone.
    """
    return F.trunc(F.to_date(ts), "month").cast("timestamp_ntz")


def hour_start(ts: Column) -> Column:
    """The timestamp truncated to the hour, as timestamp_ntz."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts),
                                F.hour(ts), F.lit(0), F.lit(0))


def base_id(base: Column) -> Column:
    """Coded dispatching-base id.

    Drop the first character and read the rest (spaces around it allowed)
    as a decimal integer n.  The prefix is 's/' when 7 divides n, else 'a/'
    when 3 divides n, else 'e/'; then n in lower-case hex, at least three
    digits.  NULL or unreadable bases give NULL.
    """
    digits = F.trim(F.substring(base, 2, 1 << 30))
    n = F.when(digits.rlike("^[0-9]+$"), digits.try_cast("bigint"))
    hexed = F.lower(F.hex(n))
    padded = F.lpad(hexed, F.greatest(F.lit(3), F.length(hexed)), "0")
    prefix = (F.when(n % 7 == 0, F.lit("s/"))
              .when(n % 3 == 0, F.lit("a/"))
              .otherwise(F.lit("e/")))
    return F.when(n.isNotNull(), F.concat(prefix, padded))
