"""The pipe-record codec of the flight feeds.

A record is ``year|month|day|weekday|carrier|flight_num|origin|dest|hhmm|dep_delay|arr_delay`` with an
optional twelfth field, the cancelled flag. A missing value is an empty field; no field is ever dropped,
so a record always has 10 or 11 pipes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.parse import strip_last, unquote
from tarmac.sources.ontime import FieldNames

SEPARATOR = "|"
# Positions (0-based) of the record fields.
RECORD_FIELDS = FieldNames(
    year="r0",
    month="r1",
    day="r2",
    day_of_week="r3",
    carrier="r4",
    flight_num="r5",
    origin="r6",
    dest="r7",
    crs_dep_time="r8",
    dep_delay="r9",
    arr_delay="r10",
    cancelled="r11",
)


def _two_decimals(c: Column) -> Column:
    return F.when(c.isNotNull(), F.format_string("%.2f", c))


def encode_record(with_cancelled: bool = True) -> Column:
    """The pipe record of a typed flight row (columns as in ``tarmac.sources.ontime.FLIGHT_COLUMNS``)."""
    d = F.col("flight_date")
    fields = [
        F.year(d).cast("string"),
        F.month(d).cast("string"),
        F.dayofmonth(d).cast("string"),
        F.col("day_of_week").cast("string"),
        F.col("carrier"),
        F.col("flight_num"),
        F.col("origin"),
        F.col("dest"),
        F.when(F.col("crs_dep_time").isNotNull(), F.format_string("%04d", F.col("crs_dep_time"))),
        _two_decimals(F.col("dep_delay")),
        _two_decimals(F.col("arr_delay")),
    ]
    if with_cancelled:
        fields.append(F.when(F.col("cancelled"), "1.00").when(~F.col("cancelled"), "0.00"))
    return F.array_join(F.array(*fields), SEPARATOR, "")


def record_fields(value: Column) -> Column:
    """The fields of a message value: one trailing line feed dropped, split on every pipe."""
    return F.split(strip_last(value, "\n"), r"[|]", -1)


def is_record(fields: Column) -> Column:
    """A value is a flight record when it has 11 or 12 fields."""
    return F.size(fields).isin(11, 12)


def record_field(fields: Column, i: int) -> Column:
    """Field ``i`` (0-based) trimmed, with one surrounding pair of double quotes removed."""
    return unquote(F.trim(F.get(fields, i)))
