"""Typed flights from raw text rows.

Raw rows hold every field as text exactly as in the monthly files. ``typed_flights`` converts the fields
the questions use, by name, so the same rules serve the raw ``ontime`` table, CSV text bound by header
name, zipped members and pipe records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import calendar_date, cancelled_flag, code, finite_double, integer

FLIGHT_COLUMNS = [
    "flight_date",
    "day_of_week",
    "carrier",
    "flight_num",
    "origin",
    "dest",
    "crs_dep_time",
    "dep_delay",
    "arr_delay",
    "cancelled",
]

FLIGHT_SCHEMA = (
    "flight_date DATE, day_of_week INT, carrier STRING, flight_num STRING, origin STRING, dest STRING, "
    "crs_dep_time INT, dep_delay DOUBLE, arr_delay DOUBLE, cancelled BOOLEAN"
)


@dataclass(frozen=True)
class FieldNames:
    """Where each flight field lives in a raw table."""

    year: str
    month: str
    day: str
    day_of_week: str
    carrier: str
    flight_num: str
    origin: str
    dest: str
    crs_dep_time: str
    dep_delay: str
    arr_delay: str
    cancelled: str

    def all(self) -> list[str]:
        return list(self.__dict__.values())


# Column names of the raw on-time table.
ONTIME_FIELDS = FieldNames(
    year="year",
    month="month",
    day="day_of_month",
    day_of_week="day_of_week",
    carrier="unique_carrier",
    flight_num="flight_num",
    origin="origin",
    dest="dest",
    crs_dep_time="crs_dep_time",
    dep_delay="dep_delay",
    arr_delay="arr_delay",
    cancelled="cancelled",
)

# Header names of the monthly CSV files.
CSV_FIELDS = FieldNames(
    year="Year",
    month="Month",
    day="DayofMonth",
    day_of_week="DayOfWeek",
    carrier="UniqueCarrier",
    flight_num="FlightNum",
    origin="Origin",
    dest="Dest",
    crs_dep_time="CRSDepTime",
    dep_delay="DepDelay",
    arr_delay="ArrDelay",
    cancelled="Cancelled",
)


def typed_columns(names: FieldNames) -> dict:
    """The typed flight columns as expressions over raw text columns called ``names``."""
    return {
        "flight_date": calendar_date(names.year, names.month, names.day),
        "day_of_week": integer(names.day_of_week),
        "carrier": code(names.carrier),
        "flight_num": code(names.flight_num),
        "origin": code(names.origin),
        "dest": code(names.dest),
        "crs_dep_time": integer(names.crs_dep_time),
        "dep_delay": finite_double(names.dep_delay),
        "arr_delay": finite_double(names.arr_delay),
        "cancelled": cancelled_flag(names.cancelled),
    }


def typed_flights(raw: DataFrame, names: FieldNames = ONTIME_FIELDS, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed flight per raw row; values that do not parse become null. ``keep`` columns are copied."""
    cols = typed_columns(names)
    return raw.select(*[cols[c].alias(c) for c in FLIGHT_COLUMNS], *keep)


def read_ontime(spark: SparkSession, path: str) -> DataFrame:
    """The raw on-time table: one row per line of a monthly file, every column text."""
    return spark.read.parquet(path)


def in_year_files(raw: DataFrame, year: int, file_col: str = "source_file") -> DataFrame:
    """Rows reported in files of ``year``, chosen by the file name (``YYYY/ontime_YYYY_MM_NNN.csv``).

    Any folders before the file name are allowed, so relative names, bare names and full paths all match.
    The plain text test is pushed to the scan; the pattern keeps the choice exact.
    """
    name = F.col(file_col)
    return raw.where(name.contains(f"ontime_{year}_") & name.rlike(rf"(^|/)ontime_{year}_[0-9]+"))


def clean_flights(raw: DataFrame) -> DataFrame:
    """Typed flights with their source file, from the raw on-time table."""
    return typed_flights(raw.select(*ONTIME_FIELDS.all(), "source_file"), ONTIME_FIELDS, keep=("source_file",))


def flight_month(raw: DataFrame, names: FieldNames = ONTIME_FIELDS) -> DataFrame:
    """Adds ``year`` and ``month`` of the flight date, null when the date is impossible."""
    d = typed_columns(names)["flight_date"]
    return raw.withColumn("_d", d).withColumn("fyear", F.year("_d")).withColumn("fmonth", F.month("_d")).drop("_d")
