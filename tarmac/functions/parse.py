"""Column expressions that turn raw flight text into typed values.

Every function here returns a ``Column`` built from Spark built-ins, so parsing stays inside whole-stage
code generation. Nothing raises on dirty input: text that does not parse becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent. Anything else (nan, inf, NA, '-', '12..0',
# Java suffixes such as '1d') is not a number, even where a plain cast would accept it.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# Each parser below reads its input once and matches one pattern once: these expressions are copied
# into every filter and projection that uses them, so nested re-use of a parsed value would multiply
# the regex work per row.


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code(c) -> Column:
    """An airport, carrier or flight code: trimmed, case kept, empty as null."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def upper_code(c) -> Column:
    """A code typed by a person: trimmed, upper-cased, empty as null."""
    return F.upper(code(c))


def finite_double(c) -> Column:
    """The trimmed text as a DOUBLE when it is a finite number, else null."""
    t = F.trim(_col(c))
    infinite = F.lit(float("inf"))
    return F.when(t.rlike(NUMBER_PATTERN), F.nullif(F.nullif(t.cast("double"), infinite), -infinite))


def integer(c) -> Column:
    """The trimmed text as an INT when it is an integer that fits, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def cancelled_flag(c) -> Column:
    """True for a finite flag other than 0, false for 0, null when missing or unparsable."""
    return finite_double(c) != 0


def not_cancelled(c) -> Column:
    """The row filter every delay question uses: the flag is a finite number equal to 0."""
    t = F.trim(_col(c))
    return t.rlike(NUMBER_PATTERN) & (t.cast("double") == 0)


def calendar_date(year, month, day) -> Column:
    """The date year-month-day from trimmed integer texts, null when impossible (such as 30 February).

    Built by date arithmetic rather than by parsing text: the first of the month is always valid, the
    day is added to it, and a result that ran into the next month was an impossible date.
    """
    y, m, d = (F.trim(_col(c)).try_cast("int") for c in (year, month, day))
    plausible = y.between(1, 9999) & m.between(1, 12) & d.between(1, 31)
    date = F.date_add(F.make_date(y, m, F.lit(1)), d - 1)
    return F.when(plausible & (F.month(date) == m), date)


def iso_date(c) -> Column:
    """A strict YYYY-MM-DD text as a DATE; other layouts and impossible dates give null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.call_function("try_to_date", t, F.lit("yyyy-MM-dd")))


def strip_last(c, terminator: str) -> Column:
    """Drop one trailing occurrence of ``terminator`` (a single character)."""
    escaped = {"\n": r"\n", "\r": r"\r"}.get(terminator, terminator)
    return F.regexp_replace(_col(c), escaped + r"\z", "")


def unquote(c) -> Column:
    """Remove one surrounding pair of double quotes."""
    return F.regexp_replace(_col(c), r'^"(.*)"$', "$1")
