"""Column expressions shared by sources, operators and streams."""

from tarmac.functions.parse import (
    calendar_date,
    cancelled_flag,
    code,
    finite_double,
    integer,
    iso_date,
    not_cancelled,
    strip_last,
    unquote,
    upper_code,
)

__all__ = [
    "calendar_date",
    "cancelled_flag",
    "code",
    "finite_double",
    "integer",
    "iso_date",
    "not_cancelled",
    "strip_last",
    "unquote",
    "upper_code",
]
