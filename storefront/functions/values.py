"""Column expressions that turn CSV text into typed values, and small labels.

Every parser returns NULL for text it cannot read, so a caller can tell a
missing value (NULL text) from an unreadable one (non-NULL text, NULL value)
and report the record instead of failing the whole job. All of them are
built-in expressions; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integers: optional sign and digits, surrounding spaces allowed (" 12 " is 12;
# "1.0" and "zz" are not integers).
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
# Money: a plain decimal number with an optional exponent ("12,5" is not one).
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Times: year-month-day hour:minute:second, one or two digits each field.
TIMESTAMP_PATTERN = r"^([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c: Column | str) -> Column:
    """The empty string becomes NULL; any other text, including 'NULL' and ' ', stays."""
    return F.nullif(_col(c), F.lit(""))


def parse_long(c: Column | str) -> Column:
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), F.trim(c).try_cast("bigint"))


def parse_int(c: Column | str) -> Column:
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), F.trim(c).try_cast("int"))


def parse_decimal(c: Column | str, type_name: str = "decimal(38,2)") -> Column:
    """Text to a decimal, rounded half up to the type's scale; NULL if unreadable."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), F.trim(c).try_cast(type_name))


def parse_timestamp(c: Column | str) -> Column:
    """'y-M-d H:m:s' text to a zone-less timestamp, exactly as written; NULL if unreadable."""
    c = _col(c)
    part = [F.regexp_extract(c, TIMESTAMP_PATTERN, i).try_cast("int") for i in range(1, 7)]
    return F.when(
        c.rlike(TIMESTAMP_PATTERN),
        F.try_make_timestamp_ntz(part[0], part[1], part[2], part[3], part[4], part[5].cast("decimal(16,6)")),
    )


def threshold_label(gap: Column | str, threshold: float = 10.0, ok: str = "OK", alarm: str = "SKEW!") -> Column:
    """``ok`` when the value is below ``threshold``, else ``alarm`` (equal is an alarm)."""
    return F.when(_col(gap) < F.lit(threshold), F.lit(ok)).otherwise(F.lit(alarm))


def url_host(c: Column | str) -> Column:
    """Host of a URL: text after '://' up to '/', '?', '#' or the end, lower-cased.

    NULL when the URL is NULL or has no '://'.
    """
    c = _col(c)
    host = F.regexp_extract(c, r"^.*?://([^/?#]*)", 1)
    return F.when(F.instr(c, "://") > 0, F.lower(host))
