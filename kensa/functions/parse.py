"""Text-to-value parsing and format predicates for raw feed columns.

Every landed feed value is text exactly as the CSV delivered it.  These
helpers turn such text into typed values (``None`` where the text does not
follow the format) and test formats for the data-quality checks.  All of them
are built-in Spark expressions, so they stay inside whole-stage codegen and
never leave the JVM.

Regular expressions end with ``\\z`` rather than ``$``: in Java regex ``$``
also matches before a final line break, which would let ``"12\\n"`` pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional minus sign, then ASCII digits only.
INTEGER_TEXT = r"^-?[0-9]+\z"
# Integer text as the feed checks state it: optional sign of either kind.
SIGNED_INTEGER_TEXT = r"^[-+]?[0-9]+\z"
# Decimal text: optional sign, ASCII digits, and a point only with digits after it.
DECIMAL_TEXT = r"^[-+]?[0-9]+([.][0-9]+)?\z"
# Discount rate: one digit, a point, one or two digits.
RATE_TEXT = r"^[0-9]\.[0-9]{1,2}\z"
# Unsigned measurement with one decimal, 1 to 37 integer digits.
MEASURE_TEXT = r"^[0-9]{1,37}\.[0-9]\z"
# Signed measurement with one decimal, 1 to 37 integer digits.
SIGNED_MEASURE_TEXT = r"^-?[0-9]{1,37}\.[0-9]\z"
# Load format of dates: year/month/day with one- or two-digit month and day.
SLASH_DATE_TEXT = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z"
# Check format of dates: four-digit year, month, day separated by / - or .
YEAR_FIRST_DATE_TEXT = r"^[0-9]{4}[-/.][0-9]{1,2}[-/.][0-9]{1,2}\z"
# Month label as budgets write it: 2024年3月 or 2024年03月.
MONTH_LABEL_TEXT = r"^[0-9]{4}年[0-9]{1,2}月\z"
# Post code: exactly seven ASCII digits.
POST_CODE_TEXT = r"^[0-9]{7}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def matches(c: Column | str, pattern: str) -> Column:
    """True when the whole text matches ``pattern``; NULL for NULL input."""
    return _col(c).rlike(pattern)


def parse_integer(c: Column | str, type_name: str = "decimal(38,0)") -> Column:
    """Integer text (optional '-', ASCII digits) as ``type_name``, else NULL.

    The cast is a ``try_cast`` so that digits too wide for the type give NULL
    instead of failing the job under ANSI mode.
    """
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(type_name))


def parse_rate(c: Column | str) -> Column:
    """Rate text such as ``0.15`` as ``decimal(3,2)``, else NULL."""
    c = _col(c)
    return F.when(c.rlike(RATE_TEXT), c.try_cast("decimal(3,2)"))


def parse_measure(c: Column | str, signed: bool = False) -> Column:
    """Measurement text with one decimal as ``decimal(38,1)``, else NULL."""
    c = _col(c)
    pattern = SIGNED_MEASURE_TEXT if signed else MEASURE_TEXT
    return F.when(c.rlike(pattern), c.try_cast("decimal(38,1)"))


def parse_slash_date(c: Column | str) -> Column:
    """``YYYY/M/D`` text naming a real calendar day as a date, else NULL."""
    c = _col(c)
    return F.when(c.rlike(SLASH_DATE_TEXT), F.try_to_date(c, "yyyy/M/d"))


def is_year_first_date(c: Column | str) -> Column:
    """Check-format date: ``YYYY`` then month and day, separated by ``/``,
    ``-`` or ``.``, and a real calendar day.  NULL for NULL input."""
    c = _col(c)
    normalized = F.regexp_replace(c, r"[-.]", "/")
    return c.rlike(YEAR_FIRST_DATE_TEXT) & F.try_to_date(normalized, "yyyy/M/d").isNotNull()


def is_integer_text(c: Column | str, max_len: int | None = None) -> Column:
    """Integer text with an optional sign, at most ``max_len`` characters."""
    c = _col(c)
    ok = c.rlike(SIGNED_INTEGER_TEXT)
    if max_len is not None:
        ok = ok & (F.length(c) <= max_len)
    return ok


def file_date(file_name: Column | str) -> Column:
    """Arrival date encoded as ``_YYYYMMDD.csv`` at the end of a file name."""
    digits = F.regexp_extract(_col(file_name), r"_([0-9]{8})\.csv\z", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def arrival_date(file_name: Column | str) -> Column:
    """The file's date; a file without one counts as older than all others,
    as in the order in which files are applied."""
    return F.coalesce(file_date(file_name), F.lit("0001-01-01").cast("date"))


def feed_of(file_name: Column | str) -> Column:
    """Feed name: the file name before its final ``_YYYYMMDD.csv``."""
    return F.regexp_extract(_col(file_name), r"^(.*)_[0-9]{8}\.csv\z", 1)
