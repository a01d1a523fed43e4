"""Column functions for months, periods and dated folder names.

Periods appear as ``yyyyMM`` on prescribing lines and in file names
(``T201601PDPI BNFT.CSV``) and as ``yyyy_MM`` in landing folders.
Months are always dates on the first day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A ``yyyyMM`` period with a month from 01 to 12, white space around allowed.
PERIOD_PATTERN = r"^\s*([0-9]{4}(0[1-9]|1[0-2]))\s*$"
#: The first path segment of the form ``yyyy_MM`` with a valid month.
FOLDER_PATTERN = r"(?:^|/)([0-9]{4}_(0[1-9]|1[0-2]))(?:/|$)"
#: A monthly file name: 'T', six digits, then PDPI, CHEM or ADDR.
FILE_MONTH_PATTERN = r"T([0-9]{6})(PDPI|CHEM|ADDR)"
PDPI_MONTH_PATTERN = r"T([0-9]{6})PDPI"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: White space trimmed around a period.
WHITE_SPACE = " \t\n\r\f\u000b"


def period_text(c: Column | str) -> Column:
    """A period with surrounding white space removed."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def is_valid_period(c: Column | str) -> Column:
    """True for six digits ``yyyyMM`` with a month 01-12 (white space around allowed)."""
    return F.coalesce(period_text(c).rlike(r"^[0-9]{4}(0[1-9]|1[0-2])$"), F.lit(False))


def period_month(c: Column | str) -> Column:
    """First day of a ``yyyyMM`` period; null when it is null or malformed."""
    return F.when(is_valid_period(c), month_of_digits(period_text(c)))


def month_of_digits(d: Column) -> Column:
    """First day of ``yyyyMM`` digits, computed arithmetically and never failing.

    Year 0000 (valid six digits) maps to year 1, the first year a date can hold.
    """
    year = F.greatest(F.substring(d, 1, 4).try_cast("int"), F.lit(1))
    month = F.least(F.greatest(F.substring(d, 5, 2).try_cast("int"), F.lit(1)), F.lit(12))
    return F.make_date(year, month, F.lit(1))


def six_digit_month(digits: Column) -> Column:
    """First day of six ``yyyyMM`` digits; null for an empty match or a month outside 01-12."""
    return F.when(digits.rlike(r"^[0-9]{4}(0[1-9]|1[0-2])$"), month_of_digits(digits))


def folder_month(path: Column | str) -> Column:
    """Month of the first ``yyyy_MM`` path segment; null if there is none."""
    seg = F.regexp_extract(_col(path), FOLDER_PATTERN, 1)
    return F.when(seg != "", F.to_date(seg, "yyyy_MM"))


def file_name(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def path_folder(path: Column | str) -> Column:
    """The path segment just before the file name ('' when there is none)."""
    return F.regexp_extract(_col(path), r"(?:^|/)([^/]*)/[^/]*$", 1)


def name_month(path: Column | str) -> Column:
    """Month of ``T<yyyyMM>`` followed by PDPI, CHEM or ADDR in the file name."""
    return six_digit_month(F.regexp_extract(file_name(path), FILE_MONTH_PATTERN, 1))


def pdpi_month(path: Column | str) -> Column:
    """Month of ``T<yyyyMM>PDPI`` in the file name: the month a prescribing file reports."""
    return six_digit_month(F.regexp_extract(file_name(path), PDPI_MONTH_PATTERN, 1))


def month_folder(month: Column | str) -> Column:
    """A month written back as a ``yyyy_MM`` folder name."""
    return F.date_format(_col(month), "yyyy_MM")


def quarter_start(month: Column | str) -> Column:
    return F.trunc(_col(month), "quarter")


def months_since(start: Column, end: Column) -> Column:
    """Inclusive number of months from ``start`` to ``end``."""
    return (F.months_between(F.trunc(end, "month"), F.trunc(start, "month")) + 1).cast("int")
