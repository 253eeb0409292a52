"""Column expressions that turn the raw text of the station files into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage codegen
and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number is an optional sign followed by digits holding at most one decimal point.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A compact calendar date, written yyyyMMdd.
COMPACT_DATE_PATTERN = r"^[0-9]{8}\z"
# What follows the station id in the name of a downloaded file.
FILE_SUFFIX = ".csv.gz"
# White space stripped from both ends of fixed-width fields (spaces, tabs, carriage returns).
EDGE_SPACE_PATTERN = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Trim white space of any kind (including a trailing carriage return) from both ends."""
    return F.regexp_replace(_col(c), EDGE_SPACE_PATTERN, "")


def is_number_text(c: Column | str) -> Column:
    """True when the space-trimmed text is a plain decimal number; null for null input."""
    return F.trim(_col(c)).rlike(NUMBER_PATTERN)


def parse_number(c: Column | str, dtype: str = "float") -> Column:
    """Space-trimmed text to a number; anything that is not a plain number becomes null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(dtype))


def parse_field_number(c: Column | str, dtype: str = "float") -> Column:
    """Like parse_number, for fixed-width fields trimmed of any white space."""
    t = strip_space(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(dtype))


def parse_compact_date(c: Column | str) -> Column:
    """Strict yyyyMMdd text to a DATE; impossible or other-format dates become null.

    The digits are cast as yyyy-MM-dd, which takes a fraction of the time of a parser with a pattern.
    """
    c = _col(c)
    iso = F.concat_ws("-", F.substring(c, 1, 4), F.substring(c, 5, 2), F.substring(c, 7, 2))
    return F.when(c.rlike(COMPACT_DATE_PATTERN), iso.try_cast("date"))


def station_of_file(c: Column | str) -> Column:
    """Station id of a downloaded file name such as `GM000000001.csv.gz`."""
    c = _col(c)
    return F.when(c.endswith(FILE_SUFFIX), F.left(c, F.length(c) - len(FILE_SUFFIX))).otherwise(c)


def fixed_field(line: Column | str, first: int, last: int) -> Column:
    """Characters first..last (1-based, both included) of a line, trimmed; blank becomes null.

    Characters missing from a short line count as blanks.
    """
    raw = F.substring(_col(line), first, last - first + 1)
    t = strip_space(raw)
    return F.when(t != "", t)


def fixed_field_text(line: Column | str, first: int, last: int) -> Column:
    """Characters first..last of a line, trimmed, blanks kept as empty text."""
    return strip_space(F.substring(_col(line), first, last - first + 1))
