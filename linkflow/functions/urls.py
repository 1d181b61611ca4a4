"""URL column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE_AT_ENDS = r"^\s+|\s+$"


def strip_spaces(col: Column) -> Column:
    """``col`` without leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col, SPACE_AT_ENDS, "")


def _after_scheme(col: Column) -> Column:
    """``col`` from behind its first ``://``, or all of it."""
    cut = F.instr(col, "://")
    return F.when(cut > 0, col.substr(cut + 3, F.lit(1 << 30))).otherwise(col)


def url_host(url: Column | str) -> Column:
    """Host of a URL: the text after the first ``://`` up to the next ``/`` (or the end), with
    white space trimmed and lower-cased. A URL without ``://`` is read from its start.

    Pure built-in string functions, so it stays inside whole-stage code generation.
    """
    col = F.col(url) if isinstance(url, str) else url
    return F.lower(strip_spaces(F.substring_index(_after_scheme(col), "/", 1)))


def is_front_page(url: Column | str) -> Column:
    """True for a URL with nothing behind its host but at most one ``/``, outer white space aside."""
    rest = _after_scheme(strip_spaces(F.col(url) if isinstance(url, str) else url))
    return F.instr(rest, "/").isin(0, F.length(rest))
