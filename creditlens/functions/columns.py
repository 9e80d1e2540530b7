"""Column-level helpers.

The source extracts use fixed-width text: codes arrive padded, blank or in
the wrong case, and a missing number must not silently turn a row into an
unknown.  These helpers give each of those rules one name so that operators
read like the business rule they implement.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sheet numbers: digits with an optional sign, decimal point and exponent, in parentheses or not.
_NUMBER_RE = r"^(?=\(.*\)$|[^()]*$)\(?([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\)?$"
# Plain decimal text as typed in free-text ratio fields: digits, at most one '.'.
_PLAIN_RE = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_null(c) -> Column:
    """Trim a string; an empty result becomes null."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def clean_code(c) -> Column:
    """Trimmed code, case kept (null stays null, blank stays empty)."""
    return F.trim(_col(c))


def upper_code(c) -> Column:
    """Trimmed, upper-cased code."""
    return F.upper(F.trim(_col(c)))


def acct_key(c, empty_as_null: bool = True) -> Column:
    """Account key: the id with every space and '-' removed."""
    k = F.regexp_replace(_col(c), "[ -]", "")
    return F.when(k != "", k) if empty_as_null else k


def app_key(c) -> Column:
    """Application reference: trimmed, leading zeros removed."""
    return F.regexp_replace(F.trim(_col(c)), "^0+", "")


def row_hash(rows: DataFrame) -> Column:
    """Hash of what tells exposures apart: the extract's row id, a correction's entry, or the place in a sheet."""
    return F.xxhash64(*[c for c in ("extract_row_id", "entry_id", "upload_id", "line_no", "part") if c in rows.columns])


def spread_key(key, rows: DataFrame) -> Column:
    """Text key for a left join of exposures. A null becomes a made-up key of its row, which matches nothing.

    Rows without a key then spread over all tasks of the join; as nulls, they would all meet in one.
    """
    return F.coalesce(_col(key), F.concat(F.lit("no key "), row_hash(rows)))


def parse_number(c) -> Column:
    """Read sheet text as a number.

    Thousands separators and spaces are removed, ``(x)`` means ``-x`` and
    anything that is still not a number (``#N/A``, ``-``, blank) is null.
    """
    value = F.regexp_extract(F.regexp_replace(_col(c), "[, ]", ""), _NUMBER_RE, 1).try_cast("double")
    return F.when(F.contains(_col(c), F.lit("(")), -1.0).otherwise(1.0) * value


def plain_number(c) -> Column:
    """Trimmed text read as a number only when it is digits with at most one '.'."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_PLAIN_RE), t.try_cast("double"))


def null_sum(*cols) -> Column:
    """Row-wise sum that skips nulls and is null only when every term is null."""
    cols = [_col(c) for c in cols]
    total = reduce(lambda a, b: a + F.coalesce(b, F.lit(0.0)), cols[1:], F.coalesce(cols[0], F.lit(0.0)))
    any_present = reduce(lambda a, b: a | b.isNotNull(), cols[1:], cols[0].isNotNull())
    return F.when(any_present, total)


def month_end(month) -> _dt.date:
    """Last day of the calendar month containing ``month`` (a date or 'YYYY-MM[-DD]')."""
    if isinstance(month, str):
        parts = [int(p) for p in month.split("-")]
        month = _dt.date(parts[0], parts[1], 1)
    first = month.replace(day=1)
    nxt = (first.replace(day=28) + _dt.timedelta(days=4)).replace(day=1)
    return nxt - _dt.timedelta(days=1)


def month_bounds(month) -> tuple[_dt.date, _dt.date, _dt.date]:
    """(first day, last day, first day of next month) of the reporting month."""
    last = month_end(month)
    first = last.replace(day=1)
    return first, last, last + _dt.timedelta(days=1)


def keyed_uniform(*parts) -> Column:
    """Deterministic draw in [0, 1) from a key.

    The first eight hex digits of the MD5 of the '|'-joined parts, divided by
    2**32.  The same key gives the same draw on any partitioning or retry, so
    a lost executor recomputes exactly the rows it lost.
    """
    joined = F.concat_ws("|", *[_col(p).cast("string") for p in parts])
    return F.conv(F.substring(F.md5(joined), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
