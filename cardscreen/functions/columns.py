"""Column expressions shared by the loaders, history operators and rules.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardscreen.schemas import OPEN_END_SQL

# A delivered timestamp must be written exactly like this to be accepted.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# A delivered file name up to its first eight digits, the business day written DDMMYYYY, and the rest.
FILE_DAY_TEXT = r"(?s)^.*?(\d{2})(\d{2})(\d{4}).*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(last: str | Column = "last_name", first: str | Column = "first_name",
              patronymic: str | Column = "patronymic") -> Column:
    """Name parts joined by single spaces, a missing part taken as empty text.

    Nothing is trimmed: a missing patronymic leaves a trailing space and a row
    with no name at all gives two spaces. The result is never NULL.
    """
    parts = [F.coalesce(_col(p), F.lit("")) for p in (last, first, patronymic)]
    return F.concat(parts[0], F.lit(" "), parts[1], F.lit(" "), parts[2])


def parse_amount(c: str | Column) -> Column:
    """Text amount to decimal(18,2); a comma is the decimal mark, a dot works too.

    Unparsable or empty text gives NULL; extra places are rounded half up.
    """
    return F.replace(_col(c), F.lit(","), F.lit(".")).try_cast("decimal(18,2)")


def parse_timestamp(c: str | Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text to a timestamp without zone, else NULL.

    The shape is checked first so that shorter forms the cast would accept
    (a bare date, single-digit fields) are rejected; the cast then rejects
    impossible dates such as day 32 or month 0.
    """
    text = _col(c)
    return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))


def file_day(name: str | Column = "file_name") -> Column:
    """The DDMMYYYY business day written in a delivered file name.

    One replacement turns the name into a date's text. The letter in front keeps a name
    without eight digits, which comes back as it is, from being read as a date.
    """
    return F.regexp_replace(F.concat(F.lit("x"), _col(name)), FILE_DAY_TEXT, "$3-$2-$1").try_cast("date")


def load_time(day: str | Column) -> Column:
    """Load (run) time of a business day: midnight that ends the day."""
    return F.date_add(_col(day), 1).cast("timestamp_ntz")


def open_end() -> Column:
    """The end timestamp of an open version."""
    return F.expr(OPEN_END_SQL)


def minus_one_second(ts: str | Column) -> Column:
    """Closing instant of a version replaced at ``ts``."""
    return _col(ts) - F.expr("INTERVAL 1 SECOND")


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Elapsed seconds, fraction included, as a double."""
    return F.timestamp_diff("MICROSECOND", _col(earlier), _col(later)) / F.lit(1_000_000.0)


def within(later: str | Column, earlier: str | Column, seconds: int) -> Column:
    """``later - earlier <= seconds``; NULL when either side is NULL."""
    return F.timestamp_diff("MICROSECOND", _col(earlier), _col(later)) <= F.lit(seconds * 1_000_000)


def flag(condition: Column) -> Column:
    """1 when the condition holds, 0 when it is false or NULL."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def valid_at(instant: str | Column, start: str = "start_dttm", end: str = "end_dttm") -> Column:
    """The half-open interval [start, end) holds the instant."""
    at = _col(instant)
    return (F.col(start) <= at) & (at < F.col(end))


def any_differs(left: dict[str, Column], right: dict[str, Column], null_safe: bool = False) -> Column:
    """OR of per-column differences.

    With ``null_safe`` False a NULL on either side is no difference (SQL
    ``<>``); with True NULL counts as a value.
    """
    tests = []
    for name, lhs in left.items():
        rhs = right[name]
        tests.append(~lhs.eqNullSafe(rhs) if null_safe else F.coalesce(lhs != rhs, F.lit(False)))
    return reduce(or_, tests)
