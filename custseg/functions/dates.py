"""Parsing of the export's text invoice dates."""

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FIRST, MONTH_FIRST = "d/M/y H:mm", "M/d/y H:mm"
# The parts of a date pattern as regular expressions. A year ``y`` of two digits means 2000 + yy.
DATE_PARTS = {
    "y": "[0-9]{4}|[0-9]{2}",
    "yyyy": "[0-9]{4}",
    "M": "[0-9]{1,2}",
    "MM": "[0-9]{2}",
    "d": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "H": "[0-9]{1,2}",
    "HH": "[0-9]{2}",
    "mm": "[0-9]{2}",
    "ss": "[0-5][0-9]",
}

# day/month/year hour:minute, or month first; day, month and hour with one or two digits,
# minutes with two, year with four digits or two (meaning 2000 + yy).
DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/([0-9]{4}|[0-9]{2}) [0-9]{1,2}:[0-9]{2}\z"


def parse_day_first(text: Column, month_first: bool = False) -> Column:
    """Read ``d/M/yyyy H:mm`` (or a two-digit year) as a local timestamp.

    With ``month_first``, the text is read as ``M/d/yyyy H:mm`` instead.

    The whole text must match, and the parts must form a real calendar date
    and time; anything else, including null and empty text, gives null.
    Month-first text is not detected. One regex match validates the shape and
    plain string cuts yield the five numbers; no UDF, so it stays in
    generated code.
    """
    cut = F.substring_index
    day = cut(text, "/", 1)
    month = cut(cut(text, "/", 2), "/", -1)
    if month_first:
        day, month = month, day
    year = cut(cut(text, " ", 1), "/", -1)
    hour = cut(cut(text, " ", -1), ":", 1)
    minute = cut(text, ":", -1)
    y = year.try_cast("int")
    y = F.when(F.length(year) == 2, y + 2000).otherwise(y)
    stamp = F.try_make_timestamp_ntz(
        y, month.try_cast("int"), day.try_cast("int"), hour.try_cast("int"), minute.try_cast("int"), F.lit(0)
    )
    return F.when(text.rlike(DATE_PATTERN), stamp)


def parse_pattern(text: Column, pattern: str) -> Column:
    """Read text of one pattern, made of ``DATE_PARTS``, as a local timestamp; null if it is no real date."""
    if pattern in (DAY_FIRST, MONTH_FIRST):
        return parse_day_first(text, month_first=pattern == MONTH_FIRST)
    pieces = re.split("([A-Za-z]+)", pattern)
    parts = pieces[1::2]
    letters = {part[0] for part in parts}
    if not set(parts) <= set(DATE_PARTS) or len(letters) < len(parts) or not set("yMdHm") <= letters:
        raise ValueError(f"a date pattern needs one each of year, month, day, hour and minute: {pattern}")
    shape = "".join(f"({DATE_PARTS[p]})" if i % 2 else re.escape(p) for i, p in enumerate(pieces))
    found = {part[0]: F.regexp_extract(text, rf"\A{shape}\z", i) for i, part in enumerate(parts, 1)}
    number = {letter: value.try_cast("int") for letter, value in found.items()}
    year = F.when(F.length(found["y"]) == 2, number["y"] + 2000).otherwise(number["y"])
    seconds = number.get("s", F.lit(0))
    return F.try_make_timestamp_ntz(year, number["M"], number["d"], number["H"], number["m"], seconds)


def parse_dates(text: Column, patterns: Sequence[str]) -> Column:
    """The date by the first of ``patterns`` that the whole text fits as a real date, else null."""
    return F.coalesce(*[parse_pattern(text, pattern) for pattern in patterns])


def calendar_days(later: Column, earlier: Column) -> Column:
    """Whole calendar days from ``earlier`` to ``later``; times of day ignored."""
    return F.datediff(F.to_date(later), F.to_date(earlier))


def local_moment(value: dt.datetime) -> Column:
    """A wall-clock moment as a ``timestamp_ntz`` literal.

    Built from text, so the session time zone never shifts it (a Python
    datetime literal would pass through an instant first).
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
