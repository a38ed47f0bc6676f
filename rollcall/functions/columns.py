"""Column expressions used across operators.

Everything here builds a ``pyspark.sql.Column`` from built-in functions, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timeframe labels, in report order.
CURRENT_YEAR = "Current Year"
PREVIOUS_YEAR = "Previous Year"
ALL_DATA = "All Data"
TIMEFRAMES = (CURRENT_YEAR, PREVIOUS_YEAR, ALL_DATA)

# White space removed around names: spaces, tabs and line breaks.
EDGE_WS = " \t\n\r"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove surrounding spaces, tabs and line breaks; NULL stays NULL.

    Spark's ``trim`` only removes spaces, while organisers paste names with
    tabs and newlines around them.
    """
    return F.btrim(_col(c), F.lit(EDGE_WS))


def is_blank(c: str | Column) -> Column:
    """NULL, or empty after stripping surrounding white space."""
    col = _col(c)
    return col.isNull() | (strip_ws(col) == F.lit(""))


def played(game_on: str | Column = "game_on") -> Column:
    """The game took place: the flag is exactly ``Yes``.

    The predicates are plain comparisons so that filters on them reach the
    Parquet reader; they are NULL (not false) on a NULL flag, which a filter
    drops.  Use ``known`` where a definite true/false is needed.
    """
    return _col(game_on) == F.lit("Yes")


def attended(game_on: str | Column = "game_on", attend: str | Column = "attend") -> Column:
    """The game took place and the player replied exactly ``Yes``."""
    return played(game_on) & (_col(attend) == F.lit("Yes"))


def ate(eat: str | Column = "eat") -> Column:
    """The eating reply is exactly ``Yes``."""
    return _col(eat) == F.lit("Yes")


def no_reply(game_on: str | Column = "game_on", attend: str | Column = "attend") -> Column:
    """A played week on which the attending cell was left blank (NULL)."""
    return played(game_on) & _col(attend).isNull()


def known(predicate: Column) -> Column:
    """A predicate with NULL read as false, for counting, casting or negating."""
    return F.coalesce(predicate, F.lit(False))


def round_half_up(c: Column, places: int = 1) -> Column:
    """Round half away from zero to ``places`` decimals (Spark's ``round``)."""
    return F.round(c, places)


def percentage(part: str | Column, whole: str | Column, places: int = 1) -> Column:
    """``100 * part / whole`` as a double, rounded; NULL when ``whole`` is 0."""
    ratio = F.try_divide(F.lit(100.0) * _col(part).cast("double"), _col(whole).cast("double"))
    return round_half_up(ratio, places)


# English weekday names, Monday first.
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def next_weekday(start: str | Column, weekday: str | Column, inclusive: bool = False) -> Column:
    """The first date after ``start`` (or on it, with ``inclusive``) falling on ``weekday``.

    ``weekday`` is an English day name; any other value gives NULL instead of
    an error.
    """
    day = _col(weekday)
    base = F.date_sub(_col(start), 1) if inclusive else _col(start)
    return F.when(day.isin(*WEEKDAYS), F.call_function("next_day", base, day))


def weekday_name(c: str | Column) -> Column:
    """English weekday name of a date, e.g. ``Thursday``."""
    return F.date_format(_col(c), "EEEE")


def days_and_hours(hours: str | Column) -> Column:
    """Render a number of hours as text.

    ``4`` -> ``4 hours``, ``24`` -> ``1 days``, ``28`` -> ``1 days and 4 hours``; ``0`` gives an empty text.
    The unit stays plural whatever the number, as on the original sheets.
    """
    h = _col(hours)
    d = F.floor(h / F.lit(24)).cast("long")
    rest = (h % F.lit(24)).cast("long")
    return (
        F.when((d > 0) & (rest > 0), F.format_string("%d days and %d hours", d, rest))
        .when(d > 0, F.format_string("%d days", d))
        .when(rest > 0, F.format_string("%d hours", rest))
        .when(h == 0, F.lit(""))
    )
