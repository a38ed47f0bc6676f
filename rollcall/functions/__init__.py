"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from rollcall.functions.columns import (
    ALL_DATA,
    CURRENT_YEAR,
    PREVIOUS_YEAR,
    TIMEFRAMES,
    ate,
    attended,
    days_and_hours,
    is_blank,
    known,
    next_weekday,
    no_reply,
    percentage,
    played,
    round_half_up,
    strip_ws,
    weekday_name,
)

__all__ = [
    "ALL_DATA",
    "CURRENT_YEAR",
    "PREVIOUS_YEAR",
    "TIMEFRAMES",
    "ate",
    "attended",
    "days_and_hours",
    "is_blank",
    "known",
    "next_weekday",
    "no_reply",
    "percentage",
    "played",
    "round_half_up",
    "strip_ws",
    "weekday_name",
]
