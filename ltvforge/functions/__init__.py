"""Column expressions: times, week labels, money and tags."""

from ltvforge.functions.columns import (
    amount_is_good,
    event_date,
    event_instant,
    monday_week,
    parse_amount,
    sunday_week,
    time_is_good,
    typed_tags,
    weekday_monday0,
)
