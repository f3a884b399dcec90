"""Column expressions: payload decoding and time arithmetic in UTC."""

from bytemeter.functions.calendar import (
    calendar_parts, epoch_micros, hour_of, hour_start, hour_start_of_calendar,
    instant, window_start,
)
from bytemeter.functions.payload import decode_events

__all__ = [
    "calendar_parts", "decode_events", "epoch_micros", "hour_of", "hour_start",
    "hour_start_of_calendar", "instant", "window_start",
]
