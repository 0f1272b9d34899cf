"""Column expressions shared by the operators; all run inside Spark's code generation."""

from railpulse.functions.numeric import round_half_away, round_binary_half_even
from railpulse.functions.text import clean_text, complaint_flag, hashtag_texts, mentions_keyword
from railpulse.functions.timefns import (
    board_request_time,
    hour_floor,
    parse_export_time,
    parse_post_time,
    shift_hours,
    utc_instant,
)

__all__ = [
    "board_request_time",
    "clean_text",
    "complaint_flag",
    "hashtag_texts",
    "hour_floor",
    "mentions_keyword",
    "parse_export_time",
    "parse_post_time",
    "round_binary_half_even",
    "round_half_away",
    "shift_hours",
    "utc_instant",
]
