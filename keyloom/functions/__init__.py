"""Column-level functions shared by the jobs."""

from keyloom.functions.labels import (
    day_label,
    decade_label,
    recode,
    truncate_to_int,
    utc_hour_label,
    utc_seconds_label,
    utc_timestamp_label,
    window_end_seconds,
    year_month_label,
)
from keyloom.functions.text import (
    as_set,
    date_shape,
    fill_blank,
    is_blank,
    is_not_blank,
    matches,
    pad_partial_date,
    parse_list_literal,
    terms,
    tokenize,
)

__all__ = [
    "as_set", "date_shape", "day_label", "decade_label", "fill_blank", "is_blank", "is_not_blank",
    "matches", "pad_partial_date", "parse_list_literal", "recode", "terms", "tokenize",
    "truncate_to_int", "utc_hour_label", "utc_seconds_label", "utc_timestamp_label",
    "window_end_seconds", "year_month_label",
]
