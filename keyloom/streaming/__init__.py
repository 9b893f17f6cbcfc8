"""Structured Streaming jobs: keyword counts from a message stream into counter tables."""

from keyloom.streaming.keywords import (
    counter_totals,
    read_message_stream,
    start_keyword_counter,
    start_watermarked_counter,
)

__all__ = ["counter_totals", "read_message_stream", "start_keyword_counter", "start_watermarked_counter"]
