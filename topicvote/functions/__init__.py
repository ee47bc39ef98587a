"""Column expressions: text cleaning, time parsing and label reading."""

from topicvote.functions.labels import label_id, label_reason
from topicvote.functions.text import (ascii_replace, bytes_literal, clean_text, normalize_text,
                                      scrub_social_text, strip_bytes_prefix, strip_markup, tokenize)
from topicvote.functions.time import (batch_key, hour_key, parse_created_at, parse_wall_clock,
                                      time_bucket, ts_literal, utc)

__all__ = [
    "ascii_replace", "batch_key", "bytes_literal", "clean_text", "hour_key", "label_id",
    "label_reason", "normalize_text", "parse_created_at", "parse_wall_clock", "scrub_social_text",
    "strip_bytes_prefix", "strip_markup", "time_bucket", "tokenize", "ts_literal", "utc",
]
