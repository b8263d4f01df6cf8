"""Column expressions shared by the operators."""

from tallystream.functions.events import decode_utf8, event_time, json_object, to_json_object, typed_field
from tallystream.functions.marks import passes, percentage
from tallystream.functions.text import (
    lower_root,
    normalize_token,
    split_drop_trailing,
    split_keep_trailing,
    split_lines,
    strip_edge_punctuation,
    trim_control,
)

__all__ = [
    "decode_utf8", "event_time", "json_object", "to_json_object", "typed_field",
    "passes", "percentage",
    "lower_root", "normalize_token", "split_drop_trailing", "split_keep_trailing",
    "split_lines", "strip_edge_punctuation", "trim_control",
]
