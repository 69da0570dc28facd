"""Column-level building blocks: parsing, banding, rounding and text splitting."""

from stresslens.functions.banding import (
    band,
    ceil_double,
    format_fields,
    round_half_up,
    safe_ratio,
    segment_tag,
)
from stresslens.functions.parsing import (
    cell_reason,
    is_missing_text,
    is_plain_decimal,
    is_plain_integer,
    parse_decimal,
    parse_strict,
    trim_spaces,
    valid_whole,
)
from stresslens.functions.text import fields_at, split_fields, split_words, strip_line_end, trim_all

__all__ = [
    "band",
    "ceil_double",
    "cell_reason",
    "fields_at",
    "format_fields",
    "is_missing_text",
    "is_plain_decimal",
    "is_plain_integer",
    "parse_decimal",
    "parse_strict",
    "round_half_up",
    "safe_ratio",
    "segment_tag",
    "split_fields",
    "split_words",
    "strip_line_end",
    "trim_all",
    "trim_spaces",
    "valid_whole",
]
