"""Column expressions used by the operators; all run inside Spark's code generation."""

from harrow.functions.documents import json_document
from harrow.functions.hashing import hash_bucket, md5_prefix_value
from harrow.functions.missing import clean_number, is_floating, is_numeric, missing, present
from harrow.functions.text import (
    ASCII_WHITESPACE,
    CONTROL_AND_SPACE,
    blank_to_null,
    blank_to_zero,
    is_number_text,
    parse_number,
    strip_trailing_commas,
    trim_control,
    trim_whitespace,
)

__all__ = [
    "ASCII_WHITESPACE",
    "CONTROL_AND_SPACE",
    "blank_to_null",
    "blank_to_zero",
    "clean_number",
    "hash_bucket",
    "is_floating",
    "is_number_text",
    "is_numeric",
    "json_document",
    "md5_prefix_value",
    "missing",
    "parse_number",
    "present",
    "strip_trailing_commas",
    "trim_control",
    "trim_whitespace",
]
