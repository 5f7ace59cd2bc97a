"""Column-level building blocks: every function returns a ``Column``."""

from loglens.functions.fields import (
    field,
    field_count,
    parse_compact_time,
    parse_double,
    parse_int,
    parse_long,
    split_fields,
    strict,
)
from loglens.functions.ipv4 import ipv4_to_long, long_to_ipv4
from loglens.functions.text import decode_utf8, split_tokens, token_count
from loglens.functions.urls import (
    host_subject,
    host_teacher,
    last_segment,
    positional_subject,
    positional_teacher,
)

__all__ = [
    "decode_utf8",
    "field",
    "field_count",
    "host_subject",
    "host_teacher",
    "ipv4_to_long",
    "last_segment",
    "long_to_ipv4",
    "parse_compact_time",
    "parse_double",
    "parse_int",
    "parse_long",
    "positional_subject",
    "positional_teacher",
    "split_fields",
    "split_tokens",
    "strict",
    "token_count",
]
