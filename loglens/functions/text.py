"""Text decoding and single-space tokenization.

Tokens follow the classic ``String.split(" ")`` rules that word-count jobs
have always used: split on U+0020 only, drop empty tokens at the end, keep
leading and inner empty tokens, and keep case, tabs and punctuation. So
``"a  b  "`` gives ``["a", "", "b"]``, ``" a"`` gives ``["", "a"]``, the
empty string gives ``[""]`` and a line of only spaces gives no token.
Spark's ``split`` keeps trailing empties, so the end is trimmed first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.functions.fields import _col

# Well-formed UTF-8 sequences of two to four bytes, written over hex byte tokens "%HH".
# Each entry lists the allowed hex pattern of every byte of one sequence shape.
_CONT = "[89AB][0-9A-F]"
UTF8_SEQUENCES = [
    ["F0", "[9AB][0-9A-F]", _CONT, _CONT],
    ["F[1-3]", _CONT, _CONT, _CONT],
    ["F4", "8[0-9A-F]", _CONT, _CONT],
    ["E0", "[AB][0-9A-F]", _CONT],
    ["E[1-9ABCEF]", _CONT, _CONT],
    ["ED", "[89][0-9A-F]", _CONT],
    ["C[2-9A-F]|D[0-9A-F]", _CONT],
]
# Hex of U+FFFD, the replacement character.
REPLACEMENT_HEX = "EFBFBD"


def _replace_invalid_bytes(raw: Column) -> Column:
    """Bytes to text with every byte outside a well-formed sequence replaced by U+FFFD.

    The bytes are written as ``%HH`` tokens; well-formed multi-byte sequences
    are re-marked ``#HH``; every remaining ``%`` token of 0x80..0xFF is one
    invalid byte and becomes the replacement character.
    """
    s = F.regexp_replace(F.hex(raw), "(..)", "%$1")
    for shape in UTF8_SEQUENCES:
        pattern = "".join(f"%({part})" for part in shape)
        replacement = "".join(f"#${i + 1}" for i in range(len(shape)))
        s = F.regexp_replace(s, pattern, replacement)
    s = F.regexp_replace(s, "%[89A-F][0-9A-F]", REPLACEMENT_HEX)
    return F.unhex(F.regexp_replace(s, "[%#]", "")).cast("string")


def decode_utf8(raw: Column | str) -> Column:
    """BINARY to UTF-8 text, each invalid byte becoming U+FFFD; NULL stays NULL.

    Valid values are cast as they are; only invalid ones take the slower
    byte-level repair.
    """
    raw = _col(raw)
    text = raw.cast("string")
    return F.when(F.is_valid_utf8(text), text).otherwise(
        F.make_valid_utf8(_replace_invalid_bytes(raw.cast("binary")))
    )


def duckdb_decode_utf8(expr: str) -> str:
    """The same decoding as DuckDB SQL over a BLOB expression, for reference queries."""
    s = f"regexp_replace(hex({expr}), '(..)', '%\\1', 'g')"
    for shape in UTF8_SEQUENCES:
        pattern = "".join(f"%({part})" for part in shape)
        replacement = "".join(f"#\\{i + 1}" for i in range(len(shape)))
        s = f"regexp_replace({s}, '{pattern}', '{replacement}', 'g')"
    s = f"regexp_replace({s}, '%[89A-F][0-9A-F]', '{REPLACEMENT_HEX}', 'g')"
    return f"coalesce(try(decode({expr})), decode(unhex(regexp_replace({s}, '[%#]', '', 'g'))))"


def split_tokens(text: Column | str) -> Column:
    """ARRAY<STRING> of single-space tokens; NULL for NULL text."""
    text = _col(text)
    trimmed = F.rtrim(text)
    only_spaces = (trimmed == F.lit("")) & (text != F.lit(""))
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ", -1)
    )


def token_count(text: Column | str) -> Column:
    """Number of single-space tokens; 0 for NULL text."""
    return F.coalesce(F.size(split_tokens(text)), F.lit(0)).cast("bigint")
