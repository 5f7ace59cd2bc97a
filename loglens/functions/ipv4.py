"""IPv4 addresses as sortable 32-bit numbers.

An address is valid only when it is exactly four dot-separated groups of one
to three ASCII digits, each 0..255, with nothing around it. Anything else
(three or five groups, an octet over 255, IPv6, letters, spaces) gives NULL
rather than a wrong number, so malformed input can never land in a range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.fields import _col

# One octet: 1-3 ASCII digits with a value of 0..255 (leading zeros allowed).
OCTET_PATTERN = "(25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
# A dotted quad of such octets, anchored at both ends.
DOTTED_QUAD_PATTERN = "^" + "[.]".join([OCTET_PATTERN] * 4) + r"\z"
# Largest IPv4 number, 255.255.255.255.
MAX_IPV4 = 4294967295


def ipv4_to_long(ip: Column | str) -> Column:
    """Dotted IPv4 text to a BIGINT in 0..4294967295, NULL when malformed.

    Validity is one anchored pattern match; the octets are cut out with
    ``substring_index`` on the short address text, so the expression stays
    cheap even where the optimizer repeats it (for example in pushed filters).
    """
    valid = F.when(_col(ip).rlike(DOTTED_QUAD_PATTERN), _col(ip))
    octets = [
        F.substring_index(F.substring_index(valid, ".", i + 1), ".", -1).cast("bigint") for i in range(4)
    ]
    return octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]


def with_ipv4_number(df: DataFrame, ip: str, output: str) -> DataFrame:
    """Add ``output`` = :func:`ipv4_to_long` of column ``ip``."""
    return df.withColumn(output, ipv4_to_long(ip))


def long_to_ipv4(number: Column | str) -> Column:
    """A BIGINT in 0..4294967295 back to canonical dotted text (no leading zeros)."""
    n = _col(number)
    return F.when(
        n.between(0, MAX_IPV4),
        F.concat_ws(
            ".",
            F.shiftright(n, 24).cast("string"),
            F.shiftright(n, 16).bitwiseAND(255).cast("string"),
            F.shiftright(n, 8).bitwiseAND(255).cast("string"),
            n.bitwiseAND(255).cast("string"),
        ),
    )
