"""Hex text columns: hash forms and builder graffiti decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def always_prefixed(c) -> Column:
    """``0x`` followed by the value, even when it already starts with ``0x``."""
    return F.concat(F.lit("0x"), _col(c))


def with_prefix(c) -> Column:
    """The value with ``0x`` added only when it is missing; case kept."""
    c = _col(c)
    return F.when(c.startswith("0x"), c).otherwise(F.concat(F.lit("0x"), c))


def lookup_form(c) -> Column:
    """Lower-cased value with ``0x`` added when missing: how L1 hashes are stored."""
    return with_prefix(F.lower(_col(c)))


def packed(c) -> Column:
    """The value as bytes: half as long for lower-case hex text, one byte longer for any other text.

    The first byte tells which it is: hex digits after ``0x``, bare hex digits, or text.
    """
    c = _col(c)
    kind = lambda number: F.lit(bytearray([number]))
    whole = F.length(c) % 2 == 0
    return (
        F.when(whole & c.rlike(r"\A0x[0-9a-f]*\z"), F.concat(kind(1), F.unhex(F.substr(c, F.lit(3)))))
        .when(whole & c.rlike(r"\A[0-9a-f]*\z"), F.concat(kind(2), F.unhex(c)))
        .otherwise(F.concat(kind(0), c.cast("binary")))
    )


def unpacked(c) -> Column:
    """The text that :func:`packed` was given."""
    c = _col(c)
    kind, rest = F.hex(F.substr(c, F.lit(1), F.lit(1))), F.substr(c, F.lit(2))
    digits = F.lower(F.hex(rest))
    return F.when(kind == "01", F.concat(F.lit("0x"), digits)).when(kind == "02", digits).otherwise(rest.cast("string"))


def graffiti(c) -> Column:
    """Decode builder graffiti from hex text.

    The first two characters (the ``0x``) are dropped and the rest read as hex
    digits of either case; an odd count or a non-hex digit gives null. The bytes
    are read as UTF-8 when the whole value is valid UTF-8, otherwise every byte
    becomes the Latin-1 character of the same code. Runs as JVM expressions.
    """
    c = _col(c)
    digits = F.substr(c, F.lit(3))
    raw = F.unhex(digits)
    text = F.coalesce(F.try_validate_utf8(raw.cast("string")), F.decode(raw, "ISO-8859-1"))
    return F.when(digits.rlike("^([0-9a-fA-F]{2})*$"), text)
