"""Column functions over response bytes and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The body the staff endpoint returns past the last employee.
STOP_TEXT = "The argument is not correct"

# Published names hold at most this many characters.
NAME_LIMIT = 100


def is_valid_utf8(body: Column) -> Column:
    """True when the bytes are valid UTF-8, null for a null body."""
    return F.call_function("is_valid_utf8", body.cast("string"))


def utf8_text(body: Column) -> Column:
    """The decoded body, exactly, or null when the bytes are not valid UTF-8."""
    return F.when(is_valid_utf8(body), body.cast("string"))


def contains_bytes(body: Column, text: str) -> Column:
    """Byte-wise, case-sensitive containment of ``text`` (UTF-8) in ``body``.

    Latin-1 maps every byte to one character, so containment of the encoded
    needle in the Latin-1 reading equals byte containment, valid UTF-8 or not.
    """
    needle = text.encode("utf-8").decode("latin-1")
    return F.decode(body, "ISO-8859-1").contains(F.lit(needle))


def char_length(text: Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(text)


def byte_length(text: Column) -> Column:
    """Length in UTF-8 bytes."""
    return F.octet_length(text)
